"""Tests for the batch jobs: outputs, failure recovery and idempotent reruns.

The CSV files are synthetic, and some of their records are deliberately malformed.
"""

import gzip
import logging
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from pinkslip import schemas
from pinkslip.jobs import export, load
from pinkslip.jobs.analysis import audit_missing_metrics, run_analysis
from pinkslip.jobs.export import export_marts, refresh_report
from pinkslip.jobs.incremental import IncrementalMarts
from pinkslip.jobs.intake import ReadOptions, intake
from pinkslip.jobs.merge import MergeReport, read_current_reports, merge_corrections
from pinkslip.jobs.publish import publish_views
from pinkslip.operators import analysis, profiling
from pinkslip.operators.marts import build_marts, mart_fact, mart_yearly_trend
from pinkslip.plans.deliveries import clean_for_reporting
from pinkslip.scaling.concurrency import for_each_table
from pinkslip.sources import catalog
from pinkslip.sources.csv_marts import load_marts
from pinkslip.sources.deliveries import read_csv, serialize_extra_columns
from tests.support import (
    SimulatedJobFailure,
    assert_same_rows,
    get_bytes_read,
    make_change,
    create_df,
    settings,
    stopping_before_commit,
    collect_tuples,
    values,
)

HEADER = "company,country,date,total_laid_off\n"


def write_delivery(folder, **files):
    folder.mkdir(exist_ok=True)
    for name, records in files.items():
        (folder / f"{name}.csv").write_text(
            HEADER + "".join(f"{record}\n" for record in records)
        )
    return str(folder)


@pytest.fixture
def inbox(tmp_path):
    return write_delivery(
        tmp_path / "inbox",
        first=[
            "Acme,India,2022-05-01,100",
            "Bolt,India,2023-01-02,",
            'Co"ra,India,2023-01-02,5',
        ],
        second=[
            "Acme,India,2022-05-01,100.0",
            "Dune,Chile,1/2/2023,7",
            "Echo,Chile,soon,3",
        ],
    )


@pytest.fixture
def other_inbox(tmp_path):
    return write_delivery(tmp_path / "other", only=["Fern,Peru,2024-01-01,1"])


def test_load_reports_row_counts_and_overwrites_table(spark, inbox, other_inbox):
    report = load.load_clean_table(spark, inbox, "loaded")
    assert report == load.LoadReport(
        rejected_records=1, raw_rows=5, distinct_rows=4, clean_rows=3, stored_rows=3
    )
    rejects_df = spark.read.parquet(
        catalog.get_table_location(spark, "loaded") + "/rejects"
    )
    assert values(rejects_df, "record_text") == ['Co"ra,India,2023-01-02,5']

    load.load_clean_table(spark, other_inbox, "loaded")
    assert values(catalog.read_table(spark, "loaded"), "company") == ["Fern"]


def test_files_with_quoted_line_breaks_are_read_only_twice(spark, tmp_path):
    records = [f"{'Acme' * 50},India,2022-05-01,{count}" for count in range(5000)]
    inbox = write_delivery(
        tmp_path / "inbox", long=[*records, '"Two\nLines",India,2022-05-01,7']
    )
    bytes_before = get_bytes_read(spark)
    with intake(spark, inbox, str(tmp_path / "out")) as source:
        assert source.raw_rows == source.raw.count() == 5001
    assert (
        round(
            (get_bytes_read(spark) - bytes_before)
            / (tmp_path / "inbox" / "long.csv").stat().st_size
        )
        == 2
    )


@pytest.mark.parametrize("company", ["Acme", '"Two\nLines"'])
def test_intake_release_unpersists_cached_data(spark, tmp_path, company):
    cached_before = set(spark._jsc.getPersistentRDDs())
    with intake(
        spark, write_delivery(tmp_path / "inbox", only=[company]), str(tmp_path / "out")
    ) as source:
        assert len(set(spark._jsc.getPersistentRDDs()) - cached_before) == 1
        source.release()
        assert set(spark._jsc.getPersistentRDDs()) <= cached_before


def test_intake_coalesces_small_files_to_default_parallelism(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    records = ["Acme,India,2022-05-01,1", "Acme,India,2022-05-01,1", ",,,", ""]
    inbox = write_delivery(
        tmp_path / "inbox", **{f"day_{day}": records for day in range(3 * cores)}
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}), intake(
        spark, inbox, str(tmp_path)
    ) as source:
        assert source.raw.rdd.getNumPartitions() == cores
        assert source.rejected_records == 3 * cores
        assert_same_rows(
            source.raw.select("company"), [("Acme",), ("Acme",), (None,)] * 3 * cores
        )


def test_load_preserves_unrelated_files_in_output_directory(spark, inbox, tmp_path):
    load.load_clean_table(spark, inbox, "beside_its_input", str(tmp_path))
    assert {path.name for path in tmp_path.iterdir()} == {"inbox", "clean", "rejects"}


def test_load_overwrites_orphaned_files_from_interrupted_run(spark, inbox, other_inbox):
    load.load_clean_table(spark, inbox, "interrupted")
    spark.sql("DROP TABLE interrupted")
    assert load.load_clean_table(spark, other_inbox, "interrupted").stored_rows == 1


def inject_failure(df):
    return df.withColumn("company", F.raise_error("failed midway").cast("string"))


def test_failed_load_leaves_table_and_views_readable(spark, inbox, other_inbox):
    load.load_clean_table(spark, inbox, "sturdy")
    catalog.register_views(spark, "sturdy", temporary=True)
    for _ in range(2):
        with pytest.raises(Exception, match="failed midway"):
            catalog.save_table(
                inject_failure(catalog.read_table(spark, "sturdy")), "sturdy"
            )
    assert (spark.table("sturdy").count(), spark.table("v_layoffs_clean").count()) == (
        3,
        2,
    )
    assert load.load_clean_table(spark, other_inbox, "sturdy").stored_rows == 1


def test_unusable_files_are_reported_and_do_not_truncate_table(spark, inbox, tmp_path):
    unusable_file = tmp_path / "inbox" / "semicolons.csv"
    unusable_file.write_text("company;total_laid_off\nGale;4\n")
    report = load.load_clean_table(spark, inbox, "guarded")
    assert (report.unusable_files, report.rejected_records) == (1, 3)
    with pytest.raises(ValueError, match="usable header"):
        load.load_clean_table(spark, str(unusable_file), "guarded")
    assert spark.table("guarded").count() == 3


def test_default_warehouse_is_rejected_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: "spark-warehouse")
    with pytest.raises(RuntimeError, match="executors share"):
        catalog.get_table_location(spark, "layoffs")
    assert catalog.get_table_location(spark, "layoffs", "/shared") == "file:/shared"


def test_extra_columns_are_stored_and_included_in_deduplication(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "total_laid_off,Site No.,Year,,Cells\n1, x ,FY23,lost\n1,y,,,z\n1,y,NA,,z\n"
    )
    (tmp_path / "b.csv").write_text("cells,total_laid_off,site no.\nz,1.0,y\n,1\n")
    load.load_clean_table(
        spark, str(tmp_path), "wide", reading=ReadOptions(all_columns=True)
    )
    stored_df = catalog.read_table(spark, "wide")
    assert stored_df.columns[10:] == ["cells", "site_no.", "year as delivered"]
    assert sorted(values(serialize_extra_columns(stored_df), "further")) == [
        "",
        "cells=z|site_no.=y",
        "site_no.=x|year=FY23",
    ]


def test_stored_row_count_mismatch_logs_warning(spark, inbox, monkeypatch, caplog):
    def save_twice(clean_df, table, folder):
        catalog.save_table(clean_df, table, folder)
        spark.table(table).write.insertInto(table)

    monkeypatch.setattr(load, "save_table", save_twice)
    with caplog.at_level(logging.WARNING):
        assert not load.load_clean_table(spark, inbox, "doubled").verified
    assert "doubled holds 6 rows, but cleaning produced 3" in caplog.messages


def test_published_views_are_visible_across_sessions_and_reflect_reloads(
    spark, inbox, other_inbox
):
    spark.sql("CREATE DATABASE newsroom")
    load.load_clean_table(spark, inbox, "newsroom.layoffs")
    for _ in range(2):
        assert (
            values(publish_views(spark, "newsroom.layoffs"), "total_laid_off")
            == [107] * 5
        )

    load.load_clean_table(spark, other_inbox, "newsroom.layoffs")
    query = "SELECT company FROM newsroom.v_company_summary WHERE country = :country LIMIT :top_n"
    for session in (spark, spark.newSession()):
        assert collect_tuples(
            catalog.run_sql(session, query, {"country": "Peru", "top_n": 5})
        ) == [("Fern",)]
    assert (
        collect_tuples(
            catalog.run_sql(spark, query, {"country": "x' OR 'a'='a", "top_n": 5})
        )
        == []
    )


def test_run_sql_supports_strftime(spark, inbox):
    load.load_clean_table(spark, inbox, "formatted")
    query = """
        SELECT strftime('%Y-%m', date) AS month, max(strftime('%d %H:%M:%S', date)) FROM formatted
        WHERE CAST(strftime('%Y', date) AS INTEGER) = :year GROUP BY strftime('%Y-%m', date) ORDER BY month;
    """
    for year, expected_row in {
        2022: ("2022-05", "01 00:00:00"),
        2023: ("2023-01", "02 00:00:00"),
    }.items():
        assert collect_tuples(catalog.run_sql(spark, query, {"year": year})) == [
            expected_row
        ]
    with pytest.raises(Exception, match="not all of %Y-%W"):
        catalog.run_sql(
            spark, "SELECT strftime('%Y-%W', date) FROM formatted"
        ).collect()


def test_analysis_writes_profile_audit_and_reports(spark, inbox, tmp_path):
    result = run_analysis(spark, inbox, str(tmp_path / "out"), "analysed")
    assert collect_tuples(result.profile["missing_metrics"]) == [(5, 1, 20)]
    assert values(result.profile["missing_metrics_examples"], "company") == ["Bolt"]
    assert collect_tuples(result.audit["rows_removed"])[-1] == ("overall", 5, 3, 2)
    assert values(result.audit["date_coverage"], "span_days") == [246]
    assert collect_tuples(result.reports["totals_by_country"]) == [
        ("India", 100, 1, 100),
        ("Chile", 10, 2, 5),
    ]
    for section in ("profile", "audit", "reports"):
        assert {path.name for path in (tmp_path / "out" / section).iterdir()} == set(
            getattr(result, section)
        )


def test_only_top_n_analysis_outputs_scan_events_directly(
    spark, inbox, tmp_path, monkeypatch, capsys
):
    tables_with_file_scan = set()

    def record_file_scans(tables, action):
        for name, df in tables.items():
            df.explain()
            if "FileScan" in capsys.readouterr().out:
                tables_with_file_scan.add(name)
        return for_each_table(tables, action)

    monkeypatch.setattr("pinkslip.jobs.analysis.for_each_table", record_file_scans)
    run_analysis(spark, inbox, str(tmp_path / "out"), "scanned")
    assert tables_with_file_scan == {
        "preview",
        "missing_metrics_examples",
        "top_companies",
    }


EDGE_CASE_RECORDS = [
    *["Acme,India,2022-09-11,2"] * 2,
    " Acme,India,2022-09-30 23:59:59,3",
    ",India,2022-10-01,2.5",
    "Bolt,,0099-01-01,-4",
    "Cora, ,,7",
    "Dune,Chile,2023-01-01,",
    ",,,",
    "",
]


@pytest.mark.parametrize("records", [EDGE_CASE_RECORDS, []])
def test_shared_scans_match_standalone_operators(spark, tmp_path, records):
    inbox = write_delivery(tmp_path / "inbox", odd=records)
    if records:
        (tmp_path / "inbox" / "more.csv").write_text(
            "industry,total_laid_off,percentage_laid_off\nAI,1\nAI,2\nHR,,1\n"
        )
    result = run_analysis(spark, inbox, str(tmp_path / "out"), "shared")
    raw_df = read_csv(spark, inbox)
    clean_df = catalog.read_table(spark, "shared")
    pairs = [
        (result.profile["columns"], profiling.column_info(raw_df)),
        (result.profile["nulls"], profiling.null_report(raw_df)),
        (result.profile["missing_metrics"], profiling.all_null_audit(raw_df)),
        (result.audit["remaining_nulls"], profiling.remaining_nulls(clean_df)),
        (result.audit["date_coverage"], profiling.date_coverage(clean_df)),
        *(
            (report_df, getattr(analysis, name)(clean_df))
            for name, report_df in result.reports.items()
        ),
    ]
    for shared_df, standalone_df in pairs:
        assert shared_df.dtypes == standalone_df.dtypes
        assert_same_rows(shared_df, standalone_df)


def test_missing_metrics_audit_writes_examples(spark, example, tmp_path):
    audit_missing_metrics(example, str(tmp_path))
    assert values(
        spark.read.parquet(str(tmp_path / "missing_metrics_examples")), "company"
    ) == ["Fern"]


def test_uncommitted_export_is_not_visible_and_rerun_replaces_it(
    spark, inbox, other_inbox, tmp_path
):
    marts_dir = str(tmp_path / "new" / "marts")
    with stopping_before_commit("marts"), pytest.raises(SimulatedJobFailure):
        export_marts(spark, other_inbox, marts_dir)
    with pytest.raises(FileNotFoundError):
        refresh_report(spark, marts_dir)

    report = export_marts(spark, inbox, marts_dir)
    assert (report.rejected_records, report.raw_rows, report.clean_rows) == (1, 5, 3)
    assert list(report.rows_written.items()) == list(
        zip(schemas.MARTS, [3, 2, 2, 1, 2, 2], strict=True)
    )
    assert collect_tuples(
        refresh_report(spark, marts_dir), "total_layoffs", "top_company_name"
    ) == [(207, "Acme")]


def test_failed_export_preserves_previous_version(
    spark, inbox, other_inbox, tmp_path, monkeypatch
):
    export_marts(spark, inbox, str(tmp_path / "marts"))
    monkeypatch.setattr(
        export,
        "build_marts",
        lambda df: build_marts(df) | {"mart_fact": inject_failure(df)},
    )
    with pytest.raises(Exception, match="failed midway"):
        export_marts(spark, other_inbox, str(tmp_path / "marts"))
    report_df = refresh_report(spark, str(tmp_path / "marts"))
    assert collect_tuples(report_df, "total_layoffs", "top_company_name") == [
        (207, "Acme")
    ]


def test_counts_and_totals_that_overflow_int64_are_exported_as_null(spark, tmp_path):
    counts = [("Acme", "9e18"), ("Acme", "9e18"), ("Bolt", "1e30"), ("Bolt", "7")]
    inbox = write_delivery(
        tmp_path / "inbox",
        huge=[f"{company},India,2022-05-01,{count}" for company, count in counts],
    )
    report = export_marts(spark, inbox, str(tmp_path / "marts"))
    assert (report.clean_rows, report.oversized_counts) == (4, 1)
    rankings_df = load_marts(spark, str(tmp_path / "marts"))["mart_company_rankings"]
    assert collect_tuples(
        rankings_df, "company", "total_laid_off", "layoff_events"
    ) == [("Acme", None, 2), ("Bolt", 7, 2)]


def test_backlog_with_empty_gzip_file_is_loaded_in_batches_exactly_once(
    spark, other_inbox, tmp_path
):
    (tmp_path / "other" / "empty.csv.gz").write_bytes(gzip.compress(b""))
    (tmp_path / "other" / "empty.csv").touch()
    marts = IncrementalMarts(spark, str(tmp_path / "store"))
    assert [
        marts.refresh(other_inbox, files_per_load=1),
        marts.refresh(other_inbox),
    ] == [2, 0]
    assert values(marts.facts(), "company") == ["Fern"]


def test_each_csv_file_is_loaded_once(spark, inbox, tmp_path):
    marts = IncrementalMarts(spark, str(tmp_path / "store"))
    assert marts.refresh(inbox) == 2
    write_delivery(
        tmp_path / "inbox",
        **{"late [1] 100%": ["Acme,Chile,2022-06-01,1", "Gale,India,2022-06-01,2"]},
    )
    assert [marts.refresh(inbox), marts.refresh(inbox)] == [1, 0]
    assert collect_tuples(marts.yearly_trend()) == [
        (2022, 203, 4, 2, 2, None, None),
        (2023, 7, 1, 1, 1, -196, -96.55),
    ]
    assert (
        marts.loaded_files().count(),
        marts.facts().count(),
        marts.rejects().count(),
    ) == (3, 5, 1)


def test_interrupted_refresh_does_not_lose_or_duplicate_files(
    spark, awkward_data, tmp_path
):
    marts = IncrementalMarts(spark, str(tmp_path))
    marts.refresh(awkward_data, received_before=datetime(2023, 1, 1))
    initial_fact_count = marts.facts().count()
    for table in ("loaded_files", "members", "yearly_trend"):
        with stopping_before_commit(table), pytest.raises(SimulatedJobFailure):
            marts.refresh(awkward_data)
        assert (marts.loaded_files().count(), marts.facts().count()) == (
            2,
            initial_fact_count,
        )

    assert marts.refresh(awkward_data) == 4
    rebuilt_df = clean_for_reporting(spark, awkward_data)
    assert_same_rows(marts.facts(), mart_fact(rebuilt_df))
    assert_same_rows(marts.yearly_trend(), mart_yearly_trend(rebuilt_df))


def test_merge_applies_inserts_updates_and_retractions(spark, tmp_path):
    def merge(*changes):
        return merge_corrections(create_df(spark, schemas.FEED, changes), str(tmp_path))

    def read_totals():
        return dict(
            collect_tuples(
                read_current_reports(spark, str(tmp_path)),
                "report_id",
                "total_laid_off",
            )
        )

    initial_changes = (
        make_change(1, 1, day=5),
        make_change(2, 2, day=5),
        make_change(3, 3, day=5, retracted=True),
    )
    assert (merge(*initial_changes), read_totals()) == (
        MergeReport(2, 0, 0),
        {1: 10, 2: 10},
    )

    corrections = make_change(4, 1, day=5, total=None), make_change(
        5, 2, day=6, retracted=True
    )
    with stopping_before_commit(tmp_path.name), pytest.raises(SimulatedJobFailure):
        merge(*corrections)
    assert read_totals() == {1: 10, 2: 10}
    assert (merge(*corrections), read_totals()) == (MergeReport(0, 1, 1), {1: None})

    late_changes = make_change(6, 1, day=1), make_change(7, 3, day=1)
    assert (merge(*initial_changes, *corrections, *late_changes), read_totals()) == (
        MergeReport(0, 0, 0),
        {1: None},
    )
    assert (merge(make_change(8, 2, day=9, total=3)), read_totals()) == (
        MergeReport(1, 0, 0),
        {1: None, 2: 3},
    )
