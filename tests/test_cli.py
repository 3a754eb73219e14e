"""Tests that every job can be run from the CLI."""

from datetime import datetime

import pytest

from pinkslip.cli import main
from pinkslip.plans.index import QUERIES
from pinkslip.sources.tables import CHANGE_FEED, SLICE_REQUESTS
from tests.support import assert_matches_sql, collect_tuples, append_to_table


@pytest.fixture
def run(spark, tmp_path):
    """Run a command and return its saved result."""

    def run_command(*args):
        output_path = str(tmp_path / f"result-of-{args[0]}")
        main([*args, "--save", output_path])
        return spark.read.parquet(output_path)

    return run_command


@pytest.fixture
def csv_file(tmp_path):
    path = tmp_path / "events.csv"
    path.write_text(
        "Company,Country,Date,Total Laid Off,Desk\nAcme,India,2022-05-01,100,a\nBolt,Peru,1/2/2023,7,b\n"
    )
    return str(path)


def test_list_describes_every_query(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


def test_sql_resolves_loaded_table_without_persistent_catalog(
    spark, run, csv_file, tmp_path
):
    folder_args = ["--folder", str(tmp_path)]
    main(["load", csv_file, "typed_in", "--extra-column", "desk", *folder_args])
    spark.sql("DROP TABLE typed_in")
    statement = "SELECT desk FROM typed_in JOIN v_country_summary USING (country) WHERE year = :y OR country = :c"
    assert collect_tuples(
        run(
            "sql",
            "typed_in",
            statement,
            "--param",
            "y=2023",
            "--param",
            "c=O'Land",
            *folder_args,
        )
    ) == [("b",)]
    assert run("publish", "typed_in").count() == 5


def test_slices_accept_user_supplied_filters(run, csv_file, tmp_path):
    main(["load", csv_file, "sliced_by_hand"])
    sliced_df = run(
        "slice",
        "sliced_by_hand",
        "slice_combined",
        "--of-country",
        "pe%",
        "--from-year",
        "2023",
    )
    assert collect_tuples(sliced_df, "company", "total_laid_off") == [("Bolt", 7)]
    append_to_table(tmp_path, SLICE_REQUESTS, [(1, None, "India", 2020, 2022, None)])
    results_df = run(
        "answer",
        "sliced_by_hand",
        SLICE_REQUESTS.path(str(tmp_path)),
        "--only",
        "slice_by_region",
    )
    assert collect_tuples(results_df, "slice", "year", "total_laid_off", "company") == [
        ("slice_by_region", 2022, 100, None)
    ]


def test_rebuild_accepts_date_format_and_all_columns_options(spark, run, tmp_path):
    (tmp_path / "a.csv").write_text(
        "date,total_laid_off,desk\n11.09.2022,5,a\n11.09.2022,5,b\n"
    )
    options = "--date-format", "dd.MM.yyyy", "--all-columns"
    totals_df = run(
        "rebuild", str(tmp_path / "a.csv"), str(tmp_path / "out"), "rebuilt", *options
    )
    assert collect_tuples(totals_df) == [(datetime(2022, 9, 11), 2, 10, 2, 10)]


def test_export_then_report_with_year_filter(run, csv_file, tmp_path):
    main(["export", csv_file, str(tmp_path / "marts")])
    assert (
        run("report", str(tmp_path / "marts"), "--year", "2023").first().total_layoffs
        == 7
    )


def test_analyse_and_refresh(run, csv_file, tmp_path):
    assert (
        run("analyse", csv_file, str(tmp_path / "out"), "analysed_by_hand").count() == 8
    )
    assert collect_tuples(
        run("refresh", csv_file, str(tmp_path / "store")), "year"
    ) == [(2022,), (2023,)]


def test_merge_and_stream(run, small_data, tmp_path):
    merged_df = run("merge", CHANGE_FEED.path(small_data), str(tmp_path / "reports"))
    assert_matches_sql(merged_df, "merge_corrections", small_data)
    streamed_df = run("stream", "delivered_facts", small_data, str(tmp_path / "facts"))
    assert_matches_sql(streamed_df, "stream_delivered_facts", small_data)


def test_result_is_printed_when_not_saved(spark, small_data, capsys):
    main(["query", "yearly_totals", small_data, "--rows", "2"])
    assert "only showing top 2 rows" in capsys.readouterr().out
