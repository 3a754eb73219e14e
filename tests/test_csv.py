"""Tests for reading CSV files and round-tripping the marts through CSV.

The file contents are synthetic, and many are deliberately malformed.
"""

import gzip
import random

import pytest
from py4j.protocol import Py4JJavaError

from pinkslip import schemas
from pinkslip.operators.cleaning import clean_for_reporting
from pinkslip.operators.marts import build_marts, mart_fact
from pinkslip.sources import deliveries
from pinkslip.sources.csv_marts import load_marts, write_marts
from pinkslip.sources.tables import DELIVERED_FILES, DELIVERED_RECORDS
from pinkslip.sources.versions import get_current_version_path
from tests.plain_csv import split_csv_records
from tests.support import (
    LARGE_DATA_SPARK_CONF,
    assert_same_rows,
    event,
    create_events_df,
    simulate_executor_loss,
    read_table,
    settings,
    tasks_per_stage,
    collect_tuples,
    values,
)


def read_records(spark, input_dir):
    return sorted(
        collect_tuples(
            deliveries.open_delivery(spark, str(input_dir)).records,
            "record_id",
            "record_text",
        )
    )


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    (tmp_path / "deeper").mkdir()
    (tmp_path / "plain.csv").write_text(
        "company,total_laid_off,funds_raised\nAcme,100,NA\nShort"
    )
    (tmp_path / "deeper" / "EXCEL.CSV").write_bytes(
        '\ufeff"Funds Raised Millions", Company ,Notes\r\n7,"Bolt,\r\nInc.",x\r\n'.encode()
    )
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress(b"Total Laid Off,company,company\n12d,Cora,Dune\n")
    )
    (tmp_path / "notes.txt").write_text("company\nNot a delivery\n")
    events_df = deliveries.read_csv(spark, str(tmp_path), ["notes"])
    assert sorted(
        collect_tuples(events_df, "company", "total_laid_off", "funds_raised", "notes")
    ) == [
        ("Acme", 100, None, None),
        ("Bolt,\r\nInc.", None, 7, "x"),
        ("Cora", None, None, None),
        ("Short", None, None, None),
    ]


def test_malformed_records_are_rejected_with_line_number_and_text(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'company,industry\n5" Disks,Hardware\nAcme,AI\n\na,b,c\nBolt,"cut off'
    )
    parsed_df = deliveries.parse_records(
        deliveries.open_delivery(spark, str(tmp_path / "a.csv"))
    )
    assert values(deliveries.filter_accepted_events(parsed_df), "company") == ["Acme"]
    assert sorted(
        collect_tuples(
            deliveries.rejected(parsed_df), "record_id", "reject_reason", "record_text"
        )
    ) == [
        (2, "broken quoting", '5" Disks,Hardware'),
        (4, "empty record", ""),
        (5, "too many fields", "a,b,c"),
        (6, "broken quoting", 'Bolt,"cut off'),
    ]


@pytest.mark.parametrize(
    ("block_bytes", "scale"), [(23, {}), (400, LARGE_DATA_SPARK_CONF), (1 << 20, {})]
)
def test_records_stay_intact_across_split_boundaries(
    spark, tmp_path, block_bytes, scale
):
    fragments = [
        "plain,line",
        'a,"opens',
        'closes",b',
        '",both',
        'x","y',
        '"whole",""',
        'str"ay',
        '""',
        "",
        "z" * 70,
    ]
    rng = random.Random(block_bytes)
    lines = [
        "",
        " " * 30,
        "company,industry,country",
        *rng.choices(fragments, k=150),
        *["plain,line"] * 80,
    ]
    content = "".join(line + rng.choice(["\n", "\n", "\r\n", "\r"]) for line in lines)
    (tmp_path / "a.csv").write_bytes(content.encode())
    with settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(block_bytes), **scale}
    ):
        assert read_records(spark, tmp_path) == split_csv_records(content)[1:]


def test_short_and_multiline_records_are_preserved_after_truncated_record(
    spark, tmp_path
):
    lines = [
        "company,stage",
        'Acme,"Cut',
        "Short",
        '"Two',
        "look,complete",
        'Lines",Seed',
        '"Cut',
        "A,Seed",
    ]
    (tmp_path / "a.csv").write_bytes("\r\n".join(lines).encode())
    assert read_records(spark, tmp_path) == [
        (2, 'Acme,"Cut'),
        (3, "Short"),
        (4, '"Two\r\nlook,complete\r\nLines",Seed'),
        (7, '"Cut'),
        (8, "A,Seed"),
    ]


@pytest.mark.parametrize("scale", [{}, LARGE_DATA_SPARK_CONF])
def test_parsing_from_fragments_matches_parsing_complete_records(
    spark, tmp_path, scale
):
    duplicate = '"Two\r\n\nNA\rLines",5,"a ""b"""\n'
    contents = {
        "spans": f'company,total_laid_off,Line in span\n{duplicate * 2}\n,NA,\n"Too\nlong",1,2,3\nA,"1\n2"\n"Cut',
        "plain": "company\n" + "Acme\n" * 30,
        "unusable": '"com\npany"\n"B\nC"\n',
        "blank": "\n",
        "empty": "",
    }
    for name, content in contents.items():
        (tmp_path / f"{name}.csv").write_bytes(content.encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "50", **scale}):
        delivery = deliveries.open_delivery(spark, str(tmp_path))
        expected_df = deliveries.parse_records(delivery, ["line_in_span"])
        expected_rows = collect_tuples(expected_df)
        with deliveries.parsed_once(delivery, ["line_in_span"]) as parsed_df:
            assert (parsed_df.dtypes, len(expected_rows)) == (expected_df.dtypes, 39)
            assert_same_rows(parsed_df, expected_rows)
            simulate_executor_loss(spark)
            assert_same_rows(parsed_df, expected_rows)


def test_large_multiline_record_is_parsed_as_one_event(spark, tmp_path):
    multiline_value = "False,Seed\n" * 150_000
    (tmp_path / "a.csv").write_text(
        f'company,stage\nAcme,"{multiline_value}"\nBolt,Seed\n'
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "300000"}):
        rows = collect_tuples(
            deliveries.read_csv(spark, str(tmp_path)), "company", "stage"
        )
    assert sorted(rows) == [("Acme", multiline_value), ("Bolt", "Seed")]


def test_unusable_header_rejects_entire_file(spark, tmp_path):
    contents = {
        "cr": "\r \rcompany\rAcme\r",
        "semicolons": "company;stage\nB;Seed",
        "bare": "C,Seed",
        "blank": "\n",
    }
    for name, content in contents.items():
        (tmp_path / f"{name}.csv").write_bytes(content.encode())
    delivery = deliveries.open_delivery(spark, str(tmp_path))
    parsed_df = deliveries.parse_records(delivery)
    assert values(deliveries.filter_accepted_events(parsed_df), "company") == ["Acme"]
    rejects = sorted(
        collect_tuples(deliveries.rejected(parsed_df), "record_text", "reject_reason")
    )
    assert rejects == [
        (text, "unusable header") for text in ("B;Seed", "C,Seed", "company;stage")
    ]
    assert (delivery.files.count(), delivery.unusable_files().count()) == (4, 2)


@pytest.mark.parametrize(
    ("last_record", "shuffles"), [('"Bolt"', 0), ('"Two\nlines"', 1)]
)
def test_only_multiline_records_are_shuffled(
    spark, tmp_path, capsys, last_record, shuffles
):
    (tmp_path / "a.csv").write_text(f"company\nAcme\n{last_record}\n")
    deliveries.read_csv(spark, str(tmp_path)).explain()
    plan = capsys.readouterr().out
    single_line_plan = plan.partition("collect_list")[0]
    assert (
        "FileScan text" in single_line_plan
        and "Exchange hashpartitioning" not in single_line_plan
    )
    assert plan.count("Exchange hashpartitioning") == shuffles and "Sort" not in plan


def test_open_delivery_lists_and_scans_each_file_once(spark, tmp_path):
    for index in range(20):
        (tmp_path / f"{index}.csv").write_text('company\nAcme\nAcme\n\n"Two\nlines"\n')
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        with tasks_per_stage(spark) as task_counts:
            delivery = deliveries.open_delivery(spark, str(tmp_path))
        assert sorted(values(delivery.records, "record_text")) == sorted(
            ["Acme", "Acme", "", '"Two\nlines"'] * 20
        )
    assert task_counts.count(20) == 2 and len(task_counts) <= 20


def test_parser_codegen_stays_within_jit_limit_with_extra_columns(spark, tmp_path):
    extra_cols = ["cells", "places", "width", "notes", "desk", "unit"]
    (tmp_path / "a.csv").write_text(
        f"company,{','.join(extra_cols)}\n" + 'Acme,1,2,3,"a ""b""",NA\n' * 2 + "\n,\n"
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        events_df = deliveries.read_csv(spark, str(tmp_path), extra_cols)
        assert_same_rows(
            events_df.select(*extra_cols),
            [("1", "2", "3", 'a "b"', None, None)] * 2 + [(None,) * 6],
        )
        stages = events_df._jdf.queryExecution().debug().codegenToSeq()
    # The JVM does not JIT-compile methods larger than 8000 bytes.
    assert (
        max(
            stages.apply(index)._3().maxMethodCodeSize()
            for index in range(stages.size())
        )
        <= 8000
    )


def test_changing_split_size_between_passes_raises(spark, tmp_path):
    (tmp_path / "a.csv").write_text("company\n" + "Acme\n" * 50)
    events_df = deliveries.read_csv(spark, str(tmp_path))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "100"}), pytest.raises(
        Exception, match="split size"
    ):
        events_df.collect()


def test_directory_without_csv_files_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        deliveries.open_delivery(spark, str(tmp_path))


def test_csv_files_and_landed_records_produce_same_events(spark, tmp_path, medium_data):
    lines_by_file = {
        file["file_id"]: [file["header_line"]]
        for file in read_table(medium_data, DELIVERED_FILES)
    }
    for record in sorted(
        read_table(medium_data, DELIVERED_RECORDS),
        key=lambda record: record["record_id"],
    ):
        lines_by_file[record["file_id"]].append(record["record_text"])
    for file_id, lines in lines_by_file.items():
        (tmp_path / f"{file_id}.csv").write_text(
            "\n".join(lines) + "\n", encoding="utf-8"
        )

    landed_df = deliveries.filter_accepted_events(
        deliveries.parse_records(deliveries.open_delivery(spark, medium_data))
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "20000"}):
        assert_same_rows(
            deliveries.read_csv(spark, str(tmp_path)), landed_df.drop("record_id")
        )


def test_mart_round_trip_preserves_arbitrary_strings(spark, tmp_path):
    rng = random.Random(3)
    names = [
        "".join(rng.choices("a ,\"\\\n\r\t#'\ufeff\x00é🚀", k=rng.randint(1, 5)))
        for _ in range(3000)
    ]
    rows = [
        event(name, -3, "0099-01-02 03:04:05", stage=name, funds_raised=1e-7)
        for name in [*names, "NA", "null"]
    ]
    fact_df = mart_fact(clean_for_reporting(create_events_df(spark, rows)))
    assert write_marts(spark, {"mart_fact": fact_df}, str(tmp_path)) == {
        "mart_fact": len(rows)
    }
    assert_same_rows(
        load_marts(spark, str(tmp_path), ["mart_fact"])["mart_fact"], fact_df
    )


def test_round_trip_preserves_schema_and_rows_of_all_marts(spark, tmp_path, example):
    marts = build_marts(clean_for_reporting(example))
    write_marts(spark, marts, str(tmp_path))
    for name, loaded_df in load_marts(spark, str(tmp_path)).items():
        assert loaded_df.schema == schemas.MARTS[name]
        assert_same_rows(loaded_df, marts[name])


def test_mart_file_with_mismatched_header_raises(spark, tmp_path, example):
    write_marts(
        spark, {"mart_fact": mart_fact(clean_for_reporting(example))}, str(tmp_path)
    )
    mismatched_file = (
        tmp_path
        / get_current_version_path(spark, str(tmp_path))
        / "mart_fact"
        / "stray.csv"
    )
    mismatched_file.write_text(",".join(reversed(schemas.MART_FACT.names)) + "\n")
    with pytest.raises(Py4JJavaError, match="header"):
        load_marts(spark, str(tmp_path), ["mart_fact"])["mart_fact"].collect()
