"""Tests for tables written in numbered batches."""

import pytest

from pinkslip import schemas
from pinkslip.sources.batches import BatchTable, SnapshotTable, UpsertTable, YearlyTable
from tests.support import (
    SimulatedJobFailure,
    create_df,
    stopping_before_commit,
    collect_tuples,
    values,
)

SCHEMA = schemas.build_schema(key=schemas.INT, version=schemas.INT)


def test_batch_writes_are_idempotent_and_atomic(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), SCHEMA)
    assert collect_tuples(table.read()) == []
    for batch_id in (0, 1, 1):
        table.write(create_df(spark, SCHEMA, [(batch_id, 0)]), batch_id)
    with stopping_before_commit("segment=1x2"), pytest.raises(SimulatedJobFailure):
        table.write(create_df(spark, SCHEMA, [(2, 0)]), 2)
    assert sorted(collect_tuples(table.read())) == [(0, 0), (1, 0)]
    assert collect_tuples(table.read(before=1)) == [(0, 0)]
    assert table.next_number() == 2


def test_batches_are_compacted_and_partitioned_by_year(spark, tmp_path):
    schema = schemas.build_schema(year=schemas.INT, number=schemas.INT)
    table = YearlyTable(spark, str(tmp_path), schema, fan_in=3)
    for batch_id in range(26):
        table.write(
            create_df(spark, schema, [(2020 + batch_id % 2, batch_id)]), batch_id
        )
    assert sorted(values(table.read(), "number")) == list(range(26))
    assert sorted(
        values(table.read(before=24).filter("year = 2021"), "number")
    ) == list(range(1, 24, 2))
    assert len(list(tmp_path.iterdir())) == 6 + 6 + 2
    assert {path.name for path in tmp_path.glob("segment=9x0/year=*")} == {
        "year=2020",
        "year=2021",
    }


def test_snapshot_retention_is_bounded(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), SCHEMA)
    for batch_id in range(6):
        table.write(create_df(spark, SCHEMA, [(0, batch_id)]), batch_id)
    assert (collect_tuples(table.read()), collect_tuples(table.read(before=5))) == (
        [(0, 5)],
        [(0, 4)],
    )
    assert len(list(tmp_path.iterdir())) == 4


def test_upserts_remain_correct_across_compactions_failures_and_replays(
    spark, tmp_path
):
    table = UpsertTable(
        spark, str(tmp_path), SCHEMA, "key", ["version"], keys_per_range=100, fan_in=2
    )

    def upsert_batch(batch_id):
        updates_df = create_df(
            spark, SCHEMA, [(batch_id, 0), (100, batch_id), (200, -batch_id)]
        )
        table.write(table.replacements(updates_df, batch_id).select("new.*"), batch_id)

    for batch_id in range(4):
        upsert_batch(batch_id)
    with stopping_before_commit("segment=4x0"), pytest.raises(SimulatedJobFailure):
        upsert_batch(4)
    for batch_id in (4, 4, 5, 6):
        upsert_batch(batch_id)
    assert sorted(collect_tuples(table.read())) == [
        *((key, 0) for key in range(7)),
        (100, 6),
        (200, 0),
    ]
    assert len(list(tmp_path.iterdir())) == 4 + 3 + 1


def test_small_upsert_reads_only_affected_partitions(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), SCHEMA, "key", ["version"], keys_per_range=10
    )
    table.write(create_df(spark, SCHEMA, [(key, 0) for key in range(30)]), 0)
    # Corrupt the other partitions so the read fails unless they are pruned.
    for file in tmp_path.glob("*/key_range=[02]/*.parquet"):
        file.write_bytes(b"unreadable")
    assert collect_tuples(
        table.replacements(create_df(spark, SCHEMA, [(15, 1)] * 3), 1)
    ) == [((15, 1), (15, 0))]
