"""Tests that streaming tables match their batch equivalents regardless of micro-batch boundaries or crashes."""

import random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from pinkslip.plans.deliveries import rejected_records
from pinkslip.sources.tables import CHANGE_FEED, DELIVERED_RECORDS, RAW_EVENTS
from pinkslip.streaming.deliveries import LiveDeliveredFacts
from pinkslip.streaming.events import (
    LiveCleanTable,
    LiveCompanyRankings,
    LiveCountrySummary,
    LiveRollingTrend,
)
from pinkslip.streaming.feed import LiveCorrectedTotals, LiveFeedMonitor
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_change,
    event,
    read_table,
    settings,
    stopping_before_commit,
    collect_tuples,
    values,
    append_to_table,
)

# Each entry is (live table class, source table, name of the query it must match).
STREAMS = [
    (LiveCleanTable, RAW_EVENTS, "stream_clean_table"),
    (LiveRollingTrend, RAW_EVENTS, "stream_rolling_trend"),
    (LiveCountrySummary, RAW_EVENTS, "stream_country_summary"),
    (LiveCompanyRankings, RAW_EVENTS, "stream_company_rankings"),
    (LiveDeliveredFacts, DELIVERED_RECORDS, "stream_delivered_facts"),
    (LiveCorrectedTotals, CHANGE_FEED, "stream_corrected_totals"),
    (LiveFeedMonitor, CHANGE_FEED, "stream_feed_monitor"),
]


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.mark.parametrize(
    ("kind", "source", "query"), STREAMS, ids=[case[2] for case in STREAMS]
)
def test_crash_recovery_does_not_lose_or_duplicate_rows(
    spark, awkward_data, tmp_path, kind, source, query
):
    rows = read_table(awkward_data, source)
    random.Random(0).shuffle(rows)
    header_args = [awkward_data] if kind is LiveDeliveredFacts else []

    def process_one_file_per_batch():
        stream_df = source.stream(spark, str(tmp_path), max_bytes=1)
        return kind(spark, str(tmp_path / "store"), *header_args).catch_up(stream_df)

    append_to_table(tmp_path, source, rows[0::4])
    rows_before_crash = collect_tuples(process_one_file_per_batch())

    append_to_table(tmp_path, source, rows[1::4])
    with stopping_before_commit("table"), pytest.raises(StreamingQueryException):
        process_one_file_per_batch()
    assert_same_rows(
        kind(spark, str(tmp_path / "store"), *header_args).read(), rows_before_crash
    )

    # Simulate a crash after the table commit but before the checkpoint commit, so Spark replays the batch.
    process_one_file_per_batch()
    for commit_file in (tmp_path / "store" / "checkpoint" / "commits").glob("*1*"):
        commit_file.unlink()

    append_to_table(tmp_path, source, rows[2::4])
    append_to_table(tmp_path, source, rows[3::4])
    assert_matches_sql(process_one_file_per_batch(), query, awkward_data)


def append_and_process(spark, live_table, source, data_dir, rows):
    append_to_table(data_dir, source, rows)
    return live_table.catch_up(source.stream(spark, str(data_dir)))


def test_unchanged_company_enters_top_n_when_leader_drops_out(spark, tmp_path):
    live_table = LiveCompanyRankings(spark, str(tmp_path / "store"))
    append_and_process(
        spark,
        live_table,
        RAW_EVENTS,
        tmp_path,
        [event(f"Firm {size}", size) for size in range(1, 41)],
    )

    after_increase_df = append_and_process(
        spark,
        live_table,
        RAW_EVENTS,
        tmp_path,
        [event("Firm 1", 100), event("Firm 40", 1)],
    )
    assert values(after_increase_df, "total_laid_off") == [101, 41, *range(39, 11, -1)]

    after_decrease_df = append_and_process(
        spark, live_table, RAW_EVENTS, tmp_path, [event("Firm 1", -200)]
    )
    assert values(after_decrease_df, "total_laid_off") == [41, *range(39, 10, -1)]


def test_deduplicates_rows_across_consecutive_batches(spark, tmp_path):
    for i in range(10):
        append_to_table(tmp_path, RAW_EVENTS, [event(total=0), event(total=i)])
    live_table = LiveCleanTable(spark, str(tmp_path / "store"))
    stored_df = live_table.catch_up(
        RAW_EVENTS.stream(spark, str(tmp_path), max_bytes=1)
    )
    assert (
        live_table.table.next_number(),
        sorted(values(stored_df, "total_laid_off")),
    ) == (10, list(range(10)))


def test_correction_retracts_report_from_previous_group(spark, tmp_path):
    live_table = LiveCorrectedTotals(spark, str(tmp_path / "store"))
    assert collect_tuples(
        append_and_process(
            spark, live_table, CHANGE_FEED, tmp_path, [make_change(1, 1, day=2)]
        )
    ) == [("Retail", 2023, 1, 10)]
    corrections = [
        make_change(2, 1, day=3, industry=None, date="2021-01-01", total=0.5),
        make_change(3, 1, day=1),
    ]
    assert collect_tuples(
        append_and_process(spark, live_table, CHANGE_FEED, tmp_path, corrections)
    ) == [("Unknown", 2021, 1, 0)]


def test_batch_without_valid_rows_leaves_table_unchanged(spark, tmp_path):
    live_table = LiveCountrySummary(spark, str(tmp_path / "store"))
    initial_rows = collect_tuples(
        append_and_process(spark, live_table, RAW_EVENTS, tmp_path, [event()])
    )
    assert (
        collect_tuples(
            append_and_process(
                spark, live_table, RAW_EVENTS, tmp_path, [event(date="never")]
            )
        )
        == initial_rows
    )


def test_streamed_deliveries_retain_rejected_records(spark, awkward_data, tmp_path):
    live_table = LiveDeliveredFacts(spark, str(tmp_path), awkward_data)
    live_table.catch_up(DELIVERED_RECORDS.stream(spark, awkward_data))
    assert_same_rows(live_table.rejects(), rejected_records(spark, awkward_data))


def test_running_stream_processes_new_files_and_preserves_session_conf(spark, tmp_path):
    live_table = LiveRollingTrend(spark, str(tmp_path / "store"))
    original_conf = spark.conf.getAll
    append_to_table(tmp_path, RAW_EVENTS, [])
    query = live_table.start(
        RAW_EVENTS.stream(spark, str(tmp_path)), every="100 milliseconds"
    )
    try:
        for file_count in (1, 2):
            append_to_table(tmp_path, RAW_EVENTS, [event()])
            query.processAllAvailable()
            assert values(live_table.read(), F.sum("total_laid_off")) == [
                10 * file_count
            ]
    finally:
        query.stop()
    assert spark.conf.getAll == original_conf
    assert any("rocksdb" in progress.json for progress in query.recentProgress)


def test_missing_source_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        RAW_EVENTS.stream(spark, str(tmp_path))


def test_existing_table_cannot_resume_without_checkpoint(spark, small_data, tmp_path):
    live_table = LiveRollingTrend(spark, str(tmp_path))
    live_table.table.write(live_table.table.read(), 7)
    with pytest.raises(FileNotFoundError, match="checkpoint"):
        live_table.start(RAW_EVENTS.stream(spark, small_data))
