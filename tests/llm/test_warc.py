"""Tests for writing WARC archives, indexing them for random access and reading them back.

All pages and archives are synthetic, and some archives are intentionally corrupted.
"""

import base64
import gzip
import hashlib
import json
import random
from datetime import datetime, timezone

from pinkslip.llm import queries, warc, warc_writer
from pinkslip.llm.tables import PAGES
from tests.llm.support import add_clashing_columns
from tests.support import (
    LARGE_DATA_SPARK_CONF,
    assert_same_rows,
    create_df,
    settings,
    collect_tuples,
    values,
    append_to_table,
)


def make_warc_record(block: bytes, extra_headers: bytes = b"") -> bytes:
    return (
        b"WARC/1.0\r\nWARC-Type: resource\r\n%scontent-length: %d\r\n\r\n%s\r\n\r\n"
        % (extra_headers, len(block), block)
    )


def test_round_trip_preserves_payloads_and_marks_duplicates_as_revisits(
    spark, tmp_path
):
    pages = [
        *((i, "http://a.example/", "<p>né</p>") for i in range(-2, 12)),
        (20, None, None),
        (21, "http://a.example/\r\nContent-Length: 1", ""),
        (
            22,
            "http://é.example/ x",
            "\r\n\r\nWARC/1.1\r\nContent-Length: 9\r\n\r\n\x00🚀",
        ),
        *[(23, "", "twice")] * 2,
        (24, "http://a.example/" + "y" * 1_500_000, "long " * 700_000),
        (None, "http://a.example/", "twice"),
        (None, "http://a.example/", "nameless"),
    ]
    append_to_table(tmp_path, PAGES, pages[::2])
    append_to_table(tmp_path, PAGES, pages[1::2])
    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        matching_ids = [
            other_id
            for other_id, _, text in pages
            if (text or "") == (html or "") and other_id is not None
        ]
        type_and_ref = (
            ("response", None)
            if page_id == max(matching_ids, default=None)
            else ("revisit", max(matching_ids))
        )
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_ref,
            )
        )
    with settings(spark, LARGE_DATA_SPARK_CONF):
        assert_same_rows(queries.archived_pages(spark, str(tmp_path)), expected)


def test_empty_pages_table_returns_no_records(spark, tmp_path):
    append_to_table(tmp_path, PAGES, [])
    assert queries.archived_pages(spark, str(tmp_path)).collect() == []


def test_small_payloads_are_not_deduplicated(spark, tmp_path):
    pages_df = create_df(
        spark,
        PAGES.schema,
        [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")],
    )
    warc_date = datetime(2024, 5, 6, 12, tzinfo=timezone.utc)
    warc_writer.write_archives(
        add_clashing_columns(pages_df), str(tmp_path / "out"), 3, warc_date
    )
    content = b"".join(
        gzip.decompress(path.read_bytes()) for path in (tmp_path / "out").glob("*.gz")
    )
    assert (
        content.count(b"WARC-Type: response"),
        content.count(b"WARC-Type: revisit"),
    ) == (3, 1)
    assert content.count(b"WARC-Date: 2024-05-06T12:00:00Z\r\n") == 4
    assert content.count(b"\r\n\r\nabc\r\n\r\n") == 1


def test_normalize_writes_one_indexed_gzip_member_per_record(spark, tmp_path):
    blocks = [b"", random.Random(1).randbytes(2_500_000), make_warc_record(b"inner")]
    records = [
        make_warc_record(block, b"Note: folded\r\n over two lines\r\n")
        for block in blocks
    ]
    source = tmp_path / "in 100%"
    target = tmp_path / "out 100%"
    source.mkdir()
    (source / "crawl #1.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    for _ in range(2):
        manifest_df = warc.normalize_archives(spark, str(source), str(target))
        assert collect_tuples(manifest_df, "records", "error") == [(3, None)]

    archive_path, index_path = sorted(target.iterdir())
    compressed = archive_path.read_bytes()
    entries = [json.loads(line) for line in index_path.read_text().splitlines()]
    assert gzip.decompress(compressed) == b"".join(records)
    assert [
        gzip.decompress(compressed[entry["offset"] :][: entry["length"]])
        for entry in entries
    ] == records

    remaining_df = warc.read_records(
        warc.read_index(spark, str(target)).filter("offset > 0"), str(target)
    ).orderBy("offset")
    assert values(remaining_df, "payload") == blocks[1:]
    assert remaining_df.first().headers["note"] == "folded over two lines"


def test_normalize_keeps_records_preceding_corruption(spark, tmp_path):
    valid_record = make_warc_record(b"sound")
    archives = {
        "cut": gzip.compress(
            valid_record + make_warc_record(random.Random(2).randbytes(90_000))
        )[:-500],
        "empty": gzip.compress(b""),
        "junk": gzip.compress(valid_record + b"no record"),
        "members": gzip.compress(valid_record) * 2,
        "plain": valid_record,
        "short": gzip.compress(
            valid_record + make_warc_record(b"too long").replace(b": 8", b": 3")
        ),
    }
    for name, content in archives.items():
        (tmp_path / "in" / name).mkdir(parents=True)
        (tmp_path / "in" / name / "same-name.warc.gz").write_bytes(content)
    manifest_df = warc.normalize_archives(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    ).orderBy("source")
    outcomes = [(row.records, row.error is not None) for row in manifest_df.collect()]
    assert outcomes == [
        (1, True),
        (0, False),
        (1, True),
        (2, False),
        (0, True),
        (1, True),
    ]
    assert warc.read_index(spark, str(tmp_path / "out")).count() == 5
