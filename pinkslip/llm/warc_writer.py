"""Pages as WARC 1.1 records, in which a payload that repeats is stored only once."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinkslip.scaling.joins import join_lookup
from pinkslip.scaling.reuse import checkpoint_reliably

_CRLF = "\r\n"
_RECORD_ID = "<urn:page:%s:%s>"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# The digits that ``conv`` uses for base 32, and those of RFC 4648.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def sha1_hex_to_base32(sha1_hex: Column) -> Column:
    """A hexadecimal SHA-1 in the base 32 form that web archives use. Ten hex digits make eight of those."""
    groups = (
        F.lpad(F.conv(F.substring(sha1_hex, start, 10), 16, 32), 8, "0")
        for start in range(1, 40, 10)
    )
    return F.translate(F.concat(*groups), _CONV_DIGITS, _BASE32_DIGITS)


def extract_page_id(record_id: Column) -> Column:
    """The ``page_id`` in a record id that :func:`write_archives` gave out; null for any other."""
    return F.regexp_extract(record_id, _RECORD_ID % (r"(-?\d+)", r"\w+"), 1).try_cast(
        "long"
    )


def _format_header_block(first_line: str, values: dict[str, Column | str]) -> Column:
    """A first line, a line for each field whose value is not null, and the blank line that ends them."""
    lines = (
        F.concat(F.lit(f"{name}: "), F.lit(value)) for name, value in values.items()
    )
    return F.concat_ws(_CRLF, F.lit(first_line), *lines, F.lit(_CRLF))


def _build_records(pages: DataFrame, captured_at: datetime) -> DataFrame:
    is_revisit = F.col("original").isNotNull() & ~F.col("original").eqNullSafe(
        F.col("page_id")
    )
    http = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": F.octet_length("html"),
    }
    block = F.concat(
        _format_header_block("HTTP/1.1 200 OK", http),
        F.when(is_revisit, "").otherwise(F.col("html")),
    )
    url = F.replace(
        F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )
    header = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.format_string(_RECORD_ID, "page_id", "sha1"),
        "WARC-Date": f"{captured_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": F.coalesce(url, F.lit("about:blank")),
        "WARC-Payload-Digest": F.concat(
            F.lit("sha1:"), sha1_hex_to_base32(F.col("sha1"))
        ),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(
            is_revisit, F.format_string(_RECORD_ID, "original", "sha1")
        ),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": F.octet_length("block"),
    }
    return pages.withColumn("block", block).select(
        F.concat(_format_header_block("WARC/1.1", header), "block")
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Write a record for each row of ``page_id, url, html`` to a new folder, one gzip stream for each task.

    Of the pages with one payload of at least ``min_revisit_bytes``, that with the largest id is a ``response``, and
    the others ``revisit`` it. The texts are not shuffled as long as the repeated digests fit a broadcast.

    A null html is an empty payload, a null url is ``about:blank``, and a null id is smaller than any other. All
    copies of a response's row are responses. Other columns are ignored.
    """
    html = F.coalesce("html", F.lit(""))
    hashed = pages.select(
        "page_id", "url", html.alias("html"), F.sha1(html).alias("sha1")
    )
    large_enough = hashed.filter(F.octet_length("html") >= min_revisit_bytes)
    payloads = large_enough.groupBy("sha1").agg(
        F.max("page_id").alias("original"), F.count("*").alias("pages")
    )
    repeated = checkpoint_reliably(payloads.filter(F.col("pages") > 1).drop("pages"))
    records = _build_records(
        join_lookup(hashed, repeated, ["sha1"], "left"),
        captured_at or datetime.now(timezone.utc),
    )
    records.write.option("zlib.compress.level", "BEST_SPEED").text(
        folder, compression="gzip", lineSep=2 * _CRLF
    )
