"""Split CSV files into a header and complete, unparsed records.

Lines end in LF, CRLF or CR, and the first non-blank line is the header. A line that leaves a quoted field open
starts a multiline *span*. If a later line closes the record with valid quoting, the span is one record, regardless of
length. Otherwise the opening line becomes its own record, rejected downstream, and reading resumes on the next line.

Spark's ``multiLine`` reader uses a single task per file. This module instead reads files as lines, in blocks of the
usual split size. The first pass encodes the lines that can open, close or invalidate a span as integer *marks*, and
derives the spans from them. The second pass shuffles only lines within spans; the rest go directly to the parser.
A gzip file, or a file without any LF, is read as a single block.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from pinkslip.functions.cells import (
    ends_inside_quotes,
    has_unpaired_quote,
    is_well_formed,
)
from pinkslip.functions.text import strip
from pinkslip.scaling.joins import fits_broadcast, join_lookup
from pinkslip.scaling.reuse import checkpoint_reliably

CSV_GLOB = "*.[cC][sS][vV]{,.gz,.bz2}"

# Line number of a span fragment; null for a complete record. The spaces prevent collisions with normalized headers.
SPAN_LINE_COLUMN = "line in span"

# Blocks are summarized in chunks of 2 ** 20 lines, and spans are bucketed into pages of 2 ** 6 lines for lookup.
_CHUNK_BITS, _PAGE_BITS = 20, 6
_CHUNK_KEYS = ["file_id", "block", "chunk"]

# A mark is its line's ``order`` * 4 plus these bit flags. A mark with neither flag invalidates an open span.
_OPENS, _CLOSES = 2, 1

_MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"


def list_csv_files(
    spark: SparkSession, paths: Sequence[str], glob: str = CSV_GLOB
) -> DataFrame:
    """Recursively list the ``file_id``, ``path`` and ``received_at`` of matching files without reading them."""
    files = spark.read.load(
        list(paths), "binaryFile", pathGlobFilter=glob, recursiveFileLookup=True
    )
    return files.select(
        _file_id(),
        "path",
        F.col("modificationTime").cast("timestamp_ntz").alias("received_at"),
    )


def scan_csv_files(
    spark: SparkSession,
    paths: Sequence[str],
    is_valid_header: Callable[[Column], Column],
    glob: str = CSV_GLOB,
) -> tuple[DataFrame, DataFrame, DataFrame | None]:
    """Recursively scan the files whose names match ``glob`` and return ``(files, records, fragments)``.

    ``file_id`` is a hash of the file path, and ``record_id`` is the line number on which the record starts. A blank
    file has an empty ``header_line``. If a header fails ``is_valid_header``, ``header_line`` is null and that line
    becomes the file's first record. Raises ``FileNotFoundError`` if no files match, so that a mistyped path is not
    mistaken for an empty delivery.

    If there are spans, evaluating ``records`` scans the files twice: once for lines within spans and once for the
    rest. ``fragments`` holds the same data but needs only one scan, because it leaves each span as one row per line
    for :func:`assemble_multiline_records`. It is None if there are no spans.
    """
    listing = list_csv_files(spark, paths, glob)
    # ``take`` stops at the first file, whereas ``isEmpty`` launches a task for every split.
    if not listing.take(1):
        raise FileNotFoundError(f"no CSV files in {', '.join(paths)}")
    # Both passes must use identical file splits, even if executors are added or removed in between.
    spark.conf.set(
        _MIN_PARTITIONS_CONF,
        spark.conf.get(_MIN_PARTITIONS_CONF, None)
        or spark.sparkContext.defaultParallelism,
    )
    lines = _extract_lines(
        spark.read.text(
            list(paths), lineSep="\n", pathGlobFilter=glob, recursiveFileLookup=True
        )
    )
    summaries = checkpoint_reliably(_summarize_chunks(lines))
    chunks = checkpoint_reliably(_compute_chunk_offsets(summaries, is_valid_header))

    header = (
        F.when(F.col("header").isNull(), "")
        .when(F.col("usable"), F.col("header"))
        .alias("header_line")
    )
    with_headers = listing.join(
        chunks.select("file_id", "header", "usable").distinct(), "file_id", "left"
    )
    files = checkpoint_reliably(
        with_headers.select(
            "file_id", F.col("path").alias("file_name"), header, "received_at"
        )
    )
    return files, *_build_records(
        lines, chunks, checkpoint_reliably(_find_multiline_spans(summaries, chunks))
    )


def assemble_multiline_records(fragments: DataFrame) -> DataFrame:
    """Reassemble multiline records from the fragments with a non-null ``SPAN_LINE_COLUMN``."""
    sorted_lines = F.sort_array(
        F.collect_list(F.struct(SPAN_LINE_COLUMN, "record_text"))
    )
    return (
        fragments.filter(F.col(SPAN_LINE_COLUMN).isNotNull())
        .groupBy("record_id", "file_id")
        .agg(F.array_join(sorted_lines["record_text"], "").alias("record_text"))
    )


def _file_id() -> Column:
    return F.xxhash64("_metadata.file_path").alias("file_id")


def _file_window() -> WindowSpec:
    return Window.partitionBy("file_id").orderBy("block", "chunk")


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _extract_lines(text_df: DataFrame) -> DataFrame:
    """Extract each line's ``text`` and ``ending``. ``order`` is consecutive within a block, as one task reads it."""
    value = F.col("value")
    ends_in_cr = F.col("value").endswith("\r")
    split_df = text_df.select(
        _file_id(),
        F.col("_metadata.file_block_start").alias("block"),
        F.when(ends_in_cr, "\r\n").otherwise("\n").alias("last_ending"),
        F.when(value.contains("\r"), F.split(value, "\r"))
        .otherwise(F.array(value))
        .alias("parts"),
        ends_in_cr.cast("int").alias("surplus"),
    )
    with_counts = split_df.withColumn("count", F.size("parts") - F.col("surplus"))
    lines = with_counts.select(
        "*", F.posexplode(F.slice("parts", 1, "count")).alias("place", "text")
    )
    ending = (
        F.when(F.col("place") + 1 < F.col("count"), "\r")
        .otherwise(F.col("last_ending"))
        .alias("ending")
    )
    indexed_lines = lines.select(
        "file_id",
        "block",
        "text",
        ending,
        F.monotonically_increasing_id().alias("order"),
    )
    return indexed_lines.withColumn("chunk", F.shiftright("order", _CHUNK_BITS))


def _has_flag(mark: Column, flag: int) -> Column:
    return mark.bitwiseAND(flag) != 0


def _is_open_after(was_open: Column, mark: Column) -> Column:
    return _has_flag(mark, _OPENS) & ~(was_open & _has_flag(mark, _CLOSES))


def _summarize_chunks(lines: DataFrame) -> DataFrame:
    """Return each chunk's line count, first non-blank line and the ``marks`` that can affect a span."""
    text, order = F.col("text"), F.col("order")
    continuation = F.concat(F.lit('"'), text)
    flags = (
        ends_inside_quotes(text).cast("int") * _OPENS
        + is_well_formed(continuation).cast("int") * _CLOSES
    )
    mark_flags = F.when(has_unpaired_quote(text), flags).when(
        ~ends_inside_quotes(continuation), 0
    )
    non_blank_order = F.when(strip(text) != "", order)
    marked = lines.withColumns(
        {
            "mark": F.when(text.contains('"'), order * 4 + mark_flags),
            "filled": non_blank_order,
        }
    )
    summaries = marked.groupBy(*_CHUNK_KEYS).agg(
        F.count("*").alias("lines"),
        F.min(order).alias("first"),
        F.min("filled").alias("filled"),
        F.min_by(text, "filled").alias("filled_text"),
        F.sort_array(F.collect_list("mark")).alias("marks"),
    )

    def can_affect_span(mark: Column, index: Column) -> Column:
        return (
            _has_flag(mark, _OPENS | _CLOSES)
            | (index == 0)
            | _has_flag(F.get("marks", index - 1), _OPENS)
        )

    return summaries.withColumn("marks", F.filter("marks", can_affect_span))


def _with_quote_state(
    transitions: DataFrame, window: WindowSpec, initial_state: Column
) -> DataFrame:
    """Set ``was_open`` to whether a span is open before each state transition.

    ``if_closed`` and ``if_open`` give the next state for each prior state. A transition either sets, preserves or
    toggles the state, so the state follows from the last transition that set it and the number of toggles since.
    """
    if_closed = F.col("if_closed")
    if_open = F.col("if_open")
    flips = F.col("flips")
    with_flips = transitions.withColumn(
        "flips", F.count_if(if_closed & ~if_open).over(_preceding_rows(window))
    )
    last_reset = F.last(
        F.when(if_closed == if_open, if_closed.cast("int") + flips), True
    ).over(_preceding_rows(window))
    return with_flips.withColumn(
        "was_open", (F.coalesce(last_reset, initial_state.cast("int")) + flips) % 2 == 1
    )


def _compute_chunk_offsets(
    summaries: DataFrame, is_valid_header: Callable[[Column], Column]
) -> DataFrame:
    """Compute each chunk's line offset, initial quote state and file header. Line numbers are ``order + shift``."""
    transition_cols = {
        "if_closed": F.aggregate("marks", F.lit(False), _is_open_after),
        "if_open": F.aggregate("marks", F.lit(True), _is_open_after),
        "last_marked": F.shiftright(F.array_max("marks"), 2),
    }
    chunks = _with_quote_state(
        summaries.withColumns(transition_cols).drop("marks"),
        _file_window(),
        F.lit(False),
    )
    offset = F.col("shift")
    full_window = _file_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    context_cols = {
        "marked_before": F.max(F.col("last_marked") + offset).over(
            _preceding_rows(_file_window())
        ),
        "header_at": F.min(F.col("filled") + offset).over(full_window),
        "header": F.first("filled_text", True).over(full_window),
    }
    with_offsets = chunks.withColumn(
        "shift",
        F.sum("lines").over(_file_window()) - F.col("lines") - F.col("first") + 1,
    )
    return with_offsets.withColumns(context_cols).withColumn(
        "usable", is_valid_header(F.col("header")).eqNullSafe(True)
    )


def _find_multiline_spans(summaries: DataFrame, chunks: DataFrame) -> DataFrame:
    """Return the ``start`` and ``end`` line of each multiline record, with the chunk in which it ends."""
    mark, line = F.col("mark"), F.col("line")
    chunk_marks = summaries.select(*_CHUNK_KEYS, "marks").join(chunks, _CHUNK_KEYS)
    marks = chunk_marks.select(
        *_CHUNK_KEYS,
        "shift",
        "was_open",
        "marked_before",
        F.explode("marks").alias("mark"),
    )
    transition_cols = {
        "if_closed": _is_open_after(F.lit(False), mark),
        "if_open": _is_open_after(F.lit(True), mark),
    }
    chunk_window = Window.partitionBy(*_CHUNK_KEYS).orderBy(mark)
    return (
        _with_quote_state(
            marks.withColumns(transition_cols), chunk_window, F.col("was_open")
        )
        .withColumn("line", F.shiftright(mark, 2) + F.col("shift"))
        .withColumn(
            "start", F.coalesce(F.lag(line).over(chunk_window), "marked_before")
        )
        .filter(F.col("was_open") & _has_flag(mark, _CLOSES))
        .select(*_CHUNK_KEYS, "start", line.alias("end"))
    )


def _build_line_numbering(chunks: DataFrame) -> DataFrame:
    """Return the per-chunk offsets needed to number lines and skip the header."""
    records_from = F.col("header_at") + F.col("usable").cast("int")
    return chunks.select(
        *_CHUNK_KEYS, "first", "lines", "shift", records_from.alias("records_from")
    )


def _with_has_spans(numbering: DataFrame, spans: DataFrame) -> DataFrame:
    first_line = F.col("first") + F.col("shift")
    reverse_window = Window.partitionBy("file_id").orderBy(
        F.desc("block"), F.desc("chunk")
    )
    span_starts = spans.groupBy(*_CHUNK_KEYS).agg(F.min("start").alias("start"))
    has_spans = (
        F.min("start").over(reverse_window) < first_line + F.col("lines")
    ).eqNullSafe(True)
    return (
        numbering.join(span_starts, _CHUNK_KEYS, "left")
        .withColumn("has_spans", has_spans)
        .drop("start")
    )


def _number_data_lines(lines: DataFrame, numbering: DataFrame) -> DataFrame:
    """Return the lines after the header, each with its ``line`` number and its chunk's numbering columns."""
    is_in_range = (F.col("order") - F.col("first")).between(0, F.col("lines") - 1)
    input_changed_error = F.raise_error(
        "the CSV files or their split size changed while they were read"
    )
    line = F.when(is_in_range, F.col("order") + F.col("shift")).otherwise(
        input_changed_error
    )
    numbered = join_lookup(lines, numbering, _CHUNK_KEYS, "left").withColumn(
        "line", line
    )
    # Without the coalesce, Spark could optimize this to an inner join and drop the lines that should raise.
    return numbered.filter(
        F.col("line") >= F.coalesce("records_from", F.col("line") + 1)
    )


def _build_records(
    lines: DataFrame, chunks: DataFrame, spans: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    line, text = F.col("line"), F.col("text")
    numbering = _build_line_numbering(chunks)

    def to_records(single_lines: DataFrame) -> DataFrame:
        return single_lines.select(
            line.alias("record_id"), "file_id", text.alias("record_text")
        )

    if not spans.take(1):
        return to_records(_number_data_lines(lines, numbering)), None
    page = F.explode(
        F.sequence(F.shiftright("start", _PAGE_BITS), F.shiftright("end", _PAGE_BITS))
    )
    spans_by_page = spans.withColumn("page", page).groupBy("file_id", "page")
    pages = checkpoint_reliably(
        spans_by_page.agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    )
    can_broadcast = fits_broadcast(pages)
    # A broadcast join shuffles no lines, so there is no need to find the chunks without spans and read them separately.
    numbered = _number_data_lines(
        lines,
        (
            numbering
            if can_broadcast
            else checkpoint_reliably(_with_has_spans(numbering, spans))
        ),
    )
    needs_lookup = F.lit(True) if can_broadcast else F.col("has_spans")
    paged_lines = numbered.filter(needs_lookup).withColumn(
        "page", F.shiftright(line, _PAGE_BITS)
    )
    enclosing_span = F.get(
        F.filter("spans", lambda span: line.between(span.start, span.end)), 0
    )
    joined = join_lookup(
        paged_lines, pages, ["file_id", "page"], "left", can_broadcast
    ).withColumn("span", enclosing_span)

    passthrough = to_records(numbered.filter(~needs_lookup))
    in_span = F.col("span").isNotNull()
    fragments = joined.select(
        F.coalesce("span.start", line).alias("record_id"),
        "file_id",
        F.when(line < F.col("span.end"), F.concat(text, "ending"))
        .otherwise(text)
        .alias("record_text"),
        F.when(in_span, line).alias(SPAN_LINE_COLUMN),
    )
    records = passthrough.union(to_records(joined.filter(~in_span))).union(
        assemble_multiline_records(fragments)
    )
    return records, passthrough.unionByName(fragments, allowMissingColumns=True)
