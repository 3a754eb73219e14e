"""Parse delivered CSV files into one typed event table, using each file's own header.

A delivery consists of two tables: the *files* with their header lines, and their unparsed *records*. It is read
either from a directory of CSV files or from Parquet landing tables in a data directory.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pinkslip import schemas
from pinkslip.functions.cells import parse_cell_values, split_record
from pinkslip.functions.dates import parse_date
from pinkslip.functions.numbers import parse_number
from pinkslip.functions.rows import named
from pinkslip.functions.text import column_name
from pinkslip.scaling.concurrency import repartition_to_cores
from pinkslip.scaling.joins import fits_broadcast, join_lookup
from pinkslip.scaling.reuse import cached, checkpoint_reliably, with_columns_once
from pinkslip.sources import filesystem
from pinkslip.sources.csv_folder import (
    CSV_GLOB,
    SPAN_LINE_COLUMN,
    assemble_multiline_records,
    list_csv_files,
    scan_csv_files,
)
from pinkslip.sources.tables import DELIVERED_FILES, DELIVERED_RECORDS

_VALIDATION_COLUMNS = ("reject_reason", "record_text", "junk_numbers")

# Columns created by the reader or by downstream steps.
_RESERVED_NAMES = {
    *_VALIDATION_COLUMNS,
    *schemas.RECORDS.names,
    *schemas.EVENTS.names,
    *schemas.MART_FACT.names,
    "_once",
}

# Disambiguates a source column that has a reserved name. Normalized header names never contain spaces.
_RAW_COLUMN_SUFFIX = " as delivered"

# More extra columns than this almost certainly indicates malformed headers.
_MAX_EXTRA_COLUMNS = 1_000


@dataclass(frozen=True)
class Delivery:
    """Source files and their records, conforming to ``schemas.FILES`` and ``schemas.RECORDS``.

    For CSV files with quoted line breaks, ``pieces`` also holds the records as fragments; see :func:`scan_csv_files`.
    """

    files: DataFrame
    records: DataFrame
    pieces: DataFrame | None = None

    def unusable_files(self) -> DataFrame:
        """Return the CSV files whose header has invalid quoting or no event column, e.g. due to another delimiter."""
        return self.files.filter(F.col("header_line").isNull())


def _normalize_header_cells(cells: Column) -> Column:
    def normalize(raw_name: Column) -> Column:
        name = column_name(F.replace(raw_name, F.lit('""'), F.lit('"')))
        return F.when(name == schemas.FUNDS_IN_MILLIONS, "funds_raised").otherwise(name)

    return F.transform(cells, normalize)


def _parse_file_header() -> Column:
    header = F.col("header_line")
    return _normalize_header_cells(
        F.coalesce(split_record(header), F.split(header, ","))
    )


def _scan(spark: SparkSession, paths: Sequence[str], glob: str = CSV_GLOB) -> Delivery:
    def is_valid_header(header: Column) -> Column:
        return F.arrays_overlap(
            _normalize_header_cells(split_record(header)), F.lit(schemas.EVENTS.names)
        )

    return Delivery(*scan_csv_files(spark, paths, is_valid_header, glob))


def _has_landing_tables(spark: SparkSession, folder: str) -> bool:
    return filesystem.exists(spark, DELIVERED_RECORDS.path(folder))


def open_delivery(spark: SparkSession, folder: str) -> Delivery:
    """Read a delivery from the landing tables in ``folder`` if they exist, otherwise from its CSV files."""
    if _has_landing_tables(spark, folder):
        records = repartition_to_cores(
            DELIVERED_RECORDS.read(spark, folder), "record_id"
        )
        return Delivery(DELIVERED_FILES.read(spark, folder), records)
    return _scan(spark, [folder])


def open_new_files(
    spark: SparkSession,
    folder: str,
    known_files: DataFrame,
    is_due: Column,
    max_paths: int,
) -> Delivery | None:
    """Read the files that match ``is_due`` and whose ``file_id`` is not in ``known_files``, or return None if none do.

    For CSV input, only the first ``max_paths`` new files are opened, so call repeatedly until None is returned.
    For landing tables, all new files are returned at once, and the record scan is pruned to their ``file_id`` range.
    """
    if not _has_landing_tables(spark, folder):
        new_files = (
            list_csv_files(spark, [folder])
            .filter(is_due)
            .join(known_files, "file_id", "anti")
        )
        paths = [
            filesystem.escape_glob(row.path)
            for row in new_files.orderBy("received_at", "path").take(max_paths)
        ]
        return _scan(spark, paths) if paths else None
    delivery = open_delivery(spark, folder)
    files = checkpoint_reliably(
        delivery.files.filter(is_due).join(known_files, "file_id", "anti")
    )
    min_file_id, max_file_id = files.agg(F.min("file_id"), F.max("file_id")).first()
    if min_file_id is None:
        return None
    records = delivery.records.filter(
        F.col("file_id").between(min_file_id, max_file_id)
    )
    return Delivery(
        files, join_lookup(records, files.select("file_id"), ["file_id"], "semi")
    )


def header_columns(files: DataFrame) -> DataFrame:
    """Return one row per file and header column, with raw and normalized names, for comparing file layouts."""
    headers = files.select(
        "file_id",
        F.posexplode(F.split("header_line", ",")).alias("position", "raw_name"),
    )
    return headers.withColumn("column_name", column_name(F.col("raw_name")))


def list_extra_columns(delivery: Delivery) -> list[str]:
    """Return the distinct normalized header names that are not in the event schema, sorted by code point."""
    extra_headers = delivery.files.select(
        F.explode(
            F.array_except(_parse_file_header(), F.lit(["", *schemas.EVENTS.names]))
        )
    )
    names = sorted(
        row[0] for row in extra_headers.distinct().take(_MAX_EXTRA_COLUMNS + 1)
    )
    if len(names) > _MAX_EXTRA_COLUMNS:
        raise ValueError(
            f"the files have over {_MAX_EXTRA_COLUMNS} further columns; name those to be kept"
        )
    return names


def serialize_extra_columns(events: DataFrame) -> DataFrame:
    """Keep the event columns and serialize all other non-null values into ``further``, e.g. ``desk=a|notes=b``."""
    columns_by_header = {
        name.removesuffix(_RAW_COLUMN_SUFFIX): name
        for name in events.columns
        if name not in schemas.EVENTS.names
    }
    pairs = (
        F.concat(F.lit(f"{header}="), named(name))
        for header, name in sorted(columns_by_header.items())
    )
    return events.select(
        *schemas.EVENTS.names, F.concat_ws("|", *pairs).alias("further")
    )


def _resolve_column_positions(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each file's header ``width`` (0 if unusable) and the columns' positions as ``places`` (-1 if missing)."""
    positions = F.array(
        *(F.array_position("names", column).cast("int") - 1 for column in columns)
    )
    width = F.coalesce(F.array_size("names"), F.lit(0)).alias("width")
    return files.select("file_id", _parse_file_header().alias("names")).select(
        "file_id", width, positions.alias("places")
    )


def _read_cells(
    delivery: Delivery,
    header_names: Sequence[str],
    columns: Sequence[str],
    can_broadcast: bool | None = None,
) -> DataFrame:
    """Extract the ``header_names`` fields into string ``columns`` and set ``reject_reason`` on invalid records."""
    text, cells = F.col("record_text"), F.col("cells")
    is_complete = (
        F.col(SPAN_LINE_COLUMN).isNull()
        if SPAN_LINE_COLUMN in delivery.records.columns
        else F.lit(True)
    )
    reject_reason = (
        F.when(~is_complete, "part of a record")
        .when(F.col("width").isNull(), "unknown file")
        .when(F.col("width") == 0, "unusable header")
        .when(text == "", "empty record")
        .when(cells.isNull(), "broken quoting")
        .when(F.size(cells) > F.col("width"), "too many fields")
    )
    values = parse_cell_values(
        F.get(cells, F.col("places")[index]) for index in range(len(columns))
    )
    event_cols = dict(zip(columns, values, strict=True))
    extra_cols = {
        name: event_cols.pop(name)
        for name in list(event_cols)
        if name not in schemas.EVENTS.names
    }
    # Separate steps also keep each generated method small enough for the JVM to compile.
    extracted = (
        join_lookup(
            delivery.records,
            _resolve_column_positions(delivery.files, header_names),
            ["file_id"],
            "left",
            can_broadcast,
        )
        .transform(
            with_columns_once, {"cells": F.when(is_complete, split_record(text))}
        )
        .transform(with_columns_once, {"reject_reason": reject_reason, **event_cols})
    )
    return with_columns_once(extracted, extra_cols) if extra_cols else extracted


def parse_records(
    delivery: Delivery,
    extra_columns: Sequence[str] = (),
    can_broadcast: bool | None = None,
) -> DataFrame:
    """Return every record with its validation result and, if accepted, its typed event columns.

    Columns are matched by normalized header name, in any order; for duplicate names the first is used. Missing
    columns, missing-value tokens and unparseable numbers become null. Columns outside the event schema are ignored
    unless their normalized names are listed in ``extra_columns``, in which case they pass through as strings. An
    extra column that collides with a derived column gets a suffix, e.g. ``year`` becomes ``year as delivered``.

    A malformed record never fails the job. It gets a ``reject_reason`` and keeps its ``record_text``. The same
    applies to a span fragment, which also keeps its ``SPAN_LINE_COLUMN``. ``can_broadcast`` indicates whether the
    per-file column positions are small enough to broadcast, if known.
    """
    extra_aliases = [
        name + _RAW_COLUMN_SUFFIX if name in _RESERVED_NAMES else name
        for name in extra_columns
    ]
    columns = [*schemas.EVENTS.names, *extra_aliases]
    cells = _read_cells(
        delivery, [*schemas.EVENTS.names, *extra_columns], columns, can_broadcast
    )
    if SPAN_LINE_COLUMN in delivery.records.columns:
        columns.append(SPAN_LINE_COLUMN)
    numeric_cols = {name: parse_number(F.col(name)) for name in schemas.NUMERIC_COLUMNS}
    non_null_count = sum(
        F.col(name).isNotNull().cast("int") for name in schemas.NUMERIC_COLUMNS
    )
    typed = with_columns_once(cells, {"filled as text": non_null_count, **numeric_cols})
    return typed.select(
        "record_id",
        "file_id",
        "reject_reason",
        F.when(F.col("reject_reason").isNotNull(), F.col("record_text")).alias(
            "record_text"
        ),
        (F.col("filled as text") - non_null_count).alias("junk_numbers"),
        *map(named, columns),
    )


@contextmanager
def parsed_once(
    delivery: Delivery, extra_columns: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Yield the output of :func:`parse_records` from a single scan, cached for the duration of the ``with`` block.

    Single-line records are parsed and cached. Fragments of multiline records are cached as raw text, then
    reassembled and parsed from the cache to avoid rescanning the files.
    """
    if delivery.pieces is None:
        with cached(parse_records(delivery, extra_columns)) as parsed:
            yield parsed
        return
    can_broadcast = fits_broadcast(
        _resolve_column_positions(
            delivery.files, [*schemas.EVENTS.names, *extra_columns]
        )
    )
    with cached(
        parse_records(
            Delivery(delivery.files, delivery.pieces), extra_columns, can_broadcast
        )
    ) as fragments:
        multiline_records = checkpoint_reliably(
            parse_records(
                Delivery(delivery.files, assemble_multiline_records(fragments)),
                extra_columns,
                can_broadcast,
            )
        )
        yield fragments.filter(F.col(SPAN_LINE_COLUMN).isNull()).drop(
            SPAN_LINE_COLUMN
        ).union(multiline_records)


def filter_accepted_events(parsed: DataFrame) -> DataFrame:
    """Return the accepted events from the output of :func:`parse_records`, each with its ``record_id``."""
    return parsed.filter(F.col("reject_reason").isNull()).drop(
        "file_id", *_VALIDATION_COLUMNS
    )


def rejected(parsed: DataFrame) -> DataFrame:
    """Return the malformed records from the output of :func:`parse_records`, with their source, reason and raw text."""
    return parsed.filter(F.col("reject_reason").isNotNull()).select(
        *schemas.REJECTS.names
    )


def read_csv(
    spark: SparkSession,
    path: str,
    extra_columns: Sequence[str] = (),
    glob: str = CSV_GLOB,
) -> DataFrame:
    """Read raw events from a CSV file, or from the files in a directory whose names match ``glob``.

    This is a shortcut for ad hoc exploration. It drops malformed records, whereas the jobs retain them.
    """
    return filter_accepted_events(
        parse_records(_scan(spark, [path], glob), extra_columns)
    ).drop("record_id")


def delivery_quality(delivery: Delivery) -> DataFrame:
    """Count total and rejected records per file, plus unparseable numbers, invalid dates and usable rows in the rest.

    A row is usable if the reporting pipeline retains it.
    """
    parsed = with_columns_once(
        parse_records(delivery), {"dated": parse_date(F.col("date")).isNotNull()}
    )
    is_accepted = F.col("reject_reason").isNull()
    has_valid_date = F.col("dated")
    counts = parsed.groupBy("file_id").agg(
        F.count("*").alias("records"),
        F.count_if(~is_accepted).alias("rejected"),
        F.sum(F.when(is_accepted, F.col("junk_numbers"))).alias("junk_numbers"),
        F.count_if(is_accepted & F.col("date").isNotNull() & ~has_valid_date).alias(
            "bad_dates"
        ),
        F.count_if(
            is_accepted & has_valid_date & F.col("total_laid_off").isNotNull()
        ).alias("usable"),
    )
    return delivery.files.select("file_id").join(counts, "file_id", "left").fillna(0)


def profile_numeric_parsing(delivery: Delivery) -> DataFrame:
    """Return each distinct raw value per numeric column of accepted records, with its frequency and parsed value."""
    cells = _read_cells(
        delivery, schemas.NUMERIC_COLUMNS, schemas.NUMERIC_COLUMNS
    ).filter(F.col("reject_reason").isNull())
    raw_values = cells.unpivot(
        [], list(schemas.NUMERIC_COLUMNS), "column_name", "number_text"
    ).dropna()
    value_counts = raw_values.groupBy("column_name", "number_text").agg(
        F.count("*").alias("cell_count")
    )
    return value_counts.withColumn("parsed", parse_number(F.col("number_text")))
