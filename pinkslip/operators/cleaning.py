"""Individual cleaning transformations and the two pipelines built from them.

The pipelines differ intentionally. The analysis pipeline deduplicates rows, keeps events with a missing date or
headcount, and trims strings. The reporting pipeline keeps every input row that has both and does not trim strings.
"""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinkslip.functions.dates import format_month, parse_date
from pinkslip.functions.numbers import finite_or_null, parse_number, truncate
from pinkslip.functions.rows import named
from pinkslip.functions.text import WHITE_SPACE, strip
from pinkslip.scaling.reuse import with_columns_once
from pinkslip.schemas import (
    CATEGORY_COLUMNS,
    METRIC_COLUMNS,
    FUNDS_IN_MILLIONS,
    UNKNOWN,
)


def drop_duplicate_rows(rows: DataFrame) -> DataFrame:
    """Deduplicate rows on all columns, treating nulls as equal."""
    return rows.distinct()


def count_copies(rows: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count in ``copies``."""
    return rows.groupBy(*map(named, rows.columns)).agg(F.count("*").alias("copies"))


def drop_all_null(
    rows: DataFrame, columns: Sequence[str] = METRIC_COLUMNS
) -> DataFrame:
    """Drop rows where all of the given columns are null."""
    return rows.filter(~all_null(columns))


def all_null(columns: Sequence[str] = METRIC_COLUMNS) -> Column:
    """Return a predicate that all given columns are null. Unlike ``dropna``, it supports Parquet pushdown."""
    condition = F.lit(True)
    for name in columns:
        condition &= named(name).isNull()
    return condition


def require_not_null(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows where any of the given columns is null."""
    for name in columns:
        rows = rows.filter(named(name).isNotNull())
    return rows


def fill_categories(
    rows: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS, value: str = UNKNOWN
) -> DataFrame:
    """Fill nulls in categorical columns. Blank strings are preserved and missing columns are skipped."""
    return _fill_nulls(rows, columns, value)


def fill_numeric(
    rows: DataFrame, columns: Sequence[str], value: float = 0
) -> DataFrame:
    """Fill nulls in numeric columns. Missing columns are skipped."""
    return _fill_nulls(rows, columns, value)


def _fill_nulls(
    rows: DataFrame, columns: Sequence[str], value: str | float
) -> DataFrame:
    return rows.withColumns(
        {
            name: F.coalesce(named(name), F.lit(value))
            for name in _existing_columns(rows, columns)
        }
    )


def _existing_columns(rows: DataFrame, columns: Sequence[str]) -> list[str]:
    return [name for name in columns if name in rows.columns]


def _string_columns(rows: DataFrame) -> list[str]:
    return [name for name, dtype in rows.dtypes if dtype == "string"]


def parse_dates(
    rows: DataFrame, column: str = "date", other_formats: Sequence[str] = ()
) -> DataFrame:
    """Convert a column to timestamps. Invalid date strings become null and their rows are kept."""
    if column not in _string_columns(rows):
        return rows.withColumn(column, named(column).cast("timestamp_ntz"))
    return with_columns_once(rows, {column: parse_date(named(column), other_formats)})


def strip_strings(rows: DataFrame) -> DataFrame:
    """Trim leading and trailing whitespace from every string column."""
    return rows.withColumns(
        {name: strip(named(name)) for name in _string_columns(rows)}
    )


def normalize_headers(rows: DataFrame) -> DataFrame:
    """Trim and lowercase column names and replace spaces with underscores."""
    names = [name.strip(WHITE_SPACE).lower().replace(" ", "_") for name in rows.columns]
    duplicate_names = sorted(
        name for name, count in Counter(names).items() if count > 1
    )
    if duplicate_names:
        raise ValueError(f"several columns would be named {', '.join(duplicate_names)}")
    return rows.toDF(*names)


def coerce_numeric(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast columns to double. Invalid or non-finite values become null, and missing columns are skipped."""
    string_columns = _string_columns(rows)
    return rows.withColumns(
        {
            name: (
                parse_number(named(name))
                if name in string_columns
                else finite_or_null(named(name).cast("double"))
            )
            for name in _existing_columns(rows, columns)
        }
    )


def truncate_to_int(rows: DataFrame, column: str = "total_laid_off") -> DataFrame:
    """Truncate a column toward zero. Values outside the 64-bit integer range become null."""
    return rows.withColumn(column, truncate(named(column)))


def add_calendar(rows: DataFrame, column: str = "date") -> DataFrame:
    """Add a numeric ``year`` column, plus ``month`` and ``year_month``, both formatted as ``yyyy-MM``."""
    month = format_month(named(column))
    return rows.withColumns(
        {"year": F.year(named(column)), "month": month, "year_month": month}
    )


def select_existing(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the given columns in the order listed, skipping any that are missing."""
    return rows.select(*map(named, _existing_columns(rows, columns)))


def _rename_unless_present(rows: DataFrame, other_name: str, name: str) -> DataFrame:
    return rows if name in rows.columns else rows.withColumnRenamed(other_name, name)


def standardize_for_analysis(
    deduplicated_df: DataFrame, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Apply the analysis pipeline steps that follow deduplication. They are stateless and need no shuffle."""
    return (
        drop_all_null(deduplicated_df)
        .transform(_rename_unless_present, FUNDS_IN_MILLIONS, "funds_raised")
        .transform(fill_categories)
        .transform(fill_numeric, ["funds_raised"])
        .transform(parse_dates, other_formats=date_formats)
        .transform(strip_strings)
    )


def clean_for_analysis(
    raw_df: DataFrame, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Run the analysis pipeline: deduplicate, drop rows with no metrics, fill nulls, parse dates and trim strings.

    Trimming runs last, so rows that differ only in padding are both kept, padded dates parse to null, and blank
    categories become empty strings rather than ``Unknown``.
    """
    return standardize_for_analysis(drop_duplicate_rows(raw_df), date_formats)


def clean_for_reporting(
    raw_df: DataFrame, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Run the reporting pipeline: require a headcount and a date, truncate headcounts and add calendar columns.

    Rows are not deduplicated or trimmed, so the pipeline needs no shuffle and also supports streaming. A headcount
    outside the 64-bit integer range becomes null, but its row is kept and counts as an event.
    """
    return (
        normalize_headers(raw_df)
        # Filter on the source columns before casting so the predicate can be pushed down to the scan.
        .transform(require_not_null, ["total_laid_off", "date"])
        .transform(_rename_unless_present, "funds_raised", FUNDS_IN_MILLIONS)
        .transform(coerce_numeric, [*METRIC_COLUMNS, FUNDS_IN_MILLIONS])
        .transform(parse_dates, other_formats=date_formats)
        .transform(require_not_null, ["total_laid_off", "date"])
        .transform(truncate_to_int)
        .transform(add_calendar)
        .transform(fill_categories)
    )
