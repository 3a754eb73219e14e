"""Strict parsing of CSV records into fields (RFC 4180).

Spark's ``from_csv`` silently repairs stray and unclosed quotes. Ingestion needs to detect them instead, because
they indicate a record that was corrupted or truncated in transit.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholders that spreadsheets and data tools write for missing values.
MISSING_VALUE_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long records.
_QUOTED_CONTENT = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:"{_QUOTED_CONTENT}"|[^",]*+)'
_WELL_FORMED_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_UNTERMINATED_RECORD = rf'\A(?:{_FIELD},)*+"{_QUOTED_CONTENT}\z'
_FIELD_CONTENT = rf'"?+((?<="){_QUOTED_CONTENT}|[^",]*+)"?+,'


def is_well_formed(record: Column) -> Column:
    """Check whether the text is a complete, correctly quoted CSV record."""
    return record.rlike(_WELL_FORMED_RECORD)


def split_record(record: Column) -> Column:
    """Split a record into fields and strip their enclosing quotes. Return null if the quoting is invalid."""
    extracted_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_FIELD_CONTENT)
    )
    return F.when(~record.contains('"'), F.split(record, ",")).when(
        is_well_formed(record), extracted_fields
    )


def parse_cell_values(fields: Iterable[Column]) -> list[Column]:
    """Unescape quotes in the fields from :func:`split_record` and convert missing-value tokens to null."""
    null_tokens = F.lit(list(MISSING_VALUE_TOKENS))
    escaped_quote = F.lit('""')
    quote = F.lit('"')
    return [
        F.when(
            ~F.array_contains(null_tokens, field),
            F.replace(field, escaped_quote, quote),
        )
        for field in fields
    ]


def has_unpaired_quote(line: Column) -> Column:
    """Check whether the line has an odd number of quotes, which means it cannot be a complete record."""
    return (F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))) % 2 == 1


def ends_inside_quotes(line: Column) -> Column:
    """Check whether the line is a valid start of a multiline record, ending inside a quoted field."""
    return line.rlike(_UNTERMINATED_RECORD)
