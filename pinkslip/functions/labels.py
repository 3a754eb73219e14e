"""Number formatting for the report's KPI cards. Null input returns null."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def one_decimal(number: Column) -> Column:
    """Format to one decimal place without separators, rounding half away from zero: ``1234.25`` -> ``1234.3``."""
    return number.try_cast("decimal(38, 1)").cast("string")


def with_commas(number: Column) -> Column:
    """Format with thousands separators: ``1234567`` -> ``1,234,567``."""
    return F.format_number(number, 0)


def signed_one_decimal(number: Column) -> Column:
    """Format to one decimal place with the sign of the unrounded value: ``4.25`` -> ``+4.3``. Zero is unsigned."""
    sign = F.when(number > 0, "+").when(number < 0, "-").otherwise("")
    return F.concat(sign, one_decimal(F.abs(number)))
