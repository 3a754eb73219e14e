"""Number parsing, ratios and means that return null on invalid input instead of raising."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

Rounding = Callable[[Column, int], Column]

# The analysis pipeline rounds half away from zero; the reporting pipeline rounds half to even.
HALF_UP: Rounding = F.round
HALF_EVEN: Rounding = F.bround

_DECIMAL_NUMBER = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"


def finite_or_null(number: Column) -> Column:
    """Replace infinities and NaN (which Spark sorts above infinity) with null."""
    return F.when(F.abs(number) < float("inf"), number)


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a finite double, or return null. A plain cast would also accept ``12d``."""
    return finite_or_null(F.when(text.rlike(_DECIMAL_NUMBER), text).try_cast("double"))


def truncate(number: Column) -> Column:
    """Truncate toward zero, returning null if the result does not fit in a 64-bit integer."""
    return number.try_cast("long")


def clamp(number: Column, lower_bound: float, upper_bound: float) -> Column:
    """Clamp a number to the given bounds. The input must not be null."""
    return F.least(F.greatest(number, F.lit(lower_bound)), F.lit(upper_bound))


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero.

    Dividing last incurs only one floating-point error, so exact halves are preserved for later rounding.
    """
    return F.try_divide(part * 100.0, total)


def ratio_or_zero(dividend: Column, divisor: Column) -> Column:
    """Return the quotient, or 0 if the divisor is zero or null."""
    return F.when(divisor != 0, F.try_divide(dividend, divisor)).otherwise(0.0)


def exact_mean_sql(column: str, digits: int, rounding: str) -> str:
    """Build a SQL expression for a rounded mean that is independent of row order.

    Summing doubles can put a mean on either side of a rounding tie from run to run, so values are summed as
    decimals. A group falls back to doubles only if a value or its sum overflows the decimal type (1e20 or
    more). ``rounding`` is the SQL function name, ``round`` or ``bround``.
    """
    decimal_value = f"try_cast({column} AS DECIMAL(38, 18))"
    exact_mean = (
        f"{rounding}(try_divide(try_sum({decimal_value}), count({column})), {digits})"
    )
    exact_mean_or_null = (
        f"if(count({decimal_value}) = count({column}), double({exact_mean}), NULL)"
    )
    return f"coalesce({exact_mean_or_null}, {rounding}(avg({column}), {digits}))"
