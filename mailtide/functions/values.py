"""Column expressions for flags, ratios and missing values."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, try_divide, when


def flag(condition: Column) -> Column:
    """Return 1 where `condition` is true, otherwise 0."""
    return when(condition, 1).otherwise(0)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide `numerator` by `denominator`, returning null when `denominator` is 0."""
    return try_divide(numerator, denominator)


def ceil_div(dividend: Column, divisor: int) -> Column:
    """Divide a positive `dividend` by `divisor` and round up, using exact integer arithmetic."""
    return call_function("div", dividend - 1, lit(divisor)) + 1


def count_or_null(count: Column) -> Column:
    """Return an event's count, treating zero as unknown (null)."""
    return when(count != 0, count)


def link_or_default(link: Column, missing: str | None = None) -> Column:
    """Return an event's link, or `missing` if it is null or empty."""
    return when(link != "", link).otherwise(lit(missing))
