"""UTC timestamp handling that is independent of the session time zone.

Timestamps are `TIMESTAMP_NTZ` values interpreted as UTC. Built-ins such as `date_trunc` and `unix_timestamp`
would convert them through the session time zone, so this module uses interval arithmetic instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    floor,
    left,
    length,
    lit,
    make_dt_interval,
    month,
    substring,
    substring_index,
    trunc,
    when,
    year,
)

MINUTE, HOUR, DAY = 60, 3_600, 86_400

# The service's ISO 8601 format: a date, optionally followed by a time with an optional UTC offset.
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"(?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d{1,6})?)?"
_ZONE = r"(?:Z|[+-](?:(?:0\d|1[0-3]):[0-5]\d|14:00))"
_TIMESTAMP_PATTERN = rf"\A{_DATE}(?:[T ]{_TIME}{_ZONE}?)?\z"


def parse_utc(text: Column) -> Column:
    """Parse `text` into a UTC timestamp, or null if it is malformed. Values without an offset are treated as UTC."""
    sign = substring(text, -6, 1)
    has_offset = sign.isin("+", "-") & (substring(text, -3, 1) == ":")
    offset_minutes = substring(text, -5, 2).try_cast("int") * 60 + substring(
        text, -2, 2
    ).try_cast("int")
    offset = when(sign == "-", -offset_minutes).otherwise(offset_minutes) * seconds(
        MINUTE
    )
    adjusted_ts = left(text, length(text) - 6).try_cast("timestamp_ntz") - offset
    unadjusted_ts = substring_index(text, "Z", 1).try_cast("timestamp_ntz")
    return when(
        text.rlike(_TIMESTAMP_PATTERN),
        when(has_offset, adjusted_ts).otherwise(unadjusted_ts),
    )


def seconds(count: int) -> Column:
    """Return an interval of `count` seconds."""
    return make_dt_interval(secs=lit(count))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from `start` to `end`."""
    return (end - start).cast("long")


def time_bucket(time: Column, width_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket that contains `time`."""
    return floor(_interval_since_origin(time).cast("long") / width_seconds)


def as_microseconds(time: Column) -> Column:
    """Convert `time` to integer microseconds since 0001-01-01, preserving sort order."""
    return (_interval_since_origin(time).cast("decimal(18, 6)") * 1_000_000).cast(
        "long"
    )


def _interval_since_origin(time: Column) -> Column:
    return time - lit("0001-01-01").cast("timestamp_ntz")


def month_start(time: Column) -> Column:
    """Truncate `time` to the first day of its month."""
    return trunc(time.cast("date"), "month")


def send_month(sent_raw: Column) -> Column:
    """Return the first day of the UTC month of a campaign's raw send timestamp, or null if it is malformed."""
    return month_start(parse_utc(sent_raw))


def calendar_months_between(start: Column, end: Column) -> Column:
    """Return the number of calendar months from `start` to `end`, ignoring the day of the month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)
