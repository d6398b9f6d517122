"""Date ranges used to request per-contact statistics."""

import json
from collections.abc import Sequence
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    col,
    date_add,
    from_json,
    inline,
    lit,
    sequence,
    struct,
    transform,
)

PERIOD_DAYS = 90


class Period(NamedTuple):
    """An inclusive date range."""

    start_date: date
    end_date: date

    def holds(self, timestamp: Column) -> Column:
        """Return whether the UTC date of `timestamp` falls within the period."""
        return timestamp.cast("date").between(self.start_date, self.end_date)

    def days(self) -> Column:
        """Return an array column of all dates in the period."""
        offsets = sequence(lit(0), lit((self.end_date - self.start_date).days))
        return transform(offsets, lambda offset: date_add(lit(self.start_date), offset))


# Default request periods, with inclusive start and end dates.
DEFAULT_PERIODS = (
    Period(date(2022, 1, 1), date(2022, 3, 31)),
    Period(date(2022, 4, 1), date(2022, 6, 29)),
    Period(date(2022, 6, 30), date(2022, 9, 28)),
    Period(date(2022, 9, 29), date(2022, 12, 28)),
    Period(date(2022, 12, 29), date(2023, 3, 12)),
)

EXTRACTED_SPAN = Period(DEFAULT_PERIODS[0].start_date, DEFAULT_PERIODS[-1].end_date)


def split_into_periods(date_range: Period, days: int = PERIOD_DAYS) -> list[Period]:
    """Split `date_range` into consecutive periods of `days` days. The last period may be shorter."""
    offsets = range(0, (date_range.end_date - date_range.start_date).days + 1, days)
    start_dates = [date_range.start_date + timedelta(offset) for offset in offsets]
    return [
        Period(start, min(start + timedelta(days - 1), date_range.end_date))
        for start in start_dates
    ]


def collect_periods(periods_df: DataFrame) -> list[Period]:
    """Collect periods to the driver, earliest first. Start dates are unique, so the result stays small."""
    return sorted(
        Period(*row) for row in periods_df.select("start_date", "end_date").collect()
    )


def create_periods_df(spark: SparkSession, periods: Sequence[Period]) -> DataFrame:
    """Create a DataFrame with one row per period."""
    return explode_periods(spark.range(1, numPartitions=1).drop("id"), periods)


def _periods_literal(periods: Sequence[Period]) -> Column:
    """Encode any number of periods as a single array literal."""
    periods_json = json.dumps(
        [Period(*period)._asdict() for period in periods], default=date.isoformat
    )
    return from_json(
        lit(periods_json), "array<struct<start_date: date, end_date: date>>"
    )


def explode_periods(df: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Repeat each row once per period, adding `start_date` and `end_date` without a shuffle."""
    return df.select("*", inline(_periods_literal(periods)))


def matches_any_period(periods: Sequence[Period]) -> Column:
    """Return whether a row's `start_date` and `end_date` exactly match one of `periods`."""
    starts = [period.start_date for period in periods]
    return col("start_date").isin(starts) & array_contains(
        _periods_literal(periods), struct(*Period._fields)
    )
