"""Join events to their campaign's send month and segment."""

from dataclasses import dataclass
from datetime import date
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, lit

from mailtide.functions.text import CITY_TAG, segment
from mailtide.functions.times import parse_utc, send_month
from mailtide.operators.joins import skew_join


@dataclass(frozen=True)
class SendDateRange:
    """The range of campaign send dates that a report covers.

    With `bounds="text"`, the raw string is compared lexicographically with both dates, matching the
    existing reports. This excludes timestamps on the last day, because `2022-12-31T09:00` sorts after
    `2022-12-31`, and keeps unparseable strings that sort within the range. With `bounds="calendar"`,
    the UTC date is compared and both bounds are inclusive.
    """

    first: date
    last: date
    bounds: Literal["text", "calendar"] = "text"

    @property
    def months(self) -> int:
        """The number of calendar months that the range overlaps."""
        return (
            12 * (self.last.year - self.first.year)
            + self.last.month
            - self.first.month
            + 1
        )

    def holds(self, sent_raw: Column) -> Column:
        """Return whether the send time `sent_raw` is in the range."""
        if self.bounds == "text":
            return sent_raw.between(self.first.isoformat(), self.last.isoformat())
        if self.bounds == "calendar":
            return coalesce(
                parse_utc(sent_raw).cast("date").between(self.first, self.last),
                lit(False),
            )
        raise ValueError(f"bounds must be 'text' or 'calendar', not {self.bounds!r}")


# Default send date ranges for reports.
REPORT_YEAR = SendDateRange(date(2022, 1, 1), date(2022, 12, 31))
FULL_EXTRACT_RANGE = SendDateRange(date(2022, 1, 1), date(2023, 3, 12))


def filter_by_event_type(events: DataFrame, *event_types: str) -> DataFrame:
    """Return the events of the given types."""
    return events.filter(is_event_type(*event_types))


def is_event_type(*event_types: str) -> Column:
    """Return whether an event has one of the given types."""
    return col("event_type").isin(*event_types)


def build_campaign_dimension(
    campaigns: DataFrame, send_range: SendDateRange | None = None, tag: str = CITY_TAG
) -> DataFrame:
    """Add the send `month` and `segment` to campaigns, optionally filtering by `send_range`."""
    filtered = (
        campaigns.filter(send_range.holds(col("sent_raw"))) if send_range else campaigns
    )
    return filtered.withColumns(
        {"month": send_month(col("sent_raw")), "segment": segment(col("subject"), tag)}
    )


def join_campaign_attributes(
    events: DataFrame,
    campaign_dim: DataFrame,
    *attributes: str,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join campaign `attributes` onto each event, dropping events with no matching campaign.

    A campaign id may have multiple rows. Rows with identical attributes are aggregated first to avoid
    join fan-out, and `pairs` holds the number of event-campaign pairs each joined row represents.
    """
    weighted_campaigns = campaign_dim.groupBy("campaign_id", *attributes).agg(
        count("*").alias("pairs")
    )
    return skew_join(events, weighted_campaigns, "campaign_id", keys_like=keys_like)
