"""Audits of data issues that make reported metrics differ from actual reader behaviour."""

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_distinct, count_if, when

from mailtide.functions.values import flag, ratio
from mailtide.operators.joins import skew_join
from mailtide.plans.campaign_facts import (
    REPORT_YEAR,
    SendDateRange,
    build_campaign_dimension,
    is_event_type,
    filter_by_event_type,
)
from mailtide.plans.reports.loyalty import (
    MONTHS_IN_YEAR,
    THRESHOLDS,
    count_loyal_contacts,
    count_qualifying_months,
)
from mailtide.plans.sends import SEND_KEY
from mailtide.schemas import DELIVERED, OPENED
from mailtide.sources.dataset import Dataset


def reconcile_loyalty_report(
    events: DataFrame, campaigns: DataFrame, date_range: SendDateRange = REPORT_YEAR
) -> DataFrame:
    """Compute the loyalty report under four `counting` methods that apply corrections cumulatively.

    `1_as_reported` is the standard report. `2_campaigns_once` removes the join fan-out caused by
    duplicate campaign rows. `3_opens_once` deduplicates repeated opens of the same email.
    `4_calendar_bounds` also applies the date range by UTC calendar date. All four share one scan.
    """
    text_range, calendar_range = (
        dataclasses.replace(date_range, bounds=bounds)
        for bounds in ("text", "calendar")
    )
    campaign_counts = (
        build_campaign_dimension(campaigns)
        .groupBy("campaign_id", "month", "segment")
        .agg(
            count_if(text_range.holds(col("sent_raw"))).alias("listings"),
            bool_or(calendar_range.holds(col("sent_raw"))).alias("in_calendar"),
        )
    )
    open_count = col("count")
    listing_count = col("listings")
    totals = {
        "1_as_reported": F.sum(open_count * listing_count),
        "2_campaigns_once": F.sum(open_count * flag(listing_count > 0)),
        "3_opens_once": count_if(listing_count > 0),
        "4_calendar_bounds": count_if("in_calendar"),
    }
    keys = ["segment", "contact_id", "month"]
    monthly = (
        skew_join(
            filter_by_event_type(events, OPENED).groupBy(*SEND_KEY).count(),
            campaign_counts,
            "campaign_id",
            keys_like=events,
        )
        .groupBy(*keys)
        .agg(*[total.alias(name) for name, total in totals.items()])
        .unpivot(keys, list(totals), "counting", "total")
        .filter(col("total") > 0)
    )
    per_contact = count_qualifying_months(
        monthly, ["segment", "counting", "contact_id"], THRESHOLDS
    )
    return count_loyal_contacts(
        per_contact, ["segment", "counting"], THRESHOLDS, MONTHS_IN_YEAR
    )


def find_monitoring_mailboxes(events: DataFrame, min_share: float = 0.8) -> DataFrame:
    """Return contacts who received at least `min_share` of all delivered campaigns, with their share of opens.

    Real readers are not on nearly every list. These addresses monitor delivery and inflate open counts.
    """
    total_campaigns = (
        filter_by_event_type(events, DELIVERED)
        .agg(count_distinct("campaign_id"))
        .scalar()
    )
    total_opens = filter_by_event_type(events, OPENED).agg(count("*")).scalar()
    return (
        events.groupBy("contact_id")
        .agg(
            count_distinct(when(is_event_type(DELIVERED), col("campaign_id"))).alias(
                "campaigns_received"
            ),
            count_if(is_event_type(OPENED)).alias("open_rows"),
        )
        .withColumn("campaign_share", ratio("campaigns_received", total_campaigns))
        .filter(col("campaign_share") >= min_share)
        .withColumn("open_share", ratio("open_rows", total_opens))
    )


def run_loyalty_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how duplicate rows and string date comparisons affect the loyalty metrics."""
    dataset = Dataset(spark, data_dir)
    return reconcile_loyalty_report(dataset.events, dataset.campaigns)


def run_monitoring_mailboxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses that receive nearly every campaign and so inflate open counts."""
    return find_monitoring_mailboxes(Dataset(spark, data_dir).events)
