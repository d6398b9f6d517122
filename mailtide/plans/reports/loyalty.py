"""Loyalty reports measuring how regularly contacts open their email.

Unless a report states otherwise, each open event row counts as one open and is assigned to its
campaign's send month. Campaigns with an unparseable send time are grouped into one extra null month.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    least,
    lit,
    sequence,
    struct,
    year,
)

from mailtide.functions.text import CITY_TAG, SEGMENTS
from mailtide.functions.values import flag
from mailtide.operators.shapes import fill_grid
from mailtide.plans.campaign_facts import (
    REPORT_YEAR,
    FULL_EXTRACT_RANGE,
    SendDateRange,
    build_campaign_dimension,
    filter_by_event_type,
    join_campaign_attributes,
)
from mailtide.plans.sends import SEND_KEY
from mailtide.schemas import OPENED
from mailtide.sources.dataset import Dataset
from mailtide.storage.scratch import create_workspace

# Minimum opens per month for a regular and a heavy reader, respectively.
THRESHOLDS = (1, 5)
MONTHS_IN_YEAR = 12


def count_monthly_opens(
    events: DataFrame,
    campaigns: DataFrame,
    date_range: SendDateRange,
    *group_cols: str,
    tag: str = CITY_TAG,
) -> DataFrame:
    """Count opens as `total` per contact, send `month` and the campaign attributes in `group_cols`."""
    opens = filter_by_event_type(events, OPENED).select(*SEND_KEY)
    enriched_opens = join_campaign_attributes(
        opens,
        build_campaign_dimension(campaigns, date_range, tag),
        "month",
        *group_cols,
    )
    return enriched_opens.groupBy("contact_id", "month", *group_cols).agg(
        F.sum("pairs").alias("total")
    )


def count_qualifying_months(
    monthly_counts: DataFrame, keys: Sequence[str], thresholds: Sequence[int]
) -> DataFrame:
    """Group by `keys`, returning total `opens` and the number of months with at least k opens as `months_open_<k>`."""
    month_aggs = [
        count_if(col("total") >= k).alias(f"months_open_{k}") for k in thresholds
    ]
    return monthly_counts.groupBy(*keys).agg(F.sum("total").alias("opens"), *month_aggs)


def meets_threshold_every_month(threshold: int, required_months: int) -> Column:
    """Return whether a contact met `threshold` in exactly `required_months` months."""
    return col(f"months_open_{threshold}") == required_months


def count_loyal_contacts(
    per_contact: DataFrame,
    keys: Sequence[str],
    thresholds: Sequence[int],
    required_months: int,
) -> DataFrame:
    """Count contacts with any opens and those who met each threshold every month, grouped by `keys`."""
    loyalty_aggs = [
        count_if(meets_threshold_every_month(k, required_months)).alias(
            f"every_month_{k}"
        )
        for k in thresholds
    ]
    return per_contact.groupBy(*keys).agg(
        count("*").alias("contacts_opened"), *loyalty_aggs
    )


def monthly_opens(
    events: DataFrame,
    campaigns: DataFrame,
    date_range: SendDateRange = FULL_EXTRACT_RANGE,
    thresholds: Sequence[int] = THRESHOLDS,
) -> DataFrame:
    """Return opens per contact and send month with a 0/1 flag per threshold, sorted by contact and month."""
    monthly_counts = count_monthly_opens(events, campaigns, date_range)
    return with_threshold_flags(monthly_counts, thresholds).orderBy(
        "contact_id", "month"
    )


def with_threshold_flags(
    monthly_counts: DataFrame, thresholds: Sequence[int] = THRESHOLDS
) -> DataFrame:
    """Add `open_<k>`: 1 if the month's `total` is at least k, else 0."""
    return monthly_counts.withColumns(
        {f"open_{k}": flag(col("total") >= k) for k in thresholds}
    )


def active_months(
    events: DataFrame,
    campaigns: DataFrame,
    date_range: SendDateRange = REPORT_YEAR,
    thresholds: Sequence[int] = THRESHOLDS,
) -> DataFrame:
    """Count the months in which each contact met each threshold, across all segments."""
    monthly_counts = count_monthly_opens(events, campaigns, date_range)
    return count_qualifying_months(monthly_counts, ["contact_id"], thresholds).drop(
        "opens"
    )


def _count_qualifying_months_by_segment(
    events: DataFrame,
    campaigns: DataFrame,
    date_range: SendDateRange,
    thresholds: Sequence[int],
    tag: str = CITY_TAG,
) -> DataFrame:
    monthly_counts = count_monthly_opens(
        events, campaigns, date_range, "segment", tag=tag
    )
    return count_qualifying_months(
        monthly_counts, ["segment", "contact_id"], thresholds
    )


def loyalty_by_segment(
    events: DataFrame,
    campaigns: DataFrame,
    date_range: SendDateRange = REPORT_YEAR,
    thresholds: Sequence[int] = THRESHOLDS,
    required_months: int = MONTHS_IN_YEAR,
    tag: str = CITY_TAG,
) -> DataFrame:
    """Count contacts with any opens and those who met each threshold every month, per segment.

    Thresholds apply within a segment, and a contact may count in both segments. "Every month" means
    exactly `required_months`: a send just after midnight on 1 January in Paris falls in December in
    UTC, and a contact who reaches thirteen months as a result is not counted.
    """
    per_contact = _count_qualifying_months_by_segment(
        events, campaigns, date_range, thresholds, tag
    )
    return count_loyal_contacts(per_contact, ["segment"], thresholds, required_months)


def compute_loyalty_by_calendar_year(
    events: DataFrame, campaigns: DataFrame, thresholds: Sequence[int] = THRESHOLDS
) -> DataFrame:
    """Compute loyalty per UTC year, counting distinct campaigns so repeat opens cannot inflate the result."""
    dated_campaigns = build_campaign_dimension(campaigns).filter(
        col("month").isNotNull()
    )
    monthly_counts = (
        join_campaign_attributes(
            filter_by_event_type(events, OPENED).select(*SEND_KEY),
            dated_campaigns,
            "month",
            "segment",
        )
        .groupBy("contact_id", "month", "segment")
        .agg(count_distinct("campaign_id").alias("total"))
        .withColumn("send_year", year("month"))
    )
    per_contact = count_qualifying_months(
        monthly_counts, ["send_year", "segment", "contact_id"], thresholds
    )
    return count_loyal_contacts(
        per_contact, ["send_year", "segment"], thresholds, MONTHS_IN_YEAR
    )


def build_loyalty_threshold_grid(
    events: DataFrame,
    campaigns: DataFrame,
    date_range: SendDateRange = REPORT_YEAR,
    max_opens: int = 10,
    max_months: int = MONTHS_IN_YEAR,
) -> DataFrame:
    """Count contacts with at least `min_opens` opens in each of at least `min_months` months, per segment."""
    thresholds = range(1, max_opens + 1)
    threshold_structs = [
        struct(lit(k).alias("min_opens"), col(f"months_open_{k}").alias("months"))
        for k in thresholds
    ]
    histogram = (
        _count_qualifying_months_by_segment(events, campaigns, date_range, thresholds)
        .select("segment", inline(array(*threshold_structs)))
        .filter(col("months") > 0)
        .groupBy("segment", "min_opens", "months")
        .agg(count("*").alias("contacts"))
    )
    min_months = explode(sequence(lit(1), least("months", lit(max_months)).cast("int")))
    qualifying_counts = histogram.select(
        "segment", "min_opens", min_months.alias("min_months"), "contacts"
    )
    return fill_grid(
        qualifying_counts,
        segment=SEGMENTS,
        min_opens=thresholds,
        min_months=range(1, max_months + 1),
    )


def loyal_audience_export(
    events: DataFrame,
    campaigns: DataFrame,
    path: str,
    date_range: SendDateRange = REPORT_YEAR,
    thresholds: Sequence[int] = THRESHOLDS,
    required_months: int = MONTHS_IN_YEAR,
) -> DataFrame:
    """Write contacts who met a threshold every month as CSV partitioned by segment. `path` must not exist."""
    is_loyal = array_contains(
        array(*[meets_threshold_every_month(k, required_months) for k in thresholds]),
        True,
    )
    loyal_contacts = _count_qualifying_months_by_segment(
        events, campaigns, date_range, thresholds
    ).filter(is_loyal)
    loyal_contacts.write.partitionBy("segment").csv(path, header=True)
    return (
        events.sparkSession.read.schema(loyal_contacts.schema)
        .csv(path, header=True)
        .select(*loyal_contacts.columns)
    )


def run_monthly_opens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report opens per contact and send month, flagging months with at least one and at least five opens."""
    dataset = Dataset(spark, data_dir)
    return monthly_opens(dataset.events, dataset.campaigns)


def run_active_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the months of the year in which each contact had at least one and at least five opens."""
    dataset = Dataset(spark, data_dir)
    return active_months(dataset.events, dataset.campaigns)


def run_loyalty_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count contacts per segment with any opens, opens every month, and at least five opens every month."""
    dataset = Dataset(spark, data_dir)
    return loyalty_by_segment(dataset.events, dataset.campaigns)


def run_loyalty_by_calendar_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report loyalty per UTC calendar year, counting distinct campaigns rather than event rows."""
    dataset = Dataset(spark, data_dir)
    return compute_loyalty_by_calendar_year(dataset.events, dataset.campaigns)


def run_loyalty_threshold_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how the number of loyal contacts varies with the open and month thresholds."""
    dataset = Dataset(spark, data_dir)
    return build_loyalty_threshold_grid(dataset.events, dataset.campaigns)


def run_loyal_audience_export(
    spark: SparkSession, data_dir: str, csv_dir: str | None = None
) -> DataFrame:
    """Export the contacts who opened every month as one mailing list per segment."""
    dataset = Dataset(spark, data_dir)
    return loyal_audience_export(
        dataset.events,
        dataset.campaigns,
        csv_dir or create_workspace(spark, "loyal-audience"),
    )
