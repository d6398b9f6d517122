"""Data quality checks for duplicate, orphaned and inconsistent rows in the stored tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from mailtide.functions.times import parse_utc
from mailtide.functions.values import flag, link_or_default
from mailtide.operators.joins import skew_join
from mailtide.plans.campaign_facts import is_event_type
from mailtide.plans.sends import SEND_KEY
from mailtide.schemas import CLICKED, DELIVERED, MAIL_EVENTS, OPENED
from mailtide.sources.dataset import Dataset


def _quality_check_aggregates() -> dict[str, Column]:
    """Return each check as an aggregate over the distinct rows of one contact and campaign."""

    def count_rows(condition: Column) -> Column:
        return F.sum(col("copies") * flag(condition))

    return {
        "repeated_row": F.sum(col("copies") - 1),
        "unknown_campaign": count_rows(col("campaign_rows").isNull()),
        "repeated_campaign": count_rows(col("campaign_rows") > 1),
        "before_send": count_rows(col("event_time") < col("first_sent")),
        "open_without_delivery": count_rows(is_event_type(OPENED))
        * flag(count_rows(is_event_type(DELIVERED)) == 0),
        "click_without_open": count_rows(is_event_type(CLICKED))
        * flag(count_rows(is_event_type(OPENED)) == 0),
        "click_without_link": count_rows(
            is_event_type(CLICKED) & link_or_default(col("link")).isNull()
        ),
    }


def event_quality_report(events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Count the failing event rows and affected contacts for each check in a single scan."""
    campaign_summary = campaigns.groupBy("campaign_id").agg(
        count("*").alias("campaign_rows"),
        F.min(parse_utc(col("sent_raw"))).alias("first_sent"),
    )
    distinct_events = events.groupBy(*MAIL_EVENTS.names).agg(count("*").alias("copies"))
    checks = _quality_check_aggregates()
    per_contact = (
        skew_join(
            distinct_events, campaign_summary, "campaign_id", "left", keys_like=events
        )
        .groupBy(*SEND_KEY)
        .agg(*[failure_count.alias(name) for name, failure_count in checks.items()])
        .groupBy("contact_id")
        .agg(*[F.sum(name).alias(name) for name in checks])
    )
    results = [
        struct(
            lit(name).alias("check_name"),
            coalesce(F.sum(name), lit(0)).alias("bad_rows"),
            count_if(col(name) > 0).alias("contacts"),
        )
        for name in checks
    ]
    return per_contact.agg(array(*results).alias("results")).select(inline("results"))


def audit_campaign_join(events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Return the campaign ids for which the join drops events, duplicates them or matches none."""
    campaign_counts = campaigns.groupBy("campaign_id").agg(
        count("*").alias("campaign_rows")
    )
    event_counts = events.groupBy("campaign_id").agg(
        count("*").alias("event_rows"), count_distinct("contact_id").alias("contacts")
    )
    campaign_rows = col("campaign_rows")
    event_rows = col("event_rows")
    problem = (
        when(campaign_rows == 0, "orphan")
        .when(event_rows == 0, "no_events")
        .when(campaign_rows > 1, "multiplied")
    )
    row_change = event_rows * (campaign_rows - 1)
    return (
        campaign_counts.join(event_counts, "campaign_id", "full")
        .fillna(0)
        .select(
            "campaign_id",
            problem.alias("problem"),
            campaign_rows,
            event_rows,
            "contacts",
        )
        .withColumn("row_change", row_change)
        .filter(col("problem").isNotNull())
    )


def run_event_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored events that are duplicated, orphaned or inconsistent."""
    dataset = Dataset(spark, data_dir)
    return event_quality_report(dataset.events, dataset.campaigns)


def run_campaign_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the campaign ids that cause reports to drop or duplicate events."""
    dataset = Dataset(spark, data_dir)
    return audit_campaign_join(dataset.events, dataset.campaigns)
