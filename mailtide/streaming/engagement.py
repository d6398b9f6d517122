"""Engagement metrics updated incrementally from the event stream."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if, lit, size, struct, when

from mailtide.plans.campaign_facts import (
    FULL_EXTRACT_RANGE,
    SendDateRange,
    is_event_type,
    filter_by_event_type,
)
from mailtide.plans.reports.loyalty import (
    THRESHOLDS,
    count_monthly_opens,
    with_threshold_flags,
)
from mailtide.plans.sends import event_time_for
from mailtide.schemas import CLICKED, DELIVERED, EVENT_KEY, EVENT_TYPES, OPENED
from mailtide.sources.dataset import Dataset
from mailtide.storage.changelog import aggregate_by, latest_by
from mailtide.storage.scratch import create_workspace
from mailtide.streaming.live_table import (
    LiveTable,
    deduplicate_stream,
    build_changelog_live_table,
)

_DAILY_COUNTS = {"deliveries": DELIVERED, "opens": OPENED, "link_clicks": CLICKED}


def stream_monthly_opens(
    events: DataFrame,
    campaigns: DataFrame,
    output_dir: str,
    send_range: SendDateRange = FULL_EXTRACT_RANGE,
    thresholds: Sequence[int] = THRESHOLDS,
) -> LiveTable:
    """Maintain the monthly opens report from an event stream and a static campaign table.

    Each micro-batch appends its own counts using the batch report's logic, so the query is stateless.
    """
    return build_changelog_live_table(
        events,
        output_dir,
        changes=lambda batch, batch_id: count_monthly_opens(
            batch, campaigns, send_range
        ),
        fold=aggregate_by(["contact_id", "month"], total=F.sum),
        present=lambda monthly: with_threshold_flags(monthly, thresholds),
    )


def stream_daily_activity(events: DataFrame, output_dir: str) -> LiveTable:
    """Count distinct events per campaign and UTC day, ignoring duplicates no matter how late they arrive."""

    def count_daily_events(new_events: DataFrame, batch_id: int) -> DataFrame:
        return new_events.groupBy(
            "campaign_id", col("event_time").cast("date").alias("event_date")
        ).agg(
            *[
                count_if(is_event_type(event_type)).alias(name)
                for name, event_type in _DAILY_COUNTS.items()
            ],
            F.max("event_time").alias("last_event"),
        )

    merge_counts = aggregate_by(
        ["campaign_id", "event_date"],
        **dict.fromkeys(_DAILY_COUNTS, F.sum),
        last_event=F.max,
    )
    return build_changelog_live_table(
        deduplicate_stream(
            filter_by_event_type(events, *EVENT_TYPES).select(*EVENT_KEY)
        ),
        output_dir,
        count_daily_events,
        merge_counts,
    )


def stream_contact_state(events: DataFrame, output_dir: str) -> LiveTable:
    """Maintain a profile per contact: first seen, row counts by event type, last open or click, and active days.

    Profiles are held in streaming state, and each batch writes the ones it updated. The only state
    that grows per contact is the set of active dates, which is bounded by the number of calendar days.
    """
    reaction_time = event_time_for(OPENED, CLICKED)
    last_reaction = F.max(
        when(is_event_type(OPENED, CLICKED), struct("event_time", "campaign_id"))
    )
    profiles = events.groupBy("contact_id").agg(
        F.min("event_time").alias("first_seen"),
        *[
            count_if(is_event_type(event_type)).alias(f"{event_type}_rows")
            for event_type in EVENT_TYPES
        ],
        last_reaction["event_time"].alias("last_activity"),
        last_reaction["campaign_id"].alias("last_campaign_id"),
        size(collect_set(reaction_time.cast("date"))).cast("long").alias("active_days"),
    )
    return build_changelog_live_table(
        profiles,
        output_dir,
        changes=lambda updates, batch_id: updates.withColumn(
            "batch_id", lit(batch_id).cast("long")
        ),
        fold=latest_by(["contact_id"], ["batch_id"]),
        present=lambda df: df.drop("batch_id"),
    )


def run_stream_monthly_opens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the monthly opens report as events arrive."""
    dataset = Dataset(spark, data_dir)
    return stream_monthly_opens(
        dataset.stream("mail_events"),
        dataset.campaigns,
        create_workspace(spark, "live-opens"),
    ).catch_up()


def run_stream_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the event stream and maintain daily counts per campaign."""
    events = Dataset(spark, data_dir).stream("mail_events")
    return stream_daily_activity(
        events, create_workspace(spark, "live-activity")
    ).catch_up()


def run_stream_contact_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a live engagement profile for every contact."""
    events = Dataset(spark, data_dir).stream("mail_events")
    return stream_contact_state(
        events, create_workspace(spark, "live-profiles")
    ).catch_up()
