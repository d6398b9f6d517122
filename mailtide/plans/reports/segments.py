"""Audience reports for the news and city segments."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_format,
    hour,
    lit,
    weekday,
    when,
)

from mailtide.functions.text import CITY, CITY_TAG, NEWS, SEGMENTS
from mailtide.functions.values import ratio
from mailtide.operators.joins import skew_join
from mailtide.operators.shapes import fill_grid
from mailtide.plans.campaign_facts import (
    REPORT_YEAR,
    SendDateRange,
    build_campaign_dimension,
    is_event_type,
    filter_by_event_type,
    join_campaign_attributes,
)
from mailtide.plans.sends import SEND_KEY, event_time_for
from mailtide.schemas import CLICKED, DELIVERED, EVENT_TYPES, OPENED
from mailtide.sources.dataset import Dataset
from mailtide.storage.scratch import materialize

ALL = "ALL"

_CONTACT_COUNT_COLUMNS = {
    DELIVERED: "contacts_reached",
    OPENED: "contacts_opened",
    CLICKED: "contacts_clicked",
}


def reach_by_segment(
    events: DataFrame,
    campaigns: DataFrame,
    send_range: SendDateRange = REPORT_YEAR,
    city_tag: str = CITY_TAG,
) -> DataFrame:
    """Count exact distinct contacts with a delivery per segment. A contact may count in both segments."""
    deliveries = filter_by_event_type(events, DELIVERED).select(*SEND_KEY)
    return (
        join_campaign_attributes(
            deliveries,
            build_campaign_dimension(campaigns, send_range, city_tag),
            "segment",
        )
        .groupBy("segment")
        .agg(count_distinct("contact_id").alias("contacts_reached"))
        .select("contacts_reached", "segment")
    )


def segment_funnel(
    events: DataFrame, campaigns: DataFrame, send_range: SendDateRange = REPORT_YEAR
) -> DataFrame:
    """Count the contacts per segment who received, opened and clicked the same email, in that order.

    Each event is read once: deliveries and clicks are aggregated into the sends in `send_range`, and
    opens are then joined to those sends.
    """
    deliveries = (
        filter_by_event_type(events, DELIVERED, CLICKED)
        .groupBy(*SEND_KEY)
        .agg(
            F.min(event_time_for(DELIVERED)).alias("sent_at"),
            F.max(event_time_for(CLICKED)).alias("last_click"),
        )
        .filter(col("sent_at").isNotNull())
    )
    sends = materialize(
        join_campaign_attributes(
            deliveries,
            build_campaign_dimension(campaigns, send_range),
            "segment",
            keys_like=events,
        )
    )
    opened_at = col("event_time")
    opens = skew_join(
        filter_by_event_type(events, OPENED).select(*SEND_KEY, opened_at),
        sends,
        SEND_KEY,
    )
    funnel_stage = (
        when(opened_at < col("sent_at"), 1)
        .when(col("last_click") >= opened_at, 3)
        .otherwise(2)
    )
    return (
        sends.select("segment", "contact_id", lit(1).alias("stage"))
        .union(opens.select("segment", "contact_id", funnel_stage))
        .groupBy("segment", "contact_id")
        .agg(F.max("stage").alias("stage"))
        .groupBy("segment")
        .agg(
            count("*").alias("contacts_reached"),
            count_if(col("stage") >= 2).alias("contacts_opened"),
            count_if(col("stage") >= 3).alias("contacts_clicked"),
        )
        .withColumn("open_share", ratio("contacts_opened", "contacts_reached"))
        .withColumn("click_share", ratio("contacts_clicked", "contacts_reached"))
    )


def compute_segment_overlap(
    events: DataFrame, campaigns: DataFrame, send_range: SendDateRange = REPORT_YEAR
) -> DataFrame:
    """Count the contacts per event type in the news segment only, the city segment only, and both."""
    in_news, in_city = col("news"), col("city")
    return (
        join_campaign_attributes(
            events.select(*SEND_KEY, "event_type"),
            build_campaign_dimension(campaigns, send_range),
            "segment",
        )
        .groupBy("event_type", "contact_id")
        .agg(
            bool_or(col("segment") == NEWS).alias("news"),
            bool_or(col("segment") == CITY).alias("city"),
        )
        .groupBy("event_type")
        .agg(
            count("*").alias("contacts"),
            count_if(~in_city).alias("actu_only"),
            count_if(~in_news).alias("ville_only"),
            count_if(in_news & in_city).alias("both_segments"),
        )
    )


def build_engagement_summary(events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Count events and exact distinct contacts by send month and segment, with subtotals marked `ALL`.

    Events are pre-aggregated to one row per contact, month and segment before the grouping sets expand them.
    """
    filtered_events = filter_by_event_type(events, *EVENT_TYPES).select(
        *SEND_KEY, "event_type"
    )
    per_contact = (
        join_campaign_attributes(
            filtered_events, build_campaign_dimension(campaigns), "month", "segment"
        )
        .groupBy("contact_id", "month", "segment")
        .agg(
            F.sum("pairs").alias("pairs"),
            *[
                bool_or(is_event_type(event_type)).alias(event_type)
                for event_type in EVENT_TYPES
            ]
        )
        .withColumn(
            "send_month", coalesce(date_format("month", "yyyy-MM"), lit("unknown"))
        )
    )
    grouping_sets = [["send_month", "segment"], ["send_month"], ["segment"], []]
    contact_counts = [
        count_if(event_type).alias(name)
        for event_type, name in _CONTACT_COUNT_COLUMNS.items()
    ]
    return (
        per_contact.groupingSets(
            [["contact_id", *columns] for columns in grouping_sets],
            "contact_id",
            *grouping_sets[0]
        )
        .agg(
            F.sum("pairs").alias("pairs"),
            *[bool_or(event_type).alias(event_type) for event_type in EVENT_TYPES]
        )
        .groupBy("send_month", "segment")
        .agg(F.sum("pairs").alias("event_rows"), *contact_counts)
        .fillna(ALL, ["send_month", "segment"])
    )


def build_open_heatmap(events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Count first opens by segment, UTC weekday (1 is Monday) and hour, with their share of the segment total."""
    first_opens = (
        filter_by_event_type(events, OPENED)
        .groupBy(*SEND_KEY)
        .agg(F.min("event_time").alias("first_open"))
    )
    open_counts = (
        join_campaign_attributes(
            first_opens,
            build_campaign_dimension(campaigns),
            "segment",
            keys_like=events,
        )
        .groupBy(
            "segment",
            (weekday("first_open") + 1).alias("week_day"),
            hour("first_open").alias("hour_of_day"),
        )
        .agg(count("*").alias("first_opens"))
    )
    grid = fill_grid(
        open_counts, segment=SEGMENTS, week_day=range(1, 8), hour_of_day=range(24)
    )
    segment_total = F.sum("first_opens").over(Window.partitionBy("segment"))
    return grid.withColumn("open_share", ratio("first_opens", segment_total))


def run_reach_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per segment how many contacts received at least one campaign in the report year."""
    dataset = Dataset(spark, data_dir)
    return reach_by_segment(dataset.events, dataset.campaigns)


def run_segment_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the delivery, open and click funnel for each segment."""
    dataset = Dataset(spark, data_dir)
    return segment_funnel(dataset.events, dataset.campaigns)


def run_segment_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the audience into news only, city only and both, so that the counts sum to the total."""
    dataset = Dataset(spark, data_dir)
    return compute_segment_overlap(dataset.events, dataset.campaigns)


def run_engagement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard of reach, readers and clickers by send month and segment."""
    dataset = Dataset(spark, data_dir)
    return build_engagement_summary(dataset.events, dataset.campaigns)


def run_open_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each segment's first opens by weekday and hour."""
    dataset = Dataset(spark, data_dir)
    return build_open_heatmap(dataset.events, dataset.campaigns)
