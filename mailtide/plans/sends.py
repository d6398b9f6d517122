"""Send-level engagement aggregations. A send is one email delivered to one contact.

The event table can contain duplicates. Most analyses start by aggregating it to one row per contact
and campaign, which benefits from Spark's map-side partial aggregation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from mailtide.functions.times import seconds_between
from mailtide.operators.joins import skew_join
from mailtide.plans.campaign_facts import is_event_type, filter_by_event_type
from mailtide.schemas import CLICKED, DELIVERED, OPENED

SEND_KEY = ["contact_id", "campaign_id"]


def event_time_for(*event_types: str) -> Column:
    """Return `event_time` for events of the given types, and null otherwise."""
    return when(is_event_type(*event_types), col("event_time"))


def get_first_event_times(events: DataFrame) -> DataFrame:
    """Return the first delivery (`sent_at`), open and click times per contact and campaign (null if absent)."""
    return events.groupBy(*SEND_KEY).agg(
        F.min(event_time_for(DELIVERED)).alias("sent_at"),
        F.min(event_time_for(OPENED)).alias("first_open"),
        F.min(event_time_for(CLICKED)).alias("first_click"),
    )


def sends(events: DataFrame) -> DataFrame:
    """Return the rows of `get_first_event_times` that have a delivery, with `opened` and `clicked` flags."""
    deliveries = get_first_event_times(events).filter(col("sent_at").isNotNull())
    return deliveries.withColumns(
        {
            "opened": col("first_open").isNotNull(),
            "clicked": col("first_click").isNotNull(),
        }
    )


def get_send_times(events: DataFrame) -> DataFrame:
    """Return the first delivery time per contact and campaign as `sent_at`. Reads delivery events only."""
    return (
        filter_by_event_type(events, DELIVERED)
        .groupBy(*SEND_KEY)
        .agg(F.min("event_time").alias("sent_at"))
    )


def get_contact_campaign_pairs(events: DataFrame, event_type: str) -> DataFrame:
    """Return the distinct contact and campaign pairs that have an event of `event_type`."""
    return filter_by_event_type(events, event_type).select(*SEND_KEY).distinct()


def compute_open_delays(events: DataFrame) -> DataFrame:
    """Return each send's first open at or after `sent_at` as `opened_at`, with its `delay` in seconds."""
    opens = filter_by_event_type(events, OPENED).select(*SEND_KEY, "event_time")
    valid_opens = skew_join(opens, get_send_times(events), SEND_KEY).filter(
        col("event_time") >= col("sent_at")
    )
    first_opens = valid_opens.groupBy(*SEND_KEY, "sent_at").agg(
        F.min("event_time").alias("opened_at")
    )
    return first_opens.withColumn(
        "delay", seconds_between(col("sent_at"), col("opened_at"))
    )


def count_campaign_opens(events: DataFrame) -> DataFrame:
    """Return the `sends` and `opened_sends` counts and the `first_delivery` time per campaign."""
    return (
        sends(filter_by_event_type(events, DELIVERED, OPENED))
        .groupBy("campaign_id")
        .agg(
            count("*").alias("sends"),
            count_if("opened").alias("opened_sends"),
            F.min("sent_at").alias("first_delivery"),
        )
    )
