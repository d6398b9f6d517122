"""Contact behaviour reports: reading sessions, engagement by send frequency and best send hour."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    hour,
    least,
    lit,
    max_by,
    when,
)

from mailtide.functions.times import HOUR, MINUTE, seconds, time_bucket
from mailtide.functions.values import ratio
from mailtide.operators.running import total, with_running_aggregates
from mailtide.operators.sessions import sessionize
from mailtide.plans.campaign_facts import is_event_type, filter_by_event_type
from mailtide.plans.sends import SEND_KEY, sends
from mailtide.schemas import CLICKED, OPENED
from mailtide.sources.dataset import Dataset
from mailtide.storage.scratch import materialize


def build_reading_sessions(
    events: DataFrame, gap_seconds: int = 30 * MINUTE
) -> DataFrame:
    """Sessionize each contact's opens and clicks, ending a session after more than `gap_seconds` of inactivity."""
    engagement_events = filter_by_event_type(events, OPENED, CLICKED).select(
        *SEND_KEY, "event_time", "event_type"
    )
    return (
        sessionize(
            engagement_events, ["contact_id"], "event_time", "event_time", gap_seconds
        )
        .groupBy("contact_id", "session_number")
        .agg(
            F.min("event_time").alias("session_start"),
            F.max("event_time").alias("session_end"),
            count_if(is_event_type(OPENED)).alias("open_rows"),
            count_if(is_event_type(CLICKED)).alias("click_rows"),
            count_distinct("campaign_id").alias("campaign_count"),
        )
    )


def compute_rates_by_send_frequency(
    events: DataFrame, lookback_hours: int = 168, max_frequency: int = 10
) -> DataFrame:
    """Compute open and click rates by the number of emails the contact received in the prior `lookback_hours`.

    Each send emits a +1 delta at its send time and a -1 delta when the lookback expires, so its rolling
    send count (`pressure`) is the sum of the contact's earlier deltas. Counts are capped at `max_frequency`.
    """
    sent_at = col("sent_at")
    is_send = col("change") > 0
    deltas = create_map(
        lit(1), sent_at, lit(-1), sent_at + seconds(lookback_hours * HOUR)
    )
    timeline = materialize(
        sends(events)
        .select(
            "contact_id",
            "opened",
            "clicked",
            explode(deltas).alias("change", "instant"),
        )
        .groupBy("contact_id", "instant")
        .agg(
            F.sum("change").alias("net_change"),
            count_if(is_send).alias("sends"),
            count_if(is_send & col("opened")).alias("opened"),
            count_if(is_send & col("clicked")).alias("clicked"),
        )
    )
    time_buckets = [time_bucket(col("instant"), HOUR)]
    return (
        with_running_aggregates(
            timeline,
            ["contact_id"],
            time_buckets,
            ["instant"],
            recent=total("net_change"),
        )
        .filter(col("sends") > 0)
        .groupBy(least("recent", lit(max_frequency)).cast("int").alias("pressure"))
        .agg(
            F.sum("sends").alias("sends"),
            count_distinct("contact_id").alias("contacts"),
            ratio(F.sum("opened"), F.sum("sends")).alias("open_rate"),
            ratio(F.sum("clicked"), F.sum("sends")).alias("click_rate"),
        )
    )


def find_best_send_hour(events: DataFrame, min_opens: int = 5) -> DataFrame:
    """Return the UTC hour with the most first opens for each contact, breaking ties by earliest hour.

    Contacts with fewer than `min_opens` first opens fall back to the peak hour across all contacts.
    """
    hourly_opens = materialize(
        filter_by_event_type(events, OPENED)
        .groupBy(*SEND_KEY)
        .agg(hour(F.min("event_time")).alias("hour"))
        .groupBy("contact_id", "hour")
        .agg(count("*").alias("opens"))
    )
    peak_hour = max_by("hour", col("opens") * 24 - col("hour"))
    overall_peak_hour = (
        hourly_opens.groupBy("hour")
        .agg(F.sum("opens").alias("opens"))
        .agg(peak_hour)
        .scalar()
    )
    per_contact = hourly_opens.groupBy("contact_id").agg(
        F.sum("opens").alias("first_opens"), peak_hour.alias("own_hour")
    )
    has_min_opens = col("first_opens") >= min_opens
    return (
        events.select("contact_id")
        .distinct()
        .join(per_contact, "contact_id", "left")
        .select(
            "contact_id",
            coalesce("first_opens", lit(0)).alias("first_opens"),
            when(has_min_opens, "own").otherwise("overall").alias("basis"),
            when(has_min_opens, col("own_hour"))
            .otherwise(overall_peak_hour)
            .alias("send_hour"),
        )
    )


def run_reading_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each contact's opens and clicks into reading sessions."""
    return build_reading_sessions(Dataset(spark, data_dir).events)


def run_mail_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report open and click rates by the number of emails received in the preceding week."""
    return compute_rates_by_send_frequency(Dataset(spark, data_dir).events)


def run_best_send_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose a send hour for each contact based on their open times."""
    return find_best_send_hour(Dataset(spark, data_dir).events)
