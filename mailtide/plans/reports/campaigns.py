"""Campaign performance reports."""

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    explode,
    lit,
    sequence,
    sqrt,
    struct,
    when,
)

from mailtide.functions.text import segment, subject_words
from mailtide.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    month_start,
    parse_utc,
    time_bucket,
)
from mailtide.functions.values import ratio
from mailtide.operators.joins import skew_join
from mailtide.operators.running import (
    exact_percentiles,
    total,
    value_histogram,
    with_running_aggregates,
)
from mailtide.plans.campaign_facts import (
    REPORT_YEAR,
    SendDateRange,
    filter_by_event_type,
)
from mailtide.plans.sends import (
    count_campaign_opens,
    compute_open_delays,
    get_send_times,
    sends,
)
from mailtide.schemas import DELIVERED
from mailtide.sources.dataset import Dataset
from mailtide.storage.scratch import materialize


def build_campaign_calendar(
    campaigns: DataFrame, date_range: SendDateRange = REPORT_YEAR
) -> DataFrame:
    """Return each campaign row's UTC send time, month, segment and in-range flags for text and calendar bounds."""
    sent_raw = col("sent_raw")
    return campaigns.withColumn("sent_at", parse_utc(sent_raw)).select(
        "campaign_id",
        "sent_raw",
        "sent_at",
        month_start(col("sent_at")).alias("send_month"),
        segment(col("subject")).alias("segment"),
        dataclasses.replace(date_range, bounds="text")
        .holds(sent_raw)
        .alias("in_text_range"),
        dataclasses.replace(date_range, bounds="calendar")
        .holds(sent_raw)
        .alias("in_calendar_range"),
    )


def compute_campaign_performance(events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Compute recipient, opener and clicker counts and rates for each campaign in `campaigns`."""
    counts = (
        sends(events)
        .groupBy("campaign_id")
        .agg(
            count("*").alias("recipients"),
            count_if("opened").alias("openers"),
            count_if("clicked").alias("clickers"),
            count_if(col("opened") & col("clicked")).alias("clicking_openers"),
        )
    )
    campaign_names = campaigns.groupBy("campaign_id").agg(F.min("name").alias("name"))
    rates = {
        "open_rate": ratio("openers", "recipients"),
        "click_rate": ratio("clickers", "recipients"),
        "click_to_open": ratio("clicking_openers", "openers"),
    }
    return (
        campaign_names.join(counts, "campaign_id", "left")
        .fillna(0)
        .withColumns(rates)
        .drop("clicking_openers")
    )


def compute_time_to_open(events: DataFrame) -> DataFrame:
    """Compute the exact median and 90th percentile of seconds from delivery to first open, per campaign."""
    delay_histogram = value_histogram(
        compute_open_delays(events), ["campaign_id"], "delay"
    )
    within_limit_aggs = {
        name: F.sum(when(col("value") < limit, col("rows")).otherwise(0))
        for name, limit in (("within_hour", HOUR), ("within_day", DAY))
    }
    delay_stats = exact_percentiles(
        delay_histogram,
        ["campaign_id"],
        (50, 90),
        block_bits=(16,),
        openers=F.sum("rows"),
        **within_limit_aggs
    )
    return delay_stats.select(
        "campaign_id",
        "openers",
        col("p50").alias("median_seconds"),
        col("p90").alias("p90_seconds"),
        *within_limit_aggs
    )


def compute_subject_word_rates(
    events: DataFrame, campaigns: DataFrame, min_campaigns: int = 3
) -> DataFrame:
    """Compute the open rate per subject word, for words used in at least `min_campaigns` campaigns."""
    words = campaigns.select(
        "campaign_id", explode(subject_words(col("subject"))).alias("word")
    ).distinct()
    return (
        skew_join(
            words, count_campaign_opens(events), "campaign_id", keys_like=campaigns
        )
        .groupBy("word")
        .agg(
            count("*").alias("campaign_count"),
            F.sum("sends").alias("sends"),
            F.sum("opened_sends").alias("opened_sends"),
        )
        .filter(col("campaign_count") >= min_campaigns)
        .withColumn("open_rate", ratio("opened_sends", "sends"))
    )


def detect_open_rate_drops(
    events: DataFrame, lookback_days: int = 28, z_threshold: float = -3.0
) -> DataFrame:
    """Return campaigns whose open rate z-score is below `z_threshold`.

    The baseline is the pooled open rate of all campaigns first delivered in the preceding `lookback_days` days.
    """
    counts = materialize(
        count_campaign_opens(events).select(
            "campaign_id",
            col("first_delivery").cast("date").alias("first_day"),
            "sends",
            "opened_sends",
        )
    )
    baseline_rates = (
        counts.groupBy("first_day")
        .agg(F.sum("sends").alias("sends"), F.sum("opened_sends").alias("opened_sends"))
        .withColumn("days_later", explode(sequence(lit(1), lit(lookback_days))))
        .groupBy(date_add("first_day", "days_later").alias("first_day"))
        .agg(ratio(F.sum("opened_sends"), F.sum("sends")).alias("expected_rate"))
    )
    expected_opens = col("sends") * col("expected_rate")
    z_score = ratio(
        col("opened_sends") - expected_opens,
        sqrt(expected_opens * (1 - col("expected_rate"))),
    )
    scored = skew_join(counts, baseline_rates, "first_day").select(
        *counts.columns, "expected_rate", z_score.alias("z_score")
    )
    return scored.filter(col("z_score") < z_threshold)


def compute_incremental_reach(events: DataFrame) -> DataFrame:
    """Compute each campaign's newly reached contacts and the cumulative reach up to and including it."""
    recipients = (
        get_send_times(events)
        .groupBy("campaign_id")
        .agg(F.min("sent_at").alias("first_delivery"), count("*").alias("recipients"))
    )
    new_contacts = (
        filter_by_event_type(events, DELIVERED)
        .groupBy("contact_id")
        .agg(
            F.min(struct("event_time", "campaign_id"))["campaign_id"].alias(
                "campaign_id"
            )
        )
        .groupBy("campaign_id")
        .agg(count("*").alias("new_contacts"))
    )
    reach = materialize(
        recipients.join(new_contacts, "campaign_id", "left").fillna({"new_contacts": 0})
    )
    time_buckets = [
        time_bucket(col("first_delivery"), width) for width in (DAY, MINUTE)
    ]
    running_totals = with_running_aggregates(
        reach,
        [],
        time_buckets,
        ["first_delivery", "campaign_id"],
        reached=total("new_contacts"),
    )
    return running_totals.select(
        *reach.columns, (col("reached") + col("new_contacts")).alias("cumulative_reach")
    )


def run_campaign_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each campaign's UTC send time and show where text and calendar date bounds disagree."""
    return build_campaign_calendar(Dataset(spark, data_dir).campaigns)


def run_campaign_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report recipients, openers, clickers and engagement rates per campaign."""
    dataset = Dataset(spark, data_dir)
    return compute_campaign_performance(dataset.events, dataset.campaigns)


def run_time_to_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the time from delivery to first open per campaign."""
    return compute_time_to_open(Dataset(spark, data_dir).events)


def run_subject_word_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare open rates by the words in a campaign's subject."""
    dataset = Dataset(spark, data_dir)
    return compute_subject_word_rates(dataset.events, dataset.campaigns)


def run_open_rate_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag sudden drops in the open rate, a sign of spam filtering."""
    return detect_open_rate_drops(Dataset(spark, data_dir).events)


def run_incremental_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how many contacts each campaign reached for the first time."""
    return compute_incremental_reach(Dataset(spark, data_dir).events)
