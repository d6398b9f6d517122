"""Forecast of late opens for recently sent emails.

Opens keep arriving for weeks, so the observed open rates of recent campaigns understate their final rates.
"""

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, floor, get, lit, when

from mailtide.functions.times import HOUR, seconds_between
from mailtide.functions.values import ratio
from mailtide.plans.sends import SEND_KEY, compute_open_delays, get_send_times
from mailtide.sources.dataset import Dataset
from mailtide.storage.scratch import materialize


def _estimate_late_open_probabilities(
    mature_sends_df: DataFrame, horizon_hours: int
) -> list[float]:
    """Estimate, by age in hours, the probability that a still-unopened email is opened within the horizon."""
    counts_by_hour = dict(
        mature_sends_df.groupBy("opened_in_hour").count().take(horizon_hours + 1)
    )
    unopened_count = counts_by_hour.get(None, 0)
    remaining_opens_by_hour = list(
        accumulate(
            counts_by_hour.get(hour, 0) for hour in reversed(range(horizon_hours))
        )
    )[::-1]
    return [
        opens / (opens + unopened_count) if opens else 0.0
        for opens in remaining_opens_by_hour
    ]


def forecast_final_opens(events: DataFrame, horizon_hours: int = 28 * 24) -> DataFrame:
    """Forecast the open rate at the horizon for each campaign with sends that have not yet reached it.

    Ages are relative to the latest event. Mature sends are used to estimate the probability of a late
    open at each age, and each `waiting` send adds that probability to the expected opens.
    """
    latest_event_time = events.agg(F.max("event_time")).scalar()
    delay_hours = floor(col("delay") / HOUR)
    send_ages_df = materialize(
        get_send_times(events)
        .join(compute_open_delays(events).select(*SEND_KEY, "delay"), SEND_KEY, "left")
        .select(
            "campaign_id",
            floor(seconds_between(col("sent_at"), latest_event_time) / HOUR)
            .cast("int")
            .alias("age"),
            when(delay_hours < horizon_hours, delay_hours).alias("opened_in_hour"),
        )
    )
    is_recent = col("age") < horizon_hours
    open_probabilities = lit(
        _estimate_late_open_probabilities(
            send_ages_df.filter(~is_recent), horizon_hours
        )
    )
    is_pending = is_recent & col("opened_in_hour").isNull()
    return (
        send_ages_df.groupBy("campaign_id")
        .agg(
            bool_or(is_recent).alias("is_recent"),
            count("*").alias("sends"),
            count("opened_in_hour").alias("opened_sends"),
            count_if(is_pending).alias("waiting"),
            F.sum(
                when(is_pending, get(open_probabilities, "age")).otherwise(0.0)
            ).alias("opens_to_come"),
        )
        .filter("is_recent")
        .drop("is_recent")
        .withColumn(
            "expected_rate", ratio(col("opened_sends") + col("opens_to_come"), "sends")
        )
    )


def run_forecast_final_opens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the final open rate of each recent campaign, including late opens."""
    return forecast_final_opens(Dataset(spark, data_dir).events)
