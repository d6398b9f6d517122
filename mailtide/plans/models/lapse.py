"""Churn model: predicts the probability that an active reader stops opening emails."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    datediff,
    explode,
    lit,
    log,
    log1p,
    when,
)

from mailtide.functions.values import flag
from mailtide.plans.campaign_facts import is_event_type, filter_by_event_type
from mailtide.plans.models.fitting import (
    DEFAULT_CUTOFF,
    fit_logistic,
    smoothed_log_odds,
)
from mailtide.plans.sends import SEND_KEY
from mailtide.schemas import DELIVERED, OPENED
from mailtide.sources.dataset import Dataset
from mailtide.sources.periods import Period
from mailtide.storage.scratch import materialize

# A reader is active if they opened in the last 90 days, and lapses if they have no opens in the next 60.
CURRENT_DAYS, HORIZON_DAYS = 90, 60

FEATURES = (
    "days_since_open",
    "log_days_since_open",
    "log_days_since_send",
    "opens",
    "recent_sends",
    "odds",
    "ignored",
)


def _aggregate_daily_activity(events: DataFrame) -> DataFrame:
    """Count the distinct campaigns delivered (`sends`) and opened (`opens`) per contact and day."""
    return (
        filter_by_event_type(events, DELIVERED, OPENED)
        .select(*SEND_KEY, "event_type", col("event_time").cast("date").alias("day"))
        .distinct()
        .groupBy("contact_id", "day")
        .agg(
            count_if(is_event_type(DELIVERED)).alias("sends"),
            count_if(is_event_type(OPENED)).alias("opens"),
        )
    )


def _build_reader_features(
    daily_df: DataFrame, as_of_dates: Sequence[date]
) -> DataFrame:
    """Build features from prior days and the `lapsed` label for the readers active on each as-of date."""
    age = col("age")

    def trailing_sum(days: int, column: str) -> Column:
        return F.sum(col(column) * flag(age.between(1, days)))

    def days_since(column: str) -> Column:
        return F.min(when((age > 0) & (col(column) > 0), age))

    return (
        daily_df.withColumn("as_of", explode(lit(list(as_of_dates))))
        .withColumn("age", datediff("as_of", "day"))
        .filter(age.between(1 - HORIZON_DAYS, CURRENT_DAYS))
        .withColumn(
            "days_since_open",
            days_since("opens").over(Window.partitionBy("contact_id", "as_of")),
        )
        .filter(col("days_since_open").isNotNull())
        .groupBy("contact_id", "as_of", "days_since_open")
        .agg(
            log("days_since_open").alias("log_days_since_open"),
            log(coalesce(days_since("sends"), lit(CURRENT_DAYS + 1))).alias(
                "log_days_since_send"
            ),
            log(trailing_sum(CURRENT_DAYS, "opens")).alias("opens"),
            log1p(trailing_sum(30, "sends")).alias("recent_sends"),
            smoothed_log_odds(
                trailing_sum(CURRENT_DAYS, "opens"), trailing_sum(CURRENT_DAYS, "sends")
            ).alias("odds"),
            log1p(
                F.sum(col("sends") * flag(age.between(1, col("days_since_open") - 1)))
            ).alias("ignored"),
            flag(count_if((age <= 0) & (col("opens") > 0)) == 0).alias("lapsed"),
        )
    )


def predict_lapse(
    events: DataFrame,
    cutoff: date = DEFAULT_CUTOFF,
    training_days: int = 4,
    days_between: int = 20,
) -> DataFrame:
    """Return the lapse `probability` and actual `lapsed` label for each reader active at `cutoff`.

    The model is trained on reader snapshots from `training_days` earlier dates, `days_between` days
    apart. The latest is the last date whose label horizon had fully elapsed by the cutoff.
    """
    training_dates = [
        cutoff - timedelta(HORIZON_DAYS + i * days_between)
        for i in range(training_days)
    ]
    observation_period = Period(
        training_dates[-1] - timedelta(CURRENT_DAYS), cutoff + timedelta(HORIZON_DAYS)
    )
    daily_df = materialize(
        _aggregate_daily_activity(
            events.filter(observation_period.holds(col("event_time")))
        )
    )
    training_df = materialize(
        _build_reader_features(daily_df.filter(col("day") < cutoff), training_dates)
    )
    model = fit_logistic(training_df, FEATURES, "lapsed")
    return _build_reader_features(daily_df, [cutoff]).select(
        "contact_id", "lapsed", model.probability().alias("probability")
    )


def run_predict_lapse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which active readers are about to stop opening emails."""
    return predict_lapse(Dataset(spark, data_dir).events)
