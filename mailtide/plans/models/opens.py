"""Open probability model based on the recipient's activity before the send date."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    lit,
    log1p,
    posexplode,
    unix_date,
    when,
)

from mailtide.functions.values import flag
from mailtide.operators.joins import skew_join
from mailtide.plans.campaign_facts import filter_by_event_type
from mailtide.plans.models.fitting import (
    DEFAULT_CUTOFF,
    fit_logistic,
    utc_midnight,
    smoothed_log_odds,
)
from mailtide.plans.sends import SEND_KEY, sends
from mailtide.schemas import DELIVERED, OPENED
from mailtide.sources.dataset import Dataset
from mailtide.storage.scratch import materialize

FEATURES = (
    "odds_ever",
    "odds_90_days",
    "odds_21_days",
    "experience",
    "ignored_sends",
    "never_opened",
)

# Emails sent this close to the cutoff may still be opened, so they are excluded from training.
_LABEL_MATURITY_DELAY = timedelta(days=3)


def _build_daily_features(sends_df: DataFrame) -> DataFrame:
    """Build features per contact and send date, using only strictly earlier days.

    An open counts from the day on which both it and its delivery are known. The windows run over
    one row per day, so their partition size is bounded by the number of calendar days.
    """
    open_known_at = when(col("opened"), greatest("sent_at", "first_open"))
    daily_df = (
        sends_df.select(
            "contact_id",
            posexplode(array("sent_at", open_known_at)).alias("is_open", "time"),
        )
        .filter(col("time").isNotNull())
        .groupBy("contact_id", col("time").cast("date").alias("day"))
        .agg(F.sum(1 - col("is_open")).alias("sends"), F.sum("is_open").alias("opens"))
    )
    day_window = Window.partitionBy("contact_id").orderBy(unix_date("day"))
    history_window = day_window.rangeBetween(Window.unboundedPreceding, -1)

    def lagged_cumsum(column: str, lag_days: int = 1) -> Column:
        return coalesce(
            F.sum(column).over(
                day_window.rangeBetween(Window.unboundedPreceding, -lag_days)
            ),
            lit(0),
        )

    def trailing_log_odds(days: int) -> Column:
        return smoothed_log_odds(
            *[
                lagged_cumsum(column) - lagged_cumsum(column, days + 1)
                for column in ("opens", "sends")
            ]
        )

    sends_before = col("sends_before")
    sends_until_last_open = F.max(
        when(col("opens") > 0, sends_before + col("sends"))
    ).over(history_window)
    feature_exprs = {
        "odds_ever": smoothed_log_odds(lagged_cumsum("opens"), sends_before),
        "odds_90_days": trailing_log_odds(90),
        "odds_21_days": trailing_log_odds(21),
        "experience": log1p(sends_before),
        "ignored_sends": log1p(sends_before - coalesce(sends_until_last_open, lit(0))),
        "never_opened": flag(lagged_cumsum("opens") == 0),
    }
    features_df = daily_df.withColumn(
        "sends_before", lagged_cumsum("sends")
    ).withColumns(feature_exprs)
    return features_df.filter(col("sends") > 0).select("contact_id", "day", *FEATURES)


def predict_opens(events: DataFrame, cutoff: date = DEFAULT_CUTOFF) -> DataFrame:
    """Return the open `probability` and actual `opened` label for each send on or after `cutoff`.

    Features use only earlier days, so they are computed once for both training and scoring.
    Opens on or after the cutoff are masked in the training labels to prevent leakage.
    """
    sends_df = materialize(
        sends(filter_by_event_type(events, DELIVERED, OPENED)).select(
            *SEND_KEY, "sent_at", "first_open", "opened"
        )
    )
    send_date = col("sent_at").cast("date")
    is_observable = (send_date >= cutoff) | (col("first_open") < utc_midnight(cutoff))
    labels_df = sends_df.select(
        *SEND_KEY,
        send_date.alias("day"),
        flag(col("opened") & is_observable).alias("opened")
    )
    features_df = materialize(
        skew_join(labels_df, _build_daily_features(sends_df), ["contact_id", "day"])
    )
    model = fit_logistic(
        features_df.filter(col("day") < cutoff - _LABEL_MATURITY_DELAY),
        FEATURES,
        "opened",
    )
    return features_df.filter(col("day") >= cutoff).select(
        *SEND_KEY, "opened", model.probability().alias("probability")
    )


def run_predict_opens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on past sends and predict the open probability of each new email."""
    return predict_opens(Dataset(spark, data_dir).events)
