"""Shared model utilities: time-based splits, feature helpers, and models that score via Column expressions."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, exp, greatest, lit, log

# Forecasts are trained on events before this date and evaluated on events on or after it.
DEFAULT_CUTOFF = date(2023, 1, 1)


def utc_midnight(day: date) -> Column:
    """Return the start of `day` in UTC."""
    return lit(day).cast("timestamp_ntz")


def filter_events_before(events: DataFrame, cutoff: date) -> DataFrame:
    """Return the events that occurred before the start of `cutoff`."""
    return events.filter(col("event_time") < utc_midnight(cutoff))


def build_feature_vector(feature_cols: Sequence[str]) -> Column:
    """Assemble the numeric `feature_cols` into the `features` vector that Spark ML estimators expect."""
    return array_to_vector(
        array(*[col(name).cast("double") for name in feature_cols])
    ).alias("features")


def build_kmeans(num_clusters: int, prediction_col: str, seed: int) -> KMeans:
    """Build a k-means estimator with the row solver; the default fails on fewer distinct points than clusters."""
    return KMeans(k=num_clusters, predictionCol=prediction_col, seed=seed, solver="row")


def smoothed_log_odds(successes: Column, trials: Column) -> Column:
    """Return the log odds of success, adding 0.5 to both successes and failures to keep it finite."""
    return log((successes + 0.5) / (greatest(trials - successes, lit(0)) + 0.5))


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression: an intercept and one weight per feature column."""

    intercept: float
    weights: Mapping[str, float]

    def probability(self) -> Column:
        """Return the predicted probability that a row's label is 1."""
        margin = sum(
            (col(name) * weight for name, weight in self.weights.items()),
            lit(self.intercept),
        )
        return 1 / (1 + exp(-margin))


def fit_logistic(
    examples: DataFrame, features: Sequence[str], label: str
) -> LogisticModel:
    """Fit a logistic regression to a 0/1 `label`, or use the smoothed base rate if only one class is present.

    The L2 penalty is a fixed prior on the weights, so its influence decreases as the training set grows.
    """
    num_examples, num_positives = examples.agg(
        count("*"), count_if(col(label) == 1)
    ).first()
    if num_positives in (0, num_examples):
        return LogisticModel(
            math.log((num_positives + 1) / (num_examples - num_positives + 1)), {}
        )
    estimator = LogisticRegression(
        labelCol=label, regParam=5 / num_examples, maxIter=50, tol=1e-5
    )
    model = estimator.fit(examples.select(build_feature_vector(features), label))
    # Round to make refits reproducible: the trailing digits depend on task completion order.
    intercept, *weights = (
        round(float(value), 6)
        for value in (model.intercept, *model.coefficients.toArray())
    )
    return LogisticModel(intercept, dict(zip(features, weights, strict=True)))
