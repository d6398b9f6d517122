"""Reader clustering and Markov chain projection of reader activity levels."""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lead, lit

from mailtide.functions.times import HOUR, seconds
from mailtide.functions.values import flag
from mailtide.operators.shapes import literal_table
from mailtide.plans.campaign_facts import FULL_EXTRACT_RANGE, SendDateRange
from mailtide.plans.models.fitting import build_feature_vector, build_kmeans
from mailtide.plans.reports.readership import fill_missing_months
from mailtide.plans.sends import SEND_KEY, compute_open_delays, sends
from mailtide.sources.dataset import Dataset
from mailtide.sources.periods import Period
from mailtide.storage.scratch import materialize

RATE_COLUMNS = ("open_rate", "click_rate", "quick_rate")
READER_STATES = ("silent", "light", "heavy")


def compute_reader_rates(events: DataFrame, min_sends: int = 5) -> DataFrame:
    """Compute the open, click and first-hour open rates of each contact with at least `min_sends` sends."""
    is_quick_open = col("opened_at") <= col("sent_at") + seconds(HOUR)
    outcomes = (col("opened"), col("clicked"), is_quick_open)
    rate_exprs = [
        avg(flag(outcome)).alias(name)
        for name, outcome in zip(RATE_COLUMNS, outcomes, strict=True)
    ]
    return (
        sends(events)
        .join(
            compute_open_delays(events).select(*SEND_KEY, "opened_at"), SEND_KEY, "left"
        )
        .groupBy("contact_id")
        .agg(F.count("*").alias("sends"), *rate_exprs)
        .filter(col("sends") >= min_sends)
        .drop("sends")
    )


def cluster_readers(
    events: DataFrame, num_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster readers with k-means on their three engagement rates.

    Many readers have identical rates, so the model is fitted on distinct points weighted by reader count.
    """
    reader_rates_df = materialize(compute_reader_rates(events))
    if reader_rates_df.isEmpty():
        return reader_rates_df.withColumn("cluster_id", lit(0))
    # K-means scans its input repeatedly and needs a stable row order, which a shuffle does not guarantee.
    weighted_points_df = materialize(
        reader_rates_df.groupBy(*RATE_COLUMNS).count()
    ).select(build_feature_vector(RATE_COLUMNS), "count")
    model = (
        build_kmeans(num_clusters, "cluster_id", seed)
        .setWeightCol("count")
        .setMaxIter(100)
        .fit(weighted_points_df)
    )
    return model.transform(
        reader_rates_df.select("*", build_feature_vector(RATE_COLUMNS))
    ).drop("features")


def project_readership(
    events: DataFrame,
    campaigns: DataFrame,
    year: int = 2022,
    months_ahead: int = 12,
    min_heavy_opens: int = 5,
    send_range: SendDateRange = FULL_EXTRACT_RANGE,
) -> DataFrame:
    """Project December's reader counts forward using the monthly state transitions observed in `year`.

    Transitions are counted in Spark; only the resulting 3x3 matrix is multiplied on the driver.
    """
    month_window = Window.partitionBy("contact_id").orderBy("month")
    transitions_df = (
        fill_missing_months(
            events, campaigns, send_range, Period(date(year, 1, 1), date(year, 12, 31))
        )
        .withColumn(
            "state", flag(col("total") > 0) + flag(col("total") >= min_heavy_opens)
        )
        .withColumns(
            {
                "next_state": lead("state").over(month_window),
                "has_begun": F.max("state").over(month_window) > 0,
            }
        )
        .filter("has_begun")
        .groupBy("state", "next_state")
        .count()
    )
    num_states = len(READER_STATES)
    contact_counts, transition_counts = np.zeros(num_states), np.zeros(
        (num_states, num_states)
    )
    for state, next_state, count in transitions_df.collect():
        if next_state is None:
            contact_counts[state] = count
        else:
            transition_counts[state, next_state] = count
    row_totals = transition_counts.sum(axis=1, keepdims=True)
    transition_matrix = np.divide(
        transition_counts, row_totals, out=np.eye(num_states), where=row_totals > 0
    )

    rows = []
    for month in range(months_ahead + 1):
        rows += [
            (month, name, expected)
            for name, expected in zip(
                READER_STATES, contact_counts.tolist(), strict=True
            )
        ]
        contact_counts = contact_counts @ transition_matrix
    return literal_table(
        events.sparkSession,
        rows,
        "months_ahead int, reader_state string, expected_contacts double",
    )


def run_cluster_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group readers into up to five clusters by their open, click and first-hour open rates."""
    return cluster_readers(Dataset(spark, data_dir).events)


def run_project_readership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project next year's silent, light and heavy reader counts."""
    dataset = Dataset(spark, data_dir)
    return project_readership(dataset.events, dataset.campaigns)
