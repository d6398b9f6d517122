"""Sessionization of timestamped rows by inactivity gap."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright, when

from mailtide.functions.times import MINUTE, seconds, time_bucket
from mailtide.operators.joins import skew_join
from mailtide.operators.running import max_fold, total, with_running_aggregates

# A year has about 50,000 buckets of this width, few enough for one window. Narrower buckets are grouped into blocks.
_WIDE_BUCKET_SECONDS = 10 * MINUTE
_BLOCK_BITS = 15


def sessionize(
    df: DataFrame, keys: Sequence[str], start_col: str, end_col: str, gap_seconds: int
) -> DataFrame:
    """Add `session_number`, starting at 1 per `keys` in chronological order.

    Each row spans `start_col` to `end_col`, which may be the same column. A row begins a new session
    if it starts more than `gap_seconds` after every earlier row has ended.

    Rows that start in the same time bucket of width `gap_seconds` always share a session, so only one
    aggregated row per bucket is sorted. The sort size is bounded by the time range, regardless of
    how many rows a key has.
    """
    bucketed = df.withColumn("_slot", time_bucket(col(start_col), gap_seconds))
    buckets = bucketed.groupBy(*keys, "_slot").agg(
        F.min(start_col).alias("first"), F.max(end_col).alias("last")
    )
    blocks = (
        []
        if gap_seconds >= _WIDE_BUCKET_SECONDS
        else [shiftright("_slot", _BLOCK_BITS)]
    )

    with_prev_end = with_running_aggregates(
        buckets, keys, blocks, ["_slot"], busy_until=max_fold("last")
    )
    new_session_flag = when(
        col("first") <= col("busy_until") + seconds(gap_seconds), 0
    ).otherwise(1)
    running_counts = with_running_aggregates(
        with_prev_end.withColumn("begins", new_session_flag),
        keys,
        blocks,
        ["_slot"],
        begun=total("begins"),
    )
    session_numbers = running_counts.select(
        *keys, "_slot", (col("begun") + col("begins")).alias("session_number")
    )
    return skew_join(bucketed, session_numbers, [*keys, "_slot"]).drop("_slot")
