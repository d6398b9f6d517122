"""Approximate reports built on mergeable sketches, trading a small, documented error for a much cheaper job."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    create_map,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    trunc,
)

from mailtide.functions.times import month_start
from mailtide.plans.campaign_facts import (
    build_campaign_dimension,
    join_campaign_attributes,
)
from mailtide.plans.reports.clicks import link_clicks
from mailtide.plans.sends import SEND_KEY, compute_open_delays
from mailtide.sources.dataset import Dataset
from mailtide.storage.scratch import materialize, create_workspace
from mailtide.storage.tables import publish

TIME_GRAINS = ("month", "quarter", "year")

_SKETCH_GROUPS = 512


def build_monthly_reach_sketches(
    events: DataFrame, campaigns: DataFrame, precision: int = 14
) -> DataFrame:
    """Build a HyperLogLog `sketch` of contacts per segment, event type and send month.

    At the default precision a sketch takes at most 16 KB and has a standard error of 0.8%.
    """
    dated_campaigns = build_campaign_dimension(campaigns).filter(
        col("month").isNotNull()
    )
    return (
        join_campaign_attributes(
            events.select(*SEND_KEY, "event_type"), dated_campaigns, "segment", "month"
        )
        .groupBy("segment", "event_type", "month")
        .agg(hll_sketch_agg("contact_id", precision).alias("sketch"))
    )


def approx_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct contacts per month, quarter and year by merging the monthly sketches."""
    period_starts = create_map(
        *[expr for grain in TIME_GRAINS for expr in (lit(grain), trunc("month", grain))]
    )
    return (
        sketches.select("*", explode(period_starts).alias("span_kind", "span_start"))
        .groupBy("segment", "event_type", "span_kind", "span_start")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("contacts"))
    )


def approx_open_delay(
    events: DataFrame,
    percentiles: Sequence[int] = (10, 25, 50, 90, 99),
    rank_error: float = 0.002,
) -> DataFrame:
    """Estimate percentiles of the seconds from delivery to first open, per delivery month.

    Each estimate is an observed delay with a relative rank error of at most `rank_error` within its month.
    """
    estimates = percentile_approx(
        "delay",
        [percentile / 100 for percentile in percentiles],
        math.ceil(1 / rank_error),
    )
    delay_by_percentile = map_from_arrays(lit(list(percentiles)), "estimates")
    return (
        compute_open_delays(events)
        .groupBy(month_start(col("sent_at")).alias("month"))
        .agg(count("*").alias("delays"), estimates.alias("estimates"))
        .select(
            "*", explode(delay_by_percentile).alias("percentile_rank", "delay_seconds")
        )
        .select("month", "percentile_rank", "delays", "delay_seconds")
    )


def approx_heavy_links(
    events: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find heavy hitters: every link with at least `min_share` of all clicks, and none below `min_share - tolerance`.

    A single pass builds a frequent-items sketch per task, so click rows are never shuffled. Sketches
    are merged in groups so that no task receives all of them, and the group counts are then summed.
    Reading m items from a sketch with m counters has a count error of at most 8 / m of its rows;
    m is chosen so that this is half the tolerance.
    """
    num_counters = lit(math.ceil(8 / (tolerance / 2)))
    top_k = call_function("approx_top_k", col("link"), num_counters, num_counters)
    partial_counts = materialize(
        link_clicks(events)
        .groupBy((spark_partition_id() % _SKETCH_GROUPS).alias("group"))
        .agg(top_k.alias("leaders"), count("*").alias("rows"))
    )
    return (
        partial_counts.select(inline("leaders").alias("link", "estimate"))
        .groupBy("link")
        .agg(F.sum("estimate").alias("click_rows"))
        .withColumn("all_rows", partial_counts.agg(F.sum("rows")).scalar())
        .filter(col("click_rows") >= col("all_rows") * (min_share - tolerance / 2))
    )


def run_approx_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate reach by month, quarter and year from stored monthly sketches."""
    dataset = Dataset(spark, data_dir)
    sketches = build_monthly_reach_sketches(dataset.events, dataset.campaigns)
    return approx_reach(publish(sketches, create_workspace(spark, "reach-sketches")))


def run_approx_open_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distribution of the time from delivery to first open, per month."""
    return approx_open_delay(Dataset(spark, data_dir).events)


def run_approx_heavy_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the links with a large share of all clicks in a single pass."""
    return approx_heavy_links(Dataset(spark, data_dir).events)
