"""Click reports: top links, destinations, scanner detection and attribution to opens."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    row_number,
    when,
)

from mailtide.functions.text import link_host, link_path
from mailtide.functions.times import MINUTE, seconds, seconds_between, time_bucket
from mailtide.functions.values import flag, ratio
from mailtide.operators.joins import skew_join
from mailtide.operators.running import max_fold, total, with_running_aggregates
from mailtide.plans.campaign_facts import is_event_type, filter_by_event_type
from mailtide.plans.sends import SEND_KEY, get_send_times
from mailtide.schemas import CLICKED, OPENED
from mailtide.sources.dataset import Dataset
from mailtide.storage.scratch import materialize


def link_clicks(events: DataFrame) -> DataFrame:
    """Return click events with a non-empty link."""
    return filter_by_event_type(events, CLICKED).filter(col("link") != "")


def top_links(events: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each campaign's `top_n` links, ranked by distinct clickers, then total clicks, then link."""
    clicks = link_clicks(events)
    link_stats = clicks.groupBy("campaign_id", "link").agg(
        count_distinct("contact_id").alias("clickers"),
        F.sum(coalesce("event_count", lit(1))).alias("click_total"),
    )
    # Spark applies the per-campaign rank limit within each task before the shuffle.
    rank_window = Window.partitionBy("campaign_id").orderBy(
        desc("clickers"), desc("click_total"), "link"
    )
    ranked_links = link_stats.withColumn(
        "link_rank", row_number().over(rank_window)
    ).filter(col("link_rank") <= top_n)
    campaign_clickers = clicks.groupBy("campaign_id").agg(
        count_distinct("contact_id").alias("all_clickers")
    )
    return ranked_links.join(campaign_clickers, "campaign_id").select(
        "campaign_id",
        "link_rank",
        "link",
        "clickers",
        "click_total",
        ratio("clickers", "all_clickers").alias("clicker_share"),
    )


def count_clicks_by_destination(events: DataFrame) -> DataFrame:
    """Count clicks per host and path, ignoring the query string and fragment. Non-web links form one group."""
    link = col("link")
    return (
        filter_by_event_type(events, CLICKED)
        .withColumns({"host": link_host(link), "page_path": link_path(link)})
        .groupBy("host", "page_path")
        .agg(
            count("*").alias("click_rows"),
            count_distinct("contact_id").alias("clickers"),
            count_distinct("campaign_id").alias("campaign_count"),
            F.min("event_time").alias("first_click"),
            F.max("event_time").alias("last_click"),
        )
    )


def compute_human_click_counts(
    events: DataFrame, scan_window_seconds: int = 10, min_scanner_links: int = 3
) -> DataFrame:
    """Count contacts with email scanner clicks and contacts with human clicks, per campaign.

    Clicks on at least `min_scanner_links` distinct links within `scan_window_seconds` of delivery
    indicate a scanner. A scanned contact who also clicked outside that window counts as both.
    """
    clicks = filter_by_event_type(events, CLICKED).select(
        *SEND_KEY, "event_time", "link"
    )
    in_scan_window = col("event_time").between(
        col("sent_at"), col("sent_at") + seconds(scan_window_seconds)
    )
    clickers = (
        skew_join(clicks, get_send_times(events), SEND_KEY, "left")
        .groupBy(*SEND_KEY)
        .agg(
            (
                count_distinct(when(in_scan_window, col("link"))) >= min_scanner_links
            ).alias("scanned"),
            (count_if(in_scan_window) < count("*")).alias("took_time"),
        )
    )
    return clickers.groupBy("campaign_id").agg(
        count("*").alias("clickers"),
        count_if("scanned").alias("scanned_clickers"),
        count_if(~col("scanned") | col("took_time")).alias("human_clickers"),
    )


def click_attribution(events: DataFrame) -> DataFrame:
    """Attribute each distinct click to the latest open of the same send at or before it, if any.

    This as-of join uses running aggregates over opens and clicks ordered by time, with opens first
    on ties. That avoids joining each click to every open.
    """
    is_click = col("is_click")
    event_time = col("event_time")
    timeline = materialize(
        filter_by_event_type(events, OPENED, CLICKED)
        .select(
            *SEND_KEY,
            event_time,
            is_event_type(CLICKED).alias("is_click"),
            when(is_event_type(CLICKED), col("link")).alias("link"),
        )
        .distinct()
    )
    with_prior_opens = with_running_aggregates(
        timeline.withColumns(
            {"opens": flag(~is_click), "opened_at": when(~is_click, event_time)}
        ),
        SEND_KEY,
        [time_bucket(event_time, MINUTE)],
        ["event_time", "is_click"],
        opens_so_far=total("opens"),
        open_time=max_fold("opened_at"),
    )
    return with_prior_opens.filter(is_click).select(
        *SEND_KEY,
        event_time.alias("click_time"),
        "link",
        "open_time",
        when(col("opens_so_far") > 0, col("opens_so_far")).alias("open_number"),
        seconds_between(col("open_time"), event_time).alias("seconds_since_open"),
    )


def run_top_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the three most clicked links of every campaign."""
    return top_links(Dataset(spark, data_dir).events)


def run_link_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks per destination page across campaigns."""
    return count_clicks_by_destination(Dataset(spark, data_dir).events)


def run_human_click_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Separate human clicks from email scanner clicks."""
    return compute_human_click_counts(Dataset(spark, data_dir).events)


def run_click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each click to the latest preceding open."""
    return click_attribution(Dataset(spark, data_dir).events)
