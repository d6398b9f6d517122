"""Incremental detection of bot-like click bursts.

Every burst is stored as one row per link, regardless of size, because a late click may extend it or
merge it with the next. Each batch retracts the stored bursts its clicks could affect by appending
their rows with negated counts, then appends the result of merging them with the new clicks.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, when

from mailtide.functions.times import seconds
from mailtide.functions.values import flag
from mailtide.operators.joins import skew_join
from mailtide.operators.sessions import sessionize
from mailtide.plans.campaign_facts import filter_by_event_type
from mailtide.schemas import CLICKED, DATE, LONG, TEXT, UTC_TIME, table
from mailtide.sources.dataset import Dataset
from mailtide.storage.changelog import ChangeLog, aggregate_by
from mailtide.storage.scratch import materialize, create_workspace
from mailtide.streaming.history import in_affected_buckets
from mailtide.streaming.live_table import LiveTable

_BURST_KEY = ["contact_id", "burst_start", "burst_end"]

# `day` is the date of the burst, or null for the few bursts that span midnight.
_BURST_LINKS_SCHEMA = table(
    contact_id=LONG,
    burst_start=UTC_TIME,
    burst_end=UTC_TIME,
    day=DATE,
    link=TEXT,
    click_rows=LONG,
    links=LONG,
    optional=["day", "link"],
)


def _compute_net_changes(changes: DataFrame, *extra_keys: str) -> DataFrame:
    totals = aggregate_by([*_BURST_KEY, *extra_keys], click_rows=F.sum, links=F.sum)(
        changes
    )
    return totals.filter(col("click_rows") != 0)


def _aggregate_by_link(clicks: DataFrame) -> DataFrame:
    return clicks.groupBy(*_BURST_KEY, "link").agg(
        F.sum("click_rows").alias("click_rows"),
        flag(col("link").isNotNull()).cast("long").alias("links"),
    )


def _find_overlapping_bursts(
    burst_log: ChangeLog, batch_id: int, clicks: DataFrame, gap_seconds: int
) -> DataFrame:
    """Return stored bursts on the affected days that overlap the time range of their contact's new clicks."""
    since = col("burst_start") - seconds(gap_seconds)
    until = col("burst_end") + seconds(gap_seconds)
    affected_days = clicks.withColumn(
        "day", explode(sequence(since.cast("date"), until.cast("date")))
    )
    history_filter = in_affected_buckets(affected_days) if batch_id else None
    history = burst_log.read(before_batch=batch_id, where=history_filter).drop("day")
    time_ranges = clicks.groupBy("contact_id").agg(
        F.min(since).alias("since"), F.max(until).alias("until")
    )
    overlaps = (col("burst_end") >= col("since")) & (col("burst_start") <= col("until"))
    return (
        skew_join(history, time_ranges, "contact_id")
        .filter(overlaps)
        .select(*history.columns)
    )


def _with_day(bursts: DataFrame) -> DataFrame:
    start_date = col("burst_start").cast("date")
    end_date = col("burst_end").cast("date")
    return bursts.withColumn("day", when(start_date == end_date, end_date))


def _merged(sessionized: DataFrame) -> DataFrame:
    """Merge each contact's rows with the same `session_number` into a single burst."""
    session_key = ["contact_id", "session_number"]
    bounds = aggregate_by(session_key, burst_start=F.min, burst_end=F.max)(sessionized)
    return _aggregate_by_link(
        skew_join(sessionized.drop("burst_start", "burst_end"), bounds, session_key)
    )


def stream_click_bursts(
    events: DataFrame, output_dir: str, gap_seconds: int = 2, min_links: int = 3
) -> LiveTable:
    """Track each contact's bursts: clicks at most `gap_seconds` apart on at least `min_links` distinct links."""
    spark = events.sparkSession
    burst_log = ChangeLog(
        spark,
        f"{output_dir}/bursts",
        _BURST_LINKS_SCHEMA,
        lambda changes: _compute_net_changes(changes, "day", "link"),
        cluster_by=["day"],
    )

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        clicks = materialize(_aggregate_by_link(batch))
        overlapping = materialize(
            _find_overlapping_bursts(burst_log, batch_id, clicks, gap_seconds)
        )
        sessionized = sessionize(
            clicks.unionByName(overlapping),
            ["contact_id"],
            "burst_start",
            "burst_end",
            gap_seconds,
        )
        inserts = _merged(materialize(sessionized))
        retractions = overlapping.withColumns(
            {"click_rows": -col("click_rows"), "links": -col("links")}
        )
        burst_log.append(_with_day(inserts.unionByName(retractions)), batch_id)

    burst_columns = {
        "burst_start": col("event_time"),
        "burst_end": col("event_time"),
        "click_rows": lit(1),
    }
    click_stream = (
        filter_by_event_type(events, CLICKED)
        .withColumns(burst_columns)
        .select(*_BURST_KEY, "link", "click_rows")
    )
    return LiveTable(
        click_stream,
        output_dir,
        apply_batch,
        lambda: _compute_net_changes(burst_log.read()).filter(
            col("links") >= min_links
        ),
    )


def run_stream_click_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bot-like click bursts in the event stream."""
    events = Dataset(spark, data_dir).stream("mail_events")
    return stream_click_bursts(
        events, create_workspace(spark, "live-bursts")
    ).catch_up()
