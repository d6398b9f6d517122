"""Tables updated incrementally from streams of API responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, max_by, window

from mailtide import schemas
from mailtide.functions.bodies import THROTTLED
from mailtide.operators.joins import skew_join
from mailtide.operators.shapes import empty_table
from mailtide.sources import statistics
from mailtide.sources.dataset import Dataset
from mailtide.sources.listings import extract_campaign_versions
from mailtide.sources.responses import get_answered_requests, good_response
from mailtide.storage.changelog import ChangeLog, aggregate_by, latest_by
from mailtide.storage.scratch import create_workspace
from mailtide.streaming.live_table import (
    LiveTable,
    deduplicate_stream,
    build_changelog_live_table,
)


def _extract_response_events(responses: DataFrame, batch_id: int) -> DataFrame:
    """Extract events from each successful response. An empty one yields a placeholder row so it is still tracked."""
    attempts = responses.withColumn("attempt", col("response_id"))
    successful = get_answered_requests(
        attempts, [*schemas.STATS_REQUEST_KEY, "attempt"], schemas.STATS_BODY
    )
    flattened = statistics.flatten_events(successful, keep_empty=True)
    return statistics.select_staging_columns(flattened).withColumn(
        "batch_id", lit(batch_id).cast("long")
    )


def _filter_latest_responses(rows: DataFrame) -> DataFrame:
    """Keep the rows of each request's latest response, taken only from the first batch that contained it."""
    join_keys = ["response_id", "batch_id"]
    first_batches = rows.groupBy(*schemas.STATS_REQUEST_KEY, "response_id").agg(
        F.min("batch_id").alias("batch_id")
    )
    latest_responses = first_batches.groupBy(*schemas.STATS_REQUEST_KEY).agg(
        F.max("response_id").alias("response_id"),
        max_by("batch_id", "response_id").alias("batch_id"),
    )
    return skew_join(
        rows, latest_responses.select(*join_keys), join_keys, "left_semi"
    ).select(*rows.columns)


def stream_load_events(responses: DataFrame, output_dir: str) -> LiveTable:
    """Load the events from each request's latest successful response.

    Invalid events from every successful response go to `output_dir/rejected`, even if a newer response
    supersedes it, so the quarantine does not depend on arrival order or batch boundaries.
    """
    spark = responses.sparkSession
    empty_events = _extract_response_events(empty_table(spark, responses.schema), 0)
    event_log = ChangeLog(
        spark, f"{output_dir}/events", empty_events.schema, _filter_latest_responses
    )
    rejected_schema = statistics.rejected_events(empty_events).schema
    rejected_log = ChangeLog(
        spark, f"{output_dir}/rejected", rejected_schema, lambda rows: rows.distinct()
    )

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        new_events = event_log.append(
            _extract_response_events(batch, batch_id), batch_id
        )
        rejected_log.append(statistics.rejected_events(new_events), batch_id)

    return LiveTable(
        responses,
        output_dir,
        apply_batch,
        lambda: statistics.select_valid_events(event_log.read(), "response_id"),
    )


def stream_upsert_campaigns(pages: DataFrame, output_dir: str) -> LiveTable:
    """Upsert the latest complete record per campaign ID from successful pages, regardless of campaign status."""
    keep_latest = latest_by(["campaign_id"], ["response_id", "item_index"])
    return build_changelog_live_table(
        pages,
        output_dir,
        changes=lambda batch, batch_id: keep_latest(extract_campaign_versions(batch)),
        fold=keep_latest,
        present=lambda df: df.drop("item_index", "fetched_at"),
    )


def stream_extract_progress(
    responses: DataFrame,
    output_dir: str,
    window_duration: str = "5 minutes",
    alert_percent: int = 20,
) -> LiveTable:
    """Count distinct responses per window by outcome, setting `alert` if over `alert_percent` are unsuccessful."""
    outcomes = responses.select(
        "response_id",
        "fetched_at",
        good_response().alias("good"),
        col("http_status").eqNullSafe(THROTTLED).alias("throttled"),
    )

    def count_outcomes(rows: DataFrame, batch_id: int) -> DataFrame:
        return rows.groupBy(
            window("fetched_at", window_duration)["start"].alias("window_start")
        ).agg(
            count("*").alias("responses"),
            count_if("good").alias("good"),
            count_if("throttled").alias("throttled"),
        )

    merge_counts = aggregate_by(
        ["window_start"], responses=F.sum, good=F.sum, throttled=F.sum
    )
    unsuccessful_count = col("responses") - col("good")
    derived_columns = {
        "failed": unsuccessful_count - col("throttled"),
        "alert": unsuccessful_count * 100 > col("responses") * alert_percent,
    }
    return build_changelog_live_table(
        deduplicate_stream(outcomes),
        output_dir,
        count_outcomes,
        merge_counts,
        lambda df: df.withColumns(derived_columns),
    )


def run_stream_load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the event table as statistics responses arrive."""
    responses = Dataset(spark, data_dir).stream("stats_responses")
    return stream_load_events(
        responses, create_workspace(spark, "live-events")
    ).catch_up()


def run_stream_upsert_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert one row per campaign as listing pages arrive."""
    pages = Dataset(spark, data_dir).stream("campaign_pages")
    return stream_upsert_campaigns(
        pages, create_workspace(spark, "live-campaigns")
    ).catch_up()


def run_stream_extract_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor a running extract's responses, throttling and failures in five-minute windows."""
    responses = Dataset(spark, data_dir).stream("stats_responses")
    return stream_extract_progress(
        responses, create_workspace(spark, "live-progress")
    ).catch_up()
