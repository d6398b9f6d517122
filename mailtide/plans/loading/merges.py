"""Idempotent incremental updates to stored tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lit,
    max_by,
    struct,
    when,
)

from mailtide import schemas
from mailtide.functions.bodies import NOT_FOUND
from mailtide.operators.joins import skew_join
from mailtide.operators.shapes import union_with_source_flag
from mailtide.sources.dataset import Dataset
from mailtide.sources.listings import scan_campaigns
from mailtide.sources.periods import Period, matches_any_period
from mailtide.sources.statistics import (
    flatten_events,
    select_valid_events,
    normalize_events,
    get_answered_stats_requests,
)
from mailtide.storage.scratch import materialize
from mailtide.storage.tables import MONTH_COLUMN, StoredTable

logger = logging.getLogger(__name__)

ERASURE_LOG = schemas.table(
    contact_id=schemas.LONG, rows_removed=schemas.LONG, snapshot=schemas.TEXT
)

# When deduplicating by campaign id, keep the row that sorts highest on these columns.
_CAMPAIGN_TIEBREAK_COLUMNS = (
    "sent_raw",
    "name",
    "subject",
    "campaign_type",
    "status",
    "test_sent",
)

# Marks a load that left the whole table deduplicated by event key.
_MERGED = "MERGED"


def upsert_campaigns(table: StoredTable, updates_df: DataFrame) -> DataFrame:
    """Upsert `updates_df` into `table` and return one row per campaign id with its merge `action`."""
    record = struct(*_CAMPAIGN_TIEBREAK_COLUMNS)
    is_fresh = col("is_fresh")
    versions_df = (
        union_with_source_flag(table.read(), updates_df, "is_fresh")
        .groupBy("campaign_id")
        .agg(
            F.max(when(~is_fresh, record)).alias("old"),
            F.max(when(is_fresh, record)).alias("new"),
        )
    )
    old, new = col("old"), col("new")
    action = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "retained")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    merged_df = versions_df.withColumns(
        {name: coalesce(new, old)[name] for name in _CAMPAIGN_TIEBREAK_COLUMNS}
    )
    return table.replace(
        merged_df.select(*schemas.CAMPAIGNS.names, action.alias("action"))
    ).rows


def upsert_events(
    table: StoredTable, updates_df: DataFrame, most_parts: int = 16
) -> DataFrame:
    """Upsert `updates_df` into `table`, deduplicating by event key and keeping the maximum count.

    Only months with incoming events and periods reloaded since the last merge are read and
    rewritten. The whole table is rewritten after a full load, which may leave duplicates anywhere,
    or once it spans `most_parts` snapshots. Returns the whole table with each row's `action`.
    """
    reloaded_predicates = table.replaced_since(_MERGED)
    if reloaded_predicates is None or table.part_count() >= most_parts:
        return table.replace(_merge_events(table.read(), updates_df), mark=_MERGED).rows
    updates_df = materialize(updates_df)
    months = sorted(
        month
        for (month,) in table.with_month(updates_df)
        .select(MONTH_COLUMN)
        .fillna(0)
        .distinct()
        .collect()
    )
    if not months and not reloaded_predicates:
        return table.read().withColumn("action", lit("kept"))
    # Map null event times to month 0 so they fail load validation instead of being silently dropped.
    month_predicates = (
        [f"coalesce({MONTH_COLUMN}, 0) IN ({', '.join(map(str, months))})"]
        if months
        else []
    )
    replace_predicate = " OR ".join(
        f"({predicate})" for predicate in month_predicates + reloaded_predicates
    )
    unaffected_df = table.read(f"NOT ({replace_predicate})").withColumn(
        "action", lit("kept")
    )
    merge_result = table.replace(
        _merge_events(table.read(replace_predicate), updates_df),
        where=replace_predicate,
        mark=_MERGED,
    )
    return unaffected_df.unionByName(merge_result.rows)


def _merge_events(stored_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Merge events with one aggregation instead of a join, so duplicates are combined before the shuffle."""
    is_stored = ~col("is_fresh")
    merged_df = (
        union_with_source_flag(stored_df, updates_df, "is_fresh")
        .groupBy(*schemas.EVENT_KEY)
        .agg(
            F.max("event_count").alias("event_count"),
            F.max(when(is_stored, col("event_count"))).alias("stored_count"),
            bool_or(is_stored).alias("was_stored"),
        )
    )
    is_unchanged = col("event_count").eqNullSafe(col("stored_count"))
    action = (
        when(~col("was_stored"), "inserted")
        .when(is_unchanged, "kept")
        .otherwise("updated")
    )
    return merged_df.select(*schemas.MAIL_EVENTS.names, action.alias("action"))


def reload_period(
    table: StoredTable, period: Period, stats_responses: DataFrame
) -> DataFrame:
    """Overwrite the events in `period` for each contact whose request for that period was answered.

    Contacts whose requests failed keep their stored rows. Only the period's months are read and
    only the period is rewritten. Returns the whole table with each row's `origin`.
    """
    answered_df = materialize(
        get_answered_stats_requests(
            stats_responses.filter(matches_any_period([period]))
        )
    )
    in_period = (
        f"{MONTH_COLUMN} BETWEEN {period.start_date:%Y%m} AND {period.end_date:%Y%m} "
        f"AND CAST(event_time AS DATE) BETWEEN DATE '{period.start_date}' AND DATE '{period.end_date}'"
    )
    in_period_df, out_of_period_df = (
        table.read(predicate).withColumn("origin", lit("stored"))
        for predicate in (in_period, f"NOT ({in_period})")
    )
    retained_df = skew_join(
        in_period_df, answered_df.select("contact_id"), "contact_id", "left_anti"
    )
    updates_df = select_valid_events(flatten_events(answered_df)).withColumn(
        "origin", lit("fresh")
    )
    reload_result = table.replace(updates_df.unionByName(retained_df), where=in_period)
    return out_of_period_df.unionByName(reload_result.rows)


def find_deleted_contacts(stats_responses: DataFrame) -> DataFrame:
    """Return the contacts whose latest statistics response has status `NOT_FOUND`."""
    latest_status_df = stats_responses.groupBy("contact_id").agg(
        max_by("http_status", "response_id").alias("status")
    )
    return latest_status_df.filter(col("status") == NOT_FOUND).select("contact_id")


def purge_contacts(table: StoredTable, contacts: DataFrame, log_path: str) -> list[str]:
    """Delete the events of `contacts` from `table` and log the deleted row count per contact.

    The log is written first and records the purged snapshot, so retrying after a failure adds no
    duplicate entries. Superseded snapshots written by this run are deleted. Snapshots from earlier
    runs may still contain purged rows; their paths are returned for the operator to delete.
    """
    snapshots = table.snapshots()
    if not snapshots:
        return []
    stored_df = table.read()
    contacts = materialize(contacts.select("contact_id").distinct())
    erasure_log = StoredTable(table.spark, log_path, ERASURE_LOG)
    removed_counts_df = (
        stored_df.groupBy("contact_id")
        .agg(count("*").alias("rows_removed"))
        .join(contacts, "contact_id")
    )
    erasure_log.replace(
        erasure_log.read()
        .unionByName(removed_counts_df.withColumn("snapshot", lit(snapshots[-1])))
        .distinct()
    )
    table.replace(skew_join(stored_df, contacts, "contact_id", "left_anti"))
    stale_snapshots = table.discard_superseded()
    if stale_snapshots:
        logger.warning(
            "Erasure is complete only when these older snapshots are deleted: %s",
            stale_snapshots,
        )
    return stale_snapshots


def run_upsert_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the listed campaigns into a copy of the stored table, keeping those no longer listed."""
    dataset = Dataset(spark, data_dir)
    return upsert_campaigns(
        dataset.scratch_copy("campaigns").stored("campaigns"),
        scan_campaigns(dataset.campaign_pages),
    )


def run_upsert_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert newly extracted events into a copy of the stored table, preserving history."""
    dataset = Dataset(spark, data_dir)
    table = dataset.scratch_copy("mail_events").stored("mail_events")
    return upsert_events(table, normalize_events(dataset.stats_responses))


def run_reload_latest_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload only the latest period in a copy of the event table."""
    dataset = Dataset(spark, data_dir)
    table = dataset.scratch_copy("mail_events").stored("mail_events")
    periods = dataset.periods()
    if not periods:
        return table.read().withColumn("origin", lit("stored"))
    return reload_period(table, max(periods), dataset.stats_responses)


def run_purge_deleted_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge contacts deleted upstream from a copy of the event table."""
    dataset = Dataset(spark, data_dir)
    target = dataset.scratch_copy("mail_events")
    purge_contacts(
        target.stored("mail_events"),
        find_deleted_contacts(dataset.stats_responses),
        f"{target.folder}/erasure_log",
    )
    return target.events
