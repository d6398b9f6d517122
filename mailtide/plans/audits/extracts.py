"""Audits of an extract's completeness and the changes that loading it would make."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    least,
    lit,
    max_by,
    posexplode_outer,
    struct,
    when,
)

from mailtide.functions.times import month_start
from mailtide.operators.joins import skew_join
from mailtide.operators.shapes import union_with_source_flag, union_all
from mailtide.schemas import CAMPAIGNS, EVENT_KEY, MAIL_EVENTS
from mailtide.sources import statistics
from mailtide.sources.dataset import Dataset
from mailtide.sources.listings import (
    Listing,
    extract_campaign_versions,
    load_listings,
    scan_contacts,
)
from mailtide.sources.periods import Period, create_periods_df
from mailtide.storage.scratch import materialize


def _sum_if(condition: Column, column: str) -> Column:
    return F.sum(when(condition, col(column)).otherwise(0))


def audit_extract(
    contacts: DataFrame, periods: Sequence[Period], stats_responses: DataFrame
) -> DataFrame:
    """Count requests by final state, and loaded and rejected rows, for each period."""
    requests = statistics.scan_contact_stats(contacts, periods, stats_responses)
    flattened = statistics.flatten_events(requests, keep_empty=True)
    is_first_row = coalesce("position", lit(0)) == 0
    states = (statistics.COMPLETED, statistics.FAILED, statistics.NEVER_ASKED)
    counts = flattened.groupBy(*Period._fields).agg(
        count_if(is_first_row).alias("expected"),
        *[
            count_if(is_first_row & (col("request_state") == state)).alias(state)
            for state in states
        ],
        count_if(statistics.is_loadable()).alias("rows_loaded"),
        count("reason").alias("rows_rejected"),
    )
    return (
        create_periods_df(contacts.sparkSession, periods)
        .join(counts, list(Period._fields), "left")
        .fillna(0)
    )


def paging_audit(listing: Listing) -> DataFrame:
    """Check that each account's pages contain exactly the item count reported by the API, without duplicates."""
    items = listing.pages().select(
        "account_id",
        "announced",
        "count",
        posexplode_outer("items.id").alias("item_index", "id"),
    )
    account_stats = items.groupBy("account_id").agg(
        count_if(coalesce("item_index", lit(0)) == 0).alias("pages_answered"),
        count("item_index").alias("listed_items"),
        count_distinct("id").alias("distinct_ids"),
        bool_or(col("count") != col("announced")).alias("total_changed"),
    )
    expected_count = col("announced")
    is_complete = expected_count.eqNullSafe(
        col("listed_items")
    ) & expected_count.eqNullSafe(col("distinct_ids"))
    return (
        listing.accounts()
        .join(listing.totals(), "account_id", "left")
        .withColumn("pages_expected", listing.collection.pages_for(expected_count))
        .join(account_stats, "account_id", "left")
        .fillna(
            {
                "pages_answered": 0,
                "listed_items": 0,
                "distinct_ids": 0,
                "total_changed": False,
            }
        )
        .withColumn("complete", is_complete)
        .select(lit(listing.collection.name).alias("collection"), "*")
    )


def find_campaign_edits(campaign_pages: DataFrame) -> DataFrame:
    """Return outdated versions of campaigns edited between fetches, with the columns that differ from the latest."""
    value_cols = [name for name in CAMPAIGNS.names if name != "campaign_id"]
    fetch_order = struct("response_id", "item_index")
    versions = materialize(
        extract_campaign_versions(campaign_pages)
        .groupBy(*CAMPAIGNS.names)
        .agg(
            count_distinct(fetch_order).alias("sightings"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            F.max(fetch_order).alias("place"),
        )
    )
    latest = versions.groupBy("campaign_id").agg(
        max_by(struct(*value_cols), "place").alias("latest")
    )
    changed_cols = [
        when(~col(name).eqNullSafe(col("latest")[name]), name) for name in value_cols
    ]
    compared = skew_join(versions, latest, "campaign_id").withColumn(
        "changed_columns", concat_ws(",", *changed_cols)
    )
    return compared.filter(col("changed_columns") != "").drop("place", "latest")


def period_overlap_audit(stats_responses: DataFrame) -> DataFrame:
    """Count out-of-period events and events already reported in an earlier period, per period and event type."""
    flattened = statistics.flatten_events(
        statistics.get_answered_stats_requests(stats_responses)
    )
    # Pre-aggregate duplicates so that the window processes one row per event and reporting period.
    event_counts = (
        statistics.select_valid_events(flattened, *Period._fields)
        .groupBy(*EVENT_KEY, *Period._fields)
        .count()
    )
    is_in_period = (
        col("event_time").cast("date").between(col("start_date"), col("end_date"))
    )
    return (
        event_counts.withColumn(
            "first_reported", F.min("start_date").over(Window.partitionBy(*EVENT_KEY))
        )
        .groupBy(*Period._fields, "event_type")
        .agg(
            F.sum("count").alias("event_rows"),
            _sum_if(~is_in_period, "count").alias("outside_period"),
            _sum_if(col("first_reported") < col("start_date"), "count").alias(
                "seen_earlier"
            ),
        )
    )


def refresh_diff(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Count the rows unchanged, added and removed if `incoming` replaced `existing`, per month and event type."""
    before, after = col("before"), col("after")
    return (
        union_with_source_flag(existing, incoming, "is_fresh")
        .groupBy(*MAIL_EVENTS.names)
        .agg(
            count_if(~col("is_fresh")).alias("before"),
            count_if("is_fresh").alias("after"),
        )
        .groupBy(month_start(col("event_time")).alias("month"), "event_type")
        .agg(
            F.sum(least(before, after)).alias("unchanged_rows"),
            F.sum(after - least(before, after)).alias("added_rows"),
            F.sum(before - least(before, after)).alias("removed_rows"),
            count_distinct(when(before != after, col("contact_id"))).alias(
                "contacts_affected"
            ),
        )
    )


def run_extract_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile an event extract per period, from expected requests to loaded rows."""
    dataset = Dataset(spark, data_dir)
    return audit_extract(
        scan_contacts(dataset.contact_pages), dataset.periods(), dataset.stats_responses
    )


def run_paging_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check listings for missing pages and for items skipped or duplicated during pagination."""
    return union_all(
        paging_audit(listing) for listing in load_listings(Dataset(spark, data_dir))
    )


def run_campaign_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the campaigns that were edited between two fetches, with the changed columns."""
    return find_campaign_edits(Dataset(spark, data_dir).campaign_pages)


def run_period_overlap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often the service reports the same event in more than one period."""
    return period_overlap_audit(Dataset(spark, data_dir).stats_responses)


def run_refresh_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show what a full reload would add to and remove from the event table."""
    dataset = Dataset(spark, data_dir)
    return refresh_diff(
        dataset.events, statistics.normalize_events(dataset.stats_responses)
    )
