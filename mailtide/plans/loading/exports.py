"""Rebuild the event and campaign tables from the response logs.

An export decodes its log once and writes it once, into the table's next snapshot. The quarantine
and unanswered request tables are published first, from that snapshot's non-loadable rows. The
snapshot itself is published last.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from mailtide.functions.endpoints import stats_endpoint
from mailtide.schemas import MAIL_EVENTS
from mailtide.sources import listings, statistics
from mailtide.sources.dataset import Dataset
from mailtide.sources.listings import Listing
from mailtide.sources.periods import Period
from mailtide.storage.scratch import create_workspace
from mailtide.storage.tables import StoredTable, WriteResult, publish


@dataclass(frozen=True)
class TableExtract:
    """The `rows` extracted from the logs for `table_name`, some of which may fail `is_loadable`.

    Given the non-loadable rows, `rejected` returns the invalid records and `unanswered` the unanswered requests.
    """

    table_name: str
    rows: DataFrame
    rejected: Callable[[DataFrame], DataFrame]
    unanswered: Callable[[DataFrame], DataFrame]
    is_loadable: Column | None = None


@dataclass(frozen=True)
class LoadResult:
    """Write results for an extract's loaded rows, rejected rows and unanswered requests."""

    loaded: WriteResult
    rejected: WriteResult
    unanswered: WriteResult

    @property
    def replaced(self) -> bool:
        return self.loaded.count > 0


def stage_events(
    contacts: DataFrame, periods: Sequence[Period], stats_responses: DataFrame
) -> DataFrame:
    """Return one row per event, valid or not, in the responses for `contacts`, plus one per unanswered request."""
    requests = statistics.scan_contact_stats(contacts, periods, stats_responses)
    flattened = statistics.flatten_events(requests, keep_empty=True)
    return statistics.select_staging_columns(
        flattened.filter(col("event_type").isNotNull() | col("response_id").isNull())
    )


def split_staged_events(staged: DataFrame, contacts: Listing) -> TableExtract:
    """Build an extract from staged rows, including missing contact pages among its unanswered requests."""

    def get_unanswered_requests(excluded_rows: DataFrame) -> DataFrame:
        unanswered_rows = excluded_rows.filter(col("response_id").isNull())
        requests = unanswered_rows.select(
            "contact_id", stats_endpoint().alias("endpoint")
        ).distinct()
        return contacts.unanswered().unionByName(requests, allowMissingColumns=True)

    # Populate lineage columns only for non-loadable rows to save space.
    is_loadable = statistics.is_loadable()
    lineage = {
        name: when(~is_loadable, col(name))
        for name in staged.columns
        if name not in MAIL_EVENTS.names
    }
    return TableExtract(
        "mail_events",
        staged.withColumns(lineage),
        statistics.rejected_events,
        get_unanswered_requests,
        is_loadable,
    )


def extract_events(source: Dataset, periods: Sequence[Period]) -> TableExtract:
    """Extract the events of every listed contact in `periods`. Duplicate contacts yield duplicate events."""
    contacts = Listing.from_log(source.contact_pages, listings.CONTACTS).materialized()
    staged = stage_events(
        listings.get_listed_contacts(contacts), periods, source.stats_responses
    )
    return split_staged_events(staged, contacts)


def extract_campaigns(source: Dataset, status: str = listings.SENT) -> TableExtract:
    """Extract the listed campaigns with the given `status`."""
    listing = Listing.from_log(source.campaign_pages, listings.CAMPAIGNS).materialized()
    campaigns = listings.get_listed_campaigns(listing)
    valid_campaigns = listings.select_valid_campaigns(campaigns, status)
    return TableExtract(
        "campaigns",
        valid_campaigns,
        lambda _: listings.rejected_campaigns(campaigns),
        lambda _: listing.unanswered(),
    )


def load(
    extract: TableExtract, target: Dataset, *, require_complete: bool = False
) -> LoadResult:
    """Overwrite the extract's table in `target`, along with `<table>_rejected` and `<table>_unanswered`.

    The main table is left unchanged if the extract has no loadable rows, if any step fails, or if
    `require_complete` is set and any request is unanswered.
    """

    def write_audit_table(df: DataFrame, suffix: str) -> WriteResult:
        path = f"{target.folder}/{extract.table_name}_{suffix}"
        return StoredTable(target.spark, path, df.schema).replace(df)

    table = target.stored(extract.table_name)
    with table.staging(extract.rows, extract.is_loadable) as staged:
        rejected = write_audit_table(extract.rejected(staged.set_aside), "rejected")
        unanswered = write_audit_table(
            extract.unanswered(staged.set_aside), "unanswered"
        )
        staged.accepted = staged.loadable.count > 0 and not (
            require_complete and unanswered.count
        )
    loadable_rows = staged.loadable.rows.select(*table.schema.names)
    loaded = (
        WriteResult(loadable_rows, staged.loadable.count)
        if staged.accepted
        else WriteResult(loadable_rows.limit(0), 0)
    )
    return LoadResult(loaded, rejected, unanswered)


def export_events(
    source: Dataset, periods: Sequence[Period], target: Dataset
) -> LoadResult:
    """Rebuild the event table of `target` from the logs of `source`."""
    return load(extract_events(source, periods), target)


def export_campaigns(source: Dataset, target: Dataset) -> LoadResult:
    """Rebuild the campaign table of `target` from the logs of `source`."""
    return load(extract_campaigns(source), target)


def run_export_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the event table from the contact listing and each contact's statistics."""
    source = Dataset(spark, data_dir)
    return export_events(source, source.periods(), Dataset.scratch(spark)).loaded.rows


def run_export_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the campaign table from the listing of sent campaigns."""
    return export_campaigns(
        Dataset(spark, data_dir), Dataset.scratch(spark)
    ).loaded.rows


def run_rejected_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every logged event that lacks a required value, with the rejection reason."""
    flattened = statistics.flatten_events(
        statistics.get_answered_stats_requests(Dataset(spark, data_dir).stats_responses)
    )
    return publish(
        statistics.rejected_events(flattened),
        create_workspace(spark, "rejected-events"),
    )


def run_rejected_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every listed campaign that lacks required fields, with the missing field names."""
    campaigns = listings.get_listed_campaigns(
        Listing.from_log(Dataset(spark, data_dir).campaign_pages, listings.CAMPAIGNS)
    )
    return publish(
        listings.rejected_campaigns(campaigns),
        create_workspace(spark, "rejected-campaigns"),
    )
