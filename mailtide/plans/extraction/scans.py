"""Read contacts, campaigns and events from the response logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mailtide.schemas import STATS_REQUEST_KEY
from mailtide.sources.dataset import Dataset
from mailtide.sources.listings import scan_campaigns, scan_contacts
from mailtide.sources.statistics import (
    count_payload_events,
    normalize_events,
    scan_contact_stats,
)


def run_scan_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the contact ids in the paginated listing, dropping all other contact fields."""
    return scan_contacts(Dataset(spark, data_dir).contact_pages)


def run_scan_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sent campaigns in the paginated listing that have all required fields, without storing them."""
    return scan_campaigns(Dataset(spark, data_dir).campaign_pages)


def run_scan_contact_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each listed contact's statistics per period and count the events in each response."""
    dataset = Dataset(spark, data_dir)
    requests = scan_contact_stats(
        scan_contacts(dataset.contact_pages), dataset.periods(), dataset.stats_responses
    )
    return requests.select(
        *STATS_REQUEST_KEY,
        "request_state",
        "response_id",
        *count_payload_events(col("payload"))
    )


def run_normalize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten statistics responses into delivery, open and click rows without storing them."""
    return normalize_events(Dataset(spark, data_dir).stats_responses)
