"""Fetch responses from the mailing service and land them in the three response logs."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    size,
    to_json,
    try_element_at,
)
from pyspark.sql.types import StructType

from mailtide.functions import bodies
from mailtide.functions.endpoints import stats_endpoint
from mailtide.operators.shapes import union_all
from mailtide.plans.extraction.planning import find_pending_requests
from mailtide.schemas import STATS_BODY, STATS_REQUEST_KEY, TABLE_SCHEMAS
from mailtide.sources.dataset import RESPONSE_LOGS, Dataset
from mailtide.sources.listings import (
    COLLECTIONS,
    Collection,
    Listing,
    build_probe_requests,
    scan_contacts,
)
from mailtide.sources.periods import Period, create_periods_df
from mailtide.sources.responses import good_response
from mailtide.sources.service import RecordedService, Service, get_request_key_columns
from mailtide.storage.scratch import materialize, create_workspace

logger = logging.getLogger(__name__)


def fetch_with_retries(requests: DataFrame, service: Service) -> DataFrame:
    """Send distinct statistics `requests` with retries, returning each one's attempt count, outcome and last response."""
    results = service.fetch(
        requests.withColumn("endpoint", stats_endpoint()),
        "stats_responses",
        with_bodies=False,
    )
    last_response = try_element_at("responses", lit(-1))
    return materialize(
        results.select(
            *STATS_REQUEST_KEY,
            "endpoint",
            size("responses").alias("attempts"),
            "outcome",
            last_response["response_id"].alias("response_id"),
            last_response["http_status"].alias("http_status"),
        )
    )


@dataclass(frozen=True)
class ServiceExtract:
    """Lists contacts and campaigns, fetches statistics, and appends every response to `landing`.

    Only requests with no valid response in the landed logs are sent, and responses are written after
    each batch of `requests_per_wave` requests. Rerunning an interrupted extract therefore resumes it, and
    losing an executor repeats at most its share of one batch. Use a new `landing` for a fresh extract.

    Bodies are pruned to their allowlisted fields before they are written, and invalid bodies are
    dropped. `keep_raw_bodies` writes them as received, including IP and email addresses.
    """

    service: Service
    landing: Dataset
    keep_raw_bodies: bool = False
    requests_per_wave: int = 1_000_000

    def run(self, accounts: DataFrame, periods: Sequence[Period]) -> DataFrame:
        """Extract data for the distinct `account_id`s in `accounts`, store `periods`, and summarize each log."""
        self.landing.stored("extract_periods").replace(
            create_periods_df(self.landing.spark, periods)
        )
        for collection in COLLECTIONS:
            self._land_listing(collection, accounts)
        listed_contacts = scan_contacts(self.landing.read_or_empty("contact_pages"))
        contacts = listed_contacts.groupBy("contact_id").agg(
            F.min("account_id").alias("account_id")
        )
        pending = find_pending_requests(
            contacts, periods, self.landing.read_or_empty("stats_responses")
        )
        self._land(
            pending.select("account_id", *STATS_REQUEST_KEY, "endpoint"),
            "stats_responses",
            STATS_BODY,
        )
        return union_all(self._log_summary(name) for name in RESPONSE_LOGS)

    def _land_listing(self, collection: Collection, accounts: DataFrame) -> None:
        def read_landed_listing() -> Listing:
            return Listing.from_log(
                self.landing.read_or_empty(collection.log_table), collection
            )

        def fetch_pending(requests: DataFrame) -> None:
            pending = (
                read_landed_listing().with_answered(requests).filter(~col("answered"))
            )
            self._land(pending, collection.log_table, collection.body_schema)

        fetch_pending(build_probe_requests(accounts))
        fetch_pending(read_landed_listing().page_requests())

    def _land(
        self, pending: DataFrame, log_table: str, body_schema: StructType
    ) -> None:
        batches = self.service.responses_in_waves(
            pending, log_table, self.requests_per_wave
        )
        for batch_number, responses in enumerate(batches, 1):
            if not self.keep_raw_bodies:
                pruned_payload = bodies.decode(
                    col("http_status"), col("body"), body_schema
                )
                responses = responses.withColumn("body", to_json(pruned_payload))
            log_rows = responses.select(*TABLE_SCHEMAS[log_table].names)
            log_rows.write.mode("append").parquet(self.landing.plain_path(log_table))
            logger.info("Landed wave %d in %s", batch_number, log_table)

    def _log_summary(self, log_table: str) -> DataFrame:
        return (
            self.landing.read_or_empty(log_table)
            .groupBy(*get_request_key_columns(log_table))
            .agg(
                count("*").alias("responses"),
                bool_or(good_response()).alias("answered"),
            )
            .agg(
                lit(log_table).alias("log_table"),
                count("*").alias("requests"),
                count_if("answered").alias("answered"),
                coalesce(F.sum("responses"), lit(0)).alias("responses"),
            )
        )


def run_fetch_with_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the logged statistics requests under the retry policy and report each outcome."""
    dataset = Dataset(spark, data_dir)
    return fetch_with_retries(
        dataset.stats_responses.select(*STATS_REQUEST_KEY).distinct(),
        RecordedService(dataset),
    )


def run_live_service_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full service extract against the recorded logs and summarize the landed responses."""
    dataset = Dataset(spark, data_dir)
    accounts = union_all(
        dataset.read(collection.log_table).select("account_id")
        for collection in COLLECTIONS
    ).distinct()
    landing = Dataset(spark, create_workspace(spark, "landing"))
    return ServiceExtract(RecordedService(dataset), landing).run(
        accounts, dataset.periods()
    )
