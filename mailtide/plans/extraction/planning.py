"""Plan the requests required for an extract."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    date_add,
    datediff,
    explode,
    greatest,
    least,
    lit,
    max_by,
    sequence,
)

from mailtide.functions.endpoints import stats_endpoint
from mailtide.operators.shapes import union_all
from mailtide.schemas import STATS_REQUEST_KEY
from mailtide.sources.dataset import Dataset
from mailtide.sources.listings import Listing, load_listings, scan_contacts
from mailtide.sources.periods import (
    EXTRACTED_SPAN,
    PERIOD_DAYS,
    Period,
    explode_periods,
    matches_any_period,
)
from mailtide.sources.responses import good_response, repartition_for_parsing
from mailtide.sources.statistics import build_request_grid


def plan_page_requests(listing: Listing) -> DataFrame:
    """Build page requests from each account's reported total and flag those already answered."""
    return listing.with_answered(listing.page_requests()).select(
        lit(listing.collection.name).alias("collection"),
        "account_id",
        "page_offset",
        "endpoint",
        "answered",
    )


def find_pending_requests(
    contacts: DataFrame, periods: Sequence[Period], stats_responses: DataFrame
) -> DataFrame:
    """Return requests for distinct `contacts` that lack a valid response, with attempt count and last status."""
    attempt_summary = (
        repartition_for_parsing(stats_responses.filter(matches_any_period(periods)))
        .groupBy(*STATS_REQUEST_KEY)
        .agg(
            count_distinct("response_id").alias("attempts"),
            max_by("http_status", "response_id").alias("last_status"),
            bool_or(good_response()).alias("done"),
        )
    )
    return (
        explode_periods(contacts, periods)
        .join(attempt_summary, list(STATS_REQUEST_KEY), "left")
        .fillna({"attempts": 0, "done": False})
        .filter(~col("done"))
        .select(
            *contacts.columns,
            *Period._fields,
            stats_endpoint().alias("endpoint"),
            "attempts",
            "last_status"
        )
    )


def plan_catchup_requests(
    events: DataFrame, span: Period = EXTRACTED_SPAN, period_days: int = PERIOD_DAYS
) -> DataFrame:
    """Build requests of at most `period_days` days covering `span` from each contact's last event date onward."""
    resume_date = greatest(F.max("event_time").cast("date"), lit(span.start_date))
    remaining_days = datediff(lit(span.end_date), "resume_on")
    return (
        events.groupBy("contact_id")
        .agg(resume_date.alias("resume_on"))
        .filter(remaining_days >= 0)
        .withColumn(
            "offset", explode(sequence(lit(0), remaining_days, lit(period_days)))
        )
        .select("contact_id", date_add("resume_on", "offset").alias("start_date"))
        .withColumn(
            "end_date",
            least(date_add("start_date", period_days - 1), lit(span.end_date)),
        )
        .withColumn("endpoint", stats_endpoint())
    )


def run_plan_page_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build page requests from each listing's probe response and flag those already answered."""
    return union_all(
        plan_page_requests(listing)
        for listing in load_listings(Dataset(spark, data_dir))
    )


def run_request_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a full extract: one statistics request per listed contact and period."""
    dataset = Dataset(spark, data_dir)
    return build_request_grid(
        scan_contacts(dataset.contact_pages), dataset.periods()
    ).withColumn("endpoint", stats_endpoint())


def run_pending_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pending requests of an interrupted or throttled extract."""
    dataset = Dataset(spark, data_dir)
    contacts = scan_contacts(dataset.contact_pages).select("contact_id").distinct()
    return find_pending_requests(contacts, dataset.periods(), dataset.stats_responses)


def run_plan_catchup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan an incremental extract from each contact's last stored event."""
    return plan_catchup_requests(Dataset(spark, data_dir).events)
