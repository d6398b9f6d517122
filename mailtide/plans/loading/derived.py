"""Tables and exports derived from the event table for downstream consumers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from mailtide.functions.values import count_or_null, link_or_default
from mailtide.operators.joins import multiplying_left_join
from mailtide.plans.campaign_facts import build_campaign_dimension
from mailtide.sources.dataset import Dataset
from mailtide.storage.scratch import create_workspace
from mailtide.storage.tables import publish

# Legacy database conventions: column names, missing-link placeholder and timestamp format.
LEGACY_COLUMNS = ("contactId", "campaignId", "count", "time", "link", "type")
LEGACY_MISSING_LINK = "NULL"
LEGACY_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"

_LEGACY_TYPES = ("long", "long", "long", "string", "string", "string")

# Quotes are doubled as in RFC 4180. An explicit line separator preserves line breaks inside values.
_CSV_OPTIONS = {"header": True, "encoding": "UTF-8", "escape": '"', "lineSep": "\n"}

# Multiline CSV files are not splittable, so cap the number of rows per file.
_ROWS_PER_CSV_FILE = 1_000_000


def compact_events(events: DataFrame) -> DataFrame:
    """Aggregate to one row per contact, campaign, type and link, with first and last timestamps and counts."""
    return events.groupBy("contact_id", "campaign_id", "event_type", "link").agg(
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        count("*").alias("source_rows"),
        count_distinct("event_time").alias("occurrences"),
        F.max("event_count").alias("max_count"),
    )


def enrich_events(events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Left join events to the name, send month and segment of every matching campaign row, keeping orphans."""
    campaign_dim = build_campaign_dimension(campaigns).select(
        "campaign_id",
        col("name").alias("campaign_name"),
        col("month").alias("send_month"),
        "segment",
    )
    return multiplying_left_join(events, campaign_dim, "campaign_id").select(
        *events.columns,
        "campaign_name",
        "send_month",
        "segment",
        col("segment").isNull().alias("orphan"),
    )


def write_legacy_events(events: DataFrame, path: str) -> None:
    """Write `events` to a new `path` as CSV using the legacy database's column names and conventions."""
    legacy_events = events.select(
        "contact_id",
        "campaign_id",
        count_or_null(col("event_count")),
        "event_time",
        link_or_default(col("link"), LEGACY_MISSING_LINK),
        "event_type",
    ).toDF(*LEGACY_COLUMNS)
    legacy_events.write.options(
        **_CSV_OPTIONS,
        timestampNTZFormat=LEGACY_TIME_FORMAT,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=_ROWS_PER_CSV_FILE,
    ).csv(path)


def read_legacy_events(spark: SparkSession, path: str) -> DataFrame:
    """Read a legacy CSV directory using this library's column names, leaving the timestamp as a string."""
    schema = ", ".join(
        f"`{name}` {data_type}"
        for name, data_type in zip(LEGACY_COLUMNS, _LEGACY_TYPES, strict=True)
    )
    legacy_events = (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST")
        .csv(path)
    )
    events = legacy_events.toDF(
        "contact_id", "campaign_id", "event_count", "time_text", "link", "event_type"
    )
    return events.fillna({"event_type": ""})


def run_compact_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated event table."""
    return publish(
        compact_events(Dataset(spark, data_dir).events),
        create_workspace(spark, "compact-events"),
    )


def run_enrich_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write events and their campaigns as one denormalized table for ad hoc analysis."""
    dataset = Dataset(spark, data_dir)
    return publish(
        enrich_events(dataset.events, dataset.campaigns),
        create_workspace(spark, "enriched-events"),
    )


def run_export_legacy_events(
    spark: SparkSession, data_dir: str, csv_dir: str | None = None
) -> DataFrame:
    """Export the event table as CSV for users of the legacy single-file database."""
    path = csv_dir or create_workspace(spark, "legacy-events")
    write_legacy_events(Dataset(spark, data_dir).events, path)
    return read_legacy_events(spark, path)
