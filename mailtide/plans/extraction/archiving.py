"""Archive statistics responses that arrive as JSON Lines files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from mailtide.functions.bodies import NO_PARSER_LIMITS, OK
from mailtide.schemas import STATS_BODY, STATS_LOG, STATS_REQUEST_KEY
from mailtide.sources.dataset import Dataset
from mailtide.sources.responses import decoded
from mailtide.sources.statistics import count_payload_events
from mailtide.storage.scratch import materialize, create_workspace
from mailtide.storage.tables import publish

GOOD = "good"
MALFORMED = "malformed"
HTTP_ERROR = "http_error"

_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def write_json_lines(log: DataFrame, path: str) -> None:
    """Write a response log to a new `path`, one JSON line per response."""
    log.write.option("timestampNTZFormat", _TIMESTAMP_FORMAT).json(path)


def ingest_stats_files(
    spark: SparkSession, landing_path: str, target_dir: str
) -> DataFrame:
    """Split landed responses into `target_dir/archive` and `target_dir/quarantine`, returning a summary of each.

    The archive stores the allowlisted fields of valid responses as typed, nested columns. The quarantine
    stores only the ids and state of the other responses. A line that does not parse as a response fails the job.
    """
    raw_responses = (
        spark.read.schema(STATS_LOG)
        .options(**NO_PARSER_LIMITS)
        .json(landing_path, mode="FAILFAST")
    )
    state = (
        when(col("payload").isNotNull(), GOOD)
        .when(col("http_status") == OK, MALFORMED)
        .otherwise(HTTP_ERROR)
    )
    id_columns = ["response_id", *STATS_REQUEST_KEY]
    responses = materialize(
        decoded(raw_responses, STATS_BODY)
        .dropDuplicates(["response_id"])
        .select(*id_columns, state.alias("state"), "payload")
    )
    is_valid = col("state") == GOOD
    archive = publish(
        responses.filter(is_valid).select(*id_columns, "payload.*"),
        f"{target_dir}/archive",
    )
    quarantine = publish(
        responses.filter(~is_valid).select(*id_columns, "state"),
        f"{target_dir}/quarantine",
    )

    event_counts = archive.select(
        *id_columns,
        lit(GOOD).alias("state"),
        *count_payload_events(struct(*STATS_BODY.names)),
    )
    return event_counts.unionByName(quarantine, allowMissingColumns=True).drop(
        "end_date"
    )


def run_ingest_stats_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the statistics log as JSON Lines and archive only its allowlisted fields."""
    landing_path = create_workspace(spark, "landed")
    write_json_lines(Dataset(spark, data_dir).stats_responses, landing_path)
    return ingest_stats_files(spark, landing_path, create_workspace(spark, "stats"))
