"""Service retry and throttling metrics from an extract, used to tune the fetch policy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    least,
    lit,
    shiftright,
    struct,
    when,
)

from mailtide.functions.bodies import OK, THROTTLED
from mailtide.functions.times import MINUTE
from mailtide.functions.values import flag, ratio
from mailtide.operators.running import max_fold, total, with_running_aggregates
from mailtide.operators.sessions import sessionize
from mailtide.schemas import STATS_REQUEST_KEY
from mailtide.sources.dataset import Dataset
from mailtide.sources.responses import good_response, repartition_for_parsing
from mailtide.storage.scratch import materialize


def summarize_retry_success(
    stats_responses: DataFrame, attempt_cap: int = 5
) -> DataFrame:
    """Compute the retry success rate by preceding failure type and attempt number.

    Only retries made before a request's first valid response are counted. Attempt numbers are
    capped at `attempt_cap`. A rate near zero suggests the policy could stop retrying earlier.
    """
    status = col("http_status")
    failure_type = (
        when(status.isNull(), "timeout")
        .when(status == OK, "malformed")
        .when(status == THROTTLED, "throttled")
        .when(status.between(400, 499), "refused")
        .otherwise("server_error")
    )
    classified = repartition_for_parsing(stats_responses).select(
        *STATS_REQUEST_KEY,
        "response_id",
        flag(good_response()).alias("good"),
        failure_type.alias("failure")
    )
    aggregate_inputs = {"one": lit(1), "this": struct("response_id", "failure")}
    responses = materialize(classified.distinct()).withColumns(aggregate_inputs)
    attempts = with_running_aggregates(
        responses,
        STATS_REQUEST_KEY,
        [shiftright("response_id", bits) for bits in (36, 16)],
        ["response_id"],
        tried=total("one"),
        answered=total("good"),
        previous=max_fold("this"),
    )
    attempt_number = least(col("tried") + 1, lit(attempt_cap)).cast("int")
    return (
        attempts.filter((col("tried") > 0) & (col("answered") == 0))
        .groupBy(
            col("previous.failure").alias("after_failure"),
            attempt_number.alias("attempt"),
        )
        .agg(count("*").alias("retries"), F.sum("good").alias("recovered"))
        .withColumn("recovery_rate", ratio("recovered", "retries"))
    )


def find_throttling_episodes(
    stats_responses: DataFrame, gap_seconds: int = MINUTE, min_responses: int = 3
) -> DataFrame:
    """Sessionize throttled responses into episodes with no gap longer than `gap_seconds`."""
    responses = stats_responses.select(
        "response_id", "contact_id", "fetched_at", "http_status"
    )
    throttled = responses.filter(col("http_status") == THROTTLED)
    return (
        sessionize(throttled, [], "fetched_at", "fetched_at", gap_seconds)
        .groupBy("session_number")
        .agg(
            F.min("fetched_at").alias("episode_start"),
            F.max("fetched_at").alias("episode_end"),
            count_distinct("response_id").alias("throttled"),
            count_distinct("contact_id").alias("contacts"),
        )
        .filter(col("throttled") >= min_responses)
        .drop("session_number")
    )


def run_retry_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retry success rates by preceding failure type and attempt number."""
    return summarize_retry_success(Dataset(spark, data_dir).stats_responses)


def run_throttling_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when and for how long the service throttled an extract."""
    return find_throttling_episodes(Dataset(spark, data_dir).stats_responses)
