"""Deduplicate a response log to one response per request.

A request may be retried many times, and each response may be logged more than once. The latest
valid response, meaning the one with the highest ID, is selected for each request.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, when
from pyspark.sql.types import StructType

from mailtide.functions import bodies
from mailtide.settings import MEGABYTE
from mailtide.storage.files import get_input_bytes

_MIN_REPARTITION_BYTES = MEGABYTE


def repartition_for_parsing(log_df: DataFrame) -> DataFrame:
    """Repartition a log across all cores if it has too few input splits. Large logs already have enough.

    JSON compresses so well that a file read as a single split can take seconds to parse.
    """
    num_cores = log_df.sparkSession.sparkContext.defaultParallelism
    if (
        get_input_bytes(log_df) >= _MIN_REPARTITION_BYTES
        and log_df.rdd.getNumPartitions() * 2 <= num_cores
    ):
        return log_df.repartition(num_cores)
    return log_df


def good_response() -> Column:
    """Return whether a log row contains a valid response."""
    return bodies.is_valid_response(col("http_status"), col("body"))


def decoded(log_df: DataFrame, body_schema: StructType) -> DataFrame:
    """Replace `body` with a parsed `payload` of its allowed fields, or null if the response is invalid."""
    payload = bodies.decode(col("http_status"), col("body"), body_schema)
    return repartition_for_parsing(log_df).withColumn("payload", payload).drop("body")


def get_request_outcomes(
    log_df: DataFrame, request_key: Sequence[str], body_schema: StructType
) -> DataFrame:
    """Return each logged request with the `response_id` and `payload` of its latest valid response, or nulls.

    Bodies are parsed and partially aggregated on the map side, so only allowed fields are shuffled,
    and each task shuffles one row per request regardless of how often it was logged.
    """
    valid_response_id = when(col("payload").isNotNull(), col("response_id"))
    return (
        decoded(log_df, body_schema)
        .groupBy(*request_key)
        .agg(
            F.max(valid_response_id).alias("response_id"),
            max_by("payload", valid_response_id).alias("payload"),
        )
    )


def get_answered_requests(
    log_df: DataFrame, request_key: Sequence[str], body_schema: StructType
) -> DataFrame:
    """Return each successful request with the `response_id` and `payload` of its latest valid response."""
    return get_request_outcomes(log_df, request_key, body_schema).filter(
        col("response_id").isNotNull()
    )
