"""Execute a DataFrame of requests against the live mailing service or its recorded responses."""

import math
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    inline,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from mailtide import schemas
from mailtide.settings import MEGABYTE
from mailtide.sources.client import (
    FetchPolicy,
    Response,
    Transport,
    replay_transport,
    fetch_with_retries,
)
from mailtide.sources.dataset import Dataset
from mailtide.sources.responses import good_response
from mailtide.storage.scratch import IterationState, create_scratch_folder

_RESPONSE_SCHEMA = StructType([schemas.STATS_LOG[name] for name in Response._fields])

# Each task flushes its results to Spark once the buffered response bodies reach this size.
_MAX_BUFFERED_CHARS = 16 * MEGABYTE


def get_request_key_columns(log_table: str) -> Sequence[str]:
    """Return the key columns that identify a request in `log_table`."""
    return (
        schemas.STATS_REQUEST_KEY
        if log_table == "stats_responses"
        else schemas.PAGE_REQUEST_KEY
    )


def fetch(
    requests: DataFrame,
    key_columns: Sequence[str],
    transport: Transport,
    policy: FetchPolicy,
) -> DataFrame:
    """Send each request and return its `key_columns`, `outcome` and `responses`.

    Requests are split into `policy.max_in_flight` partitions that each send sequentially, which
    enforces the concurrency limit on any cluster size as long as speculative execution is disabled.
    Every action on the result resends the requests, so write it once and read it back.
    """
    schema = StructType([requests.schema[name] for name in key_columns])
    schema = schema.add("outcome", schemas.TEXT).add(
        "responses", ArrayType(_RESPONSE_SCHEMA)
    )
    arrow_schema = to_arrow_schema(schema)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with transport(TaskContext.get().partitionId()) as send:
            for batch in batches:
                results, buffered_chars = [], 0
                for request in batch.to_pylist():
                    outcome, responses = fetch_with_retries(send(request), policy)
                    results.append(
                        {**request, "outcome": outcome, "responses": responses}
                    )
                    buffered_chars += sum(
                        len(response.body or "") for response in responses
                    )
                    if buffered_chars >= _MAX_BUFFERED_CHARS:
                        yield pa.RecordBatch.from_pylist(results, arrow_schema)
                        results, buffered_chars = [], 0
                yield pa.RecordBatch.from_pylist(results, arrow_schema)

    return requests.repartition(policy.max_in_flight, *key_columns).mapInArrow(
        fetch_partition, schema
    )


class _RequestBatches:
    """Materializes `requests` as `pending` and splits any DataFrame with the request key into matching batches."""

    def __init__(self, requests: DataFrame, log_table: str, requests_per_wave: int):
        self.pending = IterationState(requests)
        self._folders = []
        self._count = math.ceil(self.pending.count / requests_per_wave)
        self._wave = pmod(
            xxhash64(*get_request_key_columns(log_table)), lit(max(self._count, 1))
        )

    def split(self, df: DataFrame) -> Iterator[DataFrame]:
        df = df.withColumn("wave", self._wave)
        if self._count > 1:
            self._folders.append(
                folder := create_scratch_folder(df.sparkSession, "waves")
            )
            df.hint("rebalance", "wave").write.partitionBy("wave").parquet(folder.path)
            df = df.sparkSession.read.schema(df.schema).parquet(folder.path)
        return (
            df.where(col("wave") == batch_index) for batch_index in range(self._count)
        )

    def discard(self) -> None:
        for resource in (self.pending, *self._folders):
            resource.discard()


def _explode_responses(settled: DataFrame) -> DataFrame:
    return settled.select("*", inline("responses")).drop("responses")


class Service(ABC):
    """Base class for response sources."""

    def fetch(
        self, requests: DataFrame, log_table: str, *, with_bodies: bool = True
    ) -> DataFrame:
        """Execute `requests`, which must be distinct and have an `endpoint` and the request key of `log_table`.

        Callers that only need each request's outcome can pass `with_bodies=False`.
        """
        return self._send(self._prepare(requests, log_table, with_bodies), log_table)

    def fetch_in_waves(
        self, requests: DataFrame, log_table: str, requests_per_wave: int
    ) -> Iterator[DataFrame]:
        """Yield `fetch` results in batches (waves). Write each batch before requesting the next.

        Requests are materialized first, with one folder per batch, so they can be derived from the
        same log that the results are appended to, and each batch reads only its own partition.
        """
        batches = _RequestBatches(requests, log_table, requests_per_wave)
        for prepared_df in batches.split(
            self._prepare(batches.pending.rows, log_table, with_bodies=True)
        ):
            yield self._send(prepared_df, log_table)
        batches.discard()

    def responses_in_waves(
        self, requests: DataFrame, log_table: str, requests_per_wave: int
    ) -> Iterator[DataFrame]:
        """Return the batches from `fetch_in_waves` in log format, with one row per response."""
        return map(
            _explode_responses,
            self.fetch_in_waves(requests, log_table, requests_per_wave),
        )

    def _prepare(
        self, requests: DataFrame, log_table: str, with_bodies: bool
    ) -> DataFrame:
        """Add any extra columns that `_send` requires."""
        return requests

    @abstractmethod
    def _send(self, prepared_df: DataFrame, log_table: str) -> DataFrame:
        """Execute the prepared requests."""


@dataclass(frozen=True)
class LiveService(Service):
    """Sends requests to the live mailing service through `transport`."""

    transport: Transport
    policy: FetchPolicy = FetchPolicy()

    def _send(self, prepared_df: DataFrame, log_table: str) -> DataFrame:
        if (
            prepared_df.sparkSession.conf.get("spark.speculation", "false").lower()
            == "true"
        ):
            raise RuntimeError(
                "Turn off spark.speculation: copies of tasks would exceed max_in_flight"
            )
        return fetch(
            prepared_df,
            [*get_request_key_columns(log_table), "endpoint"],
            self.transport,
            self.policy,
        )


@dataclass(frozen=True)
class RecordedService(Service):
    """Replays the logs in `recording`: a request's nth attempt gets its nth distinct response.

    Use it to evaluate a retry policy or to dry-run an extract without consuming the account's
    request quota. Replays are not rate limited, so backoff is disabled by default.
    A request that was never recorded gets no response and therefore produces no log row.
    """

    recording: Dataset
    policy: FetchPolicy = FetchPolicy(first_pause_seconds=0.0)

    def responses_in_waves(
        self, requests: DataFrame, log_table: str, requests_per_wave: int
    ) -> Iterator[DataFrame]:
        """Replay requests without bodies, then join the bodies back so they bypass the few fetch partitions."""
        batches = _RequestBatches(requests, log_table, requests_per_wave)
        key_cols = get_request_key_columns(log_table)
        prepared_df = self._prepare(batches.pending.rows, log_table, with_bodies=False)
        # Hashes depend on the data type, so cast the keys to put each body in the same batch as its request.
        cast_keys = [
            col(name).try_cast(requests.schema[name].dataType).alias(name)
            for name in key_cols
        ]
        log_df = self.recording.read(log_table).select(
            *cast_keys, "response_id", "body"
        )
        join_keys = [*key_cols, "response_id"]
        for batch_df, bodies_df in zip(
            batches.split(prepared_df), batches.split(log_df), strict=True
        ):
            responses_df = _explode_responses(self._send(batch_df, log_table)).drop(
                "body"
            )
            yield responses_df.join(
                bodies_df.drop("wave").dropDuplicates(join_keys).hint("merge"),
                join_keys,
                "left",
            )
        batches.discard()

    def _prepare(
        self, requests: DataFrame, log_table: str, with_bodies: bool
    ) -> DataFrame:
        key_cols = list(get_request_key_columns(log_table))
        content = col("body") if with_bodies else good_response().alias("good")
        log_df = self.recording.read(log_table).select(
            *key_cols, "response_id", "fetched_at", "http_status", content
        )
        attempt = row_number().over(
            Window.partitionBy(*key_cols).orderBy("response_id")
        )
        # Spark also applies the attempt limit before the shuffle, which bounds the rows collected per request.
        recorded_df = (
            log_df.dropDuplicates([name for name in log_df.columns if name != "body"])
            .withColumn("attempt", attempt)
            .where(col("attempt") <= self.policy.max_attempts)
            .groupBy(*key_cols)
            .agg(
                sort_array(
                    collect_list(struct(*log_df.columns[len(key_cols) :]))
                ).alias("recorded")
            )
        )
        # Force a sort-merge join: the recording is already partitioned by request key, and Spark might
        # otherwise broadcast it based on its compressed file size.
        return requests.join(recorded_df.hint("merge"), key_cols, "left")

    def _send(self, prepared_df: DataFrame, log_table: str) -> DataFrame:
        return fetch(
            prepared_df,
            [*get_request_key_columns(log_table), "endpoint"],
            replay_transport,
            self.policy,
        )
