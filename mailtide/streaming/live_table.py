"""Tables maintained incrementally by streaming queries."""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from mailtide.operators.shapes import empty_table
from mailtide.session import ROCKSDB_STATE_SETTINGS
from mailtide.settings import configured
from mailtide.storage import files
from mailtide.storage.changelog import ChangeLog, Reducer
from mailtide.storage.scratch import passing_steps


class ReplacedSourceError(RuntimeError):
    """Raised when a load has replaced the source table of an existing live table."""


@dataclass(frozen=True)
class LiveTable:
    """A table stored in `folder` that `apply_batch` updates with each micro-batch of `stream`.

    The checkpoint is stored in the same directory, so a job restarted on that directory resumes
    where the last run stopped. `read` returns the current result. If a load replaces the source
    table, the query cannot resume and needs a new directory.
    """

    stream: DataFrame
    folder: str
    apply_batch: Callable[[DataFrame, int], None]
    read: Callable[[], DataFrame]

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the streaming query, with an optional trigger such as `processingTime="1 minute"`."""
        writer = self.stream.writeStream.outputMode("update").foreachBatch(
            self._apply_and_tidy
        )
        if trigger:
            writer = writer.trigger(**trigger)
        spark = self.stream.sparkSession
        missing_settings = {
            key: value
            for key, value in ROCKSDB_STATE_SETTINGS.items()
            if spark.conf.get(key, None) is None
        }
        self._check_sources()
        with configured(spark, missing_settings):
            return writer.option(
                "checkpointLocation", f"{self.folder}/checkpoint"
            ).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(availableNow=True).awaitTermination()
        return self.read()

    def _apply_and_tidy(self, batch: DataFrame, batch_id: int) -> None:
        with passing_steps(self.stream.sparkSession):
            self.apply_batch(batch, batch_id)

    def _check_sources(self) -> None:
        """Fail if a source snapshot has changed, since Spark would treat its files as new rows and double-count."""
        spark = self.stream.sparkSession
        marker_path = f"{self.folder}/_SOURCES"
        plan = self.stream._jdf.queryExecution().analyzed().toString()
        snapshot_ids = "\n".join(re.findall(r"/(\d{8}-[0-9a-f]{32})\b", plan))
        recorded_ids = files.read_text(spark, marker_path)
        if recorded_ids is None:
            files.write_text(spark, marker_path, snapshot_ids)
        elif recorded_ids != snapshot_ids:
            raise ReplacedSourceError(
                f"The table behind {self.folder} was replaced: stream it into a new folder"
            )


def build_changelog_live_table(
    stream: DataFrame,
    output_dir: str,
    changes: Callable[[DataFrame, int], DataFrame],
    fold: Reducer,
    present: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> LiveTable:
    """Build a live table that logs each batch's `changes`. Reads merge them with `fold`, then apply `present`."""
    spark = stream.sparkSession
    changelog = ChangeLog(
        spark,
        f"{output_dir}/table",
        changes(empty_table(spark, stream.schema), 0).schema,
        fold,
    )

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        changelog.append(changes(batch, batch_id), batch_id)

    return LiveTable(stream, output_dir, apply_batch, lambda: present(changelog.read()))


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row of `stream` once, in the micro-batch where it first arrives.

    `dropDuplicates` would shuffle every duplicate of a row to one task, whereas an aggregation combines
    them before the shuffle. The state holds the first and last batch timestamps at which a row was
    seen, which are equal only in the first batch that contains it.
    """
    grouped = stream.withColumn("_batch_time", current_timestamp()).groupBy(
        *stream.columns
    )
    is_new = F.min("_batch_time") == F.max("_batch_time")
    return grouped.agg(is_new.alias("_is_new")).filter("_is_new").drop("_is_new")
