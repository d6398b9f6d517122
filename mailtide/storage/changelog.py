"""A Parquet table with incremental, exactly-once streaming updates.

Each micro-batch commits its changes to a folder named after its batch ID, and the folders are
merged on read. A batch replayed after a restart commits the same changes under the same ID, and
only one folder per ID is read. Older folders are compacted sixteen at a time, which keeps the
folder count low and rewrites each row only a logarithmic number of times.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct
from pyspark.sql.types import StructType

from mailtide.operators.shapes import empty_table
from mailtide.storage.files import ManagedFolder, list_committed_folders
from mailtide.storage.scratch import write_and_read

# Reduces changes to fewer rows with the same columns. Must be associative, as it is applied in stages.
Reducer = Callable[[DataFrame], DataFrame]


def latest_by(keys: Sequence[str], version_columns: Sequence[str]) -> Reducer:
    """Return an upsert reducer that keeps the latest row per key, ordered by `version_columns`."""

    def select_latest(changes_df: DataFrame) -> DataFrame:
        latest = max_by(struct(*changes_df.columns), struct(*version_columns))
        return changes_df.groupBy(*keys).agg(latest.alias("latest")).select("latest.*")

    return select_latest


def aggregate_by(keys: Sequence[str], **aggregates: Callable[[str], Column]) -> Reducer:
    """Return a reducer that merges partial aggregates by `keys`, using the function given for each column."""
    return lambda df: df.groupBy(*keys).agg(
        *[agg_fn(name).alias(name) for name, agg_fn in aggregates.items()]
    )


class ChangeLog:
    """A merge-on-read table at `path` that applies the `fold` reducer to all appended changes.

    Files are sorted by the `cluster_by` columns so that filters on them can skip most of each file.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        fold: Reducer,
        merge_every: int = 16,
        cluster_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._fold = fold
        self._merge_every = merge_every
        self._cluster_by = cluster_by
        self._own_folders: list[ManagedFolder] = []

    def append(self, changes_df: DataFrame, batch_id: int) -> DataFrame:
        """Commit one batch of changes and return them as read back from storage."""
        written_df = self._publish(
            changes_df.select(*self._schema.names), batch_id, batch_id
        )
        self._merge_before(batch_id)
        return written_df

    def read(
        self, before_batch: int | None = None, where: Column | None = None
    ) -> DataFrame:
        """Read the current table, or its state before `before_batch`, which must be the latest batch.

        `where` is a predicate on the reducer's keys that is pushed down to the scan, before any shuffle.
        """
        folders = [
            name
            for start, name in self._live_folders()
            if before_batch is None or start < before_batch
        ]
        return self._folded(folders, where)

    def _live_folders(self) -> list[tuple[int, str]]:
        """Return (first batch ID, name) for the most compacted folders that cover every batch exactly once."""
        ranges = [
            (*map(int, name.split("-")[:2]), name)
            for name in list_committed_folders(self._spark, self._path)
        ]
        live_folders, last_covered_batch = [], -1
        for first_batch, last_batch, name in sorted(
            ranges, key=lambda batch_range: (batch_range[0], -batch_range[1])
        ):
            if first_batch > last_covered_batch:
                live_folders.append((first_batch, name))
                last_covered_batch = last_batch
        return live_folders

    def _folded(self, folders: Sequence[str], where: Column | None = None) -> DataFrame:
        if not folders:
            return empty_table(self._spark, self._schema)
        changes_df = self._spark.read.schema(self._schema).parquet(
            *[f"{self._path}/{name}" for name in folders]
        )
        return self._fold(changes_df if where is None else changes_df.filter(where))

    def _publish(self, df: DataFrame, first_batch: int, last_batch: int) -> DataFrame:
        folder = ManagedFolder(
            self._spark, self._path, f"{first_batch:012d}-{last_batch:012d}"
        )
        clustered_df = (
            df.sortWithinPartitions(*self._cluster_by) if self._cluster_by else df
        )
        written_df = write_and_read(clustered_df, folder.path)
        folder.publish()
        self._own_folders.append(folder)
        return written_df

    def _merge_before(self, batch_id: int) -> None:
        """Compact the 16, 256, ... batches before `batch_id`, which is excluded because it may still be replayed."""
        num_batches = 1
        while batch_id and batch_id % (num_batches * self._merge_every) == 0:
            num_batches *= self._merge_every
        if num_batches == 1:
            return
        live = self._live_folders()
        # Folders replaced by the previous compaction are only deleted now, to give readers time to finish.
        retained_names = {name for _, name in live} | {self._own_folders[-1].name}
        for folder in self._own_folders:
            if folder.name not in retained_names:
                folder.discard()
        self._own_folders = [
            folder for folder in self._own_folders if folder.name in retained_names
        ]
        start = batch_id - num_batches
        self._publish(
            self._folded([name for first, name in live if start <= first < batch_id]),
            start,
            batch_id - 1,
        )
