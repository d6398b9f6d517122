"""Parquet tables with atomic, snapshot-based loads.

Spark's overwrite mode deletes existing data before writing the new data, so a failed load would
lose the table. Instead, each load writes a new versioned snapshot folder, validates it, and commits
it with a marker file. Readers use the latest committed version. Concurrent writers are not supported.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, lit, month, year
from pyspark.sql.types import StructType

from mailtide.operators.shapes import empty_table, union_all
from mailtide.schemas import required_columns
from mailtide.storage import files

# In a partial snapshot, this file stores the SQL predicate for the rows it overwrites.
_REPLACES = "_REPLACES"

# Top-level partition column that separates valid from rejected rows in loads that filter them.
_IN_TABLE = "in_table"

# Last partition column of a date-partitioned table, e.g. 202203. Usable in predicates but not returned to readers.
MONTH_COLUMN = "stored_month"


class MissingValuesError(ValueError):
    """Raised when a load has nulls in required columns. The load is not committed."""


@dataclass(frozen=True)
class WriteResult:
    """The rows of one load, read back from storage, and the row count."""

    rows: DataFrame
    count: int


@dataclass
class StagedLoad:
    """A written but uncommitted load. It is committed only if `accepted` is set."""

    loadable: WriteResult
    set_aside: DataFrame
    folder: str
    accepted: bool = False


class StoredTable:
    """A table at `path`, optionally partitioned by required string columns and the month of `date_column`.

    Until the first load, reads fall back to the plain Parquet data at `original_path`, if it exists.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        original_path: str | None = None,
        date_column: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._partition_by = list(partition_by)
        self._original = original_path
        self._dated_by = date_column
        self._own_snapshots: list[files.ManagedFolder] = []

    def snapshots(self) -> list[str]:
        """Return the paths of the original data and all committed snapshots, oldest first."""
        original_paths = (
            [self._original]
            if self._original and files.exists(self.spark, self._original)
            else []
        )
        return original_paths + [
            f"{self.path}/{name}"
            for name in files.list_committed_folders(self.spark, self.path)
        ]

    def read(self, where: str | None = None) -> DataFrame:
        """Read the current rows, optionally filtered by the SQL predicate `where`. A missing table reads as empty."""
        snapshot_dfs = self._current_parts(
            self.spark.read.schema(self.schema).parquet, where
        )
        return (
            union_all(snapshot_dfs)
            if snapshot_dfs
            else empty_table(self.spark, self.schema)
        )

    def stream(self, **options: str | int) -> DataFrame:
        """Stream the current rows of an existing table, plus any files later added to its plain Parquet source."""

        def read_stream(path: str) -> DataFrame:
            # The file source only accepts a single file as a glob pattern. This pattern also matches a folder.
            folder, _, name = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path).rpartition("/")
            source = f"{folder}/{{{name}}}" if path == self._original else path
            return (
                self.spark.readStream.schema(self.schema)
                .options(**options)
                .parquet(source)
            )

        return union_all(self._current_parts(read_stream))

    def with_month(self, df: DataFrame) -> DataFrame:
        """Add `MONTH_COLUMN` to `df` if the table is date-partitioned and the column is missing."""
        if not self._dated_by or MONTH_COLUMN in df.columns:
            return df
        return df.withColumn(
            MONTH_COLUMN, year(self._dated_by) * 100 + month(self._dated_by)
        )

    def replace(
        self,
        df: DataFrame,
        *,
        where: str | None = None,
        keep_if_empty: bool = False,
        mark: str | None = None,
    ) -> WriteResult:
        """Atomically overwrite the table with `df`. With `keep_if_empty`, an empty load is not committed.

        If the SQL predicate `where` is given, only matching rows are replaced, using the matching rows
        of `df`, and the rest is not rewritten. `mark` tags the load for lookup by `replaced_since`.

        Columns outside the table schema, such as a per-row merge action, are returned in the result
        but are not part of the table. Earlier snapshots are retained for readers still using them.
        """
        with self.staging(
            self.with_month(df).filter(where).drop(MONTH_COLUMN) if where else df
        ) as staged:
            if keep_if_empty and not staged.loadable.count:
                return WriteResult(df.limit(0), 0)
            if where:
                files.write_text(self.spark, f"{staged.folder}/{_REPLACES}", where)
            if mark:
                files.touch(self.spark, f"{staged.folder}/_{mark}")
            staged.accepted = True
        return staged.loadable

    @contextmanager
    def staging(
        self, df: DataFrame, is_loadable: Column | None = None
    ) -> Iterator[StagedLoad]:
        """Stage `df` as the next snapshot in a single write. Commit it on exit if accepted, otherwise delete it.

        Rows that fail `is_loadable` are written to a separate partition and never become part of the table.
        """
        committed_folders = files.list_committed_folders(self.spark, self.path)
        version = (
            int(committed_folders[-1].partition("-")[0]) + 1 if committed_folders else 1
        )
        folder = files.ManagedFolder(self.spark, self.path, f"{version:08d}")
        try:
            output_df = self.with_month(df)
            row_count = self._write_checked(output_df, folder.path, is_loadable)
            reader = self.spark.read.schema(output_df.schema)
            rejected_path = f"{folder.path}/{_IN_TABLE}=false"
            valid_df = self._restored(
                reader.parquet(self._rows_folder(folder.path)), df.columns
            )
            rejected_df = (
                reader.parquet(rejected_path).drop(MONTH_COLUMN)
                if files.exists(self.spark, rejected_path)
                else valid_df.limit(0)
            )
            yield (
                staged := StagedLoad(
                    WriteResult(valid_df, row_count), rejected_df, folder.path
                )
            )
        except Exception:
            folder.discard()
            raise
        if staged.accepted:
            folder.publish()
            self._own_snapshots.append(folder)
        else:
            folder.discard()

    def replaced_since(self, mark: str) -> list[str] | None:
        """Return the overwrite predicates since the last load tagged `mark`, or None if any row may have changed."""
        active = self._snapshots_in_use()
        return next(
            (
                later
                for path, later in active.items()
                if files.exists(self.spark, f"{path}/_{mark}")
            ),
            None,
        )

    def part_count(self) -> int:
        """Return the number of snapshots that a read has to union."""
        return len(self._snapshots_in_use())

    def superseded(self) -> list[str]:
        """Return the paths of snapshots that no longer contain current rows and can be deleted."""
        active = self._snapshots_in_use()
        return [path for path in self.snapshots() if path not in active]

    def discard_superseded(self) -> list[str]:
        """Delete the superseded snapshots written by this run and return the remaining superseded paths."""
        superseded = self.superseded()
        for snapshot in self._own_snapshots:
            if snapshot.path in superseded:
                snapshot.discard()
                superseded.remove(snapshot.path)
        return superseded

    def _snapshots_in_use(self) -> dict[str, list[str]]:
        """Map the latest full snapshot and the active partial ones to the predicates of later overwrites."""
        active, later_predicates = {}, []
        for path in reversed(self.snapshots()):
            predicate = (
                None
                if path == self._original
                else files.read_text(self.spark, f"{path}/{_REPLACES}")
            )
            if predicate not in later_predicates:
                active[path] = list(later_predicates)
                later_predicates.append(predicate)
            if predicate is None:
                break
        return active

    def _write_checked(
        self, df: DataFrame, path: str, is_loadable: Column | None
    ) -> int:
        mismatched_columns = [
            f.name
            for f in self.schema
            if (f.name, f.dataType.simpleString()) not in df.dtypes
        ]
        if mismatched_columns:
            raise TypeError(
                f"Columns of {self.path} are absent or of another type: {mismatched_columns}"
            )
        is_valid, partition_by = lit(True), self._partition_by
        if is_loadable is not None:
            df = df.withColumn(_IN_TABLE, is_loadable.eqNullSafe(True))
            is_valid, partition_by = col(_IN_TABLE), [_IN_TABLE, *partition_by]
        if self._dated_by:
            # Rebalance to avoid writing one small file per task and month. Spark splits skewed months.
            partition_by = [*partition_by, MONTH_COLUMN]
            df = df.hint("rebalance", *partition_by)
        required = required_columns(self.schema)
        obs = Observation()
        null_aggs = [
            count_if(is_valid & col(name).isNull()).alias(name) for name in required
        ]
        df.observe(
            obs, count_if(is_valid).alias("_rows"), *null_aggs
        ).write.partitionBy(*partition_by).parquet(path)
        if is_loadable is not None:
            # The partition must exist even when empty, or the rejected rows would be read instead.
            files.touch(self.spark, f"{path}/{_IN_TABLE}=true/_SUCCESS")
        metrics = obs.get
        null_counts = {name: metrics[name] for name in required if metrics[name]}
        if null_counts:
            raise MissingValuesError(
                f"Nulls in required columns of {self.path}: {null_counts}"
            )
        return metrics["_rows"]

    def _current_parts(
        self, read_fn: Callable[[str], DataFrame], where: str | None = None
    ) -> list[DataFrame]:
        snapshot_dfs = []
        for path, later_predicates in self._snapshots_in_use().items():
            is_original = path == self._original
            df = self.with_month(
                read_fn(path if is_original else self._rows_folder(path))
            )
            df = df.filter(where) if where else df
            for predicate in later_predicates:
                df = df.filter(f"({predicate}) IS NOT TRUE")
            snapshot_dfs.append(
                df.drop(MONTH_COLUMN)
                if is_original
                else self._restored(df, self.schema.names)
            )
        return snapshot_dfs

    def _rows_folder(self, snapshot_path: str) -> str:
        """Return the path of the snapshot's valid-rows partition, or the snapshot root if there is none."""
        partition_path = f"{snapshot_path}/{_IN_TABLE}=true"
        return (
            partition_path
            if files.exists(self.spark, partition_path)
            else snapshot_path
        )

    def _restored(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        # Spark reads an empty partition value back as null.
        restored_columns = {
            column: coalesce(column, lit("")) for column in self._partition_by
        }
        return df.withColumns(restored_columns).select(*columns)


def publish(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with `df` and return the rows as read back from storage."""
    return StoredTable(df.sparkSession, path, df.schema).replace(df).rows
