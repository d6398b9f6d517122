"""Intermediate tables in the shared folder that the cluster names in `spark.checkpoint.dir`.

A written table cuts lineage and outlives any executor. Unlike a cache it also gives the optimizer
a true size, and lets each later reader prune columns.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from mailtide.settings import configured
from mailtide.storage.files import ManagedFolder

# Shuffle files are not needed once a step is written, so delete them without waiting for garbage collection.
_STEP_SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

_application_folders: dict[str, ManagedFolder] = {}
_step_folder: ContextVar[ManagedFolder | None] = ContextVar("step_folder", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a temporary folder only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="mailtide-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> ManagedFolder:
    """Return a new scratch folder on shared storage that is deleted when the application ends."""
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        folder = ManagedFolder(spark, get_checkpoint_folder(spark), "mailtide")
        folder.discard_at_exit()
        _application_folders[app_id] = folder
    return ManagedFolder(spark, _application_folders[app_id].path, prefix)


def release_scratch(spark: SparkSession) -> None:
    """Delete this application's scratch folders now. Call it between jobs, once their results are saved."""
    folder = _application_folders.pop(spark.sparkContext.applicationId, None)
    if folder:
        folder.discard()


def create_workspace(spark: SparkSession, prefix: str) -> str:
    """Return the path of a new scratch folder, for jobs run without an output path."""
    return create_scratch_folder(spark, prefix).path


def write_and_read(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` as Parquet to a path that must not exist yet, and read them back."""
    with configured(rows.sparkSession, _STEP_SETTINGS):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to scratch storage so that downstream steps can reuse them without recomputation."""
    return write_and_read(rows, _new_step_path(rows.sparkSession))


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute`, then delete the intermediate tables it materialized."""
    path = _new_step_path(spark)
    with passing_steps(spark):
        return write_and_read(compute(), path)


def _new_step_path(spark: SparkSession) -> str:
    scope_folder = _step_folder.get()
    return (
        ManagedFolder(spark, scope_folder.path, "step").path
        if scope_folder
        else create_workspace(spark, "step")
    )


@contextmanager
def passing_steps(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables this thread materialized in the block, e.g. during one micro-batch."""
    folder = create_scratch_folder(spark, "steps")
    token = _step_folder.set(folder)
    try:
        yield
    finally:
        _step_folder.reset(token)
        folder.discard()


class IterationState:
    """A state table that a job rewrites on every iteration. Only the latest version is kept on disk.

    The row `count` and any extra `aggregates` are observed during the write and exposed in `figures`.
    """

    def __init__(self, rows: DataFrame, **aggregates: Column):
        self._aggregates = [
            column.alias(name)
            for name, column in {"rows": F.count("*"), **aggregates}.items()
        ]
        self._write(rows)

    @property
    def count(self) -> int:
        return self.figures["rows"]

    def advance(self, rows: DataFrame) -> None:
        """Replace the state with `rows`, which may be derived from the current state."""
        previous_folder = self._folder
        self._write(rows)
        previous_folder.discard()

    def discard(self) -> None:
        """Delete the table. DataFrames derived from it must not be evaluated afterwards."""
        self._folder.discard()

    def _write(self, rows: DataFrame) -> None:
        folder = create_scratch_folder(rows.sparkSession, "loop")
        observation = Observation()
        self.rows = write_and_read(
            rows.observe(observation, *self._aggregates), folder.path
        )
        self._folder, self.figures = folder, observation.get
