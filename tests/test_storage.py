from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, when

from mailtide.operators.shapes import literal_table
from mailtide.schemas import LONG, TEXT, table
from mailtide.storage.changelog import ChangeLog, aggregate_by
from mailtide.storage.files import exists
from mailtide.storage.scratch import (
    IterationState,
    materialize,
    passing_steps,
    release_scratch,
    get_checkpoint_folder,
)
from mailtide.storage.tables import MissingValuesError, StoredTable
from tests.support import assert_rows_equal

SCHEMA = table(kind=TEXT, amount=LONG)


@pytest.fixture
def rows(spark):
    return lambda *values: literal_table(spark, values, "kind string, amount long")


@pytest.fixture
def stored(spark, tmp_path, rows):
    """Return a table containing one row written by a previous run."""
    StoredTable(spark, str(tmp_path), SCHEMA, ["kind"]).replace(rows(("old", 1)))
    return StoredTable(spark, str(tmp_path), SCHEMA, ["kind"])


def test_unpublished_table_is_empty(spark, tmp_path):
    assert_rows_equal(StoredTable(spark, str(tmp_path / "absent"), SCHEMA).read(), [])


def test_replace_preserves_special_partition_values_and_snapshot_isolation(
    stored, rows
):
    previous_df = stored.read()
    edge_case_rows = [("", 1), (" a/b=c ", 2), ("007", 3), ("Old", 4)]
    assert stored.replace(rows(*edge_case_rows)).count == 4
    assert_rows_equal(stored.read(), edge_case_rows)
    assert_rows_equal(previous_df, [("old", 1)])


def test_empty_load_overwrites_table_unless_keep_if_empty(stored, rows):
    stored.replace(rows(), keep_if_empty=True)
    assert_rows_equal(stored.read(), [("old", 1)])
    stored.replace(rows())
    assert_rows_equal(stored.read(), [])


def test_failed_write_leaves_table_unchanged(spark, stored, tmp_path):
    amount = when(col("id") < 90, col("id")).otherwise(raise_error(lit("source broke")))
    with pytest.raises(Exception, match="source broke"):
        stored.replace(
            spark.range(100, numPartitions=1).select(
                lit("new").alias("kind"), amount.alias("amount")
            )
        )
    assert_rows_equal(stored.read(), [("old", 1)])
    assert len(list(tmp_path.iterdir())) == 1


def test_invalid_loads_are_not_published(stored, rows):
    with pytest.raises(MissingValuesError, match="amount"):
        stored.replace(rows(("new", 1), ("new", None)))
    with pytest.raises(TypeError, match="amount"):
        stored.replace(rows(("new", 1)).drop("amount"))
    assert_rows_equal(stored.read(), [("old", 1)])


def test_uncommitted_snapshot_is_ignored(stored, rows, tmp_path):
    rows(("half", 1)).write.parquet(str(tmp_path / "00000002-abandoned"))
    assert_rows_equal(stored.read(), [("old", 1)])


def test_discard_superseded_deletes_only_current_run_snapshots(stored, rows):
    (previous_run_snapshot,) = stored.snapshots()
    stored.replace(rows(("second", 2)))
    stored.replace(rows(("third", 3)))
    assert stored.discard_superseded() == [previous_run_snapshot]
    assert len(stored.snapshots()) == 2
    assert_rows_equal(stored.read(), [("third", 3)])


def test_replace_where_overwrites_only_matching_rows(stored, rows):
    stored.replace(rows(("a", 1), ("a", 5), ("a", 9)))
    assert (
        stored.replace(rows(("b", 1), ("b", 4), ("b", 8)), where="amount > 3").count
        == 2
    )
    assert_rows_equal(stored.read(), [("a", 1), ("b", 4), ("b", 8)])
    stored.replace(rows(("c", 4), ("c", 7)), where="amount > 3")
    stored.replace(rows(), where="amount > 6")
    assert_rows_equal(stored.read(), [("a", 1), ("c", 4)])

    previous_run_snapshot, _, first_partial_snapshot, *_ = stored.snapshots()
    assert stored.superseded() == [previous_run_snapshot, first_partial_snapshot]
    stored.discard_superseded()
    assert_rows_equal(stored.read(), [("a", 1), ("c", 4)])
    stored.replace(stored.read())
    assert stored.superseded() == stored.snapshots()[:-1]


def test_plain_parquet_is_read_until_first_load_and_never_deleted(
    spark, tmp_path, rows
):
    parquet_path = str(tmp_path / "plain.parquet")
    rows(("old", 1)).write.parquet(parquet_path)
    stored = StoredTable(spark, str(tmp_path / "table"), SCHEMA, ["kind"], parquet_path)
    stored.replace(stored.read().union(rows(("new", 2))))
    assert_rows_equal(stored.read(), [("old", 1), ("new", 2)])
    assert stored.discard_superseded() == [parquet_path]
    assert_rows_equal(spark.read.parquet(parquet_path), [("old", 1)])


def test_change_log_is_idempotent_on_replay_and_compacts_old_batches(
    spark, tmp_path, rows
):
    def open_log():
        return ChangeLog(
            spark,
            str(tmp_path),
            SCHEMA,
            aggregate_by(["kind"], amount=F.sum),
            merge_every=2,
        )

    log = open_log()
    for batch_id in range(9):
        log.append(rows(("a", 2**batch_id)), batch_id)
        if batch_id in (3, 4):
            log = open_log()
            assert_rows_equal(log.read(before_batch=batch_id), [("a", 2**batch_id - 1)])
            log.append(rows(("a", 2**batch_id)), batch_id)
        assert_rows_equal(log.read(), [("a", 2 ** (batch_id + 1) - 1)])
    assert len({Path(uri).parent for uri in log.read().inputFiles()}) == 2


def test_materialize_writes_to_checkpoint_folder(spark):
    assert all(
        get_checkpoint_folder(spark).removeprefix("file:") in uri
        for uri in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_space_can_be_released_between_jobs(spark):
    (uri,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
    release_scratch(spark)
    assert not exists(spark, uri) and exists(spark, get_checkpoint_folder(spark))
    assert materialize(spark.range(3)).count() == 3


def test_scoped_intermediate_tables_are_deleted_on_context_exit(spark):
    outer_df = materialize(spark.range(3))
    with passing_steps(spark):
        (uri,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert not exists(spark, uri) and outer_df.count() == 3


def test_rejected_rows_are_not_published(stored, rows):
    with stored.staging(rows(("new", None), (None, -1)), col("amount") > 0) as staged:
        assert_rows_equal(
            staged.set_aside.select("kind", "amount"), [("new", None), (None, -1)]
        )
        staged.accepted = True
    assert_rows_equal(stored.read(), [])


def test_missing_checkpoint_folder_raises_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_iteration_state_deletes_previous_files_on_advance(spark):
    state = IterationState(spark.range(5))
    initial_files = [
        Path(uri.removeprefix("file://")) for uri in state.rows.inputFiles()
    ]
    assert all(path.exists() for path in initial_files)
    state.advance(state.rows.filter(col("id") > 2))
    assert state.count == 2
    assert not any(path.exists() for path in initial_files)
