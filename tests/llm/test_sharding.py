import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from mailtide.llm.numbering import with_row_numbers
from mailtide.llm.sharding import (
    FeistelPermutation,
    assign_shards,
    row_number_at,
    run_shard_manifest,
    write_shards,
)
from mailtide.settings import configured
from tests.llm import corpora
from tests.support import assert_rows_equal, get_physical_plan, collect_rows


def assert_evenly_sharded(assignments, n_shards):
    assert sorted(slot * n_shards + shard for shard, slot in assignments) == list(
        range(len(assignments))
    )


@pytest.mark.parametrize("size", [1, 2, 16, 17, 1_090, 10_001])
def test_permutation_is_bijective_and_round_trips(spark, size):
    permutation = FeistelPermutation(size, seed=3)
    permuted_df = spark.range(size).withColumn("to", permutation.forward(col("id")))
    round_trip_df = permuted_df.withColumn("back", permutation.backward(col("to")))
    row_ids, positions, restored_ids = zip(*collect_rows(round_trip_df), strict=True)
    assert tuple(sorted(positions)) == row_ids == restored_ids
    assert (
        sum(
            row_id == position
            for row_id, position in zip(row_ids, positions, strict=True)
        )
        < 8
    )


def test_trillion_row_permutation_supports_random_access(spark):
    permutation = FeistelPermutation(10**12 + 1)
    ids_df = spark.range(10**12 - 99, 10**12 + 1)
    assert_rows_equal(
        ids_df.select(permutation.backward(permutation.forward(col("id")))),
        collect_rows(ids_df),
    )


def test_shard_assignment_depends_on_seed_not_partitioning(spark):
    def build_sharded_df(n_partitions, seed):
        return assign_shards(
            spark.range(500).repartition(n_partitions), col("id"), shards=7, seed=seed
        )

    result = build_sharded_df(5, seed=1)
    assert (
        sorted(collect_rows(result))
        == sorted(collect_rows(build_sharded_df(2, seed=1)))
        != sorted(collect_rows(build_sharded_df(5, seed=2)))
    )
    assert result.filter(
        row_number_at(col("shard"), col("slot"), 500, shards=7, seed=1) != col("id")
    ).isEmpty()


def test_assigns_unique_slots_to_edge_case_rows(spark):
    docs = corpora.with_conflicting_columns(
        corpora.documents(spark, corpora.make_edge_case_documents()), "shard", "_range"
    )
    result = assign_shards(docs, col("doc_id"), shards=4)
    assert_evenly_sharded(collect_rows(result.select("shard", "slot")), 4)
    assert_rows_equal(
        result.select("doc_id", "text"), corpora.make_edge_case_documents()
    )
    corpora.assert_conflicting_columns_preserved(result)
    assert assign_shards(corpora.documents(spark, []), col("doc_id")).collect() == []


def test_row_numbering_distributes_duplicates_across_tasks(spark):
    duplicates_df = spark.range(800, numPartitions=8).select(lit(1).alias("key"))
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        numbered_df, count = with_row_numbers(duplicates_df, ["key"], "n")
    assert sorted(n for (n,) in collect_rows(numbered_df.select("n"))) == list(
        range(count)
    )
    assert len(numbered_df.inputFiles()) >= 4


def test_writes_shards_in_slot_order(spark, tmp_path):
    write_shards(
        corpora.documents(spark, [(n, f"text {n}") for n in range(50)]),
        str(tmp_path / "out"),
        shards=3,
    )
    files_by_shard = [
        sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        for shard in range(3)
    ]
    slots = [
        [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
        for files in files_by_shard
    ]
    assert slots == [list(range(17)), list(range(17)), list(range(16))]


def test_builds_shard_manifest_for_sample(spark, data_root):
    result = run_shard_manifest(spark, str(data_root / "sf0.01"))
    texts = [
        (doc_id, text.encode())
        for doc_id, text in corpora.load_sample_documents(data_root / "sf0.01")
    ]
    expected = [(doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts]
    assert_rows_equal(result.select("doc_id", "size", "text_crc32"), expected)
    assert_evenly_sharded(collect_rows(result.select("shard", "slot")), 16)
    assert (
        len(Counter(collect_rows(result.filter("doc_id % 16 = 0").select("shard"))))
        > 12
    )
    assert "Python" not in get_physical_plan(result)
