"""Tests comparing generic operators with brute-force versions, with thresholds lowered to force group splitting."""

import itertools
import math
import random
from collections import Counter
from datetime import datetime, timedelta
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    least,
    lit,
    shiftright,
    spark_partition_id,
    udf,
)

from mailtide import settings
from mailtide.operators.graphs import bipartite_core, connected_components
from mailtide.operators.joins import (
    SkewJoiner,
    fan_out_join,
    multiplying_left_join,
    skew_join,
)
from mailtide.operators.running import (
    exact_percentiles,
    max_fold,
    total,
    value_histogram,
    with_running_aggregates,
)
from mailtide.operators.sessions import sessionize
from mailtide.operators.shapes import explode_range, fill_grid, literal_table
from mailtide.operators.similarity import SimilarityThreshold, SimilarSets
from mailtide.settings import configured
from mailtide.storage.files import get_input_bytes
from mailtide.storage.scratch import IterationState, materialize
from tests.support import assert_rows_equal, get_physical_plan, collect_rows


@pytest.fixture
def fixed_partitions(spark):
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield


def largest_partition_share(df):
    sizes = Counter(
        partition_id
        for (partition_id,) in collect_rows(df.select(spark_partition_id()))
    )
    return max(sizes.values()) / sizes.total()


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join(spark, how):
    keys = [1] * 40 + [2] * 9 + [None] * 9 + [3, 4]
    facts = literal_table(
        spark, [(key, n % 7) for n, key in enumerate(keys)], "key long, fact int"
    )
    lookup = literal_table(
        spark,
        [(1, "a"), (1, "b"), (3, "c"), (None, "d"), (9, "e")],
        "key int, label string",
    )
    assert_rows_equal(
        skew_join(facts, lookup, "key", how),
        collect_rows(facts.join(lookup, "key", how)),
    )


@pytest.mark.usefixtures("as_if_large", "fixed_partitions")
def test_duplicate_hot_key_rows_are_spread_across_partitions(spark):
    facts = spark.range(6_400, numPartitions=64).select(
        least("id", lit(1)).alias("key")
    )
    lookup = spark.range(2).toDF("key")
    assert largest_partition_share(facts.join(lookup, "key")) > 0.99
    assert largest_partition_share(skew_join(facts, lookup, "key")) < 0.4


@pytest.mark.usefixtures("as_if_large")
def test_over_1000_hot_keys_are_all_salted_given_enough_shuffle_partitions(spark):
    facts = spark.range(15_000).select((col("id") % 1_500).alias("key"))
    with configured(spark, {"spark.sql.shuffle.partitions": "4000"}):
        salt_counts = [count for _, count in SkewJoiner(facts, "key")._hot_keys]
    assert len(salt_counts) == 1_500 and min(salt_counts) > 1


def test_lookup_is_broadcast_only_below_size_threshold(spark):
    facts = spark.range(100).toDF("key")
    lookup = materialize(
        spark.range(100).select(
            col("id").alias("key"), lit("x" * 1_000).alias("padding")
        )
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with configured(spark, {settings.BROADCAST_BYTES.key: "200k"}):
            assert "BroadcastHashJoin" in get_physical_plan(
                skew_join(facts, lookup, "key")
            )
        with configured(spark, {settings.BROADCAST_BYTES.key: "90000"}):
            assert "BroadcastHashJoin" not in get_physical_plan(
                skew_join(facts, lookup, "key")
            )


@pytest.mark.usefixtures("as_if_large")
def test_skew_joiner_reuses_cached_facts_across_joins(spark):
    facts = spark.range(50).select((col("id") % 3).alias("key"), "id")
    lookup = spark.range(2).toDF("key")
    with SkewJoiner(facts, "key") as joiner:
        assert joiner.join(lookup).count() == 34
        assert joiner.join(lookup, "left_anti").count() == 16
        assert "InMemoryRelation" in get_physical_plan(joiner.join(lookup))


def test_skew_joiner_evaluates_lookup_aggregated_from_facts_once(spark):
    facts = materialize(spark.range(50_000).select((col("id") % 10).alias("key"), "id"))
    keys = materialize(spark.range(10, numPartitions=1).toDF("key"))
    call_count = spark.sparkContext.accumulator(0)

    @udf("long")
    def count_calls(value):
        call_count.add(1)
        return value

    conf = {settings.SMALL_INPUT_BYTES.key: "20k", settings.BROADCAST_BYTES.key: "1"}
    with configured(spark, conf), SkewJoiner(facts, "key") as joiner:
        key_counts = (
            joiner.join(keys)
            .groupBy("key")
            .agg(count_calls(F.count("*")).alias("size"))
        )
        assert_rows_equal(
            joiner.join(key_counts).groupBy("size").count(), [(5_000, 50_000)]
        )
    assert call_count.value == 10


@pytest.mark.usefixtures("as_if_large", "fixed_partitions")
@pytest.mark.parametrize("hot_key_rows", ["3", "1m"])
def test_skew_joiner_uses_one_partition_per_core(spark, hot_key_rows):
    num_cores = spark.sparkContext.defaultParallelism
    facts = materialize(spark.range(800).select((col("id") % 100).alias("key"), "id"))
    conf = {
        settings.HOT_KEY_ROWS.key: hot_key_rows,
        "spark.sql.shuffle.partitions": str(3 * num_cores),
    }
    with configured(spark, conf), SkewJoiner(facts, "key") as joiner:
        joined_df = joiner.join(facts.groupBy("key").count())
        assert_rows_equal(
            joined_df, [(row_id % 100, row_id, 8) for row_id in range(800)]
        )
        assert joined_df.rdd.getNumPartitions() == num_cores


@pytest.mark.usefixtures("as_if_large", "fixed_partitions")
def test_skew_joiner_uses_more_partitions_than_cores_for_large_input(spark):
    num_cores = spark.sparkContext.defaultParallelism
    facts = materialize(spark.range(50_000).toDF("key"))
    conf = {
        "spark.sql.files.maxPartitionBytes": str(
            math.ceil(get_input_bytes(facts) / (2 * num_cores))
        ),
        "spark.sql.shuffle.partitions": str(3 * num_cores),
    }
    with configured(spark, conf), SkewJoiner(facts, "key") as joiner:
        assert (
            joiner.join(spark.range(2).toDF("key")).rdd.getNumPartitions()
            == 2 * num_cores
        )


def test_skew_join_rejects_join_types_incompatible_with_salting(spark):
    with pytest.raises(ValueError, match="Join type"):
        skew_join(spark.range(1), spark.range(1), "id", "full")


@pytest.mark.usefixtures("as_if_large")
def test_fan_out_join_spreads_large_group_across_partitions(spark):
    left_df = materialize(
        spark.range(20_000).toDF("left").withColumn("size", lit(20_000))
    )
    right_df = materialize(spark.range(3).toDF("right").withColumn("size", lit(20_000)))
    joined_df = fan_out_join(left_df, right_df, ["size"], col("size"))
    assert joined_df.distinct().count() == joined_df.count() == 60_000
    assert largest_partition_share(joined_df) < 0.4


@pytest.mark.usefixtures("as_if_large")
def test_left_join_handles_hot_key_on_both_sides(spark):
    facts = literal_table(
        spark, [(key, 0) for key in [1] * 9 + [2] * 9 + [3, None]], "key long, fact int"
    )
    lookup = literal_table(
        spark,
        [(1, n % 400) for n in range(600)] + [(2, 0), (2, 0), (4, 0)],
        "key long, n int",
    )
    assert_rows_equal(
        multiplying_left_join(facts, lookup, "key"),
        collect_rows(facts.join(lookup, "key", "left")),
    )


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_running_aggregates_carry_across_two_block_levels(spark, keys):
    rng = random.Random(1)
    positions = range(-90, 90)
    rows = [
        (rng.randrange(3), position, rng.randrange(-5, 9), rng.choice([None, position]))
        for position in positions
    ]
    df = literal_table(spark, rows, "key int, place long, amount long, mark long")
    blocks = [shiftright("place", 5), shiftright("place", 2)]
    result_df = with_running_aggregates(
        df, keys, blocks, ["place"], amounts=total("amount"), marks=max_fold("mark")
    )

    def compute_expected_row(row):
        preceding_rows = [
            other
            for other in rows
            if other[1] < row[1] and (not keys or other[0] == row[0])
        ]
        marks = [other[3] for other in preceding_rows if other[3] is not None]
        return (
            *row,
            sum(other[2] for other in preceding_rows),
            max(marks, default=None),
        )

    assert_rows_equal(
        result_df.select(*df.columns, "amounts", "marks"),
        map(compute_expected_row, rows),
    )


def test_exact_percentiles_use_nearest_rank(spark):
    rng = random.Random(2)
    groups = {
        size: sorted(rng.randrange(-50, 300) for _ in range(size))
        for size in (1, 2, 10, 501)
    }
    df = literal_table(
        spark,
        [(key, value) for key in groups for value in groups[key]],
        "key int, amount long",
    )
    result_df = exact_percentiles(
        value_histogram(df, ["key"], "amount"),
        ["key"],
        (10, 50, 100),
        block_bits=(6, 3),
    )
    expected = [
        (n, *[group[math.ceil(n * p / 100) - 1] for p in (10, 50, 100)])
        for n, group in groups.items()
    ]
    assert_rows_equal(result_df, expected)


def test_sessionize_merges_intervals_within_inclusive_gap(spark):
    def to_timestamp(seconds):
        return datetime(2022, 3, 13, 2) + timedelta(seconds=seconds)

    intervals = [(0, 0), (0, 0), (10, 10), (20.000001, 100), (30, 31), (110, 110)]
    intervals += [(121, 9e6), (5e6, 5e6), (9e6 + 10, 9e6 + 10), (1e7, 1e7)]
    df = literal_table(
        spark,
        [(1, to_timestamp(a), to_timestamp(b)) for a, b in intervals],
        "key int, a timestamp_ntz, b timestamp_ntz",
    )
    sessions = sessionize(df, ["key"], "a", "b", 10).groupBy("session_number")
    assert_rows_equal(
        sessions.agg(F.min("a"), F.max("b"), F.count("*")),
        [
            (1, to_timestamp(0), to_timestamp(10), 3),
            (2, to_timestamp(20.000001), to_timestamp(110), 3),
            (3, to_timestamp(121), to_timestamp(9e6 + 10), 3),
            (4, to_timestamp(1e7), to_timestamp(1e7), 1),
        ],
    )


def test_explode_range_is_complete_across_chunks(spark):
    lengths = literal_table(
        spark, [(None,), (-1,), (0,), (1,), (20_001,)], "length long"
    )
    grouped = explode_range(lengths, col("length"), "n").groupBy("length")
    summary_df = grouped.agg(F.count("*"), count_distinct("n"), F.min("n"), F.max("n"))
    assert_rows_equal(
        summary_df, [(1, 1, 1, 0, 0), (20_001, 20_001, 20_001, 0, 20_000)]
    )


def test_fill_grid_zero_fills_missing_cells(spark):
    counts = literal_table(
        spark, [("a", 1, 2), ("a", 1, 3)], "row string, cell int, n long"
    )
    assert_rows_equal(
        fill_grid(counts, row="ab", cell=range(2)),
        [("a", 0, 0), ("a", 1, 5), ("b", 0, 0), ("b", 1, 0)],
    )


def collect_cluster_members(labels_df):
    members = {}
    for node, label in collect_rows(labels_df):
        members.setdefault(label, []).append(node)
    return sorted(map(sorted, members.values()))


def test_connected_components_of_long_path_star_and_pair(spark):
    edges = (
        [(n, n + 1) for n in range(200)]
        + [(1_000, n) for n in range(1_001, 1_030)]
        + [(-1, -2), (-2, -1)]
    )
    labels_df = connected_components(literal_table(spark, edges, "a long, b long"))
    assert collect_cluster_members(labels_df) == [
        [-2, -1],
        list(range(201)),
        list(range(1_000, 1_030)),
    ]


def test_bipartite_core_iteratively_prunes_low_degree_nodes(spark):
    core_edges = [(0, 0), (0, 1), (1, 0), (1, 1)]
    tail_edges = [
        (n + step, n) for n in range(1, 6) for step in (0, 1) if (n, step) != (1, 0)
    ]
    assert_rows_equal(
        bipartite_core(
            literal_table(spark, core_edges + tail_edges, "a long, b long"), 2
        ),
        core_edges,
    )
    assert_rows_equal(
        bipartite_core(
            literal_table(spark, core_edges + tail_edges, "a long, b long"), 3
        ),
        [],
    )


def test_bipartite_core_does_not_rewrite_edges_when_pruning_few_nodes(
    spark, monkeypatch
):
    core_edges = list(itertools.product(range(-9, 1), repeat=2))
    written_columns = []
    original_advance = IterationState.advance
    tail_edges = [(0, 1), (1, 1), (1, 2), (2, 2)]

    def advance_spy(state, df):
        written_columns.append(df.columns)
        original_advance(state, df)

    monkeypatch.setattr(IterationState, "advance", advance_spy)
    assert_rows_equal(
        bipartite_core(
            literal_table(spark, core_edges + tail_edges, "a long, b long"), 2
        ),
        core_edges,
    )
    assert len(written_columns) == len(tail_edges) and ["a", "b"] not in written_columns


SIMILARITY_THRESHOLD = SimilarityThreshold(Fraction(3, 4), min_shared=5)


@pytest.fixture(scope="module")
def sets():
    """Return sliding ranges, duplicates, and sets at the threshold or below the minimum overlap, all sharing item 0."""
    rng, item_sets = random.Random(3), []
    for base, size in [(1_000, 6), (2_000, 15), (3_000, 31), (4_000, 60)]:
        for offset in range(14):
            item_sets.append(
                {base + offset + n for n in range(size) if rng.random() < 0.95}
            )
    item_sets += (
        [set(range(1, 9))] * 3
        + [set(range(11, 16)), set(range(11, 18))]
        + [{21, 22}] * 2
    )
    return {set_id: items | {0} for set_id, items in enumerate(item_sets)}


def build_similar_sets(spark, sets):
    rows = [(set_id, item) for set_id, items in sets.items() for item in items]
    return SimilarSets(
        literal_table(spark, rows, "number long, item long"),
        SIMILARITY_THRESHOLD,
        shard_items=8,
    )


def compute_expected_similar_pairs(sets):
    overlaps = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in itertools.combinations(sets, 2)
    ]
    return [
        (a, b, shared, shared / union)
        for a, b, shared, union in overlaps
        if shared >= max(5, 0.75 * union)
    ]


def test_prefix_filter_finds_all_similar_pairs(spark, sets):
    assert {0.75, 1.0} <= {pair[3] for pair in compute_expected_similar_pairs(sets)}
    assert_rows_equal(
        build_similar_sets(spark, sets).exact_pairs(),
        compute_expected_similar_pairs(sets),
    )


@pytest.mark.parametrize("crowd", [2, 50])
def test_minhash_has_no_false_positives_and_high_recall(spark, sets, crowd):
    actual = collect_rows(build_similar_sets(spark, sets).likely_pairs(crowd=crowd))
    expected = set(compute_expected_similar_pairs(sets))
    assert set(actual) <= expected
    assert len(actual) == len(set(actual)) >= 0.97 * len(expected)


def test_similarity_clusters_are_unchanged_when_large_buckets_are_linked_first(
    spark, sets
):
    clusters = {set_id: {set_id} for set_id in sets}
    for a, b, *_ in compute_expected_similar_pairs(sets):
        clusters |= dict.fromkeys(clusters[a] | clusters[b], clusters[a] | clusters[b])
    expected = sorted(
        map(list, {tuple(sorted(cluster)) for cluster in clusters.values()})
    )
    assert (
        collect_cluster_members(build_similar_sets(spark, sets).chains(crowd=2))
        == expected
    )
