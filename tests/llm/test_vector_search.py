import random

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from mailtide.definitions import build_definition_sql
from mailtide.llm.metric_tree import BestFirstSearch, build_pages, squared_norms
from mailtide.llm.vector_search import MetricForest, quantize, run_top_inner_products
from mailtide.operators.shapes import literal_table
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_rows_equal, collect_rows

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force(rows, queries, k):
    for query_id, query in queries:
        scored = [
            (-sum(a * b for a, b in zip(query, vector, strict=False)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scored)[:k], 1)
        )


def search_one_tree(vectors, stride, page_size):
    ids = np.arange(len(vectors))
    search = BestFirstSearch(
        ids[::stride],
        vectors[::stride],
        squared_norms(vectors).max(),
        k=5,
        skip_own=True,
    )
    query_indices, neighbor_ids, scores = search.run(
        build_pages(ids, vectors, page_size)
    )
    rows = list(enumerate(vectors.tolist()))
    expected = [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force(rows, rows[::stride], 5)
    ]
    assert (
        list(zip(query_indices * stride, neighbor_ids, scores, strict=True)) == expected
    )
    return search.computed / (len(ids) * len(ids[::stride]))


@pytest.mark.parametrize(("width", "largest"), [(1, 50), (3, 1), (8, 200), (3, 10**9)])
def test_tree_search_matches_brute_force_including_ties(width, largest):
    search_one_tree(
        np.random.default_rng(width).integers(-largest, largest + 1, (500, width)),
        7,
        page_size=4,
    )


def test_pruning_skips_most_inner_products_on_clustered_vectors():
    rng = np.random.default_rng(1)
    vectors = rng.choice([-200, 200], (32, 16)).repeat(128, axis=0) + rng.integers(
        -5, 6, (4_096, 16)
    )
    assert search_one_tree(vectors, 100, page_size=16) < 0.25


def test_search_handles_edge_case_rows_across_trees_and_blocks(spark):
    rng = random.Random(1)
    valid_rows = [(n, [rng.randint(-3, 3) for _ in range(4)]) for n in range(150)]
    valid_rows += [(n, [3, 3, 3, 3]) for n in range(150, 220)] + [
        (300, []),
        (301, [9]),
        (302, [0, 9]),
        (302, [0, 9]),
    ]
    invalid_rows = [
        (None, [9, 9, 9, 9]),
        (400, None),
        (401, [9, None, 9, 9]),
        (402, [2**40] * 4),
    ]
    queries = [*valid_rows[::10], *valid_rows[-4:], (500, [1, 1, 1, 1, 7])]
    forest = MetricForest(
        with_conflicting_columns(
            literal_table(spark, valid_rows + invalid_rows, VECTORS_SCHEMA), "row"
        ),
        4,
        tree_components=200,
    )
    result = forest.search(
        literal_table(spark, queries + invalid_rows, VECTORS_SCHEMA), k=3, block_rows=8
    )
    assert_rows_equal(result, brute_force(valid_rows, queries, 3))


def test_search_handles_fewer_than_k_candidates_and_empty_index(spark):
    vectors_df = literal_table(spark, [(1, [2]), (2, [-3])], VECTORS_SCHEMA)
    assert_rows_equal(
        MetricForest(vectors_df).search(vectors_df), [(1, 1, 2, -6), (2, 1, 1, -6)]
    )
    assert (
        MetricForest(literal_table(spark, [], VECTORS_SCHEMA))
        .search(vectors_df)
        .collect()
        == []
    )


def test_quantize_floors_components_and_maps_non_finite_values_to_null(spark):
    df = literal_table(
        spark,
        [([0.5, -0.001, float("nan"), float("-inf"), None, 1e38],)],
        "values array<float>",
    )
    assert collect_rows(df.select(quantize(col("values")))) == [
        ([128, -1, None, None, None, None],)
    ]


def test_sample_matches_sql_definition(spark, data_root):
    with duckdb.connect() as connection:
        connection.register(
            "embeddings", pq.read_table(data_root / "sf0.01" / "embeddings.parquet")
        )
        expected = connection.sql(build_definition_sql("top_inner_products")).fetchall()
    assert_rows_equal(
        run_top_inner_products(spark, str(data_root / "sf0.01")), expected
    )
