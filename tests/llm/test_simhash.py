import itertools
import random

import numpy as np
import pytest
import xxhash

from mailtide.llm.hamming import ProbePlan, find_hamming_edges
from mailtide.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    run_simhash_groups,
)
from mailtide.operators.shapes import literal_table
from mailtide.storage.scratch import materialize
from tests.llm import corpora
from tests.llm.corpora import documents, order_of, generate_text
from tests.support import assert_rows_equal, collect_rows


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 3] for start in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if components[left] != components[right]:
            components |= dict.fromkeys(
                merged := components[left] | components[right], merged
            )
    return components


def find_pairs_within_distance(values, distance):
    return [
        pair
        for pair in itertools.combinations(values, 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= distance
    ]


def brute_force(rows):
    doc_fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    values = {value for _, value in doc_fingerprints}
    components = find_connected_components(
        values, find_pairs_within_distance(values, 3)
    )
    return [
        (
            doc_id,
            f"{value:016x}",
            min(
                (
                    other_id
                    for other_id, other_value in doc_fingerprints
                    if other_value in components[value]
                ),
                key=order_of,
            ),
        )
        for doc_id, value in doc_fingerprints
    ]


def create_fingerprint_df(spark, values):
    return materialize(
        literal_table(
            spark, [(value,) for value in values], "fingerprint long"
        ).coalesce(2)
    )


def make_fingerprint_chains():
    """Generate chains with steps on either side of the Hamming threshold; half start from the same low bits."""
    rng, values = random.Random(1), set()
    for chain in range(30):
        value = rng.getrandbits(64) & (~0xFFFFFFFF if chain % 2 else ~0)
        for _ in range(20):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
            values.add(value - 2**63)
    return sorted(values)


@pytest.mark.parametrize(
    ("distance", "partitions", "tile_rows"), [(3, None, 4), (3, 2, 1_000), (5, 3, 8)]
)
def test_components_match_brute_force_for_any_partitioning_and_tiling(
    spark, distance, partitions, tile_rows
):
    values = make_fingerprint_chains()
    edges = collect_rows(
        find_hamming_edges(
            create_fingerprint_df(spark, values), distance, partitions, tile_rows
        )
    )
    assert find_connected_components(values, edges) == find_connected_components(
        values, find_pairs_within_distance(values, distance)
    )


def test_probe_plan_groups_correlated_bits_and_skips_their_partition(spark):
    rng = random.Random(2)
    correlated_mask = sum(1 << bit for bit in range(0, 64, 4))
    values = np.array(
        [
            (rng.getrandbits(64) & ~correlated_mask | rng.choice([0, correlated_mask]))
            - 2**63
            for _ in range(9_000)
        ]
    )
    plan = ProbePlan.fit(
        create_fingerprint_df(spark, values.tolist()), distance=3, partition_count=4
    )
    assert sorted(np.concatenate(plan.partitions[0])) == list(range(0, 64, 4))

    thresholds = plan.thresholds(values[:20])
    assert (thresholds.sum(axis=1) == 0).all() and (thresholds[:, 0] == -1).all()
    costs = np.array([plan.costs(values[:20], partition) for partition in range(4)])
    allocations = [
        allocation
        for allocation in itertools.product(range(5), repeat=4)
        if sum(allocation) == 4
    ]
    for row, row_thresholds in enumerate(thresholds):
        min_cost = min(
            costs[range(4), row, allocation].sum() for allocation in allocations
        )
        assert costs[range(4), row, row_thresholds + 1].sum() == pytest.approx(min_cost)


def test_grouping_handles_edge_case_rows(spark):
    rows = [
        (7, generate_text(1, 900)),
        (3, generate_text(1, 900).upper().replace("É", "é") + " end"),
        *corpora.make_edge_case_documents(),
    ]
    result = near_duplicate_groups(
        corpora.with_conflicting_columns(documents(spark, rows), "fingerprint")
    )
    actual = collect_rows(result.select("doc_id", "fingerprint", "component_id"))
    assert_rows_equal(
        [(doc_id, f"{value % 2**64:016x}", group) for doc_id, value, group in actual],
        brute_force(rows),
    )
    assert (7, 3) in [(doc_id, group) for doc_id, _, group in actual]
    corpora.assert_conflicting_columns_preserved(result)


@pytest.mark.usefixtures("as_if_large")
def test_deduplication_keeps_exactly_one_row_per_group(spark):
    rows = (
        [(n // 2, generate_text(1, 50)) for n in range(40)]
        + [(None, generate_text(2, 50))] * 2
        + [(50, None), (51, "")]
    )
    assert_rows_equal(
        drop_near_duplicates(documents(spark, rows)),
        [(0, generate_text(1, 50)), (None, generate_text(2, 50)), (50, None)],
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()


def test_sample_matches_brute_force(spark, data_root):
    expected = brute_force(corpora.load_sample_documents(data_root / "sf0.001"))
    assert_rows_equal(run_simhash_groups(spark, str(data_root / "sf0.001")), expected)
