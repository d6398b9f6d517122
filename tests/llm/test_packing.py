import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mailtide.llm.packing import (
    assemble_sequences,
    tokenize_into_pieces,
    pack_pieces,
    run_packed_pieces,
    load_word_tokenizer,
)
from mailtide.llm.packing_plan import best_configuration, plan_sequences
from tests.llm import corpora
from tests.support import assert_rows_equal, collect_rows


def count_packed_sequences(histogram, capacity):
    runs = plan_sequences(histogram, capacity)
    packed_counts = Counter()
    for run in runs:
        assert sum(run.lengths) <= capacity
        for length in run.lengths:
            packed_counts[length] += run.sequences
    assert packed_counts == Counter(histogram)
    return sum(run.sequences for run in runs)


def expected_chunks(rows, capacity):
    tokenizer = load_word_tokenizer()
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, piece, start, len(ids[start : start + capacity]), ids[
                start : start + capacity
            ].tobytes()


def assert_contiguous_packing(packed_df, capacity):
    """Assert that pieces are contiguous and within capacity; return the unused capacity, measured in sequences."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_rows(packed_df.select("sequence_id", "offset", "length"))
    ):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    return len(sequence_lengths) - sum(sequence_lengths.values()) / capacity


@settings(database=None, deadline=None, max_examples=30)
@given(
    st.dictionaries(st.integers(1, 300), st.sampled_from([1, 2, 50, 10**9]), max_size=6)
)
def test_plan_includes_every_piece_exactly_once(histogram):
    count_packed_sequences(histogram, 300)


def test_planner_finds_perfect_packing_missed_by_longest_first():
    assert (
        count_packed_sequences({2080: 600, 1088: 600, 1056: 600, 960: 1200}, 4096)
        == 900
    )


def test_plan_is_near_optimal_when_no_tight_packing_exists():
    # The optimum packs the shortest 73% of pieces three per sequence and the rest two per sequence: 11,350 sequences.
    assert (
        count_packed_sequences(dict.fromkeys(range(1000, 2000), 30), 4096)
        < 11_350 * 1.005
    )


def test_pricing_finds_highest_value_configuration():
    rng = random.Random(1)
    prices = np.array(
        [0, *(rng.random() * size * (size % 3 > 0) for size in range(1, 14))]
    )

    def max_value(capacity):
        return max(
            [
                0,
                *(
                    prices[size] + max_value(capacity - size)
                    for size in range(1, capacity + 1)
                ),
            ]
        )

    sizes = best_configuration(prices)
    assert sum(sizes) <= 13 and prices[list(sizes)].sum() == pytest.approx(
        max_value(13)
    )


def test_rejects_piece_exceeding_sequence_capacity():
    with pytest.raises(ValueError, match="between 1 and 10"):
        plan_sequences({11: 1}, 10)


def test_chunks_packs_and_assembles_edge_case_documents(spark):
    texts = ["a " * 63, "a " * 64, "İ e ́ ΟΔΟΣ <|endoftext|> it's　\x85x   y"]
    rows = [*enumerate(texts), *corpora.make_edge_case_documents()]
    docs = corpora.with_conflicting_columns(
        corpora.documents(spark, rows), "ids", "piece"
    )
    pieces_df = tokenize_into_pieces(
        docs, load_word_tokenizer(), capacity=64, by_word=True
    )
    expected = list(expected_chunks(rows, 64))
    assert_rows_equal(
        tokenize_into_pieces(docs, load_word_tokenizer(), capacity=64), expected
    )

    packed_df = pack_pieces(
        corpora.with_conflicting_columns(pieces_df, "offset"), capacity=64
    )
    assert_rows_equal(packed_df.select(*pieces_df.columns), expected)
    assert assert_contiguous_packing(packed_df, 64) < 3
    corpora.assert_conflicting_columns_preserved(packed_df)
    sequences = dict(
        collect_rows(assemble_sequences(packed_df).select("sequence_id", "ids"))
    )
    for sequence_id, offset, ids in collect_rows(
        packed_df.select("sequence_id", "offset", "ids")
    ):
        assert sequences[sequence_id][4 * offset :].startswith(ids)


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_pieces(
            tokenize_into_pieces(corpora.documents(spark, []), load_word_tokenizer())
        ).collect()
        == []
    )


def test_sample_packs_into_minimum_number_of_sequences(spark, data_root):
    packed_df = run_packed_pieces(spark, str(data_root / "sf0.001"))
    pieces = expected_chunks(corpora.load_sample_documents(data_root / "sf0.001"), 4096)
    assert_rows_equal(
        packed_df.drop("sequence_id", "offset"),
        [(*metadata, zlib.crc32(ids)) for *metadata, ids in pieces],
    )
    assert assert_contiguous_packing(packed_df, 4096) < 1
