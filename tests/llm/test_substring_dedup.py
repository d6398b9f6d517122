import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mailtide.llm.substring_dedup import (
    group_windows,
    remove_repeated_passages,
    run_repeated_passages,
)
from tests.llm import corpora
from tests.llm.corpora import documents, order_of, generate_text, split_words
from tests.support import assert_rows_equal, collect_rows


def windows(words, length):
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def brute_force(rows, length):
    first_seen = {}
    for doc_id, text in sorted(rows, key=lambda row: order_of(row[0])):
        for window in windows(split_words(text), length):
            first_seen.setdefault(window, order_of(doc_id))
    for doc_id, text in rows:
        words = split_words(text)
        starts = [
            start
            for start, window in enumerate(windows(words, length))
            if first_seen[window] < order_of(doc_id)
        ]
        removed = {start + offset for start in starts for offset in range(length)}
        yield doc_id, len(words), len(removed), " ".join(
            word for i, word in enumerate(words) if i not in removed
        )


def outcome(df):
    rows = collect_rows(df.select("doc_id", "n_words", "n_removed", "text"))
    return [(*metadata, " ".join(split_words(text))) for *metadata, text in rows]


def test_handles_edge_case_rows_and_window_length_boundary(spark):
    passage = split_words(generate_text(1, 13))
    rows = [
        (1, f"{generate_text(2, 5)} {' '.join(passage)}"),
        (2, "before\n" + "\t".join(passage) + "  after\nend"),
        (3, " ".join(passage[:12])),
        (4, f"{generate_text(3, 20)} {generate_text(3, 20)}"),
        *corpora.make_edge_case_documents(),
    ]
    result = remove_repeated_passages(
        corpora.with_conflicting_columns(documents(spark, rows), "N_WORDS", "spans")
    )
    assert_rows_equal(outcome(result), brute_force(rows, 13))
    assert collect_rows(
        result.filter("doc_id = 2").select("text", "removed_spans", "spans")
    ) == [("before\nafter\nend", [{"start": 1, "end": 14}], "spans")]
    corpora.assert_conflicting_columns_preserved(result)


@pytest.mark.usefixtures("as_if_large")
def test_window_length_doubles_from_one_until_no_repeats_remain(spark):
    rng = random.Random(1)
    rows = [(n, " ".join(rng.choices("abc", k=rng.randrange(30)))) for n in range(60)]
    rows += [(n, generate_text(1, 21)) for n in range(60, 90)]
    result = remove_repeated_passages(documents(spark, rows), window=5, first_length=1)
    assert_rows_equal(outcome(result), brute_force(rows, 5))

    lengths = (1, 2, 4, 5, 10, 20, 40)
    counts = Counter(
        window
        for _, text in rows
        for length in lengths
        for window in windows(split_words(text), length)
    )

    def find_longest_repeat(text):
        return max(
            (
                n
                for n in lengths
                if any(counts[window] > 1 for window in windows(split_words(text), n))
            ),
            default=0,
        )

    assert_rows_equal(
        result.select("doc_id", "longest_repeat"),
        [(doc_id, find_longest_repeat(text)) for doc_id, text in rows],
    )


@settings(database=None, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 2)), max_size=30))
def test_checksums_resolve_window_hash_collisions(window_keys):
    hashes, checksums = np.array(window_keys, np.uint64).reshape(-1, 2).T
    order, starts, sizes = group_windows(hashes, checksums)
    groups = [
        [window_keys[i] for i in order[start : start + size]]
        for start, size in zip(starts, sizes, strict=True)
    ]
    assert groups == [
        [key] * count for key, count in sorted(Counter(window_keys).items())
    ]


def test_handles_initial_length_equal_to_window_length(spark):
    rows = [
        (n, f"{generate_text(n, 6)} {generate_text(n % 3, 9)}") for n in range(3, 20)
    ]
    result = remove_repeated_passages(documents(spark, rows), window=8, first_length=8)
    assert_rows_equal(outcome(result), brute_force(rows, 8))


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()


def test_sample_matches_brute_force(spark, data_root):
    expected = brute_force(corpora.load_sample_documents(data_root / "sf0.001"), 13)
    digests = [
        (*metadata, hashlib.sha256(text.encode()).hexdigest())
        for *metadata, text in expected
    ]
    assert_rows_equal(
        run_repeated_passages(spark, str(data_root / "sf0.001")).drop("longest_repeat"),
        digests,
    )
