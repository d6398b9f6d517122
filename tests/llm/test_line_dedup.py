import random
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mailtide.llm.line_dedup import (
    patience_matches,
    remove_common_blocks,
    run_common_line_blocks,
)
from tests.llm import corpora
from tests.llm.corpora import documents, generate_text
from tests.support import assert_rows_equal, collect_rows

LINES = st.lists(st.integers(0, 8), max_size=30)


def build_text(*lines):
    return "\n".join(
        generate_text(line, 8) if isinstance(line, int) else line for line in lines
    )


@settings(database=None, deadline=None)
@given(LINES, LINES)
def test_alignment_is_ordered_with_no_common_lines_in_gaps(earlier, later):
    matches = patience_matches(earlier, later)
    assert all(earlier[i] == later[j] for i, j in matches)
    for (prev_i, prev_j), (i, j) in pairwise(
        [(-1, -1), *matches, (len(earlier), len(later))]
    ):
        assert prev_i < i and prev_j < j
        assert not set(earlier[prev_i + 1 : i]) & set(later[prev_j + 1 : j])


def test_alignment_prefers_unique_lines_over_longer_repeated_run():
    assert patience_matches([1, 2, 0, 0, 0], [0, 0, 0, 1, 2]) == [(0, 3), (1, 4)]


def test_removes_only_aligned_blocks_from_later_document(spark):
    unchanged = [
        (1, build_text(1, 2, "Yes.", 3, 4, 5)),
        (4, build_text(20, "Yes.", 21)),
        (5, build_text(30, 30)),
    ]
    changed = [
        (2, build_text(10, 2, "", "  Yes.\r", 3, "", 11), build_text(10, "", 11)),
        (3, build_text(3, 4, 5, 1), build_text(1)),
        (6, build_text(1, 2, "Yes.", 3, 4, 5), ""),
    ]
    edge_cases = corpora.make_edge_case_documents()
    docs = documents(spark, [*unchanged, *[row[:2] for row in changed], *edge_cases])
    result = remove_common_blocks(corpora.with_conflicting_columns(docs, "n_lines"))
    expected_edge_cases = [
        (doc_id, text if text and doc_id is not None else "")
        for doc_id, text in edge_cases
    ]
    assert_rows_equal(
        result.select("doc_id", "text"),
        [*unchanged, *[row[::2] for row in changed], *expected_edge_cases],
    )
    assert collect_rows(
        result.filter("doc_id = 2").select(
            "n_lines", "n_removed_lines", "removed_blocks"
        )
    ) == [(5, 3, [{"start": 1, "end": 5}])]
    corpora.assert_conflicting_columns_preserved(result)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("rare_occurrences", [5, 1_000])
def test_line_shared_by_all_documents_is_kept_only_in_first(spark, rare_occurrences):
    rows = [(n, build_text(100 + n, 1, 2)) for n in range(60)]
    result = remove_common_blocks(
        documents(spark, rows), rare_occurrences=rare_occurrences
    )
    assert_rows_equal(
        result.select("doc_id", "text"),
        [rows[0], *[(n, build_text(100 + n)) for n in range(1, 60)]],
    )


def test_block_out_of_order_in_earliest_documents_aligns_with_later_document(spark):
    texts = [
        build_text(1, 2, 3),
        build_text(1, 2, 3),
        build_text(1, 2, 3, 10),
        build_text(11, 1),
        build_text(2, 3, 12, 1),
    ]
    result = remove_common_blocks(documents(spark, enumerate(texts)))
    assert_rows_equal(
        result.select("doc_id", "text"),
        list(enumerate([texts[0], "", build_text(10), build_text(11), build_text(12)])),
    )


@pytest.mark.usefixtures("as_if_large")
def test_random_corpus_matches_all_pairs_alignment(spark):
    rng = random.Random(0)
    corpus = [rng.choices(range(60), k=rng.randint(1, 12)) for _ in range(50)]
    expected = []
    for n, lines in enumerate(corpus):
        matched_indices = {
            index
            for earlier in corpus[:n]
            for _, index in patience_matches(earlier, lines)
        }
        expected.append(
            (
                n,
                build_text(
                    *[
                        line
                        for index, line in enumerate(lines)
                        if index not in matched_indices
                    ]
                ),
            )
        )
    result = remove_common_blocks(
        documents(spark, [(n, build_text(*lines)) for n, lines in enumerate(corpus)])
    )
    assert_rows_equal(result.select("doc_id", "text"), expected)


@pytest.mark.parametrize("rare_occurrences", [5, 1_000])
def test_frequent_short_footer_is_kept_only_in_first_document(spark, rare_occurrences):
    rows = [(n, build_text(100 + n, "", "All rights reserved.")) for n in range(10)]
    result = remove_common_blocks(
        documents(spark, rows), rare_occurrences=rare_occurrences
    )
    assert_rows_equal(
        result.select("doc_id", "text"),
        [rows[0], *[(n, build_text(100 + n, "")) for n in range(1, 10)]],
    )


def test_short_block_is_kept_only_if_match_may_be_coincidental(spark):
    # The URL and the notice are synthetic test data.
    url = "https://news.example/letters/unsubscribe"
    notice = "未经许可不得转载本站的任何内容。"
    original = build_text(1, url, 2, notice, 3, "Yes.")
    coincidental_match = build_text(7, "Yes.", 8)
    cases = [
        (original, original),
        (build_text(4, url, 5, notice, 6), build_text(4, 5, 6)),
        ("Hi all", "Hi all"),
    ]
    cases += [
        ("Hi all", ""),
        *[(original, "")] * 12,
        (coincidental_match, coincidental_match),
    ]
    texts, expected = zip(*cases, strict=True)
    result = remove_common_blocks(documents(spark, enumerate(texts)))
    assert_rows_equal(result.select("doc_id", "text"), list(enumerate(expected)))


def test_empty_input_returns_no_rows(spark):
    assert remove_common_blocks(documents(spark, [])).isEmpty()


def test_sample_dedup_removes_duplicates_and_keeps_first_line_occurrences(
    spark, data_root
):
    cleaned = dict(
        collect_rows(
            run_common_line_blocks(spark, str(data_root / "sf0.01")).select(
                "doc_id", "text"
            )
        )
    )
    seen_lines, seen_texts = {""}, set()
    for doc_id, text in sorted(corpora.load_sample_documents(data_root / "sf0.01")):
        lines = {line.strip() for line in text.split("\n")}
        assert (
            lines - {line.strip() for line in cleaned[doc_id].split("\n")} <= seen_lines
        )
        if text in seen_texts and len(text.split()) >= 5:
            assert cleaned[doc_id] == ""
        seen_lines |= lines
        seen_texts.add(text)
