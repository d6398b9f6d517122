"""Score document quality from text statistics, using two fixed rules and boosted trees trained on labelled data."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from mailtide.llm.batches import (
    EncodedWords,
    combine_fingerprints,
    batched_arrow_udf,
    runs,
    slice_by_size,
)
from mailtide.llm.boosting import Booster, TreeEnsemble
from mailtide.llm.corpus import WorkingTable, read_table, text_or_empty
from mailtide.settings import MEGABYTE

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Model features and their monotonic constraints on the score: 1 non-decreasing, -1 non-increasing, 0 unconstrained.
FEATURE_DIRECTIONS = {
    "words": 1,
    "word_length": 0,
    "symbols_per_word": -1,
    "repeated_line_share": -1,
    "repeated_word_share": -1,
    "top_word_share": -1,
    "distinct_word_share": 0,
    "short_word_share": 0,
    "letterless_word_share": -1,
    "sentence_ends_per_word": 0,
    "letter_share": 1,
    "capital_share": -1,
    "words_per_line": 0,
}

_SYMBOLS = "[#*$%&|<>]"
_REPEAT_WINDOW = 3
_SHORT_WORD_LENGTH = 3
_CHUNK_BYTES = 4 * MEGABYTE


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    training_rows: int = 20_000,
    booster: Booster | None = None,
) -> TreeEnsemble:
    """Fit boosted trees on the documents labelled in `labels` (`doc_id`, `quality` 0 or 1).

    Samples at most `training_rows` documents by id hash, which limits the number of labels broadcast
    and feature vectors collected. Null ids and labels are ignored, and multiple labels for the same
    id are averaged. If there are no labels, the model rejects nothing.
    """
    mean_labels = labels.groupBy("doc_id").agg(avg("quality").alias("label")).dropna()
    matched_labels = mean_labels.join(docs.select("doc_id").distinct(), "doc_id")
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id")).limit(training_rows)
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    training_data = texts.select(
        xxhash64("doc_id", "text").alias("draw"),
        batched_arrow_udf(_extract_features, "array<double>")("text").alias("features"),
        "label",
    )
    sample = training_data.distinct().orderBy("draw").limit(training_rows).toArrow()
    features = (
        pc.list_flatten(sample["features"])
        .to_numpy()
        .reshape(-1, len(FEATURE_DIRECTIONS))
    )
    return (booster or Booster()).fit(
        features, sample["label"].to_numpy(), list(FEATURE_DIRECTIONS.values())
    )


def score_quality(
    docs: DataFrame,
    model: TreeEnsemble,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_score: float = 0.5,
) -> DataFrame:
    """Add `COUNT_COLUMNS`, the model's `quality_score`, `base_failed` and `kept`, without a shuffle.

    `word_chars` counts code points in words, `n_symbols` counts the characters `#*$%&|<>`, `n_dup_lines`
    counts non-blank lines that duplicate an earlier line, and `n_repeat_words` counts words in trigrams
    that occur more than once in the text. A document fails the base rules if it has too few words or
    too many repeated words. It is kept if it passes them and scores at least `min_score`. Null or
    empty text has all-zero counts and fails.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        chunks = [
            pa.StructArray.from_arrays(
                [*counts, model.probability(features)],
                [*COUNT_COLUMNS, "quality_score"],
            )
            for counts, features in _compute_chunk_stats(texts)
        ]
        return pa.concat_arrays(chunks)

    schema = ", ".join(
        [*(f"{name} long" for name in COUNT_COLUMNS), "quality_score double"]
    )
    table = WorkingTable(
        docs, measures=batched_arrow_udf(score_batch, schema)(text_or_empty())
    )
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    base_failed = (n_words < min_words) | (
        100 * n_repeat_words > max_repeat_percent * n_words
    )
    is_kept = ~base_failed & (col("quality_score") >= min_score)
    return table.restore(
        table.rows.select("*", "measures.*"),
        *COUNT_COLUMNS,
        "quality_score",
        base_failed=base_failed,
        kept=is_kept,
    )


def _extract_features(texts: pa.Array) -> pa.Array:
    return pa.array(
        [row for _, features in _compute_chunk_stats(texts) for row in features],
        pa.list_(pa.float64()),
    )


def _compute_chunk_stats(
    texts: pa.Array,
) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
    return (
        _compute_text_stats(texts[row_slice])
        for row_slice in slice_by_size(pc.binary_length(texts).to_numpy(), _CHUNK_BYTES)
    )


def _compute_text_stats(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Compute the `COUNT_COLUMNS` values and the feature matrix for `texts`, processing each distinct word once."""
    words = EncodedWords.of(texts)
    text_indices = words.owners()
    n_words = np.diff(words.bounds)

    def sum_per_text(vocab_values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, vocab_values[words.codes], len(texts)).astype(
            np.int64
        )

    def count_matches(pattern: str) -> np.ndarray:
        return pc.count_substring_regex(words.vocabulary, pattern).to_numpy()

    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()
    letter_counts = word_lengths - count_matches(r"\PL")
    n_chars = sum_per_text(word_lengths)
    n_symbols = sum_per_text(count_matches(_SYMBOLS))
    n_lines, n_dup_lines = np.array(
        list(map(_line_counts, texts.cast(pa.binary()).to_pylist()))
    ).T
    n_repeat_words = np.bincount(
        text_indices[_repeated_window_mask(words, text_indices)], minlength=len(texts)
    )
    n_distinct_words, top_word_counts = _word_frequencies(words, text_indices)

    word_denom, char_denom, line_denom = (
        np.maximum(count, 1) for count in (n_words, n_chars, n_lines)
    )
    features = {
        "words": n_words,
        "word_length": n_chars / word_denom,
        "symbols_per_word": n_symbols / word_denom,
        "repeated_line_share": n_dup_lines / line_denom,
        "repeated_word_share": n_repeat_words / word_denom,
        "top_word_share": top_word_counts / word_denom,
        "distinct_word_share": n_distinct_words / word_denom,
        "short_word_share": sum_per_text(
            (letter_counts > 0) & (word_lengths <= _SHORT_WORD_LENGTH)
        )
        / word_denom,
        "letterless_word_share": sum_per_text(letter_counts == 0) / word_denom,
        "sentence_ends_per_word": sum_per_text(count_matches(r"[.!?]$")) / word_denom,
        "letter_share": sum_per_text(letter_counts) / char_denom,
        "capital_share": sum_per_text(count_matches(r"\p{Lu}")) / char_denom,
        "words_per_line": n_words / line_denom,
    }
    counts = [n_words, n_chars, n_symbols, n_dup_lines, n_repeat_words]
    return counts, np.column_stack([features[name] for name in FEATURE_DIRECTIONS])


def _line_counts(text: bytes) -> tuple[int, int]:
    non_blank_lines = [line for line in text.split(b"\n") if line.strip()]
    return len(non_blank_lines), len(non_blank_lines) - len(set(non_blank_lines))


def _repeated_window_mask(words: EncodedWords, text_indices: np.ndarray) -> np.ndarray:
    starts, fingerprints = words.windows(_REPEAT_WINDOW)
    fingerprints = combine_fingerprints(
        fingerprints, text_indices[starts].astype(np.uint64)
    )
    order = np.argsort(fingerprints)
    _, run_lengths = runs(fingerprints[order])
    mask = np.zeros(len(text_indices), bool)
    mask[
        starts[order[np.repeat(run_lengths > 1, run_lengths)], None]
        + np.arange(_REPEAT_WINDOW)
    ] = True
    return mask


def _word_frequencies(
    words: EncodedWords, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct word count and the count of its most frequent word."""
    pairs, counts = np.unique((text_indices << 32) | words.codes, return_counts=True)
    top_word_counts = np.zeros(len(words.bounds) - 1, np.int64)
    np.maximum.at(top_word_counts, pairs >> 32, counts)
    return np.bincount(pairs >> 32, minlength=len(top_word_counts)), top_word_counts


def run_quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on the labels in `data_dir` and return each document's statistics, score and filter result."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_quality(
        docs, fit_quality_model(docs, read_table(spark, data_dir, "labels"))
    )
    return scored.select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "quality_score"
    )
