import re
from collections import Counter

import numpy as np
from pyspark.sql.functions import avg, col

from mailtide.llm.boosting import Booster
from mailtide.llm.corpus import read_table
from mailtide.llm.quality import (
    COUNT_COLUMNS,
    fit_quality_model,
    score_quality,
    run_quality_verdicts,
)
from mailtide.operators.shapes import literal_table
from tests.llm import corpora
from tests.llm.corpora import documents, generate_text, split_words
from tests.support import assert_rows_equal, get_physical_plan, collect_rows

LABELS_SCHEMA = "doc_id long, quality int"


def brute_force(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            start + n
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for n in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_monotonic_constraints_hold_on_non_monotonic_data():
    rng = np.random.default_rng(1)
    features = rng.random((3_000, 3))
    feature_effects = np.sin(9 * features) * [1, 1, 3] + features * [3, -3, 0]
    labels = (feature_effects.sum(axis=1) > 0).astype(float)

    def compute_deltas(model, feature):
        grid = np.repeat(features[:50, None], 40, axis=1)
        grid[:, :, feature] = np.linspace(0, 1, 40)
        return np.diff(model.probability(grid.reshape(-1, 3)).reshape(50, 40))

    constrained = Booster().fit(features, labels, [1, -1, 0])
    unconstrained = Booster().fit(features[:2_000], labels[:2_000], [0] * 3)
    assert (
        compute_deltas(constrained, 0).min()
        >= 0
        >= compute_deltas(constrained, 1).max()
        and compute_deltas(constrained, 0).max() > 0
    )
    assert (
        compute_deltas(unconstrained, 0).min() < 0
        and compute_deltas(constrained, 2).min()
        < 0
        < compute_deltas(constrained, 2).max()
    )
    assert (
        np.mean((unconstrained.probability(features[2_000:]) > 0.5) == labels[2_000:])
        > 0.9
    )


def test_falls_back_to_base_rules_without_labels_on_edge_case_rows(spark):
    texts = [
        generate_text(1, 49),
        generate_text(1, 50),
        f"{generate_text(2, 15)} {generate_text(3, 30)} {generate_text(2, 15)}",
        f"{generate_text(2, 15)} {generate_text(3, 29)} {generate_text(2, 15)}",
        "a a a a\n\n \na a a a\na a a a \n \n<#*$%&|>",
    ]
    rows = [*enumerate(texts), *corpora.make_edge_case_documents()]
    docs = corpora.with_conflicting_columns(
        documents(spark, rows), "kept", "label", "n_words"
    )
    result = score_quality(
        docs,
        fit_quality_model(
            docs, literal_table(spark, [(None, 1), (1, None)], LABELS_SCHEMA)
        ),
    )
    expected = [brute_force(*row) for row in rows]
    assert_rows_equal(
        result.select("doc_id", *COUNT_COLUMNS, "base_failed", "kept"),
        [(*row, not row[-1]) for row in expected],
    )
    assert [row[-1] for row in expected[:4]] == [True, False, False, True]
    assert "Exchange" not in get_physical_plan(result)
    assert len(set(re.findall(r"pythonUDF\d+#\d+", get_physical_plan(result)))) == 1
    corpora.assert_conflicting_columns_preserved(result)


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert (
        score_quality(
            docs,
            fit_quality_model(
                docs, literal_table(spark, [(1, 1), (1, 0)], LABELS_SCHEMA)
            ),
        ).collect()
        == []
    )


def test_model_separates_low_and_high_quality_holdout_documents(spark, data_root):
    docs, labels = (
        read_table(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    model = fit_quality_model(
        docs, labels.filter("doc_id % 3 > 0"), training_rows=1_500
    )
    holdout_df = score_quality(
        docs.join(labels.filter("doc_id % 3 = 0"), "doc_id"), model
    ).filter(~col("base_failed"))
    keep_rates = dict(
        collect_rows(holdout_df.groupBy("quality").agg(avg(col("kept").cast("int"))))
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.05


def test_sample_statistics_match_brute_force(spark, data_root):
    result = run_quality_verdicts(spark, str(data_root / "sf0.001")).drop(
        "kept", "quality_score"
    )
    assert_rows_equal(
        result,
        [
            brute_force(*row)
            for row in corpora.load_sample_documents(data_root / "sf0.001")
        ],
    )
