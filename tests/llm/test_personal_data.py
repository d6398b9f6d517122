"""All addresses, numbers and credentials in these tests are synthetic."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mailtide.llm.mentions import IDENTIFIER, find_mentions
from mailtide.llm.personal_data import (
    BootstrapConfig,
    PatternGraph,
    find_personal_data,
    redact_personal_data,
    run_personal_data_spans,
)
from tests.llm import corpora
from tests.llm.corpora import documents, generate_text
from tests.support import assert_rows_equal, collect_rows


def extract_digits(match):
    return [int(character) for character in match if character.isdigit()]


def passes_luhn(match):
    return (
        sum(
            sum(divmod(digit << (index % 2), 10))
            for index, digit in enumerate(extract_digits(match)[::-1])
        )
        % 10
        == 0
    )


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda match: 13 <= len(extract_digits(match)) <= 19 and passes_luhn(match),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}

FRAGMENTS = [
    "a",
    "_",
    "@",
    "b.c",
    ".",
    "-",
    " ",
    "+",
    "(",
    "0",
    "255.",
    "1.",
    "256",
    "4111",
    "4111111111111111",
    "😀",
]


def brute_force(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def make_bootstrap_corpus():
    """Build a corpus where seeds induce `reach me at`, its handles induce `goes by`, and batch numbers are not PII."""
    texts = [f"reach me at user{n}@mail.example" for n in range(30)]
    texts += [
        f"{prefix} hx-{n:04}-q"
        for n in range(12)
        for prefix in ("reach me at", "reach me at", "goes by")
    ]
    texts += [f"goes by user{n}@mail.example" for n in range(14)]
    texts += [f"goes by zz{n:05}" for n in range(2)]
    texts += [f"made in batch {n:08}" for n in range(200)]
    return [
        (n, f"{generate_text(n, 4)} {text} {generate_text(-n, 4)}")
        for n, text in enumerate(texts)
    ]


def collect_identifiers(df):
    rows = collect_rows(df.select("text", "spans"))
    return {
        text[span["start"] : span["end"]]
        for text, spans in rows
        for span in spans
        if span["kind"] == IDENTIFIER
    }


@settings(database=None, deadline=None, max_examples=1_000)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=8, max_size=40).map("".join))
def test_linear_search_matches_reference_regexes(text):
    assert sorted(
        span for span in find_mentions(text) if span.kind != IDENTIFIER
    ) == sorted(brute_force(text))


@pytest.mark.parametrize("unit", ["a", "7", "1 ", "1.", "@a", "+1"])
def test_scans_long_repetitive_input_in_linear_time(unit):
    assert ("email", 1, 7) in find_mentions(" a@b.de " + unit * 100_000)


def test_each_bootstrap_round_finds_more_identifiers(spark):
    docs = documents(spark, make_bootstrap_corpus())
    handles = {f"hx-{n:04}-q" for n in range(12)}
    assert (
        collect_identifiers(find_personal_data(docs, BootstrapConfig(rounds=1)))
        == handles
    )
    assert collect_identifiers(find_personal_data(docs)) == handles | {
        "zz00000",
        "zz00001",
    }


def test_induces_patterns_from_seeds_but_not_from_duplicate_sentences(spark):
    texts = [f"member M{n:06} {generate_text(n, 2)}" for n in range(10)] + [
        f"batch {n:08}" for n in range(99)
    ]
    texts += ["write to a@mail.example"] * 500
    graph = PatternGraph(
        documents(spark, enumerate(texts)),
        BootstrapConfig([f"M{n:06}" for n in range(8)], cue_words=()),
    )
    assert_rows_equal(graph.trusted.select("pattern"), [("member _",), ("^ member _",)])


def test_two_word_cues_match_regardless_of_case_or_separator(spark):
    texts = [
        "API_KEY=ab12cd34",
        'secret-key: "zz99yy88"',
        "Account number 0012345678",
        "sort key 20240101",
    ]
    identifiers = collect_identifiers(
        find_personal_data(documents(spark, enumerate(texts)))
    )
    assert identifiers == {"ab12cd34", "zz99yy88", "0012345678"}


def test_cues_match_values_without_digits_but_not_ordinary_words(spark):
    redactions = {
        "password=correcthorsebattery": "password=[IDENTIFIER]",
        '{"api_key": "abc"}': '{"api_key": "[IDENTIFIER]"}',
        "send Bearer qwÉrty-zxcv along": "send Bearer [IDENTIFIER] along",
        "passwd: garden": "passwd: [IDENTIFIER]",
        "passport number XKQWZT": "passport number [IDENTIFIER]",
    }
    clean_texts = [
        "the secret garden",
        "a garden party",
        "our garden gate",
        "a token of thanks",
    ]
    result = redact_personal_data(
        documents(spark, enumerate([*redactions, *clean_texts]))
    )
    assert_rows_equal(result, list(enumerate([*redactions.values(), *clean_texts])))


@pytest.mark.usefixtures("as_if_large")
def test_seeds_without_digits_are_detected_and_bootstrap_similar_identifiers(spark):
    seeds = ["kim", *[f"handle{letter}" for letter in "abcdefgh"]]
    texts = [
        f"member {name} {generate_text(n, 2)}"
        for n, name in enumerate([*seeds, "zorblax"])
    ]
    texts += [f"batch {n:08}" for n in range(99)] + ["skimmed kim-chi"]
    result = find_personal_data(
        documents(spark, enumerate(texts)), BootstrapConfig(seeds, cue_words=())
    )
    assert collect_identifiers(result) == {*seeds, "zorblax"}
    assert not collect_identifiers(result.filter("text = 'skimmed kim-chi'"))


@pytest.mark.usefixtures("as_if_large")
def test_redaction_handles_edge_case_rows(spark):
    text = "😀 10.0.0.1@b.de, 4111 1111 1111 1111 or +1 (555) 010-0199; password=x1y2z3w4 and 999.1.1.1"
    redacted = "😀 [EMAIL], [CARD] or [PHONE]; password=[IDENTIFIER] and 999.1.1.1"
    ids = [1, None, 9_004, *[2] * 9]
    edge_cases = corpora.make_edge_case_documents()
    result = redact_personal_data(
        corpora.with_conflicting_columns(
            documents(spark, [(n, text) for n in ids] + edge_cases), "spans"
        )
    )
    assert_rows_equal(
        result.select("doc_id", "text"),
        [(n, redacted) for n in ids]
        + [(n, original or "") for n, original in edge_cases],
    )
    corpora.assert_conflicting_columns_preserved(result)


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(documents(spark, [])).collect() == []


def test_sample_output_includes_every_rule_match(spark, data_root):
    def build_expected_row(doc_id, text):
        spans = brute_force(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in RULES]
        return (
            doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    actual = collect_rows(run_personal_data_spans(spark, str(data_root / "sf0.01")))
    rule_matches = [(*row[:6], re.sub(",?identifier.*", "", row[6])) for row in actual]
    assert_rows_equal(
        rule_matches,
        [
            build_expected_row(*row)
            for row in corpora.load_sample_documents(data_root / "sf0.01")
        ],
    )
    assert 0 < sum(row[-1] > 0 for row in actual) < 0.03 * len(actual)
