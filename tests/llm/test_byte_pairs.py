import hashlib
import os
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from mailtide.llm.byte_pairs import (
    SPLIT_PATTERN,
    BytePairCodec,
    merge_pairs,
    read_ranks,
    run_token_round_trip,
)
from mailtide.operators.shapes import literal_table
from tests.llm import corpora
from tests.support import assert_rows_equal, get_physical_plan, collect_rows


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library_encode(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.text("ab", min_size=5, max_size=40),
    st.lists(st.text("ab", min_size=2, max_size=4), unique=True),
)
def test_merge_pairs_matches_naive_bpe(text, tokens):
    ranks = {token.encode(): rank for rank, token in enumerate(["a", "b", *tokens])}
    parts = [char.encode() for char in text]
    while pairs := [
        (ranks[pair], i)
        for i in range(len(parts) - 1)
        if (pair := parts[i] + parts[i + 1]) in ranks
    ]:
        i = min(pairs)[1]
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    assert merge_pairs(text.encode(), ranks) == [ranks[part] for part in parts]


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, ranks, library_encode):
    texts = [
        "it's  \x1c\x1d x\x85  y \n\n",
        "<|endoftext|> 日本語 ٣٤ é\x00",
        "a" * 30_001,
        " " * 5_000 + "x",
    ]
    rows = [*enumerate(texts), *corpora.make_edge_case_documents()]
    codec = BytePairCodec(spark, ranks)
    encoded = corpora.with_conflicting_columns(
        corpora.documents(spark, rows), "ids"
    ).withColumn("ids", codec.encode(col("text")))
    expected = [
        (doc_id, library_encode(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert_rows_equal(
        encoded.select("doc_id", "ids", codec.decode(col("ids"))), expected
    )
    assert (
        corpora.documents(spark, [])
        .select(codec.decode(codec.encode(col("text"))))
        .collect()
        == []
    )


def test_invalid_token_ids_decode_to_null(spark, ranks):
    ids = literal_table(
        spark,
        [(None,), ([ranks[b"a"], None],), ([-1],), ([ranks[b"a"]],), ([],)],
        "ids array<int>",
    )
    decoded = ids.coalesce(1).select(BytePairCodec(spark, ranks).decode(col("ids")))
    assert collect_rows(decoded) == [(None,), (None,), (None,), (b"a",), (b"",)]


def test_vocabulary_must_cover_every_byte(spark):
    with pytest.raises(ValueError, match="every single byte"):
        BytePairCodec(spark, {b"a": 0})


def test_sample_is_encoded_once_and_matches_tiktoken(spark, data_root, library_encode):
    def build_expected_row(doc_id, text):
        ids = library_encode(text)
        serialized_ids = ",".join(map(str, ids))
        return (
            doc_id,
            len(ids),
            *(
                hashlib.sha256(part.encode()).hexdigest()
                for part in (serialized_ids, text)
            ),
        )

    result = run_token_round_trip(spark, str(data_root / "sf0.001"))
    assert get_physical_plan(result).count(
        "apply("
    ) == 1 and "Exchange" not in get_physical_plan(result)
    assert_rows_equal(
        result,
        [
            build_expected_row(*row)
            for row in corpora.load_sample_documents(data_root / "sf0.001")
        ],
    )
