"""Byte-level byte-pair encoding (BPE) and decoding using a token rank file."""

import base64
import os
from array import array
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, sha2, size

from mailtide.llm.batches import batched_arrow_udf, get_or_compute
from mailtide.llm.corpus import read_table

# Pre-tokenization pattern: English contractions, letters, numbers, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NO_PAIR = 2**62


def read_ranks(path: str | os.PathLike) -> dict[bytes, int]:
    """Read token ranks from a `.tiktoken` file, where each line has a Base64-encoded token and its rank."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


def merge_pairs(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode `piece` as token ids by merging the lowest-ranked pair (leftmost on ties) until no pair has a rank.

    The current tokens form a linked list over byte positions. For the token starting at each
    position, a segment tree stores `rank * length + position` of its pair with the next token, so
    the root is the leftmost lowest-ranked pair. Each merge updates three leaves: O(n log n) for n bytes.
    """
    if piece in ranks:
        return [ranks[piece]]
    length, get_rank = len(piece), ranks.get
    next_start = list(range(1, length + 1))
    prev_start = list(range(-1, length))
    tree = [_NO_PAIR] * (2 * length + 2)

    def update_tree(position: int, min_key: int) -> None:
        node = length + position
        while node and tree[node] != min_key:
            tree[node] = min_key
            if (sibling_key := tree[node ^ 1]) < min_key:
                min_key = sibling_key
            node >>= 1

    def update_pair_rank(start: int, end: int) -> None:
        rank = get_rank(piece[start:end])
        update_tree(start, _NO_PAIR if rank is None else rank * length + start)

    for start in range(length - 1):
        update_pair_rank(start, start + 2)
    while tree[1] != _NO_PAIR:
        start = tree[1] % length
        right_start = next_start[start]
        end = next_start[start] = next_start[right_start]
        prev_start[end] = start
        update_tree(right_start, _NO_PAIR)
        if start:
            update_pair_rank(prev_start[start], end)
        if end < length:
            update_pair_rank(start, next_start[end])
        else:
            update_tree(start, _NO_PAIR)

    ids, start = [], 0
    while start < length:
        ids.append(ranks[piece[start : next_start[start]]])
        start = next_start[start]
    return ids


class BytePairCodec:
    """Column functions that encode text to token ids and decode them, without a shuffle.

    Special tokens are not recognized and are encoded as ordinary text. The vocabulary is broadcast,
    and each Python worker keeps a bounded cache of token ids by piece.
    """

    def __init__(
        self,
        spark: SparkSession,
        ranks: Mapping[bytes, int],
        pattern: str = SPLIT_PATTERN,
    ):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a rank for every single byte"
            )
        self._ranks = spark.sparkContext.broadcast(dict(ranks))
        self._spellings = spark.sparkContext.broadcast(
            (pa.array(ranks.values(), pa.int32()), pa.array(ranks.keys()))
        )
        self._memory = spark.sparkContext.broadcast({})
        self._pattern = regex.compile(pattern)

    def encode(self, text: Column) -> Column:
        """Encode `text` as an array of token ids. Null or empty text yields an empty array."""
        return batched_arrow_udf(self._encoded, "array<int>")(text)

    def decode(self, ids: Column) -> Column:
        """Decode `ids` to bytes. Return null if the array is null or contains a null or unknown id."""
        return batched_arrow_udf(self._decoded, "binary")(ids)

    def round_trip(self, text: Column) -> Column:
        """Encode and decode `text` into a struct of `ids` and `decoded`, using one Python worker instead of two."""

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = self._encoded(texts)
            return pa.StructArray.from_arrays(
                [ids, self._decoded(ids)], ["ids", "decoded"]
            )

        return batched_arrow_udf(
            encode_and_decode, "struct<ids: array<int>, decoded: binary>"
        )(text)

    def _encoded(self, texts: pa.Array) -> pa.Array:
        piece_lists = (self._pattern.findall(text or "") for text in texts.to_pylist())
        packed_ids = (
            b"".join(get_or_compute(pieces, self._memory.value, self._merged))
            for pieces in piece_lists
        )
        return pa.array(
            [np.frombuffer(ids, np.int32) for ids in packed_ids], pa.list_(pa.int32())
        )

    def _merged(self, pieces: list[str]) -> list[bytes]:
        ranks = self._ranks.value
        return [
            array("i", merge_pairs(piece.encode(), ranks)).tobytes() for piece in pieces
        ]

    def _decoded(self, id_lists: pa.Array) -> pa.Array:
        vocab_ids, vocab_tokens = self._spellings.value
        tokens = vocab_tokens.take(pc.index_in(id_lists.flatten(), vocab_ids))
        offsets = np.append(
            0, pc.list_value_length(id_lists).fill_null(0).to_numpy().cumsum()
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=id_lists.is_null()), b""
        )


def run_token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document with the multilingual vocabulary, and return digests of both results."""
    vocab_dir = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    codec = BytePairCodec(spark, read_ranks(vocab_dir / "byte_bpe_multi_50k.tiktoken"))
    round_trip_df = read_table(spark, data_dir, "documents").select(
        "doc_id", codec.round_trip(col("text")).alias("trip")
    )
    return round_trip_df.select("doc_id", "trip.*").select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
