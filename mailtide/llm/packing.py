"""Pack tokenised documents into as few training sequences as possible, splitting only oversized documents."""

import os
import re
import struct
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    crc32,
    least,
    lit,
    posexplode,
    sort_array,
)
from tokenizers import Tokenizer

from mailtide.llm.batches import (
    MAX_CACHED_KEYS,
    EncodedWords,
    batched_arrow_udf,
    get_or_compute,
)
from mailtide.llm.corpus import WorkingTable, read_table, text_or_empty
from mailtide.llm.numbering import with_row_numbers
from mailtide.llm.packing_plan import SequenceRun, plan_sequences
from mailtide.storage.scratch import IterationState

SEQUENCE_TOKENS = 4096

_ID_BYTES = 4
_WORDS_PER_CALL = 128

# ASCII letters followed by optional ASCII punctuation.
_PLAIN_WORD = re.compile(r"([A-Za-z]+)([!-/:-@\[-`{-~]+)?")

# Sample text used to detect tokenizers that are incompatible with `by_word`.
_PROBE_TEXT = "Two Words,  it's\n1st... Déjà (vu)!"


def load_word_tokenizer(tokenizer_dir: str | None = None) -> Tokenizer:
    """Load the end-of-word BPE tokenizer from `tokenizer_dir` (default: the TOKENIZER_DIR environment variable)."""
    return Tokenizer.from_file(
        str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json")
    )


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer: Tokenizer,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 1,
    by_word: bool = False,
    remembered_words: int = MAX_CACHED_KEYS,
) -> DataFrame:
    """Tokenise each document, append `end_id` and split the ids into pieces of `capacity` (the last may be shorter).

    Returns one row per piece with `doc_id`, `piece` (zero-based), `start` (token offset in the document),
    `length`, and `ids` as little-endian unsigned 32-bit integers. Null or empty text produces one piece
    containing only `end_id`.

    `by_word` produces the same ids several times faster by caching about `remembered_words` words per Python
    worker. It requires a tokenizer that lower-cases, drops whitespace and splits letters from punctuation.
    """
    if by_word and b"".join(
        _encode_words(tokenizer, _PROBE_TEXT.split())
    ) != _encode_text(tokenizer, _PROBE_TEXT):
        raise ValueError("This tokenizer cannot be applied word by word")
    broadcast_state = docs.sparkSession.sparkContext.broadcast((tokenizer, {}))
    end_bytes = _ids_to_bytes([end_id])
    piece_bytes = capacity * _ID_BYTES

    def split_ids(ids: bytes) -> list[bytes]:
        return [
            ids[start : start + piece_bytes]
            for start in range(0, len(ids), piece_bytes)
        ]

    def tokenize_batch(texts: pa.Array) -> pa.Array:
        worker_tokenizer, cache = broadcast_state.value
        if by_word:
            encoded = _encode_texts_by_word(
                worker_tokenizer, cache, remembered_words, texts
            )
        else:
            encoded = [
                _encode_text(worker_tokenizer, text) for text in texts.to_pylist()
            ]
        return pa.array(
            [split_ids(ids + end_bytes) for ids in encoded], pa.list_(pa.binary())
        )

    tokenized = docs.select(
        "doc_id",
        batched_arrow_udf(tokenize_batch, "array<binary>")(text_or_empty()).alias(
            "pieces"
        ),
    )
    pieces = tokenized.select("doc_id", posexplode("pieces").alias("piece", "ids"))
    start = col("piece").cast("long") * capacity
    length = (F.length("ids") / _ID_BYTES).cast("long")
    return pieces.select(
        "doc_id", "piece", start.alias("start"), length.alias("length"), "ids"
    )


def _encode_text(tokenizer: Tokenizer, text: str) -> bytes:
    return _ids_to_bytes(tokenizer.encode(text, add_special_tokens=False).ids)


def _encode_texts_by_word(
    tokenizer: Tokenizer, cache: dict, max_cache_size: int, texts: pa.Array
) -> list[bytes]:
    words = EncodedWords.of(texts)
    vocab = words.vocabulary.to_numpy(zero_copy_only=False).tolist()
    encoded_vocab = pa.array(
        get_or_compute(vocab, cache, partial(_encode_words, tokenizer), max_cache_size),
        pa.binary(),
    )
    return pc.binary_join(
        pa.ListArray.from_arrays(words.bounds, encoded_vocab.take(words.codes)), b""
    ).to_pylist()


def _encode_words(tokenizer: Tokenizer, words: list[str]) -> Iterator[bytes]:
    """Encode each word. Plain words skip normalisation and pre-tokenisation, which dominate the tokenizer's runtime."""
    fallback_words = [word for word in words if not _PLAIN_WORD.fullmatch(word)]
    tokenize = tokenizer.model.tokenize
    fallback_ids = _encode_with_full_tokenizer(tokenizer, fallback_words)
    for match in map(_PLAIN_WORD.fullmatch, words):
        if match:
            yield _ids_to_bytes(
                [
                    token.id
                    for part in match.groups()
                    if part
                    for token in tokenize(part.lower())
                ]
            )
        else:
            yield next(fallback_ids)


def _encode_with_full_tokenizer(
    tokenizer: Tokenizer, words: list[str]
) -> Iterator[bytes]:
    for batch_start in range(0, len(words), _WORDS_PER_CALL):
        batch = words[batch_start : batch_start + _WORDS_PER_CALL]
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        ids, bounds = _ids_to_bytes(encoding.ids), np.searchsorted(
            encoding.word_ids, np.arange(len(batch) + 1)
        )
        yield from (
            ids[start:end] for start, end in pairwise((bounds * _ID_BYTES).tolist())
        )


def _ids_to_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each row of `pieces` (`doc_id`, `piece`, `length`) a `sequence_id` and an `offset` in that sequence.

    Only the length histogram is collected to the driver, where the packing plan allocates slots for each
    length. Pieces are numbered by length and id, and the n-th piece is assigned the n-th slot. The plan's
    size is bounded by `capacity`, not by the corpus size. Duplicate pieces each get their own slot, pieces
    without a positive length are dropped, and empty input returns no rows.
    """
    table = WorkingTable(
        pieces, length=col("length"), doc_id=col("doc_id"), piece=col("piece")
    )
    materialized = IterationState(table.rows)
    valid_pieces = materialized.rows.filter(col("length") > 0)
    histogram = dict(
        valid_pieces.groupBy(least("length", lit(capacity + 1))).count().collect()
    )
    slots = _build_slot_table(plan_sequences(histogram, capacity))
    numbered, _ = with_row_numbers(
        valid_pieces, ["length", "doc_id", "piece"], "number"
    )
    materialized.discard()

    def assign_slots(row_numbers: pa.Array) -> pa.Array:
        first_row, length, first_sequence, offset, copies = slots[
            :, np.searchsorted(slots[0], row_numbers, "right") - 1
        ]
        sequence_index, copy_index = np.divmod(
            row_numbers.to_numpy() - first_row, copies
        )
        return pa.StructArray.from_arrays(
            [first_sequence + sequence_index, offset + copy_index * length],
            ["sequence_id", "offset"],
        )

    assigned = numbered.withColumn(
        "place", arrow_udf(assign_slots, "sequence_id long, offset long")("number")
    )
    return table.restore(
        assigned, sequence_id=col("place.sequence_id"), offset=col("place.offset")
    )


def _build_slot_table(runs: Sequence[SequenceRun]) -> np.ndarray:
    """Build the slot lookup table, with one column per group of consecutive equal lengths in a run.

    The rows are: first piece number, piece length, first sequence id, offset and copies per sequence.
    """
    entries, sequence_id = [], 0
    for run in runs:
        offset = 0
        for length, group in groupby(run.lengths):
            copies = len(list(group))
            entries.append(
                (length, sequence_id, offset, copies, copies * run.sequences)
            )
            offset += copies * length
        sequence_id += run.sequences
    *slot_fields, piece_counts = np.array(sorted(entries), np.int64).reshape(-1, 5).T
    return np.array([np.cumsum(piece_counts) - piece_counts, *slot_fields])


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with the concatenated `ids` and the `doc_ids` and `offsets` of its pieces."""
    parts = sort_array(collect_list(F.struct("offset", "doc_id", "ids"))).alias("parts")
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            ids.alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def run_packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return each piece's position and token id checksum."""
    pieces = tokenize_into_pieces(
        read_table(spark, data_dir, "documents"),
        load_word_tokenizer(tokenizer_dir),
        by_word=True,
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))
