"""Exact substring deduplication: remove passages that occur in an earlier document, using prefix doubling.

A window can be repeated only if both its halves are. Short windows are therefore counted over the
whole corpus, and each subsequent level combines only pairs of repeated windows into one of twice the
length, identified by their two 64-bit fingerprints (Karp, Miller and Rosenberg, 1972). The text is
not read again, and iteration stops when no candidates remain.

With trillions of windows, some fingerprints collide. Below the decision level, which determines what
is removed, collisions only add candidates. At that level windows must also match on a 32-bit checksum,
so even among 10**13 windows the probability that any two with different halves collide is below 0.001.

Each level takes two shuffles. Every chunk of documents sends one entry per distinct window to the
bucket for its fingerprint, so a passage that occurs in a third of the corpus adds only one entry per
chunk to its bucket. Buckets return the entries they received more than once. Entries with the same
chunk and bucket are packed into a single row.
"""

import math
import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    trim,
)
from pyspark.sql.pandas.types import from_arrow_schema

from mailtide.llm.batches import (
    EncodedWords,
    combine_fingerprints,
    rowwise_arrow_udf,
    run_starts,
    runs,
    text_chunks,
)
from mailtide.llm.corpus import (
    DOC_KEY,
    WHITE_SPACE,
    DocumentTable,
    select_keyed_text,
    read_table,
)
from mailtide.settings import MEGABYTE, get_shuffle_partitions
from mailtide.storage.scratch import IterationState, materialize

_CHUNK_BYTES = 8 * MEGABYTE
_TEXT_BYTES_PER_WORD = 6
_FEWEST_BUCKET_ENTRIES = 10_000
_MOST_BUCKET_ENTRIES = 1_000_000

# One window: its fingerprint (`name`) and position in its chunk (`place`).
# The decision level adds a checksum and the smallest document id known to contain the window.
_ENTRY_DTYPE = np.dtype([("name", "<u8"), ("place", "<u4")])
_DECISION_ENTRY_DTYPE = np.dtype(
    [*_ENTRY_DTYPE.descr, ("check", "<u4"), ("first_id", "<i8")]
)

# Entries sent to or from a bucket. One message per chunk carries the chunk state (`ledger`) and passes through unchanged.
_MESSAGE_SCHEMA = pa.schema(
    {
        "chunk": pa.int64(),
        "bucket": pa.int64(),
        "entries": pa.binary(),
        "ledger": pa.binary(),
    }
)

_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_REPEATS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "variant": pa.int64(),
        "longest": pa.int64(),
        "spans": pa.list_(_SPAN_TYPE),
    }
)

_IS_WORD_BYTE = np.array([chr(byte) not in WHITE_SPACE for byte in range(256)])


@dataclass(frozen=True)
class _Level:
    length: int
    buckets: int
    decides: bool

    @property
    def entry(self) -> np.dtype:
        return _DECISION_ENTRY_DTYPE if self.decides else _ENTRY_DTYPE


@dataclass
class _ChunkState:
    """State of the documents in one chunk. Positions are word offsets, with a gap of one after each document."""

    doc_ids: np.ndarray
    variants: np.ndarray
    origins: np.ndarray
    longest: np.ndarray
    removed: np.ndarray

    def owners(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.origins, positions, "right") - 1

    def dump(self) -> bytes:
        return pickle.dumps(vars(self))

    @classmethod
    def load(cls, serialized: bytes) -> Self:
        return cls(**pickle.loads(serialized))


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, first_length: int | None = None
) -> DataFrame:
    """Remove from `text` every sequence of `window` words that also occurs in an earlier document.

    Windows are matched against the original input, and repeats within one document id are not removed.
    Doubling starts at `first_length` words (default: half the window); the step that would exceed
    `window` overlaps its halves to reach it exactly. Null, empty or too short texts are left unchanged.

    Adds `n_words` (before removal), `n_removed`, `removed_spans` (word ranges, end exclusive) and
    `longest_repeat`: the window length of the last level at which a window of the document occurs
    anywhere else, or 0.
    """
    length = first_length or math.ceil(window / 2)
    if not 1 <= length <= window:
        raise ValueError("The first length must lie between 1 and the window")
    table = DocumentTable(docs)
    df = table.beside(_find_repeats(select_keyed_text(docs), window, length))
    df = df.withColumn("spans", coalesce("spans", array()))
    remove_spans_udf = rowwise_arrow_udf(
        _remove_word_spans, "struct<text: string, words: long, removed: long>"
    )
    return table.restore(
        df.withColumn("cut", remove_spans_udf("text", "spans")),
        text=col("cut.text"),
        n_words=col("cut.words"),
        n_removed=col("cut.removed"),
        removed_spans=col("spans"),
        longest_repeat=coalesce("longest", lit(0)),
    )


def _find_repeats(texts: DataFrame, window: int, first_length: int) -> DataFrame:
    message_schema = from_arrow_schema(_MESSAGE_SCHEMA)
    num_partitions = get_shuffle_partitions(texts.sparkSession)

    def make_level(length: int, num_entries: float) -> _Level:
        num_buckets = max(
            num_entries / _MOST_BUCKET_ENTRIES,
            min(4 * num_partitions, num_entries / _FEWEST_BUCKET_ENTRIES),
            1,
        )
        return _Level(length, math.ceil(num_buckets), decides=length == window)

    def filter_repeats(candidates: DataFrame, level: _Level) -> DataFrame:
        def filter_bucket(bucket: pa.Table) -> pa.Table:
            return _filter_repeated_windows(level, bucket)

        return candidates.groupBy("bucket").applyInArrow(filter_bucket, message_schema)

    def extend_repeats(
        repeats: DataFrame, level: _Level, next_level: _Level
    ) -> DataFrame:
        def extend_chunk(chunk: pa.Table) -> pa.Table:
            return _extend_windows(level, next_level, chunk)

        return repeats.groupBy("chunk").applyInArrow(extend_chunk, message_schema)

    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    level = make_level(first_length, text_bytes / _TEXT_BYTES_PER_WORD)
    # Sort so that a retried task produces the same chunks.
    initial_windows = texts.sortWithinPartitions(*DOC_KEY).mapInArrow(
        partial(_emit_initial_windows, level), message_schema
    )
    state = IterationState(
        filter_repeats(initial_windows, level), entry_bytes=F.sum(F.length("entries"))
    )
    while num_entries := (state.figures["entry_bytes"] or 0) // level.entry.itemsize:
        next_level = make_level(
            (
                min(2 * level.length, window)
                if level.length < window
                else 2 * level.length
            ),
            num_entries,
        )
        state.advance(
            filter_repeats(extend_repeats(state.rows, level, next_level), next_level)
        )
        level = next_level

    chunk_states = state.rows.select("ledger").dropna()
    doc_repeats = materialize(
        chunk_states.mapInArrow(
            _extract_repeats, from_arrow_schema(_REPEATS_SCHEMA)
        ).dropDuplicates(list(DOC_KEY))
    )
    state.discard()
    return doc_repeats


def _emit_initial_windows(
    level: _Level, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk_id, batch in enumerate(
        text_chunks(batches, _CHUNK_BYTES), TaskContext.get().partitionId() << 32
    ):
        words = EncodedWords.of(batch["text"])
        starts, fingerprints = words.windows(level.length)
        state = _ChunkState(
            doc_ids=batch["doc_id"].to_numpy(),
            variants=batch["variant"].to_numpy(),
            origins=words.bounds[:-1] + np.arange(len(batch)),
            longest=np.zeros(len(batch), np.int64),
            removed=np.empty((0, 2), np.int64),
        )
        checksums = words.windows(level.length, seed=1)[1] if level.decides else None
        yield from _partition_windows(
            chunk_id,
            state,
            fingerprints,
            checksums,
            starts + words.owners()[starts],
            level,
        ).to_batches()


def group_windows(
    fingerprints: np.ndarray, checksums: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices that sort windows by fingerprint and checksum, and the start and size of each group."""
    order = np.argsort(fingerprints)
    starts, sizes = runs(fingerprints[order])
    if (
        checksums is not None
        and (checksums[order] != checksums[order[starts]].repeat(sizes)).any()
    ):
        order = np.lexsort((checksums, fingerprints))
        starts = np.union1d(starts, run_starts(checksums[order]))
        sizes = np.diff(starts, append=len(fingerprints))
    return order, starts, sizes


def _partition_windows(
    chunk_id: int,
    state: _ChunkState,
    fingerprints: np.ndarray,
    checksums: np.ndarray | None,
    positions: np.ndarray,
    level: _Level,
) -> pa.Table:
    """Assign each distinct window to its bucket. Repeats within the chunk are always kept, in the state message."""
    checksums = checksums.astype(np.uint32) if level.decides else None
    order, starts, sizes = group_windows(fingerprints, checksums)
    entries = np.empty(len(fingerprints), level.entry)
    entries["name"], entries["place"] = fingerprints[order], positions[order]
    if level.decides:
        doc_ids = state.doc_ids[state.owners(positions)][order]
        entries["check"], entries["first_id"] = checksums[order], np.minimum.reduceat(
            doc_ids, starts
        ).repeat(sizes)

    distinct = entries.take(starts)
    buckets = (
        ((distinct["name"] >> np.uint64(32)) * np.uint64(level.buckets))
        >> np.uint64(32)
    ).astype(np.int64)
    offsets, counts = runs(buckets)
    payloads = [
        _pack(distinct[offset : offset + count])
        for offset, count in zip(offsets, counts, strict=True)
    ]
    local_repeats = _pack(entries.compress(np.repeat(sizes > 1, sizes)))
    columns = {
        "chunk": np.full(len(payloads) + 1, chunk_id),
        "bucket": np.append(buckets[offsets], ~chunk_id),
        "entries": [*payloads, local_repeats],
        "ledger": [None] * len(payloads) + [state.dump()],
    }
    return pa.table(columns, _MESSAGE_SCHEMA)


def _filter_repeated_windows(level: _Level, messages: pa.Table) -> pa.Table:
    """Return each chunk's windows that also occur in another chunk, updating `first_id` at the decision level."""
    if messages["ledger"][0].is_valid:
        return messages
    payloads = messages["entries"].to_pylist()
    entries = _unpack(payloads, level.entry)
    message_indices = np.repeat(
        np.arange(len(payloads)),
        [len(payload) // entries.itemsize for payload in payloads],
    )
    is_repeated = _mark_duplicates(level, entries)
    entries, message_indices = (
        entries.compress(is_repeated),
        message_indices[is_repeated],
    )
    offsets, counts = runs(message_indices)
    responses = [
        _pack(entries[offset : offset + count])
        for offset, count in zip(offsets, counts, strict=True)
    ]
    return messages.take(message_indices[offsets]).set_column(
        2, "entries", pa.array(responses, pa.binary())
    )


def _mark_duplicates(level: _Level, entries: np.ndarray) -> np.ndarray:
    """Return a mask of duplicated entries. At the decision level, also set `first_id` in place to its group minimum."""
    order, starts, sizes = group_windows(
        entries["name"].copy(), entries["check"].copy() if level.decides else None
    )
    if level.decides:
        entries["first_id"][order] = np.repeat(
            np.minimum.reduceat(entries["first_id"][order], starts), sizes
        )
    is_duplicate = np.empty(len(entries), bool)
    is_duplicate[order] = np.repeat(sizes > 1, sizes)
    return is_duplicate


def _extend_windows(level: _Level, next_level: _Level, messages: pa.Table) -> pa.Table:
    """Record a chunk's repeated windows and combine pairs of them into candidates for the next level."""
    state = _ChunkState.load(messages["ledger"].drop_null()[0].as_py())
    entries = _unpack(messages["entries"].to_pylist(), level.entry)
    if level.decides:
        _mark_duplicates(level, entries)
    order = np.argsort(entries["place"])
    entries = entries.take(order[run_starts(entries["place"][order])])
    positions = entries["place"].astype(np.int64)
    fingerprints = entries["name"]

    doc_indices = state.owners(positions)
    state.longest[doc_indices] = level.length
    if level.decides:
        state.removed = _covered_ranges(
            positions[entries["first_id"] < state.doc_ids[doc_indices]], level.length
        )

    tail_positions = positions + (next_level.length - level.length)
    tail_indices = np.searchsorted(positions, tail_positions).clip(
        max=len(positions) - 1
    )
    has_tail = positions[tail_indices] == tail_positions
    heads = fingerprints[has_tail]
    tails = fingerprints[tail_indices[has_tail]]
    checksums = combine_fingerprints(~tails, heads) if next_level.decides else None
    return _partition_windows(
        messages["chunk"][0].as_py(),
        state,
        combine_fingerprints(heads, tails),
        checksums,
        positions[has_tail],
        next_level,
    )


def _covered_ranges(starts: np.ndarray, length: int) -> np.ndarray:
    """Merge overlapping or adjacent windows into ranges, one per row. `starts` must be in ascending order."""
    offsets, counts = runs(np.cumsum(np.diff(starts, prepend=0) > length))
    return np.column_stack([starts[offsets], starts[offsets + counts - 1] + length])


def _pack(entries: np.ndarray) -> bytes:
    """Serialize entries by byte plane, so that nearly constant planes compress well in the shuffle."""
    return entries.view(np.uint8).reshape(-1, entries.itemsize).T.flatten().tobytes()


def _unpack(payloads: list[bytes], dtype: np.dtype) -> np.ndarray:
    planes = np.hstack(
        [
            np.frombuffer(payload, np.uint8).reshape(dtype.itemsize, -1)
            for payload in payloads
        ]
    )
    return planes.T.flatten().view(dtype)


def _extract_repeats(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for serialized in batch["ledger"]:
            state = _ChunkState.load(serialized.as_py())
            doc_indices = state.owners(state.removed[:, 0])
            spans = pa.StructArray.from_arrays(
                list((state.removed - state.origins[doc_indices, None]).T),
                type=_SPAN_TYPE,
            )
            spans_per_doc = pa.ListArray.from_arrays(
                np.searchsorted(doc_indices, np.arange(len(state.origins) + 1)), spans
            )
            repeats = pa.record_batch(
                [state.doc_ids, state.variants, state.longest, spans_per_doc],
                schema=_REPEATS_SCHEMA,
            )
            yield repeats.filter(state.longest > 0)


def _remove_word_spans(text: str, spans: list[dict]) -> tuple[str, int, int]:
    """Remove the words in `spans` and their trailing whitespace.

    Returns the cleaned text, the original word count and the number of words removed.
    """
    encoded = text.encode()
    in_word = _IS_WORD_BYTE.take(np.frombuffer(b" " + encoded, np.uint8))
    starts = np.append(np.flatnonzero(in_word[1:] > in_word[:-1]), len(encoded))
    segments, offset = [], 0
    for span in spans:
        segments.append(encoded[offset : starts[span["start"]]])
        offset = starts[span["end"]]
    num_removed = sum(span["end"] - span["start"] for span in spans)
    return (
        b"".join([*segments, encoded[offset:]]).decode(),
        len(starts) - 1,
        num_removed,
    )


def run_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word passages seen in earlier documents; return per-document counts and a hash of the remaining text."""
    cleaned = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalized_text = trim(regexp_replace("text", r"\s{2,}|[\x09-\x0D]", " "))
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
        "longest_repeat",
    )
