"""Executor-side helpers for size-bounded Arrow batches and words encoded as NumPy arrays."""

from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise, repeat
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from mailtide.settings import MEGABYTE

# Approximate limit on the bytes of a batch processed at a time.
_MAX_BATCH_BYTES = 4 * MEGABYTE

# Number of distinct words or pieces whose token ids each Python worker caches (about 100 MB).
MAX_CACHED_KEYS = 600_000

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size unless already set, since several copies of a batch are held off-heap."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, str(_MAX_BATCH_BYTES * 3 // 4))


def batched_arrow_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap `func` as an Arrow UDF that processes a few megabytes at a time and yields each result immediately."""
    limit_arrow_batch_size(SparkSession.active())

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            num_rows = len(columns[0])
            num_bytes = sum(column.nbytes for column in columns)
            rows_per_chunk = 1 + num_rows * _MAX_BATCH_BYTES // (num_bytes + 1)
            for start in range(0, num_rows, rows_per_chunk):
                yield func(*[column.slice(start, rows_per_chunk) for column in columns])
        pa.default_memory_pool().release_unused()

    # Mark as nondeterministic so the optimizer does not re-evaluate the UDF in each filter or expression that uses it.
    return arrow_udf(apply, return_type).asNondeterministic()


def rowwise_arrow_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Wrap the row-at-a-time `func` as a UDF that transfers data in Arrow batches."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply_rowwise(*columns: pa.Array) -> pa.Array:
        return pa.array(
            list(map(func, *[column.to_pylist() for column in columns])), arrow_type
        )

    return batched_arrow_udf(apply_rowwise, return_type)


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split a sequence into slices whose total `sizes` exceed `target_size` by at most one item."""
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    return (
        slice(*bounds)
        for bounds in pairwise(
            [*run_starts(offsets // target_size).tolist(), len(sizes)]
        )
    )


def text_chunks(
    batches: Iterable[pa.RecordBatch], max_text_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of at most roughly `max_text_bytes` of `text`. Individual texts are never split."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), max_text_bytes
        ):
            yield batch[row_slice]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch so that no key spans two batches. The input must be sorted by the integer column `key`."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_group_start = int(run_starts(combined[key].to_numpy())[-1])
        if last_group_start:
            yield combined[:last_group_start]
        pending = [combined[last_group_start:]]
    yield from pending


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal `values`."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal `values`."""
    starts = run_starts(values)
    return starts, np.diff(starts, append=len(values))


def combine_fingerprints(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of 64-bit fingerprints into a single 64-bit fingerprint."""
    mixed = left * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    mixed += right
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(29))


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words of a batch, flattened: text `i` has `vocabulary[codes[bounds[i]:bounds[i + 1]]]`."""

    vocabulary: pa.StringArray
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.StringArray) -> Self:
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.binary_length(tokens.values).to_numpy() > 0
        encoded = tokens.values.filter(is_word).dictionary_encode()
        word_offsets = np.concatenate([[0], np.cumsum(is_word)])
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            word_offsets[tokens.offsets.to_numpy()],
        )

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def windows(self, ngram_size: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and fingerprint of every word n-gram that lies within a single text."""
        word_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        digests = map(xxhash.xxh3_64_intdigest, word_bytes, repeat(seed))
        fingerprints = np.fromiter(digests, np.uint64, len(word_bytes))[self.codes]
        window_size = 1
        while step := min(window_size, ngram_size - window_size):
            fingerprints = combine_fingerprints(
                fingerprints[:-step], fingerprints[step:]
            )
            window_size = window_size + step
        text_indices = self.owners()
        starts = np.flatnonzero(
            text_indices[: len(fingerprints)] == text_indices[ngram_size - 1 :]
        )
        return starts, fingerprints[starts]


def get_or_compute(
    keys: Sequence[Hashable],
    cache: dict,
    compute: Callable[[list], Iterable[bytes]],
    max_size: int = MAX_CACHED_KEYS,
) -> list[bytes]:
    """Return the value for each key, passing only cache misses to `compute`. The cache is cleared when full."""
    if len(cache) > max_size:
        cache.clear()
    missing_keys = list(set(keys).difference(cache))
    cache.update(zip(missing_keys, compute(missing_keys), strict=True))
    return list(map(cache.__getitem__, keys))
