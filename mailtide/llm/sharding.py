"""Deterministically shuffle rows into equal shards using a Feistel permutation of global row numbers in Spark SQL."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    call_function,
    col,
    crc32,
    length,
    lit,
    pmod,
    raise_error,
    when,
    xxhash64,
)

from mailtide.llm.corpus import WorkingTable, read_table, text_or_empty
from mailtide.llm.numbering import with_row_numbers

_FEISTEL_ROUNDS = 6

# Cycle walking takes at most one step per out-of-range value. If there are more such values than this limit,
# at most 1 in 16 values is out of range, so the probability of exceeding the limit is below 16**-64.
_MAX_CYCLE_WALK_STEPS = 64


@dataclass(frozen=True)
class FeistelPermutation:
    """A keyed permutation of the integers in [0, `size`) that can be applied or inverted one value at a time.

    Each value is split into two digits in base ceil(sqrt(size)). Each round adds a keyed hash of one
    digit to the other and swaps them (Black and Rogaway, 2002). A result of `size` or more is
    re-encrypted until it is in range (cycle walking).
    """

    size: int
    seed: int = 0

    def forward(self, value: Column) -> Column:
        """Return the permuted position of `value`."""
        return self._walk(value, self._round, list(range(_FEISTEL_ROUNDS)))

    def backward(self, position: Column) -> Column:
        """Invert the permutation, returning the value that maps to `position`."""
        return self._walk(
            position, self._undo_round, list(reversed(range(_FEISTEL_ROUNDS)))
        )

    @property
    def _base(self) -> int:
        return math.isqrt(max(self.size - 1, 0)) + 1

    def _digits(self, value: Column) -> tuple[Column, Column]:
        return _quotient(value, self._base), value % self._base

    def _noise(self, digit: Column, round_index: Column) -> Column:
        return xxhash64(lit(self.seed), round_index, digit) % self._base

    def _round(self, value: Column, round_index: Column) -> Column:
        high, low = self._digits(value)
        return low * self._base + pmod(
            high + self._noise(low, round_index), lit(self._base)
        )

    def _undo_round(self, value: Column, round_index: Column) -> Column:
        high, low = self._digits(value)
        return (
            pmod(low - self._noise(high, round_index), lit(self._base)) * self._base
            + high
        )

    def _walk(
        self,
        start: Column,
        round_fn: Callable[[Column, Column], Column],
        round_indices: list[int],
    ) -> Column:
        def apply_rounds(value: Column) -> Column:
            return aggregate(lit(round_indices), value, round_fn)

        max_steps = min(self._base**2 - self.size, _MAX_CYCLE_WALK_STEPS)
        return aggregate(
            array_repeat(lit(0), max_steps),
            apply_rounds(start.cast("long")),
            lambda value, _: when(value < self.size, value).otherwise(
                apply_rounds(value)
            ),
            lambda value: when(value < self.size, value).otherwise(
                raise_error("A cycle walk did not end")
            ),
        )


def _quotient(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))


def assign_shards(
    df: DataFrame, *identity_cols: Column, shards: int = 16, seed: int = 0
) -> DataFrame:
    """Add `row_number`, `shard` and `slot` (the position within the shard), all contiguous and zero-based.

    Rows are numbered by `identity_cols`, nulls first, and assigned round-robin in permuted order, so
    shard sizes differ by at most one row. The result depends on `seed` but not on the input
    partitioning; only rows that tie on `identity_cols` may swap positions.
    Empty input returns no rows.
    """
    if shards < 1 or not identity_cols:
        raise ValueError("Sharding needs at least one shard and one identity column")
    sort_keys = {
        f"identity_{index}": column for index, column in enumerate(identity_cols)
    }
    table = WorkingTable(df, **sort_keys)
    numbered, n_rows = with_row_numbers(table.rows, list(sort_keys), "row_number")
    shuffled = numbered.withColumn(
        "position", FeistelPermutation(n_rows, seed).forward(col("row_number"))
    )
    position = col("position")
    return table.restore(
        shuffled,
        "row_number",
        shard=(position % shards).cast("int"),
        slot=_quotient(position, shards),
    )


def row_number_at(
    shard: Column, slot: Column, n_rows: int, shards: int = 16, seed: int = 0
) -> Column:
    """Return the row number that `assign_shards` maps to `shard` and `slot` for `n_rows` rows, without reading data."""
    return FeistelPermutation(n_rows, seed).backward(slot * shards + shard)


def write_shards(docs: DataFrame, path: str, shards: int = 16, seed: int = 0) -> None:
    """Write shuffled documents as Parquet, partitioned by shard and sorted by slot. `path` must not already exist."""
    assigned = assign_shards(
        docs, col("doc_id"), xxhash64("text"), shards=shards, seed=seed
    )
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def run_shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, checksum, shard and slot for 16 shards balanced by row count."""
    text_bytes = text_or_empty().cast("binary")
    metadata = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    return assign_shards(metadata, *map(col, metadata.columns)).select(
        *metadata.columns,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "row_number",
    )
