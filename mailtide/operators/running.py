"""Running aggregates and exact percentiles over groups too large to sort in one task.

A window function shuffles an entire group to one task. To avoid this, each ordered group is split
into blocks: one window runs within each block, another runs over the per-block aggregates, and the
results are combined.
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    shiftright,
    when,
    xxhash64,
)

from mailtide.operators.joins import skew_join
from mailtide.storage.scratch import materialize


@dataclass(frozen=True)
class Fold:
    """An aggregate over `column`, with a function to merge partial results and a default for empty input."""

    column: str
    aggregate: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]
    initial: int | None = None

    def over(self, window: WindowSpec) -> Column:
        return coalesce(self.aggregate(self.column).over(window), lit(self.initial))


def total(column: str) -> Fold:
    """Return a fold that sums `column`, yielding 0 for empty input."""
    return Fold(column, F.sum, operator.add, initial=0)


def max_fold(column: str) -> Fold:
    """Return a fold that takes the maximum of `column`, yielding null for empty input."""
    return Fold(column, F.max, greatest)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    blocks: Sequence[Column],
    order_by: Sequence[str],
    **folds: Fold,
) -> DataFrame:
    """Add one column per fold, aggregating the preceding rows with the same `keys`.

    Rows are ordered by `blocks`, coarsest first, and then by `order_by`. For each group, a task sorts
    at most the rows of one finest-level block, or the sub-blocks of one coarser block. Keys and
    blocks must be non-null, and each fold must use a different input column.
    """
    block_cols = {f"_block_{level}": block for level, block in enumerate(blocks)}
    return _prefix_scan(
        df.withColumns(block_cols), list(keys), list(block_cols), order_by, folds
    ).drop(*block_cols)


def _prefix_scan(
    df: DataFrame,
    keys: list[str],
    blocks: list[str],
    order_by: Sequence[str],
    folds: Mapping[str, Fold],
) -> DataFrame:
    partition_cols = keys + blocks
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_scan = df.withColumns(
        {name: fold.over(window) for name, fold in folds.items()}
    )
    if not blocks:
        return local_scan

    block_aggs = df.groupBy(*partition_cols).agg(
        *[f.aggregate(f.column).alias(f.column) for f in folds.values()]
    )
    carry_cols = {name: f"_carried_{name}" for name in folds}
    block_scan = _prefix_scan(block_aggs, keys, blocks[:-1], blocks[-1:], folds).select(
        *partition_cols, *folds
    )
    combined = {
        name: fold.combine(col(name), col(carry_cols[name]))
        for name, fold in folds.items()
    }
    return (
        local_scan.join(block_scan.withColumnsRenamed(carry_cols), partition_cols)
        .withColumns(combined)
        .drop(*carry_cols.values())
    )


def rank_by_count(
    df: DataFrame, keys: Sequence[str], count_col: str, item_col: str, is_large: Column
) -> DataFrame:
    """Add `place`, the zero-based rank of each distinct item within `keys`, by descending `count_col`.

    Ties are broken by item hash. Most items share the lowest counts, so for groups where `is_large`
    is true, each count is split into 1,024 blocks by the leading bits of the hash.
    """
    sort_cols = {"_rarity": -col(count_col), "_hash": xxhash64(item_col)}
    block = when(is_large, col("_rarity") * 1024 + shiftright("_hash", 54)).otherwise(0)
    prepared = df.withColumns({**sort_cols, "_one": lit(1)})
    return with_running_aggregates(
        prepared, keys, [block], [*sort_cols, item_col], place=total("_one")
    ).drop(*sort_cols, "_one")


def exact_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    percentiles: Sequence[int],
    block_bits: Sequence[int],
    **extra_aggs: Column,
) -> DataFrame:
    """Compute exact nearest-rank percentiles per `keys`, as columns named `p<percentile>`.

    `histogram` has one row per key and integer `value`, with its frequency in `rows`; it is scanned
    several times. Values are grouped into blocks by dropping their lowest `block_bits` bits, so
    `(36, 18)` limits every window to 2**18 rows for values spanning 54 bits. Any `extra_aggs`
    over the histogram are computed in the same pass.
    """
    group_sizes = histogram.groupBy(*keys).agg(F.sum("rows").alias("all_rows"))
    blocks = [shiftright("value", bits) for bits in block_bits]
    ranked = with_running_aggregates(
        skew_join(histogram, group_sizes, keys),
        keys,
        blocks,
        ["value"],
        below=total("rows"),
    )
    scaled_cumulative_count = (col("below") + col("rows")) * 100
    return ranked.groupBy(*keys).agg(
        *[
            F.min(
                when(
                    scaled_cumulative_count >= col("all_rows") * percentile,
                    col("value"),
                )
            ).alias(f"p{percentile}")
            for percentile in percentiles
        ],
        *[aggregate.alias(name) for name, aggregate in extra_aggs.items()],
    )


def value_histogram(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Materialize row counts per `keys` and `value_col`, in the format `exact_percentiles` expects."""
    return materialize(
        df.groupBy(*keys, col(value_col).alias("value")).agg(count("*").alias("rows"))
    )
