"""Link 64-bit fingerprints within a Hamming distance using the generalised pigeonhole principle.

Split the bits into m partitions and assign each a threshold of at least -1. If the thresholds sum
to `distance - m + 1`, any two fingerprints within `distance` are within the threshold of at least
one partition (Qin et al., 2018). Any such allocation finds every match, so each fingerprint uses
the allocation with the lowest estimated cost, probes the slots within those thresholds, and
verifies the candidates indexed there.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from mailtide.llm.batches import runs, slice_by_size, rebatch_by_key
from mailtide.operators.joins import skew_join
from mailtide.storage.scratch import IterationState, materialize

_BITS = 64

# Bits per histogram cell. Candidate counts are estimated from an exact histogram of each cell.
_CELL_BITS = 8

# Cost of shuffling one row, measured in fingerprint comparisons.
_ROW_COST = 50

_MAX_BATCH_ROWS = 1_000_000


def find_hamming_edges(
    fingerprints: DataFrame,
    distance: int = 3,
    partitions: int | None = None,
    tile_rows: int = 16_384,
) -> DataFrame:
    """Return edges (`low`, `high`) that connect distinct `fingerprint` values within Hamming `distance`.

    Each task emits a spanning forest of its verified pairs, which has the same connected components
    as the pairs themselves. The number of bit `partitions` is derived from the row count by default.
    A slot with more than `tile_rows` probes or indexed fingerprints is split into tiles so that
    several tasks can process it. Neither setting affects the components.
    """
    if not 0 <= distance < _BITS:
        raise ValueError(f"The distance must be at least 0 and below {_BITS}")
    fingerprint_df = fingerprints.select("fingerprint")
    plan = ProbePlan.fit(fingerprint_df, distance, partitions)
    entries = IterationState(
        fingerprint_df.mapInArrow(
            plan.entries, "slot long, fingerprint long, is_probe boolean"
        )
    )
    tiled_df = _assign_tiles(entries.rows, tile_rows).repartition("tile")
    sorted_df = tiled_df.sortWithinPartitions("tile", "fingerprint", desc("is_probe"))
    edges_df = materialize(
        sorted_df.mapInArrow(
            partial(_build_spanning_forest, distance), "low long, high long"
        )
    )
    entries.discard()
    return edges_df


@dataclass(frozen=True)
class ProbePlan:
    """Bit partitions, each a list of cells, with a histogram of fingerprint values for each cell."""

    distance: int
    size: int
    partitions: list[list[np.ndarray]]
    histograms: list[list[np.ndarray]]

    @classmethod
    def fit(
        cls, df: DataFrame, distance: int, partition_count: int | None = None
    ) -> Self:
        """Fit a plan in two passes over the fingerprints, each collecting a few thousand sums to the driver."""
        moments = _sum_count_vectors(df, _bit_moments, (_BITS + 1) ** 2).reshape(
            _BITS + 1, _BITS + 1
        )
        size = int(moments[-1, -1])
        bit_groups = group_correlated_bits(
            moments, partition_count or _cheapest_partition_count(size, distance)
        )
        partitions = [
            np.array_split(bits, math.ceil(len(bits) / _CELL_BITS))
            for bits in bit_groups
        ]
        cells = [cell for partition in partitions for cell in partition]
        counts = _sum_count_vectors(
            df, partial(_cell_histograms, cells), len(cells) << _CELL_BITS
        )
        histograms = iter(counts.reshape(len(cells), -1))
        return cls(
            distance,
            size,
            partitions,
            [[next(histograms) for _ in partition] for partition in partitions],
        )

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return each fingerprint's per-partition thresholds with the required sum and lowest estimated cost.

        Uses dynamic programming. A threshold t consumes t + 1 of the `distance + 1` budget units.
        `min_costs[:, u]` is the minimum cost of allocating u units to the partitions processed so far.
        """
        budget = self.distance + 1
        row_indices = np.arange(len(fingerprints))
        min_costs = np.full((len(fingerprints), budget + 1), np.inf)
        min_costs[:, 0] = 0
        choices = []
        for partition in range(len(self.partitions)):
            costs = self.costs(fingerprints, partition)
            options = [
                min_costs[:, total::-1] + costs[:, : total + 1]
                for total in range(budget + 1)
            ]
            choices.append(
                np.column_stack([option.argmin(axis=1) for option in options])
            )
            min_costs = np.column_stack([option.min(axis=1) for option in options])

        remaining = np.full(len(fingerprints), budget)
        allocations = []
        for choice in reversed(choices):
            allocations.append(choice[row_indices, remaining])
            remaining = remaining - allocations[-1]
        return np.column_stack(allocations[::-1]) - 1

    def costs(self, fingerprints: np.ndarray, partition: int) -> np.ndarray:
        """Estimate the probe and verification cost of each threshold from -1 up, assuming independent cells."""
        radii = range(self.distance + 1)
        values = np.arange(1 << _CELL_BITS)
        distances = np.bitwise_count(values[:, None] ^ values)
        probs = np.eye(1, len(radii)).repeat(len(fingerprints), axis=0)
        for cell, histogram in zip(
            self.partitions[partition], self.histograms[partition], strict=True
        ):
            probs_by_value = np.column_stack(
                [(distances == r) @ histogram for r in radii]
            ) / max(self.size, 1)
            cell_probs = probs_by_value[_cell_values(fingerprints, cell)]
            probs = np.column_stack(
                [(probs[:, r::-1] * cell_probs[:, : r + 1]).sum(axis=1) for r in radii]
            )
        width = sum(map(len, self.partitions[partition]))
        probe_counts = np.array([_hamming_ball_size(width, r) for r in radii], float)
        return np.pad(
            self.size * probs.cumsum(axis=1) + _ROW_COST * probe_counts,
            [(0, 0), (1, 0)],
        )

    def entries(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each fingerprint, yield one index entry per partition and one probe entry per slot to search."""
        for batch in batches:
            fingerprints = batch["fingerprint"].to_numpy()
            for cells, thresholds in zip(
                self.partitions, self.thresholds(fingerprints).T, strict=True
            ):
                bits = np.int64(1) << np.concatenate(cells)
                slots = fingerprints | ~np.bitwise_or.reduce(bits)
                yield _entry_batch(slots, fingerprints, is_probe=False)
                for radius in range(thresholds.max() + 1):
                    masks = np.array(
                        [
                            np.bitwise_or.reduce((0, *combo))
                            for combo in combinations(bits, radius)
                        ],
                        int,
                    )
                    probe_idx = np.flatnonzero(thresholds >= radius)
                    for chunk in slice_by_size(
                        np.full(len(probe_idx), len(masks)), _MAX_BATCH_ROWS
                    ):
                        targets = (slots[probe_idx[chunk], None] ^ masks).ravel()
                        yield _entry_batch(
                            targets,
                            fingerprints[probe_idx[chunk]].repeat(len(masks)),
                            is_probe=True,
                        )


def group_correlated_bits(moments: np.ndarray, num_groups: int) -> list[np.ndarray]:
    """Split the bits into `num_groups` evenly sized groups, greedily adding the most correlated bit to each.

    Correlated bits have poor selectivity. Grouping them in one partition lets it take a low
    threshold while the other partitions stay selective.
    """
    joint_probs = moments[:-1, :-1] / max(moments[-1, -1], 1)
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    scale = np.sqrt(np.outer(covariance.diagonal(), covariance.diagonal()))
    is_constant = covariance.diagonal() <= 0
    abs_corr = np.divide(
        abs(covariance),
        scale,
        out=np.outer(is_constant, is_constant) * 1.0,
        where=scale > 0,
    )
    unassigned, groups = list(range(_BITS)), []
    for width in map(len, np.array_split(unassigned, num_groups)):
        group = []
        while len(group) < width:
            group.append(
                unassigned.pop(
                    abs_corr[np.ix_(unassigned, group or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        groups.append(np.array(group))
    return groups


def _cheapest_partition_count(num_fingerprints: int, distance: int) -> int:
    """Return the partition count with the lowest estimated cost.

    Larger inputs need wider partitions to keep slots small, at the cost of more probes.
    """

    def estimate_cost(count: int) -> float:
        width = _BITS // count
        num_probes = sum(
            _hamming_ball_size(width, (distance - i) // count) for i in range(count)
        )
        return count * _ROW_COST + num_probes * (
            _ROW_COST + num_fingerprints / 2**width
        )

    return min(range(1, distance + 2), key=estimate_cost)


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, r) for r in range(radius + 1))


def _bit_moments(fingerprints: np.ndarray) -> np.ndarray:
    """Return the flattened bit co-occurrence matrix. An always-set 65th bit provides the row count."""
    bits = np.column_stack(
        [(fingerprints[:, None] >> np.arange(_BITS)) & 1, np.ones(len(fingerprints))]
    )
    return (bits.T @ bits).astype(np.int64).ravel()


def _cell_values(fingerprints: np.ndarray, cell: np.ndarray) -> np.ndarray:
    return ((fingerprints[:, None] >> cell) & 1) @ (1 << np.arange(len(cell)))


def _cell_histograms(cells: list[np.ndarray], fingerprints: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [
            np.bincount(_cell_values(fingerprints, cell), minlength=1 << _CELL_BITS)
            for cell in cells
        ]
    )


def _sum_count_vectors(
    df: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray], length: int
) -> np.ndarray:
    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = sum(
            (count_fn(batch["fingerprint"].to_numpy()) for batch in batches),
            np.zeros(length, np.int64),
        )
        yield pa.record_batch({"position": np.arange(length), "amount": sums})

    partial_sums_df = df.mapInArrow(sum_partition, "position long, amount long")
    totals = dict(partial_sums_df.groupBy("position").sum("amount").collect())
    return np.array([totals.get(position, 0) for position in range(length)])


def _entry_batch(
    slots: np.ndarray, fingerprints: np.ndarray, is_probe: bool
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "slot": slots,
            "fingerprint": fingerprints,
            "is_probe": np.full(len(slots), is_probe),
        }
    )


def _assign_tiles(entries_df: DataFrame, tile_rows: int) -> DataFrame:
    """Replace `slot` with `tile`, salting skewed slots into one tile per (probe bucket, index bucket) pair."""
    is_probe = col("is_probe")
    buckets_df = entries_df.groupBy("slot").agg(
        ceil(count_if(is_probe) / tile_rows).alias("probe_lanes"),
        ceil(count_if(~is_probe) / tile_rows).alias("stored_lanes"),
    )
    joined_df = skew_join(
        entries_df,
        buckets_df.filter(greatest("probe_lanes", "stored_lanes") > 1),
        "slot",
        "left",
    )
    probe_buckets = greatest("probe_lanes", lit(1))
    index_buckets = greatest("stored_lanes", lit(1))
    salt = pmod(
        xxhash64("fingerprint"), when(is_probe, probe_buckets).otherwise(index_buckets)
    )
    other_salts = sequence(
        lit(0), when(is_probe, index_buckets).otherwise(probe_buckets) - 1
    )
    tile = when(is_probe, xxhash64("slot", salt, "other")).otherwise(
        xxhash64("slot", "other", salt)
    )
    return joined_df.withColumn("other", explode(other_salts)).select(
        tile.alias("tile"), "fingerprint", "is_probe"
    )


def _build_spanning_forest(
    distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Verify the candidate pairs in each tile and yield a spanning forest of the matches.

    A probe is compared only with smaller indexed fingerprints; larger ones find it with their own probes.
    """
    for batch in rebatch_by_key(batches, "tile"):
        fingerprints = batch["fingerprint"].to_numpy()
        is_probe = batch["is_probe"].to_numpy(zero_copy_only=False)
        nodes, node_ids = np.unique(fingerprints, return_inverse=True)
        index_rows = np.flatnonzero(~is_probe)
        index_offsets = np.cumsum(~is_probe) - ~is_probe
        tile_starts, tile_sizes = runs(batch["tile"].to_numpy())
        tile_offsets = index_offsets[tile_starts].repeat(tile_sizes)
        candidate_counts = (index_offsets - tile_offsets) * is_probe
        roots = np.arange(len(nodes))
        for chunk in slice_by_size(candidate_counts, _MAX_BATCH_ROWS):
            counts = candidate_counts[chunk]
            left = np.arange(chunk.start, chunk.stop).repeat(counts)
            right = index_rows[
                np.arange(len(left))
                + (tile_offsets[chunk] - np.cumsum(counts) + counts).repeat(counts)
            ]
            is_match = (
                np.bitwise_count(
                    (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
                )
                <= distance
            )
            _union_components(
                roots, node_ids[left[is_match]], node_ids[right[is_match]]
            )
        has_parent = roots != np.arange(len(nodes))
        yield pa.record_batch(
            {"low": nodes[roots[has_parent]], "high": nodes[has_parent]}
        )


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Run vectorised union-find, updating `roots` in place so that both endpoints of every edge share a root."""
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
