"""Compute a bin-packing plan from a histogram of piece lengths.

The configuration linear program (Gilmore and Gomory, 1961) chooses how often to use each configuration
so that the fewest sequences cover the demand for every length. Its size depends only on the
sequence length, so it is solved in a single process regardless of corpus size.
"""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np

# The LP quantises lengths to at most this many steps per sequence. Rounding the solution uses the exact lengths.
_GRID_STEPS = 256

# Maximum fraction of any length's demand that a configuration covers in one step.
_STEP_SHARE = 0.1

# Total decrease in a length's log price once its demand is fully covered.
_WEIGHT_STEP = 0.1

_OPTIMALITY_GAP = 0.001
_MAX_SWEEPS = 16


class SequenceRun(NamedTuple):
    """A sequence layout (ordered piece `lengths`) and the number of `sequences` that use it."""

    lengths: tuple[int, ...]
    sequences: int


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[SequenceRun]:
    """Return runs that contain exactly the pieces in `histogram`, with at most `capacity` tokens per sequence.

    The fractional solution is rounded by carrying each configuration's remainder to the next. Slots
    are filled with the longest exact lengths that fit, and the few pieces left over after rounding
    are packed into additional sequences in the same way.
    """
    if any(not 0 < length <= capacity for length in histogram):
        raise ValueError(f"Every piece must have between 1 and {capacity} tokens")
    grid_step = math.ceil(capacity / _GRID_STEPS)
    demand = np.zeros(capacity // grid_step + 1)
    for length, count in histogram.items():
        demand[min((length + grid_step // 2) // grid_step, len(demand) - 1)] += count

    unassigned = _UnassignedPieces(histogram, capacity)
    runs = []
    remainder = 0.0
    for sizes, amount in sorted(solve_configurations(demand).items(), reverse=True):
        n_sequences, remainder = divmod(remainder + amount, 1)
        slots = [
            range(
                size * grid_step - grid_step // 2,
                (size + 1) * grid_step - grid_step // 2,
            )
            for size in sizes
        ]
        runs += unassigned.fill(slots, int(n_sequences))
    return runs + unassigned.fill([], sum(histogram.values()))


def solve_configurations(demand: np.ndarray) -> Counter:
    """Return fractional configuration counts that cover `demand[size]`; the last index of `demand` is the capacity.

    Uses multiplicative weights for a covering LP (Young, 2001). Within a sweep, each size has a price.
    Each step adds a small amount of the highest-value knapsack solution and scales down the prices of
    its sizes according to the fraction of their demand it covered. Sizes covered late in one sweep
    start the next at a higher price. Any price vector gives a lower bound, so iteration stops once
    the best solution is provably near-optimal.
    """
    prices = np.where(demand > 0, np.arange(len(demand)), 0.0)
    best_solution = Counter()
    lower_bound = 0.0
    for sweep in range(_MAX_SWEEPS if prices.any() else 0):
        lower_bound = max(
            lower_bound,
            prices @ demand / prices[list(best_configuration(prices))].sum(),
        )
        solution, cover_times = _sweep(demand, prices.copy())
        best_solution = min(best_solution or solution, solution, key=Counter.total)
        if best_solution.total() <= lower_bound * (1 + _OPTIMALITY_GAP) + 1:
            break
        prices *= np.exp(cover_times / math.sqrt(sweep + 1))
    return best_solution


def _sweep(demand: np.ndarray, prices: np.ndarray) -> tuple[Counter, np.ndarray]:
    """Cover the full demand once. Return the solution and each size's mean cover time, normalised to [0, 1]."""
    solution = Counter()
    unmet_demand = demand.astype(float)
    cover_times = np.zeros(len(demand))
    total = 0.0
    while prices.any():
        sizes = best_configuration(prices)
        used_sizes, copies = np.unique(sizes, return_counts=True)
        amount = min(
            max(1.0, (_STEP_SHARE * demand[used_sizes] / copies).min()),
            (unmet_demand[used_sizes] / copies).min(),
        )
        covered_fractions = amount * copies / demand[used_sizes]
        solution[sizes] += amount
        total += amount
        unmet_demand[used_sizes] -= amount * copies
        cover_times[used_sizes] += covered_fractions * total
        prices[used_sizes] *= np.exp(-_WEIGHT_STEP * covered_fractions)
        prices[unmet_demand <= 1e-9 * demand] = 0
    return solution, cover_times / total


def best_configuration(prices: np.ndarray) -> tuple[int, ...]:
    """Solve the unbounded knapsack problem for maximum total price and return the selected sizes, largest first."""
    capacity = len(prices) - 1
    best_value = np.zeros(capacity + 1)
    last_size = [0] * (capacity + 1)
    for budget in range(1, capacity + 1):
        candidates = prices[budget:0:-1] + best_value[:budget]
        remainder = int(candidates.argmax())
        best_value[budget], last_size[budget] = (
            candidates[remainder],
            budget - remainder,
        )
    sizes, budget = [], capacity
    while budget:
        sizes.append(last_size[budget])
        budget -= last_size[budget]
    # Zero-priced sizes represent unused capacity.
    return tuple(sorted((size for size in sizes if prices[size]), reverse=True))


class _UnassignedPieces:
    """Counts, by length, of the pieces not yet assigned to a sequence."""

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self._counts = +Counter(histogram)
        self._capacity = capacity
        self._lengths = sorted(self._counts)

    def fill(self, slots: Sequence[range], n_sequences: int) -> list[SequenceRun]:
        """Fill up to `n_sequences` sequences with one piece per slot, then best-fit the remaining capacity."""
        runs = []
        while n_sequences and self._lengths:
            selected = self._choose(slots)
            repeats = min(
                n_sequences,
                *(
                    self._counts[length] // copies
                    for length, copies in selected.items()
                ),
            )
            for length, copies in selected.items():
                self._counts[length] -= repeats * copies
                if not self._counts[length]:
                    self._lengths.remove(length)
            runs.append(SequenceRun(tuple(selected.elements()), repeats))
            n_sequences -= repeats
        return runs

    def _choose(self, slots: Sequence[range]) -> Counter:
        """Select the piece lengths for one sequence.

        Where possible, reserve capacity for the shortest pieces of later slots. The last slot uses best fit.
        """
        selected, remaining = Counter(), self._capacity
        reserved = sum(map(self._shortest, slots))
        for slot in slots[:-1]:
            min_length = self._shortest(slot)
            reserved -= min_length
            if length := self._longest(
                min(slot[-1], remaining, max(remaining - reserved, min_length)),
                selected,
            ):
                selected[length] += 1
                remaining -= length
        while length := self._longest(remaining, selected):
            selected[length] += 1
            remaining -= length
        return selected

    def _shortest(self, slot: range) -> int:
        index = bisect_left(self._lengths, slot[0])
        return min([*self._lengths[index : index + 1], slot[-1]])

    def _longest(self, max_length: int, selected: Counter) -> int:
        candidates = (
            self._lengths[index]
            for index in reversed(range(bisect_right(self._lengths, max_length)))
        )
        return next(
            (
                length
                for length in candidates
                if self._counts[length] > selected[length]
            ),
            0,
        )
