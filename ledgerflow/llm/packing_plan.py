"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, 1981) over a length histogram.

The planner uses only the piece count per length, and handles sequences with the same layout as a
single run. Its cost therefore depends on the capacity rather than the corpus size.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

NUM_LENGTH_GROUPS = 128
SMALL_PIECE_FRACTION = 0.25

_EPSILON = 1e-9
_PIVOTS_PER_SIZE = 20


class SlotRange(NamedTuple):
    """Slots for the pieces of one length with ranks in [`first_rank`, `end_rank`).

    Pieces fill consecutive sequences, with `per_sequence` contiguous pieces starting at `offset`.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    offset: int


class _SequenceRun(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    room: int
    first: int
    count: int


def plan_packing(
    histogram: Mapping[int, int],
    capacity: int,
    groups: int = NUM_LENGTH_GROUPS,
    small_fraction: float = SMALL_PIECE_FRACTION,
) -> list[SlotRange]:
    """Assign a slot to every piece, given a histogram of piece lengths.

    Pieces longer than `small_fraction` of the capacity are rounded up within `groups` groups of
    equal cardinality. The cutting stock problem is solved for the rounded sizes, and the actual
    pieces are substituted into the resulting slots. All other pieces use best-fit decreasing.
    """
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"every length must be from 1 to {capacity}")
    large_counts = {
        size: n
        for size, n in histogram.items()
        if small_fraction * capacity < size < capacity
    }
    plan = _PackingPlan(histogram, capacity)
    unassigned_lengths = sorted(large_counts)
    patterns = solve_cutting_stock(round_up_lengths(large_counts, groups), capacity)
    for sizes, num_sequences in sorted(patterns, reverse=True):
        plan.substitute(sizes, num_sequences, unassigned_lengths)
    for length in sorted(histogram, reverse=True):
        plan.best_fit(length)
    return plan.slots


def round_up_lengths(histogram: Mapping[int, int], groups: int) -> dict[int, int]:
    """Return the histogram, longest first, with each length rounded up to its group's maximum."""
    cardinality = -(-sum(histogram.values()) // groups)
    rounded = Counter()
    group_max = 0
    remaining_in_group = 0
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            if not remaining_in_group:
                group_max = length
                remaining_in_group = cardinality
            num_assigned = min(count, remaining_in_group)
            rounded[group_max] += num_assigned
            count = count - num_assigned
            remaining_in_group = remaining_in_group - num_assigned
    return rounded


def solve_cutting_stock(
    demands: Mapping[int, int], capacity: int
) -> list[tuple[list[int], int]]:
    """Return the packing patterns and their usage counts that minimise the number of sequences.

    Uses the simplex method with knapsack column generation (Gilmore and Gomory, 1961). Every
    iteration is a feasible packing. The few pieces left over by rounding counts down are omitted.
    """
    sizes = np.array(list(demands), np.int64)
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1.0 / (capacity // sizes))
    # Equal-cardinality groups tie at every pivot, so perturb the demands to prevent cycling.
    noise = np.random.default_rng(0).random(len(sizes)) / 100
    solution = inverse @ (np.array(list(demands.values())) + noise)
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        dual_prices = inverse.sum(axis=0)
        column = _solve_knapsack(sizes, dual_prices, capacity)
        if dual_prices @ column <= 1 + _EPSILON:
            break
        direction = inverse @ column
        candidates = np.flatnonzero(direction > _EPSILON)
        leaving = candidates[np.argmin(solution[candidates] / direction[candidates])]
        pivot_row = inverse[leaving] / direction[leaving]
        step_size = solution[leaving] / direction[leaving]
        inverse, solution = (
            inverse - np.outer(direction, pivot_row),
            solution - direction * step_size,
        )
        basis[leaving], inverse[leaving], solution[leaving] = (
            column,
            pivot_row,
            step_size,
        )
    return [
        (np.repeat(sizes, pattern).tolist(), int(n))
        for pattern, n in zip(basis, solution)
        if n >= 1
    ]


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Solve the unbounded knapsack: return the count of each size that maximises the total price."""
    best_value = np.zeros(capacity + 1)
    non_dominated = []
    max_price = 0.0
    for index in np.argsort(sizes).tolist():
        if prices[index] > max_price + _EPSILON:
            size, max_price = int(sizes[index]), prices[index]
            non_dominated.append(index)
            for _ in range(capacity // size):
                np.maximum(
                    best_value[size:],
                    best_value[:-size] + max_price,
                    out=best_value[size:],
                )
    counts = np.zeros(len(sizes), np.int64)
    remaining = capacity
    candidates = np.array(non_dominated, np.int64)
    while len(candidates := candidates[sizes[candidates] <= remaining]):
        chosen = candidates[
            np.argmax(prices[candidates] + best_value[remaining - sizes[candidates]])
        ]
        counts[chosen] += 1
        remaining -= sizes[chosen]
    return counts


class _PackingPlan:
    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.slots: list[SlotRange] = []
        self._histogram = histogram
        self._capacity = capacity
        self._sequences = 0
        self._placed: Counter[int] = Counter()
        self._open: list[_SequenceRun] = []

    def substitute(
        self, sizes: list[int], num_sequences: int, unassigned_lengths: list[int]
    ) -> None:
        """Open `num_sequences` sequences and fill the `sizes` slots from `unassigned_lengths`.

        Each slot takes the longest piece that leaves space for the later slots, which reclaims the
        slack from rounding. The slot intended for that piece can then take the shorter one.
        """
        runs = [self._new_run(num_sequences)]
        for slot_index in range(len(sizes)):
            reserved = sum(sizes[slot_index + 1 :])
            processed_runs = []
            while runs:
                run = runs.pop()
                if not (index := bisect_right(unassigned_lengths, run.room - reserved)):
                    processed_runs.append(run)
                    continue
                length = unassigned_lengths[index - 1]
                num_filled = min(self._left(length), run.count)
                processed_runs.append(self._fill(run, length, num_filled, 1))
                if not self._left(length):
                    del unassigned_lengths[index - 1]
                if num_filled < run.count:
                    runs.append(
                        _SequenceRun(
                            run.room, run.first + num_filled, run.count - num_filled
                        )
                    )
            runs = processed_runs
        for run in runs:
            insort(self._open, run)

    def best_fit(self, length: int) -> None:
        """Assign the remaining pieces of `length` using best fit.

        The best-fitting sequence stays the best fit until no more pieces of this length fit in it.
        """
        while remaining := self._left(length):
            index = bisect_left(self._open, (length,))
            if index < len(self._open):
                run = self._open.pop(index)
            else:
                run = self._new_run(-(-remaining // (self._capacity // length)))
            per_sequence = min(run.room // length, remaining)
            num_filled = min(run.count, remaining // per_sequence)
            insort(self._open, self._fill(run, length, num_filled, per_sequence))
            if num_filled < run.count:
                insort(
                    self._open,
                    _SequenceRun(
                        run.room, run.first + num_filled, run.count - num_filled
                    ),
                )

    def _left(self, length: int) -> int:
        return self._histogram[length] - self._placed[length]

    def _new_run(self, count: int) -> _SequenceRun:
        self._sequences += count
        return _SequenceRun(self._capacity, self._sequences - count, count)

    def _fill(
        self, run: _SequenceRun, length: int, num_sequences: int, per_sequence: int
    ) -> _SequenceRun:
        """Add `per_sequence` pieces to the first `num_sequences` of `run` and return those sequences."""
        first_rank = self._placed[length]
        offset = self._capacity - run.room
        self._placed[length] += num_sequences * per_sequence
        self.slots.append(
            SlotRange(
                length,
                first_rank,
                self._placed[length],
                run.first,
                per_sequence,
                offset,
            )
        )
        return _SequenceRun(run.room - per_sequence * length, run.first, num_sequences)
