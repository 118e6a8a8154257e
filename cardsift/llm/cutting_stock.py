"""Plan sequence packing from a length histogram using column generation (Gilmore and Gomory, 1961).

A pattern is a list of lengths that fit in one sequence. The linear program minimizes the number of
sequences needed to cover the histogram, starting from greedy patterns. Its dual values give a price per
length, and a knapsack subproblem finds patterns whose value exceeds their cost of one sequence. The
problem size is bounded by the sequence length, regardless of corpus size.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np

Pattern = tuple[int, ...]

_EPSILON = 1e-7
_COLUMNS_PER_PRICING = 48


def plan_patterns(
    histogram: Mapping[int, int],
    capacity: int,
    tolerance: float = 1e-5,
    max_pricings: int = 100,
) -> dict[Pattern, int]:
    """Return the number of sequences to pack with each pattern so that the histogram is covered exactly.

    The solver stops once it is provably within ``tolerance`` of the optimum, or after ``max_pricings``
    pricing rounds. The fractional solution is rounded down and the remaining items are packed greedily.
    """
    if not histogram:
        return {}
    lengths = np.array(sorted(histogram))
    remaining = np.array([histogram[length] for length in lengths])
    solver = _SimplexSolver(lengths, remaining, capacity)
    solver.solve(tolerance, max_pricings)

    plan: Counter[Pattern] = Counter()

    def add_pattern(column: np.ndarray, max_count: int) -> None:
        nonzero_rows = np.flatnonzero(column)
        if count := min(
            max_count, int((remaining[nonzero_rows] // column[nonzero_rows]).min())
        ):
            remaining[nonzero_rows] -= count * column[nonzero_rows]
            plan[tuple(np.repeat(lengths, column)[::-1].tolist())] += count

    integer_parts, fractional_parts = np.divmod(solver.uses + _EPSILON, 1)
    for column, count in zip(solver.columns, integer_parts):
        add_pattern(column, int(count))
    for index in np.argsort(-fractional_parts, kind="stable")[
        : np.count_nonzero(fractional_parts >= 0.5)
    ]:
        add_pattern(solver.columns[index], 1)
    while remaining.any():
        add_pattern(_greedy_column(lengths, remaining, capacity), int(remaining.max()))
    return dict(sorted(plan.items(), reverse=True))


def _greedy_column(
    lengths: np.ndarray, available: np.ndarray, remaining_capacity: int
) -> np.ndarray:
    """Build a pattern by repeatedly taking the longest item that fits, and return its count for each length."""
    column = np.zeros(len(lengths), np.int64)
    while (
        candidates := np.flatnonzero(
            (lengths <= remaining_capacity) & (column < available)
        )
    ).size:
        longest = candidates[-1]
        column[longest] = min(
            remaining_capacity // lengths[longest], available[longest]
        )
        remaining_capacity -= column[longest] * lengths[longest]
    return column


class _SimplexSolver:
    """Revised simplex solver whose basis has as many patterns as there are distinct lengths."""

    def __init__(self, lengths: np.ndarray, demand: np.ndarray, capacity: int):
        self._lengths, self._capacity = lengths, capacity
        self._fewest = float(lengths @ demand) / capacity
        self.columns = np.zeros((len(lengths), len(lengths)), np.int64)
        self.uses = np.zeros(len(lengths))

        # Each greedy pattern exhausts the demand for one of its lengths, so the patterns are linearly independent.
        remaining = demand.astype(float)
        is_active = np.ones(len(lengths), bool)
        for index in range(len(lengths)):
            column = self.columns[index] = _greedy_column(
                lengths, is_active * capacity, capacity
            )
            nonzero_rows = np.flatnonzero(column)
            limiting_row = nonzero_rows[
                np.argmin(remaining[nonzero_rows] / column[nonzero_rows])
            ]
            self.uses[index] = max(remaining[limiting_row] / column[limiting_row], 0.0)
            remaining -= self.uses[index] * column
            is_active[limiting_row] = False
        self._inverse = np.linalg.inv(self.columns.T)
        self._prices = self._inverse.sum(axis=0)

    def solve(self, tolerance: float, max_pricings: int) -> None:
        for _ in range(max_pricings):
            candidates = list(self._best_patterns())
            if not candidates:
                return
            # Farley's bound: dividing the prices by the best pattern's value makes them dual feasible.
            self._fewest = max(
                self._fewest, self.uses.sum() / self._prices[candidates[0]].sum()
            )
            if self.uses.sum() <= (1 + tolerance) * self._fewest:
                return
            for length_indices in candidates:
                self._enter(length_indices)

    def _best_patterns(self) -> Iterator[list[int]]:
        """Yield the top improving patterns, best first, by solving an unbounded knapsack seeded with each length."""
        lengths, prices = self._lengths, self._prices
        best_values = np.zeros(self._capacity + 1)
        last_item = np.full(self._capacity + 1, -1)
        for capacity in range(lengths[0], self._capacity + 1):
            feasible_lengths = lengths[: np.searchsorted(lengths, capacity, "right")]
            candidate_values = (
                prices[: len(feasible_lengths)]
                + best_values[capacity - feasible_lengths]
            )
            if candidate_values[best_index := candidate_values.argmax()] > 0:
                best_values[capacity], last_item[capacity] = (
                    candidate_values[best_index],
                    best_index,
                )

        pattern_values = prices + best_values[self._capacity - lengths]
        num_improving = min(
            np.count_nonzero(pattern_values > 1 + _EPSILON), _COLUMNS_PER_PRICING
        )
        for length_index in np.argsort(-pattern_values, kind="stable")[:num_improving]:
            length_indices, capacity = [], self._capacity
            while length_index >= 0:
                length_indices.append(length_index)
                capacity -= lengths[length_index]
                length_index = last_item[capacity]
            yield length_indices

    def _enter(self, length_indices: list[int]) -> None:
        """Pivot a pattern into the basis if its reduced cost is still negative at the current dual prices."""
        gain = self._prices[length_indices].sum() - 1
        if gain <= _EPSILON:
            return
        direction = self._inverse[:, length_indices].sum(axis=1)
        eligible_rows = np.flatnonzero(direction > _EPSILON)
        # Break ties in the ratio test by choosing the largest pivot, for numerical stability.
        leaving = eligible_rows[
            np.argmin((self.uses[eligible_rows] + _EPSILON) / direction[eligible_rows])
        ]
        step = self.uses[leaving] / direction[leaving]
        pivot_row = self._inverse[leaving] / direction[leaving]
        nonzero_rows = np.flatnonzero(np.abs(direction) > _EPSILON**2)
        self._inverse[nonzero_rows] -= np.outer(direction[nonzero_rows], pivot_row)
        self._inverse[leaving] = pivot_row
        self._prices -= gain * pivot_row
        self.uses = np.maximum(self.uses - step * direction, 0.0)
        self.uses[leaving] = step
        self.columns[leaving] = np.bincount(length_indices, minlength=len(self.uses))
