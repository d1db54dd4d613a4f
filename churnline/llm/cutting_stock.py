"""Solve the cutting-stock problem on a length histogram with Gilmore-Gomory column generation.

A pattern is a combination of item lengths that fits in one sequence. The linear program chooses how
often to use each pattern to pack all items into the fewest sequences. It has one constraint per
distinct length, so its size depends on the capacity rather than the number of items.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping

import numpy as np

# Stop when the relative optimality gap is below this tolerance, when `_MAX_STALLED_PRICINGS` pricing
# rounds improve the objective by less than that, or after `MAX_PRICINGS`. Every basis is feasible.
TOLERANCE = 1e-4
MAX_PRICINGS = 200
_MAX_STALLED_PRICINGS = 20

_PIVOTS_PER_PRICING = 50
_EPSILON = 1e-7


def plan_patterns(
    histogram: Mapping[int, int], capacity: int
) -> Counter[tuple[int, ...]]:
    """Return usage counts for patterns (longest item first) that exactly cover `histogram`."""
    if not histogram:
        return Counter()
    lengths = np.array(sorted(histogram), np.int64)
    remaining = np.array([histogram[length] for length in lengths.tolist()], np.int64)
    plan = Counter()

    def apply_pattern(pattern: np.ndarray, max_count: int) -> None:
        in_pattern = pattern > 0
        if count := int(
            (remaining[in_pattern] // pattern[in_pattern]).min(initial=max_count)
        ):
            remaining[:] -= count * pattern
            plan[tuple(np.repeat(lengths, pattern)[::-1].tolist())] += count

    # Round the LP solution down, round up where enough items remain, then pack the rest greedily.
    patterns, usage = solve_relaxation(lengths, remaining, capacity)
    for pattern, count in zip(patterns, usage):
        apply_pattern(pattern, int(count + _EPSILON))
    for index in np.argsort(-(usage % 1), stable=True):
        apply_pattern(patterns[index], 1)
    while remaining.any():
        apply_pattern(
            _fill_longest_first(lengths, remaining, capacity), remaining.max()
        )
    return plan


def solve_relaxation(
    lengths: np.ndarray, demand: np.ndarray, capacity: int, tolerance: float = TOLERANCE
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation with the revised simplex method.

    Return the patterns, as item counts in ascending length order, and their fractional usage.
    """
    patterns, usage = _initial_basis(lengths, demand, capacity)
    basis_inverse = np.linalg.inv(patterns.T)
    lower_bound = max(demand @ lengths / capacity, demand[2 * lengths > capacity].sum())
    objectives = []
    for _ in range(MAX_PRICINGS):
        dual_prices = basis_inverse.sum(axis=0)
        candidates = _best_patterns(lengths, dual_prices, capacity)
        objectives.append(usage.sum())
        # Scaling the dual prices until no pattern's value exceeds 1 gives a lower bound.
        lower_bound = max(
            lower_bound, objectives[-1] / (candidates @ dual_prices).max()
        )
        improvement = (
            objectives[-_MAX_STALLED_PRICINGS] - objectives[-1]
            if len(objectives) >= _MAX_STALLED_PRICINGS
            else np.inf
        )
        if (
            min(objectives[-1] - lower_bound, improvement)
            < tolerance * lower_bound + _EPSILON
        ):
            break

        rows, items = np.nonzero(candidates)
        for _ in range(_PIVOTS_PER_PRICING):
            gains = np.bincount(rows, candidates[rows, items] * dual_prices[items]) - 1
            if (gain := gains.max()) <= _EPSILON:
                break
            column = candidates[gains.argmax()]
            leaving = _pivot(basis_inverse, usage, column)
            patterns[leaving] = column
            dual_prices -= gain * basis_inverse[leaving]
    return patterns, usage


def _pivot(basis_inverse: np.ndarray, usage: np.ndarray, column: np.ndarray) -> int:
    """Pivot `column` into the basis in place and return the index of the leaving column."""
    items = np.flatnonzero(column)
    direction = basis_inverse[:, items] @ column[items]
    decreasing = np.flatnonzero(direction > _EPSILON)
    leaving = decreasing[
        np.argmin((usage[decreasing] + _EPSILON) / direction[decreasing])
    ]
    step = usage[leaving] / direction[leaving]
    pivot_row = basis_inverse[leaving] / direction[leaving]
    affected_rows = np.flatnonzero(np.abs(direction) > _EPSILON**2)
    basis_inverse[affected_rows] -= np.outer(direction[affected_rows], pivot_row)
    np.maximum(usage - step * direction, 0, out=usage)
    basis_inverse[leaving], usage[leaving] = pivot_row, step
    return leaving


def _best_patterns(
    lengths: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value pattern containing each length, using a single knapsack table."""
    best_value = np.zeros(capacity + 1)
    best_item = np.full(capacity + 1, -1)
    num_fitting = np.searchsorted(lengths, np.arange(capacity + 1), "right")
    for size in range(lengths[0], capacity + 1):
        values = (
            best_value[size - lengths[: num_fitting[size]]]
            + dual_prices[: num_fitting[size]]
        )
        if values[best := values.argmax()] > 0:
            best_value[size], best_item[size] = values[best], best

    patterns = np.zeros((len(lengths), len(lengths)))
    rows = items = np.arange(len(lengths))
    remaining_capacity = np.full(len(lengths), capacity)
    while len(rows):
        patterns[rows, items] += 1
        remaining_capacity[rows] -= lengths[items]
        rows = rows[best_item[remaining_capacity[rows]] >= 0]
        items = best_item[remaining_capacity[rows]]
    return patterns


def _initial_basis(
    lengths: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build a basis by using each greedy pattern until the demand for one of its lengths is met."""
    remaining = demand.astype(float)
    available = demand.copy()
    patterns = np.zeros((len(lengths), len(lengths)), np.int64)
    usage = np.zeros(len(lengths))
    for index in range(len(lengths)):
        patterns[index] = pattern = _fill_longest_first(lengths, available, capacity)
        items = np.flatnonzero(pattern)
        exhausted = items[np.argmin(remaining[items] / pattern[items])]
        usage[index] = max(remaining[exhausted] / pattern[exhausted], 0)
        remaining -= usage[index] * pattern
        available[exhausted] = 0
    return patterns, usage


def _fill_longest_first(
    lengths: np.ndarray, available: np.ndarray, remaining_capacity: int
) -> np.ndarray:
    """Fill one sequence with the longest available items that fit."""
    pattern = np.zeros(len(lengths), np.int64)
    items = np.flatnonzero(available)
    while (items := items[lengths[items] <= remaining_capacity]).size:
        item, items = items[-1], items[:-1]
        pattern[item] = min(available[item], remaining_capacity // lengths[item])
        remaining_capacity -= pattern[item] * lengths[item]
    return pattern
