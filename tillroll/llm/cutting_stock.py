"""Solve the cutting-stock problem on a length histogram using column generation (Gilmore and Gomory, 1961).

A pattern is a list of lengths that fit into one sequence. A linear program chooses how often to use
each pattern, and a knapsack over its dual prices finds the next improving pattern. The running time
depends only on the capacity, not on the number of pieces in the histogram.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np

Pattern = tuple[int, ...]

# Lengths are rounded up to at most this many distinct sizes for the linear program.
_SIZES = 256
_MAX_PIVOTS_PER_SIZE = 40
_OPTIMALITY_TOLERANCE = 1e-4


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> Counter[Pattern]:
    """Return pattern counts that pack all pieces into a near-minimal number of sequences."""
    bucket_width = math.ceil(capacity / _SIZES)
    remaining = Counter(histogram)
    lengths_by_size: dict[int, list[int]] = {}
    for length in sorted(remaining):
        lengths_by_size.setdefault(
            min(math.ceil(length / bucket_width), capacity // bucket_width), []
        ).append(length)
    sizes = np.array(list(lengths_by_size), np.int64)
    demand = np.array(
        [sum(map(remaining.get, lengths)) for lengths in lengths_by_size.values()],
        np.int64,
    )

    plan: Counter[Pattern] = Counter()
    for size_counts, copies in _round_solution(
        *solve_relaxation(sizes, demand, capacity // bucket_width), demand
    ):
        lengths_by_slot = [
            lengths_by_size[size]
            for size in np.repeat(sizes, size_counts)[::-1].tolist()
        ]
        plan.update(dict(_restore_true_lengths(lengths_by_slot, copies, remaining)))
    plan.update(dict(_first_fit_decreasing(remaining, capacity)))
    return plan


def solve_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return patterns (rows of counts per size) and fractional usage counts that meet the demand exactly.

    Solves the LP relaxation with the revised simplex method, starting from one single-size pattern per size.
    Every iterate is feasible, so it can stop once no pattern's reduced cost is significantly negative.
    """
    patterns = np.diag(capacity // sizes)
    basis_inverse = np.diag(1 / (capacity // sizes))
    usage = basis_inverse @ demand
    lower_bound = sizes @ demand.astype(float) / capacity
    for _ in range(_MAX_PIVOTS_PER_SIZE * len(sizes)):
        best_value, pattern = find_best_pattern(
            sizes, basis_inverse.sum(axis=0), capacity
        )
        if min(best_value, usage.sum() / lower_bound) <= 1 + _OPTIMALITY_TOLERANCE:
            break
        direction = basis_inverse @ pattern
        candidate_rows = np.flatnonzero(direction > 1e-7)
        leaving_row = candidate_rows[
            np.argmin(usage[candidate_rows] / direction[candidate_rows])
        ]
        pivot_row = basis_inverse[leaving_row] / direction[leaving_row]
        basis_inverse -= np.outer(direction, pivot_row)
        basis_inverse[leaving_row], patterns[leaving_row] = pivot_row, pattern
        usage = np.maximum(basis_inverse @ demand, 0)
    return patterns, usage


def find_best_pattern(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> tuple[float, np.ndarray]:
    """Solve the unbounded knapsack by dynamic programming, returning the best value and its counts per size."""
    price_by_size = np.zeros(capacity + 1)
    price_by_size[sizes] = np.maximum(prices, 0)
    best_values = np.zeros(capacity + 1)
    last_size = [0] * (capacity + 1)
    for space in range(1, capacity + 1):
        candidate_values = price_by_size[space:0:-1] + best_values[:space]
        remainder = int(candidate_values.argmax())
        best_values[space], last_size[space] = (
            candidate_values[remainder],
            space - remainder,
        )
    counts = np.zeros(capacity + 1, np.int64)
    space = capacity
    while space:
        counts[last_size[space]] += price_by_size[last_size[space]] > 0
        space -= last_size[space]
    return best_values[capacity], counts[sizes]


def _round_solution(
    patterns: np.ndarray, usage: np.ndarray, demand: np.ndarray
) -> Iterator[tuple[np.ndarray, int]]:
    """Round usage counts down, then round up by largest fractional part where the remaining demand allows."""
    remaining = demand.copy()
    candidates = [
        *enumerate(usage.astype(np.int64)),
        *((i, 1) for i in np.argsort(-(usage % 1), kind="stable")),
    ]
    for pattern_index, max_copies in candidates:
        pattern = patterns[pattern_index]
        if copies := int(
            min(max_copies, (remaining[pattern > 0] // pattern[pattern > 0]).min())
        ):
            remaining -= copies * pattern
            yield pattern, copies


def _restore_true_lengths(
    lengths_by_slot: list[list[int]], copies: int, remaining: Counter[int]
) -> Iterator[tuple[Pattern, int]]:
    """Assign an original length to each slot of a rounded pattern and subtract the pieces from ``remaining``."""
    while copies:
        length_counts: Counter[int] = Counter()
        for lengths in lengths_by_slot:
            length_counts[
                next(
                    length
                    for length in lengths
                    if remaining[length] > length_counts[length]
                )
            ] += 1
        pattern, applied_copies = _apply_pattern(length_counts, remaining, copies)
        copies -= applied_copies
        yield pattern, applied_copies


def _first_fit_decreasing(
    remaining: Counter[int], capacity: int
) -> Iterator[tuple[Pattern, int]]:
    """Pack the few pieces remaining after rounding using first-fit decreasing."""
    while lengths := sorted(+remaining, reverse=True):
        length_counts, free_space = Counter(), capacity
        for length in lengths:
            length_counts[length] = min(remaining[length], free_space // length)
            free_space -= length_counts[length] * length
        yield _apply_pattern(+length_counts, remaining, math.inf)


def _apply_pattern(
    length_counts: Counter[int], remaining: Counter[int], max_copies: float
) -> tuple[Pattern, int]:
    """Subtract a pattern from ``remaining`` up to ``max_copies`` times, returning it and the number of copies."""
    copies = min(
        max_copies,
        *(remaining[length] // count for length, count in length_counts.items()),
    )
    remaining.subtract(
        {length: copies * count for length, count in length_counts.items()}
    )
    return tuple(sorted(length_counts.elements(), reverse=True)), copies
