"""NumPy helpers for sorting and counting rows of non-negative integers within a task."""

from itertools import accumulate

import numpy as np


def dense_ranks(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and the zero-based dense rank of each input value."""
    if values.max(initial=0) > 4 * len(values):
        return np.unique(values, return_inverse=True)
    is_present = np.bincount(values) > 0
    return np.flatnonzero(is_present), (np.cumsum(is_present) - 1).take(values)


def sort_rows(*columns: np.ndarray) -> list[np.ndarray]:
    """Return the columns with their rows in ascending lexicographic order.

    Rows that fit in one int64 are bit-packed and sorted directly, which is many times faster than
    an indirect sort.
    """
    widths = [int(column.max(initial=0)).bit_length() for column in columns]
    if sum(widths) > 63:
        order = np.lexsort(columns[::-1])
        return [column[order].astype(np.int64) for column in columns]
    packed = np.zeros(len(columns[0]), np.int64)
    for column, width in zip(columns, widths):
        packed <<= width
        packed |= column
    packed.sort()
    shifts = (sum(widths) - bits_used for bits_used in accumulate(widths))
    return [packed >> shift & (1 << width) - 1 for shift, width in zip(shifts, widths)]


def count_by_key(
    *columns: np.ndarray, weights: np.ndarray | None = None
) -> list[np.ndarray]:
    """Return the sorted distinct rows as columns, followed by each row's count or total weight."""
    if weights is None:
        sorted_columns = sort_rows(*columns)
    else:
        *sorted_columns, weights = sort_rows(*columns, weights)
    is_first = np.zeros(len(sorted_columns[0]), bool)
    is_first[:1] = True
    for column in sorted_columns:
        is_first[1:] |= column[1:] != column[:-1]
    group_starts = np.flatnonzero(is_first)
    if weights is None:
        totals = np.diff(group_starts, append=len(is_first))
    else:
        totals = np.add.reduceat(weights, group_starts)
    return [*(column[group_starts] for column in sorted_columns), totals]
