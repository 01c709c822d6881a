"""Tests that compare the sweep-line interval operators with equivalent operations on integer sets."""

import random
from itertools import groupby

import pytest

from candleworks.operators import intervals
from tests.comparison import collect_sorted_rows

SCHEMA = "key int, start bigint, end bigint"
KEYS = range(6)


@pytest.fixture(autouse=True)
def tiny_blocks(monkeypatch):
    monkeypatch.setattr(intervals, "_BLOCK_POINTS", 8)


def random_intervals(seed):
    rng = random.Random(seed)
    starts = [
        (key, rng.randrange(-60, 60)) for key in KEYS for _ in range(rng.randrange(25))
    ]
    return [
        (key, start, start + rng.choice([0, 0, 1, 3, 7, 30])) for key, start in starts
    ]


def covered_points(interval_rows, key):
    return {
        point
        for k, start, end in interval_rows
        if k == key
        for point in range(start, end + 1)
    }


def consecutive_runs(key, points):
    for _, run in groupby(enumerate(sorted(points)), lambda pair: pair[1] - pair[0]):
        run = [point for _, point in run]
        yield key, run[0], run[-1]


def test_merge_intervals_returns_consecutive_runs(frame):
    interval_rows = random_intervals(1)
    expected = [
        (
            key,
            first,
            last,
            sum(k == key and first <= start <= last for k, start, _ in interval_rows),
        )
        for key in KEYS
        for _, first, last in consecutive_runs(key, covered_points(interval_rows, key))
    ]
    assert (
        collect_sorted_rows(
            intervals.merge_intervals(frame(SCHEMA, interval_rows), ["key"])
        )
        == expected
    )


def test_covered_length_counts_each_point_once(frame):
    target_rows = sorted({*random_intervals(2), (99, 0, 5)})
    covering_rows = random_intervals(3)
    expected = [
        (
            key,
            start,
            end,
            len(covered_points(covering_rows, key) & set(range(start, end + 1))),
        )
        for key, start, end in target_rows
    ]
    result_df = intervals.with_covered_length(
        frame(SCHEMA, target_rows), frame(SCHEMA, covering_rows), ["key"]
    )
    assert collect_sorted_rows(result_df) == expected


def test_subtract_intervals_returns_set_difference(frame):
    left_rows = random_intervals(4)
    right_rows = random_intervals(5)
    expected = [
        run
        for k in KEYS
        for run in consecutive_runs(
            k, covered_points(left_rows, k) - covered_points(right_rows, k)
        )
    ]
    result_df = intervals.subtract_intervals(
        frame(SCHEMA, left_rows), frame(SCHEMA, right_rows), ["key"]
    )
    assert collect_sorted_rows(result_df) == expected
