"""Test blockwise window operators against native windows and reference loops across block sizes."""

import random

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from candleworks.functions.times import bucket_start
from candleworks.operators.ordered import (
    WindowFrame,
    WindowAggregate,
    compute_block_start_states,
    has_oversized_block,
    with_balanced_blocks,
    with_bounded_window,
    with_running_aggregates,
    with_trailing_aggregates,
)
from candleworks.operators.smoothing import with_exponential_averages
from tests.comparison import collect_sorted_rows, to_pandas
from tests.settings import overridden

SCHEMA = "key string, position bigint, value bigint"
FRAME_BOUNDS = {
    WindowFrame.BEFORE: (Window.unboundedPreceding, -1),
    WindowFrame.THROUGH: (Window.unboundedPreceding, 0),
    WindowFrame.AFTER: (1, Window.unboundedFollowing),
    WindowFrame.ALL: (Window.unboundedPreceding, Window.unboundedFollowing),
}


def full_partition_window():
    return Window.partitionBy("key").orderBy("position")


@pytest.fixture(scope="module")
def points():
    """Return rows for a dense key, a sparse key and a single-row key."""
    rng = random.Random(3)
    return [
        (key, position, rng.choice([None, None, *range(-3, 9)]))
        for key, size in (("dense", 300), ("sparse", 25), ("single", 1))
        for position in rng.sample(range(-200, 200), size)
    ]


@pytest.mark.parametrize("width", [1, 17, 1000])
def test_running_aggregates_match_native_windows(frame, points, width):
    df = frame(SCHEMA, points)
    aggregates = {
        f"{agg_func}_{window_frame.name}": WindowAggregate(
            agg_func, "value", window_frame
        )
        for agg_func in ("sum", "min", "max")
        for window_frame in WindowFrame
    }
    expected_columns = {
        name: agg.of("value").over(
            full_partition_window().rowsBetween(*FRAME_BOUNDS[agg.frame])
        )
        for name, agg in aggregates.items()
    }
    blockwise_df = with_running_aggregates(
        df, ["key"], ["position"], bucket_start("position", width), **aggregates
    )
    assert collect_sorted_rows(blockwise_df) == collect_sorted_rows(
        df.withColumns(expected_columns)
    )


@pytest.mark.parametrize("width", [1, 9, 40])
@pytest.mark.parametrize(("before", "after"), [(1, 0), (0, 1), (5, 2)])
def test_bounded_window_matches_native_window(frame, points, width, before, after):
    def build_columns(window):
        return {
            "seen": F.collect_list("position").over(window.rowsBetween(-before, after))
        }

    df = frame(SCHEMA, points)
    block = bucket_start("position", width)
    blockwise_df = with_bounded_window(
        df, ["key"], "position", block, build_columns, before, after
    )
    assert collect_sorted_rows(blockwise_df) == collect_sorted_rows(
        df.withColumns(build_columns(full_partition_window()))
    )


@pytest.mark.parametrize("span", [1, 7, 150])
def test_trailing_aggregates_match_sliding_window_with_ties(frame, points, span):
    df = frame(SCHEMA, points + points[:50])
    aggregates = {
        agg_func: WindowAggregate(agg_func, "value")
        for agg_func in ("sum", "min", "max")
    }
    sliding_window = full_partition_window().rangeBetween(1 - span, 0)
    expected_df = df.withColumns(
        {name: agg.of("value").over(sliding_window) for name, agg in aggregates.items()}
    )
    assert collect_sorted_rows(
        with_trailing_aggregates(df, ["key"], "position", span, **aggregates)
    ) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("width", [1, 30, 1000])
def test_exponential_averages_match_pandas_ewm(frame, points, width):
    series = [(key, position, 10.0 ** (value or 0)) for key, position, value in points]
    df = frame("key string, position bigint, value double", series)
    ema_specs = {"slow": ("value", 0.01), "fast": ("value", 0.2)}
    smoothed_df = with_exponential_averages(
        df, ["key"], "position", bucket_start("position", width), ema_specs
    )
    for _, group in to_pandas(smoothed_df).sort_values("position").groupby("key"):
        for name, (_, alpha) in ema_specs.items():
            expected = group["value"].ewm(alpha=alpha, adjust=False).mean()
            pd.testing.assert_series_equal(
                group[name], expected, check_names=False, rtol=1e-12
            )


def test_block_start_states_match_sequential_fold_for_any_block_count(frame):
    def update_state(state, summary):
        return (state * 31 + summary["value"]) % 1_000_003

    summaries, expected = [], []
    for n_blocks in (1, 2, 31, 32, 33, 64, 65, 20_000):
        state = 7
        for block in range(n_blocks):
            summaries.append((f"of {n_blocks}", block, 7 + block**2))
            expected.append((f"of {n_blocks}", block, state))
            state = update_state(state, {"value": 7 + block**2})
    df = frame(SCHEMA, summaries[::-1])
    states_df = compute_block_start_states(
        df, ["key"], "position", lambda first: first["value"], update_state
    )
    assert collect_sorted_rows(states_df) == sorted(expected)


def test_balanced_blocks_split_skewed_key(spark, frame, points):
    df = frame(SCHEMA, points)
    assert has_oversized_block(df, ["key"], F.lit(0), limit=299)
    assert not has_oversized_block(df, ["key"], F.lit(0), limit=300)
    with overridden(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        balanced = to_pandas(with_balanced_blocks(df, ["key"], ["position"]))
    assert balanced.sort_values(["key", "position"])["block"].is_monotonic_increasing
    assert balanced["block"].value_counts().max() < len(points) / 2
