"""Plan the fewest fetch windows needed to cover the gaps in each series.

A greedy algorithm is optimal: start each window at the earliest uncovered missing bucket. Each
window depends on the previous one, but a series can still be planned in parallel blocks because a
block depends only on the *overhang*: how far the previous window extends into it. Each block
computes its end offset for every possible overhang, a scan over the series resolves the actual
overhangs, and each block then generates its own windows.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleworks.functions.times import bucket_start
from candleworks.market import PAGE_SIZE
from candleworks.operators.ordered import compute_block_start_states
from candleworks.schemas import SERIES_KEY
from candleworks.scratch import materialize


def _compute_end_offsets(
    gap_starts: np.ndarray, gap_ends: np.ndarray, page_size: int
) -> np.ndarray:
    """Return the offset of the first bucket after the block's last window, for each overhang."""
    first_free = np.arange(page_size)
    while (unfinished := first_free <= gap_ends[-1]).any():
        gap_index = gap_ends.searchsorted(first_free[unfinished])
        start = np.maximum(gap_starts[gap_index], first_free[unfinished])
        first_free[unfinished] = (
            start + ((gap_ends[gap_index] - start) // page_size + 1) * page_size
        )
    return first_free


def _iter_first_window_starts(
    gap_starts: np.ndarray, gap_ends: np.ndarray, overhang: int, page_size: int
) -> Iterator[int]:
    """Yield the start of the window that covers each gap's first bucket."""
    first_free = overhang
    for gap_start, gap_end in zip(gap_starts.tolist(), gap_ends.tolist()):
        start = gap_start if gap_start >= first_free else first_free - page_size
        first_free = start + ((gap_end - start) // page_size + 1) * page_size
        yield start


def _group_gaps_by_block(gaps: DataFrame, block_size: int) -> DataFrame:
    """Group gaps into one row per block of ``block_size`` buckets, with block-relative bounds."""
    block_starts = F.sequence(
        bucket_start("first", block_size),
        bucket_start("last", block_size),
        F.lit(block_size),
    )
    return (
        gaps.selectExpr(
            *SERIES_KEY,
            "gap_start div granularity AS first",
            "gap_end div granularity AS last",
        )
        .withColumn("block", F.explode(block_starts))
        .groupBy(*SERIES_KEY, "block")
        .agg(
            F.expr("sort_array(collect_list(greatest(first - block, 0))) AS firsts"),
            F.expr(
                f"sort_array(collect_list(least(last - block, {block_size - 1}))) AS lasts"
            ),
        )
    )


def _compute_overhang(first_free: Column, block_start: Column) -> Column:
    return F.greatest(first_free - block_start, F.lit(0)).cast("int")


def _advance_past_block(first_free: Column, summary: Column) -> Column:
    return summary["block"] + F.get(
        summary["finishes"], _compute_overhang(first_free, summary["block"])
    )


def plan_refetch_windows(
    gaps: DataFrame, page_size: int = PAGE_SIZE, pages_per_block: int = 128
) -> DataFrame:
    """Plan the fetch windows that cover ``gaps``. Each ends at the last missing timestamp it covers."""

    @F.pandas_udf("array<bigint>")
    def end_offsets_udf(gap_starts: pd.Series, gap_ends: pd.Series) -> pd.Series:
        return pd.Series(
            [
                _compute_end_offsets(*block, page_size)
                for block in zip(gap_starts, gap_ends)
            ]
        )

    @F.pandas_udf("array<bigint>")
    def first_window_starts_udf(
        gap_starts: pd.Series, gap_ends: pd.Series, overhangs: pd.Series
    ) -> pd.Series:
        block_inputs = zip(gap_starts, gap_ends, overhangs)
        return pd.Series(
            [
                list(_iter_first_window_starts(*block, page_size))
                for block in block_inputs
            ]
        )

    blocks = materialize(
        _group_gaps_by_block(gaps, pages_per_block * page_size).withColumn(
            "finishes", end_offsets_udf("firsts", "lasts")
        )
    )
    start_states = compute_block_start_states(
        blocks.drop("firsts", "lasts"),
        SERIES_KEY,
        "block",
        lambda summary: summary["block"],
        _advance_past_block,
    )
    overhang = _compute_overhang(F.col("state"), F.col("block"))
    gap_windows = (
        blocks.join(start_states, [*SERIES_KEY, "block"])
        .withColumn("origins", first_window_starts_udf("firsts", "lasts", overhang))
        .selectExpr(*SERIES_KEY, "block", "inline(arrays_zip(firsts, lasts, origins))")
        .withColumn("start", F.expr(f"explode(sequence(origins, lasts, {page_size}))"))
        .withColumn("end", F.expr(f"least(start + {page_size - 1}, lasts)"))
    )
    return gap_windows.groupBy(
        *SERIES_KEY, F.expr("(block + start) * granularity AS window_start")
    ).agg(
        F.expr("max((block + end) * granularity) AS window_end"),
        F.expr("sum(end - greatest(start, firsts) + 1) AS n_missing"),
    )
