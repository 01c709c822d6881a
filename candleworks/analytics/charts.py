"""Downsampling of price series for charts."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleworks.functions.times import bucket_start
from candleworks.market import DAY
from candleworks.operators.joins import repartition_across_cores

# Blocks are downsampled independently, at the cost of keeping both endpoints of each block.
_BLOCK_SECONDS = 64 * DAY

_INITIAL_LOOKAHEAD = 64


def _find_reachable_points(
    times: np.ndarray, closes: np.ndarray, anchor: int, tolerance: float
) -> np.ndarray:
    """Return the indices of later points that a single segment from ``anchor`` can reach.

    A segment must pass within ``tolerance`` of every intermediate point, so each point narrows the
    range of feasible slopes. The lookahead grows until that range is empty or the series ends.
    """
    lookahead = _INITIAL_LOOKAHEAD
    while True:
        window = slice(anchor + 1, anchor + 1 + lookahead)
        elapsed = times[window] - times[anchor]
        slopes = (closes[window] - closes[anchor]) / elapsed
        slope_tolerance = closes[window] * tolerance / elapsed
        min_slope = np.maximum.accumulate(slopes - slope_tolerance)
        max_slope = np.minimum.accumulate(slopes + slope_tolerance)
        if min_slope[-1] > max_slope[-1] or window.stop >= len(times):
            return (
                anchor
                + 1
                + np.flatnonzero((min_slope <= slopes) & (slopes <= max_slope))
            )
        lookahead *= 4


def _select_points(
    times: np.ndarray, closes: np.ndarray, tolerance: float, beam_width: int
) -> list[int]:
    """Beam search for a path with few segments from the first point to the last."""
    predecessors = np.full(len(times), -1)
    frontier = [0]
    while frontier[-1] < len(times) - 1:
        candidates = []
        for anchor in frontier:
            targets = _find_reachable_points(times, closes, anchor, tolerance)
            targets = targets[predecessors[targets] < 0]
            predecessors[targets] = anchor
            candidates += targets[-beam_width:].tolist()
        frontier = sorted(candidates)[-beam_width:]
    path = [len(times) - 1]
    while path[-1] > 0:
        path.append(int(predecessors[path[-1]]))
    return path[::-1]


def downsample_closes(
    minutes: DataFrame, tolerance: float = 0.01, beam: int = 4
) -> DataFrame:
    """Downsample closes so that linear interpolation is within ``tolerance`` of each dropped close.

    ``beam`` is the beam width: the number of furthest points expanded at each search step. A wider
    beam keeps slightly fewer closes; a width of four is within about 1% of the minimum.
    """
    # The margin keeps floating-point error from pushing a borderline point over the tolerance.
    effective_tolerance = tolerance * (1 - 1e-9)

    @F.pandas_udf("array<int>")
    def select_points_udf(times: pd.Series, closes: pd.Series) -> pd.Series:
        return pd.Series(
            [
                _select_points(*series, effective_tolerance, beam)
                for series in zip(times, closes)
            ]
        )

    points = minutes.select(
        "symbol", "time", "close", bucket_start("time", _BLOCK_SECONDS).alias("block")
    )
    return (
        repartition_across_cores(points, "symbol", "block")
        .groupBy("symbol", "block")
        .agg(F.expr("sort_array(collect_list(struct(time, close))) AS points"))
        .withColumn("kept", select_points_udf("points.time", "points.close"))
        .selectExpr("symbol", "inline(transform(kept, place -> points[place]))")
    )
