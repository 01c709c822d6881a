"""Gaps, unions and overlaps of integer intervals with inclusive ``start`` and ``end`` columns.

All operations use sweep-line algorithms. Intervals are never exploded into individual points or
compared pairwise, so the cost depends only on the number of intervals.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleworks.functions.times import bucket_start
from candleworks.operators.ordered import (
    WindowFrame,
    WindowAggregate,
    with_bounded_window,
    with_running_aggregates,
)
from candleworks.scratch import materialize

# Input is first aggregated to one row per point, so this also bounds the row count of a block.
_BLOCK_POINTS = 1 << 20


def find_sequence_gaps(
    points: DataFrame,
    keys: Sequence[str],
    position: str,
    step: Column,
    steps_per_block: int,
) -> DataFrame:
    """Find gaps between distinct positions that should be ``step`` apart.

    Returns the row after each gap, with the gap's ``start``, ``end`` and ``n_missing`` added.
    """
    points_with_gap_start = with_bounded_window(
        points,
        keys,
        position,
        bucket_start(position, step.cast("bigint") * steps_per_block),
        lambda window: {"start": F.lag(position).over(window) + step},
        before=1,
    )
    position_col = F.col(position)
    return points_with_gap_start.filter(F.col("start") < position_col).withColumns(
        {
            "end": position_col - step,
            "n_missing": F.call_function("div", position_col - F.col("start"), step),
        }
    )


def _with_max_prior_end(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per start, with ``reach``: the maximum end of intervals that start earlier."""
    starts = intervals.groupBy(*keys, "start").agg(
        F.max("end").alias("end"), F.count("*").alias("n_intervals")
    )
    block = bucket_start("start", _BLOCK_POINTS)
    max_prior_end = WindowAggregate("max", "end", WindowFrame.BEFORE)
    return materialize(
        with_running_aggregates(starts, keys, ["start"], block, reach=max_prior_end)
    )


def merge_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent intervals. Returns keys, start, end and ``n_intervals``."""
    new_span_start = F.expr(
        "CASE WHEN reach IS NULL OR start - 1 > reach THEN start END"
    )
    intervals_with_span = with_running_aggregates(
        _with_max_prior_end(intervals, keys),
        keys,
        ["start"],
        bucket_start("start", _BLOCK_POINTS),
        span=WindowAggregate("max", new_span_start),
    )
    return intervals_with_span.groupBy(*keys, F.col("span").alias("start")).agg(
        F.max("end").alias("end"), F.sum("n_intervals").alias("n_intervals")
    )


def with_covered_length(
    targets: DataFrame, covering_intervals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``n_covered`` to each target: the number of its points within ``covering_intervals``.

    A single sweep computes cumulative coverage at every target boundary, and ``n_covered`` is the
    difference between a target's two boundaries. Targets must be distinct rows.
    """
    trimmed_start = "greatest(start, reach + 1)"
    disjoint_intervals = (
        _with_max_prior_end(covering_intervals, keys)
        .filter("reach IS NULL OR end > reach")
        .selectExpr(
            *keys,
            f"{trimmed_start} AS point",
            "end",
            f"end - {trimmed_start} + 1 AS length",
        )
    )
    boundaries = targets.selectExpr(
        "*", "stack(2, start - 1, -1, end, 1) AS (point, sign)"
    )
    points = materialize(
        disjoint_intervals.unionByName(
            boundaries.select(*keys, "point"), allowMissingColumns=True
        )
        .groupBy(*keys, "point")
        .agg(F.max("end").alias("end"), F.max("length").alias("length"))
    )
    cumulative_coverage = with_running_aggregates(
        points,
        keys,
        ["point"],
        bucket_start("point", _BLOCK_POINTS),
        begun=WindowAggregate("sum", "length"),
        reach=WindowAggregate("max", "end"),
    ).selectExpr(
        *keys, "point", "coalesce(begun - greatest(reach - point, 0), 0) AS covered"
    )
    return (
        boundaries.join(cumulative_coverage, [*keys, "point"])
        .groupBy(*targets.columns)
        .agg(F.expr("sum(sign * covered) AS n_covered"))
    )


def subtract_intervals(
    included: DataFrame, excluded: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the maximal intervals covered by ``included`` but not by ``excluded``."""

    def to_boundary_events(intervals: DataFrame, delta_column: str) -> DataFrame:
        events_expr = f"stack(2, start, 1, coalesce(try_add(end, 1), end), -1) AS (point, {delta_column})"
        return intervals.selectExpr(*keys, events_expr)

    deltas = materialize(
        to_boundary_events(included, "wants")
        .unionByName(to_boundary_events(excluded, "takes"), allowMissingColumns=True)
        .groupBy(*keys, "point")
        .agg(
            *(
                F.expr(f"coalesce(sum({name}), 0) AS {name}")
                for name in ("wants", "takes")
            )
        )
    )
    block = bucket_start("point", _BLOCK_POINTS)
    active_counts = {
        "n_wanted": WindowAggregate("sum", "wants"),
        "n_taken": WindowAggregate("sum", "takes"),
    }
    transitions = (
        with_running_aggregates(deltas, keys, ["point"], block, **active_counts)
        .withColumn("is_open", F.expr("n_wanted > 0 AND n_taken = 0"))
        .filter("is_open != (n_wanted > wants AND n_taken = takes)")
    )
    transitions_with_end = with_bounded_window(
        materialize(transitions.select(*keys, "point", "is_open")),
        keys,
        "point",
        block,
        lambda window: {"end": F.lead("point").over(window) - 1},
        after=1,
    )
    return transitions_with_end.filter("is_open").selectExpr(
        *keys, "point AS start", "end"
    )
