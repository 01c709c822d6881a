"""Exact exponential smoothing of long series, computed in parallel blocks.

The recurrence ``s = s + weight * (x - s)`` is linear. With ``decay = 1 - weight``, the value at a
block's i-th row is ``decay^i`` times the block's start state, plus a decayed sum of the block's
own inputs. That sum is a running total, and the start states are derived from one summary per
block, so the whole computation uses Spark's native window and aggregate operators.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candleworks.operators.joins import with_non_null_keys
from candleworks.operators.ordered import compute_block_start_states


def with_exponential_averages(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    block: Column,
    averages: Mapping[str, tuple[str, float]],
) -> DataFrame:
    """Add exponential moving averages, specified as ``{output column: (input column, weight)}``.

    Each average is seeded with its key's first input. Blocks must be short enough that ``decay`` to
    the power of their length stays far from underflow: one day of minute rows is safe for weights
    up to 0.2.
    """
    block_keys = [*keys, "_block"]
    block_window = Window.partitionBy(*block_keys).orderBy(order)
    full_block_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    numbered = with_non_null_keys(
        rows.withColumn("_block", block), *block_keys
    ).withColumns(
        {
            "_step": F.row_number().over(block_window),
            "_steps": F.count("*").over(full_block_window),
        }
    )

    def decay_factor(name: str, steps: Column) -> Column:
        return F.pow(1 - averages[name][1], steps)

    remaining_steps = F.expr("_steps - _step")
    block_end_contributions = {
        name: F.col(source) * weight * decay_factor(name, remaining_steps)
        for name, (source, weight) in averages.items()
    }
    summaries = numbered.groupBy(*block_keys).agg(
        F.count("*").alias("_steps"),
        *(
            F.sum(contribution).alias(name)
            for name, contribution in block_end_contributions.items()
        ),
        *(
            F.min_by(source, order).alias(f"first_{name}")
            for name, (source, _) in averages.items()
        ),
    )

    def initial_state(summary: Column) -> Column:
        return F.struct(*(summary[f"first_{name}"].alias(name) for name in averages))

    def update_state(state: Column, summary: Column) -> Column:
        steps = summary["_steps"]
        return F.struct(
            *(
                (state[name] * decay_factor(name, steps) + summary[name]).alias(name)
                for name in averages
            )
        )

    ema_columns = (
        (
            F.col(f"state.{name}") * decay_factor(name, F.col("_step"))
            + F.sum(contribution).over(running_window)
            / decay_factor(name, remaining_steps)
        ).alias(name)
        for name, contribution in block_end_contributions.items()
    )
    start_states = compute_block_start_states(
        summaries, keys, "_block", initial_state, update_state
    )
    return numbered.join(start_states, block_keys).select(*rows.columns, *ema_columns)
