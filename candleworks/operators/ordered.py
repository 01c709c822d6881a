"""Skew-resistant window computations that spread each key's rows across tasks.

``Window.partitionBy("symbol")`` turns the largest symbol into a straggler task. These operators
split each key's ordered rows into *blocks*, process the blocks in parallel, and propagate only a
small summary from each block to the others. The results match those of a regular window.

A block is any expression that is non-decreasing in the sort order, such as a timestamp's day. Keys,
blocks and ordering columns must not be null, and the order must be unique within a key.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from enum import Enum, auto
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from candleworks.functions.columns import ColumnOrName, as_column
from candleworks.functions.times import bucket_start
from candleworks.operators.joins import with_non_null_keys
from candleworks.scratch import materialize

# Maximum number of rows that a single task can sort efficiently.
BLOCK_ROW_LIMIT = 250_000

# Number of blocks per group when scanning the states of a recurrence.
_BLOCKS_PER_GROUP = 32


class WindowFrame(Enum):
    """The rows of a key that an aggregate covers, relative to the current row."""

    BEFORE = auto()
    THROUGH = auto()
    AFTER = auto()
    ALL = auto()

    def window(self, keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
        """Build the window specification for this frame."""
        window = Window.partitionBy(*keys)
        if self is WindowFrame.ALL:
            return window
        # Spark recomputes a frame that ends at the last row for every row, so AFTER reverses
        # the order and looks back instead.
        direction = F.desc if self is WindowFrame.AFTER else F.asc
        frame_end = 0 if self is WindowFrame.THROUGH else -1
        return window.orderBy(*map(direction, order)).rowsBetween(
            Window.unboundedPreceding, frame_end
        )


@dataclass(frozen=True, eq=False)
class WindowAggregate:
    """A sum, minimum or maximum of ``value``. Ignores nulls and returns null for an empty frame."""

    kind: Literal["sum", "min", "max"]
    value: ColumnOrName
    frame: WindowFrame = WindowFrame.THROUGH

    def of(self, value: ColumnOrName) -> Column:
        """Apply the aggregate function to ``value``."""
        return {"sum": F.sum, "min": F.min, "max": F.max}[self.kind](value)

    def merge(self, left: Column, right: Column) -> Column:
        """Merge the partial aggregates of two disjoint sets of rows."""
        if self.kind == "sum":
            return F.coalesce(left + right, left, right)
        return (F.least if self.kind == "min" else F.greatest)(left, right)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: ColumnOrName,
    **aggregates: WindowAggregate,
) -> DataFrame:
    """Add running aggregates per key.

    Each row's aggregate within its block is merged with that of the other blocks in its frame.
    The join and the window share one shuffle on key and block.
    """
    block_keys = [*keys, "_block"]
    block_rows = with_non_null_keys(
        rows.withColumn("_block", as_column(block)), *block_keys
    )
    summaries = block_rows.groupBy(*block_keys).agg(
        *(agg.of(agg.value).alias(name) for name, agg in aggregates.items())
    )
    carry_columns, result_columns = [], []
    for name, agg in aggregates.items():
        cross_block_frame = (
            WindowFrame.BEFORE if agg.frame is WindowFrame.THROUGH else agg.frame
        )
        carry = agg.of(name).over(cross_block_frame.window(keys, ["_block"]))
        carry_columns.append(carry.alias(f"_carried_{name}"))
        result = F.col(f"_carried_{name}")
        if agg.frame is not WindowFrame.ALL:
            within_block = agg.of(agg.value).over(agg.frame.window(block_keys, order))
            result = agg.merge(result, within_block)
        result_columns.append(result.alias(name))
    return block_rows.join(
        summaries.select(*block_keys, *carry_columns), block_keys
    ).select(*rows.columns, *result_columns)


def with_bounded_window(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    block: Column,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    before: int = 0,
    after: int = 0,
) -> DataFrame:
    """Add window columns that look at most ``before`` rows back and ``after`` rows ahead.

    ``build_columns`` receives an ordered window and returns the new columns. Interior rows are
    computed within their block. Only the first and last ``before + after`` rows of each block enter
    a window that spans the key, regardless of how sparse or far apart the blocks are.
    """
    block_window = Window.partitionBy(*keys, "_block").orderBy(order)
    full_block_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    row_number = F.row_number().over(block_window)
    numbered = rows.withColumn("_block", block).withColumns(
        {
            "_preceding": row_number - 1,
            "_following": F.count("*").over(full_block_window) - row_number,
        }
    )
    is_interior = F.expr(f"_preceding >= {before} AND _following >= {after}")
    interior_rows = numbered.withColumns(dict(build_columns(block_window))).filter(
        is_interior
    )
    boundary_rows = (
        numbered.filter(f"least(_preceding, _following) < {before + after}")
        .withColumns(dict(build_columns(Window.partitionBy(*keys).orderBy(order))))
        .filter(~is_interior)
    )
    return interior_rows.unionByName(boundary_rows).drop(
        "_block", "_preceding", "_following"
    )


def with_trailing_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    position: str,
    span: int,
    **aggregates: WindowAggregate,
) -> DataFrame:
    """Add aggregates over the rows whose ``position`` lies in ``(position - span, position]``.

    Spark re-aggregates a sliding frame for every row. Bucketing positions by ``span`` turns each
    frame into a prefix of the current bucket plus a suffix of the previous one. Both take constant
    time per row, regardless of the frame size. Duplicate positions are allowed.
    """
    current_bucket = bucket_start(position, span)
    replicated = rows.select(
        "*",
        F.pmod(position, span).alias("_offset"),
        F.expr("explode(array(true, false)) AS _own"),
    ).withColumn(
        "_cell", F.when(F.col("_own"), current_bucket).otherwise(current_bucket + span)
    )
    bucket_window = Window.partitionBy(*keys, "_cell")
    prefix_window = bucket_window.orderBy("_offset").rangeBetween(
        Window.unboundedPreceding, 0
    )
    suffix_window = bucket_window.orderBy(F.desc("_offset")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    is_original = F.col("_own")
    is_replica = ~F.col("_own")
    result_columns = {
        name: agg.merge(
            agg.of(F.when(is_replica, as_column(agg.value))).over(suffix_window),
            agg.of(F.when(is_original, as_column(agg.value))).over(prefix_window),
        )
        for name, agg in aggregates.items()
    }
    return (
        replicated.withColumns(result_columns)
        .filter(is_original)
        .drop("_offset", "_own", "_cell")
    )


def compute_block_start_states(
    summaries: DataFrame,
    keys: Sequence[str],
    block: str,
    initial_state: Callable[[Column], Column],
    update_state: Callable[[Column, Column], Column],
) -> DataFrame:
    """Compute a recurrence's ``state`` at the start of each block, from one summary row per block.

    ``initial_state`` maps a key's first summary to the starting state, and ``update_state`` maps a
    state and a block's summary to the state after that block. Returns keys, block and state.

    A scan copies its array of states at every step, so each key's blocks are split into groups.
    One pass computes only each group's start state, and a second scans the blocks within a group.
    """
    summary_columns = [name for name in summaries.columns if name not in (*keys, block)]
    summaries_by_key = summaries.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct(block, *summary_columns))).alias("chain")
    )
    groups_expr = f"transform(sequence(1, size(chain), {_BLOCKS_PER_GROUP}), n -> slice(chain, n, {_BLOCKS_PER_GROUP}))"
    group_start_states = _scan_states(
        "leg",
        initial_state(F.get("chain", 0)),
        lambda state, group: F.aggregate(group, state, update_state),
    )
    return (
        summaries_by_key.withColumn("leg", F.expr(groups_expr))
        .withColumn("entry", group_start_states)
        .select(*keys, F.inline(F.arrays_zip("leg", "entry")))
        .withColumn("state", _scan_states("leg", F.col("entry"), update_state))
        .select(*keys, f"leg.{block}", "state")
        .select(*keys, F.inline(F.arrays_zip(block, "state")))
    )


def _scan_states(
    steps: str, start_state: Column, update_state: Callable[[Column, Column], Column]
) -> Column:
    """Return the state before each element of the non-empty ``steps`` array (an exclusive scan)."""
    return F.aggregate(
        F.slice(steps, 1, F.size(steps) - 1),
        F.array(start_state),
        lambda acc, step: F.concat(
            acc, F.array(update_state(F.element_at(acc, -1), step))
        ),
    )


def has_oversized_block(
    rows: DataFrame, keys: Sequence[str], block: Column, limit: int = BLOCK_ROW_LIMIT
) -> bool:
    """Check whether any block has more than ``limit`` rows. Triggers a small count job."""
    block_sizes = rows.groupBy(*keys, block.alias("_block")).count()
    return block_sizes.filter(F.col("count") > limit).count() > 0


def with_balanced_blocks(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add a ``block`` column that range-partitions the ordered rows into blocks of similar size.

    Use this when row density has no upper bound. The range boundaries come from a random sample,
    so the result is checkpointed to give every consumer the same blocks.
    """
    partitioned = rows.repartitionByRange(*keys, *order)
    return materialize(partitioned.withColumn("block", F.spark_partition_id()))
