"""Triple-barrier exits (stop-loss, target or time limit) for a long entry at every minute close."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candleworks.functions.times import bucket_number
from candleworks.market import DAY
from candleworks.schemas import PRICE_COLUMNS

# A symbol's entries are processed in blocks of this duration, or of the time limit if longer.
BLOCK_SECONDS = 16 * DAY

_OUTCOMES = pa.array(["stop", "target", "timeout", "open"])
_EXITS = (
    "symbol string, time bigint, entry_price double, outcome string, exit_time bigint, "
    "exit_price double"
)


def _find_first_at_most(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Return the first index in each range with a value at most its threshold, or the range's stop.

    Uses vectorized binary lifting over a sparse table of range minima: all searches advance by
    decreasing powers of two, skipping spans whose minimum exceeds the threshold.
    """
    sparse_table = [np.append(values, -np.inf)]
    while (span := 1 << len(sparse_table) - 1) * 2 <= (stops - starts).max():
        sparse_table.append(
            np.minimum(sparse_table[-1], np.roll(sparse_table[-1], -span))
        )
    indices = starts.copy()
    for power, range_minima in reversed(list(enumerate(sparse_table))):
        indices += (range_minima[indices] > thresholds) << power
    return np.minimum(indices, stops)


def barrier_exits(
    minutes: DataFrame, stop: float = 0.98, target: float = 1.04, time_limit: int = DAY
) -> DataFrame:
    """Simulate an entry at every close and find its ``outcome``, ``exit_time`` and ``exit_price``.

    The exit is the first later candle within ``time_limit`` seconds whose low reaches ``stop``
    times the entry price or whose high reaches ``target`` times it. A candle that does both is a
    ``stop``, at its open if that is already lower. Otherwise the position ends in a ``timeout`` at
    the last close by the deadline, or is still ``open`` if the symbol's candles end before that.

    Entries are not joined to later candles; each lookup is logarithmic in the number of candles.
    Each group holds one time block of a symbol, plus a ``time_limit`` overlap with the next block.
    """
    if not 0 <= stop < 1 < target or time_limit < 0:
        raise ValueError(
            "The stop must be below 1, the target above, and the limit not negative."
        )
    block_seconds = max(BLOCK_SECONDS, time_limit)

    def simulate_exits(candles: pa.Table, bounds_table: pa.Table) -> pa.Table:
        if not len(bounds_table):
            return pa.table({})
        (bounds,), candles = bounds_table.to_pylist(), candles.sort_by("time")
        time, low, high, open_price, close = (
            candles[name].to_numpy() for name in ("time", *PRICE_COLUMNS)
        )
        n_entries = time.searchsorted(bounds["last_entry"], "right")
        entry_price = close[:n_entries]
        deadline = time[:n_entries] + time_limit
        starts = np.arange(n_entries) + 1
        stops = time.searchsorted(deadline, "right")
        stop_loss_idx = _find_first_at_most(low, starts, stops, entry_price * stop)
        target_idx = _find_first_at_most(-high, starts, stops, -(entry_price * target))
        exit_idx = np.minimum(np.minimum(stop_loss_idx, target_idx), stops - 1)
        exit_conditions = [
            exit_idx == stop_loss_idx,
            exit_idx == target_idx,
            deadline <= bounds["last_time"],
        ]
        exit_prices = [
            np.minimum(entry_price * stop, open_price[exit_idx]),
            entry_price * target,
            close[exit_idx],
        ]
        is_open = ~np.any(exit_conditions, axis=0)
        return pa.table(
            {
                "symbol": candles["symbol"][:n_entries],
                "time": time[:n_entries],
                "entry_price": entry_price,
                "outcome": _OUTCOMES.take(
                    np.argmax([*exit_conditions, is_open], axis=0)
                ),
                "exit_time": pa.array(time[exit_idx], mask=is_open),
                "exit_price": pa.array(
                    np.select(exit_conditions, exit_prices), mask=is_open
                ),
            }
        )

    current_block = bucket_number("time", block_seconds)
    earliest_block = bucket_number(F.col("time") - time_limit, block_seconds)
    exploded_blocks = F.explode(F.sequence(earliest_block, current_block)).alias(
        "block"
    )
    candles = minutes.select("symbol", exploded_blocks, "time", *PRICE_COLUMNS).groupBy(
        "symbol", "block"
    )
    block_bounds = (
        minutes.groupBy(
            F.col("symbol").alias("of_symbol"), current_block.alias("of_block")
        )
        .agg(F.max("time").alias("last_entry"))
        .withColumn(
            "last_time", F.max("last_entry").over(Window.partitionBy("of_symbol"))
        )
    )
    return candles.cogroup(block_bounds.groupBy("of_symbol", "of_block")).applyInArrow(
        simulate_exits, _EXITS
    )
