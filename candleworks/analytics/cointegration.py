"""Cointegration screening for pairs with a mean-reverting spread (Engle and Granger, 1987).

Each pair is tested on the hours common to both symbols, so pairs cannot be pruned in advance and
the cost is quadratic in the number of symbols. Only passing pairs are materialized as rows. Symbols
are hashed into blocks with a bounded number of closes, and tasks process one block pair at a time.
"""

from collections.abc import Iterator
from itertools import pairwise
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleworks.market import HOUR
from candleworks.operators.candles import build_bars
from candleworks.operators.joins import repartition_across_cores
from candleworks.scratch import materialize_with_metrics
from candleworks.session import get_parallelism

# About 64 MB of timestamps and prices.
CLOSES_PER_BLOCK = 4_000_000

# Number of other symbols' closes compared with a symbol at once, sized to fit in the CPU cache.
_CLOSES_PER_BATCH = 50_000

# MacKinnon's 5% critical value for two series and a constant.
CRITICAL_T = -3.34

# A spread that stays this close to zero indicates a pegged pair, which is not tradable.
_MIN_SPREAD = 1e-6

# A relative residual this small is rounding error: the fit is perfect and the t-statistic infinite.
_PERFECT_FIT_TOLERANCE = 1e-24

_PAIRS_SCHEMA = (
    "symbol_a string, symbol_b string, n_hours bigint, hedge_ratio double, reversion double, "
    "t_stat double"
)


def _run_engle_granger(
    a: np.ndarray, b: np.ndarray, n_hours: np.ndarray
) -> dict[str, np.ndarray]:
    """Run both regressions for a batch of pairs, given concatenated log prices in common hours."""
    starts = np.cumsum(n_hours) - n_hours

    def sum_by_pair(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, starts)

    def demean(values: np.ndarray) -> np.ndarray:
        # Subtract the first value so that a constant price becomes exactly zero.
        shifted = values - values[starts].repeat(n_hours)
        return shifted - (sum_by_pair(shifted) / n_hours).repeat(n_hours)

    a, b = demean(a), demean(b)
    with np.errstate(divide="ignore", invalid="ignore"):
        hedge_ratio = sum_by_pair(a * b) / sum_by_pair(b * b)
        spread = a - hedge_ratio.repeat(n_hours) * b
        lagged_spread = np.roll(spread, 1)
        spread_diff = spread - lagged_spread
        lagged_spread[starts] = spread_diff[starts] = 0
        lagged_sum_sq = sum_by_pair(lagged_spread**2)
        reversion = sum_by_pair(lagged_spread * spread_diff) / lagged_sum_sq
        residual_sum_sq = sum_by_pair(
            (spread_diff - reversion.repeat(n_hours) * lagged_spread) ** 2
        )
        t_stat = reversion / np.sqrt(residual_sum_sq / (n_hours - 2) / lagged_sum_sq)
    exceeds_min_spread = np.maximum.reduceat(np.abs(spread), starts) > _MIN_SPREAD
    t_stat[
        ~exceeds_min_spread
        | (residual_sum_sq <= _PERFECT_FIT_TOLERANCE * sum_by_pair(spread_diff**2))
    ] = np.nan
    return {"hedge_ratio": hedge_ratio, "reversion": reversion, "t_stat": t_stat}


def _screen_pairs(
    histories: pa.Table, min_hours: int, critical_t: float
) -> Iterator[pa.Table]:
    """Yield the cointegrated pairs across two blocks, or within a block paired with itself.

    Each symbol is tested only against symbols that sort after it.
    """
    histories = histories.sort_by("symbol").combine_chunks()
    histories = histories.append_column(
        "rank", pa.array(range(len(histories)))
    ).sort_by("block")
    block = histories["block"].to_numpy()
    rank = histories["rank"].to_numpy()
    closes = pc.list_flatten(histories["closes"]).combine_chunks()
    offsets = np.append(
        0, np.cumsum(pc.list_value_length(histories["closes"]).to_numpy())
    )
    calendar, hour_idx = np.unique(closes.field("time"), return_inverse=True)
    log_price = np.log(closes.field("close").to_numpy())

    is_diagonal = histories["first"][0] == histories["second"][0]
    for row in range(len(histories)):
        candidates = np.flatnonzero(
            (rank > rank[row]) & (is_diagonal | (block != block[row]))
        )
        row_slice = slice(*offsets[row : row + 2])
        row_prices = np.full(len(calendar), np.nan)
        row_prices[hour_idx[row_slice]] = log_price[row_slice]
        batch_starts = np.flatnonzero(
            np.diff(offsets[candidates] // _CLOSES_PER_BATCH, prepend=-1)
        )
        for start, stop in pairwise([*batch_starts, len(candidates)]):
            batch = candidates[start:stop]
            batch_slice = slice(offsets[batch[0]], offsets[batch[-1] + 1])
            aligned_prices = row_prices[hour_idx[batch_slice]]
            is_common = ~np.isnan(aligned_prices)
            n_hours = np.add.reduceat(is_common, offsets[batch] - batch_slice.start)
            has_min_hours = n_hours >= min_hours
            is_common &= has_min_hours.repeat(offsets[batch + 1] - offsets[batch])
            stats = _run_engle_granger(
                aligned_prices[is_common],
                log_price[batch_slice][is_common],
                n_hours[has_min_hours],
            )
            if (is_cointegrated := stats["t_stat"] < critical_t).any():
                symbols_b = histories["symbol"].take(batch[has_min_hours])
                symbol_a_column = {
                    "symbol_a": pa.repeat(histories["symbol"][row], len(symbols_b))
                }
                columns = (
                    symbol_a_column
                    | {"symbol_b": symbols_b, "n_hours": n_hours[has_min_hours]}
                    | stats
                )
                yield pa.table(columns).filter(is_cointegrated)


def find_cointegrated_pairs(
    minutes: DataFrame,
    min_hours: int = 10,
    critical_t: float = CRITICAL_T,
    block_closes: int = CLOSES_PER_BLOCK,
) -> DataFrame:
    """Return symbol pairs with a mean-reverting spread, ``symbol_a`` first in code point order.

    Over their ``n_hours`` common hourly closes, a's log price is regressed on b's with slope
    ``hedge_ratio``, and the residuals are the spread. The spread's first difference is regressed on
    its lagged level with slope ``reversion``, whose ``t_stat`` must be finite and below
    ``critical_t``. Pairs with fewer than ``min_hours``, a constant price or no spread are excluded.

    The default critical value has a 5% false positive rate, so the results are only candidates.
    """
    if min_hours < 3:
        raise ValueError("A test needs three hours at least.")

    def screen_block_pair(histories: pa.Table) -> pa.Table:
        tables = list(_screen_pairs(histories, min_hours, critical_t))
        return pa.concat_tables(tables).combine_chunks() if tables else pa.table({})

    sorted_closes = F.sort_array(F.collect_list(F.struct("time", "close"))).alias(
        "closes"
    )
    histories, metrics = materialize_with_metrics(
        build_bars(minutes, HOUR).groupBy("symbol").agg(sorted_closes),
        n_closes=F.sum(F.size("closes")),
    )
    n_closes = metrics["n_closes"] or 0
    blocks_for_parallelism = min(
        sqrt(4 * get_parallelism(minutes.sparkSession)),
        8 * n_closes / _CLOSES_PER_BATCH,
    )
    n_blocks = ceil(max(1, n_closes / block_closes, blocks_for_parallelism))
    replicated = (
        histories.withColumn("block", F.pmod(F.hash("symbol"), n_blocks))
        .selectExpr("*", f"explode(sequence(0, {n_blocks - 1})) AS other")
        .selectExpr(
            "*", "least(block, other) AS first", "greatest(block, other) AS second"
        )
    )
    block_pairs = repartition_across_cores(replicated, "first", "second").groupBy(
        "first", "second"
    )
    return block_pairs.applyInArrow(screen_block_pair, _PAIRS_SCHEMA)
