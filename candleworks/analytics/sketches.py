"""Approximate statistics from mergeable sketches, where exact values would need a full sort."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleworks.analytics.returns import minute_returns
from candleworks.functions.times import epoch_to_utc_date, year_month
from candleworks.operators.joins import LookupTable
from candleworks.operators.ticker import compute_message_delays
from candleworks.schemas import CANDLE_KEY

# The relative rank error of a quantile is at most about 1 / accuracy.
_QUANTILE_ACCURACY = 4000

# 2^14 registers give distinct counts a standard error of 0.8 %.
_HLL_LOG_REGISTERS = 14


def _approx_quantiles(
    df: DataFrame,
    key_col: str,
    value_col: str,
    quantiles: Mapping[str, float],
    *exact_aggs: Column
) -> DataFrame:
    """Compute ``exact_aggs`` and one column per quantile for each key, using a single sketch."""
    sketch = F.percentile_approx(
        value_col, list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        df.groupBy(key_col)
        .agg(*exact_aggs, sketch.alias("estimates"))
        .withColumns({name: F.get("estimates", i) for i, name in enumerate(quantiles)})
        .drop("estimates")
    )


def return_quantiles(minute_candles: DataFrame) -> DataFrame:
    """Estimate the median and the 1 % and 5 % tails of each symbol's minute returns."""
    quantiles = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
    n_returns = F.count("*").alias("n_returns")
    return _approx_quantiles(
        minute_returns(minute_candles), "symbol", "log_return", quantiles, n_returns
    )


def feed_latency(messages: DataFrame) -> DataFrame:
    """Compute approximate percentiles and the maximum of daily message latency, in microseconds."""
    return _approx_quantiles(
        compute_message_delays(messages).withColumn(
            "day", epoch_to_utc_date(F.unix_seconds("ts"))
        ),
        "day",
        "delay_us",
        {"p50_us": 0.5, "p95_us": 0.95, "p99_us": 0.99},
        F.count("*").alias("n_messages"),
        F.max("delay_us").alias("max_us"),
    )


def large_trades(raw_trades: DataFrame, quantile: float = 0.99) -> DataFrame:
    """Return trades whose ``notional`` is at or above their symbol's approximate ``quantile``."""
    trades = raw_trades.filter("price > 0 AND size > 0").selectExpr(
        "seq", "pos", "symbol", "price * size AS notional"
    )
    thresholds = _approx_quantiles(
        trades.distinct(), "symbol", "notional", {"threshold": quantile}
    )
    # Filter first so that the second deduplication only processes the few large trades.
    with_thresholds = LookupTable(thresholds).attach_to(trades, spread_by="seq")
    return (
        with_thresholds.filter("notional >= threshold")
        .select(*trades.columns)
        .distinct()
    )


def store_cardinality(candles: DataFrame) -> DataFrame:
    """Count rows and estimate distinct candles and symbols by granularity and month.

    A 0 in either grouping column marks a total. Totals merge the per-group HLL sketches, so each
    row is read and hashed once.
    """
    sketches = candles.groupBy("granularity", year_month("time").alias("ym")).agg(
        F.count("*").alias("n"),
        F.hll_sketch_agg(F.xxhash64(*CANDLE_KEY), _HLL_LOG_REGISTERS).alias("candles"),
        F.hll_sketch_agg(F.xxhash64("symbol"), _HLL_LOG_REGISTERS).alias("symbols"),
    )
    return (
        sketches.cube("granularity", "ym")
        .agg(
            F.expr("sum(n) AS n_rows"),
            F.expr("hll_sketch_estimate(hll_union_agg(candles)) AS approx_candles"),
            F.expr("hll_sketch_estimate(hll_union_agg(symbols)) AS approx_symbols"),
        )
        .fillna(0, ["granularity", "ym"])
    )
