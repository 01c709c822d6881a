"""Approximate queries with bounded error. Their results are inexact, so they have no reference SQL."""

from pyspark.sql import DataFrame, SparkSession

from candleworks.analytics import charts, sketches
from candleworks.queries.inputs import landed, load_minute_candles


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate tail quantiles of each symbol's minute returns, for risk limits and outlier bounds."""
    return sketches.return_quantiles(load_minute_candles(spark, data_dir))


def approx_distinct_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct candle counts by granularity and month, to find compaction candidates."""
    return sketches.store_cardinality(landed(spark, data_dir, "candles"))


def approx_feed_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ticker feed's typical and tail latency per day."""
    return sketches.feed_latency(landed(spark, data_dir, "ticker_messages"))


def approx_large_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximately the top 1% of each symbol's trades by notional value."""
    return sketches.large_trades(landed(spark, data_dir, "trade_ticks"))


def simplify_price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each minute series for charting, keeping the line within 1% of every close."""
    return charts.downsample_closes(load_minute_candles(spark, data_dir))
