"""Symbol lists and the catalog of all known symbols."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleworks.functions.symbols import base_asset, quote_asset, symbol_on_line
from candleworks.functions.times import TimeLike, to_whole_epoch_seconds
from candleworks.market import DAY
from candleworks.operators.ordered import (
    WindowAggregate,
    with_balanced_blocks,
    with_running_aggregates,
)
from candleworks.schemas import SERIES_KEY


def _with_symbols(lines: DataFrame) -> DataFrame:
    return lines.withColumn("symbol", symbol_on_line("line")).filter(
        "symbol IS NOT NULL"
    )


def get_distinct_symbols(lines: DataFrame) -> DataFrame:
    """Return the distinct symbols parsed from the lines of symbol list files."""
    return _with_symbols(lines).select("symbol").distinct()


def build_ordered_lists(lines: DataFrame) -> DataFrame:
    """Number each list's distinct symbols from 1, ordered by the ``line_id`` of first occurrence."""
    first_occurrences = (
        _with_symbols(lines)
        .groupBy("list_name", "symbol")
        .agg(F.min("line_id").alias("line_id"))
    )
    keys, order = ["list_name"], ["line_id"]
    numbered = with_running_aggregates(
        with_balanced_blocks(first_occurrences, keys, order),
        keys,
        order,
        "block",
        position=WindowAggregate("sum", F.lit(1)),
    )
    return numbered.selectExpr("list_name", "symbol", "int(position) AS position")


def build_symbol_catalog(
    listed: DataFrame,
    candles: DataFrame,
    responses: DataFrame,
    as_of: TimeLike,
    active_within: int = 7 * DAY,
) -> DataFrame:
    """Build a catalog with one row per listed, stored or fetched symbol.

    ``state`` is active (a candle in the last ``active_within`` seconds), dormant (only older
    candles), not_found (no candles, and the API returned 404) or no_history.
    """
    stored = candles.groupBy(*SERIES_KEY).agg(
        F.min("time").alias("first"), F.max("time").alias("last")
    )
    fetched = responses.selectExpr(
        "symbol", "status = 404 AND error IS NULL AS not_found"
    )
    combined = stored.unionByName(fetched, allowMissingColumns=True).unionByName(
        listed.selectExpr("symbol", "true AS listed"), allowMissingColumns=True
    )
    symbol_stats = combined.groupBy("symbol").agg(
        F.expr("count(listed) > 0 AS listed"),
        F.expr("min(first) AS first_time"),
        F.expr("max(last) AS last_time"),
        F.expr("int(count(granularity)) AS n_granularities"),
        F.expr("any(not_found) AS not_found"),
    )
    state = f"""CASE
        WHEN last_time >= {to_whole_epoch_seconds(as_of) - active_within} THEN 'active'
        WHEN last_time IS NOT NULL THEN 'dormant'
        WHEN not_found THEN 'not_found'
        ELSE 'no_history'
    END"""
    return symbol_stats.select(
        "symbol",
        base_asset("symbol").alias("base"),
        quote_asset("symbol").alias("quote"),
        "listed",
        "first_time",
        "last_time",
        "n_granularities",
        F.expr(state).alias("state"),
    )
