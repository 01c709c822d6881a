"""Candle deduplication, resampling and aggregation from trades."""

from collections.abc import Mapping, Sequence
from functools import reduce
from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candleworks.functions.columns import ColumnOrName
from candleworks.functions.times import (
    TimeLike,
    bucket_start,
    epoch_to_utc_date,
    to_whole_epoch_seconds,
)
from candleworks.market import GRANULARITIES, HOUR, MINUTE
from candleworks.operators.joins import LookupTable, salted_join, with_non_null_keys
from candleworks.schemas import CANDLE_COLUMNS, CANDLE_KEY, PRICE_COLUMNS, VALUE_COLUMNS

_HAS_POSITIVE_PRICES = " AND ".join(f"{price} > 0" for price in PRICE_COLUMNS)


def deduplicate_by_rank(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the highest-ranked row per key by the ``order_by`` columns. Nulls rank lowest.

    Uses an aggregate rather than a window so that duplicates are combined before the shuffle.
    """
    top_row = F.expr(f"max(struct({', '.join(order_by)})) AS winner")
    return (
        with_non_null_keys(rows, *keys)
        .groupBy(*keys)
        .agg(top_row)
        .selectExpr(*keys, "winner.*")
    )


def current_candles(candles: DataFrame) -> DataFrame:
    """Deduplicate candles, keeping the latest version and breaking ties by the greatest values."""
    return deduplicate_by_rank(candles, CANDLE_KEY, ("version", *VALUE_COLUMNS)).select(
        *CANDLE_COLUMNS
    )


def filter_valid_minutes(distinct_candles: DataFrame) -> DataFrame:
    """Like :func:`get_minute_candles`, but skips the shuffle for already deduplicated input."""
    return distinct_candles.filter(f"granularity = {MINUTE} AND {_HAS_POSITIVE_PRICES}")


def get_minute_candles(candles: DataFrame) -> DataFrame:
    """Return the current one-minute candles with positive OHLC prices, as input for analytics."""
    return filter_valid_minutes(current_candles(candles))


def merge_candle_sources(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Union and deduplicate named candle tables, recording each candle's ``source``.

    When several sources contain an identical row, the first one listed takes priority.
    """
    tagged_sources = (
        candles.select(
            *CANDLE_COLUMNS, F.lit(-rank).alias("priority"), F.lit(name).alias("source")
        )
        for rank, (name, candles) in enumerate(sources.items())
    )
    combined = reduce(DataFrame.unionByName, tagged_sources)
    deduplicated = deduplicate_by_rank(
        combined, CANDLE_KEY, ("version", *VALUE_COLUMNS, "priority", "source")
    )
    return deduplicated.select(*CANDLE_COLUMNS, "source")


def roll_up(
    candles: DataFrame, group_by: Sequence[ColumnOrName], *extra_aggregates: Column
) -> DataFrame:
    """Aggregate each group of distinct candles into one candle, plus any ``extra_aggregates``."""
    return candles.groupBy(*group_by).agg(
        F.expr("min(low) AS low"),
        F.expr("max(high) AS high"),
        F.expr("min_by(open, time) AS open"),
        F.expr("max_by(close, time) AS close"),
        F.expr("sum(volume) AS volume"),
        *extra_aggregates,
    )


def roll_up_valid(candles: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Roll up the candles with positive OHLC prices, counting them in ``n_minutes``.

    A group with no valid candles still produces a row, with ``n_minutes`` 0. Incrementally
    maintained tables need that row to retract a bar when a revision invalidates its last valid
    minute.
    """
    masked_columns = (
        f"CASE WHEN {_HAS_POSITIVE_PRICES} THEN {name} END AS {name}"
        for name in ("time", *VALUE_COLUMNS)
    )
    masked_candles = candles.selectExpr(*group_by, *masked_columns)
    return roll_up(masked_candles, group_by, F.count("time").alias("n_minutes"))


def build_bars(candles: DataFrame, width: int, *extra_aggregates: Column) -> DataFrame:
    """Roll each symbol's candles up into epoch-aligned buckets of ``width`` seconds."""
    return roll_up(
        candles,
        ["symbol", bucket_start("time", width).alias("time")],
        *extra_aggregates,
    )


def _roll_up_by_granularity(
    candles: DataFrame, granularities: Sequence[int], *extra_aggregates: Column
) -> DataFrame:
    widths = F.explode(F.array(*map(F.lit, sorted(set(granularities)))))
    bucket = bucket_start("time", F.col("granularity")).alias("time")
    exploded = candles.withColumn("granularity", widths)
    return roll_up(exploded, ["symbol", "granularity", bucket], *extra_aggregates)


def resample(
    minutes: DataFrame, granularities: Sequence[int] = GRANULARITIES[1:]
) -> DataFrame:
    """Resample minute candles to coarser series, with their latest ``version`` and ``n_minutes``.

    Minutes are pre-aggregated to the GCD of the granularities, so fewer rows are exploded.
    """
    if not granularities or any(
        width <= 0 or width % MINUTE for width in granularities
    ):
        raise ValueError(f"Granularities must be whole minutes, got {granularities}.")
    version = F.max("version").alias("version")
    base_bars = build_bars(
        minutes, gcd(*granularities), version, F.count("*").alias("n_minutes")
    )
    return _roll_up_by_granularity(
        base_bars, granularities, version, F.sum("n_minutes").alias("n_minutes")
    )


def _build_period_start_map(day: Column) -> Column:
    monday = F.date_sub(day, F.weekday(day))
    return F.create_map(F.lit("week"), monday, F.lit("month"), F.trunc(day, "month"))


def build_calendar_bars(minutes: DataFrame, as_of: TimeLike) -> DataFrame:
    """Build UTC weekly and monthly candles. Weeks start on Monday.

    ``is_current`` marks the periods that contain ``as_of``.
    """
    daily_bars = roll_up(
        minutes,
        ["symbol", epoch_to_utc_date("time").alias("day")],
        F.min("time").alias("time"),
        F.count("*").alias("n_minutes"),
    )
    periods = F.explode(_build_period_start_map(F.col("day"))).alias(
        "period", "period_start"
    )
    period_bars = roll_up(
        daily_bars.select("*", periods),
        ["symbol", "period", "period_start"],
        F.sum("n_minutes").alias("n_minutes"),
    )
    current_period_starts = _build_period_start_map(
        epoch_to_utc_date(F.lit(to_whole_epoch_seconds(as_of)))
    )
    return period_bars.withColumn(
        "is_current", current_period_starts[F.col("period")] == F.col("period_start")
    )


def forward_fill_hours(minutes: DataFrame) -> DataFrame:
    """Build hourly candles, forward-filling gaps with the previous close and zero volume.

    Generated rows are marked ``filled``. Each observed hour is exploded into the missing hours
    after it, which avoids a join to a calendar table.
    """
    next_time = F.lead("time").over(Window.partitionBy("symbol").orderBy("time"))
    hourly_bars = (
        build_bars(minutes, HOUR)
        .withColumn("until", F.coalesce(next_time - HOUR, "time"))
        .selectExpr("*", f"explode(sequence(time, until, {HOUR})) AS hour")
    )
    return hourly_bars.selectExpr(
        "symbol",
        "hour AS time",
        *(f"if(hour > time, close, {price}) AS {price}" for price in PRICE_COLUMNS),
        "if(hour > time, 0D, volume) AS volume",
        "hour > time AS filled",
    )


def build_ohlc_aggregates() -> list[Column]:
    """Return the low, high, open and close aggregate expressions for trades or ticks."""
    return [
        F.expr("min(price) AS low"),
        F.expr("max(price) AS high"),
        F.expr("min_by(price, struct(ts, seq, pos)) AS open"),
        F.expr("max_by(price, struct(ts, seq, pos)) AS close"),
    ]


def build_trade_bars(trades: DataFrame, width: int) -> DataFrame:
    """Build candles of ``width`` seconds from distinct trades. Empty buckets produce no row."""
    bucket = bucket_start(F.unix_seconds("ts"), width).alias("time")
    return trades.groupBy("symbol", bucket).agg(
        *build_ohlc_aggregates(),
        F.sum("size").alias("volume"),
        F.count("*").alias("n_trades"),
    )


def build_candles_from_trades(
    trades: DataFrame, granularities: Sequence[int] = GRANULARITIES
) -> DataFrame:
    """Build candles at several granularities in a single scan of the distinct ``trades``."""
    base_bars = build_trade_bars(trades, gcd(*granularities))
    return _roll_up_by_granularity(
        base_bars, granularities, F.sum("n_trades").alias("n_trades")
    )


def build_missing_candles(candles: DataFrame, trades: DataFrame) -> DataFrame:
    """Build minute candles from distinct ``trades`` to fill gaps within each stored series.

    They get version 0, so a later download replaces them. Trade capture can have outages, so
    ``n_trades`` and ``volume`` are lower bounds.
    """
    stored_keys = candles.filter(f"granularity = {MINUTE}").select("symbol", "time")
    time_bounds = stored_keys.groupBy("symbol").agg(
        F.min("time").alias("first_time"), F.max("time").alias("last_time")
    )
    unmatched_bars = build_trade_bars(trades, MINUTE).join(
        stored_keys.distinct(), ["symbol", "time"], "left_anti"
    )
    return (
        LookupTable(time_bounds)
        .attach_to(unmatched_bars, spread_by="time")
        .filter("time BETWEEN first_time AND last_time")
        .withColumns({"granularity": F.lit(MINUTE), "version": F.lit(0).cast("bigint")})
        .select(*CANDLE_COLUMNS, "n_trades")
    )


def extend_with_ticks(minutes: DataFrame, ticks: DataFrame) -> DataFrame:
    """Extend each minute series past its last stored candle with candles built from ticker prices.

    ``source`` is ``stored`` or ``live``. Ticks have no size, so live candles have null volume.
    """
    minute = bucket_start(F.unix_seconds("ts"), MINUTE).alias("time")
    tick_bars = ticks.groupBy("symbol", minute).agg(*build_ohlc_aggregates())
    last_stored_times = minutes.groupBy("symbol").agg(
        F.max("time").alias("stored_until")
    )
    live_candles = (
        salted_join(
            tick_bars, last_stored_times, ["symbol"], spread_by="time", how="left"
        )
        .filter("stored_until IS NULL OR time > stored_until")
        .selectExpr(
            "symbol",
            "time",
            *PRICE_COLUMNS,
            "double(NULL) AS volume",
            "'live' AS source",
        )
    )
    return minutes.selectExpr(
        "symbol", "time", *VALUE_COLUMNS, "'stored' AS source"
    ).unionByName(live_candles)
