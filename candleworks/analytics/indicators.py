"""Technical indicators. Each row uses only current and past prices, so there is no look-ahead."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candleworks.analytics.returns import hourly_closes
from candleworks.functions.times import bucket_start
from candleworks.market import DAY, HOUR
from candleworks.operators.candles import build_bars
from candleworks.operators.ordered import WindowAggregate, with_trailing_aggregates
from candleworks.operators.smoothing import with_exponential_averages


def bollinger_bands(
    minutes: DataFrame, periods: int = 20, deviations: float = 2.0
) -> DataFrame:
    """Compute the moving average of hourly closes with bands at ``deviations`` standard deviations.

    Empty hours are skipped, and rows start once ``periods`` closes exist.
    """
    rolling_window = (
        Window.partitionBy("symbol").orderBy("time").rowsBetween(1 - periods, 0)
    )
    rolling_stats = hourly_closes(minutes).withColumns(
        {
            "n": F.count("*").over(rolling_window),
            "sma": F.avg("close").over(rolling_window),
            "width": F.stddev_pop("close").over(rolling_window) * deviations,
        }
    )
    return rolling_stats.filter(f"n = {periods}").selectExpr(
        "symbol",
        "time",
        "close",
        "sma",
        "sma + width AS upper_band",
        "sma - width AS lower_band",
    )


def trailing_day(minutes: DataFrame) -> DataFrame:
    """Compute the low, high, open and volume over the 24 hours ending with each candle."""
    aggregated = with_trailing_aggregates(
        minutes.select("symbol", "time", "low", "high", "open", "volume"),
        ["symbol"],
        "time",
        DAY,
        low_24h=WindowAggregate("min", "low"),
        high_24h=WindowAggregate("max", "high"),
        earliest=WindowAggregate("min", F.struct("time", "open")),
        volume_24h=WindowAggregate("sum", "volume"),
        n_candles=WindowAggregate("sum", F.lit(1)),
    )
    open_24h = F.col("earliest.open").alias("open_24h")
    return aggregated.select(
        "symbol", "time", "low_24h", "high_24h", open_24h, "volume_24h", "n_candles"
    )


def _ema_alpha(periods: int) -> float:
    return 2 / (periods + 1)


def _chained_ema(inner: int, outer: int) -> Column:
    """Derive the ``outer``-period EMA of the ``inner``-period EMA from the two plain EMAs.

    Chained exponential filters decompose into partial fractions, which avoids a second pass.
    """
    a, b = _ema_alpha(inner), _ema_alpha(outer)
    return (F.col(f"ema{inner}") * (b - a * b) - F.col(f"ema{outer}") * (a - a * b)) / (
        b - a
    )


def compute_macd(minutes: DataFrame) -> DataFrame:
    """Compute ema12, ema26, MACD and the signal line over each symbol's full history."""
    emas = with_exponential_averages(
        minutes.select("symbol", "time", "close"),
        ["symbol"],
        "time",
        bucket_start("time", DAY),
        {f"ema{periods}": ("close", _ema_alpha(periods)) for periods in (9, 12, 26)},
    )
    return emas.select(
        "symbol",
        "time",
        "ema12",
        "ema26",
        F.expr("ema12 - ema26 AS macd"),
        (_chained_ema(12, 9) - _chained_ema(26, 9)).alias("signal"),
    )


def compute_rsi_and_atr(minutes: DataFrame, periods: int = 14) -> DataFrame:
    """Compute Wilder's relative strength index (``rsi``) and average true range (``atr``).

    Both use hourly bars, with smoothing seeded by the simple mean of the first ``periods`` changes.
    ``rsi`` is null until the price first moves.
    """
    hourly_window = Window.partitionBy("symbol").orderBy("time")
    changes = (
        build_bars(minutes, HOUR)
        .withColumn("previous", F.lag("close").over(hourly_window))
        .filter("previous IS NOT NULL")
        .selectExpr(
            "symbol",
            "time",
            "greatest(close - previous, 0) AS gain",
            "greatest(previous - close, 0) AS loss",
            "greatest(high, previous) - least(low, previous) AS true_range",
        )
    )
    source_columns = {"up": "gain", "down": "loss", "atr": "true_range"}
    is_seed = F.col("number") == periods
    seeded = (
        changes.withColumn("number", F.row_number().over(hourly_window))
        .withColumns(
            {
                name: F.when(is_seed, F.avg(name).over(hourly_window)).otherwise(
                    F.col(name)
                )
                for name in source_columns.values()
            }
        )
        .filter(f"number >= {periods}")
    )
    smoothed = with_exponential_averages(
        seeded,
        ["symbol"],
        "time",
        bucket_start("time", 16 * DAY),
        {name: (source, 1 / periods) for name, source in source_columns.items()},
    )
    return smoothed.selectExpr(
        "symbol", "time", "100 * try_divide(up, up + down) AS rsi", "atr"
    )
