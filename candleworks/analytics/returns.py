"""Closing prices, returns, and the risk measures derived from them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candleworks.functions.prices import log_ratio
from candleworks.functions.times import bucket_start, epoch_to_utc_date
from candleworks.market import DAY, HOUR, MINUTE
from candleworks.operators.ordered import (
    WindowFrame,
    WindowAggregate,
    with_bounded_window,
    with_running_aggregates,
)

# A 16-day block holds at most 23,040 minute candles per symbol.
MINUTE_BLOCK_SECONDS = 16 * DAY


def daily_closes(minutes: DataFrame) -> DataFrame:
    """Return each symbol's last ``close`` per UTC ``day``, with its price change.

    ``ratio`` and ``log_return`` are relative to the previous calendar day and are null if that day
    has no close, so they never span a gap. ``growth`` is relative to the symbol's first day.
    """
    daily_window = Window.partitionBy("symbol").orderBy("day")
    close = F.col("close")
    is_consecutive_day = F.datediff("day", F.lag("day").over(daily_window)) == 1
    previous_close = F.when(is_consecutive_day, F.lag("close").over(daily_window))
    return (
        minutes.groupBy("symbol", epoch_to_utc_date("time").alias("day"))
        .agg(F.max_by("close", "time").alias("close"))
        .withColumns(
            {
                "previous": previous_close,
                "growth": close / F.first("close").over(daily_window),
            }
        )
        .withColumn("ratio", close / F.col("previous"))
        .withColumn("log_return", log_ratio(close, "previous"))
        .drop("previous")
    )


def return_histories(closes: DataFrame, min_days: int) -> DataFrame:
    """Collect :func:`daily_closes` into one row per symbol with at least ``min_days`` returns.

    ``days`` (since the Unix epoch) and ``returns`` are parallel arrays in date order.
    """
    return (
        closes.filter("log_return IS NOT NULL")
        .groupBy("symbol")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(unix_date(day) AS day, log_return))) AS all"
            )
        )
        .filter(f"size(all) >= {min_days}")
        .selectExpr("symbol", "`all`.day AS days", "`all`.log_return AS returns")
    )


def hourly_closes(minutes: DataFrame) -> DataFrame:
    """Return each symbol's last ``close`` per hour (``time``) and its minute (``closed_at``)."""
    return minutes.groupBy("symbol", bucket_start("time", HOUR).alias("time")).agg(
        F.max_by("close", "time").alias("close"), F.max("time").alias("closed_at")
    )


def hourly_returns(minutes: DataFrame) -> DataFrame:
    """Compute the ``log_return`` and seconds ``elapsed`` between successive hourly closes."""
    hourly_window = Window.partitionBy("symbol").orderBy("time")
    return (
        hourly_closes(minutes)
        .withColumn(
            "previous", F.lag(F.struct("close", "closed_at")).over(hourly_window)
        )
        .filter("previous IS NOT NULL")
        .withColumn("log_return", log_ratio("close", "previous.close"))
        .selectExpr(
            "symbol", "time", "log_return", "closed_at - previous.closed_at AS elapsed"
        )
    )


def minute_returns(minutes: DataFrame) -> DataFrame:
    """Compute the ``log_return`` between candles in consecutive minutes."""
    lagged = with_bounded_window(
        minutes.select("symbol", "time", "close"),
        ["symbol"],
        "time",
        bucket_start("time", MINUTE_BLOCK_SECONDS),
        lambda window: {"previous": F.lag(F.struct("time", "close")).over(window)},
        before=1,
    )
    return lagged.filter(f"previous.time = time - {MINUTE}").select(
        "symbol", "time", log_ratio("close", "previous.close").alias("log_return")
    )


def daily_volatility(minutes: DataFrame) -> DataFrame:
    """Compute each symbol's volatility per UTC day, not annualized.

    ``realized`` comes from the returns between the day's successive candles, and ``range_based``
    is Parkinson's estimate from their highs and lows.
    """
    intraday_window = Window.partitionBy("symbol", "day").orderBy("time")
    return (
        minutes.withColumn("day", epoch_to_utc_date("time"))
        .withColumn("previous", F.lag("close").over(intraday_window))
        .withColumns(
            {
                "change": log_ratio("close", "previous"),
                "height": log_ratio("high", "low"),
            }
        )
        .groupBy("symbol", "day")
        .agg(
            F.expr("count(change) AS n_returns"),
            F.expr("sqrt(sum(change * change)) AS realized"),
            F.expr("sqrt(sum(height * height) / (4 * ln(2))) AS range_based"),
        )
    )


def max_drawdowns(minutes: DataFrame) -> DataFrame:
    """Find each symbol's maximum drawdown on closes, with its peak, trough and recovery times.

    A drawdown episode covers the candles after a peak, up to the first that recovers to it.
    Aggregating by episode yields the recovery time without a second scan of the series.
    """
    running_peaks = with_running_aggregates(
        minutes.select("symbol", "time", "close"),
        ["symbol"],
        ["time"],
        bucket_start("time", MINUTE_BLOCK_SECONDS),
        first_peak=WindowAggregate(
            "max", F.expr("struct(close, -time AS age)"), WindowFrame.BEFORE
        ),
        last_peak=WindowAggregate(
            "max", F.expr("struct(close, time)"), WindowFrame.BEFORE
        ),
    )
    episodes = running_peaks.groupBy(
        "symbol", F.col("last_peak.time").alias("episode")
    ).agg(
        F.expr(
            "max(struct(1 - close / last_peak.close AS depth, -time AS age)) AS trough"
        ),
        F.expr("min(-first_peak.age) AS peak_time"),
        F.expr("min(if(close >= last_peak.close, time, NULL)) AS recovery_time"),
    )
    worst_episodes = episodes.groupBy("symbol").agg(
        F.expr(
            "max(if(trough.depth > 0, struct(trough, peak_time, recovery_time), NULL)) AS worst"
        )
    )
    return worst_episodes.selectExpr(
        "symbol",
        "coalesce(worst.trough.depth, 0) AS drawdown",
        "worst.peak_time",
        "-worst.trough.age AS trough_time",
        "worst.recovery_time",
    )
