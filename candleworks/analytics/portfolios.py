"""Performance of rule-based portfolios: a trading backtest and a market index."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candleworks.analytics.returns import hourly_closes
from candleworks.functions.prices import log_ratio
from candleworks.functions.times import epoch_to_utc_date
from candleworks.scratch import materialize

DEFAULT_GRID = tuple(product((5, 10, 20), (50, 100, 200)))

# The fast SMA must exceed the slow by this factor, so rounding cannot trigger flat-price trades.
_CROSSOVER_MARGIN = 1.000000001


def crossover_results(
    minutes: DataFrame,
    grid: Sequence[tuple[int, int]] = DEFAULT_GRID,
    fee: float = 0.001,
) -> DataFrame:
    """Backtest holding each symbol while its ``fast`` hourly SMA is above its ``slow`` one.

    Equity starts at 1 in cash, and every trade costs the fraction ``fee``. Returns one row per
    symbol and (fast, slow) in ``grid``, with ``n_trades``, ``final_equity`` without a closing
    sale, and ``buy_and_hold``. The whole grid shares one shuffle and sort of the hourly closes.
    """
    hourly_window = Window.partitionBy("symbol").orderBy("time")

    def moving_average(hours: int) -> Column:
        return F.avg("close").over(hourly_window.rowsBetween(1 - hours, 0))

    def build_position(fast: int, slow: int) -> Column:
        is_fast_above_slow = F.col(f"mean{fast}") > _CROSSOVER_MARGIN * F.col(
            f"mean{slow}"
        )
        is_long = ((F.col("n_closes") >= slow) & is_fast_above_slow).alias("holds")
        return F.struct(F.lit(fast).alias("fast"), F.lit(slow).alias("slow"), is_long)

    hourly_positions = (
        hourly_closes(minutes)
        .withColumns(
            {f"mean{hours}": moving_average(hours) for pair in grid for hours in pair}
        )
        .withColumn("n_closes", F.row_number().over(hourly_window))
        .withColumn(
            "positions", F.array(*(build_position(*pair) for pair in sorted(set(grid))))
        )
        .withColumn("before", F.lag(F.struct("close", "positions")).over(hourly_window))
        .withColumn("log_return", log_ratio("close", "before.close"))
        .selectExpr("*", "posexplode(positions) AS (setting, now)")
        .withColumn("held", F.expr("coalesce(before.positions[setting].holds, false)"))
    )
    n_trades = F.expr("count_if(now.holds != held)")
    growth = F.expr("exp(sum(if(held, log_return, 0)))")
    return hourly_positions.groupBy("symbol", "now.fast", "now.slow").agg(
        n_trades.alias("n_trades"),
        (growth * F.pow(1 - fee, n_trades)).alias("final_equity"),
        F.expr("max_by(close, time) / min_by(close, time) AS buy_and_hold"),
    )


def turnover_index(
    minutes: DataFrame, quote: str = "USD", start: float = 100
) -> DataFrame:
    """Compute a daily index of all pairs in ``quote``, weighted by the previous month's turnover.

    Each month is chain-linked to the last day of the previous one, so listings and delistings cause
    no jump. A constituent with no candle on a day is forward-filled and counted in ``n_stale``.
    """
    daily_stats = materialize(
        minutes.filter(F.col("symbol").endswith(f"-{quote}"))
        .groupBy("symbol", epoch_to_utc_date("time").alias("day"))
        .agg(
            F.expr("max_by(close, time) AS close"),
            F.expr("sum(if(volume > 0, close * volume, 0)) AS turnover"),
        )
    )
    constituent_days = (
        daily_stats.groupBy("symbol", F.last_day("day").alias("base_day"))
        .agg(F.expr("sum(turnover) AS weight"), F.expr("max_by(close, day) AS base"))
        .filter("weight > 0")
        .withColumn(
            "day", F.expr("explode(sequence(base_day + 1, last_day(base_day + 1)))")
        )
    )
    month_window = Window.partitionBy("symbol", "base_day").orderBy("day")
    month_to_date_ratios = (
        constituent_days.join(daily_stats.drop("turnover"), ["symbol", "day"], "left")
        .withColumn(
            "price",
            F.coalesce(F.last("close", ignorenulls=True).over(month_window), "base"),
        )
        .groupBy("day")
        .agg(
            F.expr("sum(weight * (price / base)) / sum(weight) AS ratio"),
            F.expr("count(*) AS n_members"),
            F.expr("count_if(close IS NULL) AS n_stale"),
        )
    )
    calendar = daily_stats.selectExpr(
        "sequence(min(day), max(day)) AS all_days"
    ).select(F.explode("all_days").alias("day"))
    # An unpartitioned window is safe here because there is only one row per calendar day.
    prior_days_window = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    prior_months_growth = F.product(F.expr("if(day = last_day(day), ratio, 1)")).over(
        prior_days_window
    )
    level = start * F.coalesce(prior_months_growth, F.lit(1)) * F.col("ratio")
    return (
        calendar.join(month_to_date_ratios, "day", "left")
        .fillna({"ratio": 1, "n_members": 0, "n_stale": 0})
        .select("day", level.alias("level"), "n_members", "n_stale")
    )
