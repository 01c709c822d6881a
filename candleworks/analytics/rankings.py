"""Symbol rankings. Ties are broken by symbol in ascending order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candleworks.analytics.returns import daily_closes
from candleworks.functions.symbols import quote_asset
from candleworks.functions.times import year_month
from candleworks.operators.ordered import (
    WindowFrame,
    WindowAggregate,
    with_balanced_blocks,
    with_running_aggregates,
)


def biggest_movers(minutes: DataFrame, places: int = 5) -> DataFrame:
    """Rank each day's biggest gainers and losers by the ratio of their close to the previous day's.

    Spark pushes the limit below the shuffle, so no single task has to rank all of a day's symbols.
    """
    rank_window = Window.partitionBy("day", "side").orderBy(
        F.expr("if(ratio > 1, -ratio, ratio)"), "symbol"
    )
    return (
        daily_closes(minutes)
        .filter("ratio != 1")
        .withColumn("side", F.expr("if(ratio > 1, 'gainer', 'loser')"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(f"place <= {places}")
        .select("day", "side", "place", "symbol", "ratio")
    )


def turnover_ranks(minutes: DataFrame) -> DataFrame:
    """Compute each symbol's rank (``place``) and ``share`` of monthly turnover per quote currency.

    Most symbols share one quote currency, so the ranking runs in blocks to avoid partition skew.
    """
    monthly_turnover = (
        minutes.filter("volume > 0")
        .groupBy(year_month("time").alias("ym"), "symbol")
        .agg(
            F.expr("sum(close * volume) AS turnover"),
            F.count("*").alias("active_minutes"),
        )
        .withColumns(
            {"quote": quote_asset("symbol"), "falling": F.negative("turnover")}
        )
        .filter("quote IS NOT NULL")
    )
    partition_cols = ["ym", "quote"]
    order_cols = ["falling", "symbol"]
    ranked = with_running_aggregates(
        with_balanced_blocks(monthly_turnover, partition_cols, order_cols),
        partition_cols,
        order_cols,
        "block",
        place=WindowAggregate("sum", F.lit(1)),
        market=WindowAggregate("sum", "turnover", WindowFrame.ALL),
    )
    return ranked.selectExpr(
        "ym",
        "symbol",
        "quote",
        "turnover",
        "active_minutes",
        "try_divide(turnover, market) AS share",
        "int(place) AS place",
    )
