"""Prices of one asset in different quote currencies."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleworks.analytics.returns import daily_closes
from candleworks.functions.symbols import base_asset, quote_asset
from candleworks.functions.times import epoch_to_utc_date
from candleworks.operators.joins import salted_join
from candleworks.scratch import materialize_as_parquet


def quote_premium(
    minutes: DataFrame, quote: str = "USDT", against: str = "USD"
) -> DataFrame:
    """Aggregate the ratio of an asset's minute closes in two quote currencies by asset and day."""

    def select_closes(currency: str, alias: str) -> DataFrame:
        base = F.left("symbol", F.length("symbol") - len(f"-{currency}"))
        return minutes.filter(F.col("symbol").endswith(f"-{currency}")).select(
            base.alias("base"), "time", F.col("close").alias(alias)
        )

    return (
        select_closes(quote, "quoted")
        .join(select_closes(against, "benchmark"), ["base", "time"])
        .groupBy("base", epoch_to_utc_date("time").alias("day"))
        .agg(
            F.expr("count(*) AS n_minutes"),
            F.expr("avg(quoted / benchmark) AS mean_ratio"),
            F.expr("min(quoted / benchmark) AS min_ratio"),
            F.expr("max(quoted / benchmark) AS max_ratio"),
        )
    )


def dollar_rates(minutes: DataFrame) -> DataFrame:
    """Compute each asset's daily USD rate along the shortest conversion path of that day's closes.

    ``via`` is the last symbol on the path, with ties broken by the smallest symbol. Unreachable
    assets get nulls. A single breadth-first search covers all days, with one pass per hop.
    """
    node_keys = ["day", "asset"]
    edges = materialize_as_parquet(
        daily_closes(minutes)
        .withColumns({"base": base_asset("symbol"), "quote": quote_asset("symbol")})
        .filter("base IS NOT NULL")
        .selectExpr(
            "day",
            "symbol",
            "stack(2, quote, base, close, base, quote, 1 / close) AS (asset, target, worth)",
        )
    )
    assets = edges.select(*node_keys).distinct()
    usd_nodes = assets.filter("asset = 'USD'")
    levels = [
        usd_nodes.selectExpr(
            *node_keys, "0 AS hops", "string(NULL) AS via", "1D AS usd_rate"
        )
    ]
    # Most pairs are quoted in USD. They need no join and are excluded from later passes.
    frontier_edges = edges.filter("asset = 'USD'").withColumn("usd_rate", F.lit(1.0))
    cross_edges = edges.filter("'USD' NOT IN (asset, target)")
    while True:
        neighbors = (
            frontier_edges.groupBy("day", F.col("target").alias("asset"))
            .agg(
                F.expr(
                    "min(struct(symbol AS via, worth * usd_rate AS usd_rate)) AS route"
                )
            )
            .selectExpr(*node_keys, f"{len(levels)} AS hops", "route.*")
        )
        # Edges are bidirectional, so any visited neighbor must be in the last two levels.
        visited = reduce(DataFrame.unionByName, levels[-2:])
        frontier = materialize_as_parquet(
            neighbors.join(visited, node_keys, "left_anti")
        )
        if frontier.isEmpty():
            return assets.join(reduce(DataFrame.unionByName, levels), node_keys, "left")
        levels.append(frontier)
        expandable_nodes = frontier.join(
            cross_edges.select(*node_keys).distinct(), node_keys, "left_semi"
        )
        frontier_edges = salted_join(
            cross_edges, expandable_nodes, node_keys, spread_by="target"
        )
