"""Streaming jobs that process the live price feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candleworks.market import MINUTE
from candleworks.operators.candles import deduplicate_by_rank, build_ohlc_aggregates
from candleworks.operators.joins import build_symbol_lookup
from candleworks.operators.ticker import get_latest_ticks, parse_ticks
from candleworks.sources.symbol_lists import read_distinct_symbols
from candleworks.streaming.layouts import (
    FeedLayout,
    build_sharded_table,
    by_symbol_month,
)
from candleworks.streaming.live_table import LiveTable
from candleworks.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    start_foreach_batch,
    read_landing_stream,
)

TICKS_SCHEMA = "seq bigint, pos int, symbol string, ts timestamp, price double"


class LatestPriceTable:
    """The last received price of each subscribed symbol, stored as a table under ``folder``.

    The table is the stream's only state, so subscriptions can change without a replay. Each
    micro-batch keeps the latest tick per symbol and rewrites the shards that have a newer price.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._board = build_sharded_table(
            spark, f"{folder}/board", "symbol string, price double, seq bigint"
        )

    def start(
        self,
        symbols_file: str,
        landing_dir: str,
        trigger_config: TriggerConfig = AVAILABLE_NOW,
    ) -> StreamingQuery:
        """Start or resume streaming from ``landing_dir`` for the symbols in ``symbols_file``.

        Changes to the file take effect at the next start, even without new messages: removed
        symbols are deleted, retained symbols keep their price, and added symbols have none yet.
        """
        symbol_lookup = build_symbol_lookup(
            read_distinct_symbols(self.spark, symbols_file)
        )
        self._board.recover()
        unsubscribed_df = symbol_lookup.attach_to(
            self.read(), spread_by="seq", how="left_anti"
        )
        if not unsubscribed_df.isEmpty():
            # Write tombstones so that a shard is overwritten even if it has no symbols left.
            tombstones_df = unsubscribed_df.selectExpr(
                "symbol", "NULL AS price", "NULL AS seq"
            )
            self._board.upsert(tombstones_df, ["symbol"])

        def upsert_latest_prices(ticks_df: DataFrame) -> None:
            self._board.merge(
                get_latest_ticks(symbol_lookup.matching(ticks_df, spread_by="seq")),
                lambda existing_df, updates_df: deduplicate_by_rank(
                    existing_df.unionByName(updates_df), ["symbol"], ["seq", "price"]
                ),
            )

        messages_df = read_landing_stream(
            self.spark, "ticker_messages", landing_dir, trigger_config
        )
        return start_foreach_batch(
            parse_ticks(messages_df),
            upsert_latest_prices,
            f"{self.folder}/checkpoint",
            trigger_config,
        )

    def read(self) -> DataFrame:
        """Return the latest prices as of the last completed micro-batch."""
        return self._board.read().filter("seq IS NOT NULL").drop("shard")


class TickerCandles(LiveTable):
    """Five-minute price candles for the subscribed symbols, partitioned by symbol and month."""

    sources = ("ticker_messages",)
    fact_schema = TICKS_SCHEMA
    result_schema = (
        "symbol string, time bigint, low double, high double, open double, close double, "
        "n_ticks bigint"
    )
    step = 5 * MINUTE
    result_layout = staticmethod(by_symbol_month)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        subscribed: DataFrame,
        layout: FeedLayout = FeedLayout(),
    ):
        super().__init__(spark, folder, layout)
        self._subscribed = build_symbol_lookup(subscribed)

    def facts(self, source_df: DataFrame) -> DataFrame:
        ticks_df = self._subscribed.matching(parse_ticks(source_df), spread_by="seq")
        return ticks_df.withColumn("at", F.unix_seconds("ts"))

    def summarize(self, facts_df: DataFrame) -> DataFrame:
        grouped = facts_df.groupBy("symbol", F.col("period").alias("time"))
        return grouped.agg(*build_ohlc_aggregates(), F.count("*").alias("n_ticks"))


class PriceAlerts(LiveTable):
    """The 15-minute sliding windows in which a symbol's high-to-low ratio exceeds ``swing``.

    New ticks can only widen the price range, so an alert may be updated but is never retracted.
    """

    sources = ("ticker_messages",)
    fact_schema = TICKS_SCHEMA
    result_schema = (
        "symbol string, period_start bigint, low double, high double, n_ticks bigint"
    )
    step = 5 * MINUTE
    reach_ahead = 10 * MINUTE
    period_column = "period_start"

    swing = 1.02

    def facts(self, source_df: DataFrame) -> DataFrame:
        return (
            parse_ticks(source_df)
            .filter("price > 0")
            .withColumn("at", F.unix_seconds("ts"))
        )

    def summarize(self, facts_df: DataFrame) -> DataFrame:
        price_ranges_df = facts_df.groupBy(
            "symbol", F.col("period").alias("period_start")
        ).agg(
            F.min("price").alias("low"),
            F.max("price").alias("high"),
            F.count("*").alias("n_ticks"),
        )
        return price_ranges_df.filter(F.expr("high / low") > self.swing)
