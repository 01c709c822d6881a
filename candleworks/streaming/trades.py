"""Streaming jobs that process captured trades."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candleworks.functions.times import bucket_start, epoch_to_utc_date
from candleworks.market import MINUTE
from candleworks.operators.candles import build_trade_bars
from candleworks.operators.joins import build_symbol_lookup
from candleworks.operators.ticker import parse_ticks
from candleworks.operators.trades import (
    SESSION_GAP,
    count_confirmations,
    merge_partial_sessions,
    build_partial_sessions,
)
from candleworks.schemas import TRADE_TICKS_SCHEMA, VALUES_DDL
from candleworks.scratch import cached
from candleworks.sources.partitioned import PartitionedTable
from candleworks.streaming.layouts import build_range_filter
from candleworks.streaming.live_table import LiveTable
from candleworks.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    start_foreach_batch,
    read_landing_stream,
)
from candleworks.streaming.ticker import TICKS_SCHEMA


class TradeArchive:
    """Deduplicated trades for the ``subscribed`` symbols, partitioned by day under ``folder``.

    Each micro-batch appends only the trades that are not yet archived, so nothing is rewritten and
    no separate deduplication state is needed.
    """

    def __init__(self, spark: SparkSession, folder: str, subscribed: DataFrame):
        self.spark = spark
        self.folder = folder
        self._subscribed = build_symbol_lookup(subscribed)
        self.table = PartitionedTable(
            spark,
            f"{folder}/trades",
            f"{TRADE_TICKS_SCHEMA}, day date",
            ["day"],
            sort_by=["seq", "pos"],
            derived={"day": epoch_to_utc_date(F.unix_seconds("ts"))},
        )

    def start(
        self, landing_dir: str, trigger_config: TriggerConfig = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start streaming from ``landing_dir``, resuming from the checkpoint if there is one."""
        source_df = read_landing_stream(
            self.spark, "trade_ticks", landing_dir, trigger_config
        )
        return start_foreach_batch(
            source_df, self.apply, f"{self.folder}/checkpoint", trigger_config
        )

    def read(self) -> DataFrame:
        """Return the archived trades."""
        return self.table.read()

    def apply(self, batch_df: DataFrame) -> None:
        """Append a micro-batch's new trades to the archive."""
        with cached(
            self._subscribed.matching(batch_df.distinct(), spread_by="seq")
        ) as trades_df:
            # Files are in arrival order, so min/max statistics skip nearly all older files.
            seq_filter = build_range_filter(trades_df, "seq", F.shiftright("seq", 16))
            existing_df = self.table.read_around(trades_df).filter(seq_filter)
            self.table.append(trades_df.join(existing_df, ["seq", "pos"], "left_anti"))


class _PricedTradesBase(LiveTable):
    sources = ("trade_ticks",)
    fact_schema = TRADE_TICKS_SCHEMA

    def facts(self, source_df: DataFrame) -> DataFrame:
        return source_df.filter("price > 0").withColumn("at", F.unix_seconds("ts"))


class TradeCandles(_PricedTradesBase):
    """Minute candles aggregated from trades. A late trade updates the candle for its minute."""

    result_schema = f"symbol string, time bigint, {VALUES_DDL}, n_trades bigint"
    step = MINUTE

    def summarize(self, facts_df: DataFrame) -> DataFrame:
        return build_trade_bars(facts_df, self.step)


class TradingSessions(_PricedTradesBase):
    """Trading sessions per symbol, split at inactivity gaps of more than 30 minutes.

    Partial sessions are stored per 30-minute bucket and merged on read, so a late trade that
    connects two long sessions updates only one row.
    """

    result_schema = (
        "symbol string, time bigint, first_ts timestamp, last_ts timestamp, n_trades bigint, "
        "volume double"
    )
    step = SESSION_GAP

    def summarize(self, facts_df: DataFrame) -> DataFrame:
        return build_partial_sessions(facts_df, self.step)

    def read(self) -> DataFrame:
        return merge_partial_sessions(super().read(), self.step)


class ConfirmedTicks(LiveTable):
    """Each tick with the count of same-price trades from one minute before to one second after.

    Spark's stream-stream outer join requires watermarks. Instead, both streams are written to one
    fact log, and a tick's count is recomputed whenever a trade close to it in time arrives.
    """

    sources = ("ticker_messages", "trade_ticks")
    fact_schema = f"{TICKS_SCHEMA}, is_trade boolean"
    result_schema = (
        "seq bigint, pos int, symbol string, price double, n_trades bigint, time bigint"
    )
    step = 5 * MINUTE
    reach_back = MINUTE
    reach_ahead = 1
    rereads_facts = True

    def combine(self, *source_dfs: DataFrame) -> DataFrame:
        messages_df, trades_df = source_dfs
        ticks_df = parse_ticks(messages_df).withColumn("is_trade", F.lit(False))
        return ticks_df.unionByName(
            trades_df.drop("size").withColumn("is_trade", F.lit(True))
        )

    def facts(self, source_df: DataFrame) -> DataFrame:
        return source_df.filter("price IS NOT NULL").withColumn(
            "at", F.unix_seconds("ts")
        )

    def summarize(self, facts_df: DataFrame) -> DataFrame:
        counts_df = count_confirmations(
            facts_df.drop("at"),
            before=self.reach_back,
            after=self.reach_ahead,
            within=["period"],
        )
        return counts_df.withColumnRenamed("period", "time")

    def read(self) -> DataFrame:
        return super().read().drop("time")

    def _in_periods(self, facts_df: DataFrame) -> DataFrame:
        """Assign trades to every period whose ticks they may confirm, and ticks to their own only."""
        is_own_period = F.col("period") == bucket_start("at", self.step)
        return super()._in_periods(facts_df).filter(F.col("is_trade") | is_own_period)
