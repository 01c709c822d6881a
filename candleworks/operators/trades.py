"""Operators for captured trades, including joins with the ticker feed.

``seq`` and ``pos`` uniquely identify a trade. Trades are ordered by ts, seq and pos.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candleworks.functions.times import bucket_start, epoch_to_utc_date
from candleworks.market import HOUR, MICROS_PER_SECOND
from candleworks.operators.joins import with_non_null_keys
from candleworks.operators.ordered import (
    BLOCK_ROW_LIMIT,
    WindowFrame,
    WindowAggregate,
    has_oversized_block,
    with_balanced_blocks,
    with_running_aggregates,
)
from candleworks.scratch import materialize

TRADE_COLUMNS = ("seq", "pos", "symbol", "ts", "price", "size")

# Maximum inactivity gap, in seconds, within a single trading session.
SESSION_GAP = 1800


def get_valid_trades(raw_trades: DataFrame) -> DataFrame:
    """Return deduplicated trades with a non-null symbol and timestamp and a positive price."""
    trades = with_non_null_keys(raw_trades, "symbol", "ts").filter("price > 0")
    return trades.select(*TRADE_COLUMNS).distinct()


def with_daily_vwap(
    raw_trades: DataFrame, block_rows: int = BLOCK_ROW_LIMIT
) -> DataFrame:
    """Compute the running volume and VWAP per symbol and UTC day for each trade.

    Only trades with a positive price and size are included. Each day is aggregated in parallel in
    hourly blocks. If a symbol has more than ``block_rows`` trades in one hour, balanced blocks are
    used instead to handle the skew.
    """
    keys = ["symbol", "day"]
    order_by = ["ts", "seq", "pos"]
    hour = bucket_start(F.unix_seconds("ts"), HOUR)
    trades = get_valid_trades(raw_trades.filter("size > 0")).withColumn(
        "day", epoch_to_utc_date(hour)
    )
    if has_oversized_block(raw_trades, ["symbol"], hour, block_rows):
        trades = with_balanced_blocks(trades, keys, order_by)
    else:
        trades = trades.withColumn("block", hour)
    running_totals = with_running_aggregates(
        trades,
        keys,
        order_by,
        "block",
        day_volume=WindowAggregate("sum", "size"),
        turnover=WindowAggregate("sum", F.expr("price * size")),
    )
    return running_totals.selectExpr(
        "seq", "pos", *keys, "day_volume", "turnover / day_volume AS vwap"
    )


def with_asof_tick_price(
    raw_trades: DataFrame,
    ticks: DataFrame,
    max_age: int = 300,
    block_rows: int = BLOCK_ROW_LIMIT,
) -> DataFrame:
    """As-of join each valid trade to its symbol's latest tick, if at most ``max_age`` seconds old.

    The join unions ticks and trades and forward-fills the latest tick, so no trade is compared
    with more than one tick. Blocks are assigned as in :func:`with_daily_vwap`.
    """
    keys = ["symbol"]
    order_by = ["ts", "is_trade", "seq", "pos"]
    hour = bucket_start(F.unix_seconds("ts"), HOUR)
    quotes = materialize(
        ticks.groupBy("symbol", "ts")
        .agg(F.expr("max(struct(seq, pos, price)) AS tick"))
        .selectExpr("symbol", "ts", "tick.*", "false AS is_trade")
    )
    trades = (
        get_valid_trades(raw_trades).drop("size").withColumn("is_trade", F.lit(True))
    )
    events = trades.unionByName(quotes)
    if has_oversized_block(
        raw_trades.unionByName(quotes, allowMissingColumns=True), keys, hour, block_rows
    ):
        events = with_balanced_blocks(events, keys, order_by)
    else:
        events = events.withColumn("block", hour)
    last_tick = WindowAggregate(
        "max", F.expr("if(is_trade, NULL, struct(ts, seq, price))")
    )
    trades_with_tick = (
        with_running_aggregates(events, keys, order_by, "block", board=last_tick)
        .filter("is_trade")
        .withColumn("age", F.expr("unix_micros(ts) - unix_micros(board.ts)"))
    )
    is_recent = f"age <= {max_age * MICROS_PER_SECOND}"
    return trades_with_tick.selectExpr(
        "seq",
        "pos",
        "symbol",
        "price",
        f"if({is_recent}, board.price, NULL) AS board_price",
        f"if({is_recent}, board.seq, NULL) AS board_seq",
        f"if({is_recent}, age, NULL) AS age_us",
    )


def count_confirmations(
    ticks: DataFrame,
    trades: DataFrame | None = None,
    before: int = 60,
    after: int = 1,
    block_rows: int = BLOCK_ROW_LIMIT,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``n_trades`` to each tick: the number of distinct trades with the same symbol and price.

    A trade counts if it occurs from ``before`` seconds before the tick to ``after`` seconds after
    it, and also matches on the ``within`` columns. If one table holds both ticks and trades,
    flagged by ``is_trade``, pass it alone as ``ticks`` so that a single scan covers both.

    A pegged symbol repeats one price all day, so joining ticks to trades would explode the row
    count. Instead, each trade increments a running count for the interval in which it can confirm
    a tick. If one price has more than ``block_rows`` events, they are split into balanced blocks.
    """
    keys = ["symbol", *within]
    price_keys = [*keys, "price"]
    order_by = ["micros", "is_tick", "seq", "pos"]
    feed = ticks
    if trades is not None:
        flagged_trades = trades.selectExpr(
            *price_keys, "seq", "pos", "ts", "true AS is_trade"
        )
        feed = ticks.withColumn("is_trade", F.lit(False))
        feed = feed.unionByName(flagged_trades, allowMissingColumns=True)
    start_offset = -after * MICROS_PER_SECOND
    end_offset = before * MICROS_PER_SECOND + 1
    offset_sql = (
        f"CASE step WHEN 1 THEN {start_offset} WHEN -1 THEN {end_offset} ELSE 0 END"
    )
    deltas = feed.selectExpr(
        "*", "explode(if(is_trade, array(1, -1), array(0))) AS step"
    )
    events = deltas.selectExpr(
        "*", f"unix_micros(ts) + {offset_sql} AS micros", "step = 0 AS is_tick"
    )
    if has_oversized_block(events, keys, F.col("price"), block_rows):
        balanced_events = with_balanced_blocks(events, price_keys, order_by)
        running_counts = with_running_aggregates(
            balanced_events,
            price_keys,
            order_by,
            "block",
            n_trades=WindowAggregate("sum", "step"),
        )
    else:
        running_window = WindowFrame.THROUGH.window(price_keys, order_by)
        running_counts = events.withColumn(
            "n_trades", F.sum("step").over(running_window)
        )
    return running_counts.filter("is_tick").select(*ticks.columns, "n_trades")


def build_partial_sessions(trades: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Pre-aggregate deduplicated trades by symbol into buckets of ``gap`` seconds.

    A bucket is too short to contain a session boundary.
    """
    bucket = bucket_start(F.unix_seconds("ts"), gap).alias("time")
    return trades.groupBy("symbol", bucket).agg(
        F.expr("min(ts) AS first_ts"),
        F.expr("max(ts) AS last_ts"),
        F.expr("count(*) AS n_trades"),
        F.expr("sum(size) AS volume"),
    )


def merge_partial_sessions(
    partial_sessions: DataFrame, gap: int = SESSION_GAP
) -> DataFrame:
    """Merge the output of :func:`build_partial_sessions` into sessions.

    A session ends after more than ``gap`` seconds of inactivity.
    """
    symbol_window = Window.partitionBy("symbol").orderBy("time")
    idle_micros = F.unix_micros("first_ts") - F.unix_micros(
        F.lag("last_ts").over(symbol_window)
    )
    return (
        partial_sessions.withColumn("opens", idle_micros > gap * MICROS_PER_SECOND)
        .withColumn("session", F.count_if("opens").over(symbol_window))
        .groupBy("symbol", "session")
        .agg(
            F.expr("min(first_ts) AS first_ts"),
            F.expr("max(last_ts) AS last_ts"),
            F.expr("sum(n_trades) AS n_trades"),
            F.expr("sum(volume) AS volume"),
        )
        .drop("session")
    )
