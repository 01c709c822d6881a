"""Tick parsing, latest-price snapshots and health metrics for the live price feed.

The latest tick is determined by arrival order, regardless of timestamps: the highest ``seq``, then
the highest ``pos`` within that message.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candleworks.functions.columns import with_column_once
from candleworks.functions.payloads import parse_decimal, is_finite, parse_json
from candleworks.functions.times import (
    TimeLike,
    bucket_number,
    bucket_start,
    ceil_to_bucket,
    parse_iso,
    to_whole_epoch_seconds,
)
from candleworks.market import HOUR, MICROS_PER_SECOND
from candleworks.operators.intervals import find_sequence_gaps

_FRAME_SCHEMA = (
    "struct<channel:string,"
    "events:array<struct<tickers:array<struct<product_id:string,price:string>>>>>"
)

# Null unless the frame is on the ticker channel.
_TICKER_ENTRIES = (
    "if(frame.channel = 'ticker', flatten(array_compact(frame.events.tickers)), NULL)"
)

_SEQUENCE_BLOCK_SIZE = 1 << 18


def _with_parsed_frame(messages: DataFrame, schema: str) -> DataFrame:
    """Add the parsed ``frame``; null unless the message is a JSON object."""
    return with_column_once(messages, "frame", parse_json("value", schema))


def parse_ticks(messages: DataFrame) -> DataFrame:
    """Flatten ticker messages into seq, pos, symbol, ts and price.

    Entries without a symbol or a finite price are skipped, but still count towards ``pos``.
    There is no shuffle, so this works on streams. Duplicate messages are not deduplicated.
    """
    entries = _with_parsed_frame(messages, _FRAME_SCHEMA).selectExpr(
        "seq", "ts", f"posexplode({_TICKER_ENTRIES}) AS (pos, entry)"
    )
    with_price = with_column_once(entries, "price", parse_decimal(F.col("entry.price")))
    ticks = with_price.selectExpr(
        "seq", "pos", "entry.product_id AS symbol", "ts", "price"
    )
    return ticks.filter(F.isnotnull("symbol") & is_finite("price"))


def get_latest_ticks(ticks: DataFrame) -> DataFrame:
    """Return the last received price, seq and ts for each symbol. Also works on streams."""
    latest = ticks.groupBy("symbol").agg(
        F.expr("max(struct(seq, pos, price, ts)) AS tick")
    )
    return latest.select("symbol", "tick.price", "tick.seq", "tick.ts")


def classify_price_freshness(
    ticks: DataFrame, subscribed: DataFrame, as_of: TimeLike, stale_after: int = HOUR
) -> DataFrame:
    """Classify each subscribed symbol's price as fresh, stale or silent (no ticks received)."""
    age = F.lit(to_whole_epoch_seconds(as_of)) - F.unix_seconds("ts")
    state = (
        F.when(F.isnull("seq"), "silent")
        .when(age > stale_after, "stale")
        .otherwise("fresh")
    )
    return subscribed.join(get_latest_ticks(ticks), "symbol", "left").select(
        "symbol", "price", "seq", age.alias("age_seconds"), state.alias("state")
    )


def build_hourly_price_snapshots(
    ticks: DataFrame, start: TimeLike, end: TimeLike
) -> DataFrame:
    """Reconstruct each symbol's latest price at every full hour from ``start`` to ``end``.

    Ticks are first reduced to one per symbol and hour, then forward-filled.
    """
    first_hour = ceil_to_bucket(F.lit(to_whole_epoch_seconds(start)), HOUR)
    end_seconds = to_whole_epoch_seconds(end)
    hour_micros = HOUR * MICROS_PER_SECOND
    effective_from = bucket_number(
        ceil_to_bucket(F.unix_micros("ts"), hour_micros), MICROS_PER_SECOND
    )
    hourly_ticks = (
        ticks.withColumn("since", F.greatest(effective_from, first_hour))
        .filter(f"since <= {end_seconds}")
        .groupBy("symbol", "since")
        .agg(F.expr("max(struct(seq, pos, price)) AS tick"))
    )
    symbol_window = Window.partitionBy("symbol").orderBy("since")
    price_intervals = hourly_ticks.withColumns(
        {
            "tick": F.max("tick").over(symbol_window),
            "until": F.coalesce(
                F.lead("since").over(symbol_window) - HOUR, F.lit(end_seconds)
            ),
        }
    )
    return price_intervals.selectExpr(
        f"explode(sequence(since, until, {HOUR})) AS board_time",
        "symbol",
        "tick.price",
        "tick.seq",
    )


def compute_hourly_feed_health(messages: DataFrame) -> DataFrame:
    """Count duplicate, malformed and non-ticker messages, and valid and invalid entries, per hour."""

    def is_valid_tick(entry: Column) -> Column:
        return F.isnotnull(entry["product_id"]) & is_finite(
            parse_decimal(entry["price"])
        )

    entries = F.expr(f"coalesce({_TICKER_ENTRIES}, array())")
    message_stats = _with_parsed_frame(messages, _FRAME_SCHEMA).select(
        "seq",
        bucket_start(F.unix_seconds("ts"), HOUR).alias("hour_start"),
        F.expr("frame IS NULL AS malformed"),
        F.expr("frame.channel <=> 'ticker' AS on_channel"),
        F.size(entries).alias("n_entries"),
        F.size(F.filter(entries, is_valid_tick)).alias("n_good"),
    )
    return (
        message_stats.groupBy(*message_stats.columns)
        .agg(F.count("*").alias("n_copies"))
        .groupBy("hour_start")
        .agg(
            F.expr("count(*) AS n_messages"),
            F.expr("sum(n_copies - 1) AS n_repeats"),
            F.expr("count_if(malformed) AS n_malformed"),
            F.expr("count_if(NOT malformed AND NOT on_channel) AS n_other"),
            F.expr("sum(n_good) AS n_ticks"),
            F.expr("sum(n_entries - n_good) AS n_bad_entries"),
        )
    )


def find_lost_messages(messages: DataFrame) -> DataFrame:
    """Find gaps in each connection's sequence numbers. ``next_seq`` is where the feed resumed."""
    sequence_numbers = (
        _with_parsed_frame(messages, "struct<sequence_num:bigint>")
        .withColumn("number", F.col("frame.sequence_num"))
        .filter("number IS NOT NULL")
        .groupBy("connection_id", "number")
        .agg(F.min("seq").alias("next_seq"))
    )
    gaps = find_sequence_gaps(
        sequence_numbers, ["connection_id"], "number", F.lit(1), _SEQUENCE_BLOCK_SIZE
    )
    return gaps.selectExpr(
        "connection_id",
        "start AS first_missing",
        "end AS last_missing",
        "n_missing",
        "next_seq",
    )


def compute_message_delays(messages: DataFrame) -> DataFrame:
    """Return seq, ts and ``delay_us`` for each distinct message that has a send timestamp."""
    delay = F.unix_micros("ts") - F.unix_micros(parse_iso("frame.timestamp"))
    with_delay = with_column_once(
        _with_parsed_frame(messages, "struct<timestamp:string>"), "delay_us", delay
    )
    return (
        with_delay.filter("delay_us IS NOT NULL")
        .select("seq", "ts", "delay_us")
        .distinct()
    )
