"""Queries over landed ticker messages and captured trades."""

from pyspark.sql import DataFrame, SparkSession

from candleworks.functions.times import TimeLike
from candleworks.operators.joins import build_symbol_lookup
from candleworks.operators.ticker import (
    build_hourly_price_snapshots,
    compute_hourly_feed_health,
    get_latest_ticks,
    find_lost_messages,
    classify_price_freshness,
)
from candleworks.operators.trades import with_asof_tick_price, with_daily_vwap
from candleworks.queries.inputs import (
    FRAMES_CTE,
    LISTED_CTE,
    SNAPSHOT_TIME,
    TICKS_CTE,
    TRADES_CTE,
    build_bucket_sql,
    build_day_sql,
    landed,
    listed,
    load_ticks,
)


def flatten_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten raw ticker messages into one typed row per quoted price."""
    return load_ticks(spark, data_dir).distinct()


FLATTEN_TICKERS_SQL = f"WITH {TICKS_CTE} SELECT * FROM ticks"


def filter_subscribed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter a shared feed to the ticks of the listed symbols."""
    subscribed_symbols = build_symbol_lookup(listed(spark, data_dir))
    return subscribed_symbols.matching(
        load_ticks(spark, data_dir), spread_by="seq"
    ).distinct()


FILTER_SUBSCRIBED_SQL = f"""
WITH {TICKS_CTE}, {LISTED_CTE} SELECT * FROM ticks WHERE symbol IN (FROM listed)"""


def latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last received price for every symbol in the feed, including unlisted ones."""
    return get_latest_ticks(load_ticks(spark, data_dir))


LATEST_PRICES_SQL = f"""
WITH {TICKS_CTE}
SELECT symbol, price, seq, ts FROM ticks
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY seq DESC, pos DESC) = 1"""


def stale_prices(
    spark: SparkSession, data_dir: str, as_of: TimeLike = SNAPSHOT_TIME
) -> DataFrame:
    """Return the latest price for each listed symbol, flagging stale or missing prices."""
    return classify_price_freshness(
        load_ticks(spark, data_dir), listed(spark, data_dir), as_of
    )


STALE_PRICES_SQL = f"""
WITH {LISTED_CTE}, board AS ({LATEST_PRICES_SQL})
SELECT symbol, price, seq, 1710460800 - {build_bucket_sql("ts", 1)} AS age_seconds,
    CASE WHEN seq IS NULL THEN 'silent' WHEN age_seconds > 3600 THEN 'stale' ELSE 'fresh' END
        AS state
FROM listed LEFT JOIN board USING (symbol)"""


def price_board_history(
    spark: SparkSession,
    data_dir: str,
    start: TimeLike = "2024-02-01T01:00:00Z",
    end: TimeLike = SNAPSHOT_TIME,
) -> DataFrame:
    """Build a snapshot of each symbol's latest price at every hour boundary."""
    return build_hourly_price_snapshots(load_ticks(spark, data_dir), start, end)


PRICE_BOARD_HISTORY_SQL = f"""
WITH {TICKS_CTE}
SELECT board_time, symbol, arg_max(price, CAST(seq AS HUGEINT) * 1000000 + pos) AS price,
    max(seq) AS seq
FROM range(1706749200, 1710460801, 3600) hours(board_time)
JOIN ticks ON epoch_us(ts) <= board_time * 1000000 GROUP BY ALL"""


def trades_with_board_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each trade to the last ticker price received in the preceding five minutes."""
    return with_asof_tick_price(
        landed(spark, data_dir, "trade_ticks"), load_ticks(spark, data_dir)
    )


TRADES_WITH_BOARD_PRICE_SQL = f"""
WITH {TICKS_CTE}, {TRADES_CTE}
SELECT t.seq, t.pos, t.symbol, t.price, q.price AS board_price, q.seq AS board_seq,
    epoch_us(t.ts) - epoch_us(q.ts) AS age_us
FROM trades t LEFT JOIN ticks q ON q.symbol = t.symbol
    AND epoch_us(q.ts) BETWEEN epoch_us(t.ts) - 300000000 AND epoch_us(t.ts)
QUALIFY row_number()
    OVER (PARTITION BY t.seq, t.pos ORDER BY q.ts DESC, q.seq DESC, q.pos DESC) = 1"""


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed's ticks and its duplicate, malformed and non-ticker messages per hour."""
    return compute_hourly_feed_health(landed(spark, data_dir, "ticker_messages"))


FEED_HEALTH_SQL = f"""
WITH {TICKS_CTE},
counted AS (
    SELECT *, (SELECT count(*) FROM ticks WHERE ticks.seq = frames.seq) AS n_good,
        (SELECT count(*) FROM entries WHERE entries.seq = frames.seq) AS n_entries
    FROM frames)
SELECT {build_bucket_sql("ts", 3600)} AS hour_start, count(*) AS n_messages,
    CAST(sum(n_copies - 1) AS BIGINT) AS n_repeats, count(*) - count(frame) AS n_malformed,
    count(frame) FILTER ((frame ->> 'channel') IS DISTINCT FROM 'ticker') AS n_other,
    CAST(sum(n_good) AS BIGINT) AS n_ticks,
    CAST(sum(n_entries - n_good) AS BIGINT) AS n_bad_entries
FROM counted GROUP BY ALL"""


def feed_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect lost messages per connection from gaps in the sender's sequence numbers."""
    return find_lost_messages(landed(spark, data_dir, "ticker_messages"))


FEED_SEQUENCE_GAPS_SQL = f"""
WITH {FRAMES_CTE},
numbers AS (
    SELECT connection_id, CAST(frame ->> 'sequence_num' AS BIGINT) AS number, min(seq) AS next_seq
    FROM frames WHERE json_type(frame, '$.sequence_num') IN ('BIGINT', 'UBIGINT') GROUP BY ALL)
SELECT connection_id,
    lag(number) OVER (PARTITION BY connection_id ORDER BY number) + 1 AS first_missing,
    number - 1 AS last_missing, number - first_missing AS n_missing, next_seq
FROM numbers QUALIFY n_missing > 0"""


def running_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running daily volume and volume-weighted average price (VWAP) for each trade."""
    return with_daily_vwap(landed(spark, data_dir, "trade_ticks"))


RUNNING_VWAP_SQL = f"""
WITH {TRADES_CTE}
SELECT seq, pos, symbol, day, sum(size) OVER so_far AS day_volume,
    sum(price * size) OVER so_far / day_volume AS vwap
FROM (SELECT *, {build_day_sql(build_bucket_sql("ts", 1))} AS day FROM trades WHERE size > 0)
WINDOW so_far AS (PARTITION BY symbol, day ORDER BY ts, seq, pos)"""
