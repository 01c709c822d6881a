"""Queries that replay landed tables through a streaming job and return its output table.

The input is replayed in several batches, and the stream is stopped and restarted between them.
"""

from pyspark.sql import DataFrame, SparkSession

from candleworks.queries.candles import OHLC_AGGREGATES
from candleworks.queries.inputs import (
    IN_RANGE,
    IS_VALID_MINUTE,
    LISTED_CTE,
    PAGES_CTE,
    RANGES_CTE,
    RESPONSES_CTE,
    ROLLUP_AGGREGATES,
    SNAPSHOT_TIME,
    TICKS_CTE,
    TRADES_CTE,
    build_bucket_sql,
    build_day_sql,
    landed,
    listed,
    build_month_sql,
    build_latest_candle_sql,
    replay_table,
)
from candleworks.scratch import new_scratch_path
from candleworks.sources.store import CandleStore
from candleworks.streaming.ingest import CandleIngest, LedgeredCandleIngest
from candleworks.streaming.layouts import FeedLayout
from candleworks.streaming.responses import (
    BackfillProgress,
    FailureRates,
    HourlyCandles,
    BackfillIngest,
    start_ingest,
)
from candleworks.streaming.runner import replay
from candleworks.streaming.ticker import PriceAlerts, TickerCandles
from candleworks.streaming.trades import (
    ConfirmedTicks,
    TradeArchive,
    TradeCandles,
    TradingSessions,
)


def _infer_feed_layout(
    spark: SparkSession, data_dir: str, table: str, timestamp_col: str = "ts"
) -> FeedLayout:
    return FeedLayout.suited_to(landed(spark, data_dir, table), timestamp_col)


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of API responses into monthly partitions of deduplicated candles."""
    store = CandleStore(spark, new_scratch_path(spark, "store"))
    checkpoint_dir = new_scratch_path(spark, "checkpoint")
    replay_table(
        spark,
        data_dir,
        "api_responses",
        lambda source_dir: start_ingest(source_dir, store, checkpoint_dir),
    )
    return store.read().drop("timestamp")


STREAM_INGEST_SQL = f"""
WITH {PAGES_CTE} SELECT *, {build_month_sql("time")} AS ym FROM ({build_latest_candle_sql("page_candles")})"""


def stream_ingest_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of API responses and return a ledger of each one's inserts and updates."""
    store = CandleStore(spark, new_scratch_path(spark, "store"))
    ingest = LedgeredCandleIngest(store, new_scratch_path(spark, "ledger"))
    replay_table(spark, data_dir, "api_responses", ingest.start, strictly=True)
    return ingest.read()


STREAM_INGEST_LEDGER_SQL = f"""
WITH {PAGES_CTE},
offered AS (
    SELECT symbol, granularity, time, version, max([low, high, open, close, volume]) AS cells
    FROM page_candles GROUP BY ALL),
compared AS (
    SELECT *, lag(cells) OVER (PARTITION BY symbol, granularity, time ORDER BY version) AS held
    FROM offered),
entries AS (
    SELECT response_id, r.symbol, r.granularity, NOT answered AS failed,
        (SELECT count(*) FROM cells WHERE version = r.response_id AND NOT is_candle) AS n_bad,
        count(time) FILTER (held IS NULL) AS n_added,
        count(*) FILTER (held <> cells) AS n_revised, count(*) FILTER (held = cells) AS n_unchanged
    FROM responses r LEFT JOIN compared ON version = response_id
    GROUP BY response_id, r.symbol, r.granularity, answered)
SELECT *, CAST(sum(n_added) OVER (PARTITION BY symbol, granularity ORDER BY response_id) AS BIGINT)
    AS n_stored
FROM entries"""


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of API responses and return rejected responses and elements with reasons."""
    store = CandleStore(spark, new_scratch_path(spark, "store"))
    ingest = CandleIngest(store, new_scratch_path(spark, "checkpoint"))
    replay_table(spark, data_dir, "api_responses", ingest.start)
    return ingest.dead_letters.read().drop("content")


STREAM_DEAD_LETTERS_SQL = f"""
WITH {PAGES_CTE},
letters AS (
    SELECT response_id, symbol, granularity, NULL AS pos, outcome AS reason, received_at
    FROM responses WHERE NOT answered
    UNION ALL
    SELECT response_id, symbol, granularity, pos, CASE
        WHEN json_type(element) IS DISTINCT FROM 'ARRAY' THEN 'not_a_row'
        WHEN json_array_length(element) < 6 THEN 'too_few_cells'
        WHEN time = try_cast(element ->> 0 AS DOUBLE) THEN 'bad_value'
        ELSE 'bad_time' END, received_at
    FROM cells WHERE NOT is_candle)
SELECT * EXCLUDE (received_at), {build_day_sql(build_bucket_sql("received_at", 1))} AS day FROM letters"""


def stream_requested_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the requested backfills as a stream and summarize the results per request."""
    ingest = BackfillIngest(
        landed(spark, data_dir, "backfill_requests"),
        CandleStore(spark, new_scratch_path(spark, "store")),
        new_scratch_path(spark, "requested"),
        SNAPSHOT_TIME,
    )
    replay_table(spark, data_dir, "api_responses", ingest.start)
    return ingest.read()


STREAM_REQUESTED_BACKFILL_SQL = f"""
WITH {RANGES_CTE}, {PAGES_CTE},
failures AS (
    SELECT request_id, count(f.response_id) AS n_failed
    FROM ranges r LEFT JOIN (FROM responses WHERE NOT answered) f
        ON f.symbol = r.symbol AND f.granularity = r.granularity
        AND f.window_start <= r.end_time AND f.window_end >= r.start_time
    GROUP BY ALL)
SELECT request_id, count(c.time) AS n_candles, max(c.time) AS last_time, sum(c.volume) AS volume,
    n_failed
FROM ranges r JOIN failures USING (request_id)
LEFT JOIN ({build_latest_candle_sql("page_candles")}) c ON {IN_RANGE} GROUP BY ALL"""


def stream_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain an hourly rollup as new and revised minute candles arrive."""
    hourly_candles = HourlyCandles(spark, new_scratch_path(spark, "hourly"))
    replay_table(spark, data_dir, "api_responses", hourly_candles.start)
    return hourly_candles.read()


STREAM_HOURLY_ROLLUP_SQL = f"""
WITH {PAGES_CTE}
SELECT symbol, minutes.time // 3600 * 3600 AS time, {ROLLUP_AGGREGATES}, count(*) AS n_minutes
FROM ({build_latest_candle_sql("page_candles")}) minutes WHERE {IS_VALID_MINUTE} GROUP BY ALL"""


def stream_backfill_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track backfill progress per series: time range, next cursor and remaining gaps."""
    progress = BackfillProgress(spark, new_scratch_path(spark, "progress"))
    replay_table(spark, data_dir, "api_responses", progress.start)
    return progress.read()


STREAM_BACKFILL_PROGRESS_SQL = f"""
WITH {PAGES_CTE},
steps AS (
    SELECT *, time - lag(time) OVER (PARTITION BY symbol, granularity ORDER BY time) AS step
    FROM (SELECT DISTINCT symbol, granularity, time FROM page_candles))
SELECT symbol, granularity, min(time) AS first_time, max(time) AS last_time,
    max(time) + granularity AS next_time, count(*) AS n_candles,
    count(*) FILTER (step > granularity) AS n_gaps
FROM steps GROUP BY symbol, granularity"""


def stream_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fetch failure rate over a one-hour sliding window and flag outages."""
    layout = _infer_feed_layout(spark, data_dir, "api_responses", "received_at")
    rates = FailureRates(spark, new_scratch_path(spark, "failure-rates"), layout)
    replay_table(spark, data_dir, "api_responses", rates.start)
    return rates.read()


STREAM_FAILURE_RATES_SQL = f"""
WITH {RESPONSES_CTE}
SELECT {build_bucket_sql("received_at", 900)} - back AS period_start, count(*) AS n_responses,
    count(*) FILTER (NOT answered) AS n_failed, n_failed / n_responses AS failed_share,
    n_responses >= 5 AND 2 * n_failed >= n_responses AS alert
FROM (SELECT received_at, answered, unnest([0, 900, 1800, 2700]) AS back FROM responses)
GROUP BY period_start"""


def stream_ticker_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the ticker feed of the listed symbols into stored five-minute price candles."""
    symbols = listed(spark, data_dir)
    layout = _infer_feed_layout(spark, data_dir, "ticker_messages")
    candles = TickerCandles(
        spark, new_scratch_path(spark, "ticker-candles"), symbols, layout
    )
    replay_table(spark, data_dir, "ticker_messages", candles.start)
    return candles.read()


STREAM_TICKER_CANDLES_SQL = f"""
WITH {TICKS_CTE}, {LISTED_CTE}
SELECT symbol, {build_bucket_sql("ts", 300)} AS time, {OHLC_AGGREGATES}, count(*) AS n_ticks
FROM ticks WHERE symbol IN (FROM listed) GROUP BY ALL"""


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when a price moves more than 2% within a 15-minute sliding window."""
    layout = _infer_feed_layout(spark, data_dir, "ticker_messages")
    alerts = PriceAlerts(spark, new_scratch_path(spark, "alerts"), layout)
    replay_table(spark, data_dir, "ticker_messages", alerts.start)
    return alerts.read()


STREAM_PRICE_ALERTS_SQL = f"""
WITH {TICKS_CTE}
SELECT symbol, {build_bucket_sql("ts", 300)} - back AS period_start, min(price) AS low,
    max(price) AS high, count(*) AS n_ticks
FROM (SELECT *, unnest([0, 300, 600]) AS back FROM ticks WHERE price > 0)
GROUP BY ALL HAVING high / low > 1.02"""


def stream_build_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain minute candles from a stream that contains late and duplicate trades."""
    layout = _infer_feed_layout(spark, data_dir, "trade_ticks")
    candles = TradeCandles(spark, new_scratch_path(spark, "trade-candles"), layout)
    replay_table(spark, data_dir, "trade_ticks", candles.start)
    return candles.read()


STREAM_BUILD_CANDLES_SQL = f"""
WITH {TRADES_CTE}
SELECT symbol, {build_bucket_sql("ts", 60)} AS time, {OHLC_AGGREGATES}, sum(size) AS volume,
    count(*) AS n_trades
FROM trades GROUP BY ALL"""


def stream_archive_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the listed symbols' streamed trades into daily partitions, each exactly once."""
    archive = TradeArchive(
        spark, new_scratch_path(spark, "trade-archive"), listed(spark, data_dir)
    )
    replay_table(spark, data_dir, "trade_ticks", archive.start)
    return archive.read()


STREAM_ARCHIVE_TRADES_SQL = f"""
WITH {LISTED_CTE}
SELECT DISTINCT *, {build_day_sql(build_bucket_sql("ts", 1))} AS day
FROM trade_ticks WHERE symbol IN (FROM listed)"""


def stream_trading_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each symbol's trade stream, starting a new session after each trading halt."""
    layout = _infer_feed_layout(spark, data_dir, "trade_ticks")
    sessions = TradingSessions(spark, new_scratch_path(spark, "sessions"), layout)
    replay_table(spark, data_dir, "trade_ticks", sessions.start)
    return sessions.read()


STREAM_TRADING_SESSIONS_SQL = f"""
WITH {TRADES_CTE},
paused AS (
    SELECT *, epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY symbol ORDER BY ts)) AS pause
    FROM trades),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY symbol ORDER BY ts) AS n
    FROM paused)
SELECT symbol, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_trades, sum(size) AS volume
FROM numbered GROUP BY symbol, n"""


def stream_confirm_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the ticker stream to the trade stream and count the trades at each quoted price."""
    layout = _infer_feed_layout(spark, data_dir, "trade_ticks")
    confirmed_ticks = ConfirmedTicks(
        spark, new_scratch_path(spark, "confirmed"), layout
    )
    inputs_by_dir = {
        new_scratch_path(spark, "landing"): landed(spark, data_dir, table)
        for table in ("ticker_messages", "trade_ticks")
    }
    replay(inputs_by_dir, "seq", lambda: confirmed_ticks.start(*inputs_by_dir))
    return confirmed_ticks.read()


STREAM_CONFIRM_TICKS_SQL = f"""
WITH {TICKS_CTE}
SELECT q.seq, q.pos, q.symbol, q.price, count(t.seq) AS n_trades
FROM ticks q LEFT JOIN (SELECT DISTINCT * FROM trade_ticks) t
    ON t.symbol = q.symbol AND t.price = q.price
    AND epoch_us(t.ts) - epoch_us(q.ts) BETWEEN -60000000 AND 1000000
GROUP BY ALL"""
