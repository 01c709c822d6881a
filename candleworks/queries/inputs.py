"""Shared query inputs and their equivalent DuckDB common table expressions (CTEs)."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from candleworks.functions.times import TimeLike
from candleworks.operators.candles import get_minute_candles
from candleworks.operators.requests import accepted_ranges, validate_requests
from candleworks.operators.symbols import get_distinct_symbols
from candleworks.operators.ticker import parse_ticks
from candleworks.scratch import new_scratch_path
from candleworks.sources.tables import read_landing_table
from candleworks.streaming.runner import replay

# Default as-of time for queries. It is fixed so that results are reproducible.
SNAPSHOT_TIME = "2024-03-15T00:00:00Z"

# Name of the list of symbols to download and subscribe to.
MAIN_LIST = "main"

_ARRIVAL_ORDER = {
    "api_responses": "response_id",
    "ticker_messages": "seq",
    "trade_ticks": "seq",
}


def landed(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a landing table with its declared schema."""
    return read_landing_table(spark, table, f"{data_dir}/{table}.parquet")


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    start_query: Callable[[str], StreamingQuery],
    strictly: bool = False,
) -> None:
    """Replay a landing table through the stream ``start_query`` starts on a landing directory."""
    landing_dir = new_scratch_path(spark, "landing")
    dfs_by_dir = {landing_dir: landed(spark, data_dir, table)}
    replay(
        dfs_by_dir,
        _ARRIVAL_ORDER[table],
        lambda: start_query(landing_dir),
        strictly=strictly,
    )


def build_day_sql(epoch_seconds: str) -> str:
    """Build DuckDB SQL that converts epoch seconds to a UTC date."""
    return f"CAST(make_timestamp(({epoch_seconds}) * 1000000) AS DATE)"


def build_month_sql(epoch_seconds: str) -> str:
    """Build DuckDB SQL that converts epoch seconds to a UTC year-month, such as 202402."""
    return f"CAST(strftime({build_day_sql(epoch_seconds)}, '%Y%m') AS INTEGER)"


def build_bucket_sql(timestamp: str, bucket_seconds: int | str) -> str:
    """Build DuckDB SQL that truncates a timestamp to its bucket start, in epoch seconds."""
    return f"(epoch_us({timestamp}) // 1000000 // {bucket_seconds} * {bucket_seconds})"


def build_latest_candle_sql(relation: str, tie_break: str = "time") -> str:
    """Build DuckDB SQL that deduplicates ``relation`` to the latest version of each candle."""
    order_by = ", ".join(
        f"{name} DESC NULLS LAST"
        for name in ("version", "low", "high", "open", "close", "volume")
    )
    return f"""SELECT * FROM {relation} QUALIFY row_number() OVER (
        PARTITION BY symbol, granularity, time ORDER BY {order_by}, {tie_break}) = 1"""


CANDLE_FIELDS = "symbol, granularity, time, low, high, open, close, volume, version"

ROLLUP_AGGREGATES = """min(low) AS low, max(high) AS high, arg_min(open, minutes.time) AS open,
    arg_max(close, minutes.time) AS close, sum(volume) AS volume"""

CURRENT_CTE = f"current_candles AS ({build_latest_candle_sql('candles')})"


def load_minute_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest minute candles whose OHLC prices are all positive."""
    return get_minute_candles(landed(spark, data_dir, "candles"))


IS_VALID_MINUTE = "granularity = 60 AND low > 0 AND high > 0 AND open > 0 AND close > 0"

MINUTES_CTE = (
    f"{CURRENT_CTE}, minutes AS (SELECT * FROM current_candles WHERE {IS_VALID_MINUTE})"
)

DAILY_CTE = f"""{MINUTES_CTE},
closes AS (
    SELECT symbol, {build_day_sql("time")} AS day, arg_max(close, time) AS close
    FROM minutes GROUP BY ALL),
daily AS (
    SELECT today.*, today.close / before.close AS ratio, ln(ratio) AS log_return
    FROM closes today
    LEFT JOIN closes before ON before.symbol = today.symbol AND before.day = today.day - 1)"""


def load_backfill_ranges(
    spark: SparkSession, data_dir: str, as_of: TimeLike
) -> DataFrame:
    """Load the valid backfill requests with their start and end times resolved."""
    return accepted_ranges(
        validate_requests(landed(spark, data_dir, "backfill_requests"), as_of)
    )


def _build_epoch_seconds_sql(column: str, default: int) -> str:
    return rf"""CASE
        WHEN {column} IS NULL THEN {default}
        WHEN regexp_full_match({column}, '\d{{4}}-\d\d-\d\d([T ]\d\d:\d\d:\d\d)?')
            THEN epoch_us(try_cast({column} AS TIMESTAMP)) // 1000000
        WHEN regexp_full_match({column}, '\d{{4}}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)')
            THEN epoch_us(try_cast({column} AS TIMESTAMPTZ)) // 1000000 END"""


RANGES_CTE = f"""
dated AS (
    SELECT request_id, symbol, coalesce(granularity, 60) AS granularity,
        {_build_epoch_seconds_sql("start_date", 1325376000)} AS start_time,
        {_build_epoch_seconds_sql("end_date", 1710460800)} AS asked_end
    FROM backfill_requests),
judged AS (
    SELECT request_id, symbol, granularity, start_time, least(asked_end, 1710460800) AS end_time,
        CASE WHEN symbol IS NULL OR NOT contains(symbol, '-USD') THEN 'bad_symbol'
            WHEN granularity NOT IN (60, 300, 900, 3600, 21600, 86400) THEN 'bad_granularity'
            WHEN start_time IS NULL OR asked_end IS NULL THEN 'bad_date'
            WHEN start_time > end_time THEN 'bad_range' END AS reject_reason
    FROM dated),
ranges AS (SELECT * EXCLUDE (reject_reason) FROM judged WHERE reject_reason IS NULL)"""

IN_RANGE = """c.symbol = r.symbol AND c.granularity = r.granularity
    AND c.time BETWEEN r.start_time AND r.end_time"""


def listed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the distinct symbols in the main list."""
    lines_df = landed(spark, data_dir, "symbol_lines")
    return get_distinct_symbols(lines_df.filter(lines_df["list_name"] == MAIN_LIST))


LISTED_CTE = r"""
stripped AS (
    SELECT list_name, line_id,
        regexp_replace(line, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS symbol
    FROM symbol_lines),
named AS (SELECT * FROM stripped WHERE symbol <> '' AND NOT starts_with(symbol, '//')),
listed AS (SELECT DISTINCT symbol FROM named WHERE list_name = 'main')"""


def load_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ticks from all landed ticker messages. Duplicate messages yield duplicate ticks."""
    return parse_ticks(landed(spark, data_dir, "ticker_messages"))


FRAMES_CTE = """
frames AS MATERIALIZED (
    SELECT seq, connection_id, ts, count(*) AS n_copies,
        CASE WHEN json_valid(value) THEN
            CASE WHEN json_type(value) = 'OBJECT' THEN CAST(value AS JSON) END END AS frame
    FROM ticker_messages GROUP BY seq, connection_id, ts, value)"""

TICKS_CTE = f"""{FRAMES_CTE},
entry_lists AS (
    SELECT seq, ts, json_extract(frame, '$.events[*].tickers[*]') AS found
    FROM frames WHERE (frame ->> 'channel') = 'ticker'),
entries AS (
    SELECT seq, ts, CAST(generate_subscripts(found, 1) - 1 AS INTEGER) AS pos,
        unnest(found) AS entry
    FROM entry_lists),
ticks AS (
    SELECT seq, pos, entry ->> 'product_id' AS symbol, ts,
        try_cast(entry ->> 'price' AS DOUBLE) AS price
    FROM entries WHERE symbol IS NOT NULL AND isfinite(price))"""

TRADES_CTE = "trades AS (SELECT DISTINCT * FROM trade_ticks WHERE price > 0)"

RESPONSES_CTE = """
responses AS MATERIALIZED (
    SELECT *, CASE
        WHEN error = 'timeout' THEN 'timeout_error'
        WHEN error IS NOT NULL OR status IS NULL THEN 'api_failure'
        WHEN status = 404 THEN 'not_found'
        WHEN status = 429 THEN 'rate_limited'
        WHEN status >= 500 THEN 'server_error'
        WHEN status <> 200 OR body IS NULL OR NOT json_valid(body) THEN 'api_failure'
        WHEN json_type(body) <> 'ARRAY' THEN 'api_failure'
        WHEN json_array_length(body) = 0 THEN 'no_data'
        ELSE 'ok' END AS outcome,
        outcome IN ('ok', 'no_data') AS answered
    FROM (SELECT *, count(*) AS n_copies FROM api_responses GROUP BY ALL))"""

PAGES_CTE = f"""{RESPONSES_CTE},
bodies AS (
    SELECT * EXCLUDE (body), json_extract(if(outcome = 'ok', body, '[]'), '$[*]') AS found
    FROM responses),
elements AS (
    SELECT * EXCLUDE (found), CAST(generate_subscripts(found, 1) - 1 AS INTEGER) AS pos,
        unnest(found) AS element
    FROM bodies),
cells AS (
    SELECT *, response_id AS version, try_cast(element ->> 0 AS BIGINT) AS time,
        try_cast(element ->> 1 AS DOUBLE) AS low, try_cast(element ->> 2 AS DOUBLE) AS high,
        try_cast(element ->> 3 AS DOUBLE) AS open, try_cast(element ->> 4 AS DOUBLE) AS close,
        try_cast(element ->> 5 AS DOUBLE) AS volume,
        coalesce(time = try_cast(element ->> 0 AS DOUBLE) AND isfinite(low) AND isfinite(high)
            AND isfinite(open) AND isfinite(close) AND isfinite(volume), false) AS is_candle
    FROM elements),
page_candles AS (SELECT {CANDLE_FIELDS} FROM cells WHERE is_candle)"""

ARCHIVE_CTE = rf"""
filed AS (
    SELECT *, string_split(path, '/') AS parts, parts[-4] AS symbol,
        CAST(parts[-3] || parts[-2][:2] AS INTEGER) AS ym, 60 AS granularity,
        CAST(0 AS BIGINT) AS version
    FROM archive_rows WHERE regexp_matches(path, '/[^/]+/\d{{4}}/\d\d\.parquet/[^/]+$')),
archive_candles AS (SELECT {CANDLE_FIELDS} FROM filed)"""
