"""Schemas of the landed tables, and column groups shared across operators.

``time``, ``*_time`` and ``window_*`` columns are epoch seconds. All ranges are inclusive.
"""

SERIES_KEY = ("symbol", "granularity")
CANDLE_KEY = (*SERIES_KEY, "time")
PRICE_COLUMNS = ("low", "high", "open", "close")
VALUE_COLUMNS = (*PRICE_COLUMNS, "volume")
CANDLE_COLUMNS = (*CANDLE_KEY, *VALUE_COLUMNS, "version")

VALUES_DDL = "low double, high double, open double, close double, volume double"

SYMBOL_LINES_SCHEMA = "line_id bigint, list_name string, line string"
BACKFILL_REQUESTS_SCHEMA = "request_id bigint, symbol string, start_date string, end_date string, granularity int"
WINDOW_REQUESTS_SCHEMA = "window_id bigint, symbol string, granularity int, window_start bigint, window_end bigint"
API_RESPONSES_SCHEMA = (
    "response_id bigint, symbol string, granularity int, window_start bigint, window_end bigint, "
    "received_at timestamp, status int, error string, body string"
)
CANDLES_SCHEMA = (
    f"symbol string, granularity int, time bigint, {VALUES_DDL}, version bigint"
)
ARCHIVE_FILE_SCHEMA = f"time bigint, {VALUES_DDL}, timestamp timestamp"
ARCHIVE_ROWS_SCHEMA = f"path string, {ARCHIVE_FILE_SCHEMA}"
TICKER_MESSAGES_SCHEMA = "seq bigint, connection_id bigint, ts timestamp, value string"
TRADE_TICKS_SCHEMA = (
    "seq bigint, pos int, symbol string, ts timestamp, price double, size double"
)

LANDED_TABLES = {
    "symbol_lines": SYMBOL_LINES_SCHEMA,
    "backfill_requests": BACKFILL_REQUESTS_SCHEMA,
    "window_requests": WINDOW_REQUESTS_SCHEMA,
    "api_responses": API_RESPONSES_SCHEMA,
    "candles": CANDLES_SCHEMA,
    "archive_rows": ARCHIVE_ROWS_SCHEMA,
    "ticker_messages": TICKER_MESSAGES_SCHEMA,
    "trade_ticks": TRADE_TICKS_SCHEMA,
}
