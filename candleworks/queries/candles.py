"""Queries that merge, build and resample candle series."""

from pyspark.sql import DataFrame, SparkSession

from candleworks.functions.times import TimeLike
from candleworks.operators.candles import (
    build_calendar_bars,
    build_candles_from_trades,
    extend_with_ticks,
    merge_candle_sources,
    build_missing_candles,
    forward_fill_hours,
    resample,
)
from candleworks.operators.responses import page_candles
from candleworks.operators.trades import get_valid_trades
from candleworks.plans.archives import archive_candles
from candleworks.queries.coverage import FIND_GAPS_SQL
from candleworks.queries.inputs import (
    ARCHIVE_CTE,
    CANDLE_FIELDS,
    MINUTES_CTE,
    PAGES_CTE,
    ROLLUP_AGGREGATES,
    SNAPSHOT_TIME,
    TICKS_CTE,
    TRADES_CTE,
    build_bucket_sql,
    build_day_sql,
    landed,
    load_minute_candles,
    build_latest_candle_sql,
    load_ticks,
)

OHLC_AGGREGATES = """min(price) AS low, max(price) AS high,
    first(price ORDER BY ts, seq, pos) AS open, last(price ORDER BY ts, seq, pos) AS close"""


def merge_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the store, landed API pages and legacy archive, tagging each candle with its source."""
    return merge_candle_sources(
        {
            "store": landed(spark, data_dir, "candles"),
            "pages": page_candles(landed(spark, data_dir, "api_responses")),
            "archive": archive_candles(landed(spark, data_dir, "archive_rows")),
        }
    )


MERGE_CANDLES_SQL = f"""
WITH {PAGES_CTE}, {ARCHIVE_CTE},
pooled AS (
    SELECT {CANDLE_FIELDS}, 'store' AS source FROM candles
    UNION ALL SELECT *, 'pages' FROM page_candles
    UNION ALL SELECT *, 'archive' FROM archive_candles)
{build_latest_candle_sql("pooled", tie_break="source DESC")}"""


def build_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build candles from captured trades at all six granularities."""
    return build_candles_from_trades(
        get_valid_trades(landed(spark, data_dir, "trade_ticks"))
    )


BUILD_CANDLES_SQL = f"""
WITH {TRADES_CTE}
SELECT symbol, granularity, {build_bucket_sql("ts", "granularity")} AS time, {OHLC_AGGREGATES},
    sum(size) AS volume, count(*) AS n_trades
FROM (SELECT *, unnest([60, 300, 900, 3600, 21600, 86400]) AS granularity FROM trades)
GROUP BY ALL"""


def repair_gaps_from_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use captured trades to rebuild minute candles the store is missing due to lost API pages."""
    trades = get_valid_trades(landed(spark, data_dir, "trade_ticks"))
    return build_missing_candles(landed(spark, data_dir, "candles"), trades)


REPAIR_GAPS_FROM_TRADES_SQL = f"""
SELECT b.* EXCLUDE (n_trades), CAST(0 AS BIGINT) AS version, n_trades
FROM ({BUILD_CANDLES_SQL}) b JOIN ({FIND_GAPS_SQL}) USING (symbol, granularity)
WHERE granularity = 60 AND time BETWEEN gap_start AND gap_end"""


def resample_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample stored minute candles to the five coarser granularities."""
    return resample(load_minute_candles(spark, data_dir))


RESAMPLE_CANDLES_SQL = f"""
WITH {MINUTES_CTE}
SELECT symbol, width AS granularity, minutes.time // width * width AS time, {ROLLUP_AGGREGATES},
    max(version) AS version, count(*) AS n_minutes
FROM (SELECT *, unnest([300, 900, 3600, 21600, 86400]) AS width FROM minutes) minutes
GROUP BY ALL"""


def calendar_candles(
    spark: SparkSession, data_dir: str, as_of: TimeLike = SNAPSHOT_TIME
) -> DataFrame:
    """Derive weekly and monthly candles, which the candle API doesn't provide."""
    return build_calendar_bars(load_minute_candles(spark, data_dir), as_of)


CALENDAR_CANDLES_SQL = f"""
WITH {MINUTES_CTE}
SELECT symbol, period, CAST(date_trunc(period, {build_day_sql("time")}) AS DATE) AS period_start,
    {ROLLUP_AGGREGATES}, count(*) AS n_minutes,
    period_start = date_trunc(period, DATE '2024-03-15') AS is_current
FROM (SELECT *, unnest(['week', 'month']) AS period FROM minutes) minutes
GROUP BY symbol, period, period_start"""


def fill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a regular hourly series per symbol, forward-filling empty hours with the last close."""
    return forward_fill_hours(load_minute_candles(spark, data_dir))


FILL_GAPS_SQL = f"""
WITH {MINUTES_CTE},
hours AS (SELECT symbol, time // 3600 * 3600 AS hour, {ROLLUP_AGGREGATES} FROM minutes GROUP BY ALL),
grid AS (
    SELECT symbol, unnest(range(min(hour), max(hour) + 1, 3600)) AS time FROM hours GROUP BY 1),
carried AS (
    SELECT time, hours.*, time > hour AS filled
    FROM grid ASOF JOIN hours ON grid.symbol = hours.symbol AND time >= hour)
SELECT symbol, time, if(filled, close, low) AS low, if(filled, close, high) AS high,
    if(filled, close, open) AS open, close, if(filled, 0, volume) AS volume, filled
FROM carried"""


def stitch_history_and_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend each stored minute series with candles built from the live feed."""
    return extend_with_ticks(
        load_minute_candles(spark, data_dir), load_ticks(spark, data_dir)
    )


STITCH_HISTORY_AND_LIVE_SQL = f"""
WITH {MINUTES_CTE}, {TICKS_CTE},
live AS (SELECT symbol, {build_bucket_sql("ts", 60)} AS time, {OHLC_AGGREGATES} FROM ticks GROUP BY ALL)
SELECT symbol, time, low, high, open, close, volume, 'stored' AS source FROM minutes
UNION ALL
SELECT *, NULL, 'live' FROM live
WHERE coalesce(time > (SELECT max(time) FROM minutes WHERE minutes.symbol = live.symbol), true)"""
