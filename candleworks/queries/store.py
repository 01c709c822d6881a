"""Queries that load the landed candles into a new store and then read or maintain it."""

from pyspark.sql import DataFrame, SparkSession

from candleworks.functions.times import TimeLike
from candleworks.market import HOUR, MINUTE
from candleworks.operators.responses import page_candles
from candleworks.plans.archives import export_archive
from candleworks.plans.maintenance import DailyRollup, append_with_inventory, compact
from candleworks.queries.inputs import (
    CANDLE_FIELDS,
    CURRENT_CTE,
    IS_VALID_MINUTE,
    LISTED_CTE,
    PAGES_CTE,
    ROLLUP_AGGREGATES,
    build_day_sql,
    landed,
    listed,
    build_month_sql,
    build_latest_candle_sql,
)
from candleworks.scratch import new_scratch_path
from candleworks.sources.store import CandleStore

_MERGED_CTE = f"""{PAGES_CTE},
pooled AS ({build_latest_candle_sql(f"(SELECT {CANDLE_FIELDS} FROM candles UNION ALL FROM page_candles)")})"""


def _build_store_with_all_rows(spark: SparkSession, data_dir: str) -> CandleStore:
    store = CandleStore(spark, new_scratch_path(spark, "store"))
    store.append(landed(spark, data_dir, "candles"))
    return store


def query_range(
    spark: SparkSession,
    data_dir: str,
    symbol: str = "ZORVA-USD",
    start: TimeLike = "2024-02-10",
    end: TimeLike = "2024-03-01",
    granularity: int = MINUTE,
) -> DataFrame:
    """Read a symbol's stored rows from ``start`` to ``end`` inclusive, oldest first."""
    return _build_store_with_all_rows(spark, data_dir).query(
        symbol, start, end, granularity
    )


QUERY_RANGE_SQL = """
SELECT time, low, high, open, close, volume, to_timestamp(time) AS timestamp FROM candles
WHERE symbol = 'ZORVA-USD' AND granularity = 60
    AND time BETWEEN epoch(DATE '2024-02-10') AND epoch(DATE '2024-03-01')
ORDER BY time"""


def scan_candles(
    spark: SparkSession, data_dir: str, granularity: int = HOUR
) -> DataFrame:
    """Read all monthly partitions for the listed symbols at the given granularity."""
    return _build_store_with_all_rows(spark, data_dir).scan(
        listed(spark, data_dir), granularity
    )


SCAN_CANDLES_SQL = f"""
WITH {LISTED_CTE}
SELECT {CANDLE_FIELDS}, to_timestamp(time) AS timestamp, {build_month_sql("time")} AS ym
FROM candles WHERE granularity = 3600 AND symbol IN (FROM listed)"""


def append_pages_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all landed pages to the store without deduplicating, and return partition stats."""
    page_candles_df = page_candles(landed(spark, data_dir, "api_responses"))
    return append_with_inventory(
        _build_store_with_all_rows(spark, data_dir), page_candles_df
    )


APPEND_PAGES_TO_STORE_SQL = f"""
WITH {PAGES_CTE}
SELECT granularity, symbol, {build_month_sql("time")} AS ym,
    CAST(sum(n_old + n_new) AS BIGINT) AS n_rows, CAST(sum(n_new) AS BIGINT) AS n_appended,
    count(DISTINCT time) AS n_times, min(time) AS first_time, max(time) AS last_time
FROM (SELECT symbol, granularity, time, 1 AS n_old, 0 AS n_new FROM candles
    UNION ALL SELECT symbol, granularity, time, 0, n_copies FROM cells WHERE is_candle)
GROUP BY ALL"""


def upsert_pages_into_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all landed pages into the store, keeping the latest version of each candle."""
    store = CandleStore(spark, new_scratch_path(spark, "store"))
    store.absorb(landed(spark, data_dir, "candles"))
    store.absorb(page_candles(landed(spark, data_dir, "api_responses")))
    return store.read().drop("timestamp")


UPSERT_PAGES_INTO_STORE_SQL = (
    f"WITH {_MERGED_CTE} SELECT *, {build_month_sql('time')} AS ym FROM pooled"
)


def compact_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the store to one row per candle and report the rows removed per partition."""
    return compact(_build_store_with_all_rows(spark, data_dir))


COMPACT_STORE_SQL = f"""
WITH {CURRENT_CTE},
earlier AS (
    SELECT granularity, symbol, {build_month_sql("time")} AS ym, count(*) AS rows_before,
        count(DISTINCT ({CANDLE_FIELDS})) AS n_different
    FROM candles GROUP BY ALL),
later AS (
    SELECT granularity, symbol, {build_month_sql("time")} AS ym, count(*) AS rows_after,
        sum(volume) AS volume_after
    FROM current_candles GROUP BY ALL)
SELECT granularity, symbol, ym, rows_before, rows_after, rows_before - n_different AS n_identical,
    n_different - rows_after AS n_superseded, volume_after
FROM earlier JOIN later USING (granularity, symbol, ym)"""


def refresh_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily rollup, then incrementally refresh the days affected by landed pages."""
    candles_df = landed(spark, data_dir, "candles")
    rollup = DailyRollup(spark, new_scratch_path(spark, "daily"))
    rollup.build(candles_df)
    rollup.refresh(candles_df, page_candles(landed(spark, data_dir, "api_responses")))
    return rollup.read()


REFRESH_DAILY_ROLLUP_SQL = f"""
WITH {_MERGED_CTE},
days AS (
    SELECT symbol, {build_day_sql("time")} AS day, {ROLLUP_AGGREGATES}, count(*) AS n_minutes
    FROM pooled minutes WHERE {IS_VALID_MINUTE} GROUP BY ALL)
SELECT *, EXISTS (SELECT 1 FROM page_candles p
    WHERE granularity = 60 AND p.symbol = days.symbol AND {build_day_sql("time")} = day) AS touched
FROM days"""


def export_monthly_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the listed symbols' minute candles to monthly folders and return the manifest."""
    candles_df = landed(spark, data_dir, "candles")
    return export_archive(
        candles_df, listed(spark, data_dir), new_scratch_path(spark, "export")
    )


EXPORT_MONTHLY_FOLDERS_SQL = f"""
WITH {CURRENT_CTE}, {LISTED_CTE}
SELECT symbol || strftime({build_day_sql("time")}, '/%Y/%m.parquet') AS folder, symbol,
    count(*) AS n_rows, min(time) AS first_time, max(time) AS last_time,
    last(close ORDER BY time) AS last_close
FROM current_candles WHERE granularity = 60 AND symbol IN (FROM listed) GROUP BY ALL"""
