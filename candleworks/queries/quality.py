"""Data quality queries for candles, API response pages and the legacy archive."""

from pyspark.sql import DataFrame, SparkSession

from candleworks.operators.quality import (
    count_archive_issues,
    compare_delivered_with_stored,
    compare_granularities,
    compare_trades_with_candles,
    build_revision_history,
    find_price_spikes,
)
from candleworks.operators.responses import page_candles, compute_page_quality
from candleworks.operators.trades import get_valid_trades
from candleworks.plans.maintenance import quarantine_invalid_candles
from candleworks.queries.candles import RESAMPLE_CANDLES_SQL
from candleworks.queries.inputs import (
    ARCHIVE_CTE,
    CANDLE_FIELDS,
    CURRENT_CTE,
    MINUTES_CTE,
    PAGES_CTE,
    TRADES_CTE,
    build_bucket_sql,
    build_day_sql,
    landed,
    load_minute_candles,
    build_month_sql,
    build_latest_candle_sql,
)
from candleworks.schemas import CANDLE_KEY
from candleworks.scratch import new_scratch_path


def audit_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the latest candles into clean and quarantine tables and return the quarantined rows."""
    candles_df = landed(spark, data_dir, "candles")
    _, quarantined_df = quarantine_invalid_candles(
        candles_df, new_scratch_path(spark, "audit")
    )
    return quarantined_df.select(*CANDLE_KEY, "version", "reason")


AUDIT_CANDLES_SQL = f"""
WITH {CURRENT_CTE}
SELECT symbol, granularity, time, version, CASE
    WHEN list_count([low, high, open, close]) < 4 THEN 'missing_price'
    WHEN low <= 0 OR high <= 0 OR open <= 0 OR close <= 0 THEN 'nonpositive_price'
    WHEN low > high THEN 'low_above_high'
    WHEN open NOT BETWEEN low AND high OR close NOT BETWEEN low AND high THEN 'outside_range'
    WHEN volume < 0 THEN 'negative_volume' END AS reason
FROM current_candles WHERE reason IS NOT NULL"""


def audit_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each API page's size and sort order, and count malformed or out-of-window rows."""
    return compute_page_quality(landed(spark, data_dir, "api_responses"))


AUDIT_PAGES_SQL = f"""
WITH {PAGES_CTE},
good AS (
    SELECT response_id, count(*) AS n, count(DISTINCT time) AS n_times,
        count(*) FILTER (time NOT BETWEEN window_start AND window_end) AS n_outside,
        count(DISTINCT {build_month_sql("time")}) AS n_months, bool_or(time > previous) AS rises
    FROM (SELECT *, lag(time) OVER (PARTITION BY response_id ORDER BY pos) AS previous
        FROM cells WHERE is_candle)
    GROUP BY ALL)
SELECT response_id, CAST(total AS INTEGER) AS n_elements,
    CAST(total - coalesce(n, 0) AS INTEGER) AS n_bad,
    CAST(coalesce(n - n_times, 0) AS INTEGER) AS n_repeated,
    CAST(coalesce(n_outside, 0) AS INTEGER) AS n_outside,
    CAST(coalesce(n_months, 0) AS INTEGER) AS n_months,
    NOT coalesce(rises, false) AS newest_first, total > 300 AS oversize
FROM (SELECT response_id, count(*) AS total FROM cells GROUP BY ALL)
LEFT JOIN good USING (response_id)"""


def audit_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count wrong-partition, duplicate and conflicting archive rows, and infer granularities."""
    return count_archive_issues(landed(spark, data_dir, "archive_rows"))


AUDIT_ARCHIVE_SQL = f"""
WITH {ARCHIVE_CTE}
SELECT symbol, ym, count(DISTINCT path) AS n_files, count(*) AS n_rows,
    count(DISTINCT time) AS n_times, count(*) FILTER ({build_month_sql("time")} <> ym) AS n_misfiled,
    count(DISTINCT time) FILTER (n_variants > 1) AS n_conflicts,
    nullif(min(CASE WHEN time % 86400 = 0 THEN 86400 WHEN time % 21600 = 0 THEN 21600
        WHEN time % 3600 = 0 THEN 3600 WHEN time % 900 = 0 THEN 900
        WHEN time % 300 = 0 THEN 300 WHEN time % 60 = 0 THEN 60 ELSE 0 END), 0) AS granularity
FROM (SELECT symbol, ym, path, time, count(DISTINCT (low, high, open, close, volume))
    OVER (PARTITION BY symbol, ym, time) AS n_variants FROM filed)
GROUP BY symbol, ym"""


def candle_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revision history of every candle changed by a later download."""
    return build_revision_history(landed(spark, data_dir, "candles"))


CANDLE_REVISIONS_SQL = """
WITH versions AS (
    SELECT *, [low, high, open, close, volume] AS content FROM candles
    QUALIFY row_number() OVER (PARTITION BY symbol, granularity, time, version
        ORDER BY low DESC NULLS LAST, high DESC NULLS LAST, open DESC NULLS LAST,
            close DESC NULLS LAST, volume DESC NULLS LAST) = 1),
changes AS (
    SELECT * FROM versions QUALIFY content IS DISTINCT FROM
        lag(content) OVER (PARTITION BY symbol, granularity, time ORDER BY version))
SELECT symbol, granularity, time, CAST(row_number() OVER in_order AS INTEGER) AS revision,
    version AS from_version, lead(version) OVER in_order AS to_version,
    low, high, open, close, volume
FROM changes WINDOW in_order AS (PARTITION BY symbol, granularity, time ORDER BY version)
QUALIFY count(*) OVER (PARTITION BY symbol, granularity, time) > 1"""


def reconcile_granularities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile separately downloaded coarser candles with resampled minute candles."""
    return compare_granularities(landed(spark, data_dir, "candles"))


RECONCILE_GRANULARITIES_SQL = f"""
WITH {CURRENT_CTE}
SELECT symbol, granularity, time, coalesce(n_minutes, 0) AS n_minutes, CASE
    WHEN i.n_minutes IS NULL THEN 'no_minutes'
    WHEN [c.low, c.high, c.open, c.close] IS DISTINCT FROM [i.low, i.high, i.open, i.close]
        THEN 'price_differs'
    WHEN (c.volume IS NULL) <> (i.volume IS NULL)
        OR abs(c.volume - i.volume) > 1e-6 * greatest(abs(c.volume), abs(i.volume))
        THEN 'volume_differs'
    ELSE 'match' END AS status
FROM current_candles c LEFT JOIN ({RESAMPLE_CANDLES_SQL}) i USING (symbol, granularity, time)
WHERE granularity > 60"""


def reconcile_pages_with_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per month, the candles in landed pages that are missing or outdated in the store."""
    page_candles_df = page_candles(landed(spark, data_dir, "api_responses"))
    return compare_delivered_with_stored(
        page_candles_df, landed(spark, data_dir, "candles")
    )


RECONCILE_PAGES_WITH_STORE_SQL = f"""
WITH {PAGES_CTE},
pooled AS (
    SELECT *, bool_or(is_page) OVER same AS delivered, bool_and(is_page) OVER same AS missing
    FROM (SELECT {CANDLE_FIELDS}, false AS is_page FROM candles
        UNION ALL SELECT *, true FROM page_candles)
    WINDOW same AS (PARTITION BY symbol, granularity, time))
SELECT symbol, granularity, {build_month_sql("time")} AS ym, count(*) AS n_delivered,
    count(*) FILTER (missing) AS n_missing, count(*) FILTER (is_page AND NOT missing) AS n_outdated
FROM ({build_latest_candle_sql("pooled", tie_break="is_page")}) WHERE delivered GROUP BY ALL"""


def reconcile_trades_with_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile captured trades with minute candles and report daily gaps in either source."""
    trades_df = get_valid_trades(landed(spark, data_dir, "trade_ticks"))
    return compare_trades_with_candles(trades_df, load_minute_candles(spark, data_dir))


RECONCILE_TRADES_WITH_CANDLES_SQL = f"""
WITH {MINUTES_CTE}, {TRADES_CTE},
traded AS (
    SELECT symbol, {build_day_sql("time")} AS day, count(DISTINCT time) AS n_traded,
        count(DISTINCT time) FILTER (low IS NOT NULL) AS n_both,
        count(*) FILTER (price < low OR price > high) AS n_outside, sum(size) AS size
    FROM (SELECT *, {build_bucket_sql("ts", 60)} AS time FROM trades)
    LEFT JOIN minutes USING (symbol, time) GROUP BY ALL),
stored AS (
    SELECT symbol, {build_day_sql("time")} AS day, count(*) AS n_stored, sum(volume) AS volume
    FROM minutes GROUP BY ALL)
SELECT symbol, day, n_both, n_traded - n_both AS n_trades_only,
    coalesce(n_stored, 0) - n_both AS n_candle_only, n_outside,
    coalesce(size, 0) AS trade_volume, coalesce(volume, 0) AS candle_volume
FROM traded LEFT JOIN stored USING (symbol, day)"""


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier closes that deviate more than 20% from the centered 11-candle median."""
    return find_price_spikes(load_minute_candles(spark, data_dir))


PRICE_SPIKES_SQL = f"""
WITH {MINUTES_CTE}
SELECT symbol, time, close, median(close) OVER around AS median_close FROM minutes
WINDOW around AS (PARTITION BY symbol ORDER BY time ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)
QUALIFY count(*) OVER around = 11 AND close / median_close NOT BETWEEN 0.8 AND 1.2"""
