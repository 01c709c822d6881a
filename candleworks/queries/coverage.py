"""Queries that detect gaps in the store, diagnose their causes and plan backfills."""

from pyspark.sql import DataFrame, SparkSession

from candleworks.functions.times import TimeLike
from candleworks.operators.coverage import series_gaps, stored_months
from candleworks.operators.fetching import (
    merge_answered_windows,
    group_consecutive_failures,
    classify_gaps,
    compute_request_load,
)
from candleworks.operators.symbols import build_symbol_catalog
from candleworks.plans.collector import queue_gaps, queue_outstanding, queue_retries
from candleworks.queries.inputs import (
    LISTED_CTE,
    RANGES_CTE,
    RESPONSES_CTE,
    SNAPSHOT_TIME,
    build_bucket_sql,
    landed,
    listed,
    build_month_sql,
    load_backfill_ranges,
)
from candleworks.scratch import new_scratch_path


def find_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every gap within each stored series."""
    return series_gaps(landed(spark, data_dir, "candles"))


FIND_GAPS_SQL = """
SELECT symbol, granularity,
    lag(time) OVER (PARTITION BY symbol, granularity ORDER BY time) + granularity AS gap_start,
    time - granularity AS gap_end, (time - gap_start) // granularity AS n_missing
FROM (SELECT DISTINCT symbol, granularity, time FROM candles) QUALIFY n_missing > 0"""

_MISSING_CTE = f"""
missing AS MATERIALIZED (
    SELECT *, unnest(range(gap_start, gap_end + 1, granularity)) AS time FROM ({FIND_GAPS_SQL}))"""


def month_status(
    spark: SparkSession, data_dir: str, as_of: TimeLike = SNAPSHOT_TIME
) -> DataFrame:
    """List each series' stored months, flagging rolled-over months and the current month."""
    return stored_months(landed(spark, data_dir, "candles"), as_of)


MONTH_STATUS_SQL = f"""
SELECT *, lead(ym) OVER (PARTITION BY symbol, granularity ORDER BY ym) IS NOT NULL AS rolled_over,
    ym = 202403 AS is_current
FROM (SELECT symbol, granularity, {build_month_sql("time")} AS ym, count(DISTINCT time) AS n_candles
    FROM candles GROUP BY ALL)"""


def answered_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge successfully fetched windows into contiguous intervals that need no refetch."""
    return merge_answered_windows(landed(spark, data_dir, "api_responses"))


ANSWERED_COVERAGE_SQL = f"""
WITH {RESPONSES_CTE},
edges AS (
    SELECT symbol, granularity, point, sum(change) AS change, count(*) FILTER (change > 0) AS n
    FROM (SELECT *, unnest([window_start, window_end + 1]) AS point, unnest([1, -1]) AS change
        FROM responses WHERE answered)
    GROUP BY ALL),
depths AS (
    SELECT *, sum(change) OVER (PARTITION BY symbol, granularity ORDER BY point) AS depth
    FROM edges),
spans AS (
    SELECT *, min(if(depth = 0, point, NULL))
        OVER (PARTITION BY symbol, granularity ORDER BY point DESC) - 1 AS span_end
    FROM depths)
SELECT symbol, granularity, min(point) AS span_start, span_end,
    CAST(sum(n) AS BIGINT) AS n_responses
FROM spans GROUP BY ALL"""


def retry_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List failed windows not covered by successful responses, and queue the retryable ones."""
    return queue_retries(
        landed(spark, data_dir, "api_responses"), new_scratch_path(spark, "queue")
    )


RETRY_QUEUE_SQL = f"""
WITH {RESPONSES_CTE}
SELECT symbol, granularity, window_start, window_end, count(*) AS n_attempts,
    max(response_id) AS last_response_id, last(status ORDER BY response_id) AS last_status,
    coalesce(last_status NOT IN (400, 404), true) AS retryable
FROM responses r
WHERE NOT answered AND NOT EXISTS (
    SELECT 1 FROM ({ANSWERED_COVERAGE_SQL}) s
    WHERE s.symbol = r.symbol AND s.granularity = r.granularity
        AND span_start <= r.window_start AND r.window_end <= span_end)
GROUP BY symbol, granularity, window_start, window_end"""


def plan_backfill(
    spark: SparkSession, data_dir: str, as_of: TimeLike = SNAPSHOT_TIME
) -> DataFrame:
    """Queue non-overlapping fetch windows for the outstanding parts of valid backfill requests."""
    responses = landed(spark, data_dir, "api_responses")
    return queue_outstanding(
        load_backfill_ranges(spark, data_dir, as_of),
        responses,
        new_scratch_path(spark, "queue"),
    )


PLAN_BACKFILL_SQL = f"""
WITH {RANGES_CTE}, {RESPONSES_CTE},
spans AS (
    SELECT symbol, granularity, start_time, end_time, true AS wanted FROM ranges
    UNION SELECT symbol, granularity, window_start, window_end, false
    FROM responses WHERE answered),
points AS (
    SELECT p.*, coalesce(bool_and(wanted), false) AS is_open
    FROM (SELECT DISTINCT symbol, granularity, unnest([start_time, end_time + 1]) AS point
        FROM spans) p
    LEFT JOIN spans s ON s.symbol = p.symbol AND s.granularity = p.granularity
        AND point BETWEEN start_time AND end_time
    GROUP BY ALL),
switches AS (
    SELECT * FROM points QUALIFY is_open <>
        lag(is_open, 1, false) OVER (PARTITION BY symbol, granularity ORDER BY point)),
open AS (
    SELECT symbol, granularity, CAST(ceil(point / granularity) AS BIGINT) * granularity AS first,
        (lead(point) OVER (PARTITION BY symbol, granularity ORDER BY point) - 1)
            // granularity * granularity AS last
    FROM switches QUALIFY is_open)
SELECT symbol, granularity, window_start,
    least(window_start + 300 * granularity - 1, last) AS window_end
FROM (SELECT *, unnest(range(first, last + 1, 300 * granularity)) AS window_start FROM open)"""


def explain_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each gap's missing candles by fetch outcome: succeeded, failed or never requested."""
    gaps = series_gaps(landed(spark, data_dir, "candles"))
    return classify_gaps(gaps, landed(spark, data_dir, "api_responses"))


EXPLAIN_GAPS_SQL = f"""
WITH {RESPONSES_CTE}, {_MISSING_CTE},
asked AS (
    SELECT symbol, granularity, slot * granularity AS time, bool_or(answered) AS answered
    FROM (SELECT symbol, granularity, answered, unnest(range(
            CAST(ceil(window_start / granularity) AS BIGINT),
            CAST(floor(window_end / granularity) AS BIGINT) + 1)) AS slot
        FROM responses WHERE granularity > 0)
    GROUP BY ALL)
SELECT symbol, granularity, gap_start, gap_end, count(*) FILTER (answered) AS n_answered,
    count(*) FILTER (NOT answered) AS n_failed, count(*) FILTER (answered IS NULL) AS n_unasked
FROM missing LEFT JOIN asked USING (symbol, granularity, time) GROUP BY ALL"""


def plan_gap_refetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue the fewest windows of at most one API page each that cover all gaps in the store."""
    return queue_gaps(
        landed(spark, data_dir, "candles"), new_scratch_path(spark, "queue")
    )


PLAN_GAP_REFETCH_SQL = f"""
WITH RECURSIVE gaps AS MATERIALIZED ({FIND_GAPS_SQL}),
starts AS (
    SELECT symbol, granularity, min(gap_start) AS window_start FROM gaps GROUP BY ALL
    UNION ALL
    SELECT symbol, granularity, min(greatest(gap_start, window_start + 300 * granularity))
    FROM starts JOIN gaps USING (symbol, granularity)
    WHERE gap_end >= window_start + 300 * granularity GROUP BY ALL),
taken AS (
    SELECT *, greatest(gap_start, window_start) AS first,
        least(gap_end, window_start + 299 * granularity) AS last
    FROM starts JOIN gaps USING (symbol, granularity)
    WHERE gap_end >= window_start AND gap_start < window_start + 300 * granularity)
SELECT symbol, granularity, window_start, max(last) AS window_end,
    CAST(sum((last - first) // granularity + 1) AS BIGINT) AS n_missing
FROM taken GROUP BY ALL"""


def failure_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive failed fetches into episodes, each with its affected time range."""
    return group_consecutive_failures(landed(spark, data_dir, "api_responses"))


FAILURE_EPISODES_SQL = f"""
WITH {RESPONSES_CTE},
numbered AS (
    SELECT *, count(*) FILTER (answered) OVER in_order AS run,
        lead(response_id) OVER in_order AS next_id
    FROM responses WINDOW in_order AS (PARTITION BY symbol, granularity ORDER BY response_id))
SELECT symbol, granularity, min(response_id) AS first_response_id,
    max(response_id) AS last_response_id, count(*) AS n_failures, min(window_start) AS from_time,
    max(window_end) AS to_time, last(next_id ORDER BY response_id) AS recovered_by
FROM numbered WHERE NOT answered GROUP BY symbol, granularity, run"""


def rate_limit_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per minute whether the collectors exceeded the rate limit and were throttled."""
    return compute_request_load(landed(spark, data_dir, "api_responses"))


RATE_LIMIT_PRESSURE_SQL = f"""
WITH {RESPONSES_CTE}
SELECT {build_bucket_sql("received_at", 60)} AS minute_start, count(*) AS n_responses,
    count(*) FILTER (outcome = 'rate_limited') AS n_rate_limited, max(load) AS peak_load,
    peak_load > 7 AS over_limit
FROM (SELECT *, count(*) OVER (ORDER BY epoch_us(received_at) RANGE 999999 PRECEDING) AS load
    FROM responses)
GROUP BY minute_start"""


def symbol_catalog(
    spark: SparkSession, data_dir: str, as_of: TimeLike = SNAPSHOT_TIME
) -> DataFrame:
    """Classify listed, stored and fetched symbols as active, dormant, not found or without history."""
    candles = landed(spark, data_dir, "candles")
    responses = landed(spark, data_dir, "api_responses")
    return build_symbol_catalog(listed(spark, data_dir), candles, responses, as_of)


SYMBOL_CATALOG_SQL = f"""
WITH {LISTED_CTE},
known AS (
    SELECT *, string_split(symbol, '-') AS parts
    FROM (FROM listed UNION SELECT symbol FROM candles UNION SELECT symbol FROM api_responses)),
stored AS (
    SELECT symbol, min(time) AS first_time, max(time) AS last_time,
        count(DISTINCT granularity) AS n
    FROM candles GROUP BY ALL)
SELECT symbol, if(len(parts) = 2, parts[1], NULL) AS base,
    if(len(parts) = 2, parts[2], NULL) AS quote, symbol IN (FROM listed) AS listed,
    first_time, last_time, CAST(coalesce(n, 0) AS INTEGER) AS n_granularities,
    CASE WHEN last_time >= epoch(DATE '2024-03-08') THEN 'active'
        WHEN n > 0 THEN 'dormant'
        WHEN symbol IN (SELECT symbol FROM api_responses WHERE status = 404 AND error IS NULL)
            THEN 'not_found'
        ELSE 'no_history' END AS state
FROM known LEFT JOIN stored USING (symbol)"""
