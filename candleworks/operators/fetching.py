"""Fetch coverage, failure analysis and retry planning based on collector responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleworks.functions.times import bucket_number, bucket_start, ceil_to_bucket
from candleworks.market import MICROS_PER_SECOND, MINUTE, RATE_LIMIT
from candleworks.operators.intervals import (
    with_covered_length,
    merge_intervals,
    subtract_intervals,
)
from candleworks.operators.ordered import (
    WindowFrame,
    WindowAggregate,
    with_balanced_blocks,
    with_running_aggregates,
    with_trailing_aggregates,
)
from candleworks.operators.requests import as_intervals, tile
from candleworks.operators.responses import get_fetch_attempts
from candleworks.schemas import SERIES_KEY
from candleworks.scratch import materialize

# HTTP statuses that indicate an invalid request, which a retry can't fix.
_NON_RETRYABLE_STATUSES = (400, 404)


def _get_requested_windows(responses: DataFrame, *columns: str) -> DataFrame:
    """Return distinct responses as intervals, checkpointed so bodies are parsed only once."""
    windows = get_fetch_attempts(
        responses, *SERIES_KEY, "window_start", "window_end", *columns
    )
    return materialize(
        windows.withColumnsRenamed({"window_start": "start", "window_end": "end"})
    )


def merge_answered_windows(responses: DataFrame) -> DataFrame:
    """Merge each series' answered windows into contiguous spans that don't need refetching."""
    spans = merge_intervals(
        _get_requested_windows(responses).filter("answered"), SERIES_KEY
    )
    return spans.toDF(*SERIES_KEY, "span_start", "span_end", "n_responses")


def plan_outstanding_windows(ranges: DataFrame, responses: DataFrame) -> DataFrame:
    """Plan the request windows needed to cover all ``ranges``, excluding answered windows.

    Overlapping ranges are fetched once. Windows start and end on bucket boundaries, so a
    remainder too short to contain a candle produces no request.
    """
    answered_windows = _get_requested_windows(responses).filter("answered")
    width = F.col("granularity")
    spans = subtract_intervals(
        as_intervals(ranges), answered_windows, SERIES_KEY
    ).select(
        *SERIES_KEY,
        ceil_to_bucket("start", width).alias("start_time"),
        bucket_start("end", width).alias("end_time"),
    )
    return tile(spans.filter("start_time <= end_time"), SERIES_KEY)


def find_unresolved_failures(responses: DataFrame) -> DataFrame:
    """Find failed windows that are not fully covered by the union of answered windows."""
    requested_windows = _get_requested_windows(responses, "status")
    failed_windows = (
        requested_windows.filter("NOT answered")
        .groupBy(*SERIES_KEY, "start", "end")
        .agg(
            F.expr("count(*) AS n_attempts"),
            F.expr("max(response_id) AS last_response_id"),
            F.expr("max_by(status, response_id) AS last_status"),
        )
    )
    coverage = with_covered_length(
        failed_windows, requested_windows.filter("answered"), SERIES_KEY
    )
    return coverage.filter("n_covered <= end - start").selectExpr(
        *SERIES_KEY,
        "start AS window_start",
        "end AS window_end",
        "n_attempts",
        "last_response_id",
        "last_status",
        f"coalesce(last_status NOT IN {_NON_RETRYABLE_STATUSES}, true) AS retryable",
    )


def classify_gaps(gaps: DataFrame, responses: DataFrame) -> DataFrame:
    """Count each gap's missing buckets as answered, failed on every attempt, or never requested.

    Answered buckets had no trading activity; the other two categories should be fetched.
    """
    width = F.expr("if(granularity > 0, granularity, NULL)")
    requested_buckets = _get_requested_windows(responses).select(
        *SERIES_KEY,
        bucket_number(ceil_to_bucket("start", width), width).alias("start"),
        bucket_number("end", width).alias("end"),
        F.expr("explode(array_distinct(array(false, answered))) AS only_answered"),
    )
    missing_buckets = materialize(gaps).select(
        "*",
        bucket_number("gap_start", width).alias("start"),
        bucket_number("gap_end", width).alias("end"),
        F.expr("explode(array(false, true)) AS only_answered"),
    )
    coverage = (
        with_covered_length(
            missing_buckets,
            requested_buckets.filter("start <= end"),
            [*SERIES_KEY, "only_answered"],
        )
        .groupBy(*SERIES_KEY, "gap_start", "gap_end", "n_missing")
        .agg(
            F.min("n_covered").alias("n_answered"), F.max("n_covered").alias("n_asked")
        )
    )
    return coverage.selectExpr(
        *SERIES_KEY,
        "gap_start",
        "gap_end",
        "n_answered",
        "n_asked - n_answered AS n_failed",
        "n_missing - n_asked AS n_unasked",
    )


def group_consecutive_failures(responses: DataFrame) -> DataFrame:
    """Group each series' consecutive failures by the next successful response, if any."""
    next_success_id = WindowAggregate(
        "min", F.expr("if(answered, response_id, NULL)"), WindowFrame.AFTER
    )
    order_by = ["response_id"]
    attempts = get_fetch_attempts(responses, *SERIES_KEY, "window_start", "window_end")
    attempts_with_recovery = with_running_aggregates(
        with_balanced_blocks(attempts, SERIES_KEY, order_by),
        SERIES_KEY,
        order_by,
        "block",
        recovered_by=next_success_id,
    )
    aggregates = {
        "first_response_id": F.min("response_id"),
        "last_response_id": F.max("response_id"),
        "n_failures": F.count("*"),
        "from_time": F.min("window_start"),
        "to_time": F.max("window_end"),
    }
    return (
        attempts_with_recovery.filter("NOT answered")
        .groupBy(*SERIES_KEY, "recovered_by")
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        .select(*SERIES_KEY, *aggregates, "recovered_by")
    )


def compute_request_load(
    responses: DataFrame, rate_limit: int = RATE_LIMIT
) -> DataFrame:
    """Compute each minute's peak load and rate-limited response count across all collectors.

    Load is the number of responses in a one-second sliding window.
    """
    counts_by_timestamp = (
        responses.selectExpr(
            "response_id",
            "unix_micros(received_at) AS micros",
            "status = 429 AND error IS NULL AS throttled",
        )
        .distinct()
        .groupBy("micros")
        .agg(F.count("*").alias("n"), F.count_if("throttled").alias("n_throttled"))
    )
    loads = with_trailing_aggregates(
        counts_by_timestamp,
        [],
        "micros",
        MICROS_PER_SECOND,
        load=WindowAggregate("sum", "n"),
    )
    minute = bucket_number("micros", MINUTE * MICROS_PER_SECOND) * MINUTE
    return (
        loads.groupBy(minute.alias("minute_start"))
        .agg(
            F.expr("sum(n) AS n_responses"),
            F.expr("sum(n_throttled) AS n_rate_limited"),
            F.expr("max(load) AS peak_load"),
        )
        .withColumn("over_limit", F.col("peak_load") > rate_limit)
    )
