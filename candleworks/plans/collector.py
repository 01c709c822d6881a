"""Jobs that queue work for the collector, which calls the candle API.

Each job adds one new folder to ``queue_dir``, with one Parquet row per fetch window.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleworks.operators.coverage import resume_cursors, series_gaps
from candleworks.operators.fetching import (
    plan_outstanding_windows,
    find_unresolved_failures,
)
from candleworks.operators.refetch import plan_refetch_windows
from candleworks.operators.requests import fetch_windows
from candleworks.schemas import SERIES_KEY
from candleworks.scratch import materialize
from candleworks.sources.tables import publish_table, new_run_path

WINDOW_COLUMNS = (*SERIES_KEY, "window_start", "window_end")


def _enqueue(windows: DataFrame, queue_dir: str, *extra_columns: str) -> DataFrame:
    return publish_table(
        windows.select(*WINDOW_COLUMNS, *extra_columns), new_run_path(queue_dir)
    )


def queue_outstanding(
    ranges: DataFrame, responses: DataFrame, queue_dir: str
) -> DataFrame:
    """Queue and return the windows of ``ranges`` not yet covered by a successful response."""
    return _enqueue(plan_outstanding_windows(ranges, responses), queue_dir)


def queue_remaining(ranges: DataFrame, candles: DataFrame, queue_dir: str) -> DataFrame:
    """Queue the windows after each range's last stored candle and return the resume cursors.

    Progress is derived only from the stored candles, so it stays correct after any interruption.
    """
    cursors = materialize(resume_cursors(ranges, candles))
    pending_ranges = cursors.filter("NOT done").withColumn(
        "start_time", F.col("next_time")
    )
    _enqueue(fetch_windows(pending_ranges), queue_dir, "request_id")
    return cursors.select(
        "request_id", "symbol", "last_time", "next_time", "done", "n_windows"
    )


def queue_retries(responses: DataFrame, queue_dir: str) -> DataFrame:
    """Queue the retryable failed windows and return all unresolved failures."""
    unresolved = materialize(find_unresolved_failures(responses))
    _enqueue(unresolved.filter("retryable"), queue_dir, "n_attempts")
    return unresolved


def queue_gaps(candles: DataFrame, queue_dir: str) -> DataFrame:
    """Queue and return the fewest windows that cover every gap in ``candles``."""
    return _enqueue(plan_refetch_windows(series_gaps(candles)), queue_dir, "n_missing")
