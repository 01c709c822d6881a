"""Streaming tests for out-of-order rows, late duplicates, restarts and replayed batches."""

import os
import time
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from candleworks.market import HOUR
from candleworks.queries.inputs import listed
from candleworks.schemas import (
    API_RESPONSES_SCHEMA,
    LANDED_TABLES,
    TICKER_MESSAGES_SCHEMA,
    TRADE_TICKS_SCHEMA,
)
from candleworks.sources.partitioned import PartitionedTable
from candleworks.streaming.layouts import FeedLayout, build_range_filter
from candleworks.streaming.responses import (
    BackfillProgress,
    HourlyCandles,
)
from candleworks.streaming.ticker import LatestPriceTable
from candleworks.streaming.trades import TradeArchive, TradeCandles, TradingSessions
from tests.builders import element, make_ticker_message, response, make_trade
from tests.comparison import collect_sorted_rows
from tests.made_up_market import FEBRUARY_START, generate_landing_rows, write_table


@dataclass
class StreamingCase:
    job: Callable
    tables: list[str]
    sql: str
    subscribes: bool = False


RESPONSES = ["api_responses"]
MESSAGES = ["ticker_messages"]
TRADES = ["trade_ticks"]


def deliver_shuffled_with_duplicates(case: StreamingCase, base_dir: Path):
    """Return a runner that feeds shuffled rows in three overlapping parts, each to a new job."""

    def run(spark, data_dir):
        extra_args = [listed(spark, data_dir)] if case.subscribes else []
        for part in range(3):
            for table in case.tables:
                rows = generate_landing_rows(table)
                file = base_dir / table / f"{part}.parquet"
                write_table(file, LANDED_TABLES[table], rows[part::3] + rows[:20])
            job = case.job(spark, str(base_dir / "job"), *extra_args)
            job.start(
                *(str(base_dir / table) for table in case.tables)
            ).awaitTermination()
        return job.read()

    return run


def crash_after(monkeypatch, method, start_query):
    """Run a stream that fails after the table's ``method`` writes but before the batch commits."""
    original_write = getattr(PartitionedTable, method)

    def write_then_fail(*args):
        original_write(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(PartitionedTable, method, write_then_fail)
        start_query().awaitTermination()


@pytest.mark.parametrize("method", ["append", "upsert"])
def test_batch_replayed_after_crash_is_counted_once(
    spark, tmp_path, monkeypatch, method
):
    write_table(
        tmp_path / "in/1.parquet",
        TRADE_TICKS_SCHEMA,
        [make_trade(1, FEBRUARY_START), make_trade(2, FEBRUARY_START)],
    )
    candles = TradeCandles(spark, str(tmp_path / "job"))
    crash_after(monkeypatch, method, lambda: candles.start(str(tmp_path / "in")))
    candles.start(str(tmp_path / "in")).awaitTermination()
    assert collect_sorted_rows(candles.read(), "n_trades", "volume") == [(2, 2)]


def test_trades_are_archived_once_despite_a_crash(spark, frame, tmp_path, monkeypatch):
    write_table(
        tmp_path / "in/1.parquet",
        TRADE_TICKS_SCHEMA,
        [make_trade(1, FEBRUARY_START)] * 2,
    )
    archive = TradeArchive(
        spark, str(tmp_path / "job"), frame("symbol string", [("A-USD",)] * 2)
    )
    crash_after(monkeypatch, "append", lambda: archive.start(str(tmp_path / "in")))
    archive.start(str(tmp_path / "in")).awaitTermination()
    assert collect_sorted_rows(archive.read(), "seq", "string(day)") == [
        (1, "2024-02-01")
    ]


def test_latest_prices_recover_from_crash_and_ignore_stale_updates(
    spark, tmp_path, monkeypatch
):
    def start_query():
        return price_table.start(str(tmp_path / "list"), str(tmp_path / "in"))

    (tmp_path / "list").write_text("A-USD\nB-USD\n")
    price_table = LatestPriceTable(spark, str(tmp_path / "job"))
    initial_messages = [make_ticker_message(2, ("A-USD", "5"), ("UNLISTED-USD", "1"))]
    write_table(tmp_path / "in/1.parquet", TICKER_MESSAGES_SCHEMA, initial_messages)
    start_query().awaitTermination()
    assert collect_sorted_rows(price_table.read()) == [("A-USD", 5, 2)]
    late_messages = [
        make_ticker_message(1, ("A-USD", "9"), ("B-USD", "3"), ("B-USD", "0"))
    ]
    write_table(tmp_path / "in/2.parquet", TICKER_MESSAGES_SCHEMA, late_messages)
    crash_after(monkeypatch, "merge", start_query)
    start_query().awaitTermination()
    assert collect_sorted_rows(price_table.read()) == [("A-USD", 5, 2), ("B-USD", 0, 1)]


def test_symbol_list_changes_apply_to_latest_prices_on_restart(spark, tmp_path):
    def run_with_symbols(symbols):
        (tmp_path / "list").write_text(symbols)
        price_table = LatestPriceTable(spark, str(tmp_path / "job"))
        price_table.start(
            str(tmp_path / "list"), str(tmp_path / "in")
        ).awaitTermination()
        return collect_sorted_rows(price_table.read())

    quotes = [("A-USD", "1"), ("B-USD", "2"), ("C-USD", "3")]
    write_table(
        tmp_path / "in/1.parquet",
        TICKER_MESSAGES_SCHEMA,
        [make_ticker_message(5, *quotes)],
    )
    assert run_with_symbols("A-USD\nB-USD") == [("A-USD", 1, 5), ("B-USD", 2, 5)]
    assert run_with_symbols("A-USD\nC-USD") == [("A-USD", 1, 5)]
    write_table(
        tmp_path / "in/2.parquet",
        TICKER_MESSAGES_SCHEMA,
        [make_ticker_message(4, ("B-USD", "7"))],
    )
    assert run_with_symbols("B-USD") == [("B-USD", 7, 4)]


def test_late_trade_rewrites_only_its_hour_and_bucket_partition(spark, frame, tmp_path):
    candles = TradeCandles(spark, str(tmp_path), FeedLayout(HOUR, buckets=4))
    trades = [make_trade(n, FEBRUARY_START + n % 3 * HOUR) for n in range(60)]
    candles.apply(
        frame(TRADE_TICKS_SCHEMA, trades).withColumn(
            "symbol", F.expr("'S' || seq % 20")
        )
    )
    files_before = set((tmp_path / "results").rglob("*.parquet"))
    candles.apply(frame(TRADE_TICKS_SCHEMA, [make_trade(99, FEBRUARY_START + HOUR)]))
    assert (
        len(files_before) == 12
        and len(files_before - set(tmp_path.rglob("*.parquet"))) == 1
    )
    assert candles.read().count() == 61


def test_range_filter_stays_selective_with_an_outlier(spark):
    batch_df = (
        spark.range(9000, 9010)
        .union(spark.range(5, 6))
        .union(spark.range(4000, 4400, 10))
    )
    range_filter = build_range_filter(batch_df, "id", F.col("id"), margin=1)
    matched_ids = {
        value for (value,) in spark.range(10_000).filter(range_filter).collect()
    }
    required_ids = {
        value + offset for (value,) in batch_df.collect() for offset in (-1, 0, 1)
    }
    assert required_ids <= matched_ids and len(matched_ids) < 2 * len(required_ids)


@pytest.mark.parametrize(
    ("n_rows", "layout"),
    [(0, FeedLayout(168 * HOUR, 1)), (500_000, FeedLayout(HOUR, 5))],
)
def test_higher_volume_feed_gets_finer_partitions(spark, n_rows, layout):
    feed_df = spark.range(n_rows).selectExpr("timestamp_seconds(id % 3600) AS ts")
    assert FeedLayout.suited_to(feed_df, "ts") == layout


def test_revision_overwrites_or_deletes_hourly_candles(spark, frame, tmp_path):
    hourly_candles = HourlyCandles(spark, str(tmp_path))
    original = [
        element(FEBRUARY_START, 99),
        element(FEBRUARY_START + 60, 2),
        element(FEBRUARY_START + HOUR),
    ]
    hourly_candles.apply(frame(API_RESPONSES_SCHEMA, [response(1, original)]))
    assert collect_sorted_rows(hourly_candles.read(), "time", "high") == [
        (FEBRUARY_START, 99),
        (FEBRUARY_START + HOUR, 1),
    ]
    revised = [element(FEBRUARY_START, 1), element(FEBRUARY_START + HOUR, 0)]
    hourly_candles.apply(frame(API_RESPONSES_SCHEMA, [response(2, revised)]))
    assert collect_sorted_rows(hourly_candles.read(), "time", "high") == [
        (FEBRUARY_START, 2)
    ]


def test_hourly_candles_handle_extreme_timestamps(spark, frame, tmp_path):
    hourly_candles = HourlyCandles(spark, str(tmp_path))
    timestamps = [-(2**62), 0, FEBRUARY_START * 1000, 2**63 - 1024]
    hourly_candles.apply(
        frame(API_RESPONSES_SCHEMA, [response(1, list(map(element, timestamps)))])
    )
    assert collect_sorted_rows(hourly_candles.read(), "time") == [
        (ts - ts % HOUR,) for ts in timestamps
    ]


def test_backfill_progress_handles_timestamps_at_int64_bounds(spark, frame, tmp_path):
    progress = BackfillProgress(spark, str(tmp_path))
    timestamps = [-(2**63), -(2**62), 2**63 - 1024]
    progress.apply(
        frame(API_RESPONSES_SCHEMA, [response(1, list(map(element, timestamps)))])
    )
    assert collect_sorted_rows(
        progress.read(), "first_time", "n_candles", "n_gaps"
    ) == [(timestamps[1], 2, 1)]


def test_late_response_fills_gap_across_midnight(spark, frame, tmp_path):
    progress = BackfillProgress(spark, str(tmp_path))
    candles_around_gap = [element(FEBRUARY_START + 60), element(FEBRUARY_START - 60)]
    progress.apply(frame(API_RESPONSES_SCHEMA, [response(1, candles_around_gap)]))
    assert collect_sorted_rows(progress.read(), "n_candles", "n_gaps", "next_time") == [
        (2, 1, FEBRUARY_START + 120)
    ]
    progress.apply(
        frame(API_RESPONSES_SCHEMA, [response(2, [element(FEBRUARY_START)])])
    )
    assert collect_sorted_rows(progress.read(), "n_candles", "n_gaps", "next_time") == [
        (3, 0, FEBRUARY_START + 120)
    ]


def test_late_trade_merges_two_sessions(spark, frame, tmp_path):
    sessions = TradingSessions(spark, str(tmp_path))
    sessions.apply(
        frame(
            TRADE_TICKS_SCHEMA,
            [
                make_trade(1, FEBRUARY_START - 1800),
                make_trade(2, FEBRUARY_START + 1800),
            ],
        )
    )
    assert collect_sorted_rows(sessions.read(), "n_trades") == [(1,), (1,)]
    sessions.apply(frame(TRADE_TICKS_SCHEMA, [make_trade(3, FEBRUARY_START)]))
    assert collect_sorted_rows(sessions.read(), "n_trades") == [(3,)]
