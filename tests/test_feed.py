"""Tests for the tick and trade operators, including skew handling for bursts of trades."""

from candleworks.operators import ticker, trades
from candleworks.queries.feed import RUNNING_VWAP_SQL, TRADES_WITH_BOARD_PRICE_SQL
from candleworks.queries.inputs import landed, load_ticks
from candleworks.queries.streams import STREAM_CONFIRM_TICKS_SQL
from candleworks.schemas import TICKER_MESSAGES_SCHEMA, TRADE_TICKS_SCHEMA
from tests.builders import make_ticker_message, make_trade
from tests.comparison import assert_same_rows, collect_sorted_rows, run_sql
from tests.made_up_market import FEBRUARY_START
from tests.settings import overridden


def test_latest_tick_uses_arrival_order_not_timestamp(frame):
    rows = [
        make_ticker_message(2, ("A-USD", "10.5"), ("A-USD", 0), ("A-USD", "NaN")),
        make_ticker_message(1, ("A-USD", "99"), at=FEBRUARY_START + 3600),
    ]
    latest_df = ticker.get_latest_ticks(
        ticker.parse_ticks(frame(TICKER_MESSAGES_SCHEMA, rows))
    )
    assert collect_sorted_rows(latest_df, "symbol", "price", "seq") == [
        ("A-USD", 0.0, 2)
    ]


def test_asof_join_matches_trades_zero_to_five_minutes_after_tick(frame):
    ticks_df = ticker.parse_ticks(
        frame(
            TICKER_MESSAGES_SCHEMA, [make_ticker_message(9, ("A-USD", 5), ("A-USD", 4))]
        )
    )
    offsets = [-1, 0, 300_000_000, 300_000_001]
    trade_rows = [
        make_trade(seq, FEBRUARY_START, micros=micros)
        for seq, micros in enumerate(offsets)
    ]
    priced_df = trades.with_asof_tick_price(
        frame(TRADE_TICKS_SCHEMA, trade_rows), ticks_df
    )
    assert collect_sorted_rows(priced_df, "seq", "board_price") == [
        (0, None),
        (1, 4),
        (2, 4),
        (3, None),
    ]


def test_gap_of_exactly_30_minutes_continues_session(frame):
    rows = [
        make_trade(1, FEBRUARY_START),
        make_trade(2, FEBRUARY_START + 1800),
        make_trade(3, FEBRUARY_START + 3600, micros=1),
    ]
    sessions_df = trades.merge_partial_sessions(
        trades.build_partial_sessions(frame(TRADE_TICKS_SCHEMA, rows))
    )
    assert collect_sorted_rows(sessions_df, "unix_seconds(first_ts)", "n_trades") == [
        (FEBRUARY_START, 2),
        (FEBRUARY_START + 3600, 1),
    ]


def test_vwap_and_asof_join_match_reference_sql_for_skewed_hours(spark, awkward_dir):
    trades_df = landed(spark, awkward_dir, "trade_ticks")
    with overridden(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        vwap_df = trades.with_daily_vwap(trades_df, block_rows=5)
        priced_df = trades.with_asof_tick_price(
            trades_df, load_ticks(spark, awkward_dir), block_rows=5
        )
    assert_same_rows(vwap_df.toArrow(), run_sql(awkward_dir, RUNNING_VWAP_SQL))
    assert_same_rows(
        priced_df.toArrow(), run_sql(awkward_dir, TRADES_WITH_BOARD_PRICE_SQL)
    )


def test_confirmations_match_reference_sql_for_skewed_price(spark, awkward_dir):
    trades_df = landed(spark, awkward_dir, "trade_ticks").distinct()
    ticks_df = load_ticks(spark, awkward_dir).distinct()
    with overridden(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        confirmations_df = trades.count_confirmations(
            ticks_df, trades_df, block_rows=5
        ).drop("ts")
    assert_same_rows(
        confirmations_df.toArrow(), run_sql(awkward_dir, STREAM_CONFIRM_TICKS_SQL)
    )
