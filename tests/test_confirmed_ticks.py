"""Tests for confirming ticks against trades per period. All ticks and trades are synthetic."""

from functools import partial

import pytest

from candleworks.operators.trades import count_confirmations
from candleworks.schemas import TICKER_MESSAGES_SCHEMA, TRADE_TICKS_SCHEMA
from candleworks.scratch import staged
from candleworks.streaming import trades
from candleworks.streaming.trades import ConfirmedTicks
from tests.builders import make_ticker_message, make_trade
from tests.comparison import collect_sorted_rows
from tests.made_up_market import FEBRUARY_START, utc_datetime


@pytest.fixture
def confirmed(spark, tmp_path):
    return ConfirmedTicks(spark, str(tmp_path))


@pytest.fixture
def batch_of(confirmed, frame):
    return lambda ticker_rows, trade_rows: confirmed.combine(
        frame(TICKER_MESSAGES_SCHEMA, ticker_rows),
        frame(TRADE_TICKS_SCHEMA, trade_rows),
    )


def test_aggregates_facts_with_one_scan_and_one_shuffle(confirmed, batch_of, capsys):
    batch_df = batch_of(
        [make_ticker_message(1, ("A-USD", 1), at=FEBRUARY_START + 299)],
        [make_trade(1, FEBRUARY_START + 299)],
    )
    with staged(confirmed._in_periods(confirmed.facts(batch_df))) as facts_df:
        confirmed.summarize(facts_df).explain()
        plan = capsys.readouterr().out
        assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)
        period_assignments = collect_sorted_rows(
            facts_df, "is_trade", f"period - {FEBRUARY_START}"
        )
        assert period_assignments == [(False, 0), (True, 0), (True, 300)]


@pytest.mark.parametrize("block_rows", [1, 1000])
def test_counts_trades_once_across_period_boundary(
    confirmed, batch_of, monkeypatch, block_rows
):
    count_in_blocks = partial(count_confirmations, block_rows=block_rows)
    monkeypatch.setattr(trades, "count_confirmations", count_in_blocks)
    boundary = FEBRUARY_START + 300
    ticker_rows = [
        make_ticker_message(seq, ("A-USD", 1), at=boundary + offset)
        for seq, offset in enumerate([-1, 0, 60, 61])
    ]
    trade_rows = [
        make_trade(1, boundary - 60),
        make_trade(2, boundary - 1),
        make_trade(3, boundary),
        make_trade(4, boundary, micros=1),
    ]
    confirmed.apply(batch_of(ticker_rows[:2] * 2, trade_rows[:2] * 2))
    confirmed.apply(batch_of(ticker_rows[1:], trade_rows[1:]))
    assert collect_sorted_rows(confirmed.read(), "seq", "n_trades") == [
        (0, 3),
        (1, 4),
        (2, 2),
        (3, 0),
    ]


def test_handles_nulls_edge_case_prices_and_empty_batches(confirmed, batch_of):
    now = utc_datetime(FEBRUARY_START)
    trade_rows = [
        (1, 0, None, now, 0.0, 1.0),
        (2, 0, "A-USD", None, 0.0, 1.0),
        (3, 0, "A-USD", now, None, 1.0),
        (4, 0, "A-USD", now, float("nan"), 1.0),
        (5, None, "A-USD", now, -0.0, None),
        (5, 0, "A-USD", now, 0.0, 1.0),
        (5, 0, "A-USD", utc_datetime(FEBRUARY_START - 1), 0.0, 1.0),
    ]
    ticker_rows = [
        make_ticker_message(1, ("A-USD", 0), (None, 0), ("B-USD", 0)),
        (2, 1, now, None),
    ]
    confirmed.apply(batch_of([], []))
    confirmed.apply(batch_of(ticker_rows, trade_rows * 2))
    assert collect_sorted_rows(confirmed.read()) == [
        (1, 0, "A-USD", 0, 3),
        (1, 2, "B-USD", 0, 0),
    ]
