"""Example-based tests for requests, response pages and candles. Malformed bodies are synthetic."""

import pytest

from candleworks.operators import candles, responses
from candleworks.operators.trades import get_valid_trades
from candleworks.queries.coverage import PLAN_GAP_REFETCH_SQL
from candleworks.queries.inputs import landed
from candleworks.schemas import (
    API_RESPONSES_SCHEMA,
    CANDLE_KEY,
    CANDLES_SCHEMA,
    TRADE_TICKS_SCHEMA,
    VALUE_COLUMNS,
)
from tests.builders import candle, response, make_trade
from tests.comparison import collect_sorted_rows

NOON = 1707566400
RANGES_SCHEMA = "request_id bigint, symbol string, granularity int, start_time bigint, end_time bigint"


def test_classifies_each_response_with_one_outcome(frame):
    cases = [
        ("[[1]]", 200, "timeout", "timeout_error"),
        ("[[1]]", 200, "network", "api_failure"),
        ("[[1]]", None, None, "api_failure"),
        ("[[1]]", 404, None, "not_found"),
        (None, 429, None, "rate_limited"),
        (None, 503, None, "server_error"),
        ("[[1]]", 204, None, "api_failure"),
        ("[[1,2", 200, None, "api_failure"),
        ('{"message":"x"}', 200, None, "api_failure"),
        ("[]", 200, None, "no_data"),
        ("[null]", 200, None, "ok"),
    ]
    rows = [
        response(i, body, status=status, error=error)
        for i, (body, status, error, _) in enumerate(cases)
    ]
    outcomes_df = responses.classify_responses(frame(API_RESPONSES_SCHEMA, rows * 2))
    assert collect_sorted_rows(outcomes_df) == [
        (i, case[-1]) for i, case in enumerate(cases)
    ]


def test_parses_low_high_open_close_and_skips_malformed_elements(frame):
    body = [
        [NOON + 120, 1, 2],
        [NOON + 60, "a", 4, 2, 3, 5],
        [NOON, 1e-8, "4", 2, 3, 5, "extra"],
    ]
    responses_df = frame(API_RESPONSES_SCHEMA, [response(7, body)])
    assert collect_sorted_rows(responses.page_candles(responses_df)) == [
        ("A-USD", 60, NOON, 1e-8, 4, 2, 3, 5, 7, 2)
    ]
    assert collect_sorted_rows(responses.count_outcomes(responses_df)) == [
        ("A-USD", "ok", 1, 1, 2)
    ]


def test_deduplication_keeps_entire_latest_version_including_nulls(frame):
    rows = [candle(NOON, 9.0, version=1), candle(NOON, None, version=2)]
    rows += [candle(NOON + 60, price) for price in (None, 3.0, 2.0)]
    latest_df = candles.current_candles(frame(CANDLES_SCHEMA, rows))
    assert collect_sorted_rows(latest_df) == [
        candle(NOON, None, version=2),
        candle(NOON + 60, 3.0),
    ]


def test_aggregates_trades_into_candles(frame):
    rows = [(0, 10.0, 1.0), (20, 12.0, 2.0), (59, 9.0, 3.0), (60, 11.0, None)]
    trades = [
        make_trade(-seq, NOON + offset, price, size)
        for seq, (offset, price, size) in enumerate(rows)
    ]
    assert collect_sorted_rows(
        candles.build_trade_bars(frame(TRADE_TICKS_SCHEMA, trades), 60)
    ) == [
        ("A-USD", NOON, 9, 12, 10, 9, 6, 3),
        ("A-USD", NOON + 60, 11, 11, 11, 11, None, 1),
    ]


def test_resampled_candles_match_candles_built_from_trades(spark, awkward_dir):
    candles_df = candles.build_candles_from_trades(
        get_valid_trades(landed(spark, awkward_dir, "trade_ticks"))
    )
    resampled_df = candles.resample(
        candles_df.filter("granularity = 60").selectExpr("*", "0 AS version")
    )
    columns = *CANDLE_KEY, *VALUE_COLUMNS
    assert collect_sorted_rows(resampled_df, *columns) == collect_sorted_rows(
        candles_df.filter("granularity > 60"), *columns
    )


def test_resample_rejects_fractional_minute_granularities(frame):
    with pytest.raises(ValueError, match="whole minutes"):
        candles.resample(frame(CANDLES_SCHEMA, []), [90])
