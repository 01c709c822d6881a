"""Tests for the ingest ledger's query plans, counts and skew handling. All responses are synthetic."""

import random

import pytest
from candleworks.operators import ledger
from candleworks.operators.responses import parse_responses, explode_candles
from candleworks.schemas import API_RESPONSES_SCHEMA, CANDLES_SCHEMA
from candleworks.scratch import staged
from tests.builders import candle, element, response
from tests.comparison import collect_sorted_rows
from tests.made_up_market import FEBRUARY_START, write_table
from tests.settings import counting_jobs

COUNT_COLUMNS = "response_id", "n_added", "n_revised", "n_unchanged", "n_stored"


@pytest.fixture
def reports():
    return []


def test_candle_comparison_shuffles_once_and_key_scan_prunes_nested_columns(
    frame, capsys
):
    with staged(
        parse_responses(
            frame(API_RESPONSES_SCHEMA, [response(1, [element(FEBRUARY_START)])])
        )
    ) as pages_df:
        ledger._compute_page_changes(
            pages_df, frame(CANDLES_SCHEMA, [candle(FEBRUARY_START)])
        ).explain()
        plan_lines = capsys.readouterr().out.splitlines()
        assert sum("Exchange" in line and "time#" in line for line in plan_lines) == 1
        explode_candles(pages_df).select("symbol", "time").explain()
        assert "candles:array<struct<time:bigint>>" in capsys.readouterr().out


@pytest.mark.parametrize("row_limit", [1, 1000])
def test_ledger_counts_match_with_and_without_skew_handling(
    frame, monkeypatch, row_limit
):
    monkeypatch.setattr(ledger, "BLOCK_ROW_LIMIT", row_limit)
    prices_by_response = {4: [7], 5: [1, 3], 2**17: [3, 2, 3], 2**18: [2]}
    rows = [
        response(
            response_id,
            [
                *(element(FEBRUARY_START, price) for price in prices),
                element(FEBRUARY_START + 60),
            ],
        )
        for response_id, prices in prices_by_response.items()
    ]
    pages_df = parse_responses(frame(API_RESPONSES_SCHEMA, rows * 2), "received_at")
    stored_df = frame(
        CANDLES_SCHEMA,
        [
            candle(FEBRUARY_START, 9.0, version=1),
            candle(FEBRUARY_START, 2.0, version=5),
        ],
    )
    stored_counts_df = frame(
        "symbol string, granularity int, n_stored bigint", [("A-USD", 60, 1)]
    )
    assert ledger._has_version_skew(pages_df) == (row_limit == 1)
    with ledger.account_for(pages_df, stored_df, stored_counts_df) as entries_df:
        actual = collect_sorted_rows(entries_df, *COUNT_COLUMNS)
    assert actual == [
        (4, 1, 0, 1, 2),
        (5, 0, 1, 1, 2),
        (2**17, 0, 0, 2, 2),
        (2**18, 0, 1, 1, 2),
    ]


def test_skew_detection_is_skipped_for_small_batches(spark, frame, monkeypatch):
    monkeypatch.setattr(ledger, "BLOCK_ROW_LIMIT", 2)
    pages_df = parse_responses(
        frame(
            API_RESPONSES_SCHEMA,
            [response(n, [element(FEBRUARY_START)]) for n in range(3)],
        )
    )
    with counting_jobs(spark) as jobs:
        assert not ledger._has_version_skew(
            pages_df.filter("response_id < 2"), max_pages=2
        )
    assert not jobs
    assert ledger._has_version_skew(pages_df, max_pages=3)
