"""Tests for the batch jobs, the CLI and their output tables."""

import random
from types import SimpleNamespace

import pytest

from candleworks.cli import main
from candleworks.operators.responses import page_candles
from candleworks.plans.collector import (
    queue_gaps,
    queue_retries,
)
from candleworks.plans.maintenance import quarantine_invalid_candles
from candleworks.queries.inputs import landed
from candleworks.schemas import (
    API_RESPONSES_SCHEMA,
    CANDLES_SCHEMA,
    TICKER_MESSAGES_SCHEMA,
)
from candleworks.scratch import new_scratch_path, get_shared_dir
from tests.builders import candle, element, make_ticker_message, response
from tests.comparison import collect_sorted_rows
from tests.made_up_market import FEBRUARY_START, MARCH_START, write_table


def read_queued_windows(spark, queue_dir):
    windows_df = spark.read.parquet(f"{queue_dir}/*")
    return collect_sorted_rows(
        windows_df, f"window_start - {FEBRUARY_START}", f"window_end - {FEBRUARY_START}"
    )


def test_only_unresolved_retryable_failures_are_queued(spark, frame, tmp_path):
    api_calls = [
        (500, 0, 99),
        (200, 0, 49),
        (200, 50, 99),
        (429, 50, 100),
        (404, 200, 299),
    ]
    responses = [
        response(
            i, [], window=(FEBRUARY_START + start, FEBRUARY_START + end), status=status
        )
        for i, (status, start, end) in enumerate(api_calls)
    ]
    unresolved_df = queue_retries(frame(API_RESPONSES_SCHEMA, responses), str(tmp_path))
    assert collect_sorted_rows(unresolved_df, "last_status", "retryable") == [
        (404, False),
        (429, True),
    ]
    assert read_queued_windows(spark, tmp_path) == [(50, 100)]


def test_nearby_gaps_are_queued_as_one_window(spark, frame, tmp_path):
    queue_gaps(
        frame(
            CANDLES_SCHEMA, [candle(FEBRUARY_START + 60 * i) for i in (0, 2, 4, 303)]
        ),
        str(tmp_path),
    )
    assert read_queued_windows(spark, tmp_path) == [(60, 18000), (18060, 18120)]


def test_latest_candles_are_split_into_valid_and_quarantined(frame, tmp_path):
    rows = [
        candle(FEBRUARY_START, -1.0),
        candle(FEBRUARY_START, version=2),
        candle(MARCH_START, None),
    ]
    valid_df, quarantined_df = quarantine_invalid_candles(
        frame(CANDLES_SCHEMA, rows), str(tmp_path)
    )
    assert collect_sorted_rows(valid_df) == [rows[1]]
    assert collect_sorted_rows(quarantined_df) == [(*rows[2], "missing_price")]


def test_scratch_paths_are_unique_and_under_shared_dir(spark):
    assert new_scratch_path(spark, "trial").startswith(get_shared_dir(spark))
    assert new_scratch_path(spark, "trial") != new_scratch_path(spark, "trial")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_cli_end_to_end(spark, tmp_path, capsys):
    def run_cli(command):
        main(command.replace("@", f"{tmp_path}/").split())
        return capsys.readouterr().out

    pages = [
        response(1, [element(FEBRUARY_START, 12.5)]),
        response(2, [element(MARCH_START)], symbol="B-EUR"),
    ]
    write_table(tmp_path / "pages/1.parquet", API_RESPONSES_SCHEMA, pages)
    write_table(
        tmp_path / "feed/1.parquet",
        TICKER_MESSAGES_SCHEMA,
        [make_ticker_message(1, ("B-EUR", "7.25"))],
    )
    (tmp_path / "list").write_text("A-USD\nB-EUR\nSILENT-USD\n")

    assert "B-EUR" not in run_cli(
        "backfill A-USD --responses @pages --store @one --start 2024-01-01"
    )
    assert "SILENT-USD" in run_cli("backfill @list --responses @pages --store @one")
    assert "B-EUR/2024/03.parquet" in run_cli("export @list @archive --store @one")
    run_cli("import @archive --store @two")
    run_cli("ingest @pages --store @three --checkpoint @position")
    assert "rows_after" in run_cli("compact --store @three")
    assert "n_revised" in run_cli("ledger @pages @ledger --store @four")
    run_cli("readmit --store @four")
    for store in ("one", "two", "three", "four"):
        assert "12.5" in run_cli(f"query A-USD 2024-02-01 2024-02-01 --store @{store}")
    run_cli("board @list @feed @board --output @prices")
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/prices")) == [
        ("B-EUR", 7.25, 1)
    ]
    run_cli("changes @list @feed @board")
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/board/changes")) == [
        ("B-EUR", 1, 7.25, None)
    ]


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        (
            "backfill TYPO --responses {0}/api_responses.parquet",
            "neither a list file nor a symbol",
        ),
        (
            "backfill A-USD --responses {0}/api_responses.parquet --end x --store {1}",
            "bad_date",
        ),
        ("query A-USD yesterday today --store {1}", "yesterday"),
        ("run no_such_query {0}", "find_gaps"),
    ],
)
def test_invalid_commands_exit_with_error_message(
    spark, awkward_dir, tmp_path, capsys, command, complaint
):
    with pytest.raises(SystemExit):
        main(command.format(awkward_dir, tmp_path).split())
    assert complaint in capsys.readouterr().err
