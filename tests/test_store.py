"""Test the candle store's partition layout, partition pruning and crash-safe updates."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from candleworks.market import DAY
from candleworks.plans.maintenance import DailyRollup
from candleworks.schemas import CANDLES_SCHEMA
from tests.builders import candle
from tests.comparison import collect_sorted_rows
from tests.made_up_market import FEBRUARY_START, MARCH_START, write_table

JANUARY_PARTITION = "granularity=60/symbol=A-USD/ym=202401"
FEBRUARY_PARTITION = "granularity=60/symbol=A-USD/ym=202402"


@pytest.fixture
def root(tmp_path):
    return tmp_path / "a store [1]"


def list_parquet_files(directory: Path) -> set[Path]:
    return set(directory.rglob("part-*.parquet"))


def test_rollup_refresh_rewrites_only_affected_day_partitions(spark, root, frame):
    history_df = frame(
        CANDLES_SCHEMA, [candle(FEBRUARY_START + day * DAY) for day in range(3)]
    )
    revised_candle = candle(FEBRUARY_START + DAY, 7.0, version=2)
    invalid_candle = candle(FEBRUARY_START + 2 * DAY, 0.0, version=2)
    rollup = DailyRollup(spark, str(root))
    rollup.build(history_df)
    first_day_files = list_parquet_files(root / "day=2024-02-01")
    for _ in range(2):
        rollup.refresh(
            history_df,
            frame(
                CANDLES_SCHEMA, [revised_candle, invalid_candle, candle(MARCH_START)]
            ),
        )
        assert collect_sorted_rows(
            rollup.read(), "string(day)", "close", "touched"
        ) == [
            ("2024-02-01", 1, False),
            ("2024-02-02", 7, True),
            ("2024-03-01", 1, True),
        ]
    assert (
        first_day_files
        and list_parquet_files(root / "day=2024-02-01") == first_day_files
    )
