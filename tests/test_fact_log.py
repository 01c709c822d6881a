"""Tests for compaction of a live table's fact log. All trades are synthetic."""

from candleworks.schemas import TRADE_TICKS_SCHEMA
from candleworks.streaming import live_table
from candleworks.streaming.trades import TradeCandles
from tests.comparison import collect_sorted_rows
from tests.made_up_market import FEBRUARY_START, utc_datetime, write_table


def test_fact_log_is_compacted_across_restarts_without_data_loss(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(live_table, "_BATCHES_PER_MERGE", 3)
    (landing_dir := tmp_path / "landing").mkdir()
    file_counts = []
    for seq in range(4):
        trades = [(seq, 0, "A-USD", utc_datetime(FEBRUARY_START + seq), 1.0 + seq, 2.0)]
        write_table(landing_dir / f"{seq}.parquet", TRADE_TICKS_SCHEMA, trades)
        table = TradeCandles(spark, f"{tmp_path}/table")
        table.start(str(landing_dir)).awaitTermination()
        file_counts.append(len([*(tmp_path / "table/facts").rglob("part-*.parquet")]))
    assert file_counts == [1, 2, 1, 2]
    assert collect_sorted_rows(table.read(), "open", "close", "volume", "n_trades") == [
        (1.0, 4.0, 8.0, 4)
    ]
