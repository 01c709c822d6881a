"""Tests that compare approximate query results with their exact values."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from candleworks.analytics import charts, sketches
from candleworks.queries import estimates
from candleworks.queries.inputs import (
    FRAMES_CTE,
    MINUTES_CTE,
    TRADES_CTE,
    build_bucket_sql,
    build_day_sql,
    build_month_sql,
)
from candleworks.schemas import CANDLES_SCHEMA
from tests.builders import candle
from tests.comparison import collect_sorted_rows, run_sql, to_pandas
from tests.made_up_market import FEBRUARY_START

RETURN_QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def quantile_bounds(values, quantile, rank_error=0.002):
    """Return the lower and upper bounds for a quantile estimate with the given ``rank_error``."""
    sorted_values, n = np.sort(values), len(values)
    ranks = (
        math.floor((quantile - rank_error) * n),
        math.ceil((quantile + rank_error) * n) + 1,
    )
    return [sorted_values[min(max(rank, 1), n) - 1] for rank in ranks]


def assert_quantiles(row, values, quantiles):
    for name, quantile in quantiles.items():
        lower, upper = quantile_bounds(values, quantile)
        assert lower - 1e-12 <= row[name] <= upper + 1e-12


def test_approx_return_quantiles(spark, data_dir):
    exact = run_sql(
        data_dir,
        f"""WITH {MINUTES_CTE} SELECT a.symbol, ln(a.close / b.close) AS value
        FROM minutes a JOIN minutes b ON a.symbol = b.symbol AND a.time = b.time + 60""",
    ).to_pandas()
    approx = to_pandas(estimates.approx_return_quantiles(spark, data_dir)).set_index(
        "symbol"
    )
    assert approx["n_returns"].to_dict() == exact["symbol"].value_counts().to_dict()
    for symbol, values in exact.groupby("symbol")["value"]:
        assert_quantiles(approx.loc[symbol], values, RETURN_QUANTILES)


def test_sketches_stay_accurate_after_compression(spark):
    closes = F.exp(F.randn(seed=1) / 100)
    candles_df = spark.range(0, 300_000, numPartitions=8).select(
        F.lit("A-USD").alias("symbol"),
        F.lit(60).alias("granularity"),
        (F.col("id") * 60).alias("time"),
        closes.alias("close"),
    )
    returns = np.diff(np.log(to_pandas(candles_df)["close"]))
    assert_quantiles(
        sketches.return_quantiles(candles_df).first(), returns, RETURN_QUANTILES
    )
    grand_total = (
        sketches.store_cardinality(candles_df.union(candles_df))
        .where("granularity + ym = 0")
        .first()
    )
    assert grand_total["n_rows"] == 600_000
    assert grand_total["approx_candles"] == pytest.approx(300_000, rel=0.03)


def test_approx_feed_delay(spark, data_dir):
    exact = run_sql(
        data_dir,
        f"""WITH {FRAMES_CTE} SELECT {build_day_sql(build_bucket_sql("ts", 1))} AS day,
            epoch_us(ts) - epoch_us(try_cast(frame ->> 'timestamp' AS TIMESTAMPTZ)) AS value
        FROM frames WHERE value IS NOT NULL""",
    ).to_pandas()
    approx = to_pandas(estimates.approx_feed_delay(spark, data_dir)).set_index("day")
    assert approx["n_messages"].to_dict() == exact["day"].value_counts().to_dict()
    for day, values in exact.groupby("day")["value"]:
        assert approx.loc[day, "max_us"] == values.max()
        assert_quantiles(
            approx.loc[day], values, {"p50_us": 0.5, "p95_us": 0.95, "p99_us": 0.99}
        )


def test_approx_distinct_counts(spark, data_dir):
    exact = run_sql(
        data_dir,
        f"""SELECT coalesce(granularity, 0) AS g, coalesce(ym, 0) AS m, count(*),
            count(DISTINCT (symbol, granularity, time)), count(DISTINCT symbol)
        FROM (SELECT *, {build_month_sql("time")} AS ym FROM candles)
        GROUP BY CUBE (granularity, ym) ORDER BY g, m""",
    ).to_pandas()
    approx = np.array(
        collect_sorted_rows(estimates.approx_distinct_candles(spark, data_dir))
    )
    assert approx[:, :3].tolist() == exact.to_numpy()[:, :3].tolist()
    assert approx[:, 3:] == pytest.approx(exact.to_numpy()[:, 3:], rel=0.05, abs=2)


def test_approx_large_trades_returns_all_trades_at_or_above_threshold(spark, data_dir):
    exact = run_sql(
        data_dir,
        f"WITH {TRADES_CTE} SELECT *, price * size AS value FROM trades WHERE size > 0",
    ).to_pandas()
    approx_by_symbol = to_pandas(
        estimates.approx_large_trades(spark, data_dir)
    ).groupby("symbol")
    for symbol, trades in exact.groupby("symbol"):
        actual = approx_by_symbol.get_group(symbol)
        threshold = actual["notional"].min()
        assert_quantiles({"threshold": threshold}, trades["value"], {"threshold": 0.99})
        expected = trades[trades["value"] >= threshold]
        assert sorted(zip(actual["seq"], actual["pos"])) == sorted(
            zip(expected["seq"], expected["pos"])
        )


def test_downsampling_bounds_error_and_point_count(spark, data_dir):
    original = run_sql(
        data_dir, f"WITH {MINUTES_CTE} FROM minutes ORDER BY time"
    ).to_pandas()
    downsampled = to_pandas(
        estimates.simplify_price_series(spark, data_dir)
    ).sort_values("time")
    assert len(downsampled.drop_duplicates().merge(original)) == len(downsampled)
    for symbol, series in original.groupby("symbol"):
        points = downsampled[downsampled["symbol"] == symbol]
        interpolated = np.interp(
            series["time"], points["time"], points["close"], left=0, right=0
        )
        assert (abs(interpolated - series["close"]) <= 0.01 * series["close"]).all()
        band_changes = np.count_nonzero(
            np.diff(np.floor(102 * np.log(series["close"])))
        )
        assert len(points) <= 2 * ((series["time"] // 86400).nunique() + band_changes)


def test_linear_trend_with_one_spike_downsamples_to_five_points(frame):
    rows = [
        candle(FEBRUARY_START + 60 * i, 500.0 if i == 300 else 100 + i / 10)
        for i in range(1000)
    ]
    minute_offsets = collect_sorted_rows(
        charts.downsample_closes(frame(CANDLES_SCHEMA, rows)),
        f"(time - {FEBRUARY_START}) div 60",
    )
    assert minute_offsets == [(0,), (299,), (300,), (301,), (999,)]
