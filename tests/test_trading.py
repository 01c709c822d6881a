"""Test barrier exits and cointegration against reference implementations on synthetic prices."""

import math
import random
from itertools import combinations

import numpy as np
import pytest

from candleworks.analytics import exits
from candleworks.analytics.cointegration import find_cointegrated_pairs
from candleworks.analytics.exits import barrier_exits
from candleworks.market import DAY, HOUR
from candleworks.schemas import CANDLES_SCHEMA
from tests.builders import candle
from tests.comparison import collect_sorted_rows


def reference_exit(entry, series, stop, target, time_limit):
    _, _, entry_time, _, _, _, entry_price, *_ = entry
    window_rows = [
        row for row in series if entry_time <= row[2] <= entry_time + time_limit
    ]
    for _, _, candle_time, low, high, open_price, *_ in window_rows[1:]:
        if low <= entry_price * stop:
            return "stop", candle_time, min(entry_price * stop, open_price)
        if high >= entry_price * target:
            return "target", candle_time, entry_price * target
    if series[-1][2] < entry_time + time_limit:
        return "open", None, None
    return "timeout", window_rows[-1][2], window_rows[-1][6]


@pytest.mark.parametrize("limit", [0, 60, 4000, DAY])
def test_barrier_exits_match_reference_scan(frame, monkeypatch, limit):
    monkeypatch.setattr(exits, "BLOCK_SECONDS", 2 * HOUR)
    rng, rows, expected = random.Random(limit), [], []
    for symbol, volatility in {"CALM": 0.002, "WILD": 0.03}.items():
        time, price, series = -DAY, 100.0, []
        for _ in range(700):
            time += 60 * rng.choice([1] * 40 + [2, 66, 400])
            open_price, price = (
                price * math.exp(rng.gauss(0, volatility)) for _ in range(2)
            )
            low = min(open_price, price) * (1 - volatility)
            high = max(open_price, price) * (1 + volatility)
            series.append((symbol, 60, time, low, high, open_price, price, 1.0, 1))
        rows += series
        for row in series:
            expected.append(
                (
                    symbol,
                    row[2],
                    row[6],
                    *reference_exit(row, series, 0.97, 1.02, limit),
                )
            )
    assert (
        collect_sorted_rows(
            barrier_exits(frame(CANDLES_SCHEMA, rows), 0.97, 1.02, limit)
        )
        == expected
    )


def test_barrier_exits_match_hand_computed_values(frame):
    prices = {0: 100.0, 60: 104.0, 120: 90.0, 120 + DAY: 91.0, 240 + 2 * DAY: 91.0}
    candles_df = frame(
        CANDLES_SCHEMA, [candle(time, price) for time, price in prices.items()]
    )
    assert collect_sorted_rows(
        barrier_exits(candles_df), "time", "outcome", "exit_time", "exit_price"
    ) == [
        (0, "target", 60, 104),
        (60, "stop", 120, 90),
        (120, "timeout", 120 + DAY, 91),
        (120 + DAY, "timeout", 120 + DAY, 91),
        (240 + 2 * DAY, "open", None, None),
    ]
    with pytest.raises(ValueError, match="below 1"):
        barrier_exits(candles_df, stop=1.04, target=0.98)


def generate_closes():
    rng = np.random.default_rng(0)
    shared_walk, independent_walk = rng.normal(0, 0.02, (2, 3000)).cumsum(axis=1)
    log_prices = {
        "LEAD": shared_walk,
        "PEGGED": shared_walk + 1,
        "FLAT": 0 * shared_walk + 0.1,
        "APART": independent_walk,
        "\uffff": 2 * shared_walk + rng.normal(0, 0.01, 3000),
        "😀": shared_walk / 2 + rng.normal(0, 0.01, 3000),
    }
    closes = {
        symbol: dict(enumerate(np.exp(values))) for symbol, values in log_prices.items()
    }
    for i in range(12):
        hours = rng.choice(60, size=8 + 2 * i, replace=False)
        closes[f"THIN{i}"] = {int(hour): rng.uniform(1, 2) for hour in hours}
    return closes


@pytest.mark.parametrize("block_closes", [2000, 10**6])
def test_cointegration_matches_engle_granger_reference(frame, block_closes):
    closes, expected = generate_closes(), {}
    for a, b in combinations(sorted(closes), 2):
        hours = sorted(closes[a].keys() & closes[b].keys())
        y, x = (np.log([closes[symbol][hour] for hour in hours]) for symbol in (a, b))
        if len(hours) < 10 or not np.ptp(x) or not np.ptp(y):
            continue
        slope, intercept = np.polyfit(x, y, 1)
        spread = y - intercept - slope * x
        if np.abs(spread).max() > 1e-6:
            (reversion,), (rss,), *_ = np.linalg.lstsq(
                spread[:-1, None], np.diff(spread)
            )
            t_stat = reversion / math.sqrt(
                rss / (len(hours) - 2) / (spread[:-1] ** 2).sum()
            )
            if t_stat < -3.34:
                expected[a, b] = pytest.approx(
                    (len(hours), slope, reversion, t_stat), rel=1e-8
                )
    rows = [
        candle(hour * HOUR + seconds, price, symbol)
        for symbol in closes
        for hour, close in closes[symbol].items()
        for seconds, price in ((0, 7.0), (600, float(close)))
    ]
    actual = collect_sorted_rows(
        find_cointegrated_pairs(frame(CANDLES_SCHEMA, rows), block_closes=block_closes)
    )
    assert (
        len(actual) == len(expected)
        and {row[:2]: row[2:] for row in actual} == expected
    )
    assert ("\uffff", "😀") in expected and ("LEAD", "PEGGED") not in expected
