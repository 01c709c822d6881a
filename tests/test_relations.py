"""Test symbol graphs on inputs large or deep enough to require multiple tiles and iterations."""

import random

import numpy as np
import pytest

from candleworks.analytics import correlation
from candleworks.analytics.conversion import dollar_rates
from candleworks.analytics.correlation import closest_peers, linked_clusters
from candleworks.market import DAY
from candleworks.operators.graph import connected_components
from candleworks.queries.inputs import load_minute_candles
from candleworks.queries.markets import CORRELATED_PEERS_SQL, CORRELATION_CLUSTERS_SQL
from candleworks.schemas import CANDLES_SCHEMA
from tests.builders import candle
from tests.comparison import assert_same_rows, collect_sorted_rows, run_sql
from tests.made_up_market import FEBRUARY_START


def test_connected_components_of_chain_star_and_ring(frame):
    nodes = random.Random(1).sample(range(1000), 180)
    chain = nodes[:100]
    star = nodes[100:160]
    ring = nodes[160:]
    edges = [*zip(chain, chain[1:]), *zip(ring, ring[1:] + ring[:1])]
    edges += [(star[0], node) for node in star] * 2
    expected = [
        (node, min(component))
        for component in (chain, star, ring)
        for node in sorted(component)[1:]
    ]
    assert collect_sorted_rows(
        connected_components(frame("a int, b int", edges))
    ) == sorted(expected)


def test_long_chain_converges_to_single_component(spark):
    edges_df = spark.range(20_000).selectExpr("id", "id + 1")
    assert collect_sorted_rows(
        connected_components(edges_df).groupBy("component").count()
    ) == [(0, 20_000)]


@pytest.mark.parametrize(
    ("relate", "sql"),
    [
        (closest_peers, CORRELATED_PEERS_SQL),
        (linked_clusters, CORRELATION_CLUSTERS_SQL),
    ],
    ids=["peers", "clusters"],
)
def test_tiled_correlation_matches_all_pairs_sql(
    spark, data_dir, monkeypatch, relate, sql
):
    monkeypatch.setattr(correlation, "TILE_SYMBOLS", 2)
    actual_df = relate(load_minute_candles(spark, data_dir), block_symbols=3)
    assert_same_rows(actual_df.toArrow(), run_sql(data_dir, sql))


def candles_from_returns(symbol, returns):
    closes = np.exp(np.cumsum([0, *returns]))
    return [
        candle(FEBRUARY_START + day * DAY, close, symbol)
        for day, close in enumerate(closes)
    ]


def test_correlation_ties_are_broken_by_ascending_symbol(frame):
    returns = np.random.default_rng(1).normal(size=12)
    symbols = ["A", "B", "C", "a", "b", "\uffff", "😀"]
    rows = [
        row
        for n, symbol in enumerate(symbols, 1)
        for row in candles_from_returns(symbol, returns / n)
    ]
    peers_df = closest_peers(frame(CANDLES_SCHEMA, rows), block_symbols=4).filter(
        "symbol = 'B'"
    )
    assert collect_sorted_rows(peers_df, "place", "peer") == list(
        enumerate(["A", "C", "a", "b", "\uffff"], 1)
    )


def test_zero_variance_and_precision_are_evaluated_on_overlapping_days(frame):
    noise = np.random.default_rng(2).normal(size=12)
    rows = candles_from_returns("NOISE", noise) + candles_from_returns(
        "FLAT_THEN_MOVING", [0] * 12 + [1, -1]
    )
    rows += candles_from_returns("ALMOST_STEADY", 0.5 + 1e-8 * noise)
    ((peer, correlation),) = collect_sorted_rows(
        closest_peers(frame(CANDLES_SCHEMA, rows)).filter("symbol = 'NOISE'"),
        "peer",
        "correlation",
    )
    assert peer == "ALMOST_STEADY"
    assert correlation == pytest.approx(1, abs=1e-9)


def test_dollar_rates_traverse_direct_and_inverse_pairs(frame):
    pair_prices = {
        "A-USD": 2.0,
        "A-B": 4.0,
        "C-B": 10.0,
        "C-D": 0.5,
        "E-D": 3.0,
        "E-E": 9.0,
        "X-Y": 1.0,
    }
    rates_df = dollar_rates(
        frame(
            CANDLES_SCHEMA,
            [
                candle(FEBRUARY_START, price, symbol)
                for symbol, price in pair_prices.items()
            ],
        )
    )
    assert collect_sorted_rows(rates_df, "asset", "hops", "via", "usd_rate") == [
        ("A", 1, "A-USD", 2.0),
        ("B", 2, "A-B", 0.5),
        ("C", 3, "C-B", 5.0),
        ("D", 4, "C-D", 10.0),
        ("E", 5, "E-D", 30.0),
        ("USD", 0, None, 1.0),
        ("X", None, None, None),
        ("Y", None, None, None),
    ]
