"""Test the stateful price feed's output across micro-batches, restarts and subscription changes."""

import pytest

from candleworks.operators import joins
from candleworks.schemas import TICKER_MESSAGES_SCHEMA
from candleworks.streaming.prices import PRICE_CHANGES_SCHEMA, PriceFeed
from candleworks.streaming.runner import (
    AVAILABLE_NOW,
    replay,
    start_foreach_batch,
    start_parquet_sink,
)
from tests.builders import make_ticker_message
from tests.comparison import collect_sorted_rows
from tests.made_up_market import FEBRUARY_START, utc_datetime, write_table
from tests.settings import overridden


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a factory that writes subscriptions and messages, then recreates the feed as on restart."""

    def make_feed(symbols, *messages):
        (tmp_path / "list").write_text("\n".join(symbols))
        input_path = tmp_path / f"in/{len(list(tmp_path.glob('in/*')))}.parquet"
        write_table(input_path, TICKER_MESSAGES_SCHEMA, list(messages))
        return PriceFeed(
            spark, f"{tmp_path}/feed", f"{tmp_path}/list", f"{tmp_path}/in"
        )

    return make_feed


@pytest.fixture
def new_changes(spark, tmp_path):
    """Return a function that drains a feed and collects the new rows read by a downstream stream."""

    def drain_feed(feed):
        start_parquet_sink(
            feed.changes(), f"{tmp_path}/out", f"{tmp_path}/sent"
        ).awaitTermination()
        received = []
        downstream_df = spark.readStream.schema(PRICE_CHANGES_SCHEMA).parquet(
            f"{tmp_path}/out"
        )
        start_foreach_batch(
            downstream_df,
            lambda batch_df: received.extend(collect_sorted_rows(batch_df)),
            f"{tmp_path}/got",
            AVAILABLE_NOW,
        ).awaitTermination()
        return received

    return drain_feed


def test_price_changes_are_published_exactly_once(deliver, new_changes, tmp_path):
    first_batch = [
        make_ticker_message(4, ("A", "1")),
        make_ticker_message(1, ("A", "9"), ("A", "1"), ("a", "5")),
        make_ticker_message(2, ("A", 1.0), ("B", "NaN")),
        make_ticker_message(3, ("A", "0"), ("B", "2")),
        (5, 1, utc_datetime(FEBRUARY_START), '{"channel":"ticker","events":[{"tick'),
    ]
    assert new_changes(deliver("AB", *first_batch, *first_batch)) == [
        ("A", 1, 1, None),
        ("A", 3, 0, 1),
        ("A", 4, 1, 0),
        ("B", 3, 2, None),
    ]
    second_batch = [first_batch[3], make_ticker_message(6, ("A", "1e0"), ("B", "3"))]
    assert new_changes(deliver("AB", *second_batch)) == [("B", 6, 3, 2)]
    # Simulate a crash after the batch was written to the sink but before the checkpoint commit.
    for commit_file in tmp_path.glob("sent/commits/*1*"):
        commit_file.unlink()
    assert new_changes(deliver("AB", make_ticker_message(7, ("B", "2")))) == [
        ("B", 7, 2, 3)
    ]


def test_replay_in_small_batches_preserves_all_changes(spark, frame, tmp_path):
    def start_query():
        feed = PriceFeed(
            spark, f"{tmp_path}/feed", f"{tmp_path}/list", f"{tmp_path}/in", 1
        )
        return start_parquet_sink(feed.changes(), f"{tmp_path}/out", f"{tmp_path}/sent")

    (tmp_path / "list").write_text("A")
    messages_df = frame(
        TICKER_MESSAGES_SCHEMA,
        [make_ticker_message(seq, ("A", seq // 2)) for seq in range(400)],
    )
    with overridden(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        replay(
            {f"{tmp_path}/in": messages_df.repartition(3)},
            "seq",
            start_query,
            1,
            strictly=True,
        )
    assert (tmp_path / "sent/commits/3").exists()
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out"), "seq") == [
        (n,) for n in range(0, 400, 2)
    ]


def test_unsubscribed_symbol_emits_nothing_and_resets_on_resubscribe(
    deliver, new_changes
):
    def make_quotes(seq, price):
        return make_ticker_message(seq, ("A", price), ("B", price), ("C", price))

    assert new_changes(deliver("AB", make_quotes(1, 1))) == [
        ("A", 1, 1, None),
        ("B", 1, 1, None),
    ]
    assert new_changes(deliver("AC", make_quotes(2, 2))) == [
        ("A", 2, 2, 1),
        ("C", 2, 2, None),
    ]
    assert new_changes(deliver("B", make_quotes(3, 1))) == [("B", 3, 1, None)]


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_latest_prices_use_one_state_row_per_subscription(
    deliver, tmp_path, monkeypatch, broadcast_bytes
):
    def collect_updates(feed):
        received = []
        query = start_foreach_batch(
            feed.latest(),
            lambda batch_df: received.extend(collect_sorted_rows(batch_df)),
            f"{tmp_path}/at",
            AVAILABLE_NOW,
        )
        query.awaitTermination()
        return received, query.lastProgress["stateOperators"][0]["numRowsTotal"]

    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    messages = [
        make_ticker_message(seq, ("A", seq), ("B", 1), ("C", 1), ("D", 1))
        for seq in range(10, 500)
    ]
    assert collect_updates(deliver("ABC", *messages)) == (
        [("A", 499, 499), ("B", 1, 499), ("C", 1, 499)],
        3,
    )
    assert collect_updates(
        deliver("AC", make_ticker_message(3, ("A", 7), ("B", 7)))
    ) == ([("A", 499, 499)], 3)
    assert collect_updates(deliver("ABC", make_ticker_message(4, ("B", 8)))) == (
        [("B", 8, 4)],
        4,
    )
