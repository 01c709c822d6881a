"""Live price streams for downstream jobs, backed by Spark's state store.

State is limited to one price and sequence number per subscription, however long the feed runs.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from candleworks.operators.joins import LookupTable
from candleworks.operators.ticker import parse_ticks
from candleworks.sources.symbol_lists import read_distinct_symbols
from candleworks.streaming.layouts import build_sharded_table
from candleworks.streaming.runner import TriggerConfig, read_landing_stream

# Each price change depends on the previous one, so a single task sorts all of a symbol's ticks in
# a batch, at 20 bytes per tick. Capping the batch size bounds that task, even for a hot symbol.
FEED_BATCH_BYTES = 256 << 20

PRICE_CHANGES_SCHEMA = "symbol string, seq bigint, price double, previous_price double"


def _track_price_changes(
    key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update one subscription's state from a micro-batch and yield its price changes."""
    ticks_pdf = pd.concat(batch[["seq", "pos", "price"]] for batch in batches)
    seq, pos, price = (ticks_pdf[name].to_numpy() for name in ticks_pdf)
    sort_indices = np.lexsort([pos, seq])
    last_price = np.nan
    if state.exists:
        last_seq, last_price = state.get
        sort_indices = sort_indices[seq[sort_indices] > last_seq]
    if not len(sort_indices):
        return
    is_last_in_message = np.append(
        seq[sort_indices[1:]] != seq[sort_indices[:-1]], True
    )
    seq = seq[sort_indices[is_last_in_message]]
    price = price[sort_indices[is_last_in_message]]
    previous_price = np.append(last_price, price[:-1])
    state.update((int(seq[-1]), float(price[-1])))
    prices_pdf = pd.DataFrame(
        {"symbol": key[0], "seq": seq, "price": price, "previous_price": previous_price}
    )
    yield prices_pdf[price != previous_price]


class PriceFeed:
    """Streams of prices read from ``landing_dir`` for the symbols in ``list_file``.

    The caller gives each stream its own sink and checkpoint. The list is read at construction, so
    create a new feed with the same ``folder`` on every restart. After a restart, removed symbols
    emit nothing and retained symbols resume from their last price. Added symbols start without a
    price, even if they were listed before: a table under ``folder`` numbers each symbol's
    subscription periods (``term``), and state is keyed by symbol and term.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        list_file: str,
        landing_dir: str,
        bytes_per_batch: int = FEED_BATCH_BYTES,
    ):
        trigger = TriggerConfig(bytes_per_batch=bytes_per_batch)
        ticks_df = parse_ticks(
            read_landing_stream(spark, "ticker_messages", landing_dir, trigger)
        )
        subscriptions = _update_subscription_periods(
            read_distinct_symbols(spark, list_file), f"{folder}/subscriptions"
        )
        self._ticks = subscriptions.attach_to(
            ticks_df.drop("ts"), spread_by="seq"
        ).groupBy("symbol", "term")

    def latest(self) -> DataFrame:
        """Return an update-mode stream of the latest ``price`` and ``seq`` per ``symbol``.

        Each batch emits the symbols quoted in it. The tick with the highest ``seq`` so far is used,
        regardless of arrival order. Partial aggregation reduces the ticks to one per symbol and
        task before the shuffle.
        """
        latest_df = self._ticks.agg(F.expr("max(struct(seq, pos, price)) AS tick"))
        return latest_df.select("symbol", "tick.price", "tick.seq")

    def changes(self) -> DataFrame:
        """Return an append-mode stream with one ``PRICE_CHANGES_SCHEMA`` row per price change.

        Only a symbol's last tick in each message is used, and its first price has a null
        ``previous_price``. Every change is emitted, even if several occur in one batch. Messages
        no newer than the symbol's latest from earlier batches, such as duplicates, are ignored.
        """
        state_schema = "seq bigint, price double"
        return self._ticks.applyInPandasWithState(
            _track_price_changes,
            PRICE_CHANGES_SCHEMA,
            state_schema,
            "append",
            GroupStateTimeout.NoTimeout,
        )


def _update_subscription_periods(symbols_df: DataFrame, path: str) -> LookupTable:
    """Record symbols added or removed since the last start, and return the active subscriptions."""
    table = build_sharded_table(
        symbols_df.sparkSession, path, "symbol string, term int, is_listed boolean"
    )
    table.recover()
    updates_df = (
        table.read()
        .join(symbols_df.selectExpr("symbol", "true AS is_wanted"), "symbol", "full")
        .fillna({"term": 0, "is_listed": False, "is_wanted": False})
        .where("is_listed != is_wanted")
        .selectExpr("symbol", "term + int(is_wanted) AS term", "is_wanted AS is_listed")
    )
    if not updates_df.isEmpty():
        table.upsert(updates_df, ["symbol"])
    return LookupTable(table.read().where("is_listed").select("symbol", "term"))
