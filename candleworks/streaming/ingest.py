"""Streaming ingestion of API responses into the candle store, with metrics and an audit ledger.

A malformed response never fails these streams: anything that isn't a valid candle goes to a
dead-letter table. Every step is idempotent, so replaying the batch recovers from a crash at any
point.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candleworks.functions.times import epoch_to_utc_date
from candleworks.operators.ledger import account_for
from candleworks.operators.responses import parse_responses, explode_candles
from candleworks.plans.pages import Arrivals, response_totals, staged_pages
from candleworks.schemas import SERIES_KEY
from candleworks.scratch import staged
from candleworks.session import run_concurrently
from candleworks.sources.partitioned import PartitionedTable
from candleworks.sources.store import CandleStore
from candleworks.streaming.layouts import build_sharded_table
from candleworks.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    start_foreach_batch_with_id,
    read_landing_stream,
)

_log = logging.getLogger(__name__)

_RESPONSE_SCHEMA = "response_id bigint, symbol string, granularity int"
_TOTAL_COLUMNS = ("n_bad", "n_added", "n_revised", "n_unchanged")


@dataclass(frozen=True)
class LedgerTotals:
    """Ledger totals for the responses first seen in a batch."""

    n_responses: int
    n_failed: int
    n_bad: int
    n_added: int
    n_revised: int
    n_unchanged: int


@dataclass(frozen=True)
class BatchReport:
    """Metrics for one batch.

    ``landed`` holds the input counts, including duplicates. ``effects`` holds the ledger totals,
    if the ingest keeps a ledger.
    """

    batch_id: int
    landed: Arrivals
    effects: LedgerTotals | None = None


def log_report(report: BatchReport) -> None:
    """Log a batch's metrics."""
    _log.info(
        "Batch %d is stored: %s", report.batch_id, report.effects or report.landed
    )


def _received_day_column() -> Column:
    """Return the UTC date of receipt. Duplicates share it, so deduplication reads one partition."""
    return epoch_to_utc_date(F.unix_seconds("received_at"))


class DeadLetterTable(PartitionedTable):
    """Deduplicated failed responses and invalid page elements, partitioned by ``day`` received.

    ``pos`` is the element's position in its page, or null if the whole response failed. See
    ``responses.parse_responses`` for ``reason`` and ``content``.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{_RESPONSE_SCHEMA}, pos int, reason string, content string, day date"
        derived = {"day": _received_day_column()}
        super().__init__(spark, path, schema, ["day"], ["response_id", "pos"], derived)

    def record(self, pages_df: DataFrame) -> None:
        """Append the ``rejects`` of the staged ``pages_df`` that aren't already recorded."""
        self.recover()
        rejects_df = pages_df.selectExpr(
            "response_id", *SERIES_KEY, "received_at", "inline(rejects)"
        )
        existing_df = self.read_around(pages_df.filter("failed OR n_bad > 0")).alias(
            "known"
        )
        join_condition = F.expr(
            "known.response_id = new.response_id AND known.pos <=> new.pos"
        )
        self.append(
            rejects_df.distinct()
            .alias("new")
            .join(existing_df, join_condition, "left_anti")
        )


class CandleIngest:
    """Merges the candles of each incoming page into ``store``, regardless of arrival order.

    Rejected records go to ``dead_letters`` in the store's reports directory. ``on_batch`` receives
    the metrics of each batch, and may receive those of the last batch again after a restart.
    """

    def __init__(
        self,
        store: CandleStore,
        checkpoint_dir: str,
        on_batch: Callable[[BatchReport], None] = log_report,
    ):
        self.store = store
        self.dead_letters = DeadLetterTable(
            store.spark, f"{store.reports_dir}/dead_letters"
        )
        self._checkpoint_dir = checkpoint_dir
        self._on_batch = on_batch

    def start(
        self, landing_dir: str, trigger: TriggerConfig = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start streaming from ``landing_dir``, resuming from the checkpoint if there is one."""
        responses_df = read_landing_stream(
            self.store.spark, "api_responses", landing_dir, trigger
        )
        return start_foreach_batch_with_id(
            responses_df, self.apply, self._checkpoint_dir, trigger
        )

    def apply(self, responses_df: DataFrame, batch_id: int) -> None:
        """Ingest one batch of responses idempotently."""
        with staged_pages(parse_responses(responses_df, "received_at")) as (
            pages_df,
            input_counts,
        ):
            ledger_totals, existing_df = self._account(pages_df, input_counts, batch_id)
            candles_df, writes = explode_candles(pages_df), []
            if input_counts.n_candles:
                writes.append(
                    lambda: self.store.absorb(
                        candles_df, is_staged=True, stored=existing_df
                    )
                )
            if input_counts.n_failed or input_counts.n_bad:
                writes.append(lambda: self.dead_letters.record(pages_df))
            run_concurrently(self.store.spark, *writes)
        self._on_batch(BatchReport(batch_id, input_counts, ledger_totals))

    def _account(
        self, pages_df: DataFrame, input_counts: Arrivals, batch_id: int
    ) -> tuple[LedgerTotals | None, DataFrame | None]:
        """Hook for recording anything that must be captured before the batch modifies the store.

        Return the ledger totals, if any, and the store partitions affected by the batch if they
        were read, so that the merge can reuse them.
        """
        return None, None


class LedgeredCandleIngest(CandleIngest):
    """An ingest that also keeps a ledger, under ``folder``, of how each response changed the store.

    A batch's entries are written all-or-nothing before the store is modified, so a replay finds
    either the entries or an unmodified store. Each response is counted on first arrival. If
    responses arrive in ID order, the ledger is independent of batch boundaries. The store may
    contain candles initially, but no other writer may add to a series once it has ledger entries.
    """

    def __init__(
        self,
        store: CandleStore,
        folder: str,
        on_batch: Callable[[BatchReport], None] = log_report,
    ):
        super().__init__(store, f"{folder}/checkpoint", on_batch)
        counts_schema = ", ".join(
            f"{name} bigint" for name in (*_TOTAL_COLUMNS, "n_stored")
        )
        self._entries = PartitionedTable(
            store.spark,
            f"{folder}/entries",
            f"{_RESPONSE_SCHEMA}, failed boolean, {counts_schema}, day date, batch_id bigint",
            ["day", "batch_id"],
            sort_by=["response_id"],
        )
        sizes_schema = "symbol string, granularity int, n_stored bigint"
        self._sizes = build_sharded_table(store.spark, f"{folder}/sizes", sizes_schema)

    def read(self) -> DataFrame:
        """Read the ledger: one entry per response, as in ``operators.ledger.account_for``."""
        return self._entries.read().drop("day", "batch_id")

    def batches(self) -> DataFrame:
        """Return the :class:`LedgerTotals` columns for each batch that contained a new response."""
        return (
            self._entries.read()
            .groupBy("batch_id")
            .agg(*response_totals(*_TOTAL_COLUMNS))
        )

    def _account(
        self, pages_df: DataFrame, input_counts: Arrivals, batch_id: int
    ) -> tuple[LedgerTotals, DataFrame | None]:
        for table in (self.store, self._entries, self._sizes):
            table.recover()
        ledger_df = self._entries.read_partitions(
            pages_df.select(_received_day_column().alias("day"))
        )
        replayed_df = ledger_df.filter(F.col("batch_id") == batch_id)
        candles_df = explode_candles(pages_df)
        existing_df = self.store.locate(candles_df)
        with account_for(
            pages_df.join(ledger_df, "response_id", "left_anti"),
            candles_df.limit(0) if existing_df is None else existing_df,
            self._sizes_of(pages_df.select(*SERIES_KEY).distinct()),
            max_pages=input_counts.n_responses,
        ) as entries_df:
            new_entries_df = entries_df.withColumns(
                {"day": _received_day_column(), "batch_id": F.lit(batch_id)}
            )
            return (
                self._enter(
                    replayed_df.unionByName(new_entries_df.drop("received_at")),
                    replayed_df,
                ),
                existing_df,
            )

    def _enter(self, entries_df: DataFrame, replayed_df: DataFrame) -> LedgerTotals:
        """Write a batch's entries and return its totals. ``replayed_df`` is already written."""
        totals = Observation()
        with staged(
            entries_df.observe(totals, *response_totals(*_TOTAL_COLUMNS))
        ) as staged_df:
            dated_df = staged_df.filter("day IS NOT NULL")
            # Each batch has its own partitions, so only a replay has existing rows to compare with.
            self._entries.replace_partitions(
                dated_df, None if replayed_df.isEmpty() else replayed_df
            )
            # A series never shrinks, so its maximum count is also its latest.
            self._sizes.merge(staged_df, _merge_max_stored_counts, is_staged=True)
        return LedgerTotals(**totals.get)

    def _sizes_of(self, series_df: DataFrame) -> DataFrame:
        """Return candle counts per series, scanning the store only before a series' first entry."""
        tracked_sizes_df = self._sizes.read_around(series_df).drop("shard")
        new_series_df = series_df.join(tracked_sizes_df, list(SERIES_KEY), "left_anti")
        candles_by_series = self.store.read_partitions(new_series_df).groupBy(
            *SERIES_KEY
        )
        return tracked_sizes_df.unionByName(
            candles_by_series.agg(F.count_distinct("time").alias("n_stored"))
        )


def _merge_max_stored_counts(old: DataFrame, new: DataFrame) -> DataFrame:
    return (
        old.unionByName(new)
        .groupBy(*SERIES_KEY)
        .agg(F.max("n_stored").alias("n_stored"))
    )
