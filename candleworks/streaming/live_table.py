"""Incrementally maintained per-period aggregates that stay exact however late the data arrives.

Without a watermark, Spark's streaming deduplication and aggregation would keep every row and
period in executor state indefinitely. A live table stores that history as Parquet instead. Each
batch:

1. appends its *facts*, the relevant typed rows, to a partitioned log;
2. reads back the facts for the affected periods, scanning only the partitions that contain them;
3. recomputes those periods with a regular batch operator and upserts the results.

Facts are deduplicated on read, so applying a batch is idempotent. Periodically, a batch also
compacts the small files in the log partitions it touched, so that reads don't slow down over time.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable
from contextlib import nullcontext
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candleworks.functions.times import bucket_start
from candleworks.market import DAY, HOUR
from candleworks.scratch import cached, staged
from candleworks.sources.partitioned import PartitionedTable
from candleworks.streaming.layouts import FeedLayout, build_range_filter
from candleworks.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    start_foreach_batch_with_id,
    read_landing_stream,
)

# Every N batches, compact the affected log partitions that have more than N / 2 small files.
_BATCHES_PER_MERGE = 16


class LiveTable(ABC):
    """A result table with its fact log and streaming checkpoint, all stored under ``folder``.

    Periods start at every multiple of ``step`` seconds and are computed per value of ``keys``.
    The period starting at ``t`` depends on the facts in the half-open interval
    ``[t - reach_back, t + step + reach_ahead)``. Both tables use ``layout`` unless a subclass
    overrides it. Set ``rereads_facts`` if the aggregation reads its input more than once: the facts
    are then staged, so that the log is scanned only once per batch.
    """

    sources: ClassVar[tuple[str, ...]]
    fact_schema: ClassVar[str]
    result_schema: ClassVar[str]
    keys: ClassVar[tuple[str, ...]] = ("symbol",)
    step: ClassVar[int]
    reach_back: ClassVar[int] = 0
    reach_ahead: ClassVar[int] = 0
    period_column: ClassVar[str] = "time"
    rereads_facts: ClassVar[bool] = False
    log_layout: ClassVar[Callable[..., PartitionedTable] | None] = None
    result_layout: ClassVar[Callable[..., PartitionedTable] | None] = None

    def __init__(
        self, spark: SparkSession, folder: str, layout: FeedLayout = FeedLayout()
    ):
        self.spark = spark
        self.folder = folder
        log_layout = self.log_layout or layout
        result_layout = self.result_layout or layout
        self.log = log_layout(
            spark, f"{folder}/facts", f"{self.fact_schema}, at bigint", "at"
        )
        self.results = result_layout(
            spark, f"{folder}/results", self.result_schema, self.period_column
        )

    @abstractmethod
    def facts(self, batch_df: DataFrame) -> DataFrame:
        """Extract rows of ``fact_schema``, plus ``at``: the event time in epoch seconds."""

    @abstractmethod
    def summarize(self, facts_df: DataFrame) -> DataFrame:
        """Compute rows of ``result_schema`` from the distinct facts of each ``period``."""

    def read(self) -> DataFrame:
        """Read the results as of the last completed batch."""
        return self.results.read().drop("slot", "bucket", "ym")

    def combine(self, *source_dfs: DataFrame) -> DataFrame:
        """Combine the ``sources`` into one stream. Override this if there are multiple sources."""
        (source_df,) = source_dfs
        return source_df

    def start(
        self, *landing_dirs: str, trigger: TriggerConfig = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Stream from one landing directory per source, resuming from any existing checkpoint."""
        streams = (
            read_landing_stream(self.spark, table_name, landing_dir, trigger)
            for table_name, landing_dir in zip(self.sources, landing_dirs, strict=True)
        )
        return self.follow(self.combine(*streams), trigger)

    def follow(
        self, stream_df: DataFrame, trigger: TriggerConfig = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Like :meth:`start`, but consume a streaming DataFrame from any source."""
        return start_foreach_batch_with_id(
            stream_df, self.apply, f"{self.folder}/checkpoint", trigger
        )

    def apply(self, batch_df: DataFrame, batch_id: int = 0) -> None:
        """Update the results with one batch of input rows.

        Facts within a day of the minimum 64-bit integer are skipped, because their period start
        could underflow.
        """
        facts_df = self.facts(batch_df).filter(F.col("at") >= DAY - 2**63)
        with cached(facts_df.distinct()) as new_facts_df:
            self.log.append(new_facts_df)
            if (batch_id + 1) % _BATCHES_PER_MERGE == 0:
                self.log.consolidate(_BATCHES_PER_MERGE // 2, around=new_facts_df)
            self.refresh(new_facts_df)

    def refresh(self, new_facts_df: DataFrame) -> None:
        """Recompute from the log all periods that depend on the newly logged facts."""
        periods_df = (
            self._in_periods(new_facts_df).select(*self.keys, "period").distinct()
        )
        end_offset = self.step + self.reach_ahead - 1
        bounds_expr = (
            f"array(period - {self.reach_back}, try_add(period, {end_offset}))"
        )
        log_df = self.log.read_around(
            periods_df.selectExpr("*", f"explode({bounds_expr}) AS at")
        )
        hour = bucket_start("at", HOUR)
        in_range_df = log_df.filter(
            build_range_filter(new_facts_df, "at", hour, self.reach_back + end_offset)
        )
        facts_df = self._in_periods(in_range_df).join(
            periods_df, periods_df.columns, "left_semi"
        )
        with (staged if self.rereads_facts else nullcontext)(
            facts_df.distinct()
        ) as deduplicated_df:
            self.results.upsert(
                self.summarize(deduplicated_df), [*self.keys, self.period_column]
            )

    def _in_periods(self, facts_df: DataFrame) -> DataFrame:
        first_period = bucket_start(F.col("at") - self.reach_ahead, self.step)
        last_period = bucket_start(F.col("at") + self.reach_back, self.step)
        return facts_df.withColumn(
            "period", F.explode(F.sequence(first_period, last_period, F.lit(self.step)))
        )
