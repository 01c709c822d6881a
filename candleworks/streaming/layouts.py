"""Partition layouts for streaming tables that limit the number of partitions a batch touches.

Each layout takes the table's schema, excluding derived partition columns, and the name of its
``time`` column in epoch seconds.
"""

from dataclasses import dataclass
from itertools import accumulate, pairwise
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from candleworks.functions.times import bucket_start, year_month
from candleworks.market import DAY, HOUR
from candleworks.sources.partitioned import MAX_EXPLICIT_PARTITIONS, PartitionedTable

_NUM_SHARDS = 8

# Smaller partitions are no cheaper to rewrite, because the cost of opening files dominates.
_ROWS_PER_PARTITION = 100_000

# Maximum number of ranges in a scan filter.
_MAX_FILTER_RANGES = 32


@dataclass(frozen=True)
class FeedLayout:
    """Partitions by time ``slot`` and symbol hash ``bucket``, for feeds that cover all symbols.

    A late row then affects only one partition, regardless of market size. The layout of an
    existing table must not change.
    """

    slot_seconds: int = HOUR
    buckets: int = 16

    @classmethod
    def suited_to(cls, sample_df: DataFrame, timestamp_column: str) -> Self:
        """Choose the finest layout that avoids small partitions for a feed like ``sample_df``."""
        hour = bucket_start(F.unix_seconds(timestamp_column), HOUR)
        n_rows, n_hours = sample_df.agg(
            F.count("*"), F.approx_count_distinct(hour)
        ).first()
        rows_per_hour = n_rows // max(n_hours, 1)
        for slot_hours in (1, 6, 24):
            if slot_hours * rows_per_hour >= _ROWS_PER_PARTITION:
                return cls(
                    slot_hours * HOUR, slot_hours * rows_per_hour // _ROWS_PER_PARTITION
                )
        return cls(7 * DAY, 1)

    def __call__(
        self, spark: SparkSession, path: str, schema: str, time: str
    ) -> PartitionedTable:
        has_symbol_column = "symbol" in StructType.fromDDL(schema).names
        derived = {
            "slot": bucket_start(time, self.slot_seconds),
            "bucket": (
                F.pmod(F.hash("symbol"), self.buckets)
                if has_symbol_column
                else F.lit(0)
            ),
        }
        schema = f"{schema}, slot bigint, bucket int"
        return PartitionedTable(spark, path, schema, list(derived), [time], derived)


def build_range_filter(
    batch_df: DataFrame, column: str, group_by: Column, margin: int = 0
) -> Column:
    """Build a predicate matching all rows within ``margin`` of the batch's ``column`` values.

    Min/max ranges are computed per ``group_by`` value, then merged into a few ranges split at the
    widest gaps. This lets scans skip most row groups of files sorted by ``column``, even when the
    batch contains an outlier such as a late row.
    """
    bounds_df = (
        batch_df.filter(F.isnotnull(column))
        .groupBy(group_by)
        .agg(F.min(column), F.max(column))
    )
    ranges = sorted(
        row[1:] for row in bounds_df.limit(MAX_EXPLICIT_PARTITIONS + 1).collect()
    )
    if not ranges or len(ranges) > MAX_EXPLICIT_PARTITIONS:
        return F.lit(bool(ranges))
    running_max = list(accumulate((upper for _, upper in ranges), max))
    split_indices = sorted(
        range(1, len(ranges)), key=lambda i: running_max[i - 1] - ranges[i][0]
    )[: _MAX_FILTER_RANGES - 1]
    predicates = (
        f"{column} BETWEEN {ranges[start][0] - margin} AND {running_max[stop - 1] + margin}"
        for start, stop in pairwise([0, *sorted(split_indices), len(ranges)])
    )
    return F.expr(" OR ".join(predicates))


def by_symbol_month(
    spark: SparkSession, path: str, schema: str, time: str
) -> PartitionedTable:
    """Partition by symbol and month, for backfills whose batches contain few symbols."""
    derived = {"ym": year_month(time)}
    return PartitionedTable(
        spark, path, f"{schema}, ym int", ["symbol", "ym"], [time], derived
    )


def by_symbol(
    spark: SparkSession, path: str, schema: str, time: str
) -> PartitionedTable:
    """Partition by symbol, for daily summaries of backfills."""
    return PartitionedTable(spark, path, schema, ["symbol"], [time])


def by_month(
    spark: SparkSession, path: str, schema: str, time: str
) -> PartitionedTable:
    """Partition by UTC month, for totals across all symbols."""
    derived = {"ym": year_month(time)}
    return PartitionedTable(spark, path, f"{schema}, ym int", ["ym"], [time], derived)


def build_sharded_table(
    spark: SparkSession, path: str, schema: str
) -> PartitionedTable:
    """Hash-partition by symbol into a few shards, for tables with about one row per symbol."""
    derived = {"shard": F.pmod(F.hash("symbol"), _NUM_SHARDS)}
    return PartitionedTable(
        spark, path, f"{schema}, shard int", ["shard"], ["symbol"], derived
    )
