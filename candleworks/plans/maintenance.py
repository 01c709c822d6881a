"""Maintenance jobs for the candle store and its derived tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks.functions.times import epoch_to_utc_date
from candleworks.market import MINUTE
from candleworks.operators.candles import current_candles, roll_up_valid
from candleworks.operators.joins import LookupTable
from candleworks.operators.quality import validate_candles
from candleworks.schemas import CANDLE_COLUMNS, VALUE_COLUMNS, VALUES_DDL
from candleworks.scratch import cached, materialize
from candleworks.sources.partitioned import PartitionedTable
from candleworks.sources.store import PARTITION_COLUMNS, CandleStore
from candleworks.sources.tables import new_run_path


def compact(store: CandleStore) -> DataFrame:
    """Deduplicate the partitions that contain duplicates and return stats for every partition.

    ``n_identical`` counts the exact duplicates removed, and ``n_superseded`` the other removed rows.
    """
    store.recover()
    stats_before = materialize(
        store.read()
        .groupBy(*PARTITION_COLUMNS, "time", "version", *VALUE_COLUMNS)
        .agg(F.count("*").alias("n_copies"))
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            F.expr("sum(n_copies) AS rows_before"),
            F.expr("count(*) AS n_different"),
            F.expr("count(DISTINCT time) AS n_times"),
        )
    )
    partitions_to_compact = stats_before.filter("rows_before > n_times").select(
        *PARTITION_COLUMNS
    )
    store.replace_partitions(
        current_candles(store.read_partitions(partitions_to_compact))
    )
    stats_after = (
        store.read()
        .groupBy(*PARTITION_COLUMNS)
        .agg(F.count("*").alias("rows_after"), F.sum("volume").alias("volume_after"))
    )
    return stats_before.join(stats_after, list(PARTITION_COLUMNS)).selectExpr(
        *PARTITION_COLUMNS,
        "rows_before",
        "rows_after",
        "rows_before - n_different AS n_identical",
        "n_different - rows_after AS n_superseded",
        "volume_after",
    )


def append_with_inventory(store: CandleStore, candles: DataFrame) -> DataFrame:
    """Append ``candles`` without deduplicating and return the resulting per-partition stats."""
    store.recover()
    counts_before = materialize(store.read().groupBy(*PARTITION_COLUMNS).count())
    store.append(candles)
    stats_after = (
        store.read()
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("count(DISTINCT time) AS n_times"),
            F.expr("min(time) AS first_time"),
            F.expr("max(time) AS last_time"),
        )
    )
    return stats_after.join(counts_before, list(PARTITION_COLUMNS), "left").selectExpr(
        *PARTITION_COLUMNS,
        "n_rows",
        "n_rows - coalesce(`count`, 0) AS n_appended",
        "n_times",
        "first_time",
        "last_time",
    )


def quarantine_invalid_candles(
    candles: DataFrame, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Split the current candles into a clean table and a quarantine table, and return both.

    The tables are the ``verdict=clean`` and ``verdict=quarantine`` partitions of a single write,
    so every candle ends up in exactly one of them.
    """
    path = new_run_path(output_dir)
    validated = validate_candles(candles).withColumn(
        "verdict", F.expr("if(reason IS NULL, 'clean', 'quarantine')")
    )
    validated.write.partitionBy("verdict").parquet(path)
    written = candles.sparkSession.read.schema(validated.schema).parquet(path)
    return (
        written.filter("verdict = 'clean'").select(*CANDLE_COLUMNS),
        written.filter("verdict = 'quarantine'").select(*CANDLE_COLUMNS, "reason"),
    )


class DailyRollup:
    """A table of daily candles, partitioned by day and updated incrementally from minute candles.

    ``touched`` flags the days that have been recomputed since the table was built.
    """

    _KEY = ["symbol", "day"]

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            f"symbol string, day date, {VALUES_DDL}, n_minutes bigint, touched boolean"
        )
        self._table = PartitionedTable(spark, path, schema, ["day"], sort_by=["symbol"])

    def read(self) -> DataFrame:
        """Return the days that have at least one valid minute candle."""
        return self._table.read().filter("n_minutes > 0")

    def build(self, candles: DataFrame) -> None:
        """Aggregate all minute candles in ``candles`` by day and upsert the result."""
        self._store_days(self._minutes(candles), touched=False)

    def refresh(self, candles: DataFrame, new_candles: DataFrame) -> None:
        """Recompute only the days for which ``new_candles`` has a minute candle.

        ``candles`` must contain the existing history of those days, and may include the new
        candles. For a store, ``store.read_around(new_candles)`` reads only the data needed.
        """
        with cached(self._minutes(new_candles)) as new_minutes:
            affected_days = LookupTable(
                new_minutes.select(*self._KEY).distinct(), self._KEY
            )
            existing_minutes = affected_days.matching(
                self._minutes(candles), spread_by="time"
            )
            self._store_days(existing_minutes.unionByName(new_minutes), touched=True)

    @staticmethod
    def _minutes(candles: DataFrame) -> DataFrame:
        minute_candles = candles.filter(f"granularity = {MINUTE}")
        return minute_candles.select(
            *CANDLE_COLUMNS, epoch_to_utc_date("time").alias("day")
        )

    def _store_days(self, minute_candles: DataFrame, touched: bool) -> None:
        deduplicated = current_candles(minute_candles).withColumn(
            "day", epoch_to_utc_date("time")
        )
        daily_candles = roll_up_valid(deduplicated, self._KEY).withColumn(
            "touched", F.lit(touched)
        )
        self._table.upsert(daily_candles, self._KEY)
