"""Jobs to import, query and export candle archives laid out in per-symbol monthly folders."""

from math import ceil, floor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks.functions.symbols import symbol_from_path, is_archive_path
from candleworks.functions.times import TimeLike, to_epoch_seconds, epoch_to_timestamp
from candleworks.market import MINUTE
from candleworks.operators.candles import current_candles
from candleworks.operators.joins import build_symbol_lookup
from candleworks.schemas import CANDLE_COLUMNS, VALUE_COLUMNS, VALUES_DDL
from candleworks.sources.archive import (
    is_valid_folder_name,
    read_archive,
    write_monthly_files,
)
from candleworks.sources.files import HadoopPath
from candleworks.sources.store import CandleStore
from candleworks.sources.tables import publish_table, new_run_path


def archive_candles(archive_rows: DataFrame, granularity: int = MINUTE) -> DataFrame:
    """Convert archive rows from monthly folders to candles.

    The candles get version 0, so any downloaded candle takes precedence. Archives don't record
    their granularity, so the caller supplies it.
    """
    candles = archive_rows.filter(is_archive_path("path")).withColumns(
        {
            "symbol": symbol_from_path("path"),
            "granularity": F.lit(granularity),
            "version": F.lit(0).cast("bigint"),
        }
    )
    return candles.select(*CANDLE_COLUMNS)


def import_archive(
    archive_dir: str, store: CandleStore, granularity: int = MINUTE
) -> DataFrame:
    """Merge an archive into the store and return the rejected rows.

    Rows from files outside a monthly folder are rejected because their symbol is unknown. They are
    written, with their path, to a new folder under the store's ``_reports``, along with a list of
    the skipped non-table files. A corrupt table fails the import before anything is stored.
    """
    archive = read_archive(store.spark, archive_dir)
    report_dir = new_run_path(store.reports_dir)
    store.absorb(archive_candles(archive.rows, granularity), is_staged=True)
    publish_table(archive.other_files, f"{report_dir}/skipped_files")
    return publish_table(
        archive.rows.filter(~is_archive_path("path")), f"{report_dir}/stray_rows"
    )


def query_archive(
    spark: SparkSession, archive_dir: str, symbol: str, start: TimeLike, end: TimeLike
) -> DataFrame:
    """Read one symbol's archived rows from ``start`` to ``end`` inclusive, in place, oldest first.

    All ``.parquet`` files under the symbol's folder are scanned, since rows can be stored under the
    wrong month. Duplicates are preserved. A date without a time means midnight UTC. An unknown
    symbol or a reversed range returns no rows, and a corrupt file for the symbol raises an error.
    """
    symbol_dir = HadoopPath(spark, archive_dir) / symbol
    in_range = F.col("time").between(
        ceil(to_epoch_seconds(start)), floor(to_epoch_seconds(end))
    )
    if is_valid_folder_name(symbol) and symbol_dir.exists():
        rows = read_archive(spark, str(symbol_dir), ".parquet", in_range).rows
    else:
        rows = spark.createDataFrame([], f"time bigint, {VALUES_DDL}")
    timestamped_rows = rows.select(
        "time", *VALUE_COLUMNS, epoch_to_timestamp("time").alias("timestamp")
    )
    return timestamped_rows.orderBy("time", F.monotonically_increasing_id())


def export_archive(
    candles: DataFrame, symbols: DataFrame, archive_dir: str, granularity: int = MINUTE
) -> DataFrame:
    """Export the current candles for ``symbols`` and return a manifest read from the files."""
    deduplicated = current_candles(candles.filter(f"granularity = {granularity}"))
    return write_monthly_files(
        build_symbol_lookup(symbols).matching(deduplicated, spread_by="time"),
        archive_dir,
    )
