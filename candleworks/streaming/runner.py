"""Helpers for starting streaming queries and replaying recorded tables through them."""

import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from candleworks.schemas import LANDED_TABLES
from candleworks.sources.files import HadoopPath

# One task reads each row group, so keep them small to use all cores when there are few files.
_ROW_GROUP_BYTES = 2 << 20


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and file source settings for a streaming query.

    With an ``interval``, such as ``"1 minute"``, the query runs until stopped. Without one it
    processes all available data and exits. ``bytes_per_batch`` splits a backlog into micro-batches.

    Files more than ``max_file_age`` older than the newest file are silently ignored, so the default
    is high enough to include them all. Spark tracks the name of every file within that age; if old
    files never arrive, a query that runs for years should set a lower value, such as ``"30d"``.
    """

    interval: str | None = None
    bytes_per_batch: int = 16 << 30
    max_file_age: str = "36500d"


AVAILABLE_NOW = TriggerConfig()


def read_landing_stream(
    spark: SparkSession,
    table_name: str,
    landing_dir: str,
    trigger_config: TriggerConfig,
) -> DataFrame:
    """Stream the Parquet files in ``landing_dir`` using the declared schema of ``table_name``."""
    return (
        spark.readStream.schema(LANDED_TABLES[table_name])
        .option("maxBytesPerTrigger", trigger_config.bytes_per_batch)
        .option("maxFileAge", trigger_config.max_file_age)
        .parquet(landing_dir)
    )


def _build_stream_writer(
    stream_df: DataFrame, checkpoint_dir: str, trigger_config: TriggerConfig
) -> DataStreamWriter:
    trigger_kwargs = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    return stream_df.writeStream.option("checkpointLocation", checkpoint_dir).trigger(
        **trigger_kwargs
    )


def start_foreach_batch_with_id(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    trigger_config: TriggerConfig,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and its ID. Interrupted batches rerun on restart."""
    return (
        _build_stream_writer(stream_df, checkpoint_dir, trigger_config)
        .outputMode("update")
        .foreachBatch(process_batch)
        .start()
    )


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], None],
    checkpoint_dir: str,
    trigger_config: TriggerConfig,
) -> StreamingQuery:
    """Like :func:`start_foreach_batch_with_id`, for callbacks that don't need the batch ID."""
    return start_foreach_batch_with_id(
        stream_df,
        lambda batch_df, _: process_batch(batch_df),
        checkpoint_dir,
        trigger_config,
    )


def start_parquet_sink(
    stream_df: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    trigger_config: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append a stream to Parquet, with exactly-once semantics for Spark batch and stream readers."""
    return (
        _build_stream_writer(stream_df, checkpoint_dir, trigger_config)
        .format("parquet")
        .start(output_dir)
    )


def _split_by_range(df: DataFrame, order_column: str, n_splits: int) -> list[DataFrame]:
    """Split ``df`` into consecutive ranges of an integer column, with similar row counts."""
    if n_splits == 1:
        return [df]
    probabilities = [i / n_splits for i in range(1, n_splits)]
    bounds = [
        int(bound) for bound in df.approxQuantile(order_column, probabilities, 0.01)
    ] or [0] * len(probabilities)
    bound_conditions = [
        F.lit(True),
        *(F.col(order_column) > bound for bound in bounds),
        F.lit(False),
    ]
    return [
        df.filter(above_lower & ~above_upper)
        for above_lower, above_upper in pairwise(bound_conditions)
    ]


def _append_files(df: DataFrame, landing_dir: str) -> None:
    df.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
        landing_dir, mode="append"
    )


def _append_files_in_order(
    df: DataFrame, arrival_column: str, landing_dir: str
) -> None:
    """Append sorted files with increasing mtimes, since the file source reads in mtime order."""
    landing_path = HadoopPath(df.sparkSession, landing_dir)
    existing_files = {file.name for file in landing_path.children()}
    _append_files(df.orderBy(arrival_column), landing_dir)
    new_files = {
        file.name for file in landing_path.children() if file.name.startswith("part-")
    } - existing_files
    sorted_files = sorted(new_files, key=lambda name: (int(name.split("-")[1]), name))
    for mtime_ms, name in enumerate(sorted_files, start=time.time_ns() // 1_000_000):
        (landing_path / name).set_modified(mtime_ms)


def replay(
    dfs_by_dir: Mapping[str, DataFrame],
    arrival_column: str,
    start_query: Callable[[], StreamingQuery],
    deliveries: int = 3,
    strictly: bool = False,
) -> None:
    """Replay recorded tables through a streaming query in ``arrival_column`` order.

    ``dfs_by_dir`` maps each landing directory to its rows, which are written in ``deliveries``
    chunks of similar size. After each chunk, ``start_query`` resumes the query, which must process
    the available data and stop. With ``strictly``, order is also preserved across the micro-batches
    of a large chunk, at the cost of a sort.
    """
    chunks = {
        landing_dir: _split_by_range(df, arrival_column, deliveries)
        for landing_dir, df in dfs_by_dir.items()
    }
    for i in range(deliveries):
        for landing_dir in dfs_by_dir:
            if strictly:
                _append_files_in_order(
                    chunks[landing_dir][i], arrival_column, landing_dir
                )
            else:
                _append_files(chunks[landing_dir][i], landing_dir)
        start_query().awaitTermination()
