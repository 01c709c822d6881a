"""Helpers for materializing intermediate results that survive executor loss.

Results are stored in the shared directory configured by ``spark.checkpoint.dir``.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from candleworks.session import get_parallelism
from candleworks.sources.files import HadoopPath, TempFolder

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, setting it as the checkpoint dir if needed.

    Falls back to a temporary directory only in local mode.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if not current_dir or not current_dir.startswith(
            f"{HadoopPath(spark, configured_dir)}/"
        ):
            sc.setCheckpointDir(configured_dir)
        return configured_dir
    if not current_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="candleworks-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage with a reliable checkpoint."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return aggregate metrics observed in the same job."""
    observation = Observation()
    metric_exprs = (metric.alias(name) for name, metric in metrics.items())
    return materialize(rows.observe(observation, *metric_exprs)), observation.get


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write to Parquet and read back. Use it for iterative joins.

    A checkpoint inherits its plan's size estimate, which every join multiplies. After a dozen
    iterations the estimate has so many digits that planning hangs. Reading from Parquet resets
    the estimate to the size of the files.
    """
    spark = rows.sparkSession
    scratch_dir = HadoopPath(spark, new_scratch_path(spark, "pass"))
    rows.write.parquet(str(scratch_dir))
    return spark.read.schema(rows.schema).parquet(scratch_dir.as_pattern())


@contextmanager
def staged(rows: DataFrame, read_in: SparkSession | None = None) -> Iterator[DataFrame]:
    """Like :func:`materialize_as_parquet`, but delete the files when the ``with`` block exits.

    The data is read back in the ``read_in`` session, if given. Unlike caching, this uses no
    executor memory or disk, and each reader benefits from column pruning.
    """
    spark = rows.sparkSession
    staging_dir = TempFolder(spark, HadoopPath(spark, get_shared_dir(spark)))
    try:
        rows.write.parquet(str(staging_dir))
        yield (read_in or spark).read.schema(rows.schema).parquet(
            staging_dir.as_pattern()
        )
    finally:
        staging_dir.discard()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for a ``with`` block. Lineage is kept, so lost blocks are recomputed."""
    rows = rows.coalesce(get_parallelism(rows.sparkSession)).persist()
    try:
        yield rows
    finally:
        rows.unpersist()
