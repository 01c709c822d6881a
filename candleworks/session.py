"""Spark sessions tuned for this library. The settings affect performance only, not results.

The library never modifies the SQL configuration of a caller's session.
"""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

_COMMON_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Unlike the default INT96, this type has the statistics needed for predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording a Python call site for every column expression makes planning several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A micro-batch generates more classes than the default codegen cache holds, so every batch
    # would recompile them. With artifact isolation enabled, so would every stream restart.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

# Without Hadoop's native library, each new local file or directory spawns a chmod process.
# Using vfork and skipping checksum files makes partitioned writes three times faster.
_LOCAL_CONFIG = {
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": (
        "-Djdk.lang.Process.launchMechanism=VFORK -XX:+UseParallelGC -Xmn1g -XX:MetaspaceSize=512m"
    ),
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    # Write time depends on the number of partition directories, so use all cores even on small data.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    local_cores: int | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a local session if ``local_cores`` is set; otherwise use the spark-submit master."""
    config = dict(_COMMON_CONFIG)
    if local_cores is not None:
        config |= _LOCAL_CONFIG
        config["spark.master"] = f"local[{local_cores}]"
        config["spark.sql.shuffle.partitions"] = str(local_cores)
    config |= overrides or {}
    return SparkSession.builder.appName("candleworks").config(map=config).getOrCreate()


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Return a new session with the SQL configuration of ``spark`` and ``overrides`` applied."""
    new_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - new_session.conf.getAll.items():
        # The config can include application-level settings, which can't be set on a session.
        with suppress(AnalysisException):
            new_session.conf.set(key, value)
    for key, value in overrides.items():
        new_session.conf.set(key, value)
    return new_session


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count for stages AQE can't size: the max of cores and shuffle partitions."""
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return max(spark.sparkContext.defaultParallelism, int(shuffle_partitions or 0))


def run_concurrently(spark: SparkSession, *steps: Callable[[], None]) -> None:
    """Run independent steps concurrently in the caller's job group, raising only after all end."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    for future in futures:
        future.result()
