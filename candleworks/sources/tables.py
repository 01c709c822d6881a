"""Landing table readers and write-once output tables."""

import logging
import uuid
from datetime import UTC, datetime
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks.schemas import LANDED_TABLES
from candleworks.sources.files import HadoopPath
from candleworks.sources.folder_keys import partition_key_column
from candleworks.sources.partitioned import PartitionedTable

_log = logging.getLogger(__name__)


def read_landing_table(spark: SparkSession, table_name: str, path: str) -> DataFrame:
    """Read Parquet at ``path`` with the declared schema of the landing table ``table_name``."""
    return spark.read.schema(LANDED_TABLES[table_name]).parquet(path)


def new_run_path(output_dir: str) -> str:
    """Return a unique output path for one run. Paths sort chronologically."""
    return f"{output_dir}/{datetime.now(UTC):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}"


def publish_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet table, and return a DataFrame that reads it back."""
    _log.info("Writing %s.", path)
    spark = df.sparkSession
    df.write.parquet(path, mode="errorifexists")
    return spark.read.schema(df.schema).parquet(HadoopPath(spark, path).as_pattern())


class SymbolReport(PartitionedTable):
    """A report table with one partition per requested symbol.

    A requested symbol can be an arbitrary string, so it is kept as a data column. The partition
    key is the symbol itself if it is short and path-safe, and its hash otherwise.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        derived = {"symbol_key": partition_key_column("symbol")}
        super().__init__(
            spark, path, f"{schema}, symbol_key string", ["symbol_key"], (), derived
        )

    @classmethod
    def publish(cls, df: DataFrame, path: str) -> Self:
        """Write ``df`` as a new report."""
        _log.info("Writing %s.", path)
        report = cls(df.sparkSession, path, df.schema.toDDL())
        report.create(df)
        return report

    def rows(self) -> DataFrame:
        """Read the whole report."""
        return self.read().drop("symbol_key")

    def of(self, symbol: str) -> DataFrame:
        """Read the rows for ``symbol``, scanning only its partition."""
        symbol_df = self.spark.range(1).select(F.lit(symbol).alias("symbol"))
        return (
            self.read_around(symbol_df)
            .filter(F.col("symbol") == symbol)
            .drop("symbol_key")
        )
