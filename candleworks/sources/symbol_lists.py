"""Readers for symbol list files: one symbol per line, allowing blank lines and ``//`` comments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks.operators.symbols import get_distinct_symbols, build_ordered_lists
from candleworks.sources.files import percent_decode


def _read_text(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path, lineSep="\n", recursiveFileLookup=True)


def read_list_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a list file, or all files under a directory, as ``list_name``, ``line_id`` and ``line``.

    A list is named after its file. A long list may instead be a ``list_name=NAME`` directory whose
    files are concatenated in name order. ``line_id`` is a struct that orders the lines of a list,
    not a line number.
    """
    file_path = percent_decode(F.col("_metadata.file_path"))
    folder_name = F.nullif(
        F.regexp_extract(file_path, r"/list_name=([^/]+)/[^/]+\z", 1), F.lit("")
    )
    return _read_text(spark, path).select(
        F.coalesce(
            percent_decode(folder_name), F.substring_index(file_path, "/", -1)
        ).alias("list_name"),
        F.struct(
            "_metadata.file_name",
            "_metadata.file_block_start",
            F.monotonically_increasing_id().alias("row"),
        ).alias("line_id"),
        F.col("value").alias("line"),
    )


def read_distinct_symbols(spark: SparkSession, path: str) -> DataFrame:
    """Read the distinct symbols in a list file."""
    return get_distinct_symbols(_read_text(spark, path).toDF("line"))


def read_symbol_lists(spark: SparkSession, path: str) -> DataFrame:
    """Read each list's distinct symbols with their ``position`` in the list."""
    return build_ordered_lists(read_list_lines(spark, path))
