"""Read and write monthly archives in the legacy layout ``SYMBOL/YYYY/MM.parquet/FILE``.

Spark lists and scans the whole archive through the session's file systems. Legacy files have
inferred schemas, so a value column can be int64, which Spark can't read as a double. The scan
therefore skips unreadable files and is then validated: the row count read from every listed file
must match its Parquet footer. Any other file is decoded with PyArrow, which either widens its
types or reports it as corrupt.
"""

import logging
import re
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from itertools import batched

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from candleworks.functions.times import epoch_to_timestamp, year_month
from candleworks.operators.joins import LookupTable, repartition_across_cores
from candleworks.schemas import VALUE_COLUMNS, VALUES_DDL
from candleworks.scratch import staged, materialize_as_parquet
from candleworks.session import clone_session
from candleworks.sources.files import HadoopPath, TempFolder, percent_decode

_log = logging.getLogger(__name__)

_ROW_DDL = f"time bigint, {VALUES_DDL}"
_ROW = pa.schema(
    [("time", pa.int64()), *((name, pa.float64()) for name in VALUE_COLUMNS)]
)
_PARQUET_MAGIC = b"PAR1"

# Up to this many files are selected with a filter on their path, so that no others are reopened.
MAX_NAMED_FILES = 2000

# Transaction logs, staging directories, commit markers and hidden non-Parquet files.
_STAGING = ".spark-staging-"
_BOOKKEEPING = re.compile(
    rf"_delta_log/|_temporary/|{re.escape(_STAGING)}.*/|_SUCCESS|\.[^/]*(?<!\.parquet)"
)

# Files expected to be Parquet based on their name or parent directory, and paths that Spark may
# treat as hidden or that Hadoop can list but not open.
_MEANT_AS_DATA = re.compile(r"\.parquet(/[^/]+)?\Z")
_HIDDEN = re.compile(r"/[._]|\._COPYING_(/|\Z)|:[^/]*\Z")

# The search for skipped files distributes directories across tasks down to this depth.
_DEALT_LEVELS = 2

_MOVING_THREADS = 16


@dataclass(frozen=True)
class ArchiveContents:
    """An archive's Parquet ``rows`` and non-Parquet ``other_files``, both with a ``path`` column.

    Paths are relative to the archive root and start with a slash.
    """

    rows: DataFrame
    other_files: DataFrame


def is_valid_folder_name(symbol: str) -> bool:
    """Return whether a symbol is valid as a single directory name in an archive."""
    is_special = symbol in ("", ".", "..") or "/" in symbol or "\0" in symbol
    return not is_special and len(symbol.encode()) <= 255


def _relative_file_path(root: HadoopPath) -> Column:
    """Return the path of each row's source file, relative to ``root``."""
    depth = len([segment for segment in str(root).split("/") if segment])
    return F.regexp_replace(
        percent_decode(F.col("file")), rf"\A(/*[^/]++){{{depth}}}", ""
    ).alias("path")


def _read_skipped_files(
    root: HadoopPath, suffix: str, spark: SparkSession
) -> DataFrame | None:
    """Return the ``path`` and ``content`` of the files that Spark silently skips.

    These files are empty or have a hidden path, such as those under the symbol ``_A-USD``. Only
    this step uses Arrow's file systems; it returns None if Arrow has none for ``root``.
    """
    try:
        filesystem, base_path = root.for_tasks()
    except (OSError, pa.ArrowException) as error:
        _log.warning(
            "Empty and hidden files under %s can't be looked for: %s", root, error
        )
        return None

    def list_paths(path: str, recursive: bool) -> Iterator[str]:
        if not path.endswith("/"):
            yield path
            return
        for entry in filesystem.get_file_info(arrow_fs.FileSelector(base_path + path)):
            name = entry.base_name + ("" if entry.is_file else "/")
            if _BOOKKEEPING.fullmatch(name):
                continue
            if not entry.is_file:
                yield from list_paths(path + name, True) if recursive else [path + name]
            elif name.endswith(suffix) and (
                not entry.size or _HIDDEN.search(path + name)
            ):
                yield path + name

    def list_next_level(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            children = [
                child
                for path in batch["path"].to_pylist()
                for child in list_paths(path, False)
            ]
            yield pa.record_batch({"path": pa.array(children, pa.string())})

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for start_path in (
            path for batch in batches for path in batch["path"].to_pylist()
        ):
            for path in list_paths(start_path, True):
                with filesystem.open_input_file(base_path + path) as file:
                    yield pa.record_batch({"path": [path], "content": [file.read()]})

    paths_df = spark.range(1, numPartitions=1).selectExpr("'/' AS path")
    for _ in range(_DEALT_LEVELS):
        paths_df = repartition_across_cores(
            paths_df.mapInArrow(list_next_level, "path string"), "path"
        )
    return paths_df.mapInArrow(read_files, "path string, content binary")


def _decode_files(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Decode each file's ``content`` into ``row`` structs, or one null for a non-Parquet file."""

    def cast_column(batch: pa.RecordBatch, field: pa.Field) -> pa.Array:
        if field.name not in batch.schema.names:
            return pa.nulls(len(batch), field.type)
        return batch[field.name].cast(field.type, safe=False)

    def decode_rows(path: str, content: bytes) -> Iterator[pa.Array]:
        if not content.startswith(_PARQUET_MAGIC):
            if _MEANT_AS_DATA.search(path):
                raise OSError("It doesn't start as one.")
            yield pa.nulls(1, pa.struct(_ROW))
            return
        for batch in pq.ParquetFile(pa.BufferReader(content)).iter_batches(
            columns=_ROW.names
        ):
            yield pa.StructArray.from_arrays(
                [cast_column(batch, field) for field in _ROW], _ROW.names
            )

    for file in (file for batch in batches for file in batch.to_pylist()):
        try:
            for rows in decode_rows(**file):
                yield pa.record_batch(
                    {"path": pa.repeat(file["path"], len(rows)), "row": rows}
                )
        except (OSError, pa.ArrowException) as error:
            raise ValueError(
                f"{root}{file['path']} is no sound Parquet file. {error}"
            ) from error


def read_archive(
    spark: SparkSession, folder: str, suffix: str = "", wanted: Column | None = None
) -> ArchiveContents:
    """Read ``time`` and the OHLCV columns, as doubles, from all files ending in ``suffix``.

    Missing columns are filled with nulls. An unreadable file raises an error if its name, parent
    directory or magic bytes identify it as Parquet. Rows matching the ``wanted`` filter are
    materialized in the shared directory, so the rows returned are the ones that were validated.
    """
    root = HadoopPath(spark, folder)
    wanted = F.lit(True) if wanted is None else wanted
    skipped_df = _read_skipped_files(root, suffix, spark)

    def scan(**options: str | bool) -> DataFrame:
        options |= {"recursiveFileLookup": True, "pathGlobFilter": f"*{suffix}"}
        # Hadoop can't expand a glob that contains a colon, so disable globbing for the path.
        df = spark.read.option("__globPaths__", False).load(str(root), **options)
        df = df.withColumn("file", F.col("_metadata.file_path"))
        return (
            df if skipped_df is None else df.filter(~F.col("file").rlike(r":[^/]*\z"))
        )

    binary_df = scan(format="binaryFile", ignoreCorruptFiles=False)
    parquet_df = scan(format="parquet", schema=_ROW_DDL, ignoreCorruptFiles=True)
    scanned_df = materialize_as_parquet(
        parquet_df.select("file", F.when(wanted, F.struct(*_ROW.names)).alias("row"))
    )
    # A scan with no data columns takes each file's row count from its footer, whatever its schema.
    unread_files = LookupTable(
        binary_df.selectExpr("file", "0 AS declared", "0 AS delivered")
        .union(parquet_df.selectExpr("file", "1", "0"))
        .union(scanned_df.selectExpr("file", "0", "1"))
        .groupBy("file")
        .agg(
            F.expr("sum(declared) = 0 OR sum(declared) != sum(delivered) AS is_unread")
        )
        .filter("is_unread")
        .select("file"),
        ["file"],
    )
    if unread_files.figures["n_rows"] <= MAX_NAMED_FILES:
        fallback_df = binary_df.filter(
            F.col("file").isin([file for (file,) in unread_files.table.collect()])
        )
    else:
        fallback_df = unread_files.attach_to(binary_df, None, "left_semi")
    path_col = _relative_file_path(root)
    fallback_df = fallback_df.select(path_col, "content")
    if skipped_df is not None:
        fallback_df = fallback_df.union(
            skipped_df.join(binary_df.select(path_col), "path", "left_anti")
        )
    schema = f"path string, row struct<{_ROW_DDL}>"
    decoded_df = materialize_as_parquet(
        fallback_df.mapInArrow(partial(_decode_files, str(root)), schema)
    )
    rows_df = (
        unread_files.attach_to(scanned_df, None, "left_anti")
        .select(path_col, "row")
        .union(decoded_df)
    )
    return ArchiveContents(
        rows_df.filter("row IS NOT NULL").select("path", "row.*").filter(wanted),
        decoded_df.filter("row IS NULL").select("path"),
    )


def write_monthly_files(candles: DataFrame, archive_dir: str) -> DataFrame:
    """Write deduplicated candles of one granularity in time order and return a file manifest.

    Spark writes one file per symbol and month to a staging directory under the archive root, and
    each file is then moved to its target. Target names are fixed, so a rerun overwrites them.
    Nothing is moved if a symbol is not a valid directory name, or if a target directory contains
    files written by another tool.
    """
    spark = candles.sparkSession
    root = HadoopPath(spark, archive_dir)
    staging_dir = TempFolder(spark, root, prefix=_STAGING)
    try:
        manifest_df = _write_staging_files(candles, staging_dir)
        for step in (_check_target_folder, _move_to_target):
            with ThreadPoolExecutor(_MOVING_THREADS) as pool:
                for file_batch in batched(
                    manifest_df.toLocalIterator(), MAX_NAMED_FILES
                ):
                    list(pool.map(partial(step, root), file_batch))
    finally:
        staging_dir.discard()
    return manifest_df.drop("path")


def _write_staging_files(candles: DataFrame, staging_dir: TempFolder) -> DataFrame:
    """Write the staging files and return their manifest, with ``path`` relative to the archive."""
    spark = candles.sparkSession
    output_df = candles.select("symbol", "time", *VALUE_COLUMNS).withColumns(
        {"timestamp": epoch_to_timestamp("time"), "ym": year_month("time")}
    )
    # Other tools interpret Spark's default timestamp type (INT96) as local time.
    write_session = clone_session(
        spark, {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
    )
    with staged(output_df, read_in=write_session) as staged_df:
        sorted_df = repartition_across_cores(
            staged_df, "symbol", "ym"
        ).sortWithinPartitions("symbol", "ym", "time")
        sorted_df.write.partitionBy("symbol", "ym").option(
            "maxRecordsPerFile", 0
        ).parquet(str(staging_dir))
    written_df = spark.read.schema(output_df.schema).parquet(staging_dir.as_pattern())
    folder_col = F.expr(
        "format_string('%s/%04d/%02d.parquet', symbol, ym div 100, ym % 100) AS folder"
    )
    manifest_df = written_df.groupBy(
        folder_col, "symbol", F.col("_metadata.file_path").alias("file")
    ).agg(
        F.expr("count(*) AS n_rows"),
        F.expr("min(time) AS first_time"),
        F.expr("max(time) AS last_time"),
        F.expr("max_by(close, time) AS last_close"),
    )
    path_col = F.concat(F.lit(staging_dir.name), _relative_file_path(staging_dir))
    return materialize_as_parquet(manifest_df.withColumn("path", path_col).drop("file"))


def _target_path(root: HadoopPath, file: Row) -> HadoopPath:
    return root / file["folder"] / "part-00000.parquet"


def _check_target_folder(root: HadoopPath, file: Row) -> None:
    if not is_valid_folder_name(file["symbol"] or ""):
        raise ValueError(
            f"The symbol {file['symbol']!r} can't be the name of a folder."
        )
    existing_names = {entry.name for entry in (root / file["folder"]).children()}
    if any(
        not name.startswith(".")
        for name in existing_names - {_target_path(root, file).name}
    ):
        raise FileExistsError(
            f"{root / file['folder']} holds files that no export wrote."
        )


def _move_to_target(root: HadoopPath, file: Row) -> None:
    (root / file["path"]).replace(_target_path(root, file))
