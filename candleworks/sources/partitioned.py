"""Partitioned Parquet tables that can be updated in place. Use one writer per table at a time."""

import logging
import uuid
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from operator import truediv

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from candleworks.operators.joins import LookupTable
from candleworks.scratch import staged
from candleworks.sources.files import HadoopPath, TempFolder
from candleworks.sources.folder_keys import (
    HASH_MARKER,
    partition_key_column,
    partition_key_for_text,
)

_log = logging.getLogger(__name__)

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]

# Values of all or the leading partition columns, as they appear in directory names.
_PartitionPrefix = Sequence[str | None]

# Up to this many partitions are read by explicit path, which avoids listing the rest of the table.
MAX_EXPLICIT_PARTITIONS = 10_000

# Number of directories listed concurrently.
_LISTING_THREADS = 16

# Small-file threshold: opening a file costs about as much as reading this many bytes.
_SMALL_FILE_BYTES = 4 << 20

# Marker files for a pending update that is fully written, applied, or impossible to apply.
_READY = "_READY"
_DONE = "_DONE"
_QUARANTINED = "_QUARANTINED"


def _partition_folder_name(column: str, value: str | None) -> str:
    return f"{column}={value or '__HIVE_DEFAULT_PARTITION__'}"


def _verbatim(column: str) -> str:
    return f"{column}_verbatim"


def _run_capturing_error(job: Callable[[], None]) -> Exception | None:
    """Run a Spark job, and return its error instead of raising it."""
    try:
        job()
    except (Py4JJavaError, PySparkException) as error:
        return error
    return None


class PartitionedTable:
    """A Parquet table with a declared ``schema``, partitioned by ``partition_by``.

    Rows within each file are sorted by ``sort_by``. ``derived`` columns of the schema, such as a
    row's month, are computed on write. Partition columns must be integers, dates or strings.

    Any string partition value round-trips unchanged, and null is read back as an empty string.
    Directories are named using :func:`partition_key_column`. When that key is a hash, the original
    value is stored in a ``NAME_verbatim`` column. Derived strings are used as directory names
    without encoding, so they must already be valid partition keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str],
        sort_by: Sequence[str] = (),
        derived: Mapping[str, Column] | None = None,
    ):
        self.spark = spark
        self.schema = StructType.fromDDL(schema).toNullable()
        self.partition_by = list(partition_by)
        self._root = HadoopPath(spark, path)
        self._sort_by = list(sort_by)
        self._derived = dict(derived or {})
        input_columns = (name for name in partition_by if name not in self._derived)
        self._texts = [
            name for name in input_columns if self.schema[name].dataType == StringType()
        ]

    def read(self, *leading_values: object) -> DataFrame:
        """Read the table, optionally restricted to given values of the leading partition columns.

        Return an empty DataFrame if the table or partition doesn't exist yet.
        """
        partition_spec = zip(self.partition_by, map(str, leading_values))
        prefix = [
            partition_key_for_text(value) if name in self._texts else value
            for name, value in partition_spec
        ]
        return self._or_no_rows(self._scan([prefix]))

    def read_partitions(self, partitions_df: DataFrame) -> DataFrame:
        """Read the partitions in ``partitions_df``, which has all or the leading partition columns.

        If there are too many to read by explicit path, the scan is pruned on each low-cardinality
        column, such as the month, and a join filters the remaining rows.
        """
        return self._or_no_rows(self._scan_partitions(partitions_df))

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read the partitions that the rows of ``df`` belong to."""
        return self.read_partitions(self._partitions_of(df))

    def create(self, df: DataFrame) -> None:
        """Write a new table, failing if its directory already exists."""
        self._write(self._complete(df), "errorifexists")

    def append(self, df: DataFrame) -> None:
        """Append ``df`` as new files without modifying existing ones."""
        self.recover()
        self._write(self._complete(df), "append")

    def merge(
        self, incoming_df: DataFrame, merge_fn: MergeFunction, is_staged: bool = False
    ) -> None:
        """Replace the affected partitions with ``merge_fn(existing_df, incoming_df)``.

        Unchanged partitions are skipped, so repeating a merge rewrites no files. The incoming rows
        are read twice, so they are first staged in the shared directory unless ``is_staged`` says
        that they already come from a staged table. Nothing is cached.
        """
        self.recover()
        df = self._complete(incoming_df)
        if not any("=" in entry.name for entry in self._root.children()):
            self._merge_into(None, df, merge_fn)
        elif is_staged:
            self._merge_into(
                self._scan_partitions(df.select(*self.partition_by)), df, merge_fn
            )
        else:
            with staged(df) as staged_df:
                existing_df = self._scan_partitions(
                    staged_df.select(*self.partition_by)
                )
                self._merge_into(existing_df, staged_df, merge_fn)

    def upsert(self, df: DataFrame, key_columns: Sequence[str]) -> None:
        """Insert the rows of ``df``, replacing existing rows that match on ``key_columns``."""
        self.merge(
            df,
            lambda existing, new: existing.join(
                new, list(key_columns), "left_anti"
            ).unionByName(new),
        )

    def replace_partitions(
        self, df: DataFrame, existing_df: DataFrame | None = None
    ) -> None:
        """Overwrite the partitions present in ``df`` as an all-or-nothing update.

        Spark's dynamic partition overwrite deletes each old partition before moving the new one
        in, so a crash in between would lose it. The new data is therefore staged under
        ``_pending`` first, from where :meth:`recover` can complete the update. If ``existing_df``
        provides the current rows of those partitions, only the changed ones are overwritten.
        """
        pending_dir = self._save_copy(self._complete(df))
        ready_marker = pending_dir / _READY
        ready_marker.touch()
        self._overwrite_from(pending_dir, existing_df)
        # Delete the marker first, so a partially deleted copy is never treated as complete.
        ready_marker.discard()
        pending_dir.discard()

    def consolidate(self, max_files: int, around: DataFrame | None = None) -> None:
        """Compact the partitions that have more than ``max_files`` small files.

        If ``around`` is given, only the partitions its rows belong to are checked, unless there
        are too many to read by explicit path.
        """
        self.recover()
        prefixes = None
        if around is not None:
            prefixes = self._few_prefixes(
                self._partitions_of(around), *self.partition_by
            )
        existing_df = (
            self.read() if prefixes is None else self._or_no_rows(self._scan(prefixes))
        )
        is_small = (
            F.input_file_block_start() + F.input_file_block_length() < _SMALL_FILE_BYTES
        )
        small_files_df = (
            existing_df.filter(is_small)
            .select(*self.partition_by, F.input_file_name())
            .distinct()
        )
        fragmented_df = (
            small_files_df.groupBy(*self.partition_by)
            .count()
            .filter(F.col("count") > max_files)
        )
        self.replace_partitions(self.read_partitions(fragmented_df.drop("count")))

    def recover(self) -> None:
        """Complete any overwrite that an earlier run left unfinished. Called before every update.

        The earlier run's pending copy is marked ``_DONE`` and left for its owner to clean up. If a
        copy fails twice while a test write in between succeeds, the copy itself is at fault and is
        quarantined so that it doesn't block later updates. If the test write also fails, the
        cluster or storage is unavailable: that error is raised, and the copy remains pending.
        """
        for pending_dir in self._unfinished():
            if (pending_dir / _QUARANTINED).exists():
                continue
            _log.warning(
                "Finishing an interrupted update of %s from %s.",
                self._root,
                pending_dir,
            )
            apply_pending = partial(self._overwrite_from, pending_dir)
            if _run_capturing_error(apply_pending):
                self._save_copy(self.spark.range(1, numPartitions=1)).discard()
                if error := _run_capturing_error(apply_pending):
                    self._quarantine(pending_dir, error)
                    continue
            (pending_dir / _DONE).touch()

    def quarantined(self) -> list[HadoopPath]:
        """Return the copies that couldn't be applied. Each has its error in ``_QUARANTINED``."""
        return [
            pending_dir
            for pending_dir in self._unfinished()
            if (pending_dir / _QUARANTINED).exists()
        ]

    def merge_quarantined(self, merge_fn: MergeFunction) -> None:
        """Merge the readable rows of quarantined copies. Call this after fixing the root cause.

        These rows are older than any written since, and ``merge_fn`` must account for that.
        """
        for pending_dir in self.quarantined():
            self.merge(
                self._read_copy(pending_dir, skip_damaged=True),
                merge_fn,
                is_staged=True,
            )
            (pending_dir / _DONE).touch()

    def _quarantine(self, pending_dir: HadoopPath, error: Exception) -> None:
        """Quarantine a pending copy, first using it to restore partitions its update deleted."""

        def restore_missing_partitions() -> None:
            df = self._read_copy(pending_dir, skip_damaged=True)
            existing_partitions_df = (
                self.read_around(df).select(*self.partition_by).distinct()
            )
            self._write(
                df.join(existing_partitions_df, self.partition_by, "left_anti"),
                "append",
            )

        _log.error(
            "%s can't be applied to %s, and is put in quarantine.",
            pending_dir,
            self._root,
        )
        if _run_capturing_error(restore_missing_partitions):
            _log.error(
                "Partitions that are only in %s could not be restored.", pending_dir
            )
        (pending_dir / _QUARANTINED).write_text(str(error))

    def _unfinished(self) -> list[HadoopPath]:
        return [
            pending_dir
            for pending_dir in (self._root / "_pending").children()
            if (pending_dir / _READY).exists() and not (pending_dir / _DONE).exists()
        ]

    def _save_copy(self, df: DataFrame) -> TempFolder:
        pending_dir = TempFolder(self.spark, self._root / "_pending")
        try:
            df.write.parquet(str(pending_dir))
        except Exception:
            pending_dir.discard()
            raise
        return pending_dir

    def _read_copy(
        self, pending_dir: HadoopPath, skip_damaged: bool = False
    ) -> DataFrame:
        reader = self.spark.read.schema(self.schema).option(
            "ignoreCorruptFiles", skip_damaged
        )
        return reader.parquet(pending_dir.as_pattern())

    def _overwrite_from(
        self, pending_dir: HadoopPath, existing_df: DataFrame | None = None
    ) -> None:
        df = self._read_copy(pending_dir)
        if existing_df is not None:
            # Safe to broadcast: one row per partition, which the driver holds anyway to commit.
            changed_partitions_df = F.broadcast(
                self._differing_partitions(existing_df, df)
            )
            df = df.join(changed_partitions_df, self.partition_by, "left_semi")
        self._write(df, "overwrite")

    def _merge_into(
        self,
        existing_df: DataFrame | None,
        incoming_df: DataFrame,
        merge_fn: MergeFunction,
    ) -> None:
        """Merge and write rows, skipping the pending copy if no existing partition can be lost."""
        merged_df = merge_fn(self._or_no_rows(existing_df), incoming_df)
        if existing_df is None:
            self._write(self._complete(merged_df), "append")
        else:
            self.replace_partitions(merged_df, existing_df)

    def _differing_partitions(self, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
        """Find changed partitions by comparing sums of 64-bit row hashes, to avoid a row shuffle."""
        # xxhash64 ignores nulls, so include each column's null flag in the hash.
        row_hash = F.xxhash64(*self.schema.names, *map(F.isnull, self.schema.names))
        signed_dfs = [
            df.select(
                *self.partition_by, F.lit(sign).alias("_sign"), row_hash.alias("_hash")
            )
            for sign, df in ((-1, old_df), (1, new_df))
        ]
        # Summing the 32-bit halves as integers is much faster than summing wide decimals.
        hash_halves = {
            "_high": "shiftright(_hash, 32)",
            "_low": "shiftright(shiftleft(_hash, 32), 32)",
        }
        sums = (
            F.expr(f"sum(_sign * {half}) AS {name}")
            for name, half in hash_halves.items()
        )
        checksum_diff_df = (
            signed_dfs[0].union(signed_dfs[1]).groupBy(*self.partition_by).agg(*sums)
        )
        return checksum_diff_df.filter("_high != 0 OR _low != 0").select(
            *self.partition_by
        )

    def _partitions_of(self, df: DataFrame) -> DataFrame:
        partition_columns = (
            self._derived.get(name, F.col(name)).alias(name)
            for name in self.partition_by
        )
        return df.select(*partition_columns)

    def _few_prefixes(
        self, partitions_df: DataFrame, *columns: str
    ) -> list[Row] | None:
        """Collect the distinct partition keys of ``columns``, or return None if over the limit."""
        key_columns = (
            partition_key_column(c) if c in self._texts else F.col(c).cast("string")
            for c in columns
        )
        keys_df = partitions_df.select(*columns).distinct().select(*key_columns)
        prefixes = keys_df.limit(MAX_EXPLICIT_PARTITIONS + 1).collect()
        return prefixes if len(prefixes) <= MAX_EXPLICIT_PARTITIONS else None

    def _scan_partitions(self, partitions_df: DataFrame) -> DataFrame | None:
        columns = self.partition_by[: len(partitions_df.columns)]
        if (prefixes := self._few_prefixes(partitions_df, *columns)) is not None:
            return self._scan(prefixes)
        partition_lookup = LookupTable(partitions_df.distinct(), columns)
        df = self.read()
        for column in columns:
            keys = [
                key
                for (key,) in self._few_prefixes(partition_lookup.table, column) or []
            ]
            if keys and all(key and not key.startswith(HASH_MARKER) for key in keys):
                df = df.filter(F.col(column).cast("string").isin(keys))
        return partition_lookup.matching(df, spread_by="*")

    def _existing_folders(
        self, prefixes: Sequence[_PartitionPrefix]
    ) -> list[HadoopPath]:
        """Return the requested directories that exist, checking each parent once, in parallel."""
        children_by_parent: dict[tuple[str, ...], set[str]] = defaultdict(set)
        for values in prefixes:
            if not values:
                return [self._root] if self._root.exists() else []
            *parent_parts, name = map(_partition_folder_name, self.partition_by, values)
            children_by_parent[tuple(parent_parts)].add(name)

        def list_existing(parent_parts: tuple[str, ...]) -> list[HadoopPath]:
            return reduce(truediv, parent_parts, self._root).children_among(
                children_by_parent[parent_parts]
            )

        with ThreadPoolExecutor(_LISTING_THREADS) as pool:
            return [
                folder
                for folders in pool.map(list_existing, children_by_parent)
                for folder in folders
            ]

    def _scan(self, prefixes: Sequence[_PartitionPrefix]) -> DataFrame | None:
        """Read the partitions under ``prefixes``, or return None if none of them exists."""
        if self._unfinished():
            _log.warning(
                "%s may lack partitions: an update is running or has failed.",
                self._root,
            )
        patterns = [folder.as_pattern() for folder in self._existing_folders(prefixes)]
        if not patterns:
            return None
        verbatim_fields = (
            StructField(_verbatim(name), StringType()) for name in self._texts
        )
        reader = self.spark.read.schema(StructType([*self.schema, *verbatim_fields]))
        df = reader.option("basePath", str(self._root)).parquet(*patterns)
        for name in self._texts:
            depth = self.partition_by.index(name)
            if any(
                len(keys) <= depth or keys[depth].startswith(HASH_MARKER)
                for keys in prefixes
            ):
                # Union two branches so that filters on this column still prune unhashed partitions.
                is_hashed = F.col(name).startswith(HASH_MARKER).eqNullSafe(True)
                restored_df = df.filter(is_hashed).withColumn(
                    name, F.col(_verbatim(name))
                )
                df = df.filter(~is_hashed).union(restored_df)
        return df.to(self.schema)

    def _or_no_rows(self, df: DataFrame | None) -> DataFrame:
        if df is not None:
            return df
        null_columns = (f"NULL AS {name}" for name in self.schema.names)
        return self.spark.range(1).limit(0).selectExpr(*null_columns).to(self.schema)

    def _complete(self, df: DataFrame) -> DataFrame:
        return (
            df.withColumns(self._derived).selectExpr(*self.schema.names).to(self.schema)
        )

    def _write(self, df: DataFrame, mode: str) -> None:
        """Write one file per partition, splitting oversized partitions across several tasks."""
        df = df.hint("rebalance", *self.partition_by)
        for name in self._texts:
            original_value = F.coalesce(name, F.lit(""))
            df = df.withColumns(
                {_verbatim(name): original_value, name: partition_key_column(name)}
            )
            df = df.withColumn(_verbatim(name), F.nullif(_verbatim(name), name))
        writer = (
            df.sortWithinPartitions(*self.partition_by, *self._sort_by)
            .write.partitionBy(*self.partition_by)
            .option("partitionOverwriteMode", "dynamic")
            # With the default attempt ID of 0, this job would also commit a killed job's files.
            .option("mapreduce.job.application.attempt.id", uuid.uuid4().int % 2**31)
        )
        writer.parquet(str(self._root), mode=mode)
