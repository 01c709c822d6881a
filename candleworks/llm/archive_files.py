"""Web archive file I/O, using Spark's built-in sources to list and write on any file system.

Tasks receive paths and stream each file through Arrow. If Arrow can't access the directory, Spark
loads whole files instead, which must then be well under 2 GB each.
"""

import gzip
import io
import zlib
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from candleworks.operators.joins import LookupTable
from candleworks.session import get_parallelism
from candleworks.sources.files import HadoopPath

# Exceptions raised when reading a corrupt or truncated compressed stream.
UNREADABLE = (EOFError, gzip.BadGzipFile, zlib.error)

_BATCH_BYTES = 1 << 20

# Target total size of the input files per task.
_TASK_BYTES = 256 << 20

MEMBERS = pa.schema({"member": pa.binary()})

_EMPTY_MEMBER = gzip.compress(b"", mtime=0)


def to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group rows into Arrow record batches of about 1 MB, estimated from their binary fields."""
    binary_indices = [i for i, field in enumerate(schema) if field.type == pa.binary()]
    batch_rows, batch_bytes = [], 0
    for row in rows:
        batch_rows.append(row)
        batch_bytes += 256 + sum(len(row[i] or b"") for i in binary_indices)
        if batch_bytes >= _BATCH_BYTES:
            yield pa.record_batch(list(zip(*batch_rows)), schema=schema)
            batch_rows, batch_bytes = [], 0
    if batch_rows:
        yield pa.record_batch(list(zip(*batch_rows)), schema=schema)


def read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so a corrupt length can't force a huge allocation."""
    chunks = []
    while length and (chunk := stream.read(min(length, _BATCH_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _reach_from_tasks(folder: HadoopPath) -> tuple[arrow_fs.FileSystem, str] | None:
    try:
        filesystem, prefix = folder.for_tasks()
        exists = filesystem.get_file_info(prefix).type != arrow_fs.FileType.NotFound
    except (OSError, pa.ArrowException):
        return None
    return (filesystem, prefix) if exists else None


def parse_files(
    spark: SparkSession,
    folder: str,
    extension: str,
    parse: Callable[..., Iterable[tuple]],
    schema: pa.Schema,
    notes: DataFrame | None = None,
) -> DataFrame:
    """Call ``parse`` with each file's ``path`` and decompressed ``stream``, and return the rows.

    ``notes`` holds optional per-file metadata, at most one row per ``path``. Its other columns are
    passed to ``parse`` as keyword arguments. Each file is parsed by a single task, so its rows stay
    together and in order.
    """
    root = HadoopPath(spark, folder)
    arrow_location = _reach_from_tasks(root)
    root_length = len(str(root))

    def open_file(file: dict) -> BinaryIO:
        if arrow_location is None:
            return io.BytesIO(file.pop("content"))
        filesystem, prefix = arrow_location
        return filesystem.open_input_stream(
            prefix + file["path"][root_length:], compression=None
        )

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for (file,) in (batch.slice(i, 1).to_pylist() for i in range(len(batch))):
                with io.BufferedReader(open_file(file), _BATCH_BYTES) as stream:
                    is_gzipped = stream.peek(2).startswith(_EMPTY_MEMBER[:2])
                    yield from parse(
                        stream=gzip.open(stream) if is_gzipped else stream, **file
                    )

    listing = spark.read.load(
        root.as_pattern(),
        format="binaryFile",
        pathGlobFilter=f"*.{{{extension},{extension}.gz}}",
        recursiveFileLookup=True,
    )
    files = (
        listing.select("path") if arrow_location else listing.select("path", "content")
    )
    if notes is not None:
        files = LookupTable(notes, ["path"]).attach_to(files, None, "left")
    if arrow_location:
        (total_bytes,) = listing.agg(F.sum("length")).first()
        n_tasks = max((total_bytes or 0) // _TASK_BYTES, get_parallelism(spark))
        files = files.repartitionByRange(n_tasks, "path").sortWithinPartitions("path")
    return files.mapInArrow(
        lambda batches: to_record_batches(parse_partition(batches), schema),
        from_arrow_schema(schema),
    )


def as_member(record: bytes, level: int = 1) -> tuple[bytes]:
    """Compress a record into a ``MEMBERS`` row: a gzip member without its trailing zero byte."""
    member = zlib.compress(record, level, wbits=31)
    return ((member + _EMPTY_MEMBER if member[-1] else member)[:-1],)


def write_members(members: DataFrame, folder: str, extension: str) -> None:
    """Write each partition's ``MEMBERS`` rows to one file in a new directory.

    Uses Spark's text sink so that its commit protocol handles task failures. The sink appends a
    line separator to every row. A gzip member ends with the most significant byte of its size, so
    a zero separator restores the byte that :func:`as_member` removed.
    """

    def rename_part_file(file: HadoopPath) -> None:
        if file.name.endswith(".txt"):
            file.rename(f"{str(file).removesuffix('txt')}{extension}.gz")

    members.selectExpr("string(member)").write.text(
        folder, compression="none", lineSep="\0"
    )
    with ThreadPoolExecutor() as pool:
        list(
            pool.map(
                rename_part_file, HadoopPath(members.sparkSession, folder).children()
            )
        )


def write_files(
    rows: DataFrame,
    serialize: Callable[[Iterator[dict]], Iterable[bytes]],
    folder: str,
    extension: str,
) -> None:
    """Serialize each partition with ``serialize`` and write it using :func:`write_members`."""

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = serialize(row for batch in batches for row in batch.to_pylist())
        return to_record_batches(map(as_member, records), MEMBERS)

    write_members(
        rows.mapInArrow(serialize_partition, from_arrow_schema(MEMBERS)),
        folder,
        extension,
    )
