"""File system operations that Spark's readers and writers don't provide."""

import re
import uuid
from collections.abc import Set
from copy import copy
from typing import Self

from pyarrow import fs as arrow_fs
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_GLOB_CHAR_PATTERN = r"([\\*?\[\]{}])"


class HadoopPath:
    """A path on any file system accessible through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._gateway = spark.sparkContext._gateway
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._paths_of = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths
        self._as_sequence = getattr(spark._jvm, "scala.Predef").genericWrapArray
        jvm_path = self._hadoop_path(path)
        self._system = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._text = self._system.makeQualified(jvm_path).toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> Self:
        child = copy(self)
        child._text = f"{self._text}/{name}"
        return child

    @property
    def name(self) -> str:
        """The final path component."""
        return self._text.rpartition("/")[2]

    def as_pattern(self) -> str:
        """Return this path with glob characters escaped, for use with Spark's readers."""
        return re.sub(_GLOB_CHAR_PATTERN, r"\\\1", self._text)

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._system.exists(self._hadoop_path(self._text))

    def children(self) -> list[Self]:
        """List the entries of this directory, or return an empty list if it doesn't exist."""
        if not self.exists():
            return []
        # Join the paths in the JVM to avoid a Py4J round trip per entry.
        statuses = self._system.listStatus(self._hadoop_path(self._text))
        paths = self._as_sequence(self._paths_of(statuses)).mkString("\0").split("\0")
        return [self / path.rpartition("/")[2] for path in paths if path]

    def children_among(self, names: Set[str]) -> list[Self]:
        """Return the entries matching ``names``, avoiding a directory listing for a single name."""
        if len(names) == 1:
            return [child for name in names if (child := self / name).exists()]
        return [child for child in self.children() if child.name in names]

    def touch(self) -> None:
        """Create an empty file at this path."""
        self._system.createNewFile(self._hadoop_path(self._text))

    def set_modified(self, epoch_millis: int) -> None:
        """Set this file's modification time."""
        self._system.setTimes(self._hadoop_path(self._text), epoch_millis, -1)

    def write_text(self, text: str) -> None:
        """Write a small text file at this path, which must not already exist."""
        stream = self._system.create(self._hadoop_path(self._text), False)
        try:
            stream.write(text.encode(errors="replace"))
        finally:
            stream.close()

    def rename(self, target: str) -> None:
        """Rename this file to ``target``, which must not already exist."""
        if not self._system.rename(
            self._hadoop_path(self._text), self._hadoop_path(target)
        ):
            raise OSError(f"Could not rename {self} to {target}.")

    def replace(self, target: Self) -> None:
        """Move this file to ``target``, creating parent directories and overwriting any file."""
        source, destination = map(self._hadoop_path, (self._text, str(target)))
        self._system.mkdirs(destination.getParent())
        if not target.exists():
            self.rename(str(target))
            return
        # Whether a plain rename overwrites a file differs between file systems, even local ones.
        hadoop_fs = self._gateway.jvm.org.apache.hadoop.fs
        options = self._gateway.new_array(hadoop_fs.Options.Rename, 1)
        options[0] = hadoop_fs.Options.Rename.OVERWRITE
        context = hadoop_fs.FileContext.getFileContext(
            self._system.getUri(), self._system.getConf()
        )
        context.rename(source, destination, options)

    def for_tasks(self) -> tuple[arrow_fs.FileSystem, str]:
        """Return the equivalent Arrow file system and path, for use in Python workers."""
        uri = self._hadoop_path(self._text).toUri().toASCIIString()
        return arrow_fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


class TempFolder(HadoopPath):
    """A uniquely named temporary directory. Only these and their contents support deletion."""

    def __init__(self, spark: SparkSession, parent: HadoopPath, prefix: str = ""):
        super().__init__(spark, f"{parent}/{prefix}{uuid.uuid4().hex}")

    def discard(self) -> None:
        """Recursively delete this directory or file."""
        self._system.delete(self._hadoop_path(self._text), True)


def percent_decode(path_col: Column) -> Column:
    """Decode a percent-encoded path that Spark reports or writes."""
    return F.url_decode(F.replace(path_col, F.lit("+"), F.lit("%2B")))
