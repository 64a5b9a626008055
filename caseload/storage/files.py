"""Small-file I/O and directory listing on any file system Spark is configured for."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import date
from functools import cached_property
from os import PathLike
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


def to_json_text(value: Any, indent: int | None = None) -> str:
    """Serialize plain Python data to JSON, with dates and datetimes in ISO 8601 format."""

    def to_iso_format(dt: date) -> str:
        return dt.isoformat()

    return json.dumps(value, default=to_iso_format, indent=indent)


class Location:
    """A file or directory accessed via the Hadoop API, supporting both HDFS and object stores."""

    def __init__(self, spark: SparkSession, path: str | PathLike | Location):
        self.spark = spark
        self.path = str(path)

    def __str__(self) -> str:
        return self.path

    def __repr__(self) -> str:
        return f"Location({self.path!r})"

    def __truediv__(self, child: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{child}")

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    @cached_property
    def hadoop_path(self):
        """The Hadoop `Path` for this location."""
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def file_system(self):
        """The Hadoop `FileSystem` for this location."""
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def name(self) -> str:
        """The last segment of the path."""
        return self.path.rstrip("/").rpartition("/")[2]

    def qualified(self) -> Location:
        """Return this location as a fully qualified URI."""
        return Location(
            self.spark, self.file_system.makeQualified(self.hadoop_path).toString()
        )

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self.file_system.exists(self.hadoop_path)

    def make_folder(self) -> Location:
        """Create this directory and its parents if they do not exist."""
        self.file_system.mkdirs(self.hadoop_path)
        return self

    def children(self, hidden_too: bool = False) -> list[Location]:
        """List this directory's entries sorted by name, or return an empty list if it is missing.

        Names starting with `.` or `_` are skipped unless `hidden_too` is set.
        """
        if not self.exists():
            return []
        # Concatenate the paths in the JVM so the number of Py4J calls is constant for any listing.
        statuses = self.file_system.listStatus(self.hadoop_path)
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = self._java("scala.Predef").genericWrapArray(paths).mkString("\0")
        names = sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)
        return [
            self / name
            for name in names
            if hidden_too or not name.startswith((".", "_"))
        ]

    def size(self) -> int:
        """Return the total size in bytes of this file or directory tree."""
        return self.file_system.getContentSummary(self.hadoop_path).getLength()

    def read_bytes(self) -> bytes:
        """Read a small file as bytes."""
        stream = self.file_system.open(self.hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self) -> str:
        """Read a small file as UTF-8 text."""
        return self.read_bytes().decode()

    def write_bytes(self, chunks: Iterable[bytes]) -> None:
        """Write `chunks` sequentially to a new file."""
        stream = self.file_system.create(self.hadoop_path, False)
        try:
            for chunk in chunks:
                stream.write(chunk)
        finally:
            stream.close()

    def write_text(self, chunks: Iterable[str]) -> None:
        """Atomically create or overwrite this file with `chunks`.

        Writes a temporary sibling file and renames it, so a failed write leaves the original intact.
        """
        temp_file = (
            Location(self.spark, self.qualified().path.rpartition("/")[0])
            / f".{uuid4().hex}"
        )
        try:
            temp_file.write_bytes(chunk.encode() for chunk in chunks)
            temp_file._replace(self)
        except BaseException:
            temp_file.file_system.delete(temp_file.hadoop_path, False)
            raise

    def _replace(self, target: Location) -> None:
        if self.file_system.rename(self.hadoop_path, target.hadoop_path):
            return
        # Fall back to FileContext on file systems whose plain rename rejects an existing target.
        rename_enum = self._java("org.apache.hadoop.fs.Options$Rename")
        rename_options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        rename_options[0] = rename_enum.OVERWRITE
        file_context = self._java("org.apache.hadoop.fs.FileContext").getFileContext(
            self.file_system.getUri(), self.file_system.getConf()
        )
        file_context.rename(self.hadoop_path, target.hadoop_path, rename_options)

    def read_json(self) -> Any:
        """Read and parse a small JSON file."""
        return json.loads(self.read_text())

    def write_json(self, value: Any) -> None:
        """Write `value` to this file as JSON."""
        self.write_text([to_json_text(value, indent=2) + "\n"])

    def move_to(self, target: Location) -> None:
        """Rename this path, raising `FileExistsError` if `target` exists or the rename fails."""
        if target.exists() or not self.file_system.rename(
            self.hadoop_path, target.hadoop_path
        ):
            raise FileExistsError(f"cannot move {self} to {target}")
