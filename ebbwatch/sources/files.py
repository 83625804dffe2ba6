"""Basic file operations on any file system accessible to Spark."""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import SparkSession


def path_of_uri(uri: str) -> str:
    """Convert a file URI reported by Spark to the string form of a `HadoopPath`."""
    return unquote(uri).replace(":///", ":/", 1)


class HadoopPath:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._settings = spark._jsc.hadoopConfiguration()
        unqualified_path = self._hadoop.Path(str(path))
        self._system = unqualified_path.getFileSystem(self._settings)
        self._path = self._system.makeQualified(unqualified_path)

    @classmethod
    def of_uri(cls, spark: SparkSession, uri: str) -> HadoopPath:
        return cls(spark, path_of_uri(uri))

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def create_folder(self) -> None:
        """Create this directory, which must not exist yet."""
        if self.exists():
            raise FileExistsError(str(self))
        self._system.mkdirs(self._path)

    def highest_number(self) -> int:
        """Return the largest all-digit entry name in this directory as an integer, or 0 if there is none.

        The names must have the same length, since they are sorted lexicographically.
        """
        entries = self._system.globStatus(self._hadoop.Path(self._path, "[0-9]*")) or []
        names = (
            entries[index].getPath().getName()
            for index in reversed(range(len(entries)))
        )
        return next((int(name) for name in names if name.isdigit()), 0)

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._system.getFileStatus(self._path).getLen()

    def row_groups(self) -> int:
        """Return the number of row groups in this Parquet file."""
        parquet = self.spark._jvm.org.apache.parquet.hadoop
        reader = parquet.ParquetFileReader.open(
            parquet.util.HadoopInputFile.fromPath(self._path, self._settings)
        )
        try:
            return reader.getRowGroups().size()
        finally:
            reader.close()

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Write bytes to this file, which must not exist yet."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def publish_text(self, text: str) -> None:
        """Create this file atomically, so readers never see a partial write."""
        temp_path = HadoopPath(self.spark, f"{self}.{uuid.uuid4().hex}.draft")
        temp_path.write_text(text)
        temp_path.rename(self)

    def rename(self, target: HadoopPath) -> None:
        """Atomically rename this path to `target`. Raises if the target already exists."""
        file_context = self._hadoop.FileContext.getFileContext(
            self._path.toUri(), self._settings
        )
        empty_options = self.spark.sparkContext._gateway.new_array(
            self._hadoop.Options.Rename, 0
        )
        file_context.rename(self._path, target._path, empty_options)
