"""Directory listing and metadata file I/O on any Hadoop-compatible file system."""

import json

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

_SCHEMA_FILE = "_schema.json"


class Location:
    """A path on HDFS, an object store or the local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def uri(self) -> str:
        """Return the fully qualified URI, so other applications resolve the same location."""
        fs, path = self._open()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        fs, path = self._open()
        return fs.exists(path)

    def names(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it does not exist."""
        fs, path = self._open()
        if not fs.exists(path):
            return []
        return [entry.getPath().getName() for entry in fs.listStatus(path)]

    def size(self) -> int:
        """Return the total size in bytes, including subdirectories."""
        fs, path = self._open()
        return fs.getContentSummary(path).getLength()

    def read_text(self) -> str:
        fs, path = self._open()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write ``text`` to a new file, failing if the file already exists."""
        fs, path = self._open()
        stream = fs.create(path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def _open(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return (
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()),
            path,
        )


def write_schema(directory: Location, schema: StructType) -> None:
    """Write a table's schema as JSON alongside its data files."""
    (directory / _SCHEMA_FILE).write_text(schema.json())


def read_schema(directory: Location) -> StructType:
    """Read the schema saved by ``write_schema``."""
    return StructType.fromJson(json.loads((directory / _SCHEMA_FILE).read_text()))
