"""Access directories and small JSON files on any file system that Spark supports."""

import json
from contextlib import suppress
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Spark writes this file last, once every task of a write has been committed.
SUCCESS_MARKER = "_SUCCESS"
_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class Location:
    """A path on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        sc = spark.sparkContext
        raw_path = sc._jvm.org.apache.hadoop.fs.Path(path)
        self._files = raw_path.getFileSystem(sc._jsc.hadoopConfiguration())
        self._hadoop_path = self._files.makeQualified(raw_path)
        self.path = self._hadoop_path.toString()

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._hadoop_path)

    def is_complete(self) -> bool:
        """Return whether this directory has the success marker of a completed Spark write."""
        return (self / SUCCESS_MARKER).exists()

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the directory entries that match a glob pattern."""
        matches = self._files.globStatus(self._hadoop_path.suffix(f"/{pattern}")) or []
        return sorted(match.getPath().getName() for match in matches)

    def completed_at(self) -> int:
        """Return the success marker's modification time in epoch milliseconds. It must exist."""
        marker = (self / SUCCESS_MARKER)._hadoop_path
        return self._files.getFileStatus(marker).getModificationTime()

    def is_file(self) -> bool:
        return self._files.isFile(self._hadoop_path)

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self._files.getContentSummary(self._hadoop_path).getLength()

    def write_json(self, document: Any) -> None:
        """Create or overwrite a small JSON file."""
        stream = self._files.create(self._hadoop_path, True)
        try:
            stream.write(bytearray(json.dumps(document, indent=2).encode()))
        finally:
            stream.close()

    def read_json(self) -> Any:
        """Parse a JSON file. Invalid JSON, e.g. truncated by a crash, counts as a missing file."""
        if not self.exists():
            raise FileNotFoundError(self.path)
        stream = self._files.open(self._hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        except json.JSONDecodeError as error:
            raise FileNotFoundError(f"{self.path} is unfinished") from error
        finally:
            stream.close()

    def find_json(self) -> Any:
        """Return the result of ``read_json``, or None if the file is missing."""
        with suppress(FileNotFoundError):
            return self.read_json()


def create_overwrite_writer(
    df: DataFrame, target: Location, partition_by: str | None = None
) -> DataFrameWriter:
    """Return a writer that overwrites the directory ``target`` and writes a success marker.

    To guard against a mistyped path, the directory must be missing or contain only Spark output.
    The marker is enabled even if the cluster disables it, because readers rely on it.
    """
    if target.is_file():
        raise FileExistsError(f"{target.path} is a file, not an output folder")
    if not target.is_complete():
        for name in target.names("[!_.]*"):
            if not name.startswith(f"{partition_by}=" if partition_by else "part-"):
                raise FileExistsError(
                    f"{target.path} holds {name!r}, which is no earlier output"
                )
    writer = (
        df.write.mode("overwrite")
        .option(_MARKER_OPTION, "true")
        .option("path", target.path)
    )
    return writer.partitionBy(partition_by) if partition_by else writer
