"""File system access for any storage Spark is configured for: local, HDFS or an object store."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import SparkSession


class FileSystem:
    """A wrapper around Spark's Hadoop file system client for `location`. It never deletes files."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsc.hadoopConfiguration()
        self._files = self._path(location).getFileSystem(self._settings)

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at `path`."""
        return self._files.exists(self._path(path))

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they don't exist."""
        self._files.mkdirs(self._path(path))

    def parquet_columns(self, uri: str) -> set[str]:
        """Read the column names from a Parquet file's footer without starting a Spark job."""
        reader = getattr(self._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        footer = reader.readFooter(
            self._settings, self._path(self._jvm.java.net.URI(uri))
        )
        return {
            field.getName()
            for field in footer.getFileMetaData().getSchema().getFields().toArray()
        }

    def size(self, path: str) -> int:
        """Return the total size in bytes of all files under a directory."""
        return self._files.getContentSummary(self._path(path)).getLength()

    def names_descending(self, pattern: str) -> Iterator[str]:
        """Yield the file and directory names that match a glob pattern, in descending order."""
        statuses = self._files.globStatus(self._path(pattern)) or []
        for index in reversed(range(len(statuses))):
            yield statuses[index].getPath().getName()
