"""Directory listings and small marker files on any file system that Spark can read."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


class Location:
    """A file or folder, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path).toString()

    @property
    def short_name(self) -> str:
        """A short hash of the URI that identifies this location."""
        return hashlib.sha256(self.uri.encode()).hexdigest()[:12]

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def matches(self, pattern: str) -> list[str]:
        """Return the paths under the folder that match a glob ``pattern`` such as ``*/part-*``."""
        statuses = self._files.globStatus(self._path_class(self._path, pattern))
        return [status.getPath().toString() for status in statuses or []]

    def any_data_file(self) -> str | None:
        """Return the path of the first Parquet file found under the folder, if any, without listing them all."""
        if self.exists():
            files = self._files.listFiles(self._path, True)
            while files.hasNext():
                if (path := files.next().getPath().toString()).endswith(".parquet"):
                    return path
        return None

    def size(self) -> int:
        """Return the size in bytes of the file, or of everything under the folder."""
        return self._files.getContentSummary(self._path).getLength()

    def fingerprint(self) -> str:
        """Return a short hash of the size, file count and modification time, for change detection."""
        summary = self._files.getContentSummary(self._path)
        status = self._files.getFileStatus(self._path)
        metadata = (
            summary.getLength(),
            summary.getFileCount(),
            status.getModificationTime(),
        )
        return hashlib.sha256(repr(metadata).encode()).hexdigest()[:12]

    def read_text(self) -> str:
        """Read a small text file. The result is empty if the file is missing or its write was interrupted."""
        if not self.exists():
            return ""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._files.create(self._path, True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()


class ManagedFolder(Location):
    """A folder created by this run. It is the only kind of location that can be deleted."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)
        self.path = path

    def remove(self) -> None:
        self._files.delete(self._path, True)
