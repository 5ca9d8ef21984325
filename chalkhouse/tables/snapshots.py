"""A snapshot table that can be recomputed from its own contents and fully overwritten."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chalkhouse.tables.files import Location

COPIES_SETTING = "spark.chalkhouse.snapshotCopies"
DEFAULT_COPIES = 3


class SnapshotTable:
    """A table that rotates writes through a fixed number of snapshot folders to bound its storage use.

    A snapshot is committed once its version marker is written. The current snapshot is never overwritten,
    so an interrupted write leaves the table unchanged. Only one writer at a time is supported.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.copies = int(spark.conf.get(COPIES_SETTING, str(DEFAULT_COPIES)))
        if self.copies < 2:
            raise ValueError(
                f"{COPIES_SETTING} must be at least 2: one copy to read and one to write"
            )

    def folder(self) -> str | None:
        """Return the path of the current snapshot, or None before the first commit."""
        versions = self._versions()
        return max(versions, key=versions.get, default=None)

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *filter(None, [self.folder()])
        )

    def replace(self, df: DataFrame) -> None:
        versions = self._versions()
        folders = (f"{self.path}/copy-{index}" for index in range(self.copies))
        oldest_folder = min(folders, key=lambda folder: versions.get(folder, 0))
        df.to(self.schema).write.mode("overwrite").parquet(oldest_folder)
        Location(self.spark, f"{oldest_folder}/_version").write_text(
            str(max(versions.values(), default=0) + 1)
        )

    def _versions(self) -> dict[str, int]:
        folders = (
            f"{self.path}/{name}" for name in Location(self.spark, self.path).names()
        )
        markers = {
            folder: Location(self.spark, f"{folder}/_version").read_text()
            for folder in folders
        }
        return {folder: int(version) for folder, version in markers.items() if version}
