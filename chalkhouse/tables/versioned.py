"""Versioned tables that are updated with each micro-batch.

Each version is written to its own directory and becomes visible only once Spark has written its
_SUCCESS marker. As a result, an interrupted write leaves the table unchanged, a table can be
computed from itself, and writes are idempotent when a version is replayed.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct
from pyspark.sql.types import StructType

from chalkhouse.tables.files import Location, ManagedFolder

MAX_PARTS = 16

_QUERY_ID_PROPERTY = "sql.streaming.queryId"


@dataclass(frozen=True)
class _Segment:
    """A directory holding the data for versions ``first`` through ``last``, inclusive."""

    first: int
    last: int

    @property
    def name(self) -> str:
        return f"versions-{self.first:010d}-{self.last:010d}"


class VersionedTable:
    """A Parquet table in which each version, numbered from 0, is an overwrite, append or upsert.

    Write cost depends on the rows written, not on the table size. Reads return the latest row for
    each key, and small segments are periodically compacted to limit their number. Only one writer
    at a time is supported.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str] = ()
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.keys = list(keys)
        self._complete: set[_Segment] = set()
        self._own_folders: dict[_Segment, ManagedFolder] = {}
        self._writer: str | None = None

    def next_version(self) -> int:
        segments = self._parts()
        return segments[-1].last + 1 if segments else 0

    def folders(self) -> list[str]:
        """Return the directory URIs of the active segments. After ``replace`` there is only one."""
        return [
            Location(self.spark, self._folder(segment)).uri for segment in self._parts()
        ]

    def read(self) -> DataFrame:
        """Return the current snapshot, which is empty before the first write."""
        return self._rows_of(self._parts())

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the current rows whose keys appear in ``df``. If the first key is a time, older files are skipped."""
        candidates_df = self.read().filter(
            col(self.keys[0]) >= df.agg(F.min(self.keys[0])).scalar()
        )
        return candidates_df.join(df, self.keys, "left_semi")

    def claim(self, version: int) -> None:
        """Within a streaming query, validate that the query owns the table and ``version`` is not stale.

        A query that has lost its checkpoint gets a new query ID and restarts its batch IDs. Without this
        check, its batches would be mistaken for replays and skipped.
        """
        self._claim(version, self._parts())

    def _claim(self, version: int, active_segments: Sequence[_Segment]) -> None:
        if not (
            query_id := self.spark.sparkContext.getLocalProperty(_QUERY_ID_PROPERTY)
        ):
            return
        stored_version = active_segments[-1].last if active_segments else -1
        if self._writer != query_id:
            writer_file = Location(self.spark, f"{self.path}/_writer")
            if stored_version < 0 or not writer_file.read_text():
                writer_file.write_text(query_id)
            self._writer = writer_file.read_text()
        if self._writer != query_id or version < stored_version:
            raise RuntimeError(
                f"{self.path} was written under another checkpoint; restore that or use a new folder"
            )

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with ``df`` at ``version``, which defaults to the next version."""
        self._commit(
            df, _Segment(0, self.next_version() if version is None else version)
        )

    def append(self, df: DataFrame, version: int) -> None:
        self._merge_small_parts(self._commit(df, _Segment(version, version)))

    def upsert(self, df: DataFrame, version: int) -> None:
        """Insert or update rows by key. ``df`` must have one row per key."""
        if not self.keys:
            raise ValueError(f"the table {self.path} has no keys")
        self.append(df, version)

    def accumulate(
        self,
        df: DataFrame,
        version: int,
        aggregations: Mapping[str, Callable[[str], Column]],
    ) -> None:
        """Upsert rows after aggregating each value with the stored one, e.g. with ``{"total": F.sum}``."""
        if self._parts():
            combined_df = self.matching(df).unionByName(df)
            df = combined_df.groupBy(*self.keys).agg(
                *(func(name).alias(name) for name, func in aggregations.items())
            )
        self.upsert(df, version)

    def _folder(self, part: _Segment) -> str:
        return f"{self.path}/{part.name}"

    def _is_complete(self, part: _Segment) -> bool:
        if (
            part not in self._complete
            and Location(self.spark, f"{self._folder(part)}/_SUCCESS").exists()
        ):
            self._complete.add(part)
        return part in self._complete

    def _parts(self) -> list[_Segment]:
        """Return the committed segments that have not been superseded, oldest first."""
        matches = (
            re.fullmatch(r"versions-(\d+)-(\d+)", name)
            for name in Location(self.spark, self.path).names()
        )
        segments = [
            _Segment(int(match[1]), int(match[2])) for match in matches if match
        ]
        active_segments: list[_Segment] = []
        for segment in sorted(
            segments, key=lambda segment: (-segment.last, segment.first)
        ):
            if (
                not active_segments or segment.last < active_segments[-1].first
            ) and self._is_complete(segment):
                active_segments.append(segment)
        return active_segments[::-1]

    def _rows_of(self, segments: Sequence[_Segment]) -> DataFrame:
        df = self.spark.read.schema(self.schema).parquet(*map(self._folder, segments))
        if len(segments) < 2 or not self.keys:
            return df
        values = struct(*(name for name in self.schema.names if name not in self.keys))
        latest_values = max_by(values, "_metadata.file_path").alias("newest")
        return (
            df.groupBy(*self.keys)
            .agg(latest_values)
            .select(*self.keys, "newest.*")
            .select(*self.schema.names)
        )

    def _commit(self, df: DataFrame, part: _Segment) -> list[_Segment]:
        """Write a segment unless its version is already committed. Return the resulting active segments."""
        active_segments = self._parts()
        self._claim(part.last, active_segments)
        if active_segments and part.last <= active_segments[-1].last:
            return active_segments
        self._write(df, part)
        # Defer deleting superseded segments by one write so that in-flight readers have time to finish.
        for superseded in self._own_folders.keys() - {part, *active_segments}:
            self._own_folders.pop(superseded).remove()
            self._complete.discard(superseded)
        return [
            *(segment for segment in active_segments if segment.last < part.first),
            part,
        ]

    def _write(self, df: DataFrame, part: _Segment) -> None:
        folder = self._folder(part)
        if not Location(self.spark, folder).exists():
            self._own_folders[part] = ManagedFolder(self.spark, folder)
        cast_exprs = (
            f"CAST(`{field.name}` AS {field.dataType.simpleString()})"
            for field in self.schema
        )
        writer = df.selectExpr(*cast_exprs).write.mode("overwrite")
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(folder)

    def _merge_small_parts(self, segments: Sequence[_Segment]) -> None:
        """Compact the newest segments, stopping at the first one larger than all newer segments combined."""
        if len(segments) <= MAX_PARTS:
            return
        sizes = [
            Location(self.spark, self._folder(segment)).size() for segment in segments
        ]
        start = len(segments) - MAX_PARTS // 4
        while start > 0 and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        self._write(
            self._rows_of(segments[start:]).hint("rebalance"),
            _Segment(segments[start].first, segments[-1].last),
        )
