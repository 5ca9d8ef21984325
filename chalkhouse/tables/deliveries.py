"""Track the deliveries ingested into a table: their stable sequence numbers and the partitions each one wrote."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, coalesce, col, collect_set, to_json, when

from chalkhouse.tables.files import Location
from chalkhouse.tables.tenants import FULL_TENANT_COLUMN


class DeliveryLogEntry(NamedTuple):
    """A logged delivery. ``source`` identifies its origin, and ``fingerprint`` identifies the files found there."""

    number: int
    source: str
    fingerprint: str


class PartitionTracker:
    """Records the (day, tenant) partitions that a write touches, without an extra pass over the data."""

    def __init__(self) -> None:
        self._observation = Observation()

    def watch(self, encoded_df: DataFrame) -> DataFrame:
        partition = when(
            col("dt").isNotNull(), array("dt", coalesce(FULL_TENANT_COLUMN, "dn"))
        )
        return encoded_df.observe(
            self._observation, to_json(collect_set(partition)).alias("partitions")
        )

    def __iter__(self) -> Iterator[tuple[str, str]]:
        return map(tuple, json.loads(self._observation.get["partitions"]))


class DeliveryLog:
    """A log with one small file per delivery, empty until the delivery is committed. Assumes a single writer."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder
        name_parts = (name.split(".") for name in Location(spark, folder).names())
        self.entries = sorted(
            DeliveryLogEntry(int(number), source, fingerprint)
            for number, source, fingerprint in name_parts
        )

    def enter(
        self, source: str, fingerprint: str, supersedes: bool = False
    ) -> DeliveryLogEntry:
        """Get or create a delivery's entry. With ``supersedes``, a new entry reuses its source's latest number."""
        source_entries = [entry for entry in self.entries if entry.source == source]
        if matching_entries := [
            entry for entry in source_entries if entry.fingerprint == fingerprint
        ]:
            return matching_entries[-1]
        next_number = self.entries[-1].number + 1 if self.entries else 1
        entry = DeliveryLogEntry(
            source_entries[-1].number if source_entries and supersedes else next_number,
            source,
            fingerprint,
        )
        self._file(entry).write_text("")
        self.entries = sorted([*self.entries, entry])
        return entry

    def is_stored(self, entry: DeliveryLogEntry) -> bool:
        return bool(self._file(entry).read_text())

    def note_stored(
        self, entry: DeliveryLogEntry, partitions: Iterable[tuple[str, str]] = ()
    ) -> None:
        self._file(entry).write_text(
            json.dumps(sorted({*self._partitions(entry), *partitions}))
        )

    def owners(self) -> dict[tuple[str, str], int]:
        """Map each (day, tenant) partition to the number of the latest delivery that wrote it."""
        return {
            partition: entry.number
            for entry in self.entries
            for partition in self._partitions(entry)
        }

    def _partitions(self, entry: DeliveryLogEntry) -> list[tuple[str, str]]:
        return [
            tuple(partition)
            for partition in json.loads(self._file(entry).read_text() or "[]")
        ]

    def _file(self, entry: DeliveryLogEntry) -> Location:
        return Location(
            self.spark,
            f"{self.folder}/{entry.number}.{entry.source}.{entry.fingerprint}",
        )
