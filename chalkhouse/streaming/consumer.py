"""Checkpoint and table management for streaming jobs.

A job is a list of flows. A flow is one streaming query, ready to start, with its own checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from chalkhouse.session import cached
from chalkhouse.sources.topics import Topic
from chalkhouse.tables.database import Database, DatabaseTable
from chalkhouse.tables.files import Location
from chalkhouse.tables.versioned import VersionedTable

ROWS_PER_TASK = 250_000

# The table version before the first micro-batch.
START_VERSION = 0

Flow = DataStreamWriter
BatchWriter = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class LiveTable:
    name: str
    schema: str
    keys: tuple[str, ...] = ()


class Consumer:
    """A topic consumer for one job. Its checkpoints and tables depend on each other and share a ``folder``.

    Each micro-batch writes its own table version, so writes are idempotent when Spark replays a
    batch after a restart.
    """

    def __init__(
        self, topic: Topic, folder: str, database: Database | None = None
    ) -> None:
        self.topic = topic
        self.spark = topic.spark
        self.folder = str(folder).rstrip("/")
        self.database = database
        self._tables: dict[LiveTable, VersionedTable] = {}

    def table(self, table: LiveTable) -> VersionedTable:
        """Return a versioned table stored in the job's folder."""
        if table not in self._tables:
            self._tables[table] = VersionedTable(
                self.spark, f"{self.folder}/{table.name}", table.schema, table.keys
            )
        return self._tables[table]

    def results(self, table: LiveTable) -> VersionedTable | DatabaseTable:
        """Return a result table, stored in the job's database if it has one and in its folder otherwise."""
        if self.database:
            return DatabaseTable(self.database, table.name, table.schema, table.keys)
        return self.table(table)

    def writer(self, name: str, df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that checkpoints to the job's folder. A folder is bound to a single topic."""
        topic_marker = Location(self.spark, f"{self.folder}/_topic")
        if not (address := topic_marker.read_text()):
            topic_marker.write_text(self.topic.address)
        elif address != self.topic.address:
            raise ValueError(
                f"{self.folder} holds the progress of {address}, not of {self.topic.address}"
            )
        return df.writeStream.option(
            "checkpointLocation", f"{self.folder}/_checkpoints/{name}"
        )

    def flow(
        self, name: str, df: DataFrame, output_mode: str, write: BatchWriter
    ) -> Flow:
        """Build a flow that caches each micro-batch of ``df`` and passes it to ``write`` with its version."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df):
                # Counting also commits the state of every partition, even if ``write`` skips the batch.
                if row_count := batch_df.count():
                    write(
                        batch_df.coalesce(row_count // ROWS_PER_TASK + 1),
                        START_VERSION + 1 + batch_id,
                    )

        return self.writer(name, df).outputMode(output_mode).foreachBatch(write_batch)
