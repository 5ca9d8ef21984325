"""Message topics backed by Kafka or by files. Both expose the same four-column message schema."""

from __future__ import annotations

import json
import logging
import math
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count_distinct,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    pmod,
)

from chalkhouse.session import clone_session
from chalkhouse.tables.files import Location

MESSAGE_SCHEMA = (
    "msg_partition int, msg_offset bigint, arrived_at timestamp, payload string"
)
TOPIC_PARTITIONS = 10

MESSAGES_PER_TASK_SETTING = "spark.chalkhouse.messagesPerTask"
DEFAULT_MESSAGES_PER_TASK = 1000

# The starting offset for each partition.
PartitionOffsets = Mapping[int, int]

_log = logging.getLogger(__name__)


class Topic(Protocol):
    spark: SparkSession
    name: str

    @property
    def address(self) -> str:
        """The topic's unique identifier."""

    def read(self) -> DataFrame:
        """Read all messages currently in the topic."""

    def stream(self, starting_offsets: PartitionOffsets | None = None) -> DataFrame:
        """Stream messages from ``starting_offsets``, defaulting to the earliest offsets."""

    def limited(self, per_partition: int) -> Topic:
        """Return a copy rate-limited to ``per_partition`` messages per partition in each micro-batch."""

    def publish(self, payloads: DataFrame) -> None:
        """Publish one message per ``payload``, blocking until all of them are stored."""


def _listing_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that limit file listing to one task per core, instead of Spark's default of one per subfolder."""
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        )
    }


def _create_stream_session(
    spark: SparkSession, messages_per_batch: int | None
) -> SparkSession:
    """Return the session for a stream, with parallelism capped to suit the micro-batch size if it is rate-limited.

    Every shuffle partition adds tasks and a state store commit to each micro-batch, however few rows it receives.
    """
    if not messages_per_batch:
        return spark
    messages_per_task = int(
        spark.conf.get(MESSAGES_PER_TASK_SETTING, str(DEFAULT_MESSAGES_PER_TASK))
    )
    num_tasks = str(
        min(
            math.ceil(messages_per_batch / messages_per_task),
            int(spark.conf.get("spark.sql.shuffle.partitions")),
        )
    )
    partition_settings = {
        "spark.sql.shuffle.partitions": num_tasks,
        "spark.sql.files.minPartitionNum": num_tasks,
    }
    return clone_session(spark, partition_settings | _listing_settings(spark))


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a single Parquet file, or by a folder to which files are appended."""

    spark: SparkSession
    name: str
    path: str
    files_per_batch: int | None = None
    messages_per_batch: int | None = None

    _STORED_SCHEMA = MESSAGE_SCHEMA

    @property
    def address(self) -> str:
        return Location(self.spark, self.path).uri

    def read(self) -> DataFrame:
        reader = self.spark.read.schema(self._STORED_SCHEMA).option(
            "recursiveFileLookup", True
        )
        return self._as_messages(reader.parquet(self.path))

    def stream(self, starting_offsets: PartitionOffsets | None = None) -> DataFrame:
        spark = _create_stream_session(self.spark, self.messages_per_batch)
        reader = spark.readStream.schema(self._STORED_SCHEMA).option(
            "recursiveFileLookup", True
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # The file stream source requires a directory or a glob, so match a single file with a glob.
        parent_dir, _, file_name = self.path.rpartition("/")
        path_glob = (
            f"{parent_dir}/{{{file_name}}}"
            if Location(self.spark, self.path).is_file()
            else self.path
        )
        messages = self._as_messages(reader.parquet(path_glob))
        if not starting_offsets:
            return messages
        when_clauses = " ".join(
            f"WHEN {partition:d} THEN msg_offset >= {offset:d}"
            for partition, offset in starting_offsets.items()
        )
        return messages.filter(f"CASE msg_partition {when_clauses} ELSE true END")

    def limited(self, per_partition: int) -> FolderTopic:
        """Return a rate-limited copy, sized by the largest per-partition message count in any existing file.

        File streams can only be limited in whole files.
        """
        messages = replace(
            self, spark=clone_session(self.spark, _listing_settings(self.spark))
        ).read()
        counts = messages.groupBy("_metadata.file_path", "msg_partition").count()
        max_count, num_partitions = counts.agg(
            F.max("count"), count_distinct("msg_partition")
        ).first()
        max_count = max_count or per_partition
        num_partitions = num_partitions or TOPIC_PARTITIONS
        if max_count > per_partition:
            _log.warning(
                "a file of %s holds %d messages of one partition and can't be split",
                self.path,
                max_count,
            )
        num_files = max(1, per_partition // max_count)
        return replace(
            self,
            files_per_batch=num_files,
            messages_per_batch=num_files * max_count * num_partitions,
        )

    def _as_messages(self, stored_df: DataFrame) -> DataFrame:
        return stored_df

    def publish(self, payloads: DataFrame) -> None:
        """Append messages after the highest stored offset. Offsets may have gaps, which avoids a shuffle."""
        with_offsets = payloads.withColumn(
            "msg_offset", monotonically_increasing_id() + self._next_offset()
        )
        messages = with_offsets.select(
            pmod("msg_offset", lit(TOPIC_PARTITIONS))
            .cast("int")
            .alias("msg_partition"),
            "msg_offset",
            current_timestamp().alias("arrived_at"),
            "payload",
        )
        messages.write.mode("append").parquet(self.path)

    def _next_offset(self) -> int:
        if not Location(self.spark, self.path).exists():
            return 0
        return self.read().agg(coalesce(F.max("msg_offset") + 1, lit(0))).first()[0]


class LogTopic(FolderTopic):
    """A read-only, single-partition topic backed by a table of numbered lines."""

    _STORED_SCHEMA = "line_id bigint, line string"

    def publish(self, payloads: DataFrame) -> None:
        raise TypeError(f"the log {self.path} can only be read")

    def _as_messages(self, stored_df: DataFrame) -> DataFrame:
        arrived_at_sql = "_metadata.file_modification_time AS arrived_at"
        return stored_df.selectExpr(
            "0 AS msg_partition",
            "line_id AS msg_offset",
            arrived_at_sql,
            "line AS payload",
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Spark's Kafka connector must be on the classpath; ``options`` are passed to it."""

    spark: SparkSession
    name: str
    servers: str
    partitions: int = TOPIC_PARTITIONS
    messages_per_batch: int | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def address(self) -> str:
        return f"kafka:{self.name}"

    @property
    def consumer_options(self) -> dict[str, str]:
        rate_limit = (
            {"maxOffsetsPerTrigger": str(self.messages_per_batch)}
            if self.messages_per_batch
            else {}
        )
        return {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            **rate_limit,
            **self._connection,
        }

    @property
    def producer_options(self) -> dict[str, str]:
        return {"topic": self.name, "kafka.acks": "all", **self._connection}

    @property
    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def read(self) -> DataFrame:
        return from_kafka(
            self.spark.read.format("kafka").options(**self.consumer_options).load()
        )

    def stream(self, starting_offsets: PartitionOffsets | None = None) -> DataFrame:
        """Stream messages from Kafka. If given, ``starting_offsets`` must cover every partition."""
        offset_options = (
            {"startingOffsets": json.dumps({self.name: dict(starting_offsets)})}
            if starting_offsets
            else {}
        )
        spark = _create_stream_session(self.spark, self.messages_per_batch)
        return from_kafka(
            spark.readStream.format("kafka")
            .options(**self.consumer_options | offset_options)
            .load()
        )

    def limited(self, per_partition: int) -> KafkaTopic:
        """Return a rate-limited copy. The connector splits one total limit across partitions in proportion to lag."""
        return replace(self, messages_per_batch=per_partition * self.partitions)

    def publish(self, payloads: DataFrame) -> None:
        payloads.selectExpr("payload AS value").write.format("kafka").options(
            **self.producer_options
        ).save()


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka connector rows to the message schema."""
    return records.selectExpr(
        "partition AS msg_partition",
        "offset AS msg_offset",
        "timestamp AS arrived_at",
        "string(value) AS payload",
    )
