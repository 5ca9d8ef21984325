"""Landing folders, where the raw feeds are delivered."""

from __future__ import annotations

import copy
from collections.abc import Mapping
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    shiftleft,
    spark_partition_id,
)

from chalkhouse.days import ALL_DAYS, Days
from chalkhouse.operators.joins import Lookup
from chalkhouse.session import clone_session
from chalkhouse.sources.deliveries import Delivery, Kind, listed_deliveries
from chalkhouse.sources.feeds import CATALOG_LOG, LINE_FEEDS, Feed
from chalkhouse.sources.records import filter_accepted, parse
from chalkhouse.sources.topics import FolderTopic, LogTopic
from chalkhouse.tables.files import Location

IP_RANGES_SCHEMA = "start_ip bigint, end_ip bigint, region_text string"


class Landing:
    """A folder of raw Parquet tables, each a file or folder named ``<table>.parquet``.

    A table contains numbered JSON lines or, for answers and carts, one string column per field. The
    small feeds share the catalog log, which tags each line with its feed.

    The folder contains the complete data for the days being loaded, unless its ``kind`` is ``INCREMENT``: then
    it contains only data received since the last delivery, which may include late-arriving lines for loaded days.
    An incremental delivery is identified by its folder, so each one needs a new folder.
    """

    def __init__(
        self, spark: SparkSession, folder: str, kind: Kind = Kind.NEW_DAYS
    ) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.kind = kind

    @cached_property
    def source(self) -> str:
        """A short identifier for this folder, used to key its rejected rows and load progress."""
        return Location(self.spark, self.folder).short_name

    def with_settings(self, settings: Mapping[str, str]) -> Landing:
        """Return a copy that reads the same folder in a cloned session with ``settings`` applied."""
        clone = copy.copy(self)
        clone.spark = clone_session(self.spark, settings)
        return clone

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def feed_path(self, feed: Feed) -> str:
        return self.path(feed.raw_table)

    def delivery(self, feed: Feed) -> Delivery:
        fingerprint = Location(self.spark, self.feed_path(feed)).fingerprint()
        return Delivery(feed, self.raw(feed), self.source, fingerprint, self.kind)

    def listed_deliveries(self, feed: Feed) -> dict[int, Delivery]:
        """Read the feed's incremental deliveries from the ``deliveries`` and ``delivery_lines`` tables."""
        manifest = self._read(
            "deliveries", "delivery_id bigint, feed string, file_name string"
        )
        lines = self._read(
            "delivery_lines", "line_id bigint, delivery_id bigint, line string"
        )
        return listed_deliveries(manifest, lines, feed)

    def log(self, feed: Feed) -> DataFrame:
        """Read ``feed``, ``line_id`` and ``line`` from the feed's log, including any other feeds that share it."""
        lines = self._read(feed.raw_table, "feed string, line_id bigint, line string")
        return (
            lines
            if feed.raw_table == CATALOG_LOG
            else lines.withColumn("feed", lit(feed.name))
        )

    def raw(self, feed: Feed) -> DataFrame:
        """Read the feed's raw, unparsed rows."""
        if feed in LINE_FEEDS:
            return self.log(feed).filter(f"feed = '{feed.name}'").drop("feed")
        return self._read(
            feed.raw_table, ", ".join(f"`{name}` string" for name in feed.fields)
        )

    def records(self, feed: Feed, days: Days = ALL_DAYS) -> DataFrame:
        """Return the feed's valid records, parsed on read."""
        return days.restrict(filter_accepted(parse(feed, self.raw(feed))))

    def arrivals(self, feed: Feed, days: Days = ALL_DAYS) -> DataFrame:
        return self.records(feed, days).withColumn("arrival", col("line_id"))

    def days_of(self, feed: Feed) -> list[str]:
        return sorted(self.records(feed).agg(collect_set("dt")).first()[0])

    def log_topic(self, feed: Feed) -> LogTopic:
        """Return the feed's log as a topic."""
        return LogTopic(self.spark, feed.name, self.path(feed.raw_table))

    def topic(self, name: str) -> FolderTopic:
        """Return the stored messages of a streaming topic as a file-backed topic."""
        return FolderTopic(self.spark, name, self.path(name))

    def ip_ranges(self) -> DataFrame:
        return self._read("ip_ranges", IP_RANGES_SCHEMA)

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table))


class TextLanding(Landing):
    """A landing folder in JSON Lines format, with one file or folder named ``<feed>.log`` per feed."""

    def log(self, feed: Feed) -> DataFrame:
        return self.raw(feed).select(lit(feed.name).alias("feed"), "line_id", "line")

    def feed_path(self, feed: Feed) -> str:
        return f"{self.folder}/{feed.name}.log"

    def raw(self, feed: Feed) -> DataFrame:
        return read_numbered_lines(self.spark, self.feed_path(feed))


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files, assigning a ``line_id`` that increases by file name and position within the file.

    A split that starts at byte offset n has fewer than n lines before it. Numbering from n therefore orders all
    lines, with gaps but without a shuffle or a counting pass.
    """
    text_df = spark.read.text(path)
    index_in_partition = monotonically_increasing_id() - shiftleft(
        spark_partition_id().cast("bigint"), 33
    )
    indexed_lines = text_df.select(
        _strip_uri_scheme("_metadata.file_path").alias("file"),
        (col("_metadata.file_block_start") + index_in_partition).alias("place"),
        col("value").alias("line"),
    )
    paths = pa.array(sorted(text_df.inputFiles()), pa.string())
    files_df = spark.createDataFrame(
        pa.table(
            {"path": paths, "file_number": pa.array(range(len(paths)), pa.int64())}
        )
    )
    file_lookup = Lookup(
        files_df.select(_strip_uri_scheme("path").alias("file"), "file_number"),
        ["file"],
    )
    return file_lookup.attach_to(indexed_lines).select(
        (shiftleft("file_number", 42) + col("place")).alias("line_id"), "line"
    )


def _strip_uri_scheme(uri_col: str) -> Column:
    return regexp_replace(uri_col, "^[^/]*/+", "")
