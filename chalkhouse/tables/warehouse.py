"""A warehouse of Parquet tables under one root folder, partitioned by day and tenant."""

from __future__ import annotations

import copy
import json
import threading
from collections.abc import Callable, Collection, Mapping, Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, regexp_extract, spark_partition_id, when
from pyspark.sql.types import StructType

from chalkhouse.days import ALL_DAYS, DAY_AND_TENANT, Days
from chalkhouse.session import clone_session
from chalkhouse.sources.feeds import Feed
from chalkhouse.sources.records import (
    filter_accepted,
    has_valid_partition_sql,
    filter_rejected,
)
from chalkhouse.tables.deliveries import DeliveryLog, DeliveryLogEntry, PartitionTracker
from chalkhouse.tables.files import Location
from chalkhouse.tables.tenants import (
    tenant_partition_value,
    encode_tenant_names,
    decode_tenant_names,
)

LAYERS = ("clean", "wide", "reports")
QUARANTINE = "quarantine"

# A table is partitioned by whichever of these columns it contains.
PARTITION_COLUMNS = (*DAY_AND_TENANT, "increment")

# Bounds on the rows each task joins and writes, and the target number of tasks per core given enough rows.
MIN_TASK_ROWS, MAX_TASK_ROWS = 32_000, 250_000
TASKS_PER_CORE = 3
MIN_SPLIT_BYTES = 2**19

# With this setting, a task writes up to this many partitions concurrently instead of sorting its rows first.
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
UNSORTED_WRITE_SETTINGS = {_OPEN_FILES_SETTING: "32"}

# A load repartitions its data if the output files would average fewer rows than this.
MIN_FILE_ROWS = 10_000

# Small row groups limit the write buffer for each open file and let downstream jobs split a file across tasks.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.row.count.limit": str(2 * MIN_TASK_ROWS),
    "parquet.block.size": str(8 * 2**20),
}

# String columns get Parquet min/max statistics only if they are among this many leading columns.
INDEXED_COLUMNS = 16

_SCHEMA_FILE = "_schema.json"


def get_clean_table_name(feed: Feed) -> str:
    return f"clean/{feed.name}"


def get_partition_columns(schema: StructType) -> list[str]:
    return [name for name in PARTITION_COLUMNS if name in schema.names]


def needs_repartition(feed: Feed, raw_df: DataFrame) -> bool:
    """Return whether writing ``raw_df`` without a shuffle would produce too many files or files that are too small.

    Reads only the day and tenant columns. Unparsed lines have neither, so they are always repartitioned.
    """
    max_open_files = int(raw_df.sparkSession.conf.get(_OPEN_FILES_SETTING))
    if not max_open_files or "line" in raw_df.columns:
        return True
    file_stats = (
        raw_df.groupBy(spark_partition_id().alias("task"), *feed.partitions)
        .count()
        .filter(has_valid_partition_sql(feed))
    )
    task_stats = file_stats.groupBy("task").agg(
        F.sum("count").alias("rows"), count("*").alias("files")
    )
    row_count, file_count, max_files_per_task = task_stats.agg(
        F.sum("rows"), F.sum("files"), F.max("files")
    ).first()
    return (
        not row_count
        or max_files_per_task >= max_open_files
        or row_count < file_count * MIN_FILE_ROWS
    )


def _compute_task_count(spark: SparkSession, row_count: int) -> int:
    cores = spark.sparkContext.defaultParallelism
    return max(
        1,
        ceil(row_count / MAX_TASK_ROWS),
        min(ceil(row_count / MIN_TASK_ROWS), TASKS_PER_CORE * cores),
    )


def repartition_and_sort(df: DataFrame, sort_keys: Sequence[str]) -> DataFrame:
    """Balance stored rows across partitions of bounded size and sort each by day, tenant and ``sort_keys``.

    Broadcast joins preserve this order, so the rows can be enriched afterwards and streamed to their files
    without another sort. Partitioning does not use ``sort_keys``, so a skewed key is spread across tasks.

    Shuffles only if a task would read at least twice its share of rows, which ``Warehouse.in_even_splits`` avoids.
    """
    partition_sizes = df.groupBy(spark_partition_id()).count()
    row_count, max_partition_rows = (
        value or 0
        for value in partition_sizes.agg(F.sum("count"), F.max("count")).first()
    )
    task_count = _compute_task_count(df.sparkSession, row_count)
    is_balanced = max_partition_rows * task_count < 2 * row_count
    balanced_df = (
        df
        if is_balanced
        else df.repartitionByRange(task_count, *DAY_AND_TENANT, F.hash(*df.columns))
    )
    # The optimizer eliminates a sort that only feeds a join; observe() prevents that.
    return balanced_df.sortWithinPartitions(
        "dt", tenant_partition_value(), *sort_keys
    ).observe("in_write_order", count("*"))


def _get_statistics_write_options(df: DataFrame) -> dict[str, str]:
    """Return options that disable size statistics and the costly min/max statistics on trailing string columns."""
    string_columns = (
        name for name, dtype in df.dtypes[INDEXED_COLUMNS:] if dtype == "string"
    )
    options = (
        "parquet.size.statistics.enabled",
        *(f"parquet.column.statistics.enabled#{name}" for name in string_columns),
    )
    return dict.fromkeys(options, "false")


class Warehouse:
    """Tables named ``layer/name``, in the layers ``clean``, ``wide`` and ``reports``.

    All writes overwrite rather than append, so jobs are idempotent. Each table stores its schema in a
    sidecar file, which keeps the day and tenant columns typed as strings and makes empty tables readable.
    """

    def __init__(
        self, spark: SparkSession, folder: str, compression: str = "snappy"
    ) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.compression = compression
        self._schema_lock = threading.Lock()

    def with_settings(self, settings: Mapping[str, str]) -> Warehouse:
        """Return a copy of this warehouse that uses a cloned session with ``settings`` applied."""
        clone = copy.copy(self)
        clone.spark = clone_session(self.spark, settings)
        return clone

    def in_even_splits(self, table: str, days: Days = ALL_DAYS) -> Warehouse:
        """Return a copy that reads the table's ``days`` in input splits sized for ``repartition_and_sort``."""
        folders = (
            Location(self.spark, f"{self.path(table)}/dt={day}")
            for day in self.stored_days(table, days)
        )
        split_bytes = sum(folder.size() for folder in folders) // _compute_task_count(
            self.spark, self.read(table, days).count()
        )
        return self.with_settings(
            {
                "spark.sql.files.maxPartitionBytes": str(
                    max(split_bytes, MIN_SPLIT_BYTES)
                )
            }
        )

    def path(self, table: str) -> str:
        layer, name = table.split("/")
        return f"{self.folder}/layer={layer}/name={name}"

    def has(self, table: str) -> bool:
        return bool(self._schema_file(table).read_text())

    def tables(self) -> list[str]:
        """List the tables that have been written."""
        return [
            table
            for layer in LAYERS
            for table in self._folders_in(layer)
            if self.has(table)
        ]

    def schema(self, table: str) -> StructType:
        """Return the table's stored schema."""
        schema_json = self._schema_file(table).read_text()
        if not schema_json:
            raise FileNotFoundError(
                f"the table {table} has not been written to {self.folder}"
            )
        return StructType.fromJson(json.loads(schema_json))

    def keep_schema(self, table: str, schema: StructType) -> None:
        schema_file = self._schema_file(table)
        schema_json = schema.toNullable().json()
        with self._schema_lock:
            if schema_file.read_text() != schema_json:
                schema_file.write_text(schema_json)

    def deliveries(self, table: str) -> DeliveryLog:
        return DeliveryLog(self.spark, f"{self.folder}/_deliveries/{table}")

    def stored_days(self, table: str, days: Days = ALL_DAYS) -> list[str]:
        """List the days within ``days`` for which the table has a partition folder."""
        names = Location(self.spark, self.path(table)).names()
        partition_days = (
            name.removeprefix("dt=") for name in names if name.startswith("dt=")
        )
        return [day for day in partition_days if day in days]

    def days_of(self, feed: Feed) -> list[str]:
        return self.stored_days(get_clean_table_name(feed))

    def read(self, table: str, days: Days = ALL_DAYS) -> DataFrame:
        """Read the given days of a table without listing the files in other partitions."""
        schema = self.schema(table)
        path = self.path(table)
        folders = [path]
        if days != ALL_DAYS and "dt" in schema.names:
            folders = [f"{path}/dt={day}" for day in self.stored_days(table, days)]
        df = self.spark.read.schema(schema).option("basePath", path).parquet(*folders)
        return decode_tenant_names(df if df.columns == schema.names else df.to(schema))

    def records(self, feed: Feed, days: Days = ALL_DAYS) -> DataFrame:
        """Read a feed's records from its clean table."""
        return self.read(get_clean_table_name(feed), days).drop("delivery", "increment")

    def arrivals(self, feed: Feed, days: Days = ALL_DAYS) -> DataFrame:
        """Return ``records`` with an ``arrival`` sort key. Delivery comes first, as line numbers restart in each one."""
        arrival_expr = f"decimal(delivery) * {2**64} + line_id AS arrival"
        return (
            self.read(get_clean_table_name(feed), days)
            .selectExpr("*", arrival_expr)
            .drop("delivery", "increment")
        )

    def rejects(self, layer: str = "clean") -> DataFrame:
        """Return ``feed``, ``delivery``, ``line_id``, ``reason`` and ``line`` for a layer's quarantined rows.

        The lines are unmasked, so the quarantine folder needs the same access controls as the landing folder.
        """
        folders = [
            self.path(table)
            for table in self._folders_in(QUARANTINE)
            if table.startswith(f"{QUARANTINE}/{layer}.")
        ]
        reader = self.spark.read.schema("line_id bigint, reason string, line string")
        path_pattern = rf".*/name={layer}\.(\w+)\.(\w+)\."
        return reader.parquet(*folders, recursiveFileLookup=True).select(
            regexp_extract("_metadata.file_path", path_pattern, 1).alias("feed"),
            regexp_extract("_metadata.file_path", path_pattern, 2).alias("delivery"),
            "*",
        )

    def replace_partitions(
        self, table: str, df: DataFrame, regroup: bool = True
    ) -> None:
        """Overwrite the partitions present in ``df``, leaving all other partitions untouched.

        ``regroup`` rebalances the data so each partition has few files and large ones are split across tasks.
        Disable it if the input is already clustered by partition.
        """
        encoded_df = encode_tenant_names(df)
        self._write(
            encoded_df,
            self.path(table),
            get_partition_columns(encoded_df.schema),
            "dynamic",
            regroup,
        )
        self.keep_schema(table, encoded_df.schema)

    def replace_days(
        self,
        table: str,
        df: DataFrame,
        days: Days,
        get_input_days: Callable[[], Collection[str]] | None = None,
        regroup: bool = True,
        recompute: Callable[[Days], DataFrame] | None = None,
    ) -> None:
        """Overwrite the given ``days`` with a job's output.

        Each of these days present in the job's input is fully overwritten, removing tenants that no longer
        have rows. ``get_input_days`` is called only if stale partitions remain after the dynamic overwrite;
        if omitted, the input is assumed to cover all of ``days``. Days with stale partitions are written
        again. Pass ``recompute`` if recomputing a single day is cheaper than filtering ``df``.
        """
        df, path = days.restrict(df), self.path(table)
        previous_files = {
            day: self._samples(Location(self.spark, f"{path}/dt={day}").matches("dn=*"))
            for day in self.stored_days(table, days)
        }
        self.replace_partitions(table, df, regroup)
        stale_days = {
            day
            for day, files in previous_files.items()
            if any(file.exists() for file in files)
        }
        for day in (
            stale_days.intersection(get_input_days())
            if stale_days and get_input_days
            else stale_days
        ):
            day_df = (
                recompute(Days.one(day)) if recompute else Days.one(day).restrict(df)
            )
            self._write(
                encode_tenant_names(day_df.drop("dt")),
                f"{path}/dt={day}",
                ["dn"],
                "static",
                regroup,
            )

    def store_delivery(
        self,
        feed: Feed,
        entry: DeliveryLogEntry,
        parsed_df: DataFrame,
        tracker: PartitionTracker | None,
        regroup: bool = True,
    ) -> None:
        """Write the valid rows of ``parsed_df`` to the feed's clean table and the rejected rows to quarantine.

        Layer and table folders use partition-style names, so one write populates both without reading
        the feed twice or caching it. Valid rows overwrite the partitions they belong to, and rejected
        rows overwrite earlier rejects from the same delivery.
        """
        encoded_df = encode_tenant_names(parsed_df)
        self._write_lots(
            feed, self._lot("clean", feed, entry), encoded_df, tracker, regroup
        )
        self.keep_schema(get_clean_table_name(feed), filter_accepted(encoded_df).schema)

    def store_rejects(
        self,
        feed: Feed,
        entry: DeliveryLogEntry,
        parsed_df: DataFrame,
        layer: str = "clean",
    ) -> None:
        """Quarantine rejected rows as ``store_delivery`` does, without writing the valid rows."""
        self._write(
            filter_rejected(parsed_df),
            self.path(f"{QUARANTINE}/{self._lot(layer, feed, entry)}"),
            [],
            "static",
            True,
        )

    def _folders_in(self, layer: str) -> list[str]:
        names = Location(self.spark, f"{self.folder}/layer={layer}").names()
        return [f"{layer}/{name.removeprefix('name=')}" for name in names]

    @staticmethod
    def _lot(layer: str, feed: Feed, entry: DeliveryLogEntry) -> str:
        return f"{layer}.{feed.name}.{entry.source}.{entry.number}"

    def _write_lots(
        self,
        feed: Feed,
        quarantine_name: str,
        parsed_df: DataFrame,
        tracker: PartitionTracker | None,
        regroup: bool,
    ) -> None:
        quarantine_path = self.path(f"{QUARANTINE}/{quarantine_name}")
        is_valid = col("reason").isNull()
        previous_reject_files = self._samples([quarantine_path])
        partition_exprs = {
            "layer": when(is_valid, "clean").otherwise(QUARANTINE),
            "name": when(is_valid, feed.name).otherwise(quarantine_name),
            **{
                name: when(is_valid, col(name))
                for name in get_partition_columns(parsed_df.schema)
            },
        }
        routed_df = parsed_df.withColumns(
            {**partition_exprs, "line": when(~is_valid, col("line"))}
        )
        balanced_df = (
            routed_df.hint("rebalance", *partition_exprs) if regroup else routed_df
        )
        tracked_df = tracker.watch(balanced_df) if tracker else balanced_df
        self._write(
            tracked_df,
            self.folder,
            list(partition_exprs),
            "dynamic",
            False,
            **_SMALL_ROW_GROUP_OPTIONS,
        )
        if any(file.exists() for file in previous_reject_files):
            self._write(
                filter_rejected(parsed_df), quarantine_path, [], "static", regroup=True
            )

    def _samples(self, partitions: Sequence[str]) -> list[Location]:
        """Return one data file per partition. If it still exists after a write, that partition got no new rows."""
        files = (
            Location(self.spark, partition).any_data_file() for partition in partitions
        )
        return [Location(self.spark, file) for file in files if file]

    def _write(
        self,
        df: DataFrame,
        path: str,
        partitions: Sequence[str],
        mode: str,
        regroup: bool,
        **options: str,
    ) -> None:
        output_df = df.hint("rebalance", *partitions) if regroup else df
        options |= _get_statistics_write_options(df)
        writer = output_df.write.mode("overwrite").options(
            partitionOverwriteMode=mode, **options
        )
        writer.parquet(
            path, partitionBy=list(partitions) or None, compression=self.compression
        )

    def _schema_file(self, table: str) -> Location:
        return Location(self.spark, f"{self.path(table)}/{_SCHEMA_FILE}")
