"""Bucketed, sorted catalog tables that can be joined on the bucket key without a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from chalkhouse.days import ALL_DAYS, Days
from chalkhouse.tables.catalog import register_external_table
from chalkhouse.tables.deliveries import PartitionTracker
from chalkhouse.tables.files import Location
from chalkhouse.tables.tenants import encode_tenant_names, decode_tenant_names
from chalkhouse.tables.warehouse import Warehouse, get_partition_columns

BUCKETED_LAYER = "bucketed"


class BucketedTable:
    """A warehouse table, partitioned by day and tenant, and bucketed and sorted by ``key``.

    Spark reads bucketing metadata only from its catalog, so the table is registered there on first
    use in a session. The bucket count is part of the folder name, so files written with one count
    are never read with another.
    """

    def __init__(self, warehouse: Warehouse, name: str, key: str, buckets: int) -> None:
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.key = key
        self.buckets = buckets
        self.table = f"{BUCKETED_LAYER}/{name}_by_{key}_{buckets}"
        self.catalog_name = f"{name}_by_{key}_{Location(self.spark, warehouse.path(self.table)).short_name}"

    def replace_partitions(
        self, df: DataFrame, tracker: PartitionTracker | None = None
    ) -> None:
        """Overwrite the partitions present in ``df``. Each bucket is written as one file unless it is very large."""
        encoded_df = encode_tenant_names(df)
        self.warehouse.keep_schema(self.table, encoded_df.schema)
        bucket_id = pmod(F.hash(self.key), lit(self.buckets))
        rebalanced_df = encoded_df.withColumn("bucket", bucket_id).hint(
            "rebalance", *get_partition_columns(encoded_df.schema), "bucket"
        )
        output_df = rebalanced_df.select(*self._stored().columns)
        (tracker.watch(output_df) if tracker else output_df).write.insertInto(
            self.catalog_name, overwrite=True
        )

    def read(self, days: Days = ALL_DAYS) -> DataFrame:
        """Read the rows for the given days, including each row's ``delivery`` number."""
        return decode_tenant_names(days.restrict(self._stored())).drop("increment")

    def _stored(self) -> DataFrame:
        if not self.spark.catalog.tableExists(self.catalog_name):
            schema = self.warehouse.schema(self.table)
            register_external_table(
                self.spark,
                self.catalog_name,
                self.warehouse.path(self.table),
                schema,
                get_partition_columns(schema),
                f"CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {self.buckets} BUCKETS",
                self.warehouse.compression,
            )
        return self.spark.table(self.catalog_name)
