"""Publish warehouse tables to the Spark SQL catalog."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from chalkhouse.days import DAY_AND_TENANT
from chalkhouse.operators.unions import union_by_name
from chalkhouse.plans.members.pay_history import PAY_HISTORY, get_history_table
from chalkhouse.session import parallel_map
from chalkhouse.tables.catalog import register_external_table
from chalkhouse.tables.tenants import decode_tenant_names
from chalkhouse.tables.warehouse import Warehouse, get_partition_columns

# Conventional warehouse layer names: detail (DWD), summary (DWS) and application data (ADS).
DATABASES = {"clean": "dwd", "wide": "dws", "reports": "ads"}

_log = logging.getLogger(__name__)


def qualified_table_name(table: str, prefix: str = "") -> str:
    layer, name = table.split("/")
    return f"{prefix}{DATABASES[layer]}.{name}"


def publish_catalog(warehouse: Warehouse, prefix: str = "") -> list[str]:
    """Register each written table and its current partitions as ``<prefix><database>.<name>``; return the names.

    The tables are external, so dropping one does not delete its files.
    """
    spark = warehouse.spark
    tables = warehouse.tables()
    history = get_history_table(warehouse)
    if spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
        _log.warning(
            "this session's catalog is in memory, so the published tables will vanish with it"
        )

    def publish_table(table: str) -> None:
        schema = warehouse.schema(table)
        register_external_table(
            spark,
            qualified_table_name(table, prefix),
            warehouse.path(table),
            schema,
            get_partition_columns(schema),
        )

    for database in DATABASES.values():
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {prefix}{database}")
    parallel_map(spark, publish_table, tables)
    if folder := history.folder():
        register_external_table(
            spark, qualified_table_name(PAY_HISTORY, prefix), folder, history.schema
        )
        tables.append(PAY_HISTORY)
    return sorted(qualified_table_name(table, prefix) for table in tables)


def count_published_rows(
    spark: SparkSession, tables_by_label: dict[str, str]
) -> DataFrame:
    """Count the rows of the given catalog tables by ``layer``, label (``content``), day and tenant."""

    def read_labeled_table(label: str) -> DataFrame:
        name = qualified_table_name(tables_by_label[label])
        df = decode_tenant_names(spark.table(name))
        partition_cols = (column for column in DAY_AND_TENANT if column in df.columns)
        return df.selectExpr(
            f"'{name.partition('.')[0]}' AS layer",
            f"'{label}' AS content",
            *partition_cols,
        )

    df = union_by_name(*parallel_map(spark, read_labeled_table, tables_by_label))
    return df.groupBy("layer", "content", *DAY_AND_TENANT).agg(
        count("*").alias("row_count")
    )
