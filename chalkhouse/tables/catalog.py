"""Register Parquet folders in the Spark catalog so they can be queried by name."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from chalkhouse.tables.files import Location

# Table property holding a hash of the DDL. It identifies tables registered here and detects definition changes.
DEFINITION_PROPERTY = "chalkhouse.definition"


def register_external_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType,
    partition_columns: Sequence[str] = (),
    bucket_clause: str = "",
    compression: str = "snappy",
) -> None:
    """Register or refresh the external table ``name`` so it reflects the files currently at ``path``.

    An existing entry with a different location or schema is replaced without deleting its files.
    A table of the same name that was created elsewhere is never modified.
    """
    folder = Location(spark, path)
    escaped_uri = folder.uri.replace("\\", "\\\\").replace("'", "\\'")
    partition_clause = (
        f"PARTITIONED BY ({', '.join(partition_columns)})" if partition_columns else ""
    )
    definition = f"""({schema.toDDL()}) USING parquet
        OPTIONS (partitionOverwriteMode 'dynamic', compression '{compression}')
        {partition_clause} {bucket_clause} LOCATION '{escaped_uri}'"""
    definition_hash = hashlib.sha256(definition.encode()).hexdigest()
    if spark.catalog.tableExists(name):
        existing_hash = dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect()).get(
            DEFINITION_PROPERTY
        )
        if not existing_hash:
            raise ValueError(
                f"the catalog already has a table {name} that isn't from a warehouse"
            )
        spark.sql(
            f"REFRESH TABLE {name}"
            if existing_hash == definition_hash
            else f"DROP TABLE {name}"
        )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} {definition} TBLPROPERTIES ('{DEFINITION_PROPERTY}' = '{definition_hash}')"
    )
    if partition_columns and folder.matches("*=*"):
        spark.sql(f"REPAIR TABLE {name} SYNC PARTITIONS")
