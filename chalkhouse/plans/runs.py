"""Shared setup for the self-contained queries in every domain."""

from __future__ import annotations

from pyspark.sql import SparkSession

from chalkhouse.sources.landing import Landing
from chalkhouse.tables.scratch import new_scratch_path
from chalkhouse.tables.warehouse import Warehouse


def create_run(spark: SparkSession, folder: str) -> tuple[Landing, Warehouse]:
    """Return a landing source for ``folder`` and an empty warehouse in the shared scratch folder."""
    return Landing(spark, folder), Warehouse(
        spark, new_scratch_path(spark, "warehouse")
    )
