"""As-of (point-in-time) joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, last, struct


def as_of_join(
    df: DataFrame, changes: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Left join each row to the latest change for its key at or before the row's time.

    Uses a union and a forward fill per key, which avoids pairing each row with every change.
    Aggregate both inputs to one row per key and time first to bound the size of each window partition.
    """
    value_cols = [name for name in changes.columns if name not in (*keys, time_col)]
    timeline = df.unionByName(
        changes.select(*keys, time_col, struct(*value_cols).alias("change")),
        allowMissingColumns=True,
    )
    changes_first_window = Window.partitionBy(*keys).orderBy(
        time_col, col("change").isNull()
    )
    fill_window = changes_first_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        timeline.withColumn(
            "in_force", last("change", ignorenulls=True).over(fill_window)
        )
        .filter(col("change").isNull())
        .select(*df.columns, "in_force.*")
    )
