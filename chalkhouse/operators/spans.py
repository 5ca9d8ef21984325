"""Coverage statistics for overlapping intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    shiftleft,
    shiftright,
    try_sum,
)

from chalkhouse.tables.scratch import materialize

BLOCK_BITS = 16


def span_coverage(
    df: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Return interval count and length per key, both raw (``spans``, ``total``) and merged (``pieces``, ``covered``).

    Keys must be non-null, and intervals must be non-empty integer ranges ``[start, end)``. Adjacent
    intervals are merged. In ascending start order, each interval contributes the part beyond the running
    maximum end. That maximum is computed within blocks of 65,536 distinct starts and carried across
    blocks, so a hot key is spread across tasks.
    """
    keys = list(keys)
    starts = materialize(
        df.groupBy(
            *keys, shiftright(start_col, BLOCK_BITS).alias("block"), start_col
        ).agg(
            F.max(end_col).alias("reach"),
            count("*").alias("spans"),
            try_sum(col(end_col) - col(start_col)).alias("total"),
        )
    )
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = (
        starts.groupBy(*keys, "block")
        .agg(F.max("reach").alias("reach"))
        .select(*keys, "block", F.max("reach").over(preceding_blocks).alias("carried"))
        .filter(col("carried") >= shiftleft("block", BLOCK_BITS))
    )
    preceding_starts = (
        Window.partitionBy(*keys, "block")
        .orderBy(start_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_running_max = starts.join(carryover, [*keys, "block"], "left").withColumn(
        "reached", greatest("carried", F.max("reach").over(preceding_starts))
    )
    return with_running_max.groupBy(*keys).agg(
        F.sum("spans").alias("spans"),
        try_sum("total").alias("total"),
        F.sum(greatest(col("reach") - greatest(start_col, "reached"), lit(0))).alias(
            "covered"
        ),
        count_if(col("reached").isNull() | (col(start_col) > col("reached"))).alias(
            "pieces"
        ),
    )
