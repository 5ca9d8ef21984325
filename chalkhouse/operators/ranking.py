"""Ranking and top-N operators that avoid shuffling a whole group to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    min_by,
    posexplode,
    shiftright,
    sort_array,
    struct,
)

POSITION_BLOCK_BITS = 12


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], cols: Sequence[str], order_by: str = "arrival"
) -> DataFrame:
    """Deduplicate by key, keeping ``cols`` from the row with the lowest ``order_by`` value."""
    first_row = min_by(struct(*cols), order_by).alias("first")
    return df.groupBy(*keys).agg(first_row).select(*keys, "first.*")


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit before the shuffle, so each task sends at most ``n`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def top_n_by_dense_rank(
    df: DataFrame, keys: Sequence[str], order_by: Column, n: int, rank_col: str
) -> DataFrame:
    """Return the rows with the first ``n`` distinct values of ``order_by`` in each group, including ties.

    Tied rows are shuffled to the same task. If there may be many ties, rank the distinct values and join them back.
    """
    dense_rank = F.dense_rank().over(Window.partitionBy(*keys).orderBy(order_by))
    return df.withColumn(rank_col, dense_rank).filter(col(rank_col) <= n)


def top_n_by_metric(df: DataFrame, name_col: str, metric_col: str, n: int) -> DataFrame:
    """Return the top ``n`` rows by ``metric_col`` with their rank (``place``), breaking ties by ascending name."""
    top_rows = df.orderBy(desc(metric_col), name_col).limit(n)
    sorted_rows = sort_array(
        collect_list(struct((-col(metric_col)).alias("negated"), name_col, metric_col))
    )
    ranked = top_rows.agg(sorted_rows.alias("best")).select(
        posexplode("best").alias("index", "row")
    )
    return ranked.select(
        (col("index") + 1).alias("place"), f"row.{name_col}", f"row.{metric_col}"
    )


def with_position(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Add each row's zero-based ``position`` in its group. ``order_by`` must be an integer column unique per group.

    Rows are numbered within blocks of ``order_by`` values, so the per-group window only sums block sizes.
    """
    block_keys = [*keys, "block"]
    with_block = df.withColumn("block", shiftright(order_by, POSITION_BLOCK_BITS))
    cumsum = F.sum("count").over(Window.partitionBy(*keys).orderBy("block"))
    offsets = (
        with_block.groupBy(*block_keys)
        .count()
        .select(*block_keys, (cumsum - col("count")).alias("start"))
    )
    local_index = (
        F.row_number().over(Window.partitionBy(*block_keys).orderBy(order_by)) - 1
    )
    return with_block.join(offsets, block_keys).select(
        *df.columns, (col("start") + local_index).alias("position")
    )
