"""Sorted string aggregation for large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    lit,
    repeat,
    sort_array,
    struct,
    substring,
)

PREFIX_LENGTH = 3


def _concat_in_order(order_by: str) -> Column:
    return array_join(sort_array(collect_list(struct(order_by, "piece")))["piece"], ",")


def sorted_id_list(
    df: DataFrame, keys: Sequence[str], id_col: str, output_col: str, repeats: Column
) -> DataFrame:
    """Return each group's IDs as a lexically sorted, comma-separated list, with each row's ID ``repeats`` times.

    No task sorts a whole group. A single shuffle partitions the IDs by prefix, and they are counted,
    sorted and concatenated within each partition. The final aggregation only concatenates these partial
    lists, of which there are at most about a thousand per group. The full list is a single value, which
    Spark limits to 2 GB.
    """
    id_text = col(id_col).cast("string")
    prefix = substring(id_text, 1, PREFIX_LENGTH).alias("section")
    partitioned = df.select(
        *keys, prefix, id_col, repeats.alias("repeats")
    ).repartition(*keys, "section")
    id_counts = partitioned.groupBy(*keys, "section", id_col).agg(
        F.sum("repeats").alias("repeats")
    )
    repeated_ids = id_counts.select(
        *keys,
        id_text.alias("id_text"),
        "section",
        concat(
            id_text, repeat(concat(lit(","), id_text), col("repeats").cast("int") - 1)
        ).alias("piece"),
    )
    partial_lists = repeated_ids.groupBy(*keys, "section").agg(
        _concat_in_order("id_text").alias("piece")
    )
    return partial_lists.groupBy(*keys).agg(
        _concat_in_order("section").alias(output_col)
    )
