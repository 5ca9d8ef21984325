"""Data profiles for checking feeds against their declared schemas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, expr, when

from chalkhouse.functions.json_lines import with_json_entries
from chalkhouse.operators.unions import union_by_name
from chalkhouse.session import parallel_map
from chalkhouse.sources.feeds import Feed
from chalkhouse.sources.records import RecordSource
from chalkhouse.tables.scratch import materialize


def profile_json_keys(lines: DataFrame) -> DataFrame:
    """Count the objects in which each top-level JSON key is present, null or missing, per ``feed``.

    This exposes schema drift (missing, misspelled and new keys) that a load would silently mask with defaults.
    """
    # Append a null sentinel entry to each object, so the same pass also counts the objects.
    with_sentinel = expr("array_append(entries, NULL)")
    entries = with_json_entries(lines.select("feed", "line"), "line").select(
        "feed", explode(with_sentinel).alias("entry")
    )
    key_counts = materialize(
        entries.groupBy("feed", col("entry.key").alias("json_key")).agg(
            count("*").alias("lines_with_key"),
            count_if(col("entry.value").isNull()).alias("null_values"),
        )
    )
    object_counts = key_counts.filter(col("json_key").isNull()).select(
        "feed", col("lines_with_key").alias("objects")
    )
    return (
        key_counts.filter(col("json_key").isNotNull())
        .join(object_counts, "feed")
        .withColumn("lines_without_key", col("objects") - col("lines_with_key"))
        .drop("objects")
    )


def profile_fields(source: RecordSource, feeds: Sequence[Feed]) -> DataFrame:
    """Return non-null and distinct counts, string min/max and numeric sum per ``feed`` and ``field``."""

    def unpivot_feed(feed: Feed) -> DataFrame:
        stack_args = ", ".join(
            (
                f"'{name}', `{name}`, NULL"
                if field_type == "text"
                else f"'{name}', NULL, CAST(`{name}` AS decimal(20,1))"
            )
            for name, field_type in feed.columns.items()
        )
        return source.records(feed).selectExpr(
            f"'{feed.name}' AS feed",
            f"stack({len(feed.columns)}, {stack_args}) AS (field, text, number)",
        )

    unpivoted = union_by_name(*parallel_map(source.spark, unpivot_feed, feeds))
    value_counts = unpivoted.groupBy("feed", "field", "text", "number").agg(
        count("*").alias("records")
    )
    is_not_null = col("text").isNotNull() | col("number").isNotNull()
    return value_counts.groupBy("feed", "field").agg(
        F.sum(when(is_not_null, col("records")).otherwise(0)).alias("filled"),
        count_if(is_not_null).alias("distinct_values"),
        F.min("text").alias("min_text"),
        F.max("text").alias("max_text"),
        F.sum(col("number") * col("records")).cast("decimal(38,1)").alias("total"),
    )
