"""Hot key detection for skewed data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, lit, pmod, struct, xxhash64

MIN_SLICES = 1000
MIN_ROWS_PER_SLICE = 64
SLOTS_PER_SLICE = 16


def count_rows_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key's row count (``key_rows``) and the total row count (``all_rows``). Null keys are included."""
    counts = df.groupBy(*keys).agg(count("*").alias("key_rows"))
    return counts.withColumn("all_rows", counts.agg(F.sum("key_rows")).scalar())


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], slices: int | None = None
) -> DataFrame:
    """Return each ``hot_key`` (a struct) larger than one of the input's equal ``slices``, with the slices it needs.

    There are always fewer hot keys than slices, so the result can be broadcast regardless of input
    size. Counting every key would shuffle one row per distinct key. Instead, keys are hashed into a
    fixed number of buckets, which are counted eagerly. The result rescans the input only if some
    buckets are oversized, to get exact counts for their keys.
    """
    slices = slices or max(
        MIN_SLICES, 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    bucketed = df.select(
        struct(*keys).alias("hot_key"),
        pmod(xxhash64(*keys), lit(slices * SLOTS_PER_SLICE)).alias("slot"),
    )
    buckets, sizes = bucketed.groupBy("slot").count().toArrow().to_pydict().values()
    rows_per_slice = max(sum(sizes) / slices, MIN_ROWS_PER_SLICE)
    hot_buckets = ", ".join(
        str(bucket) for bucket, size in zip(buckets, sizes) if size > rows_per_slice
    )
    candidates = bucketed.filter(
        f"slot IN ({hot_buckets})" if hot_buckets else "false"
    ).groupBy("hot_key")
    return candidates.agg(
        ceil(count("*") / rows_per_slice).cast("int").alias("slices")
    ).filter(col("slices") > 1)
