"""Broadcast and salted joins for skewed join keys."""

from __future__ import annotations

import copy
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from chalkhouse.days import Days
from chalkhouse.operators.hot_keys import find_hot_keys
from chalkhouse.operators.unions import union_by_name
from chalkhouse.session import parallel_map
from chalkhouse.tables.scratch import materialize_with_metrics

BROADCAST_LIMIT_SETTING = "spark.chalkhouse.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20

STREAM_SALTS = 16
SALT_COLUMNS = 3

_VARIABLE_LENGTH_TYPES = StringType | BinaryType | ArrayType | MapType | StructType


def _deterministic_salt(
    df: DataFrame, keys: Sequence[str], num_salts: Column
) -> Column:
    """Return a salt in ``[0, num_salts)`` that is stable across task retries.

    The input partition ID spreads a key's rows, and a few fixed-width columns spread those within a
    partition. Neither is random or depends on row order, and wide columns can still be pruned.
    """
    fixed_width_cols = [
        field.name
        for field in df.schema
        if not isinstance(field.dataType, _VARIABLE_LENGTH_TYPES)
    ]
    non_key_cols = [name for name in fixed_width_cols if name not in keys]
    return pmod(F.hash(*non_key_cols[:SALT_COLUMNS], spark_partition_id()), num_salts)


def _salt_and_replicate(
    df: DataFrame, keys: Sequence[str], salts: DataFrame, side: str, other_side: str
) -> DataFrame:
    """Assign each row a salt for its own side, and replicate it for every salt of the other side."""
    with_salt_counts = df.join(
        broadcast(salts), struct(*keys) == col("hot_key"), "left"
    )
    with_salt_counts = with_salt_counts.fillna(1, ["left_salts", "right_salts"])
    salted = with_salt_counts.withColumn(
        f"{side}_salt", _deterministic_salt(df, keys, col(f"{side}_salts"))
    )
    all_other_salts = sequence(lit(0), col(f"{other_side}_salts") - 1)
    return salted.withColumn(f"{other_side}_salt", explode(all_other_salts)).drop(
        "hot_key"
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    count_on: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner or left join that spreads hot keys across tasks without broadcasting either side.

    A counting pass over the join keys finds the hot keys on both sides. Only those are salted, in
    proportion to their row counts, and only their matching rows are replicated. The result has exactly
    the same rows as ``left.join(right, keys, how)``.

    If ``left`` is expensive to compute, pass a cheaper DataFrame with the same hot keys as ``count_on``.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a salted join is 'inner' or 'left', not {how!r}")
    keys = list(keys)
    right = right.dropna(subset=keys)
    unsalted_join = left.join(right.hint("merge"), keys, how)
    count_inputs = [left if count_on is None else count_on, right]
    left_hot, right_hot = parallel_map(
        left.sparkSession, lambda df: find_hot_keys(df, keys), count_inputs
    )
    grouped_hot_keys = union_by_name(
        left_hot.withColumnRenamed("slices", "left_salts"),
        right_hot.withColumnRenamed("slices", "right_salts"),
    ).groupBy("hot_key")
    salts, metrics = materialize_with_metrics(
        grouped_hot_keys.agg(
            F.max("left_salts").alias("left_salts"),
            F.max("right_salts").alias("right_salts"),
        ),
        keys=count("*"),
    )
    if not metrics["keys"]:
        return unsalted_join

    salted_right = _salt_and_replicate(right, keys, salts, "right", "left").drop(
        "left_salts", "right_salts"
    )
    joined = _salt_and_replicate(left, keys, salts, "left", "right").join(
        salted_right.withColumn("has_partner", lit(True)).hint("merge"),
        [*keys, "left_salt", "right_salt"],
        how,
    )
    # A key that is hot on the right always has matches, so drop the unmatched replicas of its left rows.
    return joined.filter(
        col("has_partner").isNotNull() | (col("right_salts") == 1)
    ).select(*unsalted_join.columns)


def _estimate_bytes_sql(expr: str, dtype: DataType) -> str:
    """Build SQL that estimates a value's size in a broadcast hash table, erring on the large side."""
    if isinstance(dtype, StructType):
        return " + ".join(
            [
                "32L",
                *(
                    _estimate_bytes_sql(f"{expr}.`{field.name}`", field.dataType)
                    for field in dtype
                ),
            ]
        )
    if isinstance(dtype, ArrayType):
        return f"coalesce(aggregate({expr}, 32L, (size, item) -> size + {_estimate_bytes_sql('item', dtype.elementType)}), 16)"
    if isinstance(dtype, MapType):
        expr = f"to_json({expr})"
    return (
        f"16 + coalesce(octet_length({expr}), 0)"
        if isinstance(dtype, StringType | BinaryType | MapType)
        else "16"
    )


def _estimate_row_bytes(df: DataFrame) -> Column:
    return F.expr(
        " + ".join(
            [
                "32L",
                *(
                    _estimate_bytes_sql(f"`{field.name}`", field.dataType)
                    for field in df.schema
                ),
            ]
        )
    )


class Lookup:
    """The smaller side of a join, materialized once with an estimate of its size.

    If it fits the broadcast limit, it is broadcast to avoid shuffling the other side. Otherwise the
    join is salted. Any additional ``metrics`` are computed in the same pass as the size.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], **metrics: Column) -> None:
        self.keys = list(keys)
        self.rows, self.figures = materialize_with_metrics(
            df, size=F.sum(_estimate_row_bytes(df)), **metrics
        )
        self.limit = int(
            df.sparkSession.conf.get(
                BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
            )
        )
        self.fits_broadcast = (self.figures["size"] or 0) <= self.limit

    @cached_property
    def day_sizes(self) -> dict[str, int]:
        """The estimated size in bytes of each daily snapshot."""
        return dict(
            self.rows.groupBy("dt").agg(F.sum(_estimate_row_bytes(self.rows))).collect()
        )

    def of_days(self, days: Days) -> Lookup:
        """Return a lookup filtered to ``days``, which may fit the broadcast limit even if the full one doesn't."""
        subset = copy.copy(self)
        subset.rows = days.restrict(self.rows)
        if not self.fits_broadcast:
            subset.day_sizes = {
                day: size for day, size in self.day_sizes.items() if day in days
            }
            subset.fits_broadcast = sum(subset.day_sizes.values()) <= self.limit
        return subset

    def attach_to(
        self, facts: DataFrame, how: str = "left", count_on: DataFrame | None = None
    ) -> DataFrame:
        """Inner or left join ``facts``, a batch or streaming DataFrame, with this lookup."""
        if self.fits_broadcast:
            return facts.join(broadcast(self.rows), self.keys, how)
        if not facts.isStreaming:
            return salted_join(facts, self.rows, self.keys, how, count_on)
        # A stream's hot keys can't be detected in advance, so salt all keys uniformly.
        replicated = self.rows.withColumn(
            "salt", explode(sequence(lit(0), lit(STREAM_SALTS - 1)))
        )
        salted = facts.withColumn(
            "salt", _deterministic_salt(facts, self.keys, lit(STREAM_SALTS))
        )
        return salted.join(replicated.hint("merge"), [*self.keys, "salt"], how).drop(
            "salt"
        )


def plan_broadcast_ranges(lookups: Sequence[Lookup], days: Days) -> list[Days]:
    """Split ``days`` into ranges whose daily snapshots fit the broadcast limit. An oversized day gets its own range."""
    oversized = [lookup for lookup in lookups if not lookup.fits_broadcast]
    range_starts, totals = [], [0] * len(oversized)
    for day in sorted({day for lookup in oversized for day in lookup.day_sizes}):
        sizes = [lookup.day_sizes.get(day, 0) for lookup in oversized]
        new_totals = [total + size for total, size in zip(totals, sizes)]
        if any(totals) and any(
            size > lookup.limit for size, lookup in zip(new_totals, oversized)
        ):
            range_starts.append(day)
            new_totals = sizes
        totals = new_totals
    return days.cut_before(range_starts)


def join_lookups(
    facts: DataFrame, lookups: Sequence[Lookup], how: str = "left"
) -> DataFrame:
    """Join ``facts`` with several lookups. All join keys must be columns of ``facts``.

    Shuffle joins run first, while the rows are still narrow. Their hot keys are detected on the
    original ``facts``, so no join runs more than once.
    """
    joined = facts
    for lookup in sorted(lookups, key=lambda lookup: lookup.fits_broadcast):
        joined = lookup.attach_to(joined, how, count_on=facts)
    return joined
