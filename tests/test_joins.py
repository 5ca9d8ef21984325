"""Tests for skewed joins: results match a plain join, and hot keys are distributed across tasks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, spark_partition_id

from chalkhouse.operators.hot_keys import find_hot_keys
from chalkhouse.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    Lookup,
    join_lookups,
    salted_join,
)
from chalkhouse.session import session_setting
from tests.helpers import (
    collect_multiset,
    column,
    create_df,
    get_query_plan,
    collect_tuples,
)


def create_keyed_df(spark, value_column: str, key_counts: dict):
    keys = [key for key, count in key_counts.items() for _ in range(count)]
    return create_df(
        spark,
        f"key string, {value_column} bigint",
        [(key, index // 2) for index, key in enumerate(keys)],
    )


def test_find_hot_keys_returns_exact_results(spark):
    df = spark.range(90_000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 9 > 1 THEN id END AS key"
    )
    assert set(
        collect_tuples(
            find_hot_keys(df, ["key"], slices=90).select("hot_key.key", "slices")
        )
    ) == {(-1, 30), (None, 10)}
    assert find_hot_keys(spark.range(90_000), ["id"]).isEmpty()


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_plain_join(spark, how):
    left_df = create_keyed_df(
        spark,
        "a",
        {
            "hot_left": 400,
            "hot_right": 3,
            "both": 150,
            "lonely": 200,
            None: 200,
            "cold": 2,
            "x": 1,
        },
    )
    right_df = create_keyed_df(
        spark,
        "b",
        {
            "hot_left": 2,
            "hot_right": 300,
            "both": 140,
            None: 200,
            "cold": 2,
            "unused": 100,
        },
    )
    assert collect_multiset(
        salted_join(left_df, right_df, ["key"], how)
    ) == collect_multiset(left_df.join(right_df, "key", how))


def test_salted_join_handles_empty_inputs(spark):
    populated_df = create_keyed_df(spark, "a", {"hot": 200})
    empty_df = create_keyed_df(spark, "b", {})
    assert salted_join(populated_df, empty_df, ["key"]).count() == 200
    assert salted_join(empty_df, populated_df, ["key"]).count() == 0
    with pytest.raises(ValueError):
        salted_join(populated_df, empty_df, ["key"], "full")


@pytest.mark.parametrize("hot_side", ["left", "right"])
def test_salted_join_distributes_hot_key_across_partitions(spark, hot_side):
    skewed_df = spark.range(60_000).selectExpr(
        "IF(id % 2 = 0, 0, id) AS key", "id AS a"
    )
    uniform_df = spark.range(60_000).selectExpr("id AS key")
    joined_df = salted_join(
        *((skewed_df, uniform_df) if hot_side == "left" else (uniform_df, skewed_df)),
        ["key"],
    )
    with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
        partition_sizes = column(
            joined_df.groupBy(spark_partition_id()).count(), "count"
        )
    assert max(partition_sizes) < 1.3 * sum(partition_sizes) / 8


def test_salted_join_partitioning_is_independent_of_row_order(spark):
    df = spark.range(6000).selectExpr("id % 2 AS key", "id")
    keys_df = spark.range(2).toDF("key")
    with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
        original_assignments, reordered_assignments = (
            collect_multiset(
                salted_join(left_df, keys_df, ["key"]).select(
                    "id", spark_partition_id()
                )
            )
            for left_df in (df, df.sortWithinPartitions(desc("id")))
        )
    assert original_assignments == reordered_assignments


@pytest.mark.parametrize(
    "value", ["repeat('x', 1000)", "array(struct(array(repeat('x', 1000), NULL)))"]
)
def test_lookup_is_broadcast_only_within_size_limit(spark, value):
    facts_df = spark.range(100)
    lookup_df = spark.range(50).selectExpr("id", f"{value} AS text")
    for limit, strategy in (
        ("100000", "BroadcastHashJoin"),
        ("50000", "SortMergeJoin"),
    ):
        with session_setting(spark, BROADCAST_LIMIT_SETTING, limit):
            joined_df = Lookup(lookup_df, ["id"]).attach_to(facts_df)
        assert strategy in get_query_plan(joined_df)
        assert collect_tuples(joined_df.agg(F.count("id"), F.count("text"))) == [
            (100, 50)
        ]


def test_join_lookups_matches_plain_joins_without_broadcast(spark, no_broadcasts):
    facts_df = spark.range(600).selectExpr("id % 2 AS a", "id % 7 AS b")
    lookup_a_df = spark.range(1).selectExpr("id AS a", "'x' AS x")
    lookup_b_df = spark.range(5).selectExpr("id AS b", "id AS y")
    joined_df = join_lookups(
        facts_df, [Lookup(lookup_a_df, ["a"]), Lookup(lookup_b_df, ["b"])]
    )
    assert collect_multiset(joined_df, "a b x y") == collect_multiset(
        facts_df.join(lookup_a_df, "a", "left").join(lookup_b_df, "b", "left"),
        "a b x y",
    )
