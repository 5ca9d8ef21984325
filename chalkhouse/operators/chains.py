"""Resolve parent chains to their roots by pointer jumping, in O(log n) joins for a longest chain of length n."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, least, lit, struct, when

from chalkhouse.operators.joins import Lookup
from chalkhouse.tables.scratch import (
    materialize,
    materialize_with_metrics,
    drop_materialized,
)


def find_chain_roots(links: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Return the ``root`` of each ``node``, and whether that root is part of a cycle (``has_cycle``).

    ``links`` has one row per ``group_keys`` and ``node``. A chain ends at a node whose ``parent`` is
    null or unknown. If a chain enters a cycle, its root is the cycle's minimum node.

    Each unresolved node tracks its nth ancestor (``ahead``) and the minimum node on the path to it
    (``least``), and each iteration doubles n. A node is resolved once that ancestor is. It is also
    resolved when both have the same minimum: the path has then visited that node twice, so it has
    traversed a full cycle without finding a smaller one.
    """
    group_keys = list(group_keys)
    links = materialize(links)
    known_nodes = links.select(
        *group_keys, col("node").alias("parent"), lit(True).alias("has_parent")
    )
    target_lookup = _build_target_lookup(links, known_nodes, [*group_keys, "parent"])
    paths = target_lookup.attach_to(links).select(
        *group_keys,
        "node",
        col("parent").alias("ahead"),
        col("node").alias("least"),
        when(col("has_parent").isNull(), col("node")).alias("root"),
        lit(False).alias("has_cycle"),
    )
    current_df = links
    while True:
        previous_df = current_df
        current_df, metrics = materialize_with_metrics(
            paths, open=count_if(col("root").isNull())
        )
        drop_materialized(previous_df, target_lookup.rows)
        if not metrics["open"]:
            return current_df.select(*group_keys, "node", "root", "has_cycle")
        unresolved_paths = current_df.filter(col("root").isNull())
        ancestor_paths = current_df.select(
            *group_keys,
            col("node").alias("ahead"),
            struct("ahead", "least", "root", "has_cycle").alias("onward"),
        )
        target_lookup = _build_target_lookup(
            unresolved_paths, ancestor_paths, [*group_keys, "ahead"]
        )
        extended_paths = _jump_pointers(
            target_lookup.attach_to(unresolved_paths, "inner"), group_keys
        )
        paths = current_df.filter(col("root").isNotNull()).unionByName(extended_paths)


def _build_target_lookup(
    pointers: DataFrame, nodes: DataFrame, keys: list[str]
) -> Lookup:
    """Build a lookup of referenced nodes. Many pointers can share a target, so the join is broadcast or salted."""
    return Lookup(nodes.join(pointers.select(*keys).distinct(), keys, "semi"), keys)


def _jump_pointers(paths: DataFrame, group_keys: list[str]) -> DataFrame:
    """Extend each path with its ancestor's path (``onward``)."""
    closes_cycle = col("least") == col("onward.least")
    return paths.select(
        *group_keys,
        "node",
        col("onward.ahead").alias("ahead"),
        least("least", "onward.least").alias("least"),
        coalesce("onward.root", when(closes_cycle, col("least"))).alias("root"),
        (col("onward.has_cycle") | closes_cycle).alias("has_cycle"),
    )
