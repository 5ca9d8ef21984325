"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from chalkhouse.llm.batches import Columns, map_partitions
from chalkhouse.tables.scratch import (
    materialize,
    materialize_with_metrics,
    passing_tables,
    drop_materialized,
)

EDGES_PER_TASK = 2**20


def local_connected_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an in-memory edge list and, for each, the smallest node id in its component."""
    nodes, endpoints = np.unique([left, right], return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((next_roots := roots[roots]) != roots).any():
            roots = next_roots
        endpoints = roots[endpoints]
    return nodes, nodes[roots]


def _compute_partition_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    if batches := list(batches):
        edges = pa.Table.from_batches(batches)
        yield local_connected_components(edges["a"].to_numpy(), edges["b"].to_numpy())


def relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Map ``column`` from ``node`` to ``component`` using ``labels``, leaving unmatched values unchanged."""
    mapping = labels.select(
        col("node").alias(column), col("component").alias("new_label")
    )
    return (
        df.join(mapping, column, "left")
        .withColumn(column, coalesce("new_label", column))
        .select(*df.columns)
    )


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each node a ``component`` for one round: itself or a neighbour, whichever has the lowest hash."""
    endpoints = edges.select(explode(array("a", "b")).alias("node"), "a", "b")
    min_endpoint = least(
        *(
            struct(xxhash64(column, lit(seed)).alias("draw"), col(column).alias("id"))
            for column in "ab"
        )
    )
    return endpoints.groupBy("node").agg(F.min(min_endpoint)["id"].alias("component"))


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` in the edge list (``a``, ``b``) with the smallest reachable node id as its ``component``.

    Each round contracts nodes that share a leader, removing a constant fraction of them. High-degree nodes
    only cost a partial aggregation and a skewed join that Spark can split. Once at most ``edges_per_task``
    edges remain, a single task resolves them. The result is materialized.
    """
    with passing_tables() as materialize_temp:
        current_edges, metrics = materialize_with_metrics(
            edges.select("a", "b"), edges=count("*")
        )
        leaders_by_round: list[DataFrame] = []
        while metrics["edges"] > edges_per_task:
            leaders_by_round.append(
                leaders := materialize_temp(
                    _select_leaders(current_edges, seed=len(leaders_by_round))
                )
            )
            relabeled = relabel_nodes(
                relabel_nodes(current_edges, "a", leaders), "b", leaders
            ).filter(col("a") != col("b"))
            contracted, previous_edges = (
                relabeled.select(
                    least("a", "b").alias("a"), greatest("a", "b").alias("b")
                ),
                current_edges,
            )
            current_edges, metrics = materialize_with_metrics(
                contracted.distinct(), edges=count("*")
            )
            drop_materialized(previous_edges)

        labels = map_partitions(
            current_edges.coalesce(1),
            _compute_partition_components,
            "node long, component long",
        )
        for leaders in reversed(leaders_by_round):
            labels = materialize_temp(relabel_nodes(leaders, "component", labels))
        if leaders_by_round:
            min_labels = (
                labels.groupBy("component").agg(F.min("node")).toDF("node", "component")
            )
            labels = relabel_nodes(labels, "component", materialize_temp(min_labels))
        result = materialize(labels)
    drop_materialized(current_edges)
    return result
