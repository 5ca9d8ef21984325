"""Weighted PageRank: the stationary distribution of a random walk on a weighted graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, lit, pmod, when, xxhash64

from chalkhouse.operators.unions import union_by_name
from chalkhouse.tables.scratch import (
    materialize,
    materialize_with_metrics,
    drop_materialized,
)

STEPS_PER_PASS = 6

# A high-degree node's edges are salted into buckets of about this size, so no single task joins all of them.
EDGES_PER_PART = 100_000


def stationary_distribution(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Return each ``node`` with its outgoing weight (``weight_out``) and stationary probability (``share``).

    ``edges`` has one row per ``source`` and ``target``, with a positive ``weight``. With probability
    ``damping`` the walk follows an edge, chosen by weight; otherwise, and from dangling nodes, it
    restarts at a random node. Power iteration runs as joins and aggregations and is materialized after
    each pass of a few iterations. It stops when a pass's relative L1 change is within ``tolerance``.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    edges = materialize(edges)
    ranks, metrics = _stored(
        _build_nodes(edges).selectExpr("*", "1D AS share", "0D AS before")
    )
    transitions = materialize(
        edges.join(ranks, col("source") == col("node")).select(
            "node",
            pmod(xxhash64("target"), "parts").alias("part"),
            "target",
            (damping * col("weight") / col("weight_out")).alias("chance"),
        )
    )
    while metrics["nodes"] and metrics["moved"] > tolerance * metrics["total"]:
        restart_mass = (
            (1 - damping) * metrics["total"] + damping * metrics["stranded"]
        ) / metrics["nodes"]
        previous_ranks = ranks
        ranks, metrics = _stored(
            _run_power_iterations(ranks, transitions, restart_mass)
        )
        drop_materialized(previous_ranks)
    drop_materialized(edges, transitions)
    return ranks.select(
        "node", "weight_out", (col("share") / (metrics["total"] or 1.0)).alias("share")
    )


def _build_nodes(edges: DataFrame) -> DataFrame:
    endpoints = edges.selectExpr(
        "stack(2, source, weight, target, 0L) AS (node, weight)"
    )
    num_buckets = floor(count_if(col("weight") > 0) / EDGES_PER_PART) + 1
    return endpoints.groupBy("node").agg(
        F.sum("weight").alias("weight_out"), num_buckets.alias("parts")
    )


def _stored(ranks: DataFrame) -> tuple[DataFrame, dict[str, float]]:
    return materialize_with_metrics(
        ranks,
        nodes=count("*"),
        total=F.sum("share"),
        stranded=F.sum(when(col("weight_out") == 0, col("share")).otherwise(0.0)),
        moved=F.sum(F.abs(col("share") - col("before"))),
    )


def _run_power_iterations(
    ranks: DataFrame, transitions: DataFrame, restart_mass: float
) -> DataFrame:
    """Run one pass of iterations. Each adds the same ``restart_mass`` to every node, which avoids a global sum.

    A node's restart row also carries its other columns through the aggregation; they are null in contribution rows.
    """
    restarts = ranks.withColumns({"before": col("share"), "share": lit(restart_mass)})
    sum_exprs = [F.sum(name).alias(name) for name in ranks.columns if name != "node"]
    for _ in range(STEPS_PER_PASS):
        salted = ranks.selectExpr(
            "node", "share", "explode(sequence(0L, parts - 1)) AS part"
        )
        contribs = transitions.join(salted, ["node", "part"]).selectExpr(
            "target AS node", "chance * share AS share"
        )
        ranks = union_by_name(restarts, contribs).groupBy("node").agg(*sum_exprs)
    return ranks
