"""An exact set-similarity join that links components containing similar sets.

Prefix filtering (Bayardo, Ma and Srikant, 2007) first groups components into families that cannot link
to each other. This prunes documents that only share a passage, without any pairwise comparison.
The remaining sets in each family are compared in bounded-size tiles by matrix multiplication. Pairs within
the family's largest component (its core) are skipped, so a huge duplicate cluster with only a few other
sets takes linear work.

Aggregates are materialized before being joined back, because Spark cannot otherwise split skewed join keys.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from chalkhouse.llm.batches import Columns, map_groups
from chalkhouse.llm.components import connected_components, local_connected_components
from chalkhouse.tables.scratch import materialize, passing_tables, drop_materialized

# Approximate maximum shingles per block. A document counts as at least MIN_LOAD, which caps documents per block.
BLOCK_LOAD = 2**19
MIN_LOAD = 2**9
MAX_SHRINK_FACTOR = 8
SHINGLES_PER_BATCH = 2**11

TILE_KEYS = ("family", "low", "high")

MaterializeFn = Callable[[DataFrame], DataFrame]


def meets_jaccard_threshold(
    overlap: Column | np.ndarray, size_sum: Column | np.ndarray, percent: int
) -> Column | np.ndarray:
    """Check whether two sets reach the Jaccard threshold, given their intersection size and summed sizes."""
    return 100 * overlap >= percent * (size_sum - overlap)


def _filter_candidate_sets(
    members: DataFrame, percent: int, materialize_fn: MaterializeFn
) -> DataFrame:
    """Return the sets that share enough shingles with other components to possibly link to one.

    ``shingles`` keeps only cross-component shingles. With all shingles ordered by ascending frequency, the first
    one that two similar sets share lies in a short prefix of both; ``prefix`` is its cross-component part.
    """
    postings = members.select(
        "member", "component", "size", explode("shingles").alias("shingle")
    )
    shingle_stats = postings.groupBy("shingle").agg(
        count("*").alias("frequency"),
        (F.min("component") != F.max("component")).alias("contested"),
    )
    grouped = postings.join(
        materialize_fn(shingle_stats.filter("contested")), "shingle"
    ).groupBy("member", "component", "size")
    sets = grouped.agg(
        sort_array(collect_list(struct("frequency", "shingle")))["shingle"].alias(
            "shingles"
        )
    )
    slack = (size("shingles") - expr(f"(size * {percent:d} + 99) div 100")).cast("int")
    return sets.filter(slack >= 0).withColumn(
        "prefix", F.slice("shingles", 1, slack + 1)
    )


def _find_prefix_families(
    candidates: DataFrame, materialize_fn: MaterializeFn
) -> DataFrame:
    """Group components into families connected by shared prefix shingles."""
    postings = candidates.select(
        explode("prefix").alias("shingle"), col("component").alias("a")
    ).distinct()
    min_components = materialize_fn(
        postings.groupBy("shingle").agg(F.min("a").alias("b"))
    )
    return connected_components(
        postings.join(min_components, "shingle")
        .filter(col("a") != col("b"))
        .select("a", "b")
        .distinct()
    )


def _choose_block_load(family_stats: DataFrame, max_load: int) -> float:
    """Choose the block size. Use ``max_load`` to minimise replication, unless it gives fewer full tiles than tasks."""
    pairs = col("outer_load").cast("double") * (
        col("outer_load") / 2 + col("core_load")
    )
    n_tasks = int(family_stats.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    balanced_load = math.sqrt(
        (family_stats.agg(F.sum(pairs)).first()[0] or 0) / n_tasks
    )
    return min(max_load, max(max_load / MAX_SHRINK_FACTOR, balanced_load))


def _replicate_to_tiles(
    candidates: DataFrame,
    families: DataFrame,
    max_load: int,
    materialize_fn: MaterializeFn,
) -> DataFrame:
    """Replicate each set to the tiles (``family``, ``low``, ``high``) that pair its ``block`` with a partner block.

    Non-core sets go in the first blocks, and the family's largest component in the remaining ones.
    """
    load = F.sum(greatest(size("shingles"), lit(MIN_LOAD))).alias("load")
    loads = (
        candidates.groupBy("component")
        .agg(load)
        .join(families.toDF("component", "family"), "component")
    )
    family_stats = materialize_fn(
        loads.groupBy("family").agg(
            F.max(struct("load", "component"))["component"].alias("core"),
            F.max("load").alias("core_load"),
            (F.sum("load") - F.max("load")).alias("outer_load"),
        )
    )
    block_load = _choose_block_load(family_stats, max_load)
    n_outer, n_core = (
        ceil(col(load_col) / block_load) for load_col in ("outer_load", "core_load")
    )
    in_core = col("component") == col("core")
    member_hash = xxhash64("member")
    block = when(in_core, n_outer + pmod(member_hash, n_core)).otherwise(
        pmod(member_hash, n_outer)
    )
    partner_blocks = sequence(
        lit(0), when(in_core, n_outer).otherwise(n_outer + n_core) - 1
    )
    sets = candidates.join(
        materialize_fn(loads.join(family_stats, "family")), "component"
    )
    paired = sets.select(
        "*", block.alias("block"), explode(partner_blocks).alias("partner")
    )
    tile_cols = least("block", "partner").alias("low"), greatest(
        "block", "partner"
    ).alias("high")
    return paired.select("family", *tile_cols, "block", "component", "size", "shingles")


def _intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return the matrix of intersection sizes between each left set and each right set."""
    common = np.intersect1d(left.flatten().to_numpy(), right.flatten().to_numpy())
    incidences = []
    for sets in (left, right):
        columns = pc.index_in(sets.flatten(), pa.array(common)).fill_null(-1).to_numpy()
        order = np.argsort(columns)
        incidences.append(
            (len(sets), pc.list_parent_indices(sets).to_numpy()[order], columns[order])
        )
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(common), SHINGLES_PER_BATCH):
        width = min(SHINGLES_PER_BATCH, len(common) - start)
        matrices = []
        for height, rows, columns in incidences:
            batch_slice = slice(*np.searchsorted(columns, [start, start + width]))
            matrices.append(np.zeros((height, width), np.float32))
            matrices[-1][rows[batch_slice], columns[batch_slice] - start] = 1
        overlaps += (matrices[0] @ matrices[1].T).astype(np.int64)
    return overlaps


def _find_tile_links(percent: int, tile: pa.Table) -> Columns:
    """Return a minimal set of edges connecting the components that are linked by similar sets in the tile."""
    left, right = (
        tile.filter(pc.equal(tile["block"], tile[side])) for side in ("low", "high")
    )
    overlaps = _intersection_sizes(
        left["shingles"].combine_chunks(), right["shingles"].combine_chunks()
    )
    rows, columns = np.nonzero(
        meets_jaccard_threshold(
            overlaps,
            left["size"].to_numpy()[:, None] + right["size"].to_numpy(),
            percent,
        )
    )
    nodes, roots = local_connected_components(
        left["component"].to_numpy()[rows], right["component"].to_numpy()[columns]
    )
    return nodes[nodes != roots], roots[nodes != roots]


def merge_components(
    members: DataFrame, percent: int, block_load: int = BLOCK_LOAD
) -> DataFrame:
    """Map each component that links to another (``node``) to the smallest ``component`` reachable from it.

    ``members`` has one row per set, with a unique ``member`` id, ``component``, ``shingles`` and ``size``.
    The result is materialized.
    """
    with passing_tables() as materialize_fn:
        candidates = materialize_fn(
            _filter_candidate_sets(members, percent, materialize_fn)
        )
        if candidates.isEmpty():
            return materialize(candidates.selectExpr("component AS node", "component"))
        families = _find_prefix_families(candidates, materialize_fn)
        tiles = _replicate_to_tiles(
            candidates, families, block_load, materialize_fn
        ).repartition(*TILE_KEYS)
        drop_materialized(families)
        return connected_components(
            map_groups(
                tiles, TILE_KEYS, partial(_find_tile_links, percent), "a long, b long"
            )
        )
