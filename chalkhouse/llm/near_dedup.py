"""Near-duplicate detection with MinHash and an LSH forest.

1. Documents with identical shingle sets are deduplicated, so exact duplicates add no work.
2. The forest generates candidates from each document's longest-common-prefix neighbours. The deepest
   matches are verified on the full sets, which already connects nearly all of a cluster of any size.
3. Regions that still contain several components are resolved exactly by ``set_links``, so checking
   the deepest matches first loses no recall, and region size is never capped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bool_and,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    greatest,
    least,
    min_by,
    monotonically_increasing_id,
    row_number,
    size,
    when,
    xxhash64,
)

from chalkhouse.llm.components import connected_components, relabel_nodes
from chalkhouse.llm.lsh_forest import Forest
from chalkhouse.llm.selection import join_by_id
from chalkhouse.llm.set_links import (
    MaterializeFn,
    merge_components,
    meets_jaccard_threshold,
)
from chalkhouse.llm.shingles import shingle_documents, compute_sketches
from chalkhouse.operators.joins import Lookup
from chalkhouse.tables.scratch import materialize, passing_tables, drop_materialized

NEIGHBOURS_CHECKED_FIRST = 3


def _filter_by_shared_regions(
    assignments: DataFrame, column: str, forest: Forest, persist: MaterializeFn
) -> DataFrame:
    """Return the ids of documents that share a region with another ``column`` value in at least ``min_trees`` trees."""
    regions = (
        assignments.groupBy("region")
        .agg((F.min(column) != F.max(column)).alias("mixed"))
        .filter("mixed")
    )
    tree_counts = assignments.join(persist(regions), "region").groupBy("doc_id").count()
    return tree_counts.filter(col("count") >= forest.min_trees).select("doc_id")


def _generate_candidate_pairs(assignments: DataFrame) -> DataFrame:
    """Pair each document with its deepest neighbours. It has at most two per tree, so there are no hot keys."""
    both_directions = array(array("doc_id", "neighbour"), array("neighbour", "doc_id"))
    edges = assignments.filter(col("doc_id") != col("neighbour")).select(
        explode(both_directions).alias("ends"), "depth"
    )
    directed = edges.select(
        col("ends")[0].alias("a"), col("ends")[1].alias("b"), "depth"
    ).repartition("a")
    pairs = directed.groupBy("a", "b").agg(F.sum("depth").alias("depth"))
    ranked = pairs.withColumn(
        "rank", row_number().over(Window.partitionBy("a").orderBy(desc("depth"), "b"))
    )
    top_pairs = ranked.filter(col("rank") <= NEIGHBOURS_CHECKED_FIRST)
    return top_pairs.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _verify_candidates(
    candidates: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    for side in "ab":
        candidates = candidates.join(
            shingle_sets.select("doc_id", "shingles").toDF(side, f"{side}_set"), side
        )
    overlap = size(array_intersect("a_set", "b_set")).cast("long").alias("shared")
    pair_stats = candidates.select(
        "a", "b", overlap, (size("a_set") + size("b_set")).cast("long").alias("sizes")
    )
    return pair_stats.filter(
        meets_jaccard_threshold(col("shared"), col("sizes"), percent)
    )


def _build_component_mappings(
    docs: DataFrame, signatures: DataFrame, width: int, percent: int, forest: Forest
) -> list[DataFrame]:
    """Return two label mappings that, applied in order, map each document to its connected component."""
    with passing_tables() as persist:
        assignments = persist(forest.places(signatures))
        candidate_ids = _filter_by_shared_regions(
            assignments, "doc_id", forest, persist
        )
        candidate_docs = join_by_id(
            docs.select("doc_id", "text"), candidate_ids, "inner"
        )
        shingle_sets = persist(
            shingle_documents(candidate_docs.select("row.*"), width).withColumn(
                "member", monotonically_increasing_id()
            )
        )
        components = connected_components(
            _verify_candidates(
                _generate_candidate_pairs(assignments), shingle_sets, percent
            )
        )

        def with_component(df: DataFrame) -> DataFrame:
            return relabel_nodes(
                df.withColumn("component", col("doc_id")), "component", components
            )

        unresolved = persist(
            with_component(
                _filter_by_shared_regions(
                    with_component(assignments), "component", forest, persist
                )
            )
        )
        return [
            components,
            merge_components(shingle_sets.join(unresolved, "doc_id"), percent),
        ]


def find_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80, forest: Forest = Forest()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (its component's smallest id) and ``kept``.

    Two documents are linked if their sets of ``width``-word shingles have a Jaccard similarity of at least
    ``percent``. Every link is verified on the full sets. A text shorter than ``width`` words is one shingle.

    A null, empty or blank text has no shingles and no links. A row with a null ``doc_id`` is never linked; it
    is kept, with a null component. Duplicate rows each get the same result. Different texts with the same
    ``doc_id`` may be linked through that id. Other columns are ignored, and empty input returns no rows.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "shingles need at least one word, and the similarity is a percentage above 0"
        )
    sketches = materialize(
        compute_sketches(docs, width, forest.signature_length, forest.seed)
    )
    valid_sketches = sketches.filter(
        col("doc_id").isNotNull() & (col("n_shingles") > 0)
    )
    distinct_sets = materialize(
        valid_sketches.groupBy("fingerprint").agg(
            F.min("doc_id").alias("doc_id"),
            count("*").alias("copies"),
            first("signature").alias("signature"),
        )
    )
    labelled = distinct_sets.select(
        "fingerprint", "doc_id", "copies", col("doc_id").alias("component")
    )
    component_mappings = _build_component_mappings(
        docs, distinct_sets, width, percent, forest
    )
    for mapping in component_mappings:
        labelled = relabel_nodes(labelled, "component", mapping)
    duplicates = labelled.filter(
        (col("copies") > 1) | (col("component") != col("doc_id"))
    )
    joined = Lookup(
        duplicates.select("fingerprint", "component"), ["fingerprint"]
    ).attach_to(sketches.drop("signature"))
    drop_materialized(distinct_sets, *component_mappings)
    component = when(col("doc_id").isNotNull(), coalesce("component", "doc_id"))
    return joined.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80, forest: Forest = Forest()
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as kept, with all their columns.

    Rows that share a ``doc_id`` count as one document: one of them is returned if all are marked as kept.
    """
    flagged = find_near_duplicates(docs, width, percent, forest).filter(
        col("doc_id").isNotNull()
    )
    id_stats = flagged.groupBy("doc_id").agg(
        bool_and("kept").alias("kept"), count("*").alias("rows")
    )
    with passing_tables() as persist:
        affected_ids = persist(
            id_stats.filter(~col("kept") | (col("rows") > 1)).drop("rows")
        )
        unaffected_rows = join_by_id(docs, affected_ids, "left").filter(
            col("kept").isNull()
        )
        duplicate_id_rows = join_by_id(docs, affected_ids.filter("kept"), "inner")
    deduplicated = duplicate_id_rows.groupBy("key").agg(
        min_by("row", xxhash64("row.text")).alias("row")
    )
    return unaffected_rows.select("row.*").union(deduplicated.select("row.*"))
