"""Exact top-k search by inner product with MaxScore (Turtle and Flood, 1995).

Each dimension is a term whose postings are the vectors that are nonzero in it. Each shard of the
vectors is an inverted index that is searched with blocks of queries, and the per-shard results are
merged. Queries are never broadcast or collected, so their number can scale with the table.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
)

from chalkhouse.llm.batches import Columns, lengths_to_offsets, map_groups

SHARD_COMPONENTS = 2**20
BLOCK_QUERIES = 2**14
MIN_BLOCK_QUERIES = 2**8
MAX_TASKS = 2**17

# Posting lists that cover most rows are stored as dense arrays, which are smaller and need no binary search.
ALL_ROWS = slice(None)

# The initial threshold comes from fully scoring the top candidates after this fraction of the terms.
TOP_TERMS_FRACTION = 1 / 3
CANDIDATES_PER_RESULT = 8

# The inner product of two vectors below this squared norm fits in 64 bits.
MAX_SQUARED_LENGTH = 9e18


def quantize(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if it is null, not finite or overflows 64 bits."""
    scaled = transform(vector.cast("array<double>"), lambda x: x * scale)
    return transform(scaled, lambda x: when(F.abs(x) < 2.0**63, floor(x)))


class InvertedIndex:
    """Posting lists for a set of vectors, sorted by term and row, with each term's maximum and minimum weight."""

    def __init__(self, ids: np.ndarray, vectors: pa.ListArray) -> None:
        weights = vectors.flatten().to_numpy()
        lengths = pc.list_value_length(vectors).to_numpy()
        rows = np.repeat(np.arange(len(ids)), lengths)
        terms = np.arange(len(weights)) - lengths_to_offsets(lengths)[rows]
        postings = np.flatnonzero(weights)
        postings = postings[np.argsort(terms[postings], kind="stable")]
        self.ids = ids
        self.n_terms = int(lengths.max(initial=0))
        term_offsets = np.searchsorted(terms[postings], np.arange(1, self.n_terms))
        self._rows = np.split(rows[postings], term_offsets)
        self._weights = np.split(weights[postings], term_offsets)
        self._highest = np.array(
            [term_weights.max(initial=0) for term_weights in self._weights]
        )
        self._lowest = np.array(
            [term_weights.min(initial=0) for term_weights in self._weights]
        )
        for term, term_rows in enumerate(self._rows):
            if 2 * len(term_rows) > len(ids):
                dense_weights = np.zeros(len(ids), np.int64)
                dense_weights[term_rows] = self._weights[term]
                self._rows[term], self._weights[term] = ALL_ROWS, dense_weights

    def _traverse(
        self, scores: np.ndarray, query: np.ndarray, terms: np.ndarray
    ) -> None:
        for term in terms:
            scores[self._rows[term]] += query[term] * self._weights[term]

    def _probe(self, term: int, rows: np.ndarray) -> np.ndarray:
        """Look up a term's weights for the given rows by binary search in its posting list."""
        if self._rows[term] is ALL_ROWS:
            return self._weights[term][rows]
        indices = self._rows[term].searchsorted(rows)
        return self._weights[term].take(indices, mode="clip") * (
            self._rows[term].take(indices, mode="clip") == rows
        )

    def top(
        self, query: np.ndarray, k: int, skipped_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` vectors, breaking ties by smaller id."""
        terms = np.flatnonzero(query[: self.n_terms])
        terms = terms[self._highest[terms] != self._lowest[terms]]
        upper_bounds = np.maximum(
            query[terms] * self._highest[terms], query[terms] * self._lowest[terms]
        )
        terms = terms[np.argsort(upper_bounds)]
        # cumulative_bounds[i] is the maximum score contribution of the i terms with the lowest upper bounds.
        cumulative_bounds = [0, *accumulate(np.sort(upper_bounds).tolist())]

        rows = np.flatnonzero(self.ids != skipped_id)
        scores = np.zeros(len(self.ids), np.int64)
        k = min(k, len(rows))
        if not k:
            return rows, rows
        n_deferred = int(len(terms) * (1 - TOP_TERMS_FRACTION))
        self._traverse(scores, query, terms[n_deferred:])
        n_candidates = min(k * CANDIDATES_PER_RESULT, len(rows))
        candidates = rows[np.argpartition(scores[rows], -n_candidates)[-n_candidates:]]
        exact = sum(
            (
                query[term] * self._probe(term, candidates)
                for term in terms[:n_deferred]
            ),
            scores[candidates],
        )
        threshold = int(np.sort(exact)[-k])

        # Non-essential terms have a combined bound below the threshold, so they alone can't put a vector in the top k.
        n_non_essential = min(
            n_deferred, max(0, bisect_left(cumulative_bounds, threshold) - 1)
        )
        self._traverse(scores, query, terms[n_non_essential:n_deferred])
        scores = scores[rows]
        for n_remaining in range(n_non_essential, -1, -1):
            competitive = np.flatnonzero(
                scores >= threshold - cumulative_bounds[n_remaining]
            )
            rows = rows[competitive]
            scores = scores[competitive]
            if n_remaining:
                scores += query[terms[n_remaining - 1]] * self._probe(
                    terms[n_remaining - 1], rows
                )
        top_indices = np.lexsort((self.ids[rows], -scores))[:k]
        return self.ids[rows[top_indices]], scores[top_indices]


def _search(k: int, skip_own_id: bool, rows: pa.Table) -> Columns:
    queries = rows.filter(rows["is_query"])
    shard = rows.filter(pc.invert(rows["is_query"]))
    if not len(queries) or not len(shard):
        return [], [], []
    index = InvertedIndex(shard["id"].to_numpy(), shard["vector"].combine_chunks())
    query_ids = queries["id"].to_numpy()
    results = [
        index.top(vector.values.to_numpy(), k, query_id if skip_own_id else None)
        for query_id, vector in zip(query_ids, queries["vector"])
    ]
    ids, scores = zip(*results)
    return (
        np.repeat(query_ids, list(map(len, ids))),
        np.concatenate(ids),
        np.concatenate(scores),
    )


def _filter_valid_vectors(rows: DataFrame, id_column: str) -> DataFrame:
    vectors = rows.select(
        col(id_column).cast("long").alias("id"), col("vector").cast("array<long>")
    )
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return vectors.filter(col("id").isNotNull() & (squared_norm < MAX_SQUARED_LENGTH))


def _measure_vectors(rows: DataFrame) -> tuple[int, int]:
    """Return the number of vectors and of components, counting each id as one extra component."""
    n_rows, n_components = rows.agg(count("*"), F.sum(size("vector") + 1)).first()
    return n_rows, n_components or 0


def _partition_and_replicate(
    rows: DataFrame, group_col: str, n_groups: int, replica_col: str, n_replicas: int
) -> DataFrame:
    """Hash each row into one of ``n_groups`` groups, and replicate it for each group on the other side."""
    grouped = rows.withColumn(group_col, pmod(F.hash("id", "vector"), lit(n_groups)))
    return grouped.withColumn(
        replica_col, explode(sequence(lit(0), lit(n_replicas - 1)))
    )


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    skip_own_id: bool = False,
    shard_components: int = SHARD_COMPONENTS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    ``queries`` has a ``query_id`` and ``vectors`` a ``vec_id``; both have an integer ``vector``. Ties are broken
    by smaller ``vec_id``. With ``skip_own_id``, a vector with the same id as the query is excluded.

    Rows with a null id, vector or component are dropped, as are vectors whose norm could overflow a score.
    Shorter or empty vectors are treated as zero-padded. Duplicate vectors are ranked once per row; queries
    are deduplicated by id, keeping the smallest vector. Other columns are ignored, and no rows are returned
    if either input is empty.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    queries = _filter_valid_vectors(queries, "query_id")
    vectors = _filter_valid_vectors(vectors, "vec_id")
    (n_queries, query_components), (_, vector_components) = _measure_vectors(
        queries
    ), _measure_vectors(vectors)
    n_shards = math.ceil(max(1, vector_components / shard_components))
    # All vectors are replicated per block, so blocks are as large as memory allows unless that leaves cores idle.
    min_blocks = min(
        vectors.sparkSession.sparkContext.defaultParallelism / n_shards,
        n_queries / MIN_BLOCK_QUERIES,
    )
    n_blocks = math.ceil(
        max(
            1,
            n_queries / block_queries,
            query_components / shard_components,
            min_blocks,
        )
    )
    unique_queries = queries.groupBy("id").agg(F.min("vector").alias("vector"))
    tiles = _partition_and_replicate(
        unique_queries.withColumn("is_query", lit(True)),
        "block",
        n_blocks,
        "shard",
        n_shards,
    ).unionByName(
        _partition_and_replicate(
            vectors.withColumn("is_query", lit(False)),
            "shard",
            n_shards,
            "block",
            n_blocks,
        )
    )
    # A (shard, block) tile is small but compute-heavy, so assign tiles round-robin instead of coalescing by size.
    n_tasks = min(n_shards * n_blocks, MAX_TASKS)
    task = ((col("shard").cast("long") * n_blocks + col("block")) % n_tasks).cast("int")
    tiles = tiles.withColumn("task", task).repartitionById(n_tasks, "task")
    shard_results = map_groups(
        tiles,
        ["task", "shard", "block"],
        partial(_search, k, skip_own_id),
        "query_id long, vec_id long, score long",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return shard_results.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)
