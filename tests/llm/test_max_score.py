"""Tests for MaxScore top-k retrieval against brute-force search."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from chalkhouse.llm.max_score import InvertedIndex, quantize, top_k
from tests.helpers import create_df, collect_tuples
from tests.llm.corpus import add_conflicting_columns

small_vectors = st.lists(st.sampled_from([0, 0, 0, 1, -1, 2, -7, 30]), max_size=7)


def brute_force_top_k(
    query: list[int], rows: list[tuple[int, list[int]]], k: int
) -> list[tuple[int, int]]:
    scores = [
        (vec_id, sum(a * b for a, b in zip(query, vector))) for vec_id, vector in rows
    ]
    return sorted(scores, key=lambda hit: (-hit[1], hit[0]))[:k]


@settings(max_examples=300, deadline=None, database=None)
@given(
    small_vectors, st.lists(small_vectors, min_size=1, max_size=60), st.integers(1, 4)
)
def test_index_top_k_matches_brute_force(query, vectors, k):
    index = InvertedIndex(
        -np.arange(len(vectors)), pa.array(vectors, pa.list_(pa.int64()))
    )
    candidates = [(-row, vector) for row, vector in enumerate(vectors) if row]
    assert list(
        zip(*index.top(np.array(query, np.int64), k, skipped_id=0))
    ) == brute_force_top_k(query, candidates, k)


def test_non_essential_terms_are_probed_but_not_traversed(monkeypatch):
    vectors = np.random.default_rng(0).integers(-50, 50, (2000, 12))
    index = InvertedIndex(np.arange(2000), pa.array(vectors.tolist()))
    traversed_terms = []
    original_traverse = index._traverse
    monkeypatch.setattr(
        index,
        "_traverse",
        lambda *args: (traversed_terms.extend(args[-1]), original_traverse(*args)),
    )
    query = [100, -100, 90, 80, *[1] * 8]
    assert list(zip(*index.top(np.array(query), 3))) == brute_force_top_k(
        query, list(enumerate(vectors.tolist())), 3
    )
    assert sorted(traversed_terms) == [0, 1, 2, 3]


def test_top_k_is_exact_across_shards_and_query_blocks(spark):
    valid_rows = list(
        enumerate(np.random.default_rng(1).normal(size=(120, 6)).round(1).tolist())
    )
    valid_rows += [
        (200, []),
        (201, [0.5]),
        (202, valid_rows[3][1]),
        valid_rows[4],
        valid_rows[10],
    ]
    invalid_rows = [
        (None, [9.0]),
        (300, None),
        (310, [1.0, None]),
        (320, [math.nan]),
        (330, [-math.inf]),
        (340, [1e30]),
    ]
    embeddings = create_df(
        spark, "vec_id bigint, embedding array<double>", valid_rows + invalid_rows
    )
    vectors = add_conflicting_columns(
        embeddings.withColumn("vector", quantize(col("embedding"), 4))
    )
    queries = vectors.filter("vec_id % 10 = 0").withColumnRenamed("vec_id", "query_id")

    quantized_rows = [
        (vec_id, [math.floor(4 * x) for x in vector]) for vec_id, vector in valid_rows
    ]
    assert sorted(
        collect_tuples(
            top_k(
                queries,
                vectors,
                5,
                skip_own_id=True,
                shard_components=200,
                block_queries=5,
            )
        )
    ) == [
        (query_id, rank, *hit)
        for query_id, query in dict(quantized_rows).items()
        if query_id % 10 == 0
        for rank, hit in enumerate(
            brute_force_top_k(
                query, [row for row in quantized_rows if row[0] != query_id], 5
            ),
            1,
        )
    ]
    assert top_k(queries.limit(1), vectors.limit(2), 5).count() == 2
    assert top_k(queries, vectors.limit(0), 5).isEmpty()
    assert top_k(queries.limit(0), vectors, 5).isEmpty()
