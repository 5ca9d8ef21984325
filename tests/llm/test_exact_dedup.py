"""Tests for exact deduplication against an in-memory reference implementation."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, sha2, unhex

from chalkhouse.llm.bloom import BloomFilter
from chalkhouse.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.helpers import collect_multiset, column, get_query_plan
from tests.llm.corpus import documents, make_edge_case_rows

TEXTS = [
    "a b",
    "ab",
    "a\tb",
    "A b",
    "a b",
    "😀 x",
    "😀\nx",
    *["hot"] * 150,
    *map(str, range(200)),
]
TEXTS += [f"{number} " for number in range(0, 200, 2)]
ROWS = [*make_edge_case_rows(), (None, "a\nb", None, None)]
ROWS += [(doc_id, text, "en", "web") for doc_id, text in enumerate(TEXTS, 100)]


def compute_expected_duplicates() -> Counter:
    groups = defaultdict(list)
    for doc_id, text, *_ in ROWS:
        digest = hashlib.sha256(b"".join((text or "").encode().split())).hexdigest()
        groups[digest].append((-len(text or ""), doc_id is None, doc_id))
    return Counter(
        (row[-1], min(group)[-1], len(group), row == min(group), digest)
        for digest, group in groups.items()
        for row in group
    )


@pytest.mark.parametrize("filter_bytes", [2**20, 8], ids=["roomy", "saturated"])
def test_duplicate_groups_are_exact_at_any_bloom_filter_size(spark, filter_bytes):
    assert (
        collect_multiset(find_exact_duplicates(documents(spark, ROWS), filter_bytes))
        == compute_expected_duplicates()
    )


def test_dedup_keeps_one_intact_row_per_group_without_broadcasts(spark, no_broadcasts):
    docs = documents(spark, ROWS)
    deduplicated = drop_exact_duplicates(docs).toArrow()
    assert deduplicated.column_names == docs.columns
    assert Counter(column(deduplicated, "doc_id")) == Counter(
        row[0] for row in compute_expected_duplicates() if row[3]
    )
    assert collect_multiset(deduplicated) <= collect_multiset(docs)


def test_dedup_with_few_duplicates_does_not_shuffle_text(spark):
    deduplicated = drop_exact_duplicates(documents(spark, ["a b", "ab", "a  b", "c"]))
    assert "hashpartitioning" not in get_query_plan(deduplicated)
    assert sorted(column(deduplicated, "doc_id")) == [2, 3]


@pytest.mark.parametrize(
    "filter_bytes", [2**20, 3000], ids=["roomy", "under_half_a_bit_per_row"]
)
def test_bloom_filter_matches_all_duplicates_with_few_false_positives(
    spark, filter_bytes
):
    ids_df = spark.range(0, 60_000, numPartitions=3).union(
        spark.range(0, 60_000, 60, numPartitions=2)
    )
    hashed_df = ids_df.withColumn("digest", unhex(sha2(col("id").cast("string"), 256)))
    candidate_ids = column(
        BloomFilter.of_repeats(hashed_df, ["digest"], filter_bytes).split(hashed_df)[1],
        "id",
    )
    assert sum(row_id % 60 == 0 for row_id in candidate_ids) == 2000
    assert len(candidate_ids) < 2000 + 0.01 * 60_000


def test_handles_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()
