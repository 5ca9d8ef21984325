"""Tests for joining documents to selection results that are too large to broadcast."""

from __future__ import annotations

from collections import Counter

import pytest

from chalkhouse.llm.bloom import BloomFilter
from chalkhouse.llm.selection import join_by_id
from tests.helpers import collect_multiset, column, create_df
from tests.llm.corpus import documents


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_by_id_matches_null_safe_join_without_broadcasts(
    spark, no_broadcasts, how
):
    ids = [*range(400), *[7] * 300, *[None] * 200]
    verdicts = {
        7: "hot",
        None: "nameless",
        999: "unused",
        **dict.fromkeys(range(0, 400, 9), "plain"),
    }
    docs = documents(spark, [(doc_id, "text", None, None) for doc_id in ids])
    joined_df = join_by_id(
        docs, create_df(spark, "doc_id int, verdict string", verdicts.items()), how
    )
    expected = [
        (doc_id, verdicts.get(doc_id))
        for doc_id in ids
        if how == "left" or doc_id in verdicts
    ]
    assert collect_multiset(joined_df.select("row.doc_id", "verdict")) == Counter(
        expected
    )


def test_bloom_filter_matches_all_keys_with_few_false_positives(spark):
    _, candidates_df = BloomFilter.of_keys(spark.range(0, 100_000, 10), ["id"]).split(
        spark.range(100_000)
    )
    membership_counts = Counter(
        row_id % 10 == 0 for row_id in column(candidates_df, "id")
    )
    assert membership_counts[True] == 10_000
    assert membership_counts[False] < 0.002 * 90_000
