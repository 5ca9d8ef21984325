"""Join decisions computed on ids or hashes back to the full documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from chalkhouse.llm.batches import id_col
from chalkhouse.llm.bloom import BloomFilter
from chalkhouse.operators.joins import Lookup
from chalkhouse.operators.unions import union_by_name


def attach_decisions(
    docs: DataFrame, decisions: Lookup, how: str, count_on: DataFrame
) -> DataFrame:
    """Inner- or left-join ``docs`` with decisions that cover a subset of them.

    The decisions are broadcast if they are small enough. Otherwise a Bloom filter of their join keys is
    broadcast, and only documents that may match are shuffled. Hot keys are counted on ``count_on``.
    """
    if decisions.fits_broadcast:
        return decisions.attach_to(docs, how)
    unmatched, candidates = BloomFilter.of_keys(decisions.rows, decisions.keys).split(
        docs
    )
    joined = decisions.attach_to(candidates, how, count_on)
    return joined if how == "inner" else union_by_name(joined, unmatched)


def join_by_id(docs: DataFrame, decisions: DataFrame, how: str) -> DataFrame:
    """Join ``docs`` with at most one decision per id, using a null-safe match on ``doc_id``.

    Each document is wrapped in a ``row`` struct to avoid column name collisions.
    """
    join_key = struct(id_col()).alias("key")
    wrapped = docs.select(join_key, struct("*").alias("row"))
    return attach_decisions(
        wrapped,
        Lookup(decisions.select(join_key, "*").drop("doc_id"), ["key"]),
        how,
        wrapped,
    )
