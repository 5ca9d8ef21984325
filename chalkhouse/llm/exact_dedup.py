"""Exact deduplication by two-pass Bloom filtering.

Texts are duplicates if they are identical after removing ASCII whitespace. Each group keeps the text
with the most code points, breaking ties by the smallest ``doc_id``.

The first pass builds a Bloom filter of possibly duplicated hashes. In the second, rows that miss the
filter pass straight through. Only the candidates are grouped, with partial aggregation, and joined back
to their group with a size-checked broadcast or a salted join, so large duplicate groups don't cause skew.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    length,
    lit,
    lower,
    min_by,
    replace,
    sha2,
    struct,
    unhex,
)

from chalkhouse.llm.batches import id_col, text_col
from chalkhouse.llm.bloom import MAX_FILTER_BYTES, BloomFilter
from chalkhouse.llm.selection import attach_decisions
from chalkhouse.llm.words import WHITE_SPACE
from chalkhouse.operators.joins import Lookup
from chalkhouse.operators.unions import union_by_name
from chalkhouse.tables.scratch import materialize, drop_materialized


def _hash_documents(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    normalized_text = reduce(
        lambda text, space: replace(text, lit(space)), WHITE_SPACE, text_col()
    )
    return docs.select(
        id_col(),
        length(text_col()).alias("n_chars"),
        unhex(sha2(normalized_text, 256)).alias("digest"),
        *extra_cols,
    )


def _dedup_priority() -> Column:
    """Build the sort key for a duplicate group. The row with the smallest key is kept."""
    return struct(
        (-col("n_chars")).alias("shortness"),
        col("doc_id").isNull().alias("nameless"),
        "doc_id",
    )


def _find_duplicate_groups(candidates: DataFrame) -> Lookup:
    """Return each duplicated ``digest`` with its smallest sort key (``first``) and whether rows share it (``tied``)."""
    priority_counts = candidates.groupBy(
        "digest", _dedup_priority().alias("precedence")
    ).count()
    groups = priority_counts.groupBy("digest").agg(
        F.min("precedence").alias("first"),
        (min_by("count", "precedence") > 1).alias("tied"),
        F.sum("count").alias("group_size"),
    )
    return Lookup(
        groups.filter(col("group_size") > 1), ["digest"], ties=count_if("tied")
    )


def find_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return each row's ``doc_id``, ``keep_id`` (the retained document), ``group_size``, ``kept`` and ``text_sha256``.

    Null, empty and blank texts are treated as equal. A null ``doc_id`` sorts last in ties. Identical rows each count
    toward ``group_size`` and get the same result. Other columns are ignored, and empty input gives empty output.
    """
    hashed = materialize(_hash_documents(docs))
    unique, candidates = BloomFilter.of_repeats(
        hashed, ["digest"], max_filter_bytes
    ).split(hashed)
    with_groups = union_by_name(
        unique,
        _find_duplicate_groups(candidates).attach_to(candidates, count_on=hashed),
    )
    best_priority = coalesce("first", _dedup_priority())
    return with_groups.select(
        "doc_id",
        best_priority["doc_id"].alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (best_priority == _dedup_priority()).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, with all columns. Identical rows are kept once.

    Texts are rehashed instead of joined by id, so unique texts are never shuffled.
    """
    hashed = materialize(_hash_documents(docs))
    _, candidates = BloomFilter.of_repeats(hashed, ["digest"], max_filter_bytes).split(
        hashed
    )
    groups = _find_duplicate_groups(candidates)
    with_groups = attach_decisions(
        _hash_documents(docs, struct("*").alias("row")), groups, "left", count_on=hashed
    )
    drop_materialized(hashed)
    retained = with_groups.filter(
        coalesce("first", _dedup_priority()) == _dedup_priority()
    )
    if groups.figures["ties"]:
        is_tied = col("tied").eqNullSafe(True)
        retained = union_by_name(
            retained.filter(~is_tied),
            retained.filter(is_tied).dropDuplicates(["digest"]),
        )
    return retained.select("row.*")
