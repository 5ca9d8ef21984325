"""Compute the corpus count of the n-grams at every token, without requiring the vocabulary to fit on one machine.

Documents are packed into blocks. Each block sends its distinct n-grams and their local counts as
lookup requests, partitioned by hash range. The receiving tasks sum the counts and respond in request
order, so keys don't need to be shuffled back. An n-gram takes one entry per block regardless of its
frequency, so there are no hot keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from enum import IntEnum
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from chalkhouse.llm.batches import (
    LARGE_ROW_OPTIONS,
    Columns,
    lengths_to_offsets,
    id_col,
    map_groups,
    map_partitions,
    pack_binary,
    run_starts,
    text_col,
    iter_text_slices,
    unpack_binary,
)
from chalkhouse.llm.compact import (
    compress_array,
    from_varints,
    decompress_array,
    to_varints,
)
from chalkhouse.llm.words import hash_cells, ngram_hashes, split_words
from chalkhouse.session import session_setting
from chalkhouse.tables.scratch import materialize

BLOCK_TEXT_BYTES = 8 * 2**20
KEYS_PER_RANGE = 2**19
RANGES_PER_TASK = 4
END_OF_TEXT = np.uint64(2)

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

BLOCK_SCHEMA = "role int, n_docs long, n_tokens long, doc_ids array<long>, bounds binary, ids binary, hashes binary"
LOOKUP_REQUEST_SCHEMA = (
    "block long, role int, key_range int, keys binary, counts binary"
)
LOOKUP_RESPONSE_SCHEMA = "block long, role int, key_range int, n_distinct long, counts binary, retained_counts binary"


class Role(IntEnum):
    """Training documents are ``RETAINED`` or ``DELETED`` (validation). Others are looked up but not counted."""

    RETAINED = 0
    DELETED = 1
    UNCOUNTED = 2


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    role_batches = (
        batch.filter(pc.equal(batch["role"], role.value))
        for batch in batches
        for role in Role
    )
    for chunk in iter_text_slices(role_batches, BLOCK_TEXT_BYTES):
        words = split_words(chunk["text"])
        hashes = np.append(hash_cells(words.vocabulary), END_OF_TEXT)
        ids = np.insert(words.ids, words.bounds[1:], len(words.vocabulary))
        offsets = words.bounds + np.arange(len(chunk) + 1)
        sizes = [len(chunk)], [len(ids)]
        yield chunk["role"][:1], *sizes, [chunk["doc_id"].to_pylist()], pack_binary(
            offsets
        ), [compress_array(ids)], pack_binary(hashes)


def _hash_block_ngrams(block: pa.RecordBatch | pa.Table, order: int) -> np.ndarray:
    word_hashes = unpack_binary(block["hashes"], np.uint64)[0][
        decompress_array(block["ids"][0].as_py(), np.int32)
    ]
    return ngram_hashes(word_hashes, unpack_binary(block["bounds"], np.int64)[0], order)


def _build_lookup_requests(
    order: int, n_ranges: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for block in (
        batch.slice(row, 1) for batch in batches for row in range(len(batch))
    ):
        keys, counts = np.unique(_hash_block_ngrams(block, order), return_counts=True)
        if block["role"][0].as_py() == Role.UNCOUNTED:
            counts[:] = 0
        key_ranges = ((keys >> 32) * n_ranges >> 32).astype(np.int64)
        starts = run_starts(key_ranges)
        offsets = np.append(starts, len(keys))
        metadata = block.select(["block", "role"]).take(np.zeros_like(starts))
        yield *metadata.columns, key_ranges[starts], pack_binary(
            keys, offsets
        ), to_varints(counts, offsets)


def _answers(questions: pa.Table) -> Columns:
    keys, offsets = unpack_binary(questions["keys"], np.uint64)
    counts = from_varints(questions["counts"])
    key_ids = np.unique(keys, return_inverse=True)[1]
    totals = np.bincount(key_ids, counts)

    is_deleted = questions["role"].to_numpy() == Role.DELETED
    deleted_mask = np.repeat(is_deleted, np.diff(offsets))
    retained = totals - np.bincount(
        key_ids[deleted_mask], counts[deleted_mask], len(totals)
    )

    n_distinct = np.zeros(len(questions), np.int64)
    n_distinct[0] = np.count_nonzero(totals)
    return (
        *questions.select(["block", "role", "key_range"])
        .combine_chunks()
        .to_batches()[0]
        .columns,
        n_distinct,
        to_varints(totals.astype(np.int64)[key_ids], offsets),
        to_varints(
            retained.astype(np.int64)[key_ids[deleted_mask]],
            lengths_to_offsets(np.diff(offsets) * is_deleted),
        ),
    )


class CountedBlock:
    """A block of documents with the same role, and their n-gram counts. Each text ends with an end token."""

    def __init__(self, rows: pa.Table) -> None:
        self._rows = rows
        self._block = rows.filter(pc.is_null(rows["order"]))
        self.role = Role(self._block["role"][0].as_py())
        self.doc_ids = self._block["doc_ids"][0].values
        self.bounds = unpack_binary(self._block["bounds"], np.int64)[0]

    def counts(self, order: int, retained_only: bool = False) -> np.ndarray:
        """Return the training count of the n-gram ending at each token. Only deleted blocks have retained counts."""
        responses = self._rows.filter(pc.equal(self._rows["order"], order)).sort_by(
            "key_range"
        )
        counts = from_varints(
            responses["retained_counts" if retained_only else "counts"]
        )
        return counts[
            np.unique(_hash_block_ngrams(self._block, order), return_inverse=True)[1]
        ]


class NgramCounts:
    """All n-gram counts up to ``order``, materialized per document block for lookup."""

    def __init__(self, docs: DataFrame, role: Column, order: int) -> None:
        blocks = map_partitions(
            docs.select(id_col(), role.alias("role"), text_col()), _blocks, BLOCK_SCHEMA
        )
        self._blocks = materialize(
            blocks.withColumn("block", monotonically_increasing_id()), LARGE_ROW_OPTIONS
        )
        role_totals = (
            self._blocks.groupBy("role")
            .agg(F.sum("n_docs"), F.sum("n_tokens"))
            .collect()
        )
        self.n_docs = dict.fromkeys(Role, 0) | {
            Role(role): n_docs for role, n_docs, _ in role_totals
        }
        self.n_tokens = dict.fromkeys(Role, 0) | {
            Role(role): n_tokens for role, _, n_tokens in role_totals
        }
        self._answers = {n: self._count(n) for n in range(order, 0, -1)}
        self.vocabulary_size = self._answers[1].agg(F.sum("n_distinct")).first()[0] or 0

    def _count(self, order: int) -> DataFrame:
        spark = self._blocks.sparkSession
        n_ranges = 1 + sum(self.n_tokens.values()) // KEYS_PER_RANGE
        requests = map_partitions(
            self._blocks.drop("doc_ids"),
            partial(_build_lookup_requests, order, n_ranges),
            LOOKUP_REQUEST_SCHEMA,
        )
        # The ranges are equal in size, so assign them round-robin instead of hash partitioning.
        n_tasks = min(
            n_ranges,
            max(n_ranges // RANGES_PER_TASK, spark.sparkContext.defaultParallelism),
        )
        responses = map_groups(
            requests.repartitionById(n_tasks, "key_range"),
            ["key_range"],
            _answers,
            LOOKUP_RESPONSE_SCHEMA,
        )
        # Requests are by far the largest data, so clean up each order's shuffle files before starting the next.
        with session_setting(spark, SHUFFLE_CLEANUP_SETTING, "true"):
            return materialize(
                responses.withColumn("order", lit(order)), LARGE_ROW_OPTIONS
            )

    def map_blocks(
        self,
        func: Callable[[CountedBlock], Columns],
        schema: str,
        role: Role | None = None,
    ) -> DataFrame:
        """Apply ``func`` to every block, or only to blocks with the given role."""
        rows = self._blocks
        for responses in self._answers.values():
            rows = rows.unionByName(responses, allowMissingColumns=True)
        if role is not None:
            rows = rows.filter(col("role") == role.value)
        return map_groups(
            rows.repartitionByRange("block"),
            ["block"],
            lambda group: func(CountedBlock(group)),
            schema,
        )
