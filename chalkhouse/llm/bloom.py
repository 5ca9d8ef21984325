"""Blocked Bloom filters that prefilter rows so that most of them avoid a shuffle.

A key sets one bit in each of the four lanes of one 64-bit word.

To find duplicate keys, a first-pass filter allocates one word per row and is partitioned into segments,
one per task, so it scales to any size. Tasks build partial filters that track which bits were set (``seen``)
and which were set more than once (``again``); these can be merged in any order. A duplicate key repeats a
bit in every lane, so there are no false negatives. Only words with a repeated bit in every lane are merged
into the broadcast filter, whose size scales with the number of duplicate keys rather than the row count.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, count, lpad, unhex, xxhash64

from chalkhouse.llm.batches import (
    Columns,
    map_partitions,
    pack_binary,
    run_starts,
    unpack_binary,
    with_computed_columns,
)
from chalkhouse.tables.scratch import materialize_with_metrics, drop_materialized

LANES = 4
LANE_BITS = 16
WORD_SPACE_SIZE = 2**48

SEGMENT_WORDS = 2**21
KEYS_PER_SLOT = 2
MAX_FILTER_BYTES = 128 * 2**20

ENTRY_SCHEMA = "word long, bits long"
PARTIAL_FILTER_SCHEMA = "segment int, words binary, seen binary, again binary"


def _hash_keys(keys: Sequence[str]) -> Column:
    return unhex(lpad(F.hex(xxhash64(*keys)), 16, "0")).alias("hash")


def _get_bit_positions(hashes: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bitmask for each hash."""
    remaining = unpack_binary(hashes, np.uint64)[0]
    bits = np.zeros(len(remaining), np.uint64)
    for lane in range(LANES):
        remaining, bit = np.divmod(remaining, LANE_BITS)
        bits |= np.uint64(1) << (lane * LANE_BITS + bit)
    return (remaining % n_words).astype(np.int64), bits


def _build_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        words, bits = _get_bit_positions(batch["hash"], WORD_SPACE_SIZE)
        yield words, bits.view(np.int64)


def _merge_word_masks(
    words: np.ndarray, seen: np.ndarray, repeated: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge the bitmasks by word. A bit is repeated if it is already marked so, or is set in multiple ``seen`` masks."""
    order = np.argsort(words)
    words, seen, starts = words[order], seen[order], run_starts(words[order])
    repeated = np.bitwise_or.reduceat(repeated[order], starts)
    for bit in range(64):
        repeated |= (np.add.reduceat((seen >> bit) & 1, starts) > 1).astype(
            np.uint64
        ) << bit
    return words[starts], np.bitwise_or.reduceat(seen, starts), repeated


def _build_partial_filters(
    n_segments: int, segment_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        words, bits = _get_bit_positions(batch["hash"], n_segments * segment_words)
        word_masks = _merge_word_masks(words, bits, np.zeros_like(bits))
        segments = word_masks[0] // segment_words
        starts = run_starts(segments)
        yield segments[starts], *(
            pack_binary(values, np.append(starts, len(segments)))
            for values in word_masks
        )


def _find_duplicate_entries(
    segment_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Incrementally merge each segment's partial filters, and yield the words with a repeated bit in every lane."""
    segments = defaultdict(partial(np.zeros, (2, segment_words), np.uint64))
    for batch in batches:
        word_masks = unpack_binary(batch["words"], np.int64)[0], *(
            unpack_binary(batch[n], np.uint64)[0] for n in ("seen", "again")
        )
        words, seen, repeated = _merge_word_masks(*word_masks)
        starts = run_starts(words // segment_words)
        for segment_slice in map(slice, starts, [*starts[1:], None]):
            all_seen, all_repeated = segments[
                int(words[segment_slice.start]) // segment_words
            ]
            indices = words[segment_slice] % segment_words
            all_repeated[indices] |= repeated[segment_slice] | (
                all_seen[indices] & seen[segment_slice]
            )
            all_seen[indices] |= seen[segment_slice]
    for segment, (_, all_repeated) in segments.items():
        indices = np.flatnonzero(
            all_repeated.view(np.uint16).reshape(-1, LANES).all(axis=1)
        )
        yield segment * segment_words + indices, all_repeated[indices].view(np.int64)


class BloomFilter:
    """A broadcast Bloom filter over the ``keys`` columns, built with ``of_keys`` or ``of_repeats``.

    It uses four bytes per key, for a false positive rate of about 0.1%. Its size is capped at ``max_bytes``:
    beyond that, more keys raise the false positive rate, but there are still no false negatives.
    """

    def __init__(
        self, entries: DataFrame, keys: Sequence[str], n_words: int, max_bytes: int
    ) -> None:
        materialized_df, metrics = materialize_with_metrics(entries, entries=count("*"))
        slots = np.zeros(
            max(1, min(metrics["entries"] // KEYS_PER_SLOT, max_bytes // 8)), np.int64
        )
        slot = (col("word") % len(slots)).cast("int").alias("slot")
        for batch in (
            materialized_df.groupBy(slot)
            .agg(bit_or("bits").alias("bits"))
            .toArrow()
            .to_batches()
        ):
            slots[batch["slot"].to_numpy()] = batch["bits"].to_numpy()
        drop_materialized(materialized_df)
        self._keys, self._n_words = keys, n_words
        self._slots = entries.sparkSession.sparkContext.broadcast(slots.view(np.uint64))

    @classmethod
    def of_keys(
        cls, df: DataFrame, keys: Sequence[str], max_bytes: int = MAX_FILTER_BYTES
    ) -> BloomFilter:
        """Build a filter containing every key in ``df``."""
        return cls(
            map_partitions(df.select(_hash_keys(keys)), _build_entries, ENTRY_SCHEMA),
            keys,
            WORD_SPACE_SIZE,
            max_bytes,
        )

    @classmethod
    def of_repeats(
        cls, df: DataFrame, keys: Sequence[str], max_bytes: int = MAX_FILTER_BYTES
    ) -> BloomFilter:
        """Build a filter of the candidate duplicate keys in ``df``, which should already be materialized."""
        n_rows = df.count() or 1
        n_segments = max(
            math.ceil(n_rows / SEGMENT_WORDS),
            df.sparkSession.sparkContext.defaultParallelism,
        )
        segment_words = math.ceil(n_rows / n_segments)
        partial_filters = map_partitions(
            df.select(_hash_keys(keys)),
            partial(_build_partial_filters, n_segments, segment_words),
            PARTIAL_FILTER_SCHEMA,
        )
        by_segment = partial_filters.repartitionById(n_segments, "segment")
        entries = map_partitions(
            by_segment, partial(_find_duplicate_entries, segment_words), ENTRY_SCHEMA
        )
        return cls(entries, keys, n_segments * segment_words, max_bytes)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into definite non-matches and possible matches, without a shuffle."""
        slots, n_words = self._slots, self._n_words

        def probe(hashes: pa.Array) -> Columns:
            words, bits = _get_bit_positions(hashes, n_words)
            return [slots.value[words % len(slots.value)] & bits == bits]

        probed_df = with_computed_columns(
            df, _hash_keys(self._keys), probe, "suspect boolean"
        )
        return probed_df.filter(~col("suspect")).drop("suspect"), probed_df.filter(
            "suspect"
        ).drop("suspect")
