"""Word shingle sets and their MinHash signatures."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import size

from chalkhouse.llm.batches import (
    Columns,
    lengths_to_offsets,
    id_col,
    map_partitions,
    pack_binary,
    text_col,
    iter_text_slices,
)
from chalkhouse.llm.words import ngram_hashes, unique_per_row, split_words

SIGNATURE_TYPE = np.uint16


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, with per-text offsets.

    A text with at least one but fewer than ``width`` words produces a single shingle.
    """
    words = split_words(texts)
    n_words = np.diff(words.bounds)
    n_shingles = np.where(n_words > 0, np.maximum(n_words - width + 1, 1), 0)
    offsets = lengths_to_offsets(n_shingles)
    last_word_indices = np.arange(offsets[-1]) + np.repeat(
        words.bounds[1:] - offsets[1:], n_shingles
    )
    return unique_per_row(
        ngram_hashes(words.hashes(), words.bounds, width)[last_word_indices], offsets
    )


def compute_minhash_signatures(
    shingles: np.ndarray, offsets: np.ndarray, length: int, seed: int
) -> np.ndarray:
    """Return one signature per set: the low bits of its minimum hash under each of ``length`` permutations."""
    multipliers, increments = np.random.default_rng(seed).integers(
        2**32, size=(2, length), dtype=np.uint32
    )
    non_empty = np.flatnonzero(np.diff(offsets))
    values = shingles.astype(np.uint32)
    permuted = np.empty_like(values)
    signatures = np.zeros((len(offsets) - 1, length), SIGNATURE_TYPE)
    for i, (multiplier, increment) in enumerate(zip(multipliers | 1, increments)):
        np.add(np.multiply(values, multiplier, out=permuted), increment, out=permuted)
        signatures[non_empty, i] = np.minimum.reduceat(permuted, offsets[non_empty])
    return signatures


def _compute_fingerprints(shingles: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    return [
        xxhash.xxh3_128_digest(shingle_set)
        for shingle_set in np.split(shingles, offsets[1:-1])
    ]


def compute_sketches(
    docs: DataFrame, width: int, signature_length: int, seed: int
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``signature``, and a ``fingerprint`` shared by identical sets."""

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in iter_text_slices(batches):
            shingles, offsets = shingle_sets(batch["text"], width)
            signatures = compute_minhash_signatures(
                shingles, offsets, signature_length, seed
            ).ravel()
            packed_signatures = pack_binary(
                signatures, np.arange(len(offsets)) * signature_length
            )
            yield batch["doc_id"], np.diff(offsets), _compute_fingerprints(
                shingles, offsets
            ), packed_signatures

    schema = "doc_id long, n_shingles long, fingerprint binary, signature binary"
    return map_partitions(docs.select(id_col(), text_col()), sketch_partition, schema)


def shingle_documents(docs: DataFrame, width: int) -> DataFrame:
    """Return each row's ``doc_id``, ``shingles`` and shingle count (``size``)."""

    def shingle_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in iter_text_slices(batches):
            shingles, offsets = shingle_sets(batch["text"], width)
            yield batch["doc_id"], pa.ListArray.from_arrays(
                offsets, shingles.view(np.int64)
            )

    sets = map_partitions(
        docs.select(id_col(), text_col()),
        shingle_partition,
        "doc_id long, shingles array<long>",
    )
    return sets.withColumn("size", size("shingles").cast("long"))
