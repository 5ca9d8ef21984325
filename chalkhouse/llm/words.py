"""Word tokenization and 64-bit hashing of words and word n-grams for batches of texts.

Words are split on ASCII whitespace, and only A-Z is lowercased.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from chalkhouse.llm.batches import lengths_to_offsets, row_sums, unpack_binary

WHITE_SPACE = " \t\n\v\f\r"

# Padding value for n-grams that extend before the start of a text.
TEXT_START = np.uint64(1)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts. Text ``i`` consists of ``vocabulary[ids[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_cells(self.vocabulary)[self.ids]


def is_white_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def drop_empty_parts(parts: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened non-empty parts of split texts and their row offsets."""
    flat = parts.flatten()
    is_non_empty = np.diff(unpack_binary(flat)[1]) > 0
    return flat.filter(is_non_empty), lengths_to_offsets(
        row_sums(is_non_empty, parts.offsets.to_numpy())
    )


def split_words(texts: pa.Array) -> TokenizedTexts:
    words, offsets = drop_empty_parts(pc.ascii_split_whitespace(pc.ascii_lower(texts)))
    encoded = words.dictionary_encode()
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def count_words(texts: pa.Array) -> np.ndarray:
    data, offsets = unpack_binary(texts)
    is_space = is_white_space(data)
    follows_boundary = np.concatenate([[True], is_space])
    follows_boundary[offsets] = True
    return row_sums(follows_boundary[:-1] & ~is_space, offsets)


def hash_cells(values: pa.Array) -> np.ndarray:
    as_bytes = values.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, as_bytes), np.uint64, len(values))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which each input bit affects every output bit."""
    mixed = values ^ (values >> 30)
    mixed *= FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def lag_within_rows(
    values: np.ndarray, offsets: np.ndarray, fill_value: float | np.number
) -> np.ndarray:
    """Shift each row's values right by one, filling the row's first position with ``fill_value``."""
    shifted = np.empty(len(values) + 1, values.dtype)
    shifted[1:] = values
    shifted[offsets] = fill_value
    return shifted[:-1]


def ngram_hashes(
    word_hashes: np.ndarray, offsets: np.ndarray, order: int
) -> np.ndarray:
    """Hash the n-gram of ``order`` words ending at each word."""
    hashes = word_hashes
    for _ in range(order - 1):
        hashes = mix64(
            lag_within_rows(hashes, offsets, TEXT_START) * GOLDEN_GAMMA + word_hashes
        )
    return hashes


def unique_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's distinct values in ascending order, and the new row offsets."""
    sorted_values = values.copy()
    for row in np.split(sorted_values, offsets[1:-1]):
        row.sort()
    is_new = np.ones(len(sorted_values) + 1, bool)
    is_new[1:-1] = sorted_values[1:] != sorted_values[:-1]
    is_new[offsets] = True
    return sorted_values[is_new[:-1]], lengths_to_offsets(
        row_sums(is_new[:-1], offsets)
    )
