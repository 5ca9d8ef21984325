"""Cached tokenization that encodes each distinct word once instead of at every occurrence.

The byte-level split pattern has no lookbehind, and no match contains whitespace after a non-whitespace
character. A text can therefore be split wherever whitespace begins, and its pieces encoded independently.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chalkhouse.llm.batches import (
    concat_binary,
    pack_binary,
    release_unused_memory,
    unpack_binary,
)
from chalkhouse.llm.words import is_white_space

TOKEN_TYPE = "<u4"
TEXT_BATCH_BYTES = 6 * 2**20
NEW_PIECES_PER_BATCH = 2**14
PIECE_CACHE_BYTES = 48 * 2**20


def get_tokenizer_path(name: str) -> Path:
    """Return the path of a vocabulary file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return Path(os.environ["TOKENIZER_DIR"], name)


def split_before_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts where whitespace begins, and return the flattened pieces with per-text offsets."""
    data, offsets = unpack_binary(texts)
    # Only split after printable ASCII or U+00C0 to U+07FF, which are never whitespace.
    ends_visible_char = (data > 0x20) & (data < 0x7F)
    ends_visible_char[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ends_visible_char[:-1] & is_white_space(data[1:])
    is_boundary[offsets] = True
    piece_offsets = np.flatnonzero(is_boundary)
    return pack_binary(data, piece_offsets), np.searchsorted(piece_offsets, offsets)


class CachedPieceEncoder:
    """Wraps ``encode``, which maps texts to packed token ids, so that it is only called on cache misses.

    When the cache exceeds ``memory_bytes``, the least frequently used half is evicted.
    """

    def __init__(
        self,
        encode: Callable[[pa.Array], pa.Array],
        memory_bytes: int = PIECE_CACHE_BYTES,
    ) -> None:
        self._encode = encode
        self._memory_bytes = memory_bytes
        self._pieces = self._ids = pa.array([], pa.binary())
        self._uses = np.zeros(0, np.int32)

    def _forget_rare(self) -> None:
        retained = np.sort(
            np.argsort(self._uses, kind="stable")[(len(self._uses) + 1) // 2 :]
        )
        self._pieces, self._ids, self._uses = (
            self._pieces.take(retained),
            self._ids.take(retained),
            self._uses[retained] // 2,
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        while (
            len(self._pieces)
            and self._pieces.nbytes + self._ids.nbytes > self._memory_bytes
        ):
            self._forget_rare()
        pieces, offsets = split_before_spaces(texts)
        dict_encoded = pieces.dictionary_encode()

        # Look up cached pieces in the batch rather than the reverse, which builds the smaller hash table.
        batch_indices = (
            pc.index_in(self._pieces, dict_encoded.dictionary).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(batch_indices >= 0)
        self._uses[hits] += 1
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[batch_indices[hits]] = hits
        if len(misses := np.flatnonzero(cache_indices < 0)):
            cache_indices[misses] = len(self._pieces) + np.arange(len(misses))
            new_pieces = dict_encoded.dictionary.take(misses)
            batches = (
                new_pieces.slice(start, NEW_PIECES_PER_BATCH)
                for start in range(0, len(misses), NEW_PIECES_PER_BATCH)
            )
            self._ids = pa.concat_arrays(
                [
                    self._ids,
                    *(self._encode(batch.cast(pa.string())) for batch in batches),
                ]
            )
            self._pieces = pa.concat_arrays([self._pieces, new_pieces])
            self._uses = np.pad(self._uses, (0, len(misses)))
            release_unused_memory()
        return concat_binary(
            self._ids.take(cache_indices).take(dict_encoded.indices), offsets
        )
