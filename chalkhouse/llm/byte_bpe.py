"""Byte-level BPE encoding and decoding with a two-tier lookup.

Text is split into pre-tokens. Pre-tokens that are already in the vocabulary are looked up in batches
with a minimal perfect hash. The rest fall back to BPE merging, lowest rank first, using a heap over a
linked list so that even very long pre-tokens take O(n log n) time.
"""

from __future__ import annotations

import base64
import heapq
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from chalkhouse.llm.batches import (
    Columns,
    lengths_to_offsets,
    concat_binary,
    pack_binary,
    text_col,
    unpack_binary,
    with_computed_columns,
)
from chalkhouse.llm.perfect_hash import PerfectHash
from chalkhouse.llm.pieces import TOKEN_TYPE, CachedPieceEncoder

# Pre-tokenization pattern for byte-level vocabularies: contractions, letters, digits, other symbols, whitespace.
SPLIT_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

UNKNOWN_TOKEN = "\N{REPLACEMENT CHARACTER}".encode()

# Fits the token ids of about 500,000 words. Rarer words seldom recur on the same worker.
WORD_CACHE_BYTES = 16 * 2**20


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Apply BPE merges, lowest rank first and leftmost on ties, until none remain, and return the token ids.

    Segments are indexed by start offset. ``ends`` points to the next segment and ``prev_starts`` to the previous one.
    """
    size, get_rank = len(piece), ranks.get
    ends = list(range(1, size + 2))
    prev_starts = list(range(-1, size))
    heap = [
        (rank, pos, pos + 2)
        for pos in range(size - 1)
        if (rank := get_rank(piece[pos : pos + 2])) is not None
    ]
    heapq.heapify(heap)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = ends[start]
        if not middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := get_rank(piece[prev_starts[start] : end])) is not None:
            heapq.heappush(heap, (rank, prev_starts[start], end))
        if end < size and (rank := get_rank(piece[start : ends[end]])) is not None:
            heapq.heappush(heap, (rank, start, ends[end]))
    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start : ends[start]]])
        start = ends[start]
    return ids


class Vocabulary:
    """A BPE vocabulary whose merge ranks are also its token ids. It must contain all 256 single-byte tokens."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        if not all(bytes([byte]) in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.ranks = ranks
        self._whole_tokens = PerfectHash(pa.array(ranks.keys(), pa.binary()))
        self._ids = np.fromiter(ranks.values(), TOKEN_TYPE)

    @classmethod
    def read(cls, path: str | Path) -> Vocabulary:
        """Load a vocabulary from a rank file with one Base64-encoded token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    @cached_property
    def encode(self) -> CachedPieceEncoder:
        """Encoder from texts to packed token ids, created lazily on each worker and reused across tasks."""
        return CachedPieceEncoder(self._encode_by_lookup, WORD_CACHE_BYTES)

    def _encode_by_lookup(self, texts: pa.Array) -> pa.Array:
        split_texts = pa.array(
            map(SPLIT_PATTERN.findall, texts.to_numpy(zero_copy_only=False)),
            pa.list_(pa.binary()),
        )
        pre_tokens = split_texts.flatten().dictionary_encode()
        indices = self._whole_tokens.find(pre_tokens.dictionary)
        misses = np.flatnonzero(indices < 0)
        oov_pre_tokens = pre_tokens.dictionary.take(misses).to_numpy(
            zero_copy_only=False
        )
        merged = [merge_bytes(pre_token, self.ranks) for pre_token in oov_pre_tokens]
        indices[misses] = len(self._ids) + np.arange(len(misses))
        encodings = pa.concat_arrays(
            [
                pack_binary(self._ids, np.arange(len(self._ids) + 1)),
                pack_binary(
                    np.fromiter(chain.from_iterable(merged), TOKEN_TYPE),
                    lengths_to_offsets(list(map(len, merged))),
                ),
            ]
        )
        return concat_binary(
            encodings.take(indices[pre_tokens.indices.to_numpy()]),
            split_texts.offsets.to_numpy(),
        )

    @cached_property
    def _tokens_by_id(self) -> pa.Array:
        """Lookup table from token id to bytes, with a final entry for out-of-range ids."""
        tokens = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            [tokens.get(rank, UNKNOWN_TOKEN) for rank in range(max(tokens) + 2)],
            pa.binary(),
        )

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode packed token ids to bytes."""
        ids, offsets = unpack_binary(packed_ids, TOKEN_TYPE)
        return concat_binary(
            self._tokens_by_id.take(np.minimum(ids, len(self._tokens_by_id) - 1)),
            offsets,
        )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, also_decode: bool = False
) -> DataFrame:
    """Tokenize ``text``, adding ``token_ids`` (packed little-endian uint32) and ``n_tokens``.

    ``also_decode`` adds ``decoded`` as ``decode`` would, but without a second Python worker per task.

    There are no special tokens. Null or empty text yields no ids, and long text is not truncated. Rows
    are encoded independently without a shuffle, so duplicates are preserved and empty input gives empty output.
    Existing columns with the output names are overwritten; all others are unchanged.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_batch(texts: pa.Array) -> Columns:
        ids = broadcast_vocab.value.encode(texts)
        return (
            ids,
            np.diff(unpack_binary(ids, TOKEN_TYPE)[1]),
            *([broadcast_vocab.value.decode(ids)] if also_decode else []),
        )

    schema = "token_ids binary, n_tokens long" + (
        ", decoded binary" if also_decode else ""
    )
    return with_computed_columns(docs, text_col(), encode_batch, schema)


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace ``decoded`` by decoding ``token_ids``. Null decodes to empty bytes and unknown ids to U+FFFD."""
    broadcast_vocab = encoded.sparkSession.sparkContext.broadcast(vocabulary)
    ids = coalesce("token_ids", lit(b""))
    return with_computed_columns(
        encoded,
        ids,
        lambda packed_ids: [broadcast_vocab.value.decode(packed_ids)],
        "decoded binary",
    )
