"""A wavelet matrix (Claude and Navarro, 2012): a token sequence stored as bit planes with rank and select.

Plane 0 holds the most significant bit of every token. The tokens are then stably partitioned by that bit,
zeros first, and the next plane holds their next bit. Mapping a position through the planes supports
access, rank and select queries without decoding the sequence.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np

WORDS_PER_BLOCK = 8
BLOCK_BITS = 64 * WORDS_PER_BLOCK

# Chunk size for full-plane scans, small enough to fit in the CPU cache.
RUN = 2**16


class BitPlane:
    """A little-endian bit vector padded to whole blocks. The per-block rank index is built lazily."""

    def __init__(self, data: np.ndarray, size: int) -> None:
        self.data, self.size = data, size
        self._blocks = data.view("<u8").reshape(-1, WORDS_PER_BLOCK)
        self.zeros = size - int(np.bitwise_count(self._blocks).sum())

    @classmethod
    def of(cls, bits: np.ndarray) -> BitPlane:
        data = np.zeros((len(bits) // BLOCK_BITS + 1) * BLOCK_BITS // 8, np.uint8)
        data[: (len(bits) + 7) // 8] = np.packbits(bits, bitorder="little")
        return cls(data, len(bits))

    @cached_property
    def _ones_before(self) -> np.ndarray:
        ones = np.bitwise_count(self._blocks).sum(axis=1, dtype=np.int64)
        return np.cumsum(ones) - ones

    def bits_at(self, positions: np.ndarray) -> np.ndarray:
        return (self.data[positions // 8] >> (positions % 8)) & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        blocks, bit_offsets = np.divmod(positions, BLOCK_BITS)
        prefix_lengths = np.clip(
            bit_offsets[:, None] - 64 * np.arange(WORDS_PER_BLOCK), 0, 64
        )
        prefix_words = self._blocks[blocks] << (64 - prefix_lengths).astype(np.uint64)
        return self._ones_before[blocks] + np.bitwise_count(prefix_words).sum(
            axis=1, dtype=np.int64
        )

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the occurrences of ``bit`` with the given zero-based ``ranks``."""
        block_ranks = (
            self._ones_before
            if bit
            else BLOCK_BITS * np.arange(len(self._blocks)) - self._ones_before
        )
        positions = (np.searchsorted(block_ranks, ranks, "right") - 1) * BLOCK_BITS
        step = BLOCK_BITS
        while step := step // 2:
            ones = self.rank(positions + step)
            positions += step * ((ones if bit else positions + step - ones) <= ranks)
        return positions

    def follow(self, bits: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Map the positions of tokens with the given bits to their positions in the next plane."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)

    def moves(self) -> Iterator[tuple[slice, np.ndarray, slice]]:
        """Yield the ``follow`` mapping for all tokens as (chunk, indices in the chunk, slice of the next plane)."""
        target_offsets = [0, self.zeros]
        for start in range(0, self.size, RUN):
            chunk = slice(start, min(start + RUN, self.size))
            bits = np.unpackbits(
                self.data[start // 8 :], count=chunk.stop - start, bitorder="little"
            ).view(bool)
            for bit, indices in enumerate(
                (np.flatnonzero(~bits), np.flatnonzero(bits))
            ):
                yield chunk, indices, slice(
                    target_offsets[bit], target_offsets[bit] + len(indices)
                )
                target_offsets[bit] += len(indices)


class WaveletMatrix:
    def __init__(self, planes: Sequence[BitPlane]) -> None:
        self.planes, self.size = planes, planes[0].size

    @classmethod
    def of(cls, tokens: np.ndarray) -> WaveletMatrix:
        max_token = int(tokens.max(initial=1))
        tokens = tokens.astype(np.min_scalar_type(max_token))
        buffer, planes = np.empty_like(tokens), []
        for level in reversed(range(max_token.bit_length())):
            planes.append(
                BitPlane.of(np.bitwise_and(tokens, 1 << level, out=buffer) != 0)
            )
            for chunk, indices, target in planes[-1].moves():
                tokens[chunk].take(indices, out=buffer[target], mode="wrap")
            tokens, buffer = buffer, tokens
        return cls(planes)

    def tokens(self) -> np.ndarray:
        """Decode the full sequence by inverting each plane's permutation, from the last plane to the first."""
        tokens = np.zeros(self.size, np.min_scalar_type(2 ** len(self.planes) - 1))
        buffer = np.empty_like(tokens)
        for level, plane in enumerate(reversed(self.planes)):
            tokens[plane.zeros :] |= 1 << level
            for chunk, indices, target in plane.moves():
                buffer[chunk][indices] = tokens[target]
            tokens, buffer = buffer, tokens
        return tokens

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the tokens at the given positions."""
        tokens = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.bits_at(positions)
            tokens = 2 * tokens + bits
            positions = plane.follow(bits, positions)
        return tokens

    def _descend(self, token: int, positions: np.ndarray) -> np.ndarray:
        for level, plane in zip(reversed(range(len(self.planes))), self.planes):
            positions = plane.follow(token >> level & 1, positions)
        return positions

    def rank(self, token: int, end: int) -> int:
        """Count the occurrences of ``token`` before position ``end``."""
        if not 0 <= token < 2 ** len(self.planes):
            return 0
        first, last = self._descend(token, np.array([0, end]))
        return int(last - first)

    def select(self, token: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the occurrences of ``token`` with the given zero-based ``ranks``."""
        positions = self._descend(token, np.array([0])) + ranks
        for level, plane in enumerate(reversed(self.planes)):
            bit = token >> level & 1
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions
