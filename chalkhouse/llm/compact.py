"""Compact integer encodings for data that Spark's general-purpose codecs compress poorly."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard

from chalkhouse.llm.batches import lengths_to_offsets, pack_binary, unpack_binary

_CONTINUATION_BIT = 0x80


def compress_array(values: np.ndarray) -> bytes:
    """Split the values into byte planes before compressing, since the high-order bytes are mostly zero."""
    return zstandard.compress(
        values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), level=1
    )


def decompress_array(data: bytes, dtype: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(
        np.dtype(dtype).itemsize, -1
    )
    return np.column_stack(planes).view(dtype).ravel()


def to_varints(counts: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode counts as big-endian base-128 varints, one binary value per row. Most counts fit in one byte."""
    multibyte_indices = np.flatnonzero(counts >= _CONTINUATION_BIT)
    n_leading = (np.frexp(counts[multibyte_indices])[1] - 1) // 7
    count_indices = np.repeat(multibyte_indices, n_leading)
    shifts = 7 * (
        np.repeat(lengths_to_offsets(n_leading)[1:], n_leading)
        - np.arange(len(count_indices))
    )
    data = np.insert(
        counts.astype(np.uint8) % _CONTINUATION_BIT,
        count_indices,
        (counts[count_indices] >> shifts).astype(np.uint8) | _CONTINUATION_BIT,
    )
    return pack_binary(data, offsets + np.searchsorted(count_indices, offsets))


def from_varints(encoded: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode the varints of all rows into a flat array of counts."""
    data = unpack_binary(encoded)[0]
    leading_pos = np.flatnonzero(data >= _CONTINUATION_BIT)
    last_pos = np.flatnonzero(data < _CONTINUATION_BIT)
    counts = data[last_pos].astype(np.int64)
    count_indices = leading_pos - np.arange(len(leading_pos))
    np.add.at(
        counts,
        count_indices,
        (data[leading_pos] % _CONTINUATION_BIT).astype(np.int64)
        << 7 * (last_pos[count_indices] - leading_pos),
    )
    return counts
