"""Language-agnostic statistics for distinguishing prose from low-quality text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chalkhouse.llm.batches import row_sums, unpack_binary
from chalkhouse.llm.words import (
    hash_cells,
    ngram_hashes,
    drop_empty_parts,
    unique_per_row,
    split_words,
)

BYTE_CLASSES = {
    "lower_case": bytes(range(ord("a"), ord("z") + 1)),
    "upper_case": bytes(range(ord("A"), ord("Z") + 1)),
    "digits": b"0123456789",
    "stops": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
}
WORD_PATTERNS = {"short_words": r"^\pL{1,3}$", "words_without_letters": r"^\PL+$"}
LINE_PATTERNS = {
    "sentence_lines": r"""[.!?。！？]["'”’)]?\s*$""",
    "ellipsis_lines": r"(\.\.\.|…)\s*$",
    "bullet_lines": r"^\s*[-*•·]",
}
REPEATED_NGRAM_ORDERS = (1, 3)


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Return per-text values keyed by statistic name. Fractions are 0 when the denominator would be 0."""
    data, byte_offsets = unpack_binary(texts)
    words = split_words(texts)
    lines, line_offsets = drop_empty_parts(pc.split_pattern(texts, "\n"))
    n_bytes, n_words, n_lines = (
        np.maximum(np.diff(offsets), 1)
        for offsets in (byte_offsets, words.bounds, line_offsets)
    )

    def matches(strings: pa.Array, pattern: str) -> np.ndarray:
        return pc.match_substring_regex(strings, pattern).to_numpy(zero_copy_only=False)

    def count_duplicates(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return np.diff(offsets) - np.diff(unique_per_row(hashes, offsets)[1])

    byte_counts = np.array(
        [
            np.bincount(text, minlength=256)
            for text in np.split(data, byte_offsets[1:-1])
        ]
    )
    word_hashes = words.hashes()
    return {
        "log_words": np.log(n_words),
        "log_bytes_per_word": np.log(n_bytes / n_words),
        "log_words_per_line": np.log(n_words / n_lines),
        **{
            name: byte_counts[:, list(byte_values)].sum(axis=1) / n_bytes
            for name, byte_values in BYTE_CLASSES.items()
        },
        **{
            name: row_sums(matches(words.vocabulary, pattern)[words.ids], words.bounds)
            / n_words
            for name, pattern in WORD_PATTERNS.items()
        },
        **{
            name: row_sums(matches(lines, pattern), line_offsets) / n_lines
            for name, pattern in LINE_PATTERNS.items()
        },
        "repeated_lines": count_duplicates(hash_cells(lines), line_offsets) / n_lines,
        **{
            f"repeated_{order}_grams": count_duplicates(
                ngram_hashes(word_hashes, words.bounds, order), words.bounds
            )
            / n_words
            for order in REPEATED_NGRAM_ORDERS
        },
    }
