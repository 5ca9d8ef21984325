"""Language identification by multinomial naive Bayes over hashed character n-grams.

Text is lowercased, and each run of non-letter characters is collapsed to one space. The model is a
matrix of log-probabilities with a row per language and a column per hash bucket. It has at most
``MAX_LANGUAGES`` rows of 512 KiB, regardless of corpus size, and is broadcast.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from chalkhouse.llm.batches import (
    Columns,
    lengths_to_offsets,
    map_partitions,
    row_sums,
    text_col,
    iter_text_slices,
    with_computed_columns,
)

MAX_ORDER = 4
BUCKET_BITS = 17
MAX_LANGUAGES = 256
SMOOTHING = 0.1
UNDETERMINED = "und"

# N-grams that cross a text boundary go to a sentinel bucket that doesn't affect the scores.
NO_BUCKET = 2**BUCKET_BITS
CHARACTERS_AT_ONCE = 2**18
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
SPACE = ord(" ")


@cache
def _build_letter_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to themselves and everything else to a space."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    return np.where(
        np.strings.isalpha(code_points.view("U1")), code_points, np.uint32(SPACE)
    )


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Normalize texts to lowercase words separated and padded by single spaces. Return code points and row offsets."""
    padded = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
    code_points = _build_letter_table().take(
        np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    )
    offsets = lengths_to_offsets(list(map(len, padded)))
    is_letter = code_points != SPACE
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[offsets[:-1]] = True
    return code_points[keep_mask], lengths_to_offsets(row_sums(keep_mask, offsets))


def _iter_sparse_rows(
    code_points: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of the text-by-bucket count matrix in CSR form, as bucket indices and row offsets."""
    for start in range(0, len(code_points), CHARACTERS_AT_ONCE):
        hashes = np.zeros(CHARACTERS_AT_ONCE, np.uint32)
        for order in range(1, MAX_ORDER + 1):
            last_chars = code_points[start + order - 1 :][:CHARACTERS_AT_ONCE]
            hashes = (hashes[: len(last_chars)] + last_chars) * HASH_MULTIPLIER
            buckets = (hashes >> (32 - BUCKET_BITS)).astype(np.intp)
            cross_boundary = (offsets[:, None] - start - np.arange(1, order)).ravel()
            buckets[
                cross_boundary[(cross_boundary >= 0) & (cross_boundary < len(buckets))]
            ] = NO_BUCKET
            yield buckets, np.clip(offsets - start, 0, len(buckets))


def _partition_counts(
    languages: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    counts = defaultdict(partial(np.zeros, NO_BUCKET + 1, np.int64))
    lang_batches = (
        batch.filter(pc.equal(batch["lang"], lang))
        for batch in batches
        for lang in batch["lang"].unique()
    )
    for batch_slice in iter_text_slices(lang_batches):
        lang_counts = counts[languages.index(batch_slice["lang"][0].as_py())]
        for buckets, _ in _iter_sparse_rows(*_normalize_texts(batch_slice["text"])):
            lang_counts += np.bincount(buckets, minlength=len(lang_counts))
    for lang_index, lang_counts in counts.items():
        nonzero_buckets = np.flatnonzero(lang_counts[:NO_BUCKET])
        yield lang_index * NO_BUCKET + nonzero_buckets, lang_counts[nonzero_buckets]


@dataclass(frozen=True)
class LanguageIdentifier:
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame) -> LanguageIdentifier:
        """Fit the model on the full ``text`` of every row with a non-null ``lang``. Rows are not deduplicated."""
        labelled = docs.filter(col("lang").isNotNull()).select(
            col("lang").cast("string"), text_col()
        )
        doc_counts = dict(
            labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
        )
        if len(doc_counts) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
        languages = sorted(doc_counts)
        partial_counts = map_partitions(
            labelled, partial(_partition_counts, languages), "cell long, n long"
        )
        cell_counts = (
            partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
        )
        counts = np.full((len(languages), NO_BUCKET), SMOOTHING)
        counts.ravel()[cell_counts["cell"].to_numpy()] += cell_counts["n"].to_numpy()
        log_probabilities = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(
            np.float32
        )
        log_priors = np.log(
            [doc_counts[lang] / sum(doc_counts.values()) for lang in languages]
        )
        return cls(languages, log_priors, np.pad(log_probabilities, ((0, 0), (0, 1))))

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the most likely language of each text and its posterior probability.

        The posterior includes a background class with a uniform n-gram distribution. It is never predicted, but it
        lowers the confidence for gibberish and for scripts that none of the languages use.
        """
        if not self.languages:
            return pa.array([UNDETERMINED] * len(texts)), np.zeros(len(texts))
        code_points, offsets = _normalize_texts(texts)
        log_scores = np.repeat(self.log_priors[:, None], len(texts), axis=1)
        background_scores = np.full(len(texts), self.log_priors.min())
        for buckets, row_offsets in _iter_sparse_rows(code_points, offsets):
            background_scores -= np.log(NO_BUCKET) * row_sums(
                buckets != NO_BUCKET, row_offsets
            )
            for lang_scores, log_probabilities in zip(
                log_scores, self.log_probabilities
            ):
                lang_scores += row_sums(
                    log_probabilities.take(buckets), row_offsets, np.float64
                )
        has_letters = np.diff(offsets) > 1
        best_indices = np.where(
            has_letters, log_scores.argmax(axis=0), len(self.languages)
        )
        posterior = np.exp(
            log_scores.max(axis=0)
            - np.logaddexp.reduce([*log_scores, background_scores])
        )
        return (
            pa.array([*self.languages, UNDETERMINED]).take(best_indices),
            posterior * has_letters,
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and its posterior probability ``score``, using the full ``text`` and no other column.

        Text that is null or has no letters gets ``und`` with score 0, as does all text if the model has no languages.
        Ties are broken alphabetically. Rows are processed independently without a shuffle, so duplicates are
        preserved and empty input gives empty output. Existing columns with the output names are overwritten.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        schema = "lang_pred string, score double"
        return with_computed_columns(
            docs, text_col(), lambda texts: broadcast_model.value.predict(texts), schema
        )

    def keep_identified(
        self,
        docs: DataFrame,
        min_score: float,
        languages: Collection[str] | None = None,
    ) -> DataFrame:
        """Return the unchanged rows predicted as one of ``languages`` (default: any) with at least ``min_score``."""
        target_langs = [
            lang
            for lang in (self.languages if languages is None else languages)
            if lang != UNDETERMINED
        ]
        predictions = self.identify(docs.select("text", struct("*").alias("row")))
        return predictions.filter(
            col("lang_pred").isin(target_langs) & (col("score") >= min_score)
        ).select("row.*")
