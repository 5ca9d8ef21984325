"""Score texts with an n-gram language model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability interpolates a uniform estimate with the maximum-likelihood estimates of all orders.
The weights are bucketed by context frequency, in powers of four. To fit them, a tenth of the training
documents is deleted from the counts to form a validation split, and expectation-maximisation (EM)
finds the weights that maximise its likelihood under the retained counts. Scoring then uses the
counts of all training documents.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from chalkhouse.llm.batches import Columns, row_sums
from chalkhouse.llm.ngram_counts import CountedBlock, NgramCounts, Role
from chalkhouse.llm.words import lag_within_rows

MAX_ORDER = 5
VALIDATION_ONE_IN = 10

# Buckets and quantized estimates are packed into one 64-bit code, using this many bits per digit.
DIGIT_BITS = 6
ZERO_ESTIMATE = 2**DIGIT_BITS - 1
STEPS_PER_OCTAVE = 2

PRIOR_TOKENS = 0.5
TOLERANCE = 1e-5

SCORE_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def _encode_digits(digits: list[np.ndarray], size: int) -> np.ndarray:
    code = np.zeros(size, np.int64)
    for position, digit in enumerate(digits):
        code |= digit.astype(np.int64) << (DIGIT_BITS * position)
    return code


def _decode_digits(codes: np.ndarray, n_digits: int) -> np.ndarray:
    return (codes[:, None] >> (DIGIT_BITS * np.arange(n_digits))) & (2**DIGIT_BITS - 1)


@dataclass(frozen=True)
class Estimator:
    """Computes per-order probability estimates from training counts, before interpolation."""

    order: int
    n_docs: int
    n_tokens: int
    vocabulary_size: int

    def contexts(
        self, counts: list[np.ndarray], offsets: np.ndarray
    ) -> list[np.ndarray]:
        """Return the count of each token's context, the preceding (n-1)-gram, for orders 2 and up."""
        return [
            lag_within_rows(lower_order_counts, offsets, self.n_docs)
            for lower_order_counts in counts[:-1]
        ]

    def estimates(
        self, counts: list[np.ndarray], contexts: list[np.ndarray]
    ) -> list[np.ndarray]:
        """Return each token's uniform and per-order estimates. The uniform one treats all unknown words as one."""
        uniform = np.broadcast_to(1 / (self.vocabulary_size + 1), len(counts[0]))
        return [
            uniform,
            *(
                count / np.maximum(total, 1)
                for count, total in zip(counts, [self.n_tokens, *contexts])
            ),
        ]


def _bucket_digits(contexts: list[np.ndarray]) -> list[np.ndarray]:
    """Bucket context counts: 0 if unseen, 1 for counts up to 3, 2 for counts up to 15, and so on."""
    return [(np.frexp(context)[1] + 1) // 2 for context in contexts]


@dataclass(frozen=True)
class Mixture:
    """Interpolation ``weights`` (uniform, unigram, bigram, ...) for each of the ``buckets`` seen in validation."""

    buckets: np.ndarray
    weights: np.ndarray

    def weights_of(self, bucket: np.ndarray, is_trained: bool = True) -> np.ndarray:
        """Return the nearest known bucket's weights, renormalised over the orders whose context has been seen."""
        weights = np.concatenate([[1.0, is_trained], bucket > 0])
        if len(self.buckets):
            weights *= self.weights[np.abs(self.buckets - bucket).sum(axis=1).argmin()]
        return weights / weights.sum()


def fit_mixture_weights(
    buckets: np.ndarray, estimates: np.ndarray, token_counts: np.ndarray
) -> Mixture:
    """Fit per-bucket interpolation weights with EM, given each event's bucket, estimates and token count."""
    unique_buckets, bucket_ids = np.unique(buckets, axis=0, return_inverse=True)
    fitted_weights = np.full(
        (len(unique_buckets), estimates.shape[1]), 1 / estimates.shape[1]
    )
    for bucket_id, weights in enumerate(fitted_weights):
        bucket_estimates = estimates[bucket_ids == bucket_id]
        bucket_counts = token_counts[bucket_ids == bucket_id]
        max_delta = 1.0
        while max_delta > TOLERANCE:
            expected = (
                weights
                * ((bucket_counts / (bucket_estimates @ weights)) @ bucket_estimates)
                + PRIOR_TOKENS
            )
            max_delta = np.abs(expected / expected.sum() - weights).max()
            weights[:] = expected / expected.sum()
    return Mixture(unique_buckets, fitted_weights)


def _count_validation_events(estimator: Estimator, block: CountedBlock) -> Columns:
    """Count tokens by bucket and quantized estimate ratios, the only inputs that the weights depend on."""
    counts = [
        block.counts(n, retained_only=True) for n in range(1, estimator.order + 1)
    ]
    contexts = estimator.contexts(counts, block.bounds)
    estimates = np.array(estimator.estimates(counts, contexts))
    with np.errstate(divide="ignore"):
        steps = np.rint(STEPS_PER_OCTAVE * np.log2(estimates.max(axis=0) / estimates))
    events = _encode_digits(
        [*np.minimum(steps, ZERO_ESTIMATE), *_bucket_digits(contexts)], len(counts[0])
    )
    return np.unique(events, return_counts=True)


def _score_block(
    estimator: Estimator, mixture: Mixture, block: CountedBlock
) -> Columns:
    counts = [block.counts(n) for n in range(1, estimator.order + 1)]
    contexts = estimator.contexts(counts, block.bounds)
    codes = _encode_digits(_bucket_digits(contexts), len(counts[0]))
    unique_codes = np.unique(codes)
    bucket_ids = np.searchsorted(unique_codes, codes)
    weights = [
        mixture.weights_of(bucket, estimator.n_tokens > 0)
        for bucket in _decode_digits(unique_codes, len(contexts))
    ]
    interpolated_probs = sum(
        weight[bucket_ids] * estimate
        for weight, estimate in zip(
            np.transpose(weights), estimator.estimates(counts, contexts)
        )
    )
    baseline_probs = (counts[0] + 0.5) / (
        estimator.n_tokens + 0.5 * (estimator.vocabulary_size + 1)
    )
    return (
        block.doc_ids,
        np.full(len(block.doc_ids), block.role == Role.UNCOUNTED),
        np.diff(block.bounds),
        row_sums(counts[0] > 0, block.bounds),
        np.full(len(block.doc_ids), estimator.n_tokens),
        row_sums(np.log10(baseline_probs), block.bounds, np.float64),
        row_sums(np.log10(interpolated_probs), block.bounds, np.float64),
    )


class InterpolatedModel:
    """An interpolated n-gram model that trains on the rows where ``train`` is true and scores all of ``docs``.

    Tokens are a text's words plus one end token. No n-gram is pruned. EM uses all validation tokens,
    aggregated into a fixed-size histogram, so the data collected to the driver doesn't grow with the corpus.

    A null text is treated as empty, so it has only the end token. A null ``train`` is treated as false. Each
    row is counted and scored independently, even with a null or duplicate ``doc_id``. Without training
    documents all scores are 0. Other columns are ignored, and empty input returns no rows.
    """

    def __init__(self, docs: DataFrame, train: Column, order: int = 3) -> None:
        if not 1 <= order <= MAX_ORDER:
            raise ValueError(f"the order must be from 1 to {MAX_ORDER}, not {order}")
        is_validation = (
            pmod(xxhash64(col("doc_id").cast("long")), lit(VALIDATION_ONE_IN)) == 0
        )
        training_role = when(is_validation, Role.DELETED.value).otherwise(
            Role.RETAINED.value
        )
        self.order = order
        self._counts = NgramCounts(
            docs, when(train, training_role).otherwise(Role.UNCOUNTED.value), order
        )
        self.mixture = self._learn_mixture()

    def _estimator(self, *roles: Role) -> Estimator:
        n_docs = sum(self._counts.n_docs[role] for role in roles)
        n_tokens = sum(self._counts.n_tokens[role] for role in roles)
        return Estimator(self.order, n_docs, n_tokens, self._counts.vocabulary_size)

    def _learn_mixture(self) -> Mixture:
        count_events = partial(_count_validation_events, self._estimator(Role.RETAINED))
        events = self._counts.map_blocks(
            count_events, "event long, tokens long", Role.DELETED
        )
        histogram = (
            events.groupBy("event")
            .agg(F.sum("tokens").alias("tokens"))
            .toArrow()
            .sort_by("event")
        )
        steps, buckets = np.split(
            _decode_digits(histogram["event"].to_numpy(), 2 * self.order),
            [self.order + 1],
            axis=1,
        )
        estimates = np.where(
            steps == ZERO_ESTIMATE, 0, 2.0 ** (-steps / STEPS_PER_OCTAVE)
        )
        return fit_mixture_weights(buckets, estimates, histogram["tokens"].to_numpy())

    def scores(self) -> DataFrame:
        """Return each document's log10 probability ``score`` and per-token ``perplexity``.

        ``held_out`` marks documents excluded from training, ``n_known`` counts in-vocabulary tokens, and
        ``base_score`` is the score of a unigram baseline with add-0.5 smoothing.
        """
        score_block = partial(
            _score_block, self._estimator(Role.RETAINED, Role.DELETED), self.mixture
        )
        scored = self._counts.map_blocks(score_block, SCORE_SCHEMA)
        return scored.withColumn(
            "perplexity", F.pow(10.0, -col("score") / col("n_tokens"))
        )
