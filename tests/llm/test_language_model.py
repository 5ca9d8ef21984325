"""Tests for the interpolated n-gram model against a pure-Python reference implementation."""

from __future__ import annotations

import math
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from chalkhouse.llm import ngram_counts
from chalkhouse.llm.compact import (
    compress_array,
    from_varints,
    decompress_array,
    to_varints,
)
from chalkhouse.llm.language_model import InterpolatedModel, fit_mixture_weights
from tests.helpers import column, collect_tuples
from tests.llm.corpus import documents, make_edge_case_rows, split_words

METRIC_COLUMNS = "n_tokens n_known train_tokens base_score score"


def ngrams(text: str | None, order: int) -> list[tuple]:
    tokens = ["start"] * (order - 1) + split_words(text) + ["end"]
    return [tuple(tokens[i : i + order]) for i in range(len(tokens) - order + 1)]


def compute_expected_metrics(
    train_texts: list[str | None], texts: list[str | None], model: InterpolatedModel
) -> list[tuple]:
    orders = range(1, model.order + 1)
    counts = Counter(
        ngram
        for text in train_texts
        for order in orders
        for ngram in ngrams(text, order)
    )
    context_counts = Counter()
    for ngram, count in counts.items():
        context_counts[ngram[:-1]] += count
    total_tokens = context_counts[()]
    vocab_size = sum(len(ngram) == 1 for ngram in counts) + 1
    weights_by_bucket = {}

    def compute_probability(ngram: tuple) -> float:
        context_totals = [context_counts[ngram[-order:-1]] for order in orders]
        if (
            bucket := tuple(
                (count.bit_length() + 1) // 2 for count in context_totals[1:]
            )
        ) not in weights_by_bucket:
            weights_by_bucket[bucket] = model.mixture.weights_of(
                np.array(bucket)
            ).tolist()
        estimates = [
            1 / vocab_size,
            *(
                counts[ngram[-order:]] / max(count, 1)
                for order, count in zip(orders, context_totals)
            ),
        ]
        return sum(
            weight * estimate
            for weight, estimate in zip(weights_by_bucket[bucket], estimates)
        )

    def compute_metrics(text: str | None) -> tuple:
        unigram_counts = [counts[ngram] for ngram in ngrams(text, 1)]
        base_score = sum(
            math.log10((count + 0.5) / (total_tokens + 0.5 * vocab_size))
            for count in unigram_counts
        )
        score = sum(
            math.log10(compute_probability(ngram))
            for ngram in ngrams(text, model.order)
        )
        return (
            len(unigram_counts),
            sum(map(bool, unigram_counts)),
            total_tokens,
            base_score,
            score,
        )

    return [compute_metrics(text) for text in texts]


def generate_markov_text(rng: Random, n_words: int) -> str:
    """Generate text from a noisy second-order Markov chain."""
    words = [rng.randrange(6), rng.randrange(6)]
    for _ in range(n_words):
        words.append(
            (words[-1] + 2 * words[-2] + 1) % 6
            if rng.random() < 0.8
            else rng.randrange(6)
        )
    return " ".join("abcdef"[word] for word in words)


@pytest.mark.parametrize("order", [1, 3])
def test_edge_case_scores_match_brute_force(spark, monkeypatch, order):
    monkeypatch.setattr(ngram_counts, "KEYS_PER_RANGE", 40_000)
    rng = Random(1)
    rows = make_edge_case_rows() + [
        (100 + i, generate_markov_text(rng, 20), None, None) for i in range(80)
    ]
    model = InterpolatedModel(
        documents(spark, rows), train=col("doc_id") % 4 != 1, order=order
    )
    train_texts = [
        text for doc_id, text, *_ in rows if doc_id is not None and doc_id % 4 != 1
    ]
    expected = compute_expected_metrics(train_texts, [row[1] for row in rows], model)
    scores = model.scores().toArrow()
    metrics_by_id = dict(
        zip(column(scores, "doc_id"), collect_tuples(scores, METRIC_COLUMNS))
    )
    assert len(scores) == len(rows)
    assert np.allclose([metrics_by_id[row[0]] for row in rows], expected, rtol=1e-6)
    assert sum(column(scores, "held_out")) == len(rows) - len(train_texts)


def test_model_beats_unigram_baseline_on_held_out_but_not_shuffled_text(spark):
    rng = Random(2)
    texts = [generate_markov_text(rng, 60) for _ in range(220)]
    texts += [" ".join(rng.sample(text.split(), 62)) for text in texts[200:]]
    scores = (
        InterpolatedModel(documents(spark, texts), train=col("doc_id") < 200)
        .scores()
        .filter("held_out")
    )
    gains = column(
        scores.orderBy("doc_id").selectExpr("score - base_score AS gain"), "gain"
    )
    assert min(gains[:20]) > 0 > max(gains[20:])


def test_expectation_maximization_recovers_per_bucket_weights():
    estimates = np.array([[0.25, 0.7], [0.25, 0.3], [0.25, 0.0], [0.25, 0.0]])
    weights = np.array([[0.1, 0.9], [0.6, 0.4]])
    token_counts = (1e6 * weights @ estimates.T).ravel()
    mixture = fit_mixture_weights(
        np.repeat([[1], [2]], 4, axis=0), np.tile(estimates, (2, 1)), token_counts
    )
    assert np.allclose(mixture.weights, weights, atol=1e-3)


def test_varint_encoding_and_array_compression_round_trip():
    counts = np.array([0, 128, 1, 127, 2**14 - 1, 2**14, 5, 2**50 + 3])
    encoded = to_varints(counts, np.array([0, 1, 1, 5, 8]))
    assert [from_varints(encoded[row : row + 1]).tolist() for row in range(4)] == [
        [0],
        [],
        [*counts[1:5]],
        [*counts[5:]],
    ]
    assert (
        decompress_array(compress_array(counts), np.int64).tolist() == counts.tolist()
    )


def test_handles_empty_training_set_and_empty_input(spark):
    untrained = InterpolatedModel(
        documents(spark, ["a b", None]), train=lit(False), order=2
    )
    assert sorted(collect_tuples(untrained.scores(), METRIC_COLUMNS)) == [
        (1, 0, 0, 0, 0),
        (3, 0, 0, 0, 0),
    ]
    assert (
        InterpolatedModel(documents(spark, []), train=lit(True), order=2)
        .scores()
        .isEmpty()
    )
