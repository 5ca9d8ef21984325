"""A quality classifier: kernel ridge regression on text statistics, with isotonic calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, so fitting only needs
the normal equations, which are summed across partitions. The equations are accumulated per fold, giving
each labelled document an out-of-fold score, and those scores are used for calibration.
All labelled documents are used, and only fixed-size aggregates are collected to the driver.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from chalkhouse.llm.batches import (
    Columns,
    id_col,
    map_partitions,
    pack_binary,
    text_col,
    unpack_binary,
    with_computed_columns,
)
from chalkhouse.llm.text_statistics import text_statistics
from chalkhouse.operators.joins import Lookup
from chalkhouse.tables.scratch import materialize, drop_materialized

FOLDS = 5

# The regression targets are 0 and 1. Ridge scores are binned on this grid for calibration.
CALIBRATION_GRID = np.linspace(-0.5, 1.5, 1001)

# Standard deviation floor, so a feature that is nearly constant in training cannot dominate when it does vary.
MIN_SPREAD = 0.05


def _extract_features(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(text_statistics(texts).values())).astype(np.float32)


def _build_training_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the ``statistics``, ``label`` and ``fold`` of each labelled document.

    Text is never shuffled. A small label table is broadcast, which avoids featurizing unlabelled documents.
    """

    def featurize(texts: pa.Array) -> Columns:
        values = _extract_features(texts)
        return [
            pack_binary(values.ravel(), np.arange(len(texts) + 1) * values.shape[1])
        ]

    def with_statistics(df: DataFrame) -> DataFrame:
        return with_computed_columns(
            df, text_col(), featurize, "statistics binary"
        ).drop("text")

    quality = col("quality").cast("int")
    label_lookup = Lookup(
        labels.filter(quality.isin(0, 1))
        .groupBy(id_col())
        .agg(F.min(quality).alias("label")),
        ["doc_id"],
    )
    texts = docs.select(id_col(), "text")
    if label_lookup.fits_broadcast:
        labelled = with_statistics(label_lookup.attach_to(texts, "inner"))
    else:
        labelled = with_statistics(texts).join(label_lookup.rows, "doc_id")
    return labelled.withColumn("fold", pmod(F.hash("doc_id"), lit(FOLDS)))


@dataclass(frozen=True)
class FourierFeatures:
    """Random cosine features whose inner products approximate a Gaussian kernel, plus an intercept column."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, bandwidths: np.ndarray, n_features: int, seed: int
    ) -> FourierFeatures:
        rng = np.random.default_rng(seed)
        return cls(
            rng.normal(size=(len(bandwidths), n_features)) / bandwidths[:, None],
            rng.uniform(0, 2 * np.pi, n_features),
        )

    def __call__(self, samples: np.ndarray) -> np.ndarray:
        cosines = np.sqrt(2 / len(self.phases)) * np.cos(
            samples @ self.frequencies + self.phases
        )
        return np.column_stack([cosines, np.ones(len(samples))])


def fit_isotonic(
    scores: np.ndarray, totals: np.ndarray, positives: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool adjacent violators (PAVA) on ascending scores. Return each pool's mean score and positive rate."""
    pools: list[np.ndarray] = []
    for pool in np.column_stack([totals, totals * scores, positives])[totals > 0]:
        while pools and pools[-1][2] * pool[0] >= pool[2] * pools[-1][0]:
            pool = pool + pools.pop()
        pools.append(pool)
    sizes, score_sums, pooled_positives = np.transpose(pools)
    return score_sums / sizes, pooled_positives / sizes


def _tree_sum(
    examples: DataFrame,
    batch_fn: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Sum ``batch_fn(statistics, labels, folds)`` over all batches with ``treeAggregate``, returning a flat array."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        total = np.zeros(1)
        for batch in batches:
            samples = (
                unpack_binary(batch["statistics"], np.float32)[0]
                .reshape(len(batch), -1)
                .astype(np.float64)
            )
            total = (
                total
                + batch_fn(
                    samples, batch["label"].to_numpy(), batch["fold"].to_numpy()
                ).ravel()
            )
        yield [pack_binary(total)]

    partial_sums = map_partitions(examples, sum_partition, "total binary").rdd.map(
        lambda row: np.frombuffer(row.total)
    )
    return partial_sums.treeAggregate(np.zeros(1), operator.add, operator.add, depth=3)


def _solve_ridge(equations: np.ndarray, penalty: float) -> np.ndarray:
    """Solve the augmented normal equations ``[A | b]`` for ridge weights. The intercept penalty is negligible."""
    penalties = np.append(np.full(len(equations) - 1, penalty), penalty * 1e-6)
    return np.linalg.solve(equations[:, :-1] + np.diag(penalties), equations[:, -1])


@dataclass(frozen=True)
class QualityModel:
    features: FourierFeatures
    weights: np.ndarray
    ridge_scores: np.ndarray
    probabilities: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        n_features: int = 512,
        kernel_width: float = 4.0,
        penalty: float = 0.1,
        seed: int = 0,
    ) -> QualityModel:
        """Train on the documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

        ``kernel_width`` is measured in standard deviations of the statistics. Null ids, null labels and other
        label values are skipped. Conflicting labels resolve to 0, and duplicate documents are each counted.
        Null text is treated as empty. If no document is labelled, every score is 0.5.
        """
        examples = materialize(_build_training_examples(docs, labels))
        n_statistics = _extract_features(pa.array([""])).shape[1]
        moments = _tree_sum(
            examples,
            lambda samples, *_: np.array([samples**power for power in range(3)]).sum(
                axis=1
            ),
        )
        if moments[0]:
            _, mean, mean_square = moments.reshape(3, n_statistics) / moments[0]
            bandwidths = kernel_width * np.sqrt(
                np.maximum(mean_square - mean**2, MIN_SPREAD**2)
            )
            model = cls._fit_ridge(
                examples, FourierFeatures.draw(bandwidths, n_features, seed), penalty
            )
        else:
            model = cls(
                FourierFeatures.draw(np.ones(n_statistics), 1, seed),
                np.zeros(2),
                np.zeros(1),
                np.array([0.5]),
            )
        drop_materialized(examples)
        return model

    @classmethod
    def _fit_ridge(
        cls, examples: DataFrame, features: FourierFeatures, penalty: float
    ) -> QualityModel:
        def build_normal_equations(
            samples: np.ndarray, labels: np.ndarray, folds: np.ndarray
        ) -> np.ndarray:
            rows = np.column_stack([features(samples), labels])
            return np.array(
                [
                    (fold_rows.T @ fold_rows)[:-1]
                    for fold_rows in (rows[folds == fold] for fold in range(FOLDS))
                ]
            )

        by_fold = _tree_sum(examples, build_normal_equations).reshape(
            FOLDS, len(features.phases) + 1, -1
        )
        equations = by_fold.sum(axis=0)
        out_of_fold_weights = np.array(
            [_solve_ridge(equations - held_out, penalty) for held_out in by_fold]
        )

        def build_score_histograms(
            samples: np.ndarray, labels: np.ndarray, folds: np.ndarray
        ) -> np.ndarray:
            scores = (features(samples) @ out_of_fold_weights.T)[
                np.arange(len(folds)), folds
            ]
            bins = np.searchsorted(CALIBRATION_GRID[:-1], scores)
            return np.array(
                [
                    np.bincount(bins, weights, len(CALIBRATION_GRID))
                    for weights in (None, labels)
                ]
            )

        totals, positives = _tree_sum(examples, build_score_histograms).reshape(2, -1)
        ridge_scores, positive_rates = fit_isotonic(CALIBRATION_GRID, totals, positives)
        # Clip probabilities away from 0 and 1, since a finite sample cannot justify either.
        eps = 1 / (totals.sum() + 2)
        return cls(
            features,
            _solve_ridge(equations, penalty),
            ridge_scores,
            np.clip(positive_rates, eps, 1 - eps),
        )

    def probability(self, texts: pa.Array) -> np.ndarray:
        return np.interp(
            self.features(_extract_features(texts)) @ self.weights,
            self.ridge_scores,
            self.probabilities,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability of label 1 given only ``text``, and ``predicted``, 1 if ``score >= 0.5``.

        Null text is treated as empty, and long text is not truncated. Rows are scored independently without a
        shuffle, so duplicates are preserved and empty input gives empty output. Existing columns with these
        names are replaced.
        """
        scored = with_computed_columns(
            docs, text_col(), lambda texts: [self.probability(texts)], "score double"
        )
        return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))
