"""Tests for the quality and language classifiers on held-out data."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from chalkhouse.llm import language_id
from chalkhouse.llm.language_id import LanguageIdentifier
from chalkhouse.llm.quality import FourierFeatures, QualityModel, fit_isotonic
from chalkhouse.llm.text_statistics import text_statistics
from tests.helpers import column, create_df, collect_tuples
from tests.llm.corpus import SYLLABLES, documents, make_edge_case_rows, generate_text

LABEL_SCHEMA = "doc_id bigint, quality int"
TEXT_CORRUPTIONS = [
    str.upper,
    lambda text: text.replace(" ", " $$$ "),
    lambda text: text.replace(" ", "\n"),
    lambda text: f"{text[:40]}\n" * 12,
]


def test_computes_text_statistics():
    statistics = text_statistics(pa.array(["Ab ab 12.\n- x\n- x", ""]))
    expected = {
        "digits": 2 / 17,
        "repeated_lines": 1 / 3,
        "bullet_lines": 2 / 3,
        "repeated_1_grams": 3 / 7,
    }
    assert {name: statistics[name][0] for name in expected} == pytest.approx(expected)
    assert not any(values[1] for values in statistics.values())


def test_fourier_features_approximate_the_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3))
    bandwidths = np.array([1.0, 2.0, 4.0])
    features = FourierFeatures.draw(bandwidths, 20_000, seed=0)(points)[:, :-1]
    kernel = np.exp(-0.5 * (((points[:, None] - points) / bandwidths) ** 2).sum(axis=2))
    assert np.allclose(features @ features.T, kernel, atol=0.04)


def test_isotonic_regression_pools_violators():
    scores, probabilities = fit_isotonic(
        np.arange(5.0), np.array([2, 1, 0, 3, 1]), np.array([0, 1, 0, 1, 1])
    )
    assert (scores.tolist(), probabilities.tolist()) == ([0, 2.5, 4], [0, 0.5, 1])


def test_quality_model_is_accurate_and_calibrated_with_noisy_labels(spark):
    rng = Random(4)
    true_labels = [int(rng.random() < 0.6) for _ in range(1500)]
    texts = [generate_text(rng, rng.randint(20, 90)) + "." for _ in true_labels]
    texts = [
        text if is_good else rng.choice(TEXT_CORRUPTIONS)(text)
        for text, is_good in zip(texts, true_labels)
    ]
    noisy_labels = [
        (doc_id, label ^ (rng.random() < 0.1))
        for doc_id, label in enumerate(true_labels[:1200])
    ]
    docs = documents(spark, texts)
    model = QualityModel.fit(docs, create_df(spark, LABEL_SCHEMA, noisy_labels))
    _, scores, predicted = np.transpose(
        sorted(collect_tuples(model.score(docs), "doc_id score predicted"))[1200:]
    )
    assert np.mean(predicted == true_labels[1200:]) > 0.97
    assert scores[predicted == 1].mean() == pytest.approx(0.9, abs=0.04)


def test_quality_model_handles_edge_cases(spark):
    docs = documents(spark, make_edge_case_rows())
    labels = create_df(
        spark,
        LABEL_SCHEMA,
        [
            (2, 0),
            (3, None),
            (4, 0),
            (4, 1),
            (5, 7),
            (6, 1),
            (8, 1),
            (None, 1),
            (404, 0),
        ],
    )
    model = QualityModel.fit(docs, labels, n_features=32)
    scored = collect_tuples(model.score(docs), "score predicted")
    assert len(scored) == len(make_edge_case_rows()) and scored[0] == scored[1]
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5) for score, predicted in scored
    )
    assert model.score(docs.limit(0)).isEmpty()
    assert set(
        column(QualityModel.fit(docs.limit(0), labels).score(docs), "score")
    ) == {0.5}


@pytest.fixture(scope="module")
def identifier(spark) -> LanguageIdentifier:
    rng = Random(5)
    rows = [
        (doc_id, generate_text(rng, 30, lang), lang, None)
        for doc_id in range(40)
        for lang in SYLLABLES
    ]
    return LanguageIdentifier.fit(documents(spark, rows + make_edge_case_rows()))


def test_identifies_language_of_held_out_documents(spark, identifier):
    rng = Random(6)
    rows = [
        (doc_id, generate_text(rng, 4, lang).upper(), lang, None)
        for doc_id in range(100)
        for lang in SYLLABLES
    ]
    assert (
        identifier.identify(documents(spark, rows))
        .filter("lang = lang_pred AND score > 0.9")
        .count()
        >= 297
    )


def test_unknown_script_gets_known_language_with_low_confidence(identifier):
    languages, scores = identifier.predict(
        pa.array(["αυτό είναι ένα επινοημένο κείμενο"])
    )
    assert languages[0].as_py() in SYLLABLES and scores[0] < 0.01


def test_predictions_are_independent_of_batching_and_window_size(monkeypatch):
    weights = np.random.default_rng(0).normal(0, 0.1, (2, language_id.NO_BUCKET))
    model = LanguageIdentifier(
        ["x", "y"], np.zeros(2), np.pad(weights, ((0, 0), (0, 1)))
    )
    texts = ["a", "", "Some, words!", "1", "some words", "пр"]
    unbatched_scores = [model.predict(pa.array([text]))[1][0] for text in texts]
    monkeypatch.setattr(language_id, "CHARACTERS_AT_ONCE", 5)
    assert model.predict(pa.array(texts))[1] == pytest.approx(unbatched_scores)
    assert unbatched_scores[2] == unbatched_scores[4] < 1


def test_language_identifier_handles_edge_cases(spark, identifier):
    docs = documents(spark, make_edge_case_rows())
    predictions = collect_tuples(identifier.identify(docs), "lang_pred score")
    assert predictions[:4] == [("und", 0)] * 4
    assert predictions[5:11] == [
        (lang, 1) for lang in ("en", "en", "de", "de", "ru", "en")
    ]
    german_docs = identifier.keep_identified(docs, 0.5, ["de"]).filter("lang = 'de'")
    assert (german_docs.columns, column(german_docs, "doc_id")) == (
        docs.columns,
        [8, 8],
    )
    assert identifier.identify(docs.limit(0)).isEmpty()
    assert set(
        column(LanguageIdentifier.fit(docs.limit(0)).identify(docs), "lang_pred")
    ) == {"und"}


def test_language_ties_are_broken_alphabetically(spark):
    docs = documents(spark, [(1, "same", "zu", None), (2, "same", "af", None)])
    assert (
        collect_tuples(LanguageIdentifier.fit(docs).identify(docs), "lang_pred score")
        == [("af", pytest.approx(0.5))] * 2
    )
