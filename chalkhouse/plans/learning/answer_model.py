"""Predict answer correctness per learner and question using a Rasch model with normal priors.

The log-odds of a correct answer are an intercept plus the question's ``ease`` plus the learner's
``ability``. There is one effect per learner and per question, so both are kept in tables. Fitting
alternates between them, each iteration taking one Newton step for all learners or all questions at once.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import cycle
from math import inf, log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, count_if, lit, sqrt

from chalkhouse.functions.numbers import (
    clamp,
    logistic,
    clip_probability,
    coalesce_zero,
)
from chalkhouse.operators.joins import Lookup
from chalkhouse.sources.feeds import ANSWER
from chalkhouse.sources.records import RecordSource
from chalkhouse.tables.scratch import materialize_with_metrics, drop_materialized

USER_QUESTION_KEYS = ("userid", "questionid", "dn")
EFFECT_KEYS = {"ease": ("questionid", "dn"), "ability": ("userid", "dn")}

# L2 regularization strength. Effects shrink toward 0, which is also the effect of an unseen learner or question.
PRIOR_PRECISION = 1.0

# Steps are clipped to a decaying limit, so an effect can't oscillate indefinitely.
MAX_STEP_SIZE = 2.0
ITERATIONS_PER_STEP_LIMIT = 8


def predict_answer_correctness(
    source: RecordSource, first_scored_day: str, tolerance: float = 0.02
) -> DataFrame:
    """Predict ``p_right`` for each learner-question pair seen from ``first_scored_day`` on, training on earlier days.

    Fitting stops once the root mean square of each effect's latest step, in log-odds, is within ``tolerance``.
    """
    is_training = col("dt") < first_scored_day
    pairs, totals = materialize_with_metrics(
        source.records(ANSWER)
        .filter(col("question_answer").isin(0, 1))
        .groupBy(*USER_QUESTION_KEYS)
        .agg(
            count_if(is_training).alias("answers"),
            count_if(is_training & (col("question_answer") == 1)).alias(
                "right_answers"
            ),
            bool_or(~is_training).alias("is_scored"),
        ),
        right=coalesce_zero(F.sum("right_answers")),
        wrong=coalesce_zero(F.sum(col("answers") - col("right_answers"))),
    )
    intercept = log((totals["right"] + 1) / (totals["wrong"] + 1))
    effects: dict[str, Lookup] = {}
    rms_steps = dict.fromkeys(EFFECT_KEYS, inf)
    iterations = enumerate(cycle(EFFECT_KEYS))
    while max(rms_steps.values()) > tolerance:
        iteration, name = next(iterations)
        step_limit = MAX_STEP_SIZE / (1 + iteration // ITERATIONS_PER_STEP_LIMIT)
        updated = _update_effect(
            _with_probability(pairs.filter("answers > 0"), intercept, effects),
            name,
            step_limit,
        )
        if name in effects:
            drop_materialized(effects[name].rows)
        effects[name], rms_steps[name] = updated, updated.figures["typical_step"] or 0.0
    scored = _with_probability(pairs.filter("is_scored"), intercept, effects)
    return scored.select(
        *USER_QUESTION_KEYS, clip_probability(col("chance")).alias("p_right")
    )


def _with_probability(
    pairs: DataFrame, intercept: float, effects: Mapping[str, Lookup]
) -> DataFrame:
    for name in EFFECT_KEYS:
        if name in effects:
            pairs = effects[name].attach_to(pairs).drop("step").fillna(0.0, name)
        else:
            pairs = pairs.withColumn(name, lit(0.0))
    return pairs.withColumn(
        "chance", logistic(intercept + col("ease") + col("ability"))
    )


def _update_effect(pairs: DataFrame, name: str, step_limit: float) -> Lookup:
    """Apply one Newton step to the effect ``name``, holding the other effect fixed."""
    probability = col("chance")
    answer_count = col("answers")
    effect = F.max(name)
    gradient = (
        F.sum(col("right_answers") - answer_count * probability)
        - PRIOR_PRECISION * effect
    )
    curvature = F.sum(answer_count * probability * (1 - probability)) + PRIOR_PRECISION
    step = clamp(gradient / curvature, -step_limit, step_limit)
    updated = pairs.groupBy(*EFFECT_KEYS[name]).agg(
        (effect + step).alias(name), step.alias("step")
    )
    return Lookup(updated, EFFECT_KEYS[name], typical_step=sqrt(avg(col("step") ** 2)))
