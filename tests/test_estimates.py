"""Tests for approximate queries and models: error bounds and prediction quality on holdout days."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from math import log
from random import Random

import numpy as np
import pytest

from chalkhouse.cross_check import with_views
from chalkhouse.plans.learning.answer_model import predict_answer_correctness
from chalkhouse.plans.learning.queries import (
    answer_correctness_model,
    answer_time_percentiles_approx,
)
from chalkhouse.plans.sales.payment_model import predict_payment_probabilities
from chalkhouse.plans.sales.queries import order_payment_model
from chalkhouse.plans.traffic.queries import page_long_run_share
from tests.helpers import (
    DAY,
    NEXT_DAY,
    collect_multiset,
    column,
    make_record,
    make_json_line,
    make_page_view,
    run_duckdb_query,
    collect_tuples,
)


def test_approx_percentiles_are_within_rank_error_bounds(spark, deliver):
    rng = Random(1)
    times_by_paper = {
        1: [int(rng.lognormvariate(8, 2)) for _ in range(20_000)],
        2: [7],
        3: [5, 5, 0, -1, 2**53 + 1],
        4: [0],
    }
    times_by_paper[5] = [2**53 + 1, 2**53 + 1, 2**60]
    answers = [
        make_record(paperviewid=paper, spendtime=time)
        for paper in times_by_paper
        for time in times_by_paper[paper]
    ]
    landing = deliver(exam_answers=answers)
    result = collect_tuples(
        answer_time_percentiles_approx(spark, landing.folder),
        "paperviewid answers p50 p90 p99",
    )
    assert sorted(paper for paper, *_ in result) == [1, 2, 3, 5]
    for paper, count, *estimates in result:
        values = sorted(time for time in times_by_paper[paper] if time > 0)
        assert count == len(values)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in values
            assert bisect_left(values, estimate) <= count * (quantile + 0.005) + 1
            assert bisect_right(values, estimate) >= count * (quantile - 0.005) - 1


def test_long_run_shares_match_exact_pagerank(spark, deliver):
    rng, pages = Random(2), range(1, 9)
    transitions = [(rng.randrange(8), rng.randrange(9)) for _ in range(300)]
    landing = deliver(
        page_topic=[make_page_view(0, *transition) for transition in transitions]
        + [None, make_page_view("x", 1, 99)]
    )
    counts = Counter(transitions)
    adjacency = np.array(
        [[counts[source, target] for target in pages] for source in pages]
    )
    out_degrees = adjacency.sum(axis=1)
    exact_ranks = np.linalg.solve(
        np.eye(8) - 0.85 * adjacency.T / np.maximum(out_degrees, 1), np.ones(8)
    )
    actual_pages, actual_out_degrees, shares = zip(
        *sorted(collect_tuples(page_long_run_share(spark, landing.folder)))
    )
    assert (actual_pages, actual_out_degrees) == (tuple(pages), tuple(out_degrees))
    assert shares == pytest.approx(exact_ranks / exact_ranks.sum(), abs=1e-8)


def test_answer_model_log_loss_beats_per_question_baseline(spark, sample_tables):
    folder = str(sample_tables / "sf0.01")
    holdout_sql = """SELECT userid, questionid, dn, question_answer,
            (count(*) FILTER (dt < '20190722' AND question_answer = 1) OVER q + 1)::DOUBLE
            / (count(*) FILTER (dt < '20190722') OVER q + 2) AS own_rate
        FROM answer_records WHERE question_answer IN (0, 1)
        WINDOW q AS (PARTITION BY questionid, dn) QUALIFY dt >= '20190722'"""
    answers = collect_tuples(run_duckdb_query(folder, with_views(holdout_sql)))
    predicted = {
        row[:3]: row[3]
        for row in collect_tuples(answer_correctness_model(spark, folder))
    }
    assert predicted.keys() == {row[:3] for row in answers}
    model_loss = -sum(
        log(predicted[row[:3]] if row[3] else 1 - predicted[row[:3]]) for row in answers
    )
    baseline_loss = -sum(
        log(rate if is_correct else 1 - rate) for *_, is_correct, rate in answers
    )
    assert model_loss < 0.97 * baseline_loss


def test_answer_model_has_no_label_leakage(deliver):
    training_rows = [
        make_record(userid=user, questionid=question_id, question_answer=user)
        for user in (0, 1, 2)
        for question_id in range(9)
    ]

    def predict_with_label(label: int) -> dict:
        holdout_rows = [
            make_record(userid=user, questionid=99, question_answer=label, dt=NEXT_DAY)
            for user in (0, 1, 1, 2)
        ]
        return dict(
            collect_tuples(
                predict_answer_correctness(
                    deliver(exam_answers=training_rows + holdout_rows), NEXT_DAY
                ),
                "userid p_right",
            )
        )

    probabilities = predict_with_label(0)
    assert probabilities == predict_with_label(1)
    assert 0 < probabilities[0] < probabilities[2] < probabilities[1] < 1


def test_payment_model_auc_exceeds_threshold(spark, sample_tables):
    folder = str(sample_tables / "sf0.01")
    paid_orders = set(
        collect_tuples(
            run_duckdb_query(
                folder, with_views("SELECT orderid, dn FROM course_pay_records")
            )
        )
    )
    predictions = collect_tuples(order_payment_model(spark, folder))
    paid_scores, unpaid_scores = (
        np.array([row[2] for row in predictions if (row[:2] in paid_orders) == is_paid])
        for is_paid in (True, False)
    )
    assert (
        np.mean(np.sign(np.subtract.outer(paid_scores, unpaid_scores)) + 1) / 2 > 0.62
    )


def test_payment_model_has_no_label_leakage(deliver):
    carts = [
        make_record(orderid=i, sellmoney=10 * i + 10, discount=i % 3) for i in range(40)
    ]
    carts += [
        make_record(orderid=0, dt=NEXT_DAY),
        make_record(orderid=None, dt=NEXT_DAY),
    ]
    edge_case_prices = (None, -5, 0, 50, 999_999)
    carts += [
        make_record(orderid=f"new {price}", sellmoney=price, discount=5, dt=NEXT_DAY)
        for price in edge_case_prices
    ]
    payments = [make_json_line(orderid=str(i), dt=NEXT_DAY) for i in range(15)]
    predictions_df = predict_payment_probabilities(
        deliver(cart_entries=carts, course_pay_log=payments), NEXT_DAY
    )
    landing_with_label = deliver(
        cart_entries=carts,
        course_pay_log=[*payments, make_json_line(orderid="new 999999")],
    )
    assert collect_multiset(predictions_df) == collect_multiset(
        predict_payment_probabilities(landing_with_label, NEXT_DAY)
    )
    probability_by_order = dict(collect_tuples(predictions_df, "orderid p_paid"))
    assert len(probability_by_order) == 5
    assert all(0 < probability < 1 for probability in probability_by_order.values())
    assert probability_by_order["new 50"] > probability_by_order["new 999999"]


def test_models_predict_one_half_without_training_data(deliver):
    landing = deliver(
        cart_entries=[make_record(orderid="a")],
        exam_answers=[make_record(question_answer=1)],
    )
    assert (
        column(predict_payment_probabilities(landing, DAY), "p_paid")
        == column(predict_answer_correctness(landing, DAY), "p_right")
        == [0.5]
    )
