"""Exam results by answer time, by question family and by the learner's VIP level."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, percentile_approx

from chalkhouse.days import ALL_DAYS, DAY_AND_TENANT, Days
from chalkhouse.functions.numbers import coalesce_zero
from chalkhouse.operators.as_of import as_of_join
from chalkhouse.operators.chains import find_chain_roots
from chalkhouse.operators.ranking import first_row_per_key
from chalkhouse.plans.members.pay_history import aggregate_daily_payments
from chalkhouse.sources.feeds import ANSWER, QUESTION
from chalkhouse.sources.records import RecordSource
from chalkhouse.tables.scratch import materialize, materialize_with_metrics

PERCENTILES = (50, 90, 99)

# A percentile's rank error is at most the group size divided by this value.
PERCENTILE_ACCURACY = 1000

# Percentile sketches store doubles, which can't represent every integer beyond this value.
DOUBLE_EXACT_INT_LIMIT = 2**53


def answer_time_percentiles(source: RecordSource, days: Days = ALL_DAYS) -> DataFrame:
    """Return the approximate p50, p90 and p99 of positive answer times per paper and day.

    Each task emits a small sketch per paper, so a paper's answers are never shuffled to a single task.
    """
    paper_keys = ["paperviewid", *DAY_AND_TENANT]
    timed_answers = source.records(ANSWER, days).filter(col("spendtime") > 0)
    estimates = percentile_approx(
        "spendtime", [percent / 100 for percent in PERCENTILES], PERCENTILE_ACCURACY
    )
    percentile_columns = [f"p{percent}" for percent in PERCENTILES]
    summaries, metrics = materialize_with_metrics(
        timed_answers.groupBy(*paper_keys).agg(
            count("*").alias("answers"),
            *(estimates[i].alias(name) for i, name in enumerate(percentile_columns)),
        ),
        inexact=count_if(col(percentile_columns[-1]) >= DOUBLE_EXACT_INT_LIMIT),
    )
    if not metrics["inexact"]:
        return summaries

    outliers = timed_answers.filter(col("spendtime") >= DOUBLE_EXACT_INT_LIMIT)
    by_rounded_time = outliers.groupBy(
        *paper_keys, col("spendtime").cast("double").alias("rounded")
    )
    exact_times = materialize(
        by_rounded_time.agg(F.min("spendtime").alias("true_time"))
    )
    corrected = summaries
    for name in percentile_columns:
        keyed = corrected.withColumn("rounded", col(name).cast("double"))
        joined = keyed.join(exact_times, [*paper_keys, "rounded"], "left")
        corrected = joined.withColumn(name, coalesce("true_time", name)).select(
            *summaries.columns
        )
    return corrected


def family_errors(source: RecordSource, days: Days = ALL_DAYS) -> DataFrame:
    """Count incorrect and correct answers per question family: a root question and all its descendants."""
    question_keys = ["questionid", *DAY_AND_TENANT]
    edges = first_row_per_key(
        source.arrivals(QUESTION, days), question_keys, ["parentid"]
    ).selectExpr("questionid AS node", "nullif(parentid, 0) AS parent", *DAY_AND_TENANT)
    correctness = col("question_answer")
    answer_counts = (
        source.records(ANSWER, days)
        .groupBy(*question_keys)
        .agg(
            count_if(correctness == 0).alias("errcount"),
            count_if(correctness == 1).alias("rightcount"),
        )
    )
    return (
        find_chain_roots(edges, DAY_AND_TENANT)
        .withColumnsRenamed({"node": "questionid", "root": "root_questionid"})
        .join(answer_counts, question_keys, "left")
        .groupBy("root_questionid", "has_cycle", *DAY_AND_TENANT)
        .agg(
            count("*").alias("questions"),
            coalesce_zero(F.sum("errcount")).alias("errcount"),
            coalesce_zero(F.sum("rightcount")).alias("rightcount"),
        )
        .select(
            "root_questionid",
            "questions",
            "has_cycle",
            "errcount",
            "rightcount",
            *DAY_AND_TENANT,
        )
    )


def results_by_vip_level(source: RecordSource, days: Days = ALL_DAYS) -> DataFrame:
    """Count answers, correct answers and learners by each learner's VIP level as of the answer date."""
    daily_learner_counts = (
        source.records(ANSWER, days)
        .groupBy(col("userid").alias("uid"), *DAY_AND_TENANT)
        .agg(
            count("*").alias("answers"),
            count_if(col("question_answer") == 1).alias("right_answers"),
        )
    )
    vip_levels = aggregate_daily_payments(source, Days(last=days.last)).selectExpr(
        "uid", *DAY_AND_TENANT, "vip_level", "true AS paid"
    )
    return (
        as_of_join(daily_learner_counts, vip_levels, ["uid", "dn"], "dt")
        .groupBy(
            col("paid").isNotNull().alias("has_paid"), "vip_level", *DAY_AND_TENANT
        )
        .agg(
            F.sum("answers").alias("answers"),
            F.sum("right_answers").alias("right_answers"),
            count("*").alias("learners"),
        )
        .select(
            "has_paid",
            "vip_level",
            "answers",
            "right_answers",
            "learners",
            *DAY_AND_TENANT,
        )
    )
