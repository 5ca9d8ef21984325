"""Audit the answer detail joins for dropped rows and fan-out.

Both audits multiply the match counts of each dimension instead of building the detail rows.
"""

from __future__ import annotations

from functools import partial
from math import prod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from chalkhouse.days import ALL_DAYS, DAY_AND_TENANT, Days
from chalkhouse.functions.numbers import coalesce_zero
from chalkhouse.operators.joins import Lookup, join_lookups
from chalkhouse.plans.exams.detail import CHAPTER, DIMENSIONS, match_counts
from chalkhouse.session import parallel_map, run_in_parallel
from chalkhouse.sources.feeds import ANSWER
from chalkhouse.sources.records import RecordSource
from chalkhouse.tables.scratch import materialize


def audit_dimension_joins(source: RecordSource, days: Days = ALL_DAYS) -> DataFrame:
    """Count answers that are unmatched in each dimension, dropped or duplicated by the joins, per day and tenant."""
    lookups = parallel_map(
        source.spark, partial(match_counts, source, days), DIMENSIONS
    )
    answers = join_lookups(source.records(ANSWER, days), lookups)
    fanout = coalesce_zero(prod(col(dimension.matches) for dimension in DIMENSIONS))
    return answers.groupBy(*DAY_AND_TENANT).agg(
        count("*").alias("answers"),
        *(
            count_if(col(dimension.matches).isNull()).alias(f"no_{dimension.name}")
            for dimension in DIMENSIONS
        ),
        count_if(fanout == 0).alias("dropped"),
        count_if(fanout > 1).alias("multiplied"),
        F.sum(fanout).alias("detail_rows"),
    )


def chapter_fanout(source: RecordSource, days: Days = ALL_DAYS) -> DataFrame:
    """Compare row counts of the legacy ``whole_chapter`` detail and the exact detail, per paper and knowledge point."""
    other_dimensions = [
        dimension for dimension in DIMENSIONS if dimension is not CHAPTER
    ]
    question_points, *lookups = run_in_parallel(
        source.spark,
        partial(match_counts, source, days, CHAPTER, ["pointid"]),
        *(
            partial(match_counts, source, days, dimension)
            for dimension in other_dimensions
        ),
    )
    answers = join_lookups(source.records(ANSWER, days), lookups, "inner")
    fanout = prod(col(dimension.matches) for dimension in other_dimensions)
    chapter_keys = ["chapterid", *DAY_AND_TENANT]
    per_question = answers.groupBy("paperviewid", "questionid", *chapter_keys).agg(
        F.sum(fanout).alias("answers"),
        coalesce_zero(F.sum(when(col("question_answer") == 0, fanout))).alias("wrong"),
    )
    points = question_points.rows.groupBy(*chapter_keys, "pointid").agg(
        F.sum(CHAPTER.matches).alias("links")
    )
    per_question, chapter_points = run_in_parallel(
        source.spark,
        partial(materialize, per_question),
        partial(Lookup, points, chapter_keys),
    )
    per_chapter = per_question.groupBy("paperviewid", *chapter_keys).agg(
        F.sum("answers").alias("answers"), F.sum("wrong").alias("wrong")
    )

    keys = ["paperviewid", "pointid", *DAY_AND_TENANT]
    metric_cols = ["legacy_rows", "legacy_wrong", "detail_rows"]
    legacy = chapter_points.attach_to(per_chapter, "inner").selectExpr(
        *keys,
        "answers * links AS legacy_rows",
        "wrong * links AS legacy_wrong",
        "0L AS detail_rows",
    )
    exact = question_points.attach_to(per_question, "inner").selectExpr(
        *keys,
        "0L AS legacy_rows",
        "0L AS legacy_wrong",
        f"answers * {CHAPTER.matches} AS detail_rows",
    )
    totals = (
        legacy.unionByName(exact)
        .groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in metric_cols))
    )
    return totals.select("paperviewid", "pointid", *metric_cols, *DAY_AND_TENANT)
