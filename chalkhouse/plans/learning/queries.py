"""Self-contained learning queries, each over the raw tables of a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chalkhouse.plans.learning import results
from chalkhouse.plans.learning.answer_model import predict_answer_correctness
from chalkhouse.plans.learning.videos import watch_time
from chalkhouse.sources.landing import Landing
from chalkhouse.sources.messages import QUIZ_TOPIC, quiz_answers, filter_well_formed


def video_watch_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return watch time per learner and video, counting rewatched intervals once."""
    return watch_time(Landing(spark, folder))


def answer_time_percentiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate p50, p90 and p99 answer times per paper and day, showing the tail that the mean hides."""
    return results.answer_time_percentiles(Landing(spark, folder))


def question_family_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Return incorrect and correct answer counts, rolled up to the root of each question hierarchy."""
    return results.family_errors(Landing(spark, folder))


def exam_results_by_vip_level(spark: SparkSession, folder: str) -> DataFrame:
    """Return exam results grouped by each learner's VIP level as of the answer date."""
    return results.results_by_vip_level(Landing(spark, folder))


def answer_correctness_model(
    spark: SparkSession, folder: str, first_scored_day: str = "20190722"
) -> DataFrame:
    """Predict the probability of a correct answer per learner and question from ``first_scored_day`` on."""
    return predict_answer_correctness(Landing(spark, folder), first_scored_day)
