"""Self-contained exam queries: each takes a landing folder and runs all the steps it needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chalkhouse.plans.exams import detail, reports
from chalkhouse.plans.exams.audits import chapter_fanout, audit_dimension_joins
from chalkhouse.plans.loads.clean import load_feed
from chalkhouse.plans.runs import create_run
from chalkhouse.session import run_in_parallel
from chalkhouse.sources.feeds import ANSWER
from chalkhouse.sources.landing import Landing
from chalkhouse.tables.warehouse import Warehouse


def _build_dimension(
    spark: SparkSession, folder: str, dimension: detail.Dimension
) -> DataFrame:
    landing, warehouse = create_run(spark, folder)
    detail.write_dimensions(landing, warehouse, dimensions=[dimension])
    return warehouse.read(dimension.table)


def exam_chapter_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Return chapters joined to their chapter list, knowledge points and each point's questions."""
    return _build_dimension(spark, folder, detail.CHAPTER)


def exam_course_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Return site courses joined to their base course and subjects."""
    return _build_dimension(spark, folder, detail.COURSE)


def exam_major_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Return majors joined to their exam site and business line."""
    return _build_dimension(spark, folder, detail.MAJOR)


def exam_paper_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Return paper views joined to their paper and left-joined to their exam centers."""
    return _build_dimension(spark, folder, detail.PAPER)


def exam_question_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Return questions joined to their question type."""
    return _build_dimension(spark, folder, detail.QUESTION)


def _build_answer_detail_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    landing, warehouse = create_run(spark, folder)
    run_in_parallel(
        spark,
        lambda: load_feed(landing, warehouse, ANSWER),
        lambda: detail.write_dimensions(landing, warehouse),
    )
    detail.write_answer_detail(warehouse)
    return warehouse


def exam_answer_detail_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build the answer detail table: answers joined to their course, chapter, major, paper and question."""
    return _build_answer_detail_warehouse(spark, folder).read(detail.ANSWER_DETAIL)


def exam_reports_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the seven reports from the answer detail table, and return each paper's scorecard."""
    warehouse = _build_answer_detail_warehouse(spark, folder)
    reports.write_exam_reports(warehouse)
    reports.write_band_lists(warehouse)
    return reports.read_paper_scorecards(warehouse)


def _run_report(spark: SparkSession, folder: str, report: reports.Report) -> DataFrame:
    landing, warehouse = create_run(spark, folder)
    reports.write_exam_report(landing, warehouse, report)
    return report.read(warehouse)


def paper_average_score_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return each paper's mean score and mean answer time, ordered by mean score descending."""
    return _run_report(spark, folder, reports.AVERAGES)


def paper_score_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each paper's highest and lowest score."""
    return _run_report(spark, folder, reports.EXTREMES)


def paper_highest_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the users with one of the three highest distinct scores per paper and day."""
    return _run_report(spark, folder, reports.HIGHEST_SCORES)


def paper_lowest_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the users with one of the three lowest distinct scores per paper and day."""
    return _run_report(spark, folder, reports.LOWEST_SCORES)


def paper_score_band_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return the users in each score band of each paper."""
    return _run_report(spark, folder, reports.BAND_USERS)


def paper_pass_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Return passing and failing answer counts and the pass rate per paper."""
    return _run_report(spark, folder, reports.PASS_RATES)


def question_error_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Return incorrect and correct answer counts and the error rate per question, most errors first."""
    return _run_report(spark, folder, reports.ERROR_RATES)


def exam_link_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the answers that the detail joins drop for missing catalog entries or duplicate through fan-out."""
    return audit_dimension_joins(Landing(spark, folder))


def exam_detail_chapter_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the fan-out per paper when each answer is joined to every question of its chapter."""
    return chapter_fanout(Landing(spark, folder))
