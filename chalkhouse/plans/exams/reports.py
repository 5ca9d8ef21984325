"""The seven exam reports, each computed from the answer detail.

The input is either the stored table or the weighted detail, where ``copies`` holds each row's weight.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, least, lit, when

from chalkhouse.days import ALL_DAYS, DAY_AND_TENANT, Days
from chalkhouse.functions.labels import score_band
from chalkhouse.functions.numbers import rounded_ratio, count_ratio
from chalkhouse.operators.joins import Lookup
from chalkhouse.operators.ranking import top_n_by_dense_rank
from chalkhouse.operators.text_lists import sorted_id_list
from chalkhouse.operators.unions import union_by_name
from chalkhouse.plans.exams.detail import ANSWER_DETAIL, build_weighted_detail
from chalkhouse.session import cached, parallel_map
from chalkhouse.sources.feeds import ANSWER
from chalkhouse.sources.records import RecordSource
from chalkhouse.tables.warehouse import Warehouse

# The highest failing score, and the number of distinct scores in each of the two rankings.
PASS_MARK = 60
TOP_N_RANKS = 3

BAND_MEMBERS = "wide/exam_band_members"

PAPER = ("paperviewid", "paperviewname")
RANKED_COLUMNS = (
    "userid",
    *PAPER,
    *"chaptername pointname sitecoursename coursename majorname shortname papername score".split(),
)


def _row_weight(detail: DataFrame) -> Column:
    return col("copies") if "copies" in detail.columns else lit(1)


def _count_if(detail: DataFrame, condition: Column) -> Column:
    return F.sum(when(condition, _row_weight(detail)).otherwise(0))


def aggregate_paper_stats(detail: DataFrame) -> DataFrame:
    """Aggregate the per-paper sums, counts and min/max scores shared by three of the reports."""
    score = col("score")
    weight = _row_weight(detail)
    return detail.groupBy(*PAPER, *DAY_AND_TENANT).agg(
        F.sum(weight).alias("answers"),
        F.sum(col("spendtime").cast("decimal(19,0)") * weight).alias("time_sum"),
        _count_if(detail, score.isNotNull()).alias("scores"),
        F.sum(score * weight).alias("score_sum"),
        F.max(score).alias("highest"),
        F.min(score).alias("lowest"),
        _count_if(detail, score.between(0, PASS_MARK)).alias("unpasscount"),
        _count_if(detail, score > PASS_MARK).alias("passcount"),
    )


def averages(detail: DataFrame) -> DataFrame:
    """Return each paper's mean score and mean answer time."""
    return aggregate_paper_stats(detail).select(
        *PAPER,
        rounded_ratio(col("score_sum"), col("scores"), 4, 1).alias("avgscore"),
        rounded_ratio(col("time_sum"), col("answers"), 10, 1).alias("avgspendtime"),
        *DAY_AND_TENANT,
    )


def extremes(detail: DataFrame) -> DataFrame:
    """Return each paper's highest and lowest score."""
    return aggregate_paper_stats(detail).select(
        *PAPER,
        col("highest").try_cast("decimal(4,1)").alias("maxscore"),
        col("lowest").try_cast("decimal(4,1)").alias("minscore"),
        *DAY_AND_TENANT,
    )


def _with_rate(
    counts: DataFrame, numerator_col: str, complement_col: str, one_sided: bool
) -> DataFrame:
    total = col(numerator_col) + col(complement_col)
    is_included = (total if one_sided else least(numerator_col, complement_col)) > 0
    return counts.filter(is_included).withColumn(
        "rate", count_ratio(col(numerator_col), total)
    )


def pass_rates(detail: DataFrame, one_sided: bool = False) -> DataFrame:
    """Return pass/fail counts and pass rate per paper. ``one_sided`` includes all-pass and all-fail papers."""
    rates = _with_rate(
        aggregate_paper_stats(detail), "passcount", "unpasscount", one_sided
    )
    return rates.select(*PAPER, "unpasscount", "passcount", "rate", *DAY_AND_TENANT)


def error_rates(detail: DataFrame, one_sided: bool = False) -> DataFrame:
    """Return incorrect/correct answer counts and error rate per question. See ``pass_rates`` for ``one_sided``."""
    correctness = col("user_question_answer")
    counts = detail.groupBy("questionid", *DAY_AND_TENANT).agg(
        _count_if(detail, correctness == 0).alias("errcount"),
        _count_if(detail, correctness == 1).alias("rightcount"),
    )
    rates = _with_rate(counts, "errcount", "rightcount", one_sided)
    return rates.select("questionid", "errcount", "rightcount", "rate", *DAY_AND_TENANT)


def _distinct_scores(detail: DataFrame) -> DataFrame:
    return detail.select("paperviewid", "dt", "score").dropna(subset="score").distinct()


def _filter_top_ranked_scores(detail: DataFrame, order: Column) -> DataFrame:
    """Keep rows with a top-ranked score. Ranking only distinct scores avoids skew from a paper's many ties."""
    scores = _distinct_scores(detail)
    top_scores = Lookup(
        top_n_by_dense_rank(scores, ["paperviewid", "dt"], order, TOP_N_RANKS, "rk"),
        scores.columns,
    )
    ranked = top_scores.attach_to(
        detail.select(*RANKED_COLUMNS, *DAY_AND_TENANT, _row_weight(detail).alias("n")),
        "inner",
    )
    return ranked.selectExpr(
        *RANKED_COLUMNS, "rk", *DAY_AND_TENANT, "explode(sequence(1, n)) AS copy"
    ).drop("copy")


def highest_scores(detail: DataFrame) -> DataFrame:
    """Return all rows with one of the three highest distinct scores per paper and day, across tenants."""
    return _filter_top_ranked_scores(detail, desc("score"))


def lowest_scores(detail: DataFrame) -> DataFrame:
    """Return all rows with one of the three lowest distinct scores per paper and day, across tenants."""
    return _filter_top_ranked_scores(detail, asc("score"))


def band_members(detail: DataFrame) -> DataFrame:
    """Count ``answers`` per paper, score band and user."""
    grouped = detail.groupBy(
        *PAPER,
        score_band(col("score")).alias("score_segment"),
        "userid",
        *DAY_AND_TENANT,
    )
    return grouped.agg(F.sum(_row_weight(detail)).alias("answers"))


def band_lists(members: DataFrame) -> DataFrame:
    """Aggregate ``band_members`` rows into one comma-separated list of user IDs per band."""
    lists = sorted_id_list(
        members,
        [*PAPER, "score_segment", *DAY_AND_TENANT],
        "userid",
        "userids",
        col("answers"),
    )
    return lists.select(*PAPER, "score_segment", "userids", *DAY_AND_TENANT)


def band_users(detail: DataFrame) -> DataFrame:
    """Return the users in each score band of each paper as a comma-separated list."""
    return band_lists(band_members(detail))


@dataclass(frozen=True)
class Report:
    """A report definition: its output table, the detail columns it ``reads``, and its sort order."""

    table: str
    compute: Callable[[DataFrame], DataFrame]
    reads: tuple[str, ...]
    order: tuple[str, ...] = ()
    ascending: bool = True

    def read(self, warehouse: Warehouse, days: Days = ALL_DAYS) -> DataFrame:
        df = warehouse.read(self.table, days)
        return df.orderBy(*self.order, ascending=self.ascending) if self.order else df


_PAPER_STATS_COLUMNS = (*PAPER, "score", "spendtime")
AVERAGES = Report(
    "reports/paper_averages",
    averages,
    _PAPER_STATS_COLUMNS,
    ("avgscore", "avgspendtime"),
    ascending=False,
)
EXTREMES = Report("reports/paper_extremes", extremes, _PAPER_STATS_COLUMNS)
PASS_RATES = Report("reports/paper_pass_rates", pass_rates, _PAPER_STATS_COLUMNS)
HIGHEST_SCORES = Report("reports/paper_highest_scores", highest_scores, RANKED_COLUMNS)
LOWEST_SCORES = Report("reports/paper_lowest_scores", lowest_scores, RANKED_COLUMNS)
BAND_USERS = Report(
    "reports/paper_band_users",
    band_users,
    (*PAPER, "score", "userid"),
    ("paperviewid", "score_segment"),
)
ERROR_RATES = Report(
    "reports/question_error_rates",
    error_rates,
    ("questionid", "user_question_answer"),
    ("errcount",),
    ascending=False,
)
EXAM_REPORTS = (
    HIGHEST_SCORES,
    LOWEST_SCORES,
    BAND_USERS,
    AVERAGES,
    EXTREMES,
    PASS_RATES,
    ERROR_RATES,
)


def write_exam_reports(warehouse: Warehouse, days: Days = ALL_DAYS) -> None:
    """Write the reports for ``days`` from the answer detail table, with the score bands as one row per user."""
    detail = warehouse.read(ANSWER_DETAIL, days)
    transforms = {
        report.table: report.compute
        for report in EXAM_REPORTS
        if report is not BAND_USERS
    }
    transforms[BAND_MEMBERS] = band_members

    def write_table(table: str) -> None:
        warehouse.replace_days(
            table,
            transforms[table](detail),
            days,
            lambda: warehouse.stored_days(ANSWER_DETAIL),
        )

    # Spark matches cached data by query plan, so the five reports built on these two DataFrames reuse them.
    with cached(aggregate_paper_stats(detail)), cached(_distinct_scores(detail)):
        parallel_map(warehouse.spark, write_table, transforms)


def write_band_lists(warehouse: Warehouse, days: Days = ALL_DAYS) -> None:
    """Write each score band's user list as a string. A list over Spark's 2 GB limit fails only this report."""
    lists = band_lists(warehouse.read(BAND_MEMBERS, days))
    warehouse.replace_days(
        BAND_USERS.table, lists, days, lambda: warehouse.stored_days(BAND_MEMBERS)
    )


def write_exam_report(
    source: RecordSource, warehouse: Warehouse, report: Report, days: Days = ALL_DAYS
) -> None:
    """Write one report for ``days`` directly from source records, without storing the wide detail table."""
    detail = build_weighted_detail(source, days, (*report.reads, *DAY_AND_TENANT))
    warehouse.replace_days(
        report.table, report.compute(detail), days, lambda: source.days_of(ANSWER)
    )


def read_paper_scorecards(warehouse: Warehouse, days: Days = ALL_DAYS) -> DataFrame:
    """Combine the stored averages, min/max scores and pass rate into one row per paper, day and tenant."""
    df = union_by_name(
        *(
            warehouse.read(report.table, days)
            for report in (AVERAGES, EXTREMES, PASS_RATES)
        )
    )
    metric_columns = [
        name for name in df.columns if name not in (*PAPER, *DAY_AND_TENANT)
    ]
    merged = df.groupBy(*PAPER, *DAY_AND_TENANT).agg(
        *(F.max(name).alias(name) for name in metric_columns)
    )
    return merged.select(*PAPER, *metric_columns, *DAY_AND_TENANT)
