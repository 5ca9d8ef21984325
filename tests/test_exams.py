"""Tests for the answer detail table and the exam reports."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from chalkhouse import Days, Kind, Landing
from chalkhouse.cross_check import get_sql
from chalkhouse.operators.joins import BROADCAST_LIMIT_SETTING
from chalkhouse.plans.exams import reports
from chalkhouse.plans.exams.audits import chapter_fanout
from chalkhouse.plans.exams.detail import (
    ANSWER_DETAIL,
    DETAIL_COLUMNS,
    answer_detail,
    write_answer_detail,
    write_dimensions,
)
from chalkhouse.plans.loads.clean import load_feed
from chalkhouse.session import session_setting
from chalkhouse.sources.feeds import ANSWER
from chalkhouse.tables.warehouse import repartition_and_sort
from tests.helpers import (
    DAY,
    NEXT_DAY,
    collect_multiset,
    list_data_files,
    make_record,
    make_exam_catalog,
    create_df,
    get_query_plan,
    run_duckdb_query,
    collect_tuples,
)


def create_detail_df(spark, scores_by_paper: dict[int, list]):
    """Create a detail DataFrame from each paper's scores. Each entry is a score or a ``(score, tenant)`` tuple."""
    rows = []
    for paper in scores_by_paper:
        for item in scores_by_paper[paper]:
            score, tenant = item if isinstance(item, tuple) else (item, "north")
            rows.append((8 + len(rows), paper, score and Decimal(score), tenant))
    scores_df = create_df(
        spark, "userid bigint, paperviewid bigint, score decimal(10,1), dn string", rows
    )
    null_columns = {
        name: lit(None).cast("string")
        for name in reports.RANKED_COLUMNS
        if name not in scores_df.columns
    }
    return scores_df.withColumns(
        {**null_columns, "dt": lit(DAY), "spendtime": col("userid")}
    )


def test_pass_rates_treat_sixty_as_failing_and_optionally_include_one_sided_papers(
    spark,
):
    df = create_detail_df(
        spark, {1: ["0", "60", "60.1", "-0.1", None], 2: ["101"], 3: [None]}
    )
    columns = "paperviewid unpasscount passcount rate"
    assert collect_tuples(reports.pass_rates(df), columns) == [
        (1, 2, 1, Decimal("0.33"))
    ]
    assert sorted(collect_tuples(reports.pass_rates(df, one_sided=True), columns))[
        1:
    ] == [(2, 0, 1, 1)]


def test_metrics_are_null_on_decimal_overflow(spark):
    df = create_detail_df(
        spark, {1: ["0.1", "0.2", None], 2: ["5000", "-3"], 3: [None]}
    )
    assert sorted(
        collect_tuples(reports.averages(df), "paperviewid avgscore avgspendtime")
    ) == [
        (1, Decimal("0.2"), 9),
        (2, None, Decimal("11.5")),
        (3, None, 13),
    ]
    extremes = sorted(
        collect_tuples(reports.extremes(df), "paperviewid maxscore minscore")
    )
    assert extremes[1:] == [(2, None, -3), (3, None, None)]


def test_scores_are_dense_ranked_across_tenants(spark):
    df = create_detail_df(spark, {1: ["90", "90", ("80", "south"), "70", "60", None]})
    assert sorted(collect_tuples(reports.highest_scores(df), "rk score")) == [
        (1, 90),
        (1, 90),
        (2, 80),
        (3, 70),
    ]
    assert sorted(collect_tuples(reports.lowest_scores(df), "rk score")) == [
        (1, 60),
        (2, 70),
        (3, 80),
    ]


def test_band_lists_include_out_of_range_scores(spark):
    df = create_detail_df(spark, {1: ["0", "20", "5", "20.1", "101", None]})
    users_by_band = dict(
        collect_tuples(reports.band_users(df), "score_segment userids")
    )
    assert users_by_band == {"0-20": "10,8,9", "20-40": "11", None: "12,13"}


@pytest.mark.parametrize(
    "report", reports.EXAM_REPORTS, ids=lambda report: report.compute.__name__
)
def test_report_matches_for_weighted_and_exploded_rows(spark, report):
    df = create_detail_df(
        spark, {1: ["0", "60", "60.1", "99", "99", None], 2: ["101", "3"]}
    )
    weighted_df = df.withColumns(
        {"copies": col("userid") % 3 + 1, "user_question_answer": col("userid") % 2}
    )
    weighted_df = weighted_df.withColumn("questionid", col("paperviewid"))
    exploded_df = weighted_df.selectExpr(
        "* EXCEPT (copies)", "explode(sequence(1, copies))"
    )
    assert (
        collect_multiset(report.compute(weighted_df))
        == collect_multiset(report.compute(exploded_df))
        != {}
    )


def test_answers_join_small_catalog_without_shuffle(spark, sample_tables):
    detail_df = answer_detail(Landing(spark, sample_tables / "sf0.001"))
    assert len(set(detail_df.columns)) == len(DETAIL_COLUMNS) == 119
    assert "hashpartitioning" not in get_query_plan(detail_df)


def test_answer_detail_matches_sql_when_catalog_exceeds_broadcast_limit(
    spark, sample_tables, warehouse, no_broadcasts
):
    landing = Landing(spark, sample_tables / "sf0.001")
    days = Days(DAY, NEXT_DAY)
    load_feed(landing, warehouse, ANSWER)
    write_dimensions(landing, warehouse, days)
    write_answer_detail(warehouse, days)
    expected = [
        row
        for row in collect_tuples(
            run_duckdb_query(landing.folder, get_sql("answer_detail"))
        )
        if row[-2] in days
    ]
    assert collect_multiset(warehouse.read(ANSWER_DETAIL)) == Counter(expected)
    assert (
        len(list_data_files(warehouse.path(ANSWER_DETAIL)))
        == len({row[-2:] for row in expected})
        > 1
    )


@pytest.mark.parametrize("limit", [2**26, 2000], ids=["all_days_fit", "one_day_fits"])
def test_rerun_removes_stale_rows_at_any_broadcast_limit(
    spark, deliver, warehouse, limit
):
    partitions = [
        dict(dt=day, dn=tenant)
        for day in (DAY, NEXT_DAY)
        for tenant in ("north", "south")
    ]
    write_dimensions(
        deliver(
            catalog_log=[
                row
                for partition in partitions
                for row in make_exam_catalog(**partition)
            ]
        ),
        warehouse,
    )
    for unmatched_tenant in ("nobody", "south"):
        answers = [
            make_record(majorid=int(partition["dn"] == unmatched_tenant), **partition)
            for partition in partitions
        ]
        load_feed(deliver(Kind.CORRECTION, exam_answers=answers), warehouse, ANSWER)
        with session_setting(spark, BROADCAST_LIMIT_SETTING, str(limit)):
            write_answer_detail(warehouse)
    assert sorted(collect_tuples(warehouse.read(ANSWER_DETAIL), "dt dn")) == [
        (DAY, "north"),
        (NEXT_DAY, "north"),
    ]


def test_wide_rows_are_not_sorted_or_shuffled_after_joins(
    deliver, warehouse, write_plans
):
    tenants = ["north", "~odd", "~other"]
    catalog = [row for tenant in tenants for row in make_exam_catalog(dn=tenant)]
    landing = deliver(
        catalog_log=catalog,
        exam_answers=[make_record(userid=n, dn=tenants[n % 3]) for n in range(9)],
    )
    load_feed(landing, warehouse, ANSWER)
    write_dimensions(landing, warehouse)
    write_answer_detail(warehouse)
    post_join_plan, join_node, _ = write_plans[
        warehouse.path(ANSWER_DETAIL)
    ].rpartition("BroadcastHashJoin")
    assert (
        join_node and "Sort" not in post_join_plan and "Exchange" not in post_join_plan
    )
    assert sorted(collect_tuples(warehouse.read(ANSWER_DETAIL), "userid dn")) == [
        (n, tenants[n % 3]) for n in range(9)
    ]


def test_loaded_answers_are_distributed_across_tasks_without_shuffle(
    spark, tmp_path, deliver, warehouse, write_plans
):
    landing = Landing(spark, tmp_path / "landing")
    select_exprs = (
        "string(id) AS userid",
        "md5(string(id)) AS useranswer",
        f"'{DAY}' AS dt",
        "'north' AS dn",
    )
    spark.range(1_000_000, numPartitions=1).selectExpr(*select_exprs).write.parquet(
        landing.feed_path(ANSWER)
    )
    load_feed(landing, warehouse, ANSWER)
    write_dimensions(deliver(catalog_log=make_exam_catalog()), warehouse)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
        write_answer_detail(warehouse)
    assert "partitioning" not in write_plans[warehouse.path(ANSWER_DETAIL)]
    rows_per_file = [
        pq.read_metadata(file).num_rows
        for file in list_data_files(warehouse.path(ANSWER_DETAIL))
    ]
    assert (
        sum(rows_per_file)
        == warehouse.read(ANSWER_DETAIL).select("userid").distinct().count()
        == 1_000_000
    )
    assert max(rows_per_file) <= 250_000


def test_repartition_and_sort_splits_single_input_partition(spark):
    answers_df = spark.range(100_000, numPartitions=1).selectExpr(
        "id", f"'{DAY}' AS dt", "'north' AS dn"
    )
    partition_sizes = [
        size
        for _, size in collect_tuples(
            repartition_and_sort(answers_df, ["id"])
            .groupBy(spark_partition_id())
            .count()
        )
    ]
    assert sum(partition_sizes) == 100_000 and max(partition_sizes) < 50_000


def test_repartition_and_sort_splits_hot_key_across_partitions(spark):
    answers_df = spark.range(100_000).selectExpr(
        "id", "0 AS questionid", f"'{DAY}' AS dt", "'north' AS dn"
    )
    partition_counts_df = (
        repartition_and_sort(answers_df, ["questionid"])
        .groupBy(spark_partition_id())
        .count()
    )
    partition_sizes = [size for _, size in collect_tuples(partition_counts_df)]
    assert sum(partition_sizes) == 100_000 and max(partition_sizes) < 50_000


def test_fanout_audit_matches_row_counts_of_both_joins(spark, sample_tables):
    landing = Landing(spark, sample_tables / "sf0.001")
    day = Days.one(DAY)
    keys = ["paperviewid", "pointid", "dn"]
    audit_rows = collect_tuples(
        chapter_fanout(landing, day), [*keys, "detail_rows", "legacy_rows"]
    )
    for whole_chapter in (False, True):
        join_counts_df = (
            answer_detail(landing, day, keys, whole_chapter).groupBy(keys).count()
        )
        assert set(collect_tuples(join_counts_df)) == {
            (*row[:3], row[3 + whole_chapter])
            for row in audit_rows
            if row[3 + whole_chapter]
        }
