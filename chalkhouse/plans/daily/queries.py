"""Self-contained query entry points for the daily pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chalkhouse.days import ALL_DAYS
from chalkhouse.plans.daily.catalog import count_published_rows
from chalkhouse.plans.daily.run import run_figures, run_warehouse
from chalkhouse.plans.exams.detail import ANSWER_DETAIL
from chalkhouse.plans.exams.reports import AVERAGES
from chalkhouse.plans.members.reports import count_table_name
from chalkhouse.plans.members.wide import MEMBER_WIDE
from chalkhouse.plans.runs import create_run
from chalkhouse.sources.feeds import WAREHOUSE_FEEDS
from chalkhouse.tables.warehouse import get_clean_table_name


def warehouse_daily_run(spark: SparkSession, folder: str) -> DataFrame:
    """Build the full warehouse for all days in a landing folder, and return row counts for its wide tables."""
    landing, warehouse = create_run(spark, folder)
    run_warehouse(landing, warehouse)
    return run_figures(warehouse)


def warehouse_catalog_publish_job(
    spark: SparkSession, folder: str, first_new_day: str = "20190722"
) -> DataFrame:
    """Run the pipeline for the days before ``first_new_day``, then for the rest, and count the published rows."""
    landing, warehouse = create_run(spark, folder)
    for days in ALL_DAYS.cut_before([first_new_day]):
        run_warehouse(landing, warehouse, days)
    tables_by_label = {
        feed.name: get_clean_table_name(feed) for feed in WAREHOUSE_FEEDS
    } | {
        "member_wide": MEMBER_WIDE,
        "answer_detail": ANSWER_DETAIL,
        "member_levels": count_table_name("memberlevel"),
        "paper_averages": AVERAGES.table,
    }
    return count_published_rows(spark, tables_by_label)
