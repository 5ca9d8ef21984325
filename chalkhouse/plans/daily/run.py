"""The daily pipeline: loads, wide tables, history and reports for members, exams and sales.

The three domains are independent and run in parallel. Within a domain, stages run sequentially
and each writes a completion marker when it finishes. The final step publishes all tables to
the catalog.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit, replace

from chalkhouse.days import ALL_DAYS, DAY_AND_TENANT, Days
from chalkhouse.operators.unions import union_by_name
from chalkhouse.plans.daily.catalog import publish_catalog
from chalkhouse.plans.exams.detail import (
    ANSWER_DETAIL,
    write_answer_detail,
    write_dimensions,
)
from chalkhouse.plans.exams.reports import write_band_lists, write_exam_reports
from chalkhouse.plans.loads.clean import load_feeds
from chalkhouse.plans.members.pay_history import get_history_table, merge_history
from chalkhouse.plans.members.reports import write_member_reports
from chalkhouse.plans.members.wide import MEMBER_WIDE, write_member_wide
from chalkhouse.plans.sales.detail import SALE_DETAIL, measured, write_sale_detail
from chalkhouse.session import parallel_map
from chalkhouse.sources.feeds import EXAM_FEEDS, MEMBER_FEEDS, SALE_FEEDS
from chalkhouse.sources.landing import Landing
from chalkhouse.tables.files import Location
from chalkhouse.tables.warehouse import Warehouse

_COMPLETION_MARKER = "complete"

Stages = dict[str, Callable[[Landing, Warehouse, Days], None]]

# The stages of each domain, in dependency order.
EXAM_STAGES: Stages = {
    "load_exams": lambda landing, warehouse, days: load_feeds(
        landing, warehouse, EXAM_FEEDS, days
    ),
    "exam_dimensions": lambda _, warehouse, days: write_dimensions(
        warehouse, warehouse, days
    ),
    "answer_detail": lambda _, warehouse, days: write_answer_detail(warehouse, days),
    "exam_reports": lambda _, warehouse, days: write_exam_reports(warehouse, days),
}
MEMBER_STAGES: Stages = {
    "load_members": lambda landing, warehouse, days: load_feeds(
        landing, warehouse, MEMBER_FEEDS, days
    ),
    "member_wide": lambda _, warehouse, days: write_member_wide(warehouse, days),
    "member_reports": lambda _, warehouse, days: write_member_reports(warehouse, days),
    "pay_history": lambda _, warehouse, days: merge_history(
        warehouse, get_history_table(warehouse), days
    ),
}
SALE_STAGES: Stages = {
    "load_sales": lambda landing, warehouse, days: load_feeds(
        landing, warehouse, SALE_FEEDS, days
    ),
    "sale_detail": lambda _, warehouse, days: write_sale_detail(
        warehouse, days, measured
    ),
}

# Stages that can exceed Spark's size limit for a single value run last. Other tables are published even if they fail.
TEXT_STAGES: Stages = {
    "band_lists": lambda _, warehouse, days: write_band_lists(warehouse, days)
}

STAGES = EXAM_STAGES | MEMBER_STAGES | SALE_STAGES | TEXT_STAGES


def run_warehouse(
    landing: Landing,
    warehouse: Warehouse,
    days: Days = ALL_DAYS,
    catalog_prefix: str = "",
) -> list[str]:
    """Run all stages for ``days``, publish the tables, and return the names of the stages that ran.

    If the last run for this landing folder and date range didn't finish, only its pending stages run.
    An interrupted stage is rerun, which is safe because every stage overwrites its output.
    """
    marker_folder = _resolve_marker_folder(landing, warehouse, days)
    completed_stages = Location(warehouse.spark, marker_folder).names()

    def run_domain(stages: Stages) -> list[str]:
        pending_stages = [name for name in stages if name not in completed_stages]
        for name in pending_stages:
            stages[name](landing, warehouse, days)
            Location(warehouse.spark, f"{marker_folder}/{name}").write_text("")
        return pending_stages

    executed_stages = parallel_map(
        warehouse.spark, run_domain, [EXAM_STAGES, MEMBER_STAGES, SALE_STAGES]
    )
    try:
        executed_stages.append(run_domain(TEXT_STAGES))
    finally:
        publish_catalog(warehouse, catalog_prefix)
    Location(warehouse.spark, f"{marker_folder}/{_COMPLETION_MARKER}").write_text("")
    return [name for names in executed_stages for name in names]


def _resolve_marker_folder(landing: Landing, warehouse: Warehouse, days: Days) -> str:
    """Return the marker folder of the latest run if it is unfinished, otherwise that of a new run."""
    runs_folder = f"{warehouse.folder}/_runs/{landing.source}/{days}"
    latest = len(Location(warehouse.spark, runs_folder).names())
    is_unfinished = (
        latest
        and not Location(
            warehouse.spark, f"{runs_folder}/{latest}/{_COMPLETION_MARKER}"
        ).exists()
    )
    return f"{runs_folder}/{latest if is_unfinished else latest + 1}"


def run_figures(warehouse: Warehouse, days: Days = ALL_DAYS) -> DataFrame:
    """Count wide table rows and history periods per day and tenant. Periods are counted on their start day."""
    periods = (
        get_history_table(warehouse)
        .read()
        .withColumn("dt", replace("start_time", lit("-")))
    )
    tables = {
        "member_rows": warehouse.read(MEMBER_WIDE, days),
        "history_rows": days.restrict(periods),
        "answer_rows": warehouse.read(ANSWER_DETAIL, days),
        "sale_rows": warehouse.read(SALE_DETAIL, days),
    }
    df = union_by_name(
        *(
            table.select(*DAY_AND_TENANT, lit(1).alias(name))
            for name, table in tables.items()
        )
    )
    return df.groupBy(*DAY_AND_TENANT).agg(
        *(count(name).alias(name) for name in tables)
    )
