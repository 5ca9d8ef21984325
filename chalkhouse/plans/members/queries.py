"""Self-contained member queries: each takes a landing folder and runs all the steps it depends on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chalkhouse.days import DAY_AND_TENANT
from chalkhouse.plans.loads.clean import load_feeds
from chalkhouse.plans.members import pay_history, reports
from chalkhouse.plans.members.adverts import advert_outcomes
from chalkhouse.plans.members.wide import MEMBER_WIDE, member_wide, write_member_wide
from chalkhouse.plans.runs import create_run
from chalkhouse.sources.feeds import MEMBER_FEEDS
from chalkhouse.sources.landing import Landing
from chalkhouse.tables.warehouse import Warehouse


def _build_member_wide_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    landing, warehouse = create_run(spark, folder)
    load_feeds(landing, warehouse, MEMBER_FEEDS)
    write_member_wide(warehouse)
    return warehouse


def member_wide_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the member feeds and build the wide member table from them."""
    return _build_member_wide_warehouse(spark, folder).read(MEMBER_WIDE)


def member_wide_source_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return members with their source site and VIP ids, even if unmatched, and an amount of 0 for non-payers."""
    columns = (
        "uid siteid sitename paymoney vip_id vip_level vip_next_level dt dn".split()
    )
    return member_wide(Landing(spark, folder), columns=columns, source_keys=True)


def member_reports_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the seven member reports from the wide table and return the six count reports."""
    warehouse = _build_member_wide_warehouse(spark, folder)
    reports.write_member_reports(warehouse)
    return reports.read_member_counts(warehouse)


def member_top_payers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three members by amount paid per member level, tenant and day."""
    landing, warehouse = create_run(spark, folder)
    reports.write_top_payers(
        warehouse,
        member_wide(landing, columns=[*reports.PAYER_COLUMNS, *DAY_AND_TENANT]),
    )
    return reports.read_top_payers(warehouse)


def member_pay_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build the payment history incrementally, merging one day at a time into an initially empty table."""
    landing, warehouse = create_run(spark, folder)
    history = pay_history.get_history_table(warehouse)
    daily_payments, payment_days = pay_history.materialize_daily_payments(landing)
    for day in payment_days:
        pay_history.merge_day(history, daily_payments, day)
    return history.read().drop("day_paymoney")


def member_pay_history_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the payment history from all payments and return it, including daily amounts."""
    landing, warehouse = create_run(spark, folder)
    history = pay_history.get_history_table(warehouse)
    pay_history.rebuild_history(landing, history)
    return history.read()


def member_pay_history_day_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Write the history prior to the latest payment day, merge that day and return the changes."""
    landing, warehouse = create_run(spark, folder)
    history = pay_history.get_history_table(warehouse)
    daily_payments, payment_days = pay_history.materialize_daily_payments(landing)
    latest_day = max(payment_days, default="00010101")
    history.replace(
        pay_history.build_history(daily_payments.filter(col("dt") < latest_day))
    )
    pay_history.merge_day(history, daily_payments, latest_day)
    return pay_history.get_history_changes(history.read(), latest_day).drop(
        "day_paymoney"
    )


def member_pay_history_rollback(
    spark: SparkSession, folder: str, day: str = "20190720"
) -> DataFrame:
    """Write the full history, roll it back to the day before ``day`` and return it with reopened periods flagged."""
    landing, warehouse = create_run(spark, folder)
    history = pay_history.get_history_table(warehouse)
    pay_history.rebuild_history(landing, history)
    return pay_history.roll_back_history(history, day).drop("day_paymoney")


def member_vip_level_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily member counts and payment totals for VIP renewals and level changes."""
    return pay_history.count_level_transitions(
        pay_history.build_history(
            pay_history.aggregate_daily_payments(Landing(spark, folder))
        )
    )


def ad_member_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return payment and exam activity metrics for the members acquired through each advert."""
    return advert_outcomes(Landing(spark, folder))
