"""Member payment history (SCD Type 2): one period per member and payment day, with a running total.

A period is valid until the member's next payment day. The current period is open and ends on ``OPEN_END_DATE``.
Every window is partitioned by member, so partition size is bounded by the number of days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    expr,
    lag,
    lead,
    lit,
    replace,
    row_number,
    when,
)

from chalkhouse.days import ALL_DAYS, Days, parse_day
from chalkhouse.functions.fields import to_iso_day
from chalkhouse.functions.numbers import TOTAL_MONEY, money_sum_or_zero
from chalkhouse.plans.members.wide import build_vip_level_lookup
from chalkhouse.sources.feeds import MEMBER_PAY
from chalkhouse.sources.records import RecordSource
from chalkhouse.tables.scratch import materialize_with_metrics
from chalkhouse.tables.snapshots import SnapshotTable
from chalkhouse.tables.warehouse import Warehouse

PAY_HISTORY = "wide/member_pay_history"
OPEN_END_DATE = "9999-12-31"
HISTORY_SCHEMA = f"""uid bigint, paymoney {TOTAL_MONEY}, vip_level string, start_time string, end_time string,
    dn string, day_paymoney {TOTAL_MONEY}"""


def get_history_table(warehouse: Warehouse) -> SnapshotTable:
    return SnapshotTable(warehouse.spark, warehouse.path(PAY_HISTORY), HISTORY_SCHEMA)


def aggregate_daily_payments(source: RecordSource, days: Days = ALL_DAYS) -> DataFrame:
    """Return the total paid and the maximum VIP level per member and day, excluding unknown levels."""
    payments = build_vip_level_lookup(source).attach_to(
        source.records(MEMBER_PAY, days), "inner"
    )
    return (
        payments.groupBy("uid", "dn", "dt")
        .agg(
            money_sum_or_zero("paymoney").alias("day_paymoney"),
            F.max("vip_level").alias("vip_level"),
        )
        .withColumn("start_time", expr(to_iso_day("dt")))
    )


def _build_periods(daily_payments: DataFrame, amount_column: str) -> DataFrame:
    """Convert each member's payment days into validity periods with a running total of ``amount_column``."""
    member_window = Window.partitionBy("uid", "dn").orderBy("start_time")
    return daily_payments.select(
        "uid",
        F.sum(amount_column).over(member_window).cast(TOTAL_MONEY).alias("paymoney"),
        "vip_level",
        "start_time",
        lead("start_time", default=OPEN_END_DATE).over(member_window).alias("end_time"),
        "dn",
        "day_paymoney",
    )


def build_history(daily_payments: DataFrame) -> DataFrame:
    """Build the full history from the output of ``aggregate_daily_payments``."""
    return _build_periods(daily_payments, "day_paymoney")


def merge_payments(
    history: DataFrame, daily_payments: DataFrame, first_day: str, last_day: str
) -> DataFrame:
    """Merge the payments for a date range into the history, replacing any existing rows for those days.

    Periods that ended before the range pass through without a shuffle. The rest are recomputed from
    the running total of the period active just before the range, plus each later day's amount. The merge
    is therefore idempotent, supports out-of-order days and matches a full rebuild.
    """
    first_date = parse_day(first_day).isoformat()
    last_date = parse_day(last_day).isoformat()
    start_time = col("start_time")
    end_time = col("end_time")
    in_range = start_time.between(first_date, last_date)
    retained = history.filter((end_time >= first_date) & ~in_range)
    affected = retained.unionByName(
        daily_payments.filter(in_range), allowMissingColumns=True
    )
    increment = when(start_time < first_date, col("paymoney")).otherwise(
        col("day_paymoney")
    )
    return history.filter(end_time < first_date).unionByName(
        _build_periods(affected.withColumn("added", increment), "added")
    )


def get_history_changes(history: DataFrame, day: str) -> DataFrame:
    """Return the periods that end or start on ``day``, labeled ``closed``, ``continued`` or ``first``."""
    change_date = parse_day(day).isoformat()
    is_closed = col("end_time") == change_date
    has_history = bool_or(is_closed).over(Window.partitionBy("uid", "dn"))
    change_kind = (
        when(is_closed, "closed").when(has_history, "continued").otherwise("first")
    )
    return history.filter(is_closed | (col("start_time") == change_date)).withColumn(
        "change_kind", change_kind
    )


def get_history_before(history: DataFrame, day: str) -> DataFrame:
    """Return the history as of the day before ``day``, flagging periods that are open again as ``reopened``."""
    cutoff_date = parse_day(day).isoformat()
    is_reopened = (col("end_time") >= cutoff_date) & (col("end_time") != OPEN_END_DATE)
    return history.filter(col("start_time") < cutoff_date).withColumns(
        {
            "reopened": is_reopened,
            "end_time": when(is_reopened, OPEN_END_DATE).otherwise(col("end_time")),
        }
    )


def count_level_transitions(history: DataFrame) -> DataFrame:
    """Count repeat payers and sum their payments by previous VIP level, new VIP level, day and tenant."""
    member_window = Window.partitionBy("uid", "dn").orderBy("start_time")
    periods = history.withColumns(
        {
            "from_level": lag("vip_level").over(member_window),
            "period": row_number().over(member_window),
        }
    )
    day = replace("start_time", lit("-")).alias("dt")
    return (
        periods.filter(col("period") > 1)
        .groupBy("from_level", col("vip_level").alias("to_level"), day, "dn")
        .agg(
            count("*").alias("members"),
            money_sum_or_zero("day_paymoney").alias("paymoney"),
        )
        .select("from_level", "to_level", "members", "paymoney", "dt", "dn")
    )


def materialize_daily_payments(
    source: RecordSource, days: Days = ALL_DAYS
) -> tuple[DataFrame, list[str]]:
    """Materialize daily payments for reuse across merges and return them with their sorted distinct days."""
    daily_payments, metrics = materialize_with_metrics(
        aggregate_daily_payments(source, days), days=collect_set("dt")
    )
    return daily_payments, sorted(metrics["days"])


def merge_day(history: SnapshotTable, daily_payments: DataFrame, day: str) -> None:
    """Merge the payments for ``day`` into the history and overwrite the stored table."""
    history.replace(merge_payments(history.read(), daily_payments, day, day))


def merge_history(
    source: RecordSource, history: SnapshotTable, days: Days = ALL_DAYS
) -> None:
    """Merge ``days`` into the stored history in a single write, including days that no longer have payments.

    A missing range bound is derived from the days available in the source.
    """
    bounds = [day for day in (days.first, days.last) if day]
    if len(bounds) < 2:
        bounds += [day for day in source.days_of(MEMBER_PAY) if day in days]
    existing = history.read()
    history.replace(
        merge_payments(
            existing, aggregate_daily_payments(source, days), min(bounds), max(bounds)
        )
        if bounds
        else existing
    )


def rebuild_history(
    source: RecordSource, history: SnapshotTable, days: Days = ALL_DAYS
) -> None:
    """Rebuild the history from the payments for ``days``, overwriting the stored table without reading it."""
    history.replace(build_history(aggregate_daily_payments(source, days)))


def roll_back_history(history: SnapshotTable, day: str) -> DataFrame:
    """Roll the stored history back to the day before ``day`` and return the ``get_history_before`` result."""
    restored = get_history_before(history.read(), day)
    history.replace(restored)
    return restored
