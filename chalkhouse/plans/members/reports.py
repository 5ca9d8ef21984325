"""The seven member reports: registration counts by six dimensions, and the top payers."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, col, count, desc_nulls_last

from chalkhouse.days import ALL_DAYS, Days
from chalkhouse.operators.ranking import top_n_per_group
from chalkhouse.operators.unions import union_by_name
from chalkhouse.plans.members.wide import MEMBER_WIDE
from chalkhouse.session import parallel_map, run_in_parallel
from chalkhouse.tables.scratch import materialize
from chalkhouse.tables.warehouse import Warehouse

COUNT_DIMENSIONS = (
    "appregurl",
    "sitename",
    "regsourcename",
    "adname",
    "memberlevel",
    "vip_level",
)

TOP_PAYERS = "reports/member_top_payers"
PAYER_COLUMNS = "uid memberlevel register appregurl regsourcename adname sitename vip_level paymoney".split()


def count_table_name(dimension: str) -> str:
    return f"reports/members_by_{dimension}"


def member_counts(members: DataFrame) -> DataFrame:
    """Count members per ``report``, ``dim_value``, day and tenant for all six dimensions in a single pass."""
    unpivoted = members.unpivot(
        ["dt", "dn"], list(COUNT_DIMENSIONS), "report", "dim_value"
    )
    return unpivoted.groupBy("report", "dim_value", "dt", "dn").agg(
        count("*").alias("num")
    )


def top_payers(members: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` members by amount paid per member level, day and tenant. Break ties by lowest uid."""
    order_by = [desc_nulls_last("paymoney"), asc("uid")]
    ranked = top_n_per_group(
        members, ["dt", "dn", "memberlevel"], order_by, top_n, "rownum"
    )
    return ranked.select(*PAYER_COLUMNS, "rownum", "dt", "dn")


def write_top_payers(
    warehouse: Warehouse, members: DataFrame, days: Days = ALL_DAYS
) -> None:
    warehouse.replace_days(
        TOP_PAYERS,
        top_payers(members),
        days,
        lambda: warehouse.stored_days(MEMBER_WIDE),
    )


def write_member_counts(
    warehouse: Warehouse, members: DataFrame, days: Days = ALL_DAYS
) -> None:
    counts = materialize(member_counts(members))

    def write_report(dimension: str) -> None:
        df = counts.filter(col("report") == dimension).selectExpr(
            f"dim_value AS {dimension}", "num", "dt", "dn"
        )
        warehouse.replace_days(
            count_table_name(dimension),
            df,
            days,
            lambda: warehouse.stored_days(MEMBER_WIDE),
        )

    parallel_map(warehouse.spark, write_report, COUNT_DIMENSIONS)


def write_member_reports(warehouse: Warehouse, days: Days = ALL_DAYS) -> None:
    """Write all seven report tables for ``days`` from the wide member table."""
    members = warehouse.read(MEMBER_WIDE, days)
    run_in_parallel(
        warehouse.spark,
        partial(write_member_counts, warehouse, members, days),
        partial(write_top_payers, warehouse, members, days),
    )


def read_top_payers(warehouse: Warehouse, days: Days = ALL_DAYS) -> DataFrame:
    return warehouse.read(TOP_PAYERS, days).orderBy("memberlevel", "rownum")


def read_member_counts(warehouse: Warehouse, days: Days = ALL_DAYS) -> DataFrame:
    """Read the six count tables and union them into one DataFrame."""

    def read_report(dimension: str) -> DataFrame:
        df = warehouse.read(count_table_name(dimension), days)
        return df.selectExpr(
            f"'{dimension}' AS report", f"{dimension} AS dim_value", "num", "dt", "dn"
        )

    return union_by_name(*parallel_map(warehouse.spark, read_report, COUNT_DIMENSIONS))
