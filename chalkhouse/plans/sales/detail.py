"""The course sale detail table: every cart entry joined to its course and same-day payments.

Carts are heavily skewed toward a few courses. Several join strategies are available, and all return the same rows.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    element_at,
    expr,
    greatest,
    least,
    lit,
    struct,
)

from chalkhouse.days import ALL_DAYS, DAY_AND_TENANT, Days
from chalkhouse.functions.numbers import money_sum, coalesce_zero
from chalkhouse.operators.hot_keys import find_hot_keys
from chalkhouse.operators.joins import Lookup, plan_broadcast_ranges, salted_join
from chalkhouse.operators.unions import union_by_name
from chalkhouse.plans.loads.clean import load_delivery
from chalkhouse.session import parallel_map
from chalkhouse.sources.feeds import (
    CART,
    COURSE_PAY,
    SALE_AMOUNT_COLUMNS,
    SALE_COURSE,
    Feed,
)
from chalkhouse.sources.landing import Landing
from chalkhouse.sources.records import RecordSource
from chalkhouse.tables.bucketed import BucketedTable
from chalkhouse.tables.warehouse import UNSORTED_WRITE_SETTINGS, Warehouse

SALE_DETAIL = "wide/sale_detail"
ORDER_BUCKETS = 10
ORDER_FEEDS = (CART, COURSE_PAY)

COURSE_KEYS = ["courseid", *DAY_AND_TENANT]
ORDER_KEYS = ["orderid", *DAY_AND_TENANT]
COURSE_COLUMNS = [name for name in SALE_COURSE.columns if name not in DAY_AND_TENANT]
DETAIL_COLUMNS = [
    *COURSE_COLUMNS,
    *"orderid cart_discount sellmoney cart_createtime pay_discount paymoney pay_createtime".split(),
    *DAY_AND_TENANT,
]


@dataclass(frozen=True)
class AttachCourses:
    """Joins courses to a DataFrame via ``to(df, carts)``. The unjoined carts make hot key detection cheaper."""

    to: Callable[[DataFrame, DataFrame], DataFrame]
    is_broadcast: bool = False


# Takes the courses for a date range and splits that range into subranges, each joined in a separate job.
CourseJoinStrategy = Callable[[DataFrame, Days], dict[Days, AttachCourses]]


def adaptive(courses: DataFrame, days: Days) -> dict[Days, AttachCourses]:
    """Rely on Spark's adaptive execution to broadcast a small catalog or otherwise split skewed partitions."""
    return {days: AttachCourses(lambda df, _: df.join(courses, COURSE_KEYS, "left"))}


def salted(courses: DataFrame, days: Days) -> dict[Days, AttachCourses]:
    """Salt hot course keys to spread their carts across tasks. No task holds the entire catalog."""
    return {
        days: AttachCourses(
            lambda df, carts: salted_join(df, courses, COURSE_KEYS, count_on=carts)
        )
    }


def measured(
    courses: DataFrame, days: Days, may_salt: bool = True
) -> dict[Days, AttachCourses]:
    """Broadcast the catalog in the largest date ranges that fit. Use a salted join if a single day is too large."""
    catalog = Lookup(courses, COURSE_KEYS)

    def build_joiner(day_range: Days) -> AttachCourses:
        lookup = catalog.of_days(day_range)
        if not (may_salt or lookup.fits_broadcast):
            raise ValueError(
                f"a day's catalog within {day_range} is too large to broadcast; use the salted join"
            )
        return AttachCourses(
            lambda df, carts: lookup.attach_to(df, count_on=carts),
            lookup.fits_broadcast,
        )

    return {
        day_range: build_joiner(day_range)
        for day_range in plan_broadcast_ranges([catalog], days)
    }


def broadcast(courses: DataFrame, days: Days) -> dict[Days, AttachCourses]:
    """Like ``measured``, but raise an error instead of shuffling carts by course."""
    return measured(courses, days, may_salt=False)


COURSE_JOIN_STRATEGIES: dict[str, CourseJoinStrategy] = {
    strategy.__name__: strategy for strategy in (adaptive, salted, measured, broadcast)
}


def _select_cart_columns(carts: DataFrame) -> DataFrame:
    return carts.selectExpr(
        "courseid",
        *ORDER_KEYS,
        "discount AS cart_discount",
        "sellmoney",
        "createtime AS cart_createtime",
    )


def _select_payment_columns(payments: DataFrame) -> DataFrame:
    return payments.selectExpr(
        *ORDER_KEYS,
        "discount AS pay_discount",
        "paymoney",
        "createtime AS pay_createtime",
    )


def _select_course_columns(courses: DataFrame) -> DataFrame:
    return courses.select(*SALE_COURSE.columns)


def _join_payments(carts: DataFrame, payments: DataFrame) -> DataFrame:
    """Left join carts to payments. Null order ids never match, so those carts bypass the join to avoid skew."""
    has_order = col("orderid").isNotNull()
    return union_by_name(
        carts.filter(has_order).join(payments, ORDER_KEYS, "left"),
        carts.filter(~has_order),
    )


def _plan_course_joins(
    source: RecordSource, days: Days, join_courses: CourseJoinStrategy
) -> dict[Days, AttachCourses]:
    return join_courses(_select_course_columns(source.records(SALE_COURSE, days)), days)


def _build_detail(
    source: RecordSource, days: Days, joiner: AttachCourses, regroup: bool = False
) -> DataFrame:
    carts = _select_cart_columns(source.records(CART, days))
    joined = _join_payments(
        carts, _select_payment_columns(source.records(COURSE_PAY, days))
    )
    return joiner.to(
        joined.hint("rebalance", *DAY_AND_TENANT) if regroup else joined, carts
    ).select(*DETAIL_COLUMNS)


def sale_detail(
    source: RecordSource,
    days: Days = ALL_DAYS,
    join_courses: CourseJoinStrategy = adaptive,
) -> dict[Days, DataFrame]:
    """For each date range, build one row per cart entry, matching course and matching payment (null if unmatched).

    Payments are joined first to keep the rows in that shuffle narrow.
    """
    return {
        day_range: _build_detail(source, day_range, joiner)
        for day_range, joiner in _plan_course_joins(source, days, join_courses).items()
    }


def write_sale_detail(
    warehouse: Warehouse,
    days: Days = ALL_DAYS,
    join_courses: CourseJoinStrategy = adaptive,
) -> None:
    """Build and write the sale detail table for ``days`` from the loaded courses, carts and payments.

    When the courses are known to be broadcast, rows are rebalanced by day and tenant before the join
    adds the course text columns. The wide rows are then written without another shuffle.
    """
    warehouse = warehouse.with_settings(UNSORTED_WRITE_SETTINGS)
    joiners = _plan_course_joins(warehouse, days, join_courses)

    def write_range(day_range: Days) -> None:
        joiner = joiners[day_range]
        detail = _build_detail(
            warehouse, day_range, joiner, regroup=joiner.is_broadcast
        )
        warehouse.replace_days(
            SALE_DETAIL,
            detail,
            day_range,
            lambda: warehouse.days_of(CART),
            not joiner.is_broadcast,
        )

    parallel_map(warehouse.spark, write_range, joiners)


def get_order_table(
    warehouse: Warehouse, feed: Feed, num_buckets: int = ORDER_BUCKETS
) -> BucketedTable:
    """Return the cart or payment table, bucketed and sorted by order id."""
    return BucketedTable(warehouse, feed.name, "orderid", num_buckets)


def load_order_tables(
    landing: Landing,
    warehouse: Warehouse,
    days: Days = ALL_DAYS,
    num_buckets: int = ORDER_BUCKETS,
) -> None:
    """Load carts and payments into bucketed tables. Each day's join runs in ``num_buckets`` tasks."""

    def load_table(feed: Feed) -> None:
        load_delivery(
            landing.delivery(feed),
            warehouse,
            days,
            into=get_order_table(warehouse, feed, num_buckets),
        )

    parallel_map(landing.spark, load_table, ORDER_FEEDS)


def summarize_order_tables(
    warehouse: Warehouse, num_buckets: int = ORDER_BUCKETS
) -> DataFrame:
    """Return the bucketed tables' row count, order count, total amount and time range per feed, day and tenant."""

    def aggregate_by_order(feed: Feed) -> DataFrame:
        return (
            get_order_table(warehouse, feed, num_buckets)
            .read()
            .groupBy(*ORDER_KEYS)
            .agg(
                lit(feed.name).alias("feed"),
                count("*").alias("row_count"),
                F.sum(SALE_AMOUNT_COLUMNS[feed]).alias("amount"),
                F.min("createtime").alias("first_createtime"),
                F.max("createtime").alias("last_createtime"),
            )
        )

    return (
        union_by_name(*map(aggregate_by_order, ORDER_FEEDS))
        .groupBy("feed", *DAY_AND_TENANT)
        .agg(
            F.sum("row_count").alias("row_count"),
            count("orderid").alias("order_count"),
            money_sum("amount").alias("amount"),
            F.min("first_createtime").alias("first_createtime"),
            F.max("last_createtime").alias("last_createtime"),
        )
    )


def summarize_order_deliveries(
    warehouse: Warehouse, delivery_ids: Mapping[Feed, Sequence[int]]
) -> DataFrame:
    """Return each order's row counts, amounts and first and last delivery ids across the two bucketed tables.

    ``delivery_ids`` maps each feed to its upstream delivery ids, in load order.
    Each table is aggregated per order before the bucketed join. Null order ids never match in a join,
    so their few aggregated rows are merged separately.
    """
    warehouse = with_bucketed_joins(warehouse)

    def aggregate_by_order(feed: Feed, alias: str) -> DataFrame:
        id_array = expr(
            f"CAST(array({', '.join(map(str, delivery_ids[feed]))}) AS array<bigint>)"
        )
        metrics = struct(
            count("*").alias("rows"),
            money_sum(SALE_AMOUNT_COLUMNS[feed]).alias("money"),
            element_at(id_array, F.min("delivery")).alias("first"),
            element_at(id_array, F.max("delivery")).alias("last"),
        )
        return (
            get_order_table(warehouse, feed)
            .read()
            .groupBy(*ORDER_KEYS)
            .agg(metrics.alias(alias))
        )

    carts = aggregate_by_order(CART, "cart")
    payments = aggregate_by_order(COURSE_PAY, "pay")
    has_order = col("orderid").isNotNull()
    orders = carts.filter(has_order).join(
        payments.filter(has_order), ORDER_KEYS, "full"
    )
    null_key_groups = (
        union_by_name(carts, payments).filter(~has_order).groupBy(*ORDER_KEYS)
    )
    return orders.unionByName(
        null_key_groups.agg(F.max("cart").alias("cart"), F.max("pay").alias("pay"))
    ).select(
        "orderid",
        coalesce_zero("cart.rows").alias("cart_rows"),
        coalesce_zero("pay.rows").alias("pay_rows"),
        col("cart.money").alias("sellmoney"),
        col("pay.money").alias("paymoney"),
        least("cart.first", "pay.first").alias("first_delivery"),
        greatest("cart.last", "pay.last").alias("last_delivery"),
        *DAY_AND_TENANT,
    )


def find_skewed_orders(
    carts: DataFrame, payments: DataFrame, num_buckets: int
) -> list[Row]:
    """Return the orders larger than an average bucket (fewer than ``num_buckets``). ``in_carts`` marks the side."""
    join_sides = (
        df.select(*ORDER_KEYS, lit(df is carts).alias("in_carts"))
        for df in (carts, payments)
    )
    orders = union_by_name(*join_sides).dropna(subset="orderid")
    return [
        row.hot_key
        for row in find_hot_keys(orders, orders.columns, num_buckets).collect()
    ]


def _matches_any_order(orders: Sequence[Row]) -> Column:
    conditions = (
        reduce(operator.and_, (col(key).eqNullSafe(order[key]) for key in ORDER_KEYS))
        for order in orders
    )
    return reduce(operator.or_, conditions, lit(False))


def build_bucketed_sale_detail(
    carts: DataFrame,
    payments: DataFrame,
    courses: Lookup,
    skewed_orders: Sequence[Row] = (),
) -> DataFrame:
    """Build the sale detail using a bucketed join of carts and payments.

    A bucket can't be split across tasks, so for ``skewed_orders`` the large side is read in regular
    input splits and the small side is broadcast. Only orders that are very large on both sides are salted.
    """
    carts = _select_cart_columns(carts)
    payments = _select_payment_columns(payments)
    cart_skewed_orders = [order for order in skewed_orders if order.in_carts]
    is_skewed = _matches_any_order(skewed_orders)
    is_cart_skewed = _matches_any_order(cart_skewed_orders)
    joined_dfs = [
        _join_payments(
            carts.filter(~is_skewed), payments.filter(~is_skewed).hint("merge")
        )
    ]
    if cart_skewed_orders:
        joined_dfs.append(
            Lookup(payments.filter(is_cart_skewed), ORDER_KEYS).attach_to(
                carts.filter(is_cart_skewed)
            )
        )
    if len(cart_skewed_orders) < len(skewed_orders):
        is_payment_skewed = is_skewed & ~is_cart_skewed
        joined_dfs.append(
            Lookup(carts.filter(is_payment_skewed), ORDER_KEYS).attach_to(
                payments.filter(is_payment_skewed), "inner"
            )
        )
    return courses.attach_to(union_by_name(*joined_dfs), count_on=carts).select(
        *DETAIL_COLUMNS
    )


def with_bucketed_joins(warehouse: Warehouse) -> Warehouse:
    """Return the warehouse in a session that uses order id buckets even when join keys include day and tenant."""
    return warehouse.with_settings(
        {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
    )


def write_bucketed_sale_detail(
    source: RecordSource,
    warehouse: Warehouse,
    days: Days = ALL_DAYS,
    num_buckets: int = ORDER_BUCKETS,
) -> None:
    """Write the sale detail from the bucketed tables and the courses in ``source``, without a shuffle.

    Each bucket maps to one task, so each day runs as a separate job to let backfill parallelism scale with days.
    """
    courses = Lookup(
        _select_course_columns(source.records(SALE_COURSE, days)), COURSE_KEYS
    )
    warehouse = with_bucketed_joins(warehouse)
    all_carts, all_payments = (
        get_order_table(warehouse, feed, num_buckets).read() for feed in ORDER_FEEDS
    )
    cart_days = warehouse.stored_days(
        get_order_table(warehouse, CART, num_buckets).table, days
    )

    def write_day(day: Days) -> None:
        carts = day.restrict(all_carts)
        payments = day.restrict(all_payments)
        detail = build_bucketed_sale_detail(
            carts,
            payments,
            courses.of_days(day),
            find_skewed_orders(carts, payments, num_buckets),
        )
        warehouse.replace_days(
            SALE_DETAIL, detail, day, lambda: cart_days, regroup=False
        )

    parallel_map(
        warehouse.spark, write_day, [Days.one(day) for day in cart_days] or [days]
    )
