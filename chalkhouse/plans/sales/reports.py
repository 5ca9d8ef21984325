"""Reports on carts and order payments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lit, when

from chalkhouse.days import ALL_DAYS, DAY_AND_TENANT, Days
from chalkhouse.functions.numbers import money_sum_or_zero, coalesce_zero, count_ratio
from chalkhouse.operators.hot_keys import count_rows_by_key
from chalkhouse.operators.ranking import first_row_per_key, top_n_by_dense_rank
from chalkhouse.operators.unions import union_by_name
from chalkhouse.plans.sales.detail import COURSE_KEYS, ORDER_KEYS
from chalkhouse.sources.feeds import CART, COURSE_PAY, SALE_COURSE
from chalkhouse.sources.records import RecordSource


def aggregate_course_sales(source: RecordSource, days: Days = ALL_DAYS) -> DataFrame:
    """Aggregate cart count and list value per course, day and tenant, for all carts and those paid the same day.

    Both sides are aggregated per order before the join, so duplicates cause neither fan-out nor skew.
    """
    carts = (
        source.records(CART, days)
        .groupBy("courseid", *ORDER_KEYS)
        .agg(count("*").alias("carts"), F.sum("sellmoney").alias("sellmoney"))
    )
    paid_orders = (
        source.records(COURSE_PAY, days)
        .select(*ORDER_KEYS)
        .distinct()
        .withColumn("is_paid", lit(True))
    )
    is_paid = col("is_paid")
    return (
        carts.join(paid_orders, ORDER_KEYS, "left")
        .groupBy(*COURSE_KEYS)
        .agg(
            F.sum("carts").alias("carts"),
            coalesce_zero(F.sum(when(is_paid, col("carts")))).alias("paid_carts"),
            money_sum_or_zero("sellmoney").alias("cart_money"),
            money_sum_or_zero(when(is_paid, col("sellmoney"))).alias("paid_money"),
        )
    )


def compute_conversion(source: RecordSource, days: Days = ALL_DAYS) -> DataFrame:
    """Compute total and paid cart counts, their value and the conversion rate, per course and day."""
    course_names = first_row_per_key(
        source.arrivals(SALE_COURSE, days), COURSE_KEYS, ["coursename"]
    )
    return (
        aggregate_course_sales(source, days)
        .join(course_names, COURSE_KEYS, "left")
        .withColumn("rate", count_ratio(col("paid_carts"), col("carts")))
        .select(
            "courseid",
            "coursename",
            "carts",
            "paid_carts",
            "cart_money",
            "paid_money",
            "rate",
            *DAY_AND_TENANT,
        )
    )


def top_courses_by_teacher(
    source: RecordSource, days: Days = ALL_DAYS, top_n: int = 3
) -> DataFrame:
    """Return each teacher's top courses by the list value of paid carts, including ties."""
    teachers = first_row_per_key(
        source.arrivals(SALE_COURSE, days), COURSE_KEYS, ["teacherid"]
    ).dropna(subset="teacherid")
    totals = (
        aggregate_course_sales(source, days)
        .filter(col("paid_carts") > 0)
        .join(teachers, COURSE_KEYS)
        .groupBy("dn", "teacherid", "courseid")
        .agg(
            F.sum("paid_carts").alias("paid_carts"),
            money_sum_or_zero("paid_money").alias("paid_money"),
        )
    )
    return top_n_by_dense_rank(
        totals, ["dn", "teacherid"], desc("paid_money"), top_n, "rk"
    )


def reconcile_payments(source: RecordSource) -> DataFrame:
    """Reconcile each order's amount due with its payments across all days.

    Carts and payments are unioned and aggregated rather than joined, which avoids fan-out within an order.
    """
    carts = source.records(CART).select(
        *ORDER_KEYS,
        lit(True).alias("is_cart"),
        (coalesce_zero("sellmoney") - coalesce_zero("discount")).alias("due"),
    )
    payments = source.records(COURSE_PAY).selectExpr(
        *ORDER_KEYS, "false AS is_cart", "paymoney AS paid"
    )
    daily_totals = (
        union_by_name(carts, payments)
        .dropna(subset="orderid")
        .groupBy(*ORDER_KEYS)
        .agg(
            count_if("is_cart").alias("cart_rows"),
            count_if(~col("is_cart")).alias("pay_rows"),
            F.sum("due").alias("due"),
            F.sum("paid").alias("paid"),
        )
    )
    cart_rows, pay_rows, due, paid = map(col, ("cart_rows", "pay_rows", "due", "paid"))
    order_totals = daily_totals.groupBy("orderid", "dn").agg(
        F.sum(cart_rows).alias("cart_rows"),
        F.sum(pay_rows).alias("pay_rows"),
        money_sum_or_zero(due).alias("due"),
        money_sum_or_zero(paid).alias("paid"),
        F.sum(when(cart_rows == 0, pay_rows).otherwise(0)).alias("off_day_payments"),
    )
    status = (
        when(cart_rows == 0, "no_cart")
        .when(pay_rows == 0, "unpaid")
        .when(paid == due, "settled")
        .when(paid < due, "underpaid")
        .otherwise("overpaid")
    )
    return order_totals.select(
        "orderid",
        "dn",
        cart_rows,
        pay_rows,
        due,
        paid,
        status.alias("status"),
        "off_day_payments",
    )


def hot_courses(
    source: RecordSource, days: Days = ALL_DAYS, min_share: float = 0.02
) -> DataFrame:
    """Return the (course, tenant) pairs that account for at least ``min_share`` of all carts.

    Course cardinality is low relative to the number of carts, so map-side aggregation costs no more than
    a sketch would and gives exact shares.
    """
    counts = count_rows_by_key(source.records(CART, days), ["courseid", "dn"])
    shares = counts.select(
        "courseid", "dn", (col("key_rows") / col("all_rows")).alias("share")
    )
    return shares.filter(col("share") >= min_share)
