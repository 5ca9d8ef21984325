"""Standalone sales queries. Each takes a landing folder and runs all the steps it depends on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chalkhouse.plans.loads.clean import load_delivery, load_feeds
from chalkhouse.plans.runs import create_run
from chalkhouse.plans.sales import detail, reports
from chalkhouse.plans.sales.payment_model import predict_payment_probabilities
from chalkhouse.plans.sales.price_history import build_price_periods
from chalkhouse.session import parallel_map
from chalkhouse.sources.feeds import SALE_FEEDS, Feed
from chalkhouse.sources.landing import Landing


def _run_sale_detail(
    spark: SparkSession, folder: str, join_courses: detail.CourseJoinStrategy
) -> DataFrame:
    landing, warehouse = create_run(spark, folder)
    load_feeds(landing, warehouse, SALE_FEEDS)
    detail.write_sale_detail(warehouse, join_courses=join_courses)
    return warehouse.read(detail.SALE_DETAIL)


def sale_detail_job(spark: SparkSession, folder: str) -> DataFrame:
    """Join each cart entry to its course and its same-day payments."""
    return _run_sale_detail(spark, folder, detail.adaptive)


def sale_detail_hot_course_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build the sale detail with hot course keys salted, for a catalog too large to broadcast."""
    return _run_sale_detail(spark, folder, detail.salted)


def sale_detail_small_catalog_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build the sale detail with a broadcast join, for a small catalog."""
    return _run_sale_detail(spark, folder, detail.broadcast)


def sale_bucketed_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load carts and payments into tables bucketed and sorted by order ID, and summarize both tables."""
    landing, warehouse = create_run(spark, folder)
    detail.load_order_tables(landing, warehouse)
    return detail.summarize_order_tables(warehouse)


def sale_bucketed_append_job(spark: SparkSession, folder: str) -> DataFrame:
    """Append the listed cart and payment deliveries to the bucketed tables one at a time, and summarize each order."""
    landing, warehouse = create_run(spark, folder)

    def append_deliveries(feed: Feed) -> list[int]:
        deliveries = landing.listed_deliveries(feed)
        for delivery in deliveries.values():
            load_delivery(
                delivery, warehouse, into=detail.get_order_table(warehouse, feed)
            )
        return list(deliveries)

    delivery_ids = dict(
        zip(
            detail.ORDER_FEEDS,
            parallel_map(spark, append_deliveries, detail.ORDER_FEEDS),
        )
    )
    return detail.summarize_order_deliveries(warehouse, delivery_ids)


def sale_detail_bucketed_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build the sale detail from bucketed carts and payments, which join without a shuffle."""
    landing, warehouse = create_run(spark, folder)
    detail.load_order_tables(landing, warehouse)
    detail.write_bucketed_sale_detail(landing, warehouse)
    return warehouse.read(detail.SALE_DETAIL)


def course_sales_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and value of all carts and of paid carts, per course and day."""
    return reports.compute_conversion(Landing(spark, folder))


def course_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each course's constant-price periods with their carts, to show how price changes affected sales."""
    return build_price_periods(Landing(spark, folder))


def teacher_top_courses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each teacher's top three courses by the list value of their paid carts."""
    return reports.top_courses_by_teacher(Landing(spark, folder))


def order_payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile amounts due with payments across all days to find unpaid, underpaid, overpaid or late-paid orders."""
    return reports.reconcile_payments(Landing(spark, folder))


def cart_hot_courses_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Return the courses that account for at least 2% of all carts and therefore skew joins on course."""
    return reports.hot_courses(Landing(spark, folder))


def order_payment_model(
    spark: SparkSession, folder: str, first_scored_day: str = "20190722"
) -> DataFrame:
    """Predict the payment probability of each order from ``first_scored_day`` onward, for payment reminders."""
    return predict_payment_probabilities(Landing(spark, folder), first_scored_day)
