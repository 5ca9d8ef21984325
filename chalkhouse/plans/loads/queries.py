"""Self-contained load queries: each reads a landing folder, populates a new warehouse and returns the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chalkhouse.operators.unions import union_by_name
from chalkhouse.plans.loads.clean import (
    TRIAL_LAYER,
    summarize_load,
    load_feed,
    load_feeds,
    quarantine_feeds,
)
from chalkhouse.plans.loads.profiles import profile_fields, profile_json_keys
from chalkhouse.plans.runs import create_run
from chalkhouse.sources import feeds
from chalkhouse.sources.feeds import Feed
from chalkhouse.sources.landing import Landing


def member_feeds_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the six member feeds and reconcile every input line as loaded or rejected."""
    landing, warehouse = create_run(spark, folder)
    load_feeds(landing, warehouse, feeds.MEMBER_FEEDS)
    return summarize_load(warehouse, feeds.MEMBER_FEEDS)


def exam_feeds_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the answer feed and the sixteen exam catalog feeds, and return their row counts."""
    landing, warehouse = create_run(spark, folder)
    load_feeds(landing, warehouse, feeds.EXAM_FEEDS)
    return summarize_load(warehouse, feeds.EXAM_FEEDS)


def sale_feeds_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load courses, carts and order payments, and return their row counts and total amounts."""
    landing, warehouse = create_run(spark, folder)
    load_feeds(landing, warehouse, feeds.SALE_FEEDS)
    return summarize_load(warehouse, feeds.SALE_FEEDS, feeds.SALE_AMOUNT_COLUMNS)


def _load_and_read_feed(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    landing, warehouse = create_run(spark, folder)
    load_feed(landing, warehouse, feed)
    return warehouse.records(feed)


def load_members_masked(spark: SparkSession, folder: str) -> DataFrame:
    """Load and return the member table with names, phone numbers and passwords masked."""
    return _load_and_read_feed(spark, folder, feeds.MEMBER)


def load_member_regtypes(spark: SparkSession, folder: str) -> DataFrame:
    """Load and return the registration table, including each registration's source name."""
    return _load_and_read_feed(spark, folder, feeds.REGTYPE)


def load_member_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Load and return the membership payment table with exact amounts."""
    return _load_and_read_feed(spark, folder, feeds.MEMBER_PAY)


def load_exam_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Load and return the answer table, the largest in the warehouse."""
    return _load_and_read_feed(spark, folder, feeds.ANSWER)


def load_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Load and return the question bank, preserving text fields and defaulting missing scores to 0."""
    return _load_and_read_feed(spark, folder, feeds.QUESTION)


def load_knowledge_points(spark: SparkSession, folder: str) -> DataFrame:
    """Load and return the knowledge point table."""
    return _load_and_read_feed(spark, folder, feeds.POINT)


def load_sale_courses(spark: SparkSession, folder: str) -> DataFrame:
    """Load and return the daily snapshots of the courses on sale."""
    return _load_and_read_feed(spark, folder, feeds.SALE_COURSE)


def load_course_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Load and return the order payment table with exact amounts and UTC timestamps."""
    return _load_and_read_feed(spark, folder, feeds.COURSE_PAY)


def load_carts(spark: SparkSession, folder: str) -> DataFrame:
    """Load and return the cart table."""
    return _load_and_read_feed(spark, folder, feeds.CART)


def feed_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return every JSON line a load would reject, with the reason, so that it can be fixed."""
    landing, warehouse = create_run(spark, folder)
    quarantine_feeds(landing, warehouse, feeds.LINE_FEEDS)
    return warehouse.rejects(TRIAL_LAYER).select("feed", "line_id", "reason", "line")


def feed_key_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the JSON keys present in the warehouse feeds and their frequencies."""
    landing = Landing(spark, folder)
    feed_by_raw_table = {
        feed.raw_table: feed
        for feed in feeds.LINE_FEEDS
        if feed in feeds.WAREHOUSE_FEEDS
    }
    return profile_json_keys(
        union_by_name(*map(landing.log, feed_by_raw_table.values()))
    )


def exam_catalog_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Load the exam catalog and profile each stored column to verify the field mapping."""
    landing, warehouse = create_run(spark, folder)
    load_feeds(landing, warehouse, feeds.EXAM_CATALOG_FEEDS)
    return profile_fields(warehouse, feeds.EXAM_CATALOG_FEEDS)
