"""Course price history: daily catalog snapshots collapsed into constant-price periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag

from chalkhouse.functions.numbers import coalesce_zero
from chalkhouse.operators.ranking import first_row_per_key
from chalkhouse.plans.sales.detail import COURSE_KEYS
from chalkhouse.plans.sales.reports import aggregate_course_sales
from chalkhouse.sources.feeds import SALE_COURSE
from chalkhouse.sources.records import RecordSource


def build_price_periods(source: RecordSource) -> DataFrame:
    """Group each course's consecutive same-price snapshots into periods, with cart counts for the snapshot days.

    Days when a course is missing from the catalog are not counted and do not end a period. Windows
    are partitioned by course, so partition size is bounded by the number of days.
    """
    prices = first_row_per_key(
        source.arrivals(SALE_COURSE).dropna(subset="courseid"), COURSE_KEYS, ["money"]
    )
    course_window = Window.partitionBy("courseid", "dn").orderBy("dt")
    return (
        prices.join(aggregate_course_sales(source), COURSE_KEYS, "left")
        .withColumn(
            "is_new_price", ~col("money").eqNullSafe(lag("money").over(course_window))
        )
        .withColumn("period", count_if("is_new_price").over(course_window))
        .groupBy("courseid", "dn", "period", "money")
        .agg(
            F.min("dt").alias("first_dt"),
            F.max("dt").alias("last_dt"),
            count("*").alias("listed_days"),
            coalesce_zero(F.sum("carts")).alias("carts"),
            coalesce_zero(F.sum("paid_carts")).alias("paid_carts"),
        )
        .drop("period")
    )
