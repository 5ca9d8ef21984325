"""Rank pages by the long-run share of time a visitor would spend on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from chalkhouse.operators.random_walk import stationary_distribution

NO_PAGE = 0


def compute_stationary_distribution(views: DataFrame) -> DataFrame:
    """Compute each page's ``share`` of a random walk over observed transitions, pre-aggregated into weighted edges."""
    transitions = (
        views.filter((col("page_id") != NO_PAGE) & (col("next_page_id") != NO_PAGE))
        .groupBy(col("page_id").alias("source"), col("next_page_id").alias("target"))
        .agg(count("*").alias("weight"))
    )
    return stationary_distribution(transitions).withColumnsRenamed(
        {"node": "page_id", "weight_out": "jumps_out"}
    )
