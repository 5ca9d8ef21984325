"""Standalone traffic queries over the page topic stored in a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from chalkhouse.plans.traffic.page_ranks import compute_stationary_distribution
from chalkhouse.sources.landing import Landing
from chalkhouse.sources.messages import (
    PAGE_TOPIC,
    parse_page_events,
    page_views,
    filter_well_formed,
)


def _read_page_views(spark: SparkSession, folder: str) -> DataFrame:
    return filter_well_formed(
        page_views(Landing(spark, folder).topic(PAGE_TOPIC).read())
    )


def page_long_run_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return the long-run share of time spent on each page by a visitor following the observed transitions."""
    return compute_stationary_distribution(_read_page_views(spark, folder))
