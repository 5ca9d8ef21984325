"""Streaming registration counts per app: running totals and one-minute sliding windows.

Window counts are accumulated in a table rather than in Spark's state store. Bounding the state would
require a watermark, which drops messages from lagging partitions and all those that follow a single
future-dated message. With a table, any window can still be updated at any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, unix_micros, when, window

from chalkhouse.sources.messages import registrations, filter_well_formed
from chalkhouse.streaming.consumer import Consumer, Flow, LiveTable
from chalkhouse.streaming.intake import StatefulAggregation, intake_flow

# Sliding window settings, and the maximum delay between a registration's event time and its arrival.
WINDOW_DURATION = "60 seconds"
SLIDE_DURATION = "6 seconds"
ALLOWED_LATENESS_SECONDS = 600

APP_TOTALS = LiveTable("app_totals", "app_name string, total bigint", ("app_name",))
APP_WINDOWS = LiveTable(
    "app_windows",
    "window_start timestamp, window_end timestamp, app_name string, num bigint",
    ("window_start", "window_end", "app_name"),
)


def window_counts(df: DataFrame, time_column: str) -> DataFrame:
    """Count rows per sliding window and app.

    Rows are pre-aggregated per slide interval, so only the counts are replicated across overlapping windows.
    """
    slide_counts_df = df.groupBy(
        window(time_column, SLIDE_DURATION).alias("step"), "app_name"
    ).count()
    return (
        slide_counts_df.groupBy(
            window("step.start", WINDOW_DURATION, SLIDE_DURATION), "app_name"
        )
        .agg(F.sum("count").alias("num"))
        .selectExpr(
            "window.start AS window_start",
            "window.end AS window_end",
            "app_name",
            "num",
        )
    )


def app_totals(parsed_df: DataFrame) -> DataFrame:
    return (
        filter_well_formed(parsed_df).groupBy("app_name").agg(count("*").alias("total"))
    )


def _windows_flow(
    consumer: Consumer,
    name: str,
    parsed_df: DataFrame,
    time_column: str,
    aggregation: StatefulAggregation | None = None,
) -> Flow:
    windows_table = consumer.table(APP_WINDOWS)

    def accumulate_window_counts(batch_df: DataFrame, version: int) -> None:
        windows_table.accumulate(
            window_counts(filter_well_formed(batch_df), time_column),
            version,
            {"num": F.sum},
        )

    return intake_flow(
        consumer,
        name,
        parsed_df,
        aggregation,
        [accumulate_window_counts],
        ["app_name", time_column],
    )


def arrival_windows_flow(consumer: Consumer) -> Flow:
    """Build a flow that upserts the arrival-time windows each batch updates and rejects malformed messages."""
    return _windows_flow(
        consumer,
        "arrival_windows",
        registrations(consumer.topic.stream()),
        "arrived_at",
    )


def event_time_windows_flow(
    consumer: Consumer, allowed_lateness_seconds: int = ALLOWED_LATENESS_SECONDS
) -> Flow:
    """Build a flow that upserts event-time window counts and rejects malformed or late messages.

    A message is late if it arrived more than ``allowed_lateness_seconds`` after its event time. This is
    independent of other messages, so neither ordering nor batch boundaries affect the result.
    """
    delay_micros = unix_micros("arrived_at") - unix_micros("registered_at")
    time_reject_reason = when(delay_micros.isNull(), "bad_time").when(
        delay_micros > allowed_lateness_seconds * 10**6, "late"
    )
    parsed_df = registrations(consumer.topic.stream()).withColumn(
        "reason", coalesce("reason", time_reject_reason)
    )
    return _windows_flow(consumer, "own_time_windows", parsed_df, "registered_at")


def register_job(consumer: Consumer) -> list[Flow]:
    """Build the job that writes running totals, one-minute window counts, rejects and the offset ledger."""
    aggregation = StatefulAggregation(
        ["app_name"], app_totals, consumer.results(APP_TOTALS).upsert
    )
    return [
        _windows_flow(
            consumer,
            "registrations",
            registrations(consumer.topic.stream()),
            "arrived_at",
            aggregation,
        )
    ]
