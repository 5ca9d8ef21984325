"""Streaming learning time and learner counts from video player events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from chalkhouse.operators.unions import union_by_name
from chalkhouse.sources.messages import parse_video_plays, filter_well_formed
from chalkhouse.streaming.consumer import Consumer, Flow, LiveTable
from chalkhouse.streaming.intake import StatefulAggregation, intake_flow

REPORT_DIMENSIONS = ("chapterId", "cwareId", "edutypeId", "subjectId", "sourceType")

LEARNING_TIME = LiveTable(
    "learning_time",
    """report string, dim_value string, plays bigint, learners bigint, played_seconds decimal(38,0),
    clock_millis decimal(38,0)""",
    ("report", "dim_value"),
)


def learning_time(parsed_df: DataFrame) -> DataFrame:
    """Aggregate plays, exact distinct learners, playback time and wall-clock time per report and dimension value.

    Each (dimension value, learner) pair has its own state entry and is counted when first seen. No entry
    therefore grows with the number of learners, and a hot key is spread across all tasks.
    """
    stack_args = ", ".join(f"'{name}', string({name})" for name in REPORT_DIMENSIONS)
    plays_df = filter_well_formed(parsed_df).selectExpr(
        f"stack({len(REPORT_DIMENSIONS)}, {stack_args}) AS (report, dim_value)",
        "userId",
        "pe - ps AS played",
        "te - ts AS clock",
    )
    distinct_learners_df = plays_df.select(
        *LEARNING_TIME.keys, "userId"
    ).dropDuplicates()
    return (
        union_by_name(plays_df.drop("userId"), distinct_learners_df)
        .groupBy(*LEARNING_TIME.keys)
        .agg(
            count("played").alias("plays"),
            count("userId").alias("learners"),
            F.sum(col("played").cast("decimal(38,0)")).alias("played_seconds"),
            F.sum(col("clock").cast("decimal(38,0)")).alias("clock_millis"),
        )
    )


def video_job(consumer: Consumer) -> list[Flow]:
    """Build the job that upserts all five reports into one table and writes rejects and the offset ledger."""
    columns = [*REPORT_DIMENSIONS, "userId", "ps", "pe", "ts", "te"]
    aggregation = StatefulAggregation(
        columns, learning_time, consumer.results(LEARNING_TIME).upsert
    )
    return [
        intake_flow(
            consumer, "videos", parse_video_plays(consumer.topic.stream()), aggregation
        )
    ]
