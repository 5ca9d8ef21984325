"""Payload parsers for the streaming topics. All of them work on both batch and streaming DataFrames.

A bad payload never fails a task. Malformed messages get a rejection ``reason``, which is null for valid ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    date_format,
    date_from_unix_date,
    expr,
    floor,
    lit,
    unix_seconds,
    when,
)

from chalkhouse.functions.fields import as_time, as_whole_number
from chalkhouse.functions.json_lines import with_json_fields
from chalkhouse.functions.labels import app_name
from chalkhouse.functions.tab_lines import with_tab_fields
from chalkhouse.sources.feeds import COURSE_LEARN
from chalkhouse.sources.records import parse

REGISTER_TOPIC = "register_topic"
PAGE_TOPIC = "page_topic"
QUIZ_TOPIC = "quiz_topic"

PAGE_IDS = ("last_page_id", "page_id", "next_page_id")
PAGE_FIELDS = ("uid", "app_id", "device_id", "ip", *PAGE_IDS)
LEARNER_POINT_KEYS = ("userid", "courseid", "pointid")
QUIZ_FIELDS = (*LEARNER_POINT_KEYS, "questionid", "istrue", "createtime")


def filter_well_formed(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(col("reason").isNull())


def arrival_day() -> Column:
    """Return a message's UTC arrival date as ``yyyyMMdd``, regardless of the session time zone."""
    epoch_day = floor(unix_seconds("arrived_at") / 86400).cast("int")
    return date_format(date_from_unix_date(epoch_day), "yyyyMMdd")


def registrations(messages: DataFrame) -> DataFrame:
    """Parse registrations, adding ``app_name`` and the event time ``registered_at`` (null if unparseable)."""
    parsed_df = with_tab_fields(
        messages, "payload", ["uid", "app_code", "own_time"]
    ).withColumns(
        {
            "app_name": app_name(col("app_code")),
            "registered_at": expr(as_time("own_time")),
        }
    )
    reason = when(~col("is_complete"), "field_count").when(
        col("app_name").isNull(), "unknown_app"
    )
    return parsed_df.withColumn("reason", reason)


def parse_page_events(messages: DataFrame) -> DataFrame:
    """Add ``PAGE_FIELDS`` as string columns, empty where missing. Any JSON object is a valid event."""
    field_exprs = {name: coalesce(name, lit("")) for name in PAGE_FIELDS}
    reason = when(~col("is_object"), "not_json")
    return with_json_fields(messages, "payload", PAGE_FIELDS).withColumns(
        {**field_exprs, "reason": reason}
    )


def page_views(messages: DataFrame) -> DataFrame:
    """Apply ``parse_page_events`` and cast the three page IDs to integers. A valid view requires all three."""
    return _parse_ids(parse_page_events(messages), PAGE_IDS, col("reason"))


def quiz_answers(messages: DataFrame) -> DataFrame:
    """Add the ``QUIZ_FIELDS`` columns, casting the first three to integers."""
    parsed_df = with_tab_fields(messages, "payload", QUIZ_FIELDS)
    return _parse_ids(
        parsed_df, LEARNER_POINT_KEYS, when(~col("is_complete"), "field_count")
    )


def parse_video_plays(messages: DataFrame) -> DataFrame:
    """Parse video plays into typed columns. The position must advance, and a play can't end before it starts."""
    parsed_df = parse(
        COURSE_LEARN, messages.withColumnRenamed("payload", "line")
    ).withColumnRenamed("line", "payload")
    range_error = expr(
        "CASE WHEN ps < 0 OR pe <= ps THEN 'bad_span' WHEN ts <= 0 OR te < ts THEN 'bad_time' END"
    )
    return parsed_df.withColumn("reason", coalesce("reason", range_error))


def _parse_ids(
    df: DataFrame, id_cols: Sequence[str], existing_reason: Column
) -> DataFrame:
    typed_df = df.withColumns({name: expr(as_whole_number(name)) for name in id_cols})
    has_null_id = reduce(or_, (col(name).isNull() for name in id_cols))
    return typed_df.withColumn(
        "reason", coalesce(existing_reason, when(has_null_id, "bad_id"))
    )
