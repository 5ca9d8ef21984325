"""Validate raw rows and parse them into typed records."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from chalkhouse.days import ALL_DAYS, Days
from chalkhouse.functions.fields import FIELD_TYPES, are_ints, is_valid_day
from chalkhouse.functions.json_lines import with_json_fields
from chalkhouse.sources.feeds import DERIVED, Feed


class RecordSource(Protocol):
    """A job's input: either a landing folder, parsed on read, or a warehouse with loaded tables."""

    spark: SparkSession

    def records(self, feed: Feed, days: Days = ALL_DAYS) -> DataFrame:
        """Return the feed's typed and masked records, including ``line_id`` for line-based feeds."""

    def arrivals(self, feed: Feed, days: Days = ALL_DAYS) -> DataFrame:
        """Return a line-based feed's records with an ``arrival`` sequence number, lower for earlier records."""

    def days_of(self, feed: Feed) -> list[str]:
        """Return the sorted days available in this source for a dated feed."""


def has_valid_partition_sql(feed: Feed) -> str:
    """Build a SQL predicate that checks whether a row of string fields has valid partition values for the feed."""
    return (
        f"dn <> '' AND {is_valid_day('dt')}" if "dt" in feed.partitions else "dn <> ''"
    )


def reject_reason_sql(feed: Feed) -> str:
    """Build a SQL expression for the rejection reason of a row of string fields, null if the row is valid."""
    reason_sql = "NULL"
    if feed.partitions:
        reason_sql = f"IF({has_valid_partition_sql(feed)}, NULL, 'bad_dt_dn')"
    if feed.int_fields:
        reason_sql = f"IF({are_ints([f'`{name}`' for name in feed.int_fields])}, {reason_sql}, 'bad_int')"
    return reason_sql


def parse(feed: Feed, raw_df: DataFrame) -> DataFrame:
    """Parse each raw row into the feed's typed and masked columns.

    ``raw_df`` has either a JSON ``line`` plus passthrough columns, or one string column per field. Invalid rows
    get a rejection ``reason``. Every row keeps its original ``line``; columnar input is serialized to JSON.
    """
    if "line" in raw_df.columns:
        fields_df = with_json_fields(raw_df, "line", feed.fields)
        passthrough_cols = [name for name in raw_df.columns if name != "line"]
        reason_sql = f"IF(is_object, {reject_reason_sql(feed)}, 'not_json')"
        line_sql = "line"
    else:
        fields_df, passthrough_cols = raw_df, []
        reason_sql = reject_reason_sql(feed)
        line_sql = f"to_json(struct({', '.join(f'`{name}`' for name in feed.fields)}))"
    cast_exprs = (
        f"{'NULL' if field_type == DERIVED else FIELD_TYPES[field_type](f'`{name}`')} AS `{name}`"
        for name, field_type in feed.columns.items()
    )
    parsed_df = fields_df.selectExpr("*", f"{reason_sql} AS reason").selectExpr(
        *passthrough_cols, *cast_exprs, "reason", f"{line_sql} AS line"
    )
    return parsed_df.withColumns(feed.derive()) if feed.derive else parsed_df


def filter_accepted(parsed_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation, without the ``reason`` and ``line`` columns."""
    return parsed_df.filter("reason IS NULL").drop("reason", "line")


def filter_rejected(parsed_df: DataFrame) -> DataFrame:
    """Return the rows that failed validation."""
    return parsed_df.filter("reason IS NOT NULL")
