"""Load raw feeds into the warehouse's clean layer."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, when

from chalkhouse.days import ALL_DAYS, DAY_AND_TENANT, Days
from chalkhouse.functions.numbers import money_sum
from chalkhouse.operators.joins import Lookup
from chalkhouse.operators.unions import union_by_name
from chalkhouse.session import cached, parallel_map
from chalkhouse.sources.deliveries import Delivery, Kind
from chalkhouse.sources.feeds import Feed
from chalkhouse.sources.landing import Landing
from chalkhouse.sources.records import filter_accepted, parse
from chalkhouse.tables.bucketed import BUCKETED_LAYER, BucketedTable
from chalkhouse.tables.deliveries import DeliveryLog, DeliveryLogEntry, PartitionTracker
from chalkhouse.tables.warehouse import (
    UNSORTED_WRITE_SETTINGS,
    Warehouse,
    get_clean_table_name,
    needs_repartition,
)

TRIAL_LAYER = "trial"


def _flag_unloadable_records(
    parsed: DataFrame, log: DeliveryLog, entry: DeliveryLogEntry, days: Days, kind: Kind
) -> DataFrame:
    """Set a reject ``reason`` on records this load may not write, and drop those an earlier load already wrote."""
    owners = [
        dict(dt=day, dn=tenant, owner=delivery_id)
        for (day, tenant), delivery_id in log.owners().items()
    ]
    if owners:
        owners_df = parsed.sparkSession.createDataFrame(pa.Table.from_pylist(owners))
        with_owner = Lookup(owners_df, DAY_AND_TENANT).attach_to(parsed)
    elif days == ALL_DAYS:
        return parsed
    else:
        with_owner = parsed.withColumn("owner", lit(None))
    owns_partition = col("owner") == entry.number
    is_loaded = col("reason").isNull() & ~days.condition & owns_partition
    reject_reason = when(~days.condition, "outside_days").when(
        ~owns_partition & lit(kind is Kind.NEW_DAYS), "day_taken"
    )
    pending = with_owner.filter(~coalesce(is_loaded, lit(False)))
    return pending.withColumn("reason", coalesce("reason", reject_reason)).select(
        *parsed.columns
    )


def load_delivery(
    delivery: Delivery,
    warehouse: Warehouse,
    days: Days = ALL_DAYS,
    into: BucketedTable | None = None,
) -> int:
    """Write a delivery's accepted records to the feed's clean table or ``into`` a bucketed one; quarantine the rest.

    Every line is parsed once and routed to one of the two. Returns the delivery's stable ID.

    * Records outside ``days`` are quarantined as ``outside_days`` until the delivery is loaded for their days.
    * Records for a day and tenant partition written by another delivery are quarantined as ``day_taken``, so a
      late-arriving record can't overwrite a day. A ``CORRECTION`` overwrites those partitions instead.
    * An ``INCREMENT`` is loaded in full regardless of ``days``, and is appended to the stored days. It gets its
      own subpartition within each, so an interrupted load is safe to retry. A completed load is skipped.
    * A delivery of an undated feed always overwrites the tenant partitions it contains.
    """
    feed = delivery.feed
    table = into.table if into else get_clean_table_name(delivery.feed)
    is_dated = "dt" in feed.columns
    log = warehouse.deliveries(table)
    is_incremental = is_dated and delivery.kind is Kind.INCREMENT
    if warehouse.has(table) and is_incremental != (
        "increment" in warehouse.schema(table).names
    ):
        raise ValueError(
            f"the feed {feed.name} must be loaded always or never in increments"
        )
    if is_incremental and any(
        old.source == delivery.source and old.fingerprint != delivery.fingerprint
        for old in log.entries
    ):
        raise ValueError(
            f"another increment of {feed.name} has come from this folder; give each a new one"
        )

    entry = log.enter(
        delivery.source,
        delivery.fingerprint,
        supersedes=delivery.kind is Kind.CORRECTION,
    )
    parsed = parse(feed, delivery.raw).withColumn("delivery", lit(entry.number))
    partition_tracker = None
    if is_incremental:
        if log.is_stored(entry):
            return entry.number
        parsed = parsed.withColumn("increment", col("delivery"))
    elif is_dated:
        parsed = _flag_unloadable_records(parsed, log, entry, days, delivery.kind)
        partition_tracker = PartitionTracker()

    if into:
        with cached(
            parsed.withColumn("line", when(col("reason").isNotNull(), col("line")))
        ) as cached_df:
            into.replace_partitions(filter_accepted(cached_df), partition_tracker)
            warehouse.store_rejects(feed, entry, cached_df, BUCKETED_LAYER)
    else:
        warehouse.store_delivery(
            feed,
            entry,
            parsed,
            partition_tracker,
            needs_repartition(feed, delivery.raw),
        )
    log.note_stored(entry, partition_tracker or ())
    return entry.number


def load_feed(
    landing: Landing, warehouse: Warehouse, feed: Feed, days: Days = ALL_DAYS
) -> None:
    """Run ``load_delivery`` for one feed of a landing folder."""
    load_delivery(
        landing.with_settings(UNSORTED_WRITE_SETTINGS).delivery(feed), warehouse, days
    )


def load_feeds(
    landing: Landing, warehouse: Warehouse, feeds: Sequence[Feed], days: Days = ALL_DAYS
) -> None:
    """Run ``load_feed`` for several feeds in parallel."""
    parallel_map(
        landing.spark, lambda feed: load_feed(landing, warehouse, feed, days), feeds
    )


def quarantine_feeds(
    landing: Landing, warehouse: Warehouse, feeds: Sequence[Feed]
) -> None:
    """Validate a delivery without loading it. Read its rejects with ``warehouse.rejects(TRIAL_LAYER)``."""

    def quarantine(feed: Feed) -> None:
        delivery = landing.delivery(feed)
        warehouse.store_rejects(
            feed,
            DeliveryLogEntry(0, delivery.source, ""),
            parse(feed, delivery.raw),
            TRIAL_LAYER,
        )

    parallel_map(landing.spark, quarantine, feeds)


def summarize_load(
    warehouse: Warehouse,
    feeds: Sequence[Feed],
    amount_columns: Mapping[Feed, str] | None = None,
) -> DataFrame:
    """Count the stored rows of ``feeds`` per ``feed``, ``status``, ``dt`` and ``dn``.

    The status is ``loaded`` or the reason a line was quarantined. ``amount_columns`` maps each feed to
    a monetary column, which is summed as ``amount``.
    """

    def read_loaded_records(feed: Feed) -> DataFrame:
        amount_exprs = [f"{amount_columns[feed]} AS amount"] if amount_columns else []
        return warehouse.records(feed).selectExpr(
            f"'{feed.name}' AS feed",
            "'loaded' AS status",
            *feed.partitions,
            *amount_exprs,
        )

    rejects = warehouse.rejects().filter(
        col("feed").isin([feed.name for feed in feeds])
    )
    df = union_by_name(
        rejects.selectExpr(
            "feed", "reason AS status", "string(NULL) AS dt", "string(NULL) AS dn"
        ),
        *parallel_map(warehouse.spark, read_loaded_records, feeds),
    )
    amount_aggs = [money_sum("amount").alias("amount")] if amount_columns else []
    return df.groupBy("feed", "status", "dt", "dn").agg(
        count("*").alias("row_count"), *amount_aggs
    )
