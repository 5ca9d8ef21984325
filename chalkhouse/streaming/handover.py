"""Resume the page job from the totals and offsets stored by a legacy system."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkhouse.operators.unions import union_by_name
from chalkhouse.plans.traffic.funnel import FUNNEL
from chalkhouse.plans.traffic.regions import Regions
from chalkhouse.session import parallel_map
from chalkhouse.streaming import pages, provinces
from chalkhouse.streaming.consumer import START_VERSION, Consumer, Flow, LiveTable
from chalkhouse.streaming.intake import LEDGER, intake_flow
from chalkhouse.streaming.tallies import Tally, tallied

LEGACY_PAGES = LiveTable("earlier_page_counts", "page_id bigint, num bigint")
LEGACY_TRANSITIONS = LiveTable("earlier_page_transitions", pages.TRANSITIONS.schema)
LEGACY_PROVINCES = LiveTable(
    "earlier_province_totals", provinces.PROVINCE_TOTALS.schema
)
LEGACY_OFFSETS = LiveTable(
    "earlier_positions", "msg_partition int, until_offset bigint"
)


@dataclass(frozen=True)
class EarlierState:
    """Three tables of ``num`` totals by key, and the next offset to read (``until_offset``) per ``msg_partition``."""

    page_counts: DataFrame
    page_transitions: DataFrame
    province_totals: DataFrame
    positions: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> EarlierState:
        """Load the state from a folder containing a Parquet table named after each field."""
        return cls(
            *(spark.read.parquet(f"{folder}/{field.name}") for field in fields(cls))
        )


def migration_job(
    consumer: Consumer,
    regions: Regions,
    legacy_state: EarlierState | None,
    funnel: Sequence[int] = FUNNEL,
) -> list[Flow]:
    """Build the page job, seeded with the totals in ``legacy_state`` and resuming from its partition offsets.

    The first run copies the legacy state into the job's folder and seeds the result tables. The ledger is
    written last as a commit marker, so the totals are imported once and later runs don't need them.
    """
    ledger = consumer.table(LEDGER)
    tallies = dict(
        zip(
            (LEGACY_PAGES, LEGACY_TRANSITIONS, LEGACY_PROVINCES),
            pages.page_tallies(consumer, funnel),
        )
    )
    if legacy_state and not ledger.next_version():
        totals = dict(
            zip(
                tallies,
                (
                    legacy_state.page_counts,
                    legacy_state.page_transitions,
                    legacy_state.province_totals,
                ),
            )
        )
        parallel_map(
            consumer.spark,
            lambda table: _import_legacy_totals(
                consumer, table, tallies[table], totals[table]
            ),
            tallies,
        )
        max_offsets_df = legacy_state.positions.groupBy("msg_partition").agg(
            F.max("until_offset").alias("until_offset")
        )
        consumer.table(LEGACY_OFFSETS).replace(max_offsets_df, START_VERSION)
        initial_ledger_exprs = (
            "until_offset AS from_offset",
            "0 AS messages",
            "0 AS batches",
            "0 AS largest_batch",
        )
        ledger.replace(
            consumer.table(LEGACY_OFFSETS)
            .read()
            .selectExpr("*", *initial_ledger_exprs),
            START_VERSION,
        )
    if not consumer.table(LEGACY_OFFSETS).next_version():
        if legacy_state:
            raise ValueError(
                f"the job in {consumer.folder} has already begun without earlier totals"
            )
        return pages.page_job(consumer, regions, funnel)

    # Safe to collect: one row per topic partition.
    starting_offsets = dict(consumer.table(LEGACY_OFFSETS).read().collect())
    seeded_tallies = (
        tally.continued_from(consumer.table(table).read())
        for table, tally in tallies.items()
    )
    views_df = pages.located_views(consumer.topic.stream(starting_offsets), regions)
    return [intake_flow(consumer, "handover", views_df, tallied(*seeded_tallies))]


def _import_legacy_totals(
    consumer: Consumer, table: LiveTable, tally: Tally, totals_df: DataFrame
) -> None:
    consumer.table(table).replace(
        totals_df.groupBy(*tally.keys).agg(F.sum("num").alias("num")), START_VERSION
    )
    tally.publish(consumer.table(table).read(), START_VERSION)


def read_migrated_totals(consumer: Consumer) -> DataFrame:
    """Return the legacy total (``stored_num``) and current total (``num``) of each page and province.

    Rows are keyed by ``kind`` and ``item``. Top provinces also have a rank (``place``).
    """

    def select_metric(
        kind: str, key: str, df: DataFrame, metric_expr: str
    ) -> DataFrame:
        return df.selectExpr(f"'{kind}' AS kind", f"string({key}) AS item", metric_expr)

    metrics_df = union_by_name(
        select_metric(
            "page", "page_id", consumer.table(LEGACY_PAGES).read(), "num AS stored_num"
        ),
        select_metric(
            "page", "page_id", consumer.results(pages.PAGE_COUNTS).read(), "num"
        ),
        select_metric(
            "province",
            "province",
            consumer.table(LEGACY_PROVINCES).read(),
            "num AS stored_num",
        ),
        select_metric(
            "province",
            "province",
            consumer.results(provinces.PROVINCE_TOTALS).read(),
            "num",
        ),
        select_metric(
            "province",
            "province",
            consumer.results(provinces.TOP_PROVINCES).read(),
            "place",
        ),
    )
    merged_df = metrics_df.groupBy("kind", "item").agg(
        *(F.max(name).alias(name) for name in ("stored_num", "num", "place"))
    )
    return merged_df.fillna(0, "stored_num")
