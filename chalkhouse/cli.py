"""Command-line interface: ``python -m chalkhouse COMMAND``, or the same arguments via ``spark-submit``."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chalkhouse.days import ALL_DAYS, Days
from chalkhouse.plans.daily import queries as daily_queries
from chalkhouse.plans.daily.catalog import publish_catalog
from chalkhouse.plans.daily.run import STAGES, run_warehouse
from chalkhouse.plans.exams import queries as exam_queries
from chalkhouse.plans.learning import queries as learning_queries
from chalkhouse.plans.loads import queries as load_queries
from chalkhouse.plans.members import pay_history
from chalkhouse.plans.members import queries as member_queries
from chalkhouse.plans.sales import detail as sales
from chalkhouse.plans.sales import queries as sale_queries
from chalkhouse.plans.traffic import queries as traffic_queries
from chalkhouse.plans.traffic.regions import Regions
from chalkhouse.session import build_session
from chalkhouse.sources.deliveries import Kind
from chalkhouse.sources.landing import IP_RANGES_SCHEMA, Landing, TextLanding
from chalkhouse.sources.topics import TOPIC_PARTITIONS, FolderTopic, KafkaTopic, Topic
from chalkhouse.streaming import pages, quiz, registrations, videos
from chalkhouse.streaming import queries as stream_queries
from chalkhouse.streaming.consumer import Consumer, Flow
from chalkhouse.streaming.handover import EarlierState, migration_job
from chalkhouse.streaming.replay import replay
from chalkhouse.streaming.running import (
    BATCH_SECONDS,
    MESSAGES_PER_SECOND,
    request_stop,
    catch_up,
    drain,
    run_until_stopped,
)
from chalkhouse.tables.database import get_configured_database
from chalkhouse.tables.scratch import clear_scratch
from chalkhouse.tables.warehouse import Warehouse

_QUERY_MODULES = (
    load_queries,
    member_queries,
    exam_queries,
    sale_queries,
    learning_queries,
    traffic_queries,
    daily_queries,
    stream_queries,
)
QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

Command = Callable[[SparkSession, Namespace], None]


def _create_landing(spark: SparkSession, args: Namespace) -> Landing:
    return (TextLanding if args.text else Landing)(spark, args.landing, args.kind)


def _create_topic(spark: SparkSession, args: Namespace) -> Topic:
    if args.kafka:
        return KafkaTopic(spark, args.topic, args.kafka, args.partitions)
    return FolderTopic(spark, args.topic, args.topic)


def _run(spark: SparkSession, args: Namespace) -> None:
    """Run all warehouse stages, or resume an interrupted run, and publish the tables."""
    landing = _create_landing(spark, args)
    warehouse = Warehouse(spark, args.warehouse)
    print("\n".join(run_warehouse(landing, warehouse, args.days, args.prefix)))
    reject_counts = (
        warehouse.rejects()
        .filter(f"delivery = '{landing.source}'")
        .groupBy("feed", "reason")
        .count()
    )
    for feed, reason, count in sorted(reject_counts.collect()):
        print(f"set aside: {count} of {feed} as {reason}")


def _stage(spark: SparkSession, args: Namespace) -> None:
    """Run a single warehouse stage."""
    STAGES[args.name](
        _create_landing(spark, args), Warehouse(spark, args.warehouse), args.days
    )


def _sale_detail(spark: SparkSession, args: Namespace) -> None:
    """Build the sale detail from the loaded tables, using the given course join strategy."""
    sales.write_sale_detail(
        Warehouse(spark, args.warehouse),
        args.days,
        sales.COURSE_JOIN_STRATEGIES[args.join],
    )


def _bucketed_sales(spark: SparkSession, args: Namespace) -> None:
    """Load carts and payments into tables bucketed by order ID, and build the sale detail from them."""
    landing = _create_landing(spark, args)
    warehouse = Warehouse(spark, args.warehouse)
    sales.load_order_tables(landing, warehouse, args.days, args.buckets)
    sales.write_bucketed_sale_detail(landing, warehouse, args.days, args.buckets)


def _rebuild_history(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the payment history from all loaded payments, overwriting the existing table."""
    warehouse = Warehouse(spark, args.warehouse)
    pay_history.rebuild_history(warehouse, pay_history.get_history_table(warehouse))


def _roll_back_history(spark: SparkSession, args: Namespace) -> None:
    """Roll back the payment history to its state before the given day."""
    pay_history.roll_back_history(
        pay_history.get_history_table(Warehouse(spark, args.warehouse)), args.day
    )


def _catalog(spark: SparkSession, args: Namespace) -> None:
    """Register the warehouse tables in the Spark catalog."""
    print("\n".join(publish_catalog(Warehouse(spark, args.warehouse), args.prefix)))


def _build_flows(consumer: Consumer, args: Namespace) -> list[Flow]:
    if args.job == "register":
        return registrations.register_job(consumer)
    if args.job == "quiz":
        return quiz.quiz_job(consumer, args.questions_per_point)
    if args.job == "video":
        return videos.video_job(consumer)
    if args.job == "page-archive":
        return [pages.archive_flow(consumer), pages.visitors_flow(consumer)]
    if not args.ip_ranges:
        raise SystemExit("the page job needs --ip-ranges")
    regions = Regions(
        consumer.spark.read.schema(IP_RANGES_SCHEMA).parquet(args.ip_ranges)
    )
    return migration_job(
        consumer,
        regions,
        args.earlier and EarlierState.read(consumer.spark, args.earlier),
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job from its last checkpoint, or from the earliest offset if there is none."""
    topic = _create_topic(spark, args)
    if args.rate:
        topic = topic.limited(args.rate * BATCH_SECONDS)
    consumer = Consumer(topic, args.folder, get_configured_database(spark))
    flows = _build_flows(consumer, args)
    if args.until_caught_up:
        (catch_up if args.rate else drain)(flows)
    else:
        run_until_stopped(consumer, flows)


def _stop(spark: SparkSession, args: Namespace) -> None:
    """Signal a streaming job to stop gracefully after its current batch."""
    request_stop(spark, args.folder)


def _replay(spark: SparkSession, args: Namespace) -> None:
    """Publish the lines of a text log to a topic."""
    replay(spark.read.text(args.log), _create_topic(spark, args))


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a standalone query on a landing folder, and show or write its result."""
    result = QUERIES[args.name](spark, args.landing)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show()


def _build_parser() -> ArgumentParser:
    warehouse, landing, days, topic, catalog = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    warehouse.add_argument(
        "--warehouse", required=True, help="the folder of the warehouse"
    )
    landing.add_argument("--landing", required=True, help="the folder of the raw feeds")
    landing.add_argument(
        "--text", action="store_true", help="the feeds are text files named <feed>.log"
    )
    landing.set_defaults(kind=Kind.NEW_DAYS)
    add_kind = partial(
        landing.add_mutually_exclusive_group().add_argument,
        dest="kind",
        action="store_const",
    )
    add_kind(
        "--increment",
        const=Kind.INCREMENT,
        help="add to the days that other deliveries have filled",
    )
    add_kind(
        "--correction",
        const=Kind.CORRECTION,
        help="replace the days that other deliveries have filled",
    )
    catalog.add_argument(
        "--prefix", default="", help="put before the names of the catalog's databases"
    )
    days.add_argument(
        "--days",
        type=Days.parse,
        default=ALL_DAYS,
        help="yyyyMMdd or FIRST-LAST; default: all",
    )
    topic.add_argument(
        "--topic", required=True, help="the topic's folder, or its name in Kafka"
    )
    topic.add_argument("--kafka", metavar="SERVERS", help="Kafka's bootstrap servers")
    topic.add_argument(
        "--partitions", type=int, default=TOPIC_PARTITIONS, help="of the Kafka topic"
    )

    parser = ArgumentParser(
        prog="chalkhouse",
        description="The warehouse and live metrics of an online school.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Command, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=list(parents), help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        return subparser

    add_command("run", _run, landing, warehouse, days, catalog)
    add_command("stage", _stage, landing, warehouse, days).add_argument(
        "name", choices=STAGES
    )
    add_command("sale-detail", _sale_detail, warehouse, days).add_argument(
        "join", choices=sales.COURSE_JOIN_STRATEGIES
    )
    bucketed = add_command("bucketed-sales", _bucketed_sales, landing, warehouse, days)
    bucketed.add_argument("--buckets", type=int, default=sales.ORDER_BUCKETS)
    add_command("rebuild-history", _rebuild_history, warehouse)
    add_command("roll-back-history", _roll_back_history, warehouse).add_argument(
        "day", help="yyyyMMdd"
    )
    add_command("catalog", _catalog, warehouse, catalog)
    add_command("replay", _replay, topic).add_argument(
        "log", help="a text file or folder"
    )

    stream = add_command("stream", _stream, topic)
    stream.add_argument(
        "job", choices=["register", "page", "page-archive", "quiz", "video"]
    )
    stream.add_argument(
        "--folder",
        required=True,
        help="where the job keeps its progress and its tables",
    )
    stream.add_argument(
        "--until-caught-up", action="store_true", help="stop at the end of the topic"
    )
    stream.add_argument(
        "--rate",
        type=int,
        nargs="?",
        const=MESSAGES_PER_SECOND,
        help="most messages per partition and second; a folder topic is limited in whole files",
    )
    stream.add_argument(
        "--earlier",
        help="the folder of an earlier system's totals and positions, for the page job",
    )
    stream.add_argument("--ip-ranges", help="the Parquet table of address ranges")
    stream.add_argument(
        "--questions-per-point", type=int, default=quiz.QUESTIONS_PER_POINT
    )
    add_command("stop", _stop).add_argument(
        "--folder", required=True, help="the folder of the streaming job"
    )

    query = add_command("query", _query)
    query.add_argument("name", choices=QUERIES, metavar="NAME", help=", ".join(QUERIES))
    query.add_argument("--landing", required=True, help="the folder of the raw tables")
    query.add_argument("--out", help="a new folder for the result, as Parquet")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        args.action(spark, args)
    finally:
        clear_scratch()
