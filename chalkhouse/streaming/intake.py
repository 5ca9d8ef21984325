"""Single-pass topic ingestion that writes a job's results, rejected messages and offset ledger."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline_outer, lit, struct, when

from chalkhouse.operators.unions import union_by_name
from chalkhouse.session import run_in_parallel
from chalkhouse.sources import messages
from chalkhouse.streaming.consumer import BatchWriter, Consumer, Flow, LiveTable

REJECTS = LiveTable(
    "rejects", "msg_partition int, msg_offset bigint, reason string, payload string"
)
LEDGER = LiveTable(
    "ledger",
    "msg_partition int, from_offset bigint, until_offset bigint, messages bigint, batches bigint, largest_batch bigint",
    ("msg_partition",),
)
_LEDGER_AGGREGATIONS = dict(
    from_offset=F.min,
    until_offset=F.max,
    messages=F.sum,
    batches=F.sum,
    largest_batch=F.max,
)

PARSERS = {
    messages.REGISTER_TOPIC: messages.registrations,
    messages.PAGE_TOPIC: messages.page_views,
    messages.QUIZ_TOPIC: messages.quiz_answers,
}


@dataclass(frozen=True)
class StatefulAggregation:
    """An aggregation over ``columns`` in Spark's state store. ``write`` receives the rows each batch updates."""

    columns: Sequence[str]
    aggregate: Callable[[DataFrame], DataFrame]
    write: BatchWriter


def _with_shared_shuffle(df: DataFrame) -> DataFrame:
    """Add a shuffle that all branches of a query reuse, so the topic is read and parsed once.

    Spark only reuses identical exchanges. ``inline`` blocks filter and projection pushdown, keeping them identical.
    """
    packed_df = df.select(
        F.hash("msg_partition", "msg_offset").alias("spread"),
        array(struct("*")).alias("message"),
    )
    return packed_df.repartition("spread").select(inline_outer("message"))


def intake_flow(
    consumer: Consumer,
    name: str,
    parsed_df: DataFrame,
    aggregation: StatefulAggregation | None = None,
    batch_writers: Sequence[BatchWriter] = (),
    extra_columns: Sequence[str] = (),
) -> Flow:
    """Build a flow that writes all outputs of a micro-batch before updating the offset ledger.

    The outputs are the ``aggregation``, the rejected messages (those with a ``reason``), and those of any
    ``batch_writers``, which can read ``extra_columns`` from the batch's messages.
    """
    rejects = consumer.table(REJECTS)
    ledger = consumer.table(LEDGER)
    message_columns = [
        "msg_partition",
        "msg_offset",
        "reason",
        "payload",
        *extra_columns,
    ]
    parsed_df = parsed_df.withColumn(
        "payload", when(col("reason").isNotNull(), col("payload"))
    )
    if aggregation:
        shared_df = _with_shared_shuffle(
            parsed_df.select(*dict.fromkeys([*message_columns, *aggregation.columns]))
        )
        output_df = union_by_name(
            shared_df.select(*message_columns),
            aggregation.aggregate(shared_df).select(struct("*").alias("changed")),
        )
    else:
        output_df = parsed_df.select(*message_columns)

    def write_batch(batch_df: DataFrame, version: int) -> None:
        ledger.claim(version)
        messages_df = batch_df.filter(col("msg_offset").isNotNull())
        writes = [partial(writer, messages_df, version) for writer in batch_writers]
        if aggregation:
            writes.append(
                partial(
                    aggregation.write,
                    batch_df.filter(col("changed").isNotNull()).select("changed.*"),
                    version,
                )
            )
        run_in_parallel(
            consumer.spark,
            *writes,
            partial(
                rejects.append, messages_df.filter(col("reason").isNotNull()), version
            ),
        )
        ledger.replace(_update_ledger(ledger.read(), messages_df), version)

    return consumer.flow(name, output_df, "update", write_batch)


def _update_ledger(ledger_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Merge a batch's offsets into the ledger. With one row per topic partition, overwriting is cheaper than upserting."""
    combined_df = _get_offset_ranges(batch_df).unionByName(ledger_df).coalesce(1)
    return combined_df.groupBy(*LEDGER.keys).agg(
        *(agg_func(name).alias(name) for name, agg_func in _LEDGER_AGGREGATIONS.items())
    )


def _get_offset_ranges(batch_df: DataFrame) -> DataFrame:
    return batch_df.groupBy("msg_partition").agg(
        F.min("msg_offset").alias("from_offset"),
        (F.max("msg_offset") + 1).alias("until_offset"),
        count("*").alias("messages"),
        lit(1).alias("batches"),
        count("*").alias("largest_batch"),
    )


def audit_job(consumers: Sequence[Consumer]) -> list[Flow]:
    """Build flows that write only rejects and the offset ledger, for consumers of any of the three topics."""
    return [
        intake_flow(
            consumer, "audit", PARSERS[consumer.topic.name](consumer.topic.stream())
        )
        for consumer in consumers
    ]


def union_consumer_tables(consumers: Sequence[Consumer], table: LiveTable) -> DataFrame:
    """Union the ``REJECTS`` or ``LEDGER`` tables of several consumers, adding the topic name as ``source_table``."""
    return union_by_name(
        *(
            consumer.table(table)
            .read()
            .select(lit(consumer.topic.name).alias("source_table"), "*")
            for consumer in consumers
        )
    )
