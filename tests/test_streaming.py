"""Tests for streaming jobs across micro-batches, restarts, failures and shutdowns."""

from __future__ import annotations

import os
import signal
import threading
import time
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from chalkhouse import Landing
from chalkhouse.sources.messages import (
    PAGE_TOPIC,
    QUIZ_TOPIC,
    REGISTER_TOPIC,
    quiz_answers,
)
from chalkhouse.sources.topics import FolderTopic, KafkaTopic, from_kafka
from chalkhouse.streaming import intake, registrations, videos
from chalkhouse.streaming.consumer import Consumer
from chalkhouse.streaming.replay import replay
from chalkhouse.streaming.running import catch_up, drain, run_until_stopped, running
from tests.helpers import (
    BASE_TIMESTAMP,
    assert_matches_sql,
    collect_multiset,
    column,
    create_df,
    make_json_line,
    make_tsv_line,
    collect_tuples,
    write_landing,
    write_raw,
)
from tests.odd_school import generate_edge_case_tables

TABLES = generate_edge_case_tables(seed=2)


class FailingConsumer(Consumer):
    """Consumer that fails after writing a batch, before Spark commits it to the checkpoint."""

    def flow(self, name, df, mode, write):
        def write_and_fail(batch_df, batch_id):
            write(batch_df, batch_id)
            raise ConnectionError("made-up crash")

        return super().flow(name, df, mode, write_and_fail)


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory) -> Landing:
    return Landing(spark, write_landing(tmp_path_factory.mktemp("landing"), **TABLES))


@pytest.fixture
def new_consumer(spark, tmp_path):
    def create_consumer(name: str, database=None) -> Consumer:
        (tmp_path / name).mkdir()
        return Consumer(
            FolderTopic(spark, name, str(tmp_path / name), files_per_batch=1),
            tmp_path / "job",
            database,
        )

    return create_consumer


def publish_messages(consumer: Consumer, messages: list, first_offset: int = 0) -> None:
    write_raw(
        Path(consumer.topic.path) / f"{first_offset}.parquet",
        consumer.topic.name,
        messages,
        first_offset,
    )


def recreate_consumer(
    consumer: Consumer, consumer_cls: type[Consumer] = Consumer
) -> Consumer:
    return consumer_cls(consumer.topic, consumer.folder, consumer.database)


def run_with_crash_recovery(consumer: Consumer, job) -> None:
    """Process three out-of-order batches, injecting a crash so that every flow writes the second twice."""
    messages = TABLES[consumer.topic.name]
    publish_messages(consumer, messages[200:], 200)
    drain(job(consumer))
    publish_messages(consumer, messages[5:200], 5)
    for flow in job(recreate_consumer(consumer, FailingConsumer)):
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            drain([flow])
    publish_messages(consumer, messages[:5])
    drain(job(recreate_consumer(consumer)))
    ledger_df = consumer.table(intake.LEDGER).read()
    assert sorted(
        collect_tuples(
            ledger_df, "msg_partition from_offset until_offset messages batches"
        )
    ) == [
        (0, 0, 400, 134, 3),
        (1, 1, 398, 133, 3),
        (2, 2, 399, 133, 3),
    ]
    assert set(collect_multiset(consumer.table(intake.REJECTS).read()).values()) == {1}


def test_register_job_recovers_from_crash(landing, new_consumer):
    consumer = new_consumer(REGISTER_TOPIC)
    run_with_crash_recovery(consumer, registrations.register_job)
    assert_matches_sql(
        consumer.results(registrations.APP_TOTALS).read(), landing.folder, "app_totals"
    )
    assert_matches_sql(
        consumer.table(registrations.APP_WINDOWS).read(),
        landing.folder,
        "arrival_windows",
    )


def test_video_job_deduplicates_learners_after_crash(new_consumer):
    def make_play_event(user_id: int, **fields) -> str:
        return make_json_line(
            **dict(userId=user_id, chapterId=7, ps=10, pe=15, ts=1, te=4) | fields
        )

    consumer = new_consumer(QUIZ_TOPIC)
    publish_messages(
        consumer,
        [
            make_play_event(1),
            make_play_event(1, sourceType=""),
            make_play_event(9, pe=10),
            make_play_event(9, ts=0),
            "junk",
        ],
    )
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        drain(videos.video_job(recreate_consumer(consumer, FailingConsumer)))
    publish_messages(
        consumer, [make_play_event(1), make_play_event(2, pe=2**63 - 1)], 5
    )
    drain(videos.video_job(consumer))
    result_df = (
        consumer.results(videos.LEARNING_TIME)
        .read()
        .filter("report IN ('chapterId', 'sourceType')")
    )
    assert set(collect_tuples(result_df)) == {
        ("chapterId", "7", 4, 2, 2**63 + 4, 12),
        ("sourceType", None, 3, 2, 2**63 - 1, 9),
        ("sourceType", "", 1, 1, 5, 3),
    }
    assert sorted(column(consumer.table(intake.REJECTS).read(), "reason")) == [
        "bad_span",
        "bad_time",
        "not_json",
    ]


def test_missing_checkpoint_raises(new_consumer, tmp_path):
    consumer = new_consumer(QUIZ_TOPIC)
    publish_messages(consumer, ["a"])
    drain(intake.audit_job([consumer]))
    [flow] = intake.audit_job([recreate_consumer(consumer)])
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        drain([flow.option("checkpointLocation", str(tmp_path / "empty"))])


def test_future_event_time_does_not_mark_other_messages_late(new_consumer):
    consumer = new_consumer(REGISTER_TOPIC)
    payload = make_tsv_line(1, 1, "2019-07-21 12:00:00")
    batches = [
        [make_tsv_line(1, 2, "2031-01-01 00:00:00")],
        [(payload, 600), (payload, 600.001), "1\t1\tx"],
    ]
    for offset, messages in enumerate(batches):
        publish_messages(consumer, messages, offset)
        drain([registrations.event_time_windows_flow(recreate_consumer(consumer))])
    assert collect_multiset(
        consumer.table(registrations.APP_WINDOWS).read(), "app_name num"
    ) == {("APP", 1): 10, ("pc", 1): 10}
    assert sorted(
        collect_tuples(consumer.table(intake.REJECTS).read(), "msg_offset reason")
    ) == [(2, "late"), (3, "bad_time")]


def test_stop_waits_for_in_flight_batch(new_consumer):
    consumer = new_consumer(QUIZ_TOPIC)
    batch_started = threading.Event()
    written_batches = []
    publish_messages(consumer, ["a", "b"])

    def write_slowly(batch_df, batch_id):
        batch_started.set()
        time.sleep(1)
        written_batches.append((batch_id, batch_df.count()))

    flows = [consumer.flow("slow", consumer.topic.stream(), "append", write_slowly)]
    with running(flows) as queries:
        assert batch_started.wait(60)
    assert not queries[0].isActive
    drain(flows)
    assert written_batches == [(1, 2)]


def test_sigterm_waits_for_in_flight_batch(new_consumer):
    consumer = new_consumer(QUIZ_TOPIC)
    written_counts = []
    original_handler = signal.getsignal(signal.SIGTERM)
    publish_messages(consumer, ["a", "b"])

    def send_sigterm_and_write(batch_df, _):
        os.kill(os.getpid(), signal.SIGTERM)
        time.sleep(2)
        written_counts.append(batch_df.count())

    flows = [
        consumer.flow("slow", consumer.topic.stream(), "append", send_sigterm_and_write)
    ]
    run_until_stopped(consumer, flows)
    assert written_counts == [2]
    assert (Path(consumer.folder) / "_checkpoints/slow/commits/0").exists()
    assert signal.getsignal(signal.SIGTERM) == original_handler


def test_backlog_is_rate_limited_with_three_second_trigger(new_consumer):
    consumer, batches = new_consumer(QUIZ_TOPIC), []
    for first_offset in range(0, 48, 6):
        publish_messages(consumer, ["a"] * 6, first_offset)
    limited_consumer = Consumer(
        consumer.topic.limited(per_partition=5), consumer.folder
    )

    def record_batch(batch_df, _):
        batches.append(batch_df.groupBy("msg_partition", "began").count().collect())

    messages_df = limited_consumer.topic.stream().selectExpr(
        "*", "unix_millis(current_timestamp()) AS began"
    )
    catch_up([limited_consumer.flow("all", messages_df, "append", record_batch)])
    assert [[row["count"] for row in batch] for batch in batches] == [[4, 4, 4]] * 4
    assert all(
        previous[0].began // 3000 < current[0].began // 3000
        for previous, current in pairwise(batches)
    )


def test_high_rate_limit_preserves_shuffle_partition_count(new_consumer):
    messages_df = (
        new_consumer(QUIZ_TOPIC).topic.limited(per_partition=1_000_000).stream()
    )
    assert messages_df.sparkSession.conf.get("spark.sql.shuffle.partitions") == "8"


def test_rate_limited_topic_avoids_listing_task_per_subdirectory(spark, tmp_path):
    sc = spark.sparkContext
    num_dirs = 2 * spark.sparkContext.defaultParallelism + 33
    for i in range(num_dirs):
        (tmp_path / str(i)).mkdir()
        write_raw(tmp_path / str(i) / "messages.parquet", QUIZ_TOPIC, ["a"], i)
    sc.setLocalProperty("spark.jobGroup.id", str(tmp_path))
    try:
        FolderTopic(spark, QUIZ_TOPIC, str(tmp_path)).limited(per_partition=5).stream()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup(str(tmp_path))
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert (
        max(stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage)
        < num_dirs
    )


def test_ledger_is_stored_as_single_part(new_consumer):
    consumer = new_consumer(QUIZ_TOPIC)
    for first_offset, batch_size in ((0, 3), (3, 9), (12, 1)):
        publish_messages(consumer, ["a"] * batch_size, first_offset)
    drain(intake.audit_job([consumer]))
    ledger = consumer.table(intake.LEDGER)
    assert sorted(collect_tuples(ledger.read())) == [
        (0, 0, 13, 5, 3, 3),
        (1, 1, 11, 4, 2, 3),
        (2, 2, 12, 4, 2, 3),
    ]
    assert len(ledger.folders()) == 1


def test_replay_assigns_new_offset_to_each_line(spark, tmp_path):
    topic = FolderTopic(spark, "lines", str(tmp_path / "lines"))
    for _ in range(2):
        replay(create_df(spark, "line string", ["a", "a", "", None, "{broken"]), topic)
    assert collect_multiset(topic.read(), "payload") == {
        ("a",): 4,
        ("",): 2,
        ("{broken",): 2,
    }
    assert len(set(collect_tuples(topic.read(), "msg_partition msg_offset"))) == 8


def test_kafka_options_and_columns(spark):
    topic = KafkaTopic(spark, "page_topic", "broker.example:9092").limited(300)
    assert (
        topic.consumer_options.items()
        >= {"startingOffsets": "earliest", "maxOffsetsPerTrigger": "3000"}.items()
    )
    assert (
        topic.producer_options.items()
        >= {"topic": "page_topic", "kafka.acks": "all"}.items()
    )
    schema = "value binary, partition int, offset bigint, timestamp timestamp"
    kafka_df = create_df(spark, schema, [("é".encode(), 3, 9, BASE_TIMESTAMP)])
    assert collect_tuples(
        from_kafka(kafka_df), "msg_partition msg_offset arrived_at payload"
    ) == [(3, 9, BASE_TIMESTAMP, "é")]


def test_reusing_job_directory_for_another_topic_raises(landing, tmp_path):
    intake.audit_job([Consumer(landing.topic(QUIZ_TOPIC), tmp_path)])
    with pytest.raises(ValueError, match="holds the progress of"):
        intake.audit_job([Consumer(landing.topic(PAGE_TOPIC), tmp_path)])
