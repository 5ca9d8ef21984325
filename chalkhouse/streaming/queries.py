"""Self-contained streaming runs that consume all available messages in a landing folder and return the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from chalkhouse.operators.unions import union_by_name
from chalkhouse.session import parallel_map
from chalkhouse.sources.feeds import COURSE_LEARN
from chalkhouse.sources.landing import Landing
from chalkhouse.sources.messages import PAGE_TOPIC, QUIZ_TOPIC, REGISTER_TOPIC
from chalkhouse.sources.topics import FolderTopic
from chalkhouse.streaming import intake, registrations, videos
from chalkhouse.streaming.consumer import Consumer
from chalkhouse.streaming.replay import replay, read_stored_logs
from chalkhouse.streaming.running import drain
from chalkhouse.tables.database import Database, session_database
from chalkhouse.tables.scratch import materialize, new_scratch_path


def _create_consumer(
    spark: SparkSession, folder: str, topic: str, database: Database | None = None
) -> Consumer:
    return Consumer(
        Landing(spark, folder).topic(topic), new_scratch_path(spark, topic), database
    )


def register_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the registration job and return the running total for each app."""
    consumer = _create_consumer(spark, folder, REGISTER_TOPIC)
    drain(registrations.register_job(consumer))
    return consumer.results(registrations.APP_TOTALS).read()


def stream_register_sliding_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count registrations per app in one-minute arrival-time windows that slide every six seconds."""
    consumer = _create_consumer(spark, folder, REGISTER_TOPIC)
    drain([registrations.arrival_windows_flow(consumer)])
    return consumer.table(registrations.APP_WINDOWS).read()


def stream_register_event_time_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count registrations per app in sliding event-time windows, allowing ten minutes of lateness."""
    consumer = _create_consumer(spark, folder, REGISTER_TOPIC)
    drain([registrations.event_time_windows_flow(consumer)])
    return consumer.table(registrations.APP_WINDOWS).read()


def stream_rejected_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the malformed messages from all three topics with their rejection reasons."""
    consumers = [_create_consumer(spark, folder, topic) for topic in intake.PARSERS]
    drain(intake.audit_job(consumers))
    return intake.union_consumer_tables(consumers, intake.REJECTS)


def course_learn_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """Return plays, learners and learning time per chapter, courseware, education type, subject and source."""
    consumer = Consumer(
        Landing(spark, folder).log_topic(COURSE_LEARN),
        new_scratch_path(spark, COURSE_LEARN.name),
    )
    drain(videos.video_job(consumer))
    return consumer.results(videos.LEARNING_TIME).read()


def log_replay_job(spark: SparkSession, folder: str) -> DataFrame:
    """Replay each of the four stored logs to its own folder topic and count the occurrences of each payload."""
    topics_path = new_scratch_path(spark, "topics")
    logs = read_stored_logs(Landing(spark, folder))

    def replay_and_read(name: str) -> DataFrame:
        topic = FolderTopic(spark, name, f"{topics_path}/{name}")
        replay(logs[name], topic)
        return topic.read().select(lit(name).alias("topic"), "payload")

    return (
        union_by_name(*parallel_map(spark, replay_and_read, logs))
        .groupBy("topic", "payload")
        .agg(count("*").alias("copies"))
    )
