"""Publish stored logs to topics for backfills and reprocessing."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chalkhouse.sources.feeds import COURSE_LEARN
from chalkhouse.sources.landing import Landing
from chalkhouse.sources.messages import PAGE_TOPIC, QUIZ_TOPIC, REGISTER_TOPIC
from chalkhouse.sources.topics import Topic

# Maps each stored message table to its topic name on the broker.
BROKER_TOPICS = {
    PAGE_TOPIC: "page_topic",
    QUIZ_TOPIC: "qz_log",
    REGISTER_TOPIC: "register_topic",
}


def replay(log_df: DataFrame, topic: Topic) -> None:
    """Publish each non-null line of the single-column ``log_df`` as is, without validation. Blocks until all are stored."""
    topic.publish(log_df.toDF("payload").dropna())


def read_stored_logs(landing: Landing) -> dict[str, DataFrame]:
    """Return the lines of the four logs in a landing folder, keyed by topic name."""
    payloads = {
        topic: landing.topic(table).read().select("payload")
        for table, topic in BROKER_TOPICS.items()
    }
    return {COURSE_LEARN.name: landing.raw(COURSE_LEARN).select("line"), **payloads}
