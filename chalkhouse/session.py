"""SparkSession setup and helpers for configuration, caching and concurrent job submission."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

# Static settings that can't be changed after the session starts.
STARTUP_SETTINGS = {
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# These don't affect results: jobs return the same rows regardless of session time zone or ANSI mode.
PREFERRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Use RocksDB on a cluster, where streaming state may outgrow the executor heap.
CLUSTER_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "chalkhouse",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Build a session with the preferred settings, unless overridden by ``settings`` or the cluster config."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in (
        PREFERRED_SETTINGS | ({} if is_local(spark) else CLUSTER_SETTINGS)
    ).items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local (single-process) mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a session with the config of ``spark`` overridden by ``settings``. Jobs in ``spark`` are unaffected."""
    new_session = spark.newSession()
    overrides = (
        dict(spark.conf.getAll) | dict(settings)
    ).items() - new_session.conf.getAll.items()
    # A builder can add core configs to a running session (e.g. a different shared folder) that ``set`` would reject.
    with session_setting(
        new_session, "spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false"
    ):
        for key, value in overrides:
            new_session.conf.set(key, value)
    return new_session


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a session setting for the duration of a ``with`` block."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame that feeds several outputs for the duration of a ``with`` block.

    Lineage is preserved, so cached blocks are recomputed if an executor is lost.
    """
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def parallel_map(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Submit independent Spark jobs concurrently, so that small ones don't leave the cluster idle.

    Results preserve the order of ``items``. The first failure is raised after all calls have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run zero-argument callables concurrently using ``parallel_map``."""
    return parallel_map(spark, lambda step: step(), steps)
