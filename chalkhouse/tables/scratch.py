"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``.

A written table cuts the lineage like a checkpoint, outlives any executor, and tells Spark its
true size when it is read back.
"""

from __future__ import annotations

import atexit
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import cache
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from chalkhouse.tables.files import ManagedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_run_folders: dict[str, ManagedFolder] = {}
_run_folders_lock = threading.Lock()
_table_folders: WeakKeyDictionary[DataFrame, ManagedFolder] = WeakKeyDictionary()


def _get_shared_folder(spark: SparkSession) -> str:
    if (
        folder := spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return _get_local_temp_folder()


@cache
def _get_local_temp_folder() -> str:
    temp_dir = tempfile.TemporaryDirectory(
        prefix="chalkhouse-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside this run's subfolder of the shared folder."""
    with _run_folders_lock:
        shared_folder = _get_shared_folder(spark)
        if shared_folder not in _run_folders:
            _run_folders[shared_folder] = ManagedFolder(
                spark, f"{shared_folder}/chalkhouse-{uuid.uuid4().hex}"
            )
        return f"{_run_folders[shared_folder].path}/{prefix}-{uuid.uuid4().hex[:12]}"


def clear_scratch() -> None:
    """Delete the intermediate tables created by this run. Call it only once the results are no longer needed."""
    with _run_folders_lock:
        while _run_folders:
            _run_folders.popitem()[1].remove()


def materialize(
    rows: DataFrame, write_options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write ``rows`` to an intermediate table so they are computed only once, and return that table."""
    spark = rows.sparkSession
    folder = ManagedFolder(spark, new_scratch_path(spark, "rows"))
    rows.write.options(**(write_options or {})).parquet(folder.path)
    materialized_df = spark.read.schema(rows.schema).parquet(folder.path)
    _table_folders[materialized_df] = folder
    return materialized_df


def drop_materialized(*tables: DataFrame) -> None:
    """Delete tables returned by ``materialize``. They must not be read afterwards."""
    for table in tables:
        _table_folders.pop(table).remove()


@contextmanager
def passing_tables() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a ``materialize`` function whose tables are deleted when the ``with`` block exits."""
    tables = []

    def materialize_temporary(rows: DataFrame) -> DataFrame:
        tables.append(materialize(rows))
        return tables[-1]

    try:
        yield materialize_temporary
    finally:
        drop_materialized(*tables)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute the named aggregate ``metrics`` in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return materialized_df, observation.get
