"""Helpers for running NumPy code over Arrow batches inside Spark tasks.

Ragged arrays are stored as flat values plus offsets: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Columns = Sequence[Any]

SLICE_BYTES = 2**20

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
SMALL_BATCH_BYTES = 4 * 2**20

# For tables with multi-megabyte rows. By default Parquet only checks its buffer sizes every 100 rows.
LARGE_ROW_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


def configure_small_batches(spark: SparkSession) -> None:
    """Limit the size of the Arrow batches sent to Python, unless the session already sets a limit.

    Each task holds several off-heap copies of a batch, which adds up at Spark's default of 64 MiB.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, SMALL_BATCH_BYTES)


def release_unused_memory() -> None:
    """Release unused Arrow memory. Workers are reused across tasks and would otherwise retain their peak usage."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def text_col(column: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit("")).alias(column)


def id_col(column: str = "doc_id") -> Column:
    return col(column).cast("long").alias(column)


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each row's values; 0 for an empty row."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return sums


def unpack_binary(
    array: pa.Array | pa.ChunkedArray, dtype: type | str = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a string or binary array, without copying the values."""
    if isinstance(array, pa.ChunkedArray):
        array = array.combine_chunks()
    if not len(array):
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = array.buffers()
    offset_type = (
        np.int64 if array.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    offsets = np.frombuffer(offsets, offset_type, array.offset + len(array) + 1)[
        array.offset :
    ].astype(np.int64)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def pack_binary(values: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """Pack values into a binary array with one element per row. Without ``offsets``, all values form one row."""
    byte_offsets = (
        np.asarray([0, len(values)] if offsets is None else offsets, np.int64)
        * values.itemsize
    )
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(
        pa.large_binary(), len(byte_offsets) - 1, buffers
    ).cast(pa.binary())


def concat_binary(array: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the binary elements of each row."""
    data, element_offsets = unpack_binary(array)
    return pack_binary(data, element_offsets[offsets])


def iter_row_slices(offsets: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of consecutive rows with at most ``limit`` values in total. An oversized row gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of ``text``, so that memory usage is independent of Spark's batch size."""
    for batch in batches:
        for row_slice in iter_row_slices(unpack_binary(batch["text"])[1], limit):
            yield batch[row_slice]


def _prepare_batch_builder(
    df: DataFrame, schema: str
) -> Callable[[Columns], pa.RecordBatch]:
    """Set the workers' ``PYTHONPATH`` and return a function that converts columns to a batch of ``schema``."""
    # This lets workers that share the application's file system import the package without --py-files.
    environment = df.sparkSession.sparkContext.environment
    root = str(Path(__file__).resolve().parents[2])
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys([*paths, root]))

    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda columns: pa.record_batch(list(columns), schema=arrow_schema)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields plain lists of columns."""
    build_batch = _prepare_batch_builder(df, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from map(build_batch, func(batches))
        release_unused_memory()

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group. The caller must ensure that group sizes are bounded."""
    build_batch = _prepare_batch_builder(df, schema)
    return df.groupBy(*keys).applyInArrow(
        lambda group: pa.table(build_batch(func(group))), schema
    )


def with_computed_columns(
    df: DataFrame,
    source: Column,
    func: Callable[[pa.Array], Columns],
    schema: str,
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Add or replace the columns that ``func`` computes from the string or binary column ``source``.

    Only ``source`` is sent to Python, where it is processed in slices of about ``limit`` bytes.
    """
    build_batch = _prepare_batch_builder(df, schema)

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for array in batches:
            for row_slice in iter_row_slices(unpack_binary(array)[1], limit):
                yield build_batch(func(array[row_slice])).to_struct_array()
        release_unused_memory()

    # Mark the UDF as nondeterministic so that Catalyst doesn't duplicate the call in each filter on its result.
    compute_udf = arrow_udf(
        compute, fields := StructType.fromDDL(schema)
    ).asNondeterministic()
    temp_col = f"computed_{uuid.uuid4().hex}"
    computed_df = df.withColumn(temp_col, compute_udf(source))
    return computed_df.withColumns(
        {name: col(temp_col)[name] for name in fields.names}
    ).drop(temp_col)
