"""Store a corpus as a single stream of token ids, with one wavelet matrix per shard.

Each shard is one file of whole documents, holding their token bit planes, document ids and lengths.
It is written as a single-row, Zstandard-compressed Parquet file, so Spark's commit protocol excludes
output from failed or duplicate task attempts on any file system that Spark can write to.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id
from tokenizers import Tokenizer

from chalkhouse.llm.batches import (
    LARGE_ROW_OPTIONS,
    Columns,
    lengths_to_offsets,
    id_col,
    map_partitions,
    pack_binary,
    iter_row_slices,
    text_col,
    iter_text_slices,
    unpack_binary,
)
from chalkhouse.llm.pieces import TEXT_BATCH_BYTES, TOKEN_TYPE, CachedPieceEncoder
from chalkhouse.llm.wavelet import BitPlane, WaveletMatrix

SHARD_TOKENS = 2**23
TOKENS_PER_BATCH = 2**18
TEXTS_PER_BATCH = 2**10

# ``part`` is the id of the doc_id range partition; ``offset`` counts the tokens in that partition's earlier shards.
SHARD_SCHEMA = "offset long, n_tokens long, doc_ids array<long>, lengths array<long>, planes array<binary>"


class Shard(NamedTuple):
    start: int
    doc_ids: pa.Array
    bounds: np.ndarray
    matrix: WaveletMatrix


def _splits_before_spaces(tokenizer_config: dict) -> bool:
    """Check whether the tokenizer applies the byte-level split pattern without preprocessing the text."""
    pre_tokenizer = tokenizer_config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not tokenizer_config.get("normalizer")
        and all(token["special"] for token in tokenizer_config.get("added_tokens", []))
    )


@lru_cache(maxsize=1)
def _build_encoder(tokenizer_json: str) -> Callable[[pa.Array], pa.Array]:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_batch(texts: pa.Array) -> pa.Array:
        strings = texts.to_numpy(zero_copy_only=False).tolist()
        ids = [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]
        return pack_binary(
            np.fromiter(chain.from_iterable(ids), TOKEN_TYPE),
            lengths_to_offsets(list(map(len, ids))),
        )

    def encode(texts: pa.Array) -> pa.Array:
        starts = range(0, len(texts), TEXTS_PER_BATCH)
        return pa.concat_arrays(
            [encode_batch(texts.slice(start, TEXTS_PER_BATCH)) for start in starts]
        )

    return (
        CachedPieceEncoder(encode)
        if _splits_before_spaces(json.loads(tokenizer_json))
        else encode
    )


def _encode_documents(
    tokenizer_json: str, eos_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[int, np.ndarray]]:
    encode = _build_encoder(tokenizer_json)
    for batch in iter_text_slices(batches, TEXT_BATCH_BYTES):
        ids, offsets = unpack_binary(encode(batch["text"]), TOKEN_TYPE)
        ids_with_eos = np.insert(ids, offsets[1:], eos_id)
        ids_with_eos = ids_with_eos.astype(np.min_scalar_type(ids_with_eos.max()))
        yield from zip(
            batch["doc_id"].to_pylist(),
            np.split(ids_with_eos, offsets[1:-1] + np.arange(1, len(batch))),
        )


def _build_shard_rows(
    documents: Iterable[tuple[int, np.ndarray]], shard_tokens: int
) -> Iterator[Columns]:
    def build_row() -> Columns:
        planes = [
            plane.data.tobytes()
            for plane in WaveletMatrix.of(np.concatenate(tokens)).planes
        ]
        return [offset], [n_tokens], [doc_ids], [list(map(len, tokens))], [planes]

    offset, n_tokens, doc_ids, tokens = 0, 0, [], []
    for doc_id, ids in documents:
        if n_tokens and n_tokens + len(ids) > shard_tokens:
            yield build_row()
            offset, n_tokens, doc_ids, tokens = offset + n_tokens, 0, [], []
        doc_ids.append(doc_id)
        tokens.append(ids)
        n_tokens += len(ids)
    if n_tokens:
        yield build_row()


def _deserialize_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Shard]:
    for row in (row for batch in batches for row in batch.to_struct_array()):
        n_tokens = row["n_tokens"].as_py()
        planes = [
            BitPlane(np.frombuffer(plane.as_buffer(), np.uint8), n_tokens)
            for plane in row["planes"].values
        ]
        offsets = lengths_to_offsets(row["lengths"].values.to_numpy())
        yield Shard(
            row["start"].as_py(), row["doc_ids"].values, offsets, WaveletMatrix(planes)
        )


class TokenShards:
    """Reads and writes a folder of token shards. Positions are token offsets from the start of the whole stream."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        shards = spark.read.schema(f"{SHARD_SCHEMA}, part int").parquet(folder)
        # Collects only one row per write task, regardless of the number of documents and shards.
        partitions = (
            shards.groupBy("part")
            .agg(F.sum("n_tokens").alias("size"))
            .toArrow()
            .sort_by("part")
        )
        starts = pa.table(
            {
                "part": partitions["part"],
                "part_start": lengths_to_offsets(partitions["size"].to_numpy())[:-1],
            }
        )
        joined = shards.join(broadcast(spark.createDataFrame(starts)), "part")
        self._shards = joined.withColumn("start", col("part_start") + col("offset"))

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        tokenizer_path: str | Path,
        eos_id: int,
        shard_tokens: int = SHARD_TOKENS,
    ) -> TokenShards:
        """Encode each text with a ``tokenizers`` JSON file, append ``eos_id``, and write shards to a new folder.

        Documents are ordered by ascending ``doc_id`` (nulls first), then by text; duplicate rows are preserved.
        Null or empty text encodes to just ``eos_id``, and special tokens in a text are treated as ordinary text.
        A document longer than ``shard_tokens`` gets its own shard. Other columns are ignored, and empty
        input produces an empty stream.
        """
        tokenizer_json = docs.sparkSession.sparkContext.broadcast(
            Path(tokenizer_path).read_text(encoding="utf-8")
        )
        sorted_docs = (
            docs.select(id_col(), "text")
            .repartitionByRange("doc_id")
            .sortWithinPartitions("doc_id", "text")
        )
        shards = map_partitions(
            sorted_docs.select("doc_id", text_col()),
            lambda batches: _build_shard_rows(
                _encode_documents(tokenizer_json.value, eos_id, batches), shard_tokens
            ),
            SHARD_SCHEMA,
        )
        writer = shards.withColumn("part", spark_partition_id()).write
        writer.options(**LARGE_ROW_OPTIONS, maxRecordsPerFile=1).parquet(folder)
        return cls(docs.sparkSession, folder)

    def _map(
        self,
        shard_fn: Callable[[Shard], Iterable[Columns]],
        schema: str,
        predicate: str = "true",
    ) -> DataFrame:
        return map_partitions(
            self._shards.filter(predicate),
            lambda batches: chain.from_iterable(
                map(shard_fn, _deserialize_shards(batches))
            ),
            schema,
        )

    def documents(self) -> DataFrame:
        """Return each ``doc_id`` with its ``start``, ``n_tokens`` and ``token_ids`` (little-endian uint32)."""

        def unpack_documents(shard: Shard) -> Iterator[Columns]:
            tokens = shard.matrix.tokens()
            for rows in iter_row_slices(shard.bounds, TOKENS_PER_BATCH):
                offsets = shard.bounds[rows.start : rows.stop + 1]
                ids = pack_binary(
                    tokens[offsets[0] : offsets[-1]].astype(TOKEN_TYPE),
                    offsets - offsets[0],
                )
                yield shard.doc_ids[rows], shard.start + offsets[:-1], np.diff(
                    offsets
                ), ids

        return self._map(
            unpack_documents, "doc_id long, start long, n_tokens long, token_ids binary"
        )

    def window(self, start: int, stop: int) -> DataFrame:
        """Return the ``token_id`` at each ``position`` in ``[start, stop)``."""

        def read_window(shard: Shard) -> Iterator[Columns]:
            local_stop = min(stop - shard.start, shard.matrix.size)
            for batch_start in range(
                max(start - shard.start, 0), local_stop, TOKENS_PER_BATCH
            ):
                positions = np.arange(
                    batch_start, min(batch_start + TOKENS_PER_BATCH, local_stop)
                )
                yield shard.start + positions, shard.matrix.access(positions)

        overlaps_window = f"start < {stop:d} AND start + n_tokens > {start:d}"
        return self._map(read_window, "position long, token_id long", overlaps_window)

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Count the ``occurrences`` of each requested ``token_id``."""
        unique_ids = sorted(set(token_ids))

        def count_tokens(shard: Shard) -> Iterator[Columns]:
            yield unique_ids, [
                shard.matrix.rank(token, shard.matrix.size) for token in unique_ids
            ]

        shard_counts = self._map(count_tokens, "token_id long, occurrences long")
        return shard_counts.groupBy("token_id").agg(
            F.sum("occurrences").alias("occurrences")
        )

    def occurrences(self, token_id: int) -> DataFrame:
        """Return every ``position`` of a token, with its ``doc_id`` and its ``offset`` within that document."""

        def find_positions(shard: Shard) -> Iterator[Columns]:
            total = shard.matrix.rank(token_id, shard.matrix.size)
            for batch_start in range(0, total, TOKENS_PER_BATCH):
                positions = shard.matrix.select(
                    token_id,
                    np.arange(batch_start, min(batch_start + TOKENS_PER_BATCH, total)),
                )
                doc_indices = np.searchsorted(shard.bounds, positions, "right") - 1
                yield shard.start + positions, shard.doc_ids.take(
                    doc_indices
                ), positions - shard.bounds[doc_indices]

        return self._map(find_positions, "position long, doc_id long, offset long")
