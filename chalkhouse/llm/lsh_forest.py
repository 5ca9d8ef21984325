"""An LSH forest (Bawa, Condie and Ganesan, 2005) implemented by sorting MinHash labels.

A document's label in a tree is a slice of its signature. Sorting the labels flattens the prefix tree:
documents that share a prefix form a contiguous region (an LSH bucket), and each document is adjacent to
its longest-prefix match. The sort is range-partitioned, so a skewed region is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lpad, substring, unhex

from chalkhouse.llm.batches import Columns, map_partitions, unpack_binary
from chalkhouse.llm.shingles import SIGNATURE_TYPE
from chalkhouse.llm.words import GOLDEN_GAMMA, mix64

VALUE_BYTES = np.dtype(SIGNATURE_TYPE).itemsize


@dataclass(frozen=True)
class Forest:
    """Parameters of an LSH forest.

    The first ``min_depth`` values of a label are disjoint across trees; deeper values overlap with the
    following trees. Two sets with similarity 0.8 share a minimum-depth region in 13 of the 32 trees on
    average, and in fewer than ``min_trees`` with a probability of about one in a million.
    """

    trees: int = 32
    min_depth: int = 4
    max_depth: int = 12
    leaf_size: int = 8
    min_trees: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            1 <= self.min_trees <= self.trees
            and 1 <= self.min_depth <= self.max_depth <= self.signature_length
        ):
            raise ValueError(f"the trees and depths don't fit together: {self}")

    @property
    def signature_length(self) -> int:
        return self.trees * self.min_depth

    def region_depths(self, prefix_lengths: np.ndarray) -> np.ndarray:
        """Return each document's neighbour search depth, given the common prefix lengths of adjacent labels.

        A region is split while it holds more than ``leaf_size`` documents, but no document goes deeper than
        its own longest common prefix. ``prefix_lengths[i]`` compares documents ``i - 1`` and ``i``; the first
        and last entries are 0.
        """
        longest_prefix = np.maximum(prefix_lengths[:-1], prefix_lengths[1:])
        depths = np.full(len(longest_prefix), self.min_depth)
        for depth in range(self.min_depth, self.max_depth):
            regions = np.cumsum(prefix_lengths[:-1] < depth)
            depths += (np.bincount(regions)[regions] > self.leaf_size) & (
                longest_prefix > depth
            )
        return depths

    def _scan(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            # Each label is prefixed with its tree index.
            labels = unpack_binary(batch["label"], SIGNATURE_TYPE)[0].reshape(
                len(batch), -1
            )
            ids = batch["doc_id"]
            prefix_lengths = np.zeros(len(batch) + 1, np.int64)
            prefix_lengths[1:-1] = (
                np.logical_and.accumulate(labels[1:] == labels[:-1], axis=1).sum(axis=1)
                - 1
            )
            depths = self.region_depths(prefix_lengths)
            matches_previous = np.append(
                False, prefix_lengths[1:-1] >= np.minimum(depths[1:], depths[:-1])
            )
            is_candidate = (
                np.maximum(prefix_lengths[:-1], prefix_lengths[1:]) >= self.min_depth
            )
            # Always keep the first and last rows, since their regions may continue in another batch.
            is_candidate[[0, -1]] = True
            rows = np.flatnonzero(is_candidate)
            regions = np.zeros(np.count_nonzero(is_candidate), np.uint64)
            for values in labels[rows, : 1 + self.min_depth].T:
                regions = mix64(regions * GOLDEN_GAMMA + values + 1)
            neighbours = ids.take(pa.array(rows - 1, mask=~matches_previous[rows]))
            yield ids.take(rows), regions.view(np.int64), neighbours, prefix_lengths[
                rows
            ]

    def places(self, signatures: DataFrame) -> DataFrame:
        """Assign each ``doc_id`` to regions by ``signature``, with one row per tree where it may have a collision.

        ``region`` is the hash of its minimum-depth prefix. ``neighbour`` is the preceding document in sort order
        if their common prefix length, ``depth``, reaches either one's region depth; otherwise it is null.
        """
        tree_prefix = unhex(lpad(F.hex("tree"), 2 * VALUE_BYTES, "0"))
        start = col("tree") * self.min_depth * VALUE_BYTES + 1
        wrapped = concat(
            "signature", substring("signature", 1, self.max_depth * VALUE_BYTES)
        ).alias("ring")
        exploded = signatures.select("doc_id", wrapped).selectExpr(
            "*", f"explode(sequence(0, {self.trees - 1})) AS tree"
        )
        label = concat(
            tree_prefix, substring("ring", start, self.max_depth * VALUE_BYTES)
        ).alias("label")
        partitioned = exploded.select(label, "doc_id").repartitionByRange(
            "label", "doc_id"
        )
        schema = "doc_id long, region long, neighbour long, depth long"
        return map_partitions(
            partitioned.sortWithinPartitions("label", "doc_id"), self._scan, schema
        )
