"""Mix sources to target weights by hierarchical budget allocation.

A token budget is allocated top-down over a tree of domains, languages and sources, in proportion to
sibling weights. A node's shortfall is redistributed to its siblings, and goes to its parent's siblings
only once those are exhausted. Each leaf then samples its documents, with a new seeded shuffle per
epoch, until its budget is spent.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    create_map,
    explode,
    expr,
    floor,
    inline,
    least,
    lit,
    ltrim,
    sequence,
    sqrt,
    struct,
    try_element_at,
    xxhash64,
)

from chalkhouse.llm.batches import id_col, text_col, with_computed_columns
from chalkhouse.llm.words import WHITE_SPACE, count_words
from chalkhouse.tables.scratch import materialize

Leaf = tuple[str, ...]

LEVELS = ("domain", "lang", "source")
OTHER = "*"


@dataclass(frozen=True)
class Recipe:
    """Mixing configuration: relative weights for each level, and the source-to-domain mapping.

    Null and unlisted values are grouped into one child called ``OTHER``, so the size of the tree is bounded
    by the recipe regardless of the corpus. Weights default to 1; a weight of 0 excludes the child.
    The budget is ``tokens`` if set, otherwise ``corpus_share`` times the input token count.
    """

    domain_of_source: Mapping[str, str] = field(default_factory=dict)
    domain_weights: Mapping[str, float] = field(default_factory=dict)
    language_weights: Mapping[str, float] = field(default_factory=dict)
    source_weights: Mapping[str, float] = field(default_factory=dict)
    tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        weights = chain(
            self.domain_weights.values(),
            self.language_weights.values(),
            self.source_weights.values(),
        )
        if min(self.tokens or 0, self.corpus_share, self.max_epochs - 1, *weights) < 0:
            raise ValueError(
                "weights and the budget can't be negative, and there must be at least one epoch"
            )

    def weight(self, level: int, name: str) -> Fraction:
        return Fraction(
            (self.domain_weights, self.language_weights, self.source_weights)[
                level
            ].get(name, 1)
        )


def allocate_budget(
    budget: int, weights: Sequence[Fraction], capacities: Sequence[int]
) -> list[int]:
    """Split a budget into integer shares proportional to positive weights, redistributing any excess over capacity."""
    shares = [0] * len(weights)
    remaining_weight = sum(weights)
    for child in sorted(
        range(len(weights)), key=lambda child: capacities[child] / weights[child]
    ):
        shares[child] = min(
            capacities[child], round(budget * weights[child] / remaining_weight)
        )
        budget = budget - shares[child]
        remaining_weight = remaining_weight - weights[child]
    return shares


def allocate_leaf_budgets(
    leaf_tokens: Mapping[Leaf, int], recipe: Recipe
) -> dict[Leaf, int]:
    """Return each leaf's token budget. They sum to the total budget, unless it exceeds the capacity of all epochs."""

    def allocate_subtree(
        leaves: list[Leaf], level: int, budget: int
    ) -> dict[Leaf, int]:
        if level == len(LEVELS):
            return {leaves[0]: budget}
        children = defaultdict(list)
        for leaf in leaves:
            children[leaf[level]].append(leaf)
        weights = [recipe.weight(level, name) for name in children]
        capacities = [
            recipe.max_epochs * sum(leaf_tokens[leaf] for leaf in subtree)
            for subtree in children.values()
        ]
        budgets: dict[Leaf, int] = {}
        for subtree, share in zip(
            children.values(), allocate_budget(budget, weights, capacities)
        ):
            budgets |= allocate_subtree(subtree, level + 1, share)
        return budgets

    included_leaves = [
        leaf
        for leaf in sorted(leaf_tokens)
        if all(recipe.weight(*node) for node in enumerate(leaf))
    ]
    total_budget = (
        round(recipe.corpus_share * sum(leaf_tokens.values()))
        if recipe.tokens is None
        else recipe.tokens
    )
    return dict.fromkeys(leaf_tokens, 0) | allocate_subtree(
        included_leaves, 0, total_budget
    )


def _lookup_or_other(column: str, mapping: Mapping[str, str]) -> Column:
    entries = create_map(*map(lit, chain.from_iterable(mapping.items()))).cast(
        "map<string, string>"
    )
    return coalesce(try_element_at(entries, col(column).cast("string")), lit(OTHER))


def _leaf_columns(recipe: Recipe) -> list[Column]:
    sources = {*recipe.domain_of_source, *recipe.source_weights}
    return [
        _lookup_or_other("source", recipe.domain_of_source).alias("domain"),
        _lookup_or_other(
            "lang", {name: name for name in recipe.language_weights}
        ).alias("lang"),
        _lookup_or_other("source", {name: name for name in sorted(sources)}).alias(
            "source"
        ),
    ]


def _content_tiebreaker() -> Column:
    """Return a content hash that distinguishes rows with the same ``doc_id``."""
    return xxhash64(concat_ws("\0", "lang", "source"), text_col()).alias("content")


def _shuffle_key(seed: int) -> Column:
    """Return a document's sort key in the seeded shuffle of its ``epoch``."""
    return xxhash64(lit(seed), "epoch", "doc_id", "content")


def _with_token_offsets(samples: DataFrame, seed: int) -> DataFrame:
    """Add ``before``, each document's token offset in the shuffled order of its leaf and epoch.

    The order is split into about ``sqrt(leaf_docs)`` bins. Running sums are computed within each bin and
    over the bin totals, so no window partition holds much more than ``sqrt(leaf_docs)`` rows.
    """
    keyed = samples.withColumn("draw", _shuffle_key(seed))
    binned = keyed.withColumn("bin", floor(col("draw") / 2.0**64 * sqrt("leaf_docs")))
    group_keys = ["leaf", "epoch"]

    def sum_preceding(window: Window) -> Column:
        return coalesce(
            F.sum("n_tokens").over(window.rowsBetween(Window.unboundedPreceding, -1)),
            lit(0),
        )

    bins = binned.groupBy(*group_keys, "bin").agg(F.sum("n_tokens").alias("n_tokens"))
    bin_starts = bins.select(
        *group_keys,
        "bin",
        sum_preceding(Window.partitionBy(*group_keys).orderBy("bin")).alias(
            "bin_start"
        ),
    )
    offset_in_bin = sum_preceding(
        Window.partitionBy(*group_keys, "bin").orderBy("draw", "doc_id")
    )
    return binned.join(bin_starts, [*group_keys, "bin"]).withColumn(
        "before", col("bin_start") + offset_in_bin
    )


def _build_schedule(
    docs: DataFrame, recipe: Recipe, n_tokens: Column | None
) -> DataFrame:
    if n_tokens is None:
        docs = with_computed_columns(
            docs, text_col(), lambda texts: [count_words(texts)], "n_tokens long"
        )
    else:
        docs = docs.withColumn("n_tokens", n_tokens.cast("long"))
    doc_sizes = materialize(
        docs.select(
            id_col(), _content_tiebreaker(), *_leaf_columns(recipe), "n_tokens"
        ).filter(col("n_tokens") > 0)
    )
    aggregations = F.sum("n_tokens").alias("leaf_tokens"), count("*").alias("leaf_docs")
    leaf_stats = doc_sizes.groupBy(*LEVELS).agg(*aggregations).toArrow()
    leaves = list(zip(*(leaf_stats[level].to_pylist() for level in LEVELS)))
    budgets = allocate_leaf_budgets(
        dict(zip(leaves, leaf_stats["leaf_tokens"].to_pylist())), recipe
    )
    plan = leaf_stats.append_column(
        "leaf_budget", pa.array([budgets[leaf] for leaf in leaves], pa.int64())
    )
    plan = plan.append_column("leaf", pa.array(range(len(leaves)), pa.int32()))

    budgeted = doc_sizes.join(
        broadcast(docs.sparkSession.createDataFrame(plan).filter("leaf_budget > 0")),
        list(LEVELS),
    )
    last_epoch = expr("(leaf_budget - 1) div leaf_tokens").cast("int")
    samples = _with_token_offsets(
        budgeted.withColumn("epoch", explode(sequence(lit(0), last_epoch))), recipe.seed
    )
    start = col("epoch") * col("leaf_tokens") + col("before")
    tokens_taken = least("n_tokens", col("leaf_budget") - start)
    return samples.filter(tokens_taken > 0).select(
        "doc_id",
        "draw",
        *LEVELS,
        "epoch",
        start.alias("start"),
        "n_tokens",
        tokens_taken.alias("taken"),
        "leaf_budget",
    )


def mixing_schedule(
    docs: DataFrame, recipe: Recipe, n_tokens: Column | None = None
) -> DataFrame:
    """Return one row each time a document is sampled: ``doc_id``, its leaf, the 0-based ``epoch`` and ``n_tokens``.

    ``start`` is its offset in the leaf's token stream. ``taken`` is less than ``n_tokens`` only for a leaf's
    last sample, so that it sums to exactly the ``leaf_budget``. Tokens are words unless ``n_tokens`` provides
    another count. The result is independent of row order and partitioning.

    Documents without tokens, including null texts, are never sampled. A null ``lang`` or ``source`` maps to
    ``OTHER``. Rows with a null or duplicate ``doc_id`` are treated as ordinary documents. Other columns are
    ignored, and empty input returns no rows.
    """
    return _build_schedule(docs, recipe, n_tokens).drop("draw")


def mix(docs: DataFrame, recipe: Recipe, n_tokens: Column | None = None) -> DataFrame:
    """Return the rows of ``docs`` unchanged, each repeated as many times as ``mixing_schedule`` samples it.

    A leaf samples a prefix of its seeded order, so its last sample determines each document's repeat count.
    Only that one row per leaf is broadcast, and no text is shuffled, regardless of corpus size.

    Texts aren't truncated, so a leaf can exceed its budget by part of its last document. Rows with the same
    ``doc_id``, text, language and source are kept or dropped together in each epoch.
    """
    sort_key = struct("epoch", "draw", "doc_id")
    cutoffs = materialize(
        _build_schedule(docs, recipe, n_tokens)
        .groupBy(*LEVELS)
        .agg(F.max(sort_key).alias("last"))
    )
    has_tokens = (
        ltrim(text_col(), lit(WHITE_SPACE)) != ""
        if n_tokens is None
        else n_tokens.cast("long") > 0
    )
    keyed = docs.filter(has_tokens).select(
        id_col(),
        _content_tiebreaker(),
        *_leaf_columns(recipe),
        struct("*").alias("row"),
    )
    in_last_epoch = keyed.join(broadcast(cutoffs), list(LEVELS)).withColumn(
        "epoch", col("last.epoch")
    )
    n_copies = col("epoch") + (sort_key <= col("last")).cast("int")
    return in_last_epoch.withColumn("draw", _shuffle_key(recipe.seed)).select(
        inline(array_repeat("row", n_copies))
    )
