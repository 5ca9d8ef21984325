"""Tests for token budget allocation by domain, language and source, and for the resulting sampling schedule."""

from __future__ import annotations

from collections import Counter, defaultdict
from dataclasses import replace
from fractions import Fraction
from itertools import accumulate
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chalkhouse.llm.mixing import (
    OTHER,
    Recipe,
    allocate_leaf_budgets,
    mix,
    mixing_schedule,
    allocate_budget,
)
from tests.helpers import collect_multiset, column, get_query_plan, collect_tuples
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, split_words

RECIPE = Recipe(
    domain_of_source={"web": "crawl", "forum": "crawl", "books": "print"},
    domain_weights={"crawl": 3, "print": 1},
    language_weights={"en": 1, "de": 1},
    max_epochs=3,
    tokens=3000,
)


def generate_corpus() -> list[tuple]:
    rng = Random(3)
    sources = rng.choices(["web", "forum", "books"], [20, 2, 1], k=300)
    return [
        (100 + i, generate_text(rng, rng.randint(1, 20)), "en", source)
        for i, source in enumerate(sources)
    ]


@settings(deadline=None, database=None)
@given(
    st.integers(0, 200),
    st.lists(st.tuples(st.integers(1, 9), st.integers(0, 60)), max_size=6),
)
def test_budget_is_allocated_proportionally_up_to_capacity(budget, children):
    weights = [Fraction(weight) for weight, _ in children]
    capacities = [capacity for _, capacity in children]
    shares = allocate_budget(budget, weights, capacities)
    assert sum(shares) == min(budget, sum(capacities))
    for share, (weight, capacity) in zip(shares, children):
        assert 0 <= share <= capacity
        if share < capacity:
            assert all(
                (share + 2) / weight >= (other_share - 2) / other_weight
                for other_share, other_weight in zip(shares, weights)
            )


def test_shortfall_is_reallocated_to_siblings_before_ancestors():
    forum = ("crawl", "en", "forum")
    web = ("crawl", "en", "web")
    german = ("crawl", "de", "web")
    books = ("print", "en", "books")
    recipe = replace(RECIPE, tokens=800, max_epochs=1)

    def compute_budgets(*available_tokens: int) -> list[int]:
        return list(
            allocate_leaf_budgets(
                dict(zip((forum, web, german, books), available_tokens)), recipe
            ).values()
        )

    assert compute_budgets(999, 999, 999, 999) == [150, 150, 300, 200]
    assert compute_budgets(10, 999, 999, 999) == [10, 290, 300, 200]
    assert compute_budgets(10, 90, 999, 999) == [10, 90, 500, 200]
    assert compute_budgets(10, 90, 100, 999) == [10, 90, 100, 600]
    assert compute_budgets(10, 90, 100, 50) == [10, 90, 100, 50]
    assert allocate_leaf_budgets(
        {web: 9, books: 9}, replace(recipe, source_weights={"web": 0})
    ) == {web: 0, books: 9}


def test_only_the_last_epoch_of_each_leaf_can_be_partial(spark):
    rows = generate_corpus() + make_edge_case_rows()
    docs = documents(spark, rows)
    schedule = mixing_schedule(docs, RECIPE).toArrow()
    samples_by_leaf = defaultdict(list)
    for sample in sorted(schedule.to_pylist(), key=lambda sample: sample["start"]):
        samples_by_leaf[sample["lang"], sample["source"]].append(sample)
    assert sum(column(schedule, "taken")) == RECIPE.tokens
    for leaf, samples in samples_by_leaf.items():
        leaf_docs = Counter(
            (doc_id, len(split_words(text)))
            for doc_id, text, lang, source in rows
            if (lang if lang in ("en", "de") else OTHER, source or OTHER) == leaf
            and split_words(text)
        )
        end_offsets = list(accumulate(sample["taken"] for sample in samples))
        assert [
            *(sample["start"] for sample in samples),
            samples[0]["leaf_budget"],
        ] == [0, *end_offsets]
        for epoch in range(samples[-1]["epoch"] + 1):
            epoch_docs = Counter(
                (sample["doc_id"], sample["n_tokens"])
                for sample in samples
                if sample["epoch"] == epoch
            )
            assert epoch_docs == leaf_docs or (
                epoch == samples[-1]["epoch"] < RECIPE.max_epochs
                and epoch_docs < leaf_docs
            )
    first_epoch, second_epoch = (
        [
            sample["doc_id"]
            for sample in samples_by_leaf["en", "books"]
            if sample["epoch"] == epoch
        ]
        for epoch in (0, 1)
    )
    assert first_epoch != second_epoch and sorted(first_epoch) == sorted(second_epoch)

    mixed = mix(docs, RECIPE).toArrow()
    assert mixed.column_names == docs.columns
    assert collect_multiset(mixed, "doc_id") == collect_multiset(schedule, "doc_id")


def test_sampling_order_depends_on_seed_not_partitioning(spark):
    docs = documents(spark, generate_corpus())
    length = F.length("text")

    def collect_schedule(df, seed: int) -> set:
        return set(
            collect_tuples(
                mixing_schedule(df, replace(RECIPE, seed=seed), length), "doc_id start"
            )
        )

    assert (
        collect_schedule(docs, 1)
        == collect_schedule(docs.repartition(5), 1)
        != collect_schedule(docs, 2)
    )


@pytest.mark.parametrize("tokens", [0, 700, 30_000, 10**9])
def test_mix_matches_schedule_without_shuffling_text(spark, no_broadcasts, tokens):
    null_id_rows = [
        (None, *row[1:]) for row in generate_corpus()[:40] if len(row[1]) > 20
    ]
    docs = documents(
        spark,
        [
            *generate_corpus(),
            *null_id_rows,
            (1, "", "en", "web"),
            (2, None, "en", "web"),
        ],
    )
    recipe = replace(RECIPE, tokens=tokens)
    length = F.length("text")
    mixed = mix(docs, recipe, length)
    assert "hashpartitioning" not in get_query_plan(mixed)
    assert collect_multiset(mixed.select("doc_id", length)) == collect_multiset(
        mixing_schedule(docs, recipe, length), "doc_id n_tokens"
    )


def test_handles_empty_input_and_default_recipe(spark):
    assert mixing_schedule(documents(spark, []), RECIPE).isEmpty()
    assert sorted(
        column(mix(documents(spark, ["a", None, "b c"]), Recipe()), "text")
    ) == ["a", "b c"]
