"""Tests for near-duplicate detection and its building blocks against brute-force pairwise comparison."""

from __future__ import annotations

from collections import Counter
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from chalkhouse.llm.components import connected_components
from chalkhouse.llm.lsh_forest import Forest
from chalkhouse.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from chalkhouse.llm.set_links import MIN_LOAD, merge_components
from chalkhouse.llm.shingles import compute_minhash_signatures, shingle_sets
from tests.helpers import collect_multiset, column, create_df, collect_tuples
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, split_words


def get_shingles(text: str | None, width: int) -> set[tuple]:
    words = split_words(text)
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)}
        if words
        else set()
    )


def find_connected_components(edges: list[tuple[int, int]]) -> dict[int, int]:
    components: dict[int, set[int]] = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def find_similar_pairs(sets: list[tuple[int, set]]) -> list[tuple[int, int]]:
    pairs = combinations(sets, 2)
    return [
        (a, b)
        for (a, set_a), (b, set_b) in pairs
        if set_a and 5 * len(set_a & set_b) >= 4 * len(set_a | set_b)
    ]


def apply_random_edits(rng: Random, text: str, n_edits: int) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


def generate_edge_case_texts() -> list[str]:
    """Generate edge cases for near-duplicate detection.

    Covers exact duplicates, many variants near the similarity threshold, a shared passage, a chain
    of successive edits, a pair with a Jaccard similarity of exactly 0.8, and short texts.
    """
    rng = Random(8)
    base_text = generate_text(rng, 120)
    shared_passage = generate_text(rng, 80)
    edit_chain = [generate_text(rng, 100)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    texts = [
        *[base_text.upper()] * 60,
        *(apply_random_edits(rng, base_text, rng.randint(1, 5)) for _ in range(250)),
        *(
            f"{shared_passage} {generate_text(rng, rng.randint(5, 40))}"
            for _ in range(150)
        ),
        *edit_chain,
        *(" ".join(map(str, range(count))) for count in (10, 11, 13, 17)),
        *["x y", "X\ty", "y x", "x", "É", "é"],
        *(generate_text(rng, 30) for _ in range(50)),
    ]
    return rng.sample(texts, len(texts))


def test_near_duplicate_groups_match_brute_force(spark):
    rows = make_edge_case_rows() + [
        (100 + i, text, None, None) for i, text in enumerate(generate_edge_case_texts())
    ]
    sets = [(doc_id, get_shingles(text, 4)) for doc_id, text, *_ in rows]
    root_by_id = find_connected_components(
        find_similar_pairs([entry for entry in sets if entry[0] is not None])
    )
    expected = [
        (doc_id, len(shingles), root := root_by_id.get(doc_id, doc_id), root == doc_id)
        for doc_id, shingles in sets
    ]
    assert collect_multiset(
        find_near_duplicates(documents(spark, rows), width=4)
    ) == Counter(expected)


def test_dedup_keeps_one_intact_row_per_group_without_broadcasts(spark, no_broadcasts):
    duplicate_text = make_edge_case_rows()[5][1]
    docs = documents(
        spark,
        [
            *make_edge_case_rows(),
            (1, f"{duplicate_text} more", None, None),
            (None, duplicate_text, None, None),
        ],
    )
    deduplicated = drop_near_duplicates(docs).toArrow()
    assert deduplicated.column_names == docs.columns
    assert Counter(column(deduplicated, "doc_id")) == Counter(
        [-(2**63), 1, 2, 3, 4, 5, 8, 10, 11, None, None]
    )
    assert collect_multiset(deduplicated) <= collect_multiset(docs)


def test_handles_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_minhash_signatures_estimate_jaccard_similarity():
    texts = pa.array(
        [" ".join(map(str, range(start, start + 900))) for start in (0, 100, 5000)]
    )
    signatures = compute_minhash_signatures(
        *shingle_sets(texts, 1), length=4000, seed=1
    )
    assert (signatures == signatures[0]).mean(axis=1) == pytest.approx(
        [1, 0.8, 0], abs=0.02
    )


def test_lsh_forest_splits_only_oversized_regions():
    common_prefix_lengths = np.array([0, 5, 0, 2, 4, 4, 3, 3, 0])
    assert Forest(min_depth=2, max_depth=5, leaf_size=3).region_depths(
        common_prefix_lengths
    ).tolist() == [2, 2, 2, 4, 4, 4, 3, 3]


def test_connected_components_handles_path_and_star_graphs(spark):
    nodes = Random(9).sample(range(-500, 500), 300)
    edges = [
        *pairwise(nodes[:60]),
        *((nodes[60], leaf) for leaf in nodes[61:240]),
        *zip(nodes[240::2], nodes[241::2]),
    ]
    actual = connected_components(
        create_df(spark, "a bigint, b bigint", edges), edges_per_task=15
    )
    assert sorted(collect_tuples(actual)) == sorted(
        find_connected_components(edges).items()
    )


def test_merge_components_matches_brute_force_with_small_blocks(spark):
    rng = Random(10)
    topics = [range(0, 19), range(5, 24), range(100, 119)]
    sets = [
        (max(i, 20), set(rng.sample(topics[i // 30], rng.randint(13, 16))))
        for i in range(90)
    ]
    rows = [
        (member, component, list(shingles), len(shingles))
        for member, (component, shingles) in enumerate(sets)
    ]
    members = create_df(
        spark,
        "member bigint, component bigint, shingles array<bigint>, size bigint",
        rows,
    )
    expected = find_connected_components(
        [(a, b) for a, b in find_similar_pairs(sets) if a != b]
    )
    assert len(set(expected.values())) > 1
    assert (
        dict(collect_tuples(merge_components(members, 80, block_load=8 * MIN_LOAD)))
        == expected
    )


def test_merge_components_compares_sets_larger_than_a_block(spark):
    rows = [
        (member, member, list(range(start, start + 3000)), 3000)
        for member, start in enumerate((0, 300, 700))
    ]
    members = create_df(
        spark,
        "member bigint, component bigint, shingles array<bigint>, size bigint",
        rows,
    )
    assert dict(collect_tuples(merge_components(members, 80, block_load=MIN_LOAD))) == {
        0: 0,
        1: 0,
    }
