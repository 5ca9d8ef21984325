"""Test operators against brute-force results on random data with many ties, duplicates and boundary values."""

from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import asc, desc, lit

from chalkhouse.operators.as_of import as_of_join
from chalkhouse.operators.chains import find_chain_roots
from chalkhouse.operators.random_walk import stationary_distribution
from chalkhouse.operators.ranking import (
    first_row_per_key,
    top_n_by_metric,
    top_n_by_dense_rank,
    top_n_per_group,
    with_position,
)
from chalkhouse.operators.spans import span_coverage
from chalkhouse.operators.text_lists import sorted_id_list
from tests.helpers import collect_multiset, create_df, get_query_plan, collect_tuples


def test_first_row_per_key_takes_all_columns_from_same_row(spark):
    rows = [(1, 2, "x", "y"), (1, 1, None, "z"), (None, 3, "n", None)]
    df = create_df(spark, "key int, line_id int, a string, b string", rows)
    assert set(
        collect_tuples(first_row_per_key(df, ["key"], ["a", "b"], "line_id"))
    ) == {(1, None, "z"), (None, "n", None)}


def test_ranking_with_ties(spark):
    df = create_df(
        spark,
        "key int, name string, n bigint",
        [(1, "d", 5), (1, "b", 5), (1, "c", 9), (1, "a", 1)],
    )
    top_df = top_n_per_group(df, ["key"], [desc("n"), asc("name")], 2, "place")
    assert set(collect_tuples(top_df, "name place")) == {("c", 1), ("b", 2)}
    assert "Partial" in get_query_plan(top_df)
    assert set(
        collect_tuples(top_n_by_dense_rank(df, ["key"], desc("n"), 2, "rk"), "name rk")
    ) == {("c", 1), ("b", 2), ("d", 2)}
    assert collect_tuples(top_n_by_metric(df, "name", "n", 3)) == [
        (1, "c", 9),
        (2, "b", 5),
        (3, "d", 5),
    ]
    assert top_n_by_metric(df.limit(0), "name", "n", 3).isEmpty()


def test_positions_ignore_gaps(spark):
    rng = Random(1)
    values_by_key = {
        key: rng.sample(range(-9000, 30_000), 300) + [2**62] for key in range(3)
    }
    df = create_df(
        spark,
        "key int, number bigint",
        [(key, value) for key in values_by_key for value in values_by_key[key]],
    )
    expected = {
        (key, value, position)
        for key in values_by_key
        for position, value in enumerate(sorted(values_by_key[key]))
    }
    assert collect_multiset(with_position(df, ["key"], "number")) == Counter(expected)


def test_as_of_join(spark):
    rng = Random(2)
    changes = {
        (rng.randrange(5), rng.randrange(20)): rng.choice(["a", "b", None])
        for _ in range(25)
    }
    left_rows = [(key, time) for key in range(6) for time in range(20)]

    def get_level_as_of(key: int, time: int) -> str | None:
        return changes.get(
            max(
                (change for change in changes if (key, 0) <= change <= (key, time)),
                default=None,
            )
        )

    joined_df = as_of_join(
        create_df(spark, "key int, time int", left_rows),
        create_df(
            spark,
            "key int, time int, level string",
            [(*change, level) for change, level in changes.items()],
        ),
        ["key"],
        "time",
    )
    assert collect_multiset(joined_df) == Counter(
        (*row, get_level_as_of(*row)) for row in left_rows
    )


def test_id_lists_are_complete_and_sorted_lexicographically(spark):
    rng = Random(3)
    ids = [
        rng.choice([1, -1]) * rng.randrange(10 ** rng.randrange(1, 19))
        for _ in range(2000)
    ] + [10] * 3000
    df = create_df(
        spark, "key string, id bigint", [(None, value) for value in ids] + [("one", 7)]
    )
    ids_by_key = dict(collect_tuples(sorted_id_list(df, ["key"], "id", "ids", lit(1))))
    assert ids_by_key == {None: ",".join(sorted(map(str, ids))), "one": "7"}


def test_id_lists_shuffle_ids_and_partial_lists_once_each(spark):
    df = spark.range(0, 1000, numPartitions=4).selectExpr(
        "id % 2 AS key", "id % 50 AS id"
    )
    assert (
        get_query_plan(sorted_id_list(df, ["key"], "id", "ids", lit(2))).count(
            "Exchange"
        )
        == 2
    )


def test_span_coverage_within_and_across_blocks(spark):
    rng, spans, expected = Random(4), [], set()
    for key, scale in enumerate([1, 1, 2**13, 2**15, 2**16, 10**12]):
        key_spans = [
            (start, start + rng.choice([1, 1, 2, 9]))
            for start in rng.choices(range(120), k=40)
        ]
        covered = {point for start, end in key_spans for point in range(start, end)}
        spans += [(key, start * scale, end * scale) for start, end in key_spans]
        total_length = sum(end - start for start, end in key_spans)
        expected.add(
            (
                key,
                len(key_spans),
                total_length * scale,
                len(covered) * scale,
                sum(point - 1 not in covered for point in covered),
            )
        )
    assert (
        set(
            collect_tuples(
                span_coverage(
                    create_df(spark, "key int, a bigint, b bigint", spans),
                    ["key"],
                    "a",
                    "b",
                )
            )
        )
        == expected
    )


def test_chain_roots_of_long_chains_and_cycles(spark):
    rng = Random(6)
    shuffled_nodes = rng.sample(range(-50, 250), 300)
    graphs = {
        "random": {node: rng.choice([None, *range(220)]) for node in range(200)},
        "chain": dict(zip(shuffled_nodes, [None, *shuffled_nodes])),
        "lasso": dict(zip(shuffled_nodes, [shuffled_nodes[70], *shuffled_nodes])),
        "small": {1: 1, 2: 3, 3: 2, 0: 3},
    }

    def find_root(parents: dict, node: int) -> tuple[int, bool]:
        path = [node]
        while parents[path[-1]] in parents and parents[path[-1]] not in path:
            path.append(parents[path[-1]])
        last_parent = parents[path[-1]]
        return (
            (min(path[path.index(last_parent) :]), True)
            if last_parent in path
            else (path[-1], False)
        )

    edges = [
        (name, *edge) for name, parents in graphs.items() for edge in parents.items()
    ]
    roots_df = find_chain_roots(
        create_df(spark, "graph string, node bigint, parent bigint", edges), ["graph"]
    )
    assert collect_multiset(roots_df) == Counter(
        (name, node, *find_root(graphs[name], node)) for name, node, _ in edges
    )


def test_chain_roots_of_high_fanout_tree_without_broadcasts(spark, no_broadcasts):
    parents = {
        0: None,
        1: 0,
        **dict.fromkeys(range(2, 400), 1),
        **dict.fromkeys(range(400, 800)),
    }
    roots_df = find_chain_roots(
        create_df(spark, "node bigint, parent bigint", parents.items()), []
    )
    assert collect_multiset(roots_df) == Counter(
        (node, 0 if node < 400 else node, False) for node in parents
    )


@pytest.mark.parametrize(
    "weights",
    [
        {(1, 2): 5, (2, 3): 1, (2, 1): 2, (3, 3): 1, (3, 4): 7, (5, 1): 1, (1, 6): 1},
        {(1, 2): 1, (2, 1): 1, (3, 1): 1, (4, 5): 2, (6, 6): 1},
    ],
    ids=["dead_ends", "separate_cycles"],
)
def test_stationary_distribution_solves_balance_equations(spark, monkeypatch, weights):
    monkeypatch.setattr("chalkhouse.operators.random_walk.EDGES_PER_PART", 1)
    nodes = sorted({node for edge in weights for node in edge})
    adjacency = np.array(
        [[weights.get((source, target), 0) for target in nodes] for source in nodes],
        float,
    )
    out_weights = adjacency.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_weights > 0,
        0.85 * adjacency / np.maximum(out_weights, 1) + 0.15 / len(nodes),
        1 / len(nodes),
    )
    expected = np.linalg.matrix_power(transition_matrix, 1000)[0]

    edges_df = create_df(
        spark,
        "source bigint, target bigint, weight bigint",
        [(*edge, weights[edge]) for edge in weights],
    )
    actual_nodes, actual_out_weights, probabilities = zip(
        *sorted(collect_tuples(stationary_distribution(edges_df)))
    )
    assert (list(actual_nodes), list(actual_out_weights)) == (
        nodes,
        list(out_weights[:, 0]),
    )
    assert probabilities == pytest.approx(expected, abs=1e-8)


def test_stationary_distribution_handles_empty_graph(spark):
    assert stationary_distribution(
        create_df(spark, "source bigint, target bigint, weight bigint", [])
    ).isEmpty()
