"""End-to-end tests for the corpus pipeline, and parity tests for queries that have a SQL equivalent."""

from __future__ import annotations

from importlib import resources
from random import Random

import duckdb
import pytest

import corpus_pipeline
from chalkhouse.llm import queries
from chalkhouse.tables.scratch import materialize
from tests.helpers import collect_multiset, column, collect_tuples
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    get_tokenizer_file_or_skip,
)


@pytest.fixture(autouse=True)
def needs_the_vocabulary():
    get_tokenizer_file_or_skip(queries.RANK_FILE)


def roughly(value):
    return pytest.approx(value, rel=1e-9) if isinstance(value, float) else value


def test_each_stage_removes_expected_documents(spark):
    rng = Random(11)
    clean_rows = [
        (100 + i, generate_text(rng, 80), "en", f"src{i % 20}") for i in range(60)
    ]
    whitespace_duplicate = (200, clean_rows[0][1].replace(" ", "  "), None, None)
    near_duplicate = (201, f"{clean_rows[1][1]} more", "en", "src3")
    docs = documents(
        spark,
        [*make_edge_case_rows(), *clean_rows, whitespace_duplicate, near_duplicate],
    )
    removed_ids = {}
    for name, stage in corpus_pipeline.STAGES:
        output_df = materialize(stage(spark, docs, "unused"))
        removed_ids[name] = [
            doc_id
            for doc_id, in (
                collect_multiset(docs, "doc_id") - collect_multiset(output_df, "doc_id")
            ).elements()
        ]
        assert name == "byte_bpe" or (
            output_df.columns == docs.columns
            and collect_multiset(output_df) <= collect_multiset(docs)
        )
        docs = output_df
    assert sorted(removed_ids["language_id"]) == [-(2**63), 2, 3, 4]
    assert sorted(removed_ids["exact_dedup"]) == [8, 100, 2**63 - 1]
    assert (removed_ids["near_dedup"], removed_ids["byte_bpe"]) == ([201], [])
    assert set(column(docs, "round_trip")) == {True}


def test_mixing_downsamples_dominant_source(spark):
    rows = [
        (doc_id, "ten " * 10, "en", "src0" if doc_id < 90 else "src19")
        for doc_id in range(100)
    ]
    mixed = corpus_pipeline.mix_sources(spark, documents(spark, rows), "unused")
    assert collect_multiset(mixed, "source") == {("src0",): 70, ("src19",): 10}


def test_handles_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.document_log_probabilities, "unigram_scores"),
        (queries.exact_duplicate_groups, "equal_text_groups"),
        (queries.nearest_embeddings, "highest_inner_products"),
        (queries.near_duplicate_groups, "similar_text_groups"),
    ],
)
def test_query_matches_reference_sql(spark, sample_tables, query, statement):
    data_dir = sample_tables / "sf0.01"
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        expected = connection.sql(
            resources.read_text("chalkhouse.llm.sql", f"{statement}.sql")
        ).to_arrow_table()
    actual = sorted(collect_tuples(query(spark, str(data_dir)), expected.column_names))
    assert (
        actual
        == [tuple(map(roughly, row)) for row in sorted(collect_tuples(expected))]
        != []
    )
