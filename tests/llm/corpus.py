"""Small test corpora. All texts are synthetic, and some are deliberately low-quality or malformed."""

from __future__ import annotations

import os
from collections.abc import Iterable
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from chalkhouse.llm.pieces import get_tokenizer_path
from tests.helpers import create_df

SCHEMA = "doc_id bigint, text string, lang string, source string"

SYLLABLES = {
    "en": "th er ing an ed ly wh ou".split(),
    "de": "sch ung ein ä keit pf zu ß".split(),
    "ru": "пр ов ни ст ка ый же то".split(),
}

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = """a b block component content count digest domain epoch first key kept keep_id label lang_pred n_chars
    n_tokens predicted rank role row rows score shingles size start suspect token_ids decoded vector""".split()


def generate_text(rng: Random, n_words: int, lang: str = "en") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def make_edge_case_rows() -> list[tuple]:
    """Build rows covering nulls in each column, empty, blank and very long texts, ties, duplicates and extreme ids."""
    rng = Random(7)
    shared_text = generate_text(rng, 30)
    duplicate_row_text = generate_text(rng, 12, "de")
    return [
        (-(2**63), None, "en", "web"),
        (2, "", None, "web"),
        (3, " \t\r\n\v\f", "en", None),
        (4, "1 2 3 !", "en", "web"),
        (5, "It's  a   TEST\x1c\x00 É 😀\n\n <|endoftext|> they'LL  ", None, None),
        (6, shared_text, "en", "web"),
        (2**63 - 1, shared_text, "en", "books"),
        *[(8, duplicate_row_text, "de", "books")] * 2,
        (None, generate_text(rng, 9, "ru"), "ru", "web"),
        (10, generate_text(rng, 250_000), "en", "web"),
        (11, "a" * 20_000, "en", "web"),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple | str | None]) -> DataFrame:
    """Create a DataFrame from ``SCHEMA`` tuples or plain texts (ids from 0), adding columns with conflicting names."""
    records = [
        row if isinstance(row, tuple) else (doc_id, row, "en", "web")
        for doc_id, row in enumerate(rows)
    ]
    return add_conflicting_columns(create_df(spark, SCHEMA, records).coalesce(3))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    names = [
        name
        for name in (*CONFLICTING_COLUMN_NAMES, "dotted.name")
        if name not in df.columns
    ]
    return df.withColumns(dict.fromkeys(names, lit("extra")))


def get_tokenizer_file_or_skip(name: str) -> Path:
    return (
        get_tokenizer_path(name)
        if "TOKENIZER_DIR" in os.environ
        else pytest.skip("TOKENIZER_DIR is not set")
    )
