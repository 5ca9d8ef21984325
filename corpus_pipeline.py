"""Convert raw documents to token ids: language filtering, exact and near deduplication, mixing and tokenization.

Each stage consumes the output of the previous one. All but the last preserve their input columns,
so extra columns pass through regardless of their names. Empty input produces empty output.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chalkhouse.llm import byte_bpe
from chalkhouse.llm.batches import configure_small_batches, text_col
from chalkhouse.llm.exact_dedup import drop_exact_duplicates
from chalkhouse.llm.language_id import LanguageIdentifier
from chalkhouse.llm.mixing import mix
from chalkhouse.llm.near_dedup import drop_near_duplicates
from chalkhouse.llm.pieces import get_tokenizer_path
from chalkhouse.llm.queries import RANK_FILE, TRAINING_MIX
from chalkhouse.tables.scratch import materialize, drop_materialized

MIN_LANGUAGE_SCORE = 0.65

# Limit mixing to one epoch so that upsampling doesn't reintroduce duplicates after deduplication.
SINGLE_EPOCH_MIX = replace(TRAINING_MIX, corpus_share=0.8, max_epochs=1)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on documents labeled with ``lang`` and drop low-confidence documents.

    Null texts and texts without letters are dropped. If no document has a ``lang``, the result is empty.
    """
    configure_small_batches(spark)
    return LanguageIdentifier.fit(docs).keep_identified(docs, MIN_LANGUAGE_SCORE)


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts differing only in whitespace, keeping the longest, then the smallest id. Null counts as empty."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Rows with no words or a null id are retained."""
    configure_small_batches(spark)
    return drop_near_duplicates(docs, width=5, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 80% of the corpus by word count, as close to the target weights as possible. Drop rows without words."""
    configure_small_batches(spark)
    return mix(docs, SINGLE_EPOCH_MIX)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and flag whether its ids decode back to the text. Null text yields no tokens."""
    configure_small_batches(spark)
    vocabulary = byte_bpe.Vocabulary.read(get_tokenizer_path(RANK_FILE))
    tokenized_df = byte_bpe.encode(docs, vocabulary, also_decode=True)
    round_trip = (col("decoded") == text_col().cast("binary")).alias("round_trip")
    return tokenized_df.select(
        "doc_id", "lang", "source", "n_tokens", "token_ids", round_trip
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_one_exact_copy),
    ("near_dedup", keep_one_near_copy),
    ("mixing", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    source_docs = docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs, previous_docs = materialize(stage(spark, docs, sf_dir)), docs
        if previous_docs is not source_docs:
            drop_materialized(previous_docs)
    return docs
