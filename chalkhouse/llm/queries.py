"""Jobs that run the corpus operators on a folder with ``documents``, ``labels``, ``pages`` and ``embeddings``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, sha2

from chalkhouse.llm import byte_bpe
from chalkhouse.llm.exact_dedup import find_exact_duplicates
from chalkhouse.llm.html_text import extract_main_text
from chalkhouse.llm.language_id import LanguageIdentifier
from chalkhouse.llm.language_model import InterpolatedModel
from chalkhouse.llm.max_score import quantize, top_k
from chalkhouse.llm.mixing import OTHER, Recipe, mixing_schedule
from chalkhouse.llm.near_dedup import find_near_duplicates
from chalkhouse.llm.pieces import get_tokenizer_path
from chalkhouse.llm.quality import QualityModel
from chalkhouse.llm.token_shards import TokenShards
from chalkhouse.tables.scratch import new_scratch_path

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2

SOURCES_BY_DOMAIN = {
    "web": range(0, 10),
    "books": range(10, 16),
    "reference": range(16, 20),
}

# The token budget equals the corpus size, with curated domains and lower-resource languages upweighted.
TRAINING_MIX = Recipe(
    domain_of_source={
        f"src{number}": domain
        for domain, numbers in SOURCES_BY_DOMAIN.items()
        for number in numbers
    },
    domain_weights={"web": 50, "books": 25, "reference": 20, OTHER: 5},
    language_weights={"en": 50, "de": 16, "fr": 16, "es": 16, OTHER: 2},
    source_weights={"src0": 4},
    corpus_share=1.0,
    max_epochs=2,
    seed=1,
)


def _read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _in_fold(fold: int, n_folds: int) -> Column:
    return coalesce(crc32(col("doc_id").cast("string")) % n_folds == fold, lit(False))


def document_log_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with an interpolated trigram model trained on four fifths of the documents."""
    return InterpolatedModel(
        _read_table(spark, folder, "documents"), train=~_in_fold(1, 5), order=3
    ).scores()


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Map every document to the canonical document of its exact-duplicate group."""
    return find_exact_duplicates(_read_table(spark, folder, "documents"))


def token_shard_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token shards, then read back each document's position and checksum."""
    shards = TokenShards.write(
        _read_table(spark, folder, "documents"),
        new_scratch_path(spark, "token-shards"),
        get_tokenizer_path(TOKENIZER_FILE),
        END_OF_DOCUMENT,
    )
    return shards.documents().select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top five neighbours of every fiftieth vector by integer inner product, excluding self-matches."""
    vectors = _read_table(spark, folder, "embeddings").select(
        "vec_id", quantize(col("embedding"), 256).alias("vector")
    )
    queries = vectors.filter(col("vec_id") % 50 == 0).withColumnRenamed(
        "vec_id", "query_id"
    )
    return top_k(queries, vectors, k=5, skip_own_id=True)


def training_mix_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sampling schedule for ``TRAINING_MIX``, with one row per document read."""
    return mixing_schedule(_read_table(spark, folder, "documents"), TRAINING_MIX)


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(_read_table(spark, folder, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def byte_bpe_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document, and return digests of its token ids and decoded bytes."""
    vocabulary = byte_bpe.Vocabulary.read(get_tokenizer_path(RANK_FILE))
    return byte_bpe.encode(
        _read_table(spark, folder, "documents"), vocabulary, also_decode=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality with a model trained on the labels of two thirds of the documents."""
    docs = _read_table(spark, folder, "documents")
    held_out = _in_fold(1, 3)
    model = QualityModel.fit(
        docs.filter(~held_out), _read_table(spark, folder, "labels").filter(~held_out)
    )
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language with a model trained on four fifths of the documents."""
    docs = _read_table(spark, folder, "documents")
    held_out = _in_fold(0, 5)
    model = LanguageIdentifier.fit(docs.filter(~held_out))
    return model.identify(docs).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Map every document to the smallest id in its near-duplicate group, using four-word shingles."""
    return find_near_duplicates(
        _read_table(spark, folder, "documents"), width=4, percent=80
    )
