"""Queries that run the corpus operators with production settings on the tables in a data directory."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pitchframe.llm.decontamination import flag_contamination
from pitchframe.llm.encoders import resolve_tokenizer_path
from pitchframe.llm.jaccard import find_similarity_groups
from pitchframe.llm.language import LanguageModel
from pitchframe.llm.mixing import MixSettings, plan_mix
from pitchframe.llm.neighbours import find_nearest_neighbours
from pitchframe.llm.quality import INSULTS, QualityScorer, learn_insults
from pitchframe.llm.substrings import remove_repeated_passages
from pitchframe.llm.token_counts import count_tokens
from pitchframe.llm.token_store import TokenStore
from pitchframe.llm.url_rules import (
    apply_url_rules,
    build_pattern_rules,
    build_site_rules,
)
from pitchframe.session import new_work_folder

TOKENIZER = "word_bpe_49k.json"
END_ID = 2
CONTEXT_TOKENS = 2048

MIX_SETTINGS = MixSettings(weights=(1, 2, 3), budget=1.0, max_repeats=3)

# Hold out a quarter of the documents from training to evaluate the language model's accuracy.
IS_HELD_OUT = "coalesce(crc32(STRING(doc_id)) % 4 = 2, false)"

SITE_RULES = (
    {"action": "allow", "host": "org", "path": "/"},
    {"action": "block", "host": "example.org", "path": "/es/"},
    {"action": "block", "host": "example.org", "path": "/en/1"},
    {"action": "allow", "host": "com", "path": "/fr/"},
    {"action": "block", "host": "com", "path": "/de/"},
)

# If no site rule matches, block URLs that advertise gambling, drugs or pornography.
BLOCKED_PATTERNS = (
    "^casino^",
    "^poker^",
    "^free-bets^",
    "^cheap-pills^",
    "^viagra^",
    "^porn^",
    "^xxx^",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours, by inner product, of every twentieth embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 20 = 0"), k=20
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and language mixture with a model fitted on the training split."""
    docs = read_table(spark, data_dir, "documents")
    predictions = LanguageModel.fit(docs.filter(f"NOT {IS_HELD_OUT}")).identify(docs)
    return predictions.selectExpr(
        "doc_id", f"{IS_HELD_OUT} AS held_out", "lang_pred", "score", "mixture"
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the context window."""
    token_counts = count_tokens(
        read_table(spark, data_dir, "documents"), resolve_tokenizer_path(TOKENIZER)
    )
    return token_counts.selectExpr(
        "doc_id",
        "n_bytes",
        "n_tokens",
        f"n_tokens > {CONTEXT_TOKENS} AS over_limit",
        "n_chunks",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a weakly supervised model, and flag toxic documents."""
    docs = read_table(spark, data_dir, "documents")
    insults = [*INSULTS, *learn_insults(docs, read_table(spark, data_dir, "labels"))]
    return QualityScorer.fit(docs).score(docs, insults=insults)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, find the benchmark items with at least 80% of their five-word shingles in it."""
    return flag_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed or blocked, and by which rule."""
    sites = spark.createDataFrame(pa.Table.from_pylist(list(SITE_RULES)))
    patterns = spark.createDataFrame(
        pa.table({"pattern": BLOCKED_PATTERNS})
    ).selectExpr("*", "'block' AS action")
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(
        pages, build_site_rules(sites).union(build_pattern_rules(patterns))
    ).drop("url")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated 35-word windows, and return each document's word counts and a digest of the remaining words."""
    cleaned = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=35
    )
    return cleaned.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept_words, 256) AS kept_sha256"
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and link count, at 85% Jaccard similarity of four-word shingles."""
    return find_similarity_groups(
        read_table(spark, data_dir, "documents"), width=4, threshold=0.85
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return plan_mix(read_table(spark, data_dir, "documents"), MIX_SETTINGS)


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `store_and_verify` report for all documents."""
    return store_and_verify(
        read_table(spark, data_dir, "documents"), new_work_folder(spark, "token-ids")
    )


def store_and_verify(docs: DataFrame, folder: str) -> DataFrame:
    """Write the token ids, then read back each document's start offset, token count and checksum."""
    stored = TokenStore.write(
        docs, folder, resolve_tokenizer_path(TOKENIZER), END_ID
    ).documents()
    return stored.selectExpr("doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32")
