"""Jobs over the tables of one data folder: each takes ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import importance, language, leaks, pieces, prose_rules, pseudonyms, secrets, shards, simhash, token_counts, topk
from quarry.sources.catalog import load_table


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth embedding, the five others with the largest inner product."""
    return topk.top_k(topk.whole_vectors(load_table(spark, data_dir, "embeddings")), F.col("vec_id") % 50 == 0, k=5)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, decoded again as a check."""
    return pieces.encoded_texts(load_table(spark, data_dir, "documents"), pieces.model_bytes())


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from the labelled documents that aren't held out."""
    return language.document_languages(load_table(spark, data_dir, "documents"))


def pseudonymised_documents(spark: SparkSession, data_dir: str, key: str | None = None) -> DataFrame:
    """Every document with personal data replaced by pseudonyms. The key comes from the
    argument or PSEUDONYM_KEY; texts pseudonymised under one key stay linked. Raises
    ValueError if there is neither."""
    docs = pseudonyms.pseudonymised(load_table(spark, data_dir, "documents"), key or os.environ.get("PSEUDONYM_KEY", ""))
    return docs.select("doc_id", "text", "n_replaced")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return simhash.near_duplicate_groups(load_table(spark, data_dir, "documents"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document under the byte-level BPE vocabulary."""
    return token_counts.document_token_counts(load_table(spark, data_dir, "documents"), token_counts.tokenizer_json())


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate for a secret in the documents with the forest's verdict."""
    return secrets.secret_findings(load_table(spark, data_dir, "documents"), secrets.train_forest(secrets.starter_findings(spark)))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 24 shards of nearly equal size."""
    return shards.sharded(load_table(spark, data_dir, "documents"), shards=24)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return leaks.leaks(load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "benchmark"))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents drawn by their likeness to the benchmark's texts."""
    return importance.resampled(load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "benchmark"))


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the quality rules' measures and verdict."""
    return prose_rules.judged_texts(load_table(spark, data_dir, "documents"))
