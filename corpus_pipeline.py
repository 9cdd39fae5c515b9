"""Prepare the documents of a corpus for training, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is written as
Parquet before the next stage reads it, so a stage never repeats the work of earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import language, leaks, pieces, secrets, simhash
from quarry.operators.ordering import materialize
from quarry.sources.catalog import load_table

MIN_LANGUAGE_SCORE = 0.5


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a recognisable language: a null text, one without a letter, or
    one for which no language is more likely than all others together."""
    model = language.learn_languages(docs.where(~language.held_out(F.col("doc_id"))))
    found = docs.withColumn("__language", language.predicted_language(F.col("text"), model))
    return found.where((F.col("__language.lang_pred") != language.UNDETERMINED) & (F.col("__language.score") >= MIN_LANGUAGE_SCORE)).drop("__language")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    return leaks.without_leaks(docs, load_table(spark, data_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    masked = secrets.without_secrets(docs, secrets.train_forest(secrets.starter_findings(spark)))
    return masked.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else masked


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Turn the texts into SentencePiece ids, checked by decoding them."""
    return pieces.encoded_texts(docs, pieces.model_bytes())


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = load_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs
