"""From raw documents to token ids: the stages of a training corpus, one after the other.

Each stage takes (spark, docs, tables_dir) and works on everything that the stage before it kept.
Its result is written as Parquet and read again, so a lost executor repeats one stage at most.  All
stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherloom.llm import bpe_automaton, personal_data, quality_model, simhash, templates
from weatherloom.llm.jobs import QUALITY_THRESHOLD
from weatherloom.sources.tables import table_path
from weatherloom.sources.workspace import run_folder


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality model, trained on all labels, rejects."""
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    model = quality_model.train(docs, labels)
    scored = quality_model.with_score(docs, model, score_col="_quality")
    return scored.where(F.col("_quality") >= QUALITY_THRESHOLD).drop("_quality")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every near-duplicate group."""
    return simhash.keep_first_of_group(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that repeat a benchmark item."""
    benchmark = spark.read.parquet(table_path(tables_dir, "benchmark"))
    return templates.without_leaks(docs, benchmark)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind; ``n_chars`` follows the new text."""
    clean = personal_data.redact(docs, personal_data.train(docs))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, 32-bit little-endian, with their number."""
    coded = bpe_automaton.with_tokens(docs.select("doc_id", "text"))
    return coded.select("doc_id", "token_ids",
                        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("benchmark_leaks", drop_leaks),
    ("personal_data", redact_personal_data),
    ("tokens", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's result."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
