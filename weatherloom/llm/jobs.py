"""Corpus jobs: each applies one operator to its whole table with production parameters.

Every job takes a session and the folder that holds ``documents``, ``labels``, ``pages``,
``embeddings`` and ``benchmark`` as Parquet, and returns a DataFrame with one row per document, page
or vector unless it says otherwise.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherloom.llm import (
    bpe_automaton,
    byte_ppm,
    centroids,
    line_rules,
    page_text,
    passages,
    personal_data,
    quality_model,
    shingle_join,
    simhash,
    templates,
    vector_codes,
    warc,
)
from weatherloom.sources.tables import table_path
from weatherloom.sources.workspace import run_folder

QUALITY_THRESHOLD = 0.3


def _read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, table))


def _fold(remainder: int) -> Column:
    """A fifth of the documents by the checksum of the id; false for a null id."""
    own = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5))
    return F.coalesce(own == remainder, F.lit(False))


def line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether line cleaning keeps it."""
    return line_rules.clean_by_lines(_read(spark, tables_dir, "documents")).drop("clean_text")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, by a model that never saw the held-out fifth's labels."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text")
    labels = _read(spark, tables_dir, "labels").where(~_fold(0))
    model = quality_model.train(docs, labels)
    return quality_model.with_score(docs, model).select(
        "doc_id", _fold(0).alias("held_out"), "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a byte model and a word model of four fifths."""
    return byte_ppm.score_documents(_read(spark, tables_dir, "documents"), _fold(1))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages that earlier documents hold."""
    found = passages.without_repeats(_read(spark, tables_dir, "documents").select(
        "doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans",
                        F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_read(spark, tables_dir, "documents"))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the decoded text."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text")
    coded = bpe_automaton.with_tokens(docs)
    return coded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("token_ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts per strict kind and the places of all spans."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text")
    found = personal_data.with_personal_data(docs, personal_data.train(docs))
    counts = [personal_data.count_of(F.col("strict"), kind).alias(f"n_{kind}")
              for kind in personal_data.STRICT]
    return found.select("doc_id", *counts,
                        F.sha2(personal_data.listed(F.col("strict")), 256).alias("base_sha256"),
                        personal_data.listed(F.col("spans")).alias("spans"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per document and benchmark item that the document repeats."""
    return templates.leaked_items(_read(spark, tables_dir, "documents"),
                                  _read(spark, tables_dir, "benchmark"))


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = _read(spark, tables_dir, "pages").select("page_id", "url", "html")
    found = page_text.with_main_text(pages, page_text.train(pages))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page after it was written to a deduplicated web archive and read back."""
    pages = _read(spark, tables_dir, "pages").select("page_id", "url", "html")
    folder = run_folder(spark, "warc")
    now = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    warc.write_archives(warc.choose_originals(pages), folder, now)
    return warc.resolve_revisits(warc.read_archives(spark, folder))


def vector_codes_of_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four-byte code of every embedding vector and what the coding loses."""
    return vector_codes.with_codes(_read(spark, tables_dir, "embeddings"))


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster of every embedding vector and how tight the clusters are."""
    return centroids.cluster_vectors(_read(spark, tables_dir, "embeddings"))


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose word shingles largely overlap."""
    return shingle_join.similar_documents(_read(spark, tables_dir, "documents"))
