"""The training-data jobs over a folder of parquet tables: (spark, folder) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.llm.decontamination import contaminated_documents, id_digest
from tavola.llm.jaccard_join import near_duplicate_groups
from tavola.llm.language_id import document_languages
from tavola.llm.mixing import mix_sources
from tavola.llm.personal_data import KINDS, STRICT, personal_spans, spell_spans
from tavola.llm.quality import document_quality
from tavola.llm.repeated_passages import repeated_passages
from tavola.llm.simhash import simhash_groups
from tavola.llm.token_counts import token_counts
from tavola.llm.topk_search import nearest_embeddings
from tavola.llm.toxicity import document_toxicity
from tavola.llm.whitening import whitened_embeddings


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def run_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    return document_languages(read_table(spark, folder, "documents"))


def run_document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    return document_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def run_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts under the byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return token_counts(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def run_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    return document_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def run_nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return nearest_embeddings(read_table(spark, folder, "embeddings"))


def run_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    return mix_sources(read_table(spark, folder, "documents"))


def run_near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    return near_duplicate_groups(read_table(spark, folder, "documents"))


def run_contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    found = contaminated_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    digest = id_digest(F.col("items")).alias("items_sha256")
    return found.select("doc_id", "n_words", "n_hit", "n_items", digest, "contaminated", "n_near", "near_items")


def run_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of personal data as text, with counts per kind and a digest of those from the strict patterns."""
    found = personal_spans(read_table(spark, folder, "documents"))

    def count(spans: str, kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    digest = F.sha2(spell_spans(F.col("base")), 256).alias("base_sha256")
    base = [count("base", kind) for kind in STRICT]
    return found.select("doc_id", *base, digest, spell_spans(F.col("spans")).alias("spans"), count("spans", "secret"), F.size("spans").cast("long").alias("n_spans"))


def run_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    return repeated_passages(read_table(spark, folder, "documents"))


def run_whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return whitened_embeddings(read_table(spark, folder, "embeddings"))


def run_simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    return simhash_groups(read_table(spark, folder, "documents"))
