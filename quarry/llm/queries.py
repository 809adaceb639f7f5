"""The operators bound to a folder of Parquet tables.

Each function takes the session and the folder, runs one operator over the
whole table it is meant for and returns its full result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import (
    centroids,
    chat_repair,
    language,
    line_templates,
    link_trust,
    mixing,
    packing,
    quality,
    simhash,
    topk,
    vector_groups,
    web_archive,
)
from quarry.session import read_table

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in at most 4 bits."""
    return simhash.near_duplicates(read_table(spark, base_dir, "documents"), shingle_words=4, max_distance=4)


def highest_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 highest integer inner products of every 20th vector with all others."""
    vectors = read_table(spark, base_dir, "embeddings")
    return topk.top_products(vectors, F.col("vec_id") % 20 == 0, k=20, scale=64)


def near_duplicate_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and groups of the vectors of one label with a cosine of at least 0.98."""
    return vector_groups.near_duplicate_vectors(read_table(spark, base_dir, "embeddings"), at_least=0.98)


def tokenizer_definition(folder: str | None = None) -> str:
    """The byte-level vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents as pieces of sequences of at most 1024 tokens."""
    return packing.pack(read_table(spark, base_dir, "documents"), tokenizer_definition(), window=1024)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quality score and verdict for every document, learned from the labelled ones."""
    return quality.score_quality(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"), threshold=0.3)


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """The words that a mix of all sources, weighted 1, 2, 3 in turn, takes from each document."""
    return mixing.mix_plan(read_table(spark, base_dir, "documents"), weights=(1, 2, 3), most=3)


def documents_without_recurring_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents without the lines whose template an earlier document holds."""
    cleaned = line_templates.drop_recurring_lines(read_table(spark, base_dir, "documents"))
    return cleaned.select("doc_id", "text", "dropped_lines")


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """All pages archived as WARC records, and the merged index of the archives.

    The table does not say when a page was captured, so all records carry one date.
    """
    return web_archive.archive_pages(read_table(spark, base_dir, "pages"), F.lit("2026-01-01T00:00:00Z"))


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each page's url may be used, by rule or by its host's links."""
    return link_trust.judge_urls(read_table(spark, base_dir, "pages"), URL_RULES)


def repaired_conversations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every conversation with its turns in legal order, rendered in the chat format."""
    return chat_repair.repair_conversations(read_table(spark, base_dir, "conversations"))


def clustered_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every vector with its cluster of 8, after 10 rounds, and its distance to the centroid."""
    return centroids.cluster_vectors(read_table(spark, base_dir, "embeddings"), clusters=8, rounds=10)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of those that name one."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    return language.identify_languages(read_table(spark, base_dir, "documents"), held_out)
