"""From raw documents to packed training sequences.

Every stage takes the session, the documents that the stage before kept and the
folder of the other tables, and returns the documents it keeps; the last one
returns the packed pieces with their token ids. Null texts and texts without
words are left out by the mix at the latest. :func:`run` writes each stage's result
to the session's shared folder, so a stage starts from stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import line_templates, mixing, packing, quality, simhash
from quarry.llm.queries import tokenizer_definition
from quarry.session import read_table, store


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.keep_good(docs, read_table(spark, sf_dir, "labels"), threshold=0.3)


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines whose template an earlier document holds, and documents that this leaves empty."""
    cleaned = line_templates.drop_recurring_lines(docs)
    emptied = (F.size("dropped_lines") > 0) & (F.trim("text") == "")
    return cleaned.where(~F.coalesce(emptied, F.lit(False))).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_first(docs, shingle_words=4, max_distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, keep or cut documents so that the sources meet their target weights."""
    return mixing.mix(docs, weights=(1, 2, 3), most=3)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of at most 1024 tokens.

    Every piece comes with its token ids; :func:`quarry.llm.packing.sequences`
    joins them to the sequences that a model is trained on.
    """
    return packing.pack(docs, tokenizer_definition(), window=1024, with_ids=True)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_recurring_lines),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("mixing sources", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
