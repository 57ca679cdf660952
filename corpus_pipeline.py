"""Prepares a corpus for training: from raw documents to packed token sequences.

Each stage takes (spark, docs, source_dir), works on all documents that the stage before it kept, and is stored as Parquet
before the next one starts. All but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm import language, queries
from adpulse.llm.decontamination import benchmark_overlaps
from adpulse.llm.near_copies import near_copies
from adpulse.llm.packing import pack_documents
from adpulse.llm.personal_data import replace_personal_data
from adpulse.llm.tables import materialize


def drop_undetermined_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops documents in no recognisable language: without letters, or taken for random or encoded data by the language model.

    The model learns from the documents' own lang column, null values left out; without any, all documents are dropped.
    Numbers, addresses and keys within a text don't count. Repeated rows are judged alike, as the text alone decides.
    """
    sample = language.training_sample(docs.filter(~language.held_out()))
    found = language.predict(language.without_data(docs), language.fit(language.with_noise(sample) if sample else sample))
    rejected = found.filter(F.col("lang_pred") == language.UNDETERMINED).select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of each group of near copies, and every document without words."""
    copies = near_copies(docs).filter("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark item; a document without text holds none."""
    hit = benchmark_overlaps(docs, queries.table(spark, source_dir, "benchmark")).filter(F.size("hits") > 0)
    return docs.join(hit.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def replace_identities(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replaces personal data and credentials by surrogates and counts characters anew; a null text and its count are null."""
    changed = replace_personal_data(docs, queries.SURROGATE_KEY)
    return changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Packs documents into sequences of 2048 tokens, with their token ids; a null text is an end token alone."""
    return pack_documents(docs, queries.tokenizer_file())


STAGES = [
    ("language", drop_undetermined_languages),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("personal_data", replace_identities),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    docs = queries.table(spark, source_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, source_dir), name)
    return STAGES[-1][1](spark, docs, source_dir)
