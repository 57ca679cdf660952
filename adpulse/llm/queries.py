"""Corpus jobs over a folder of Parquet tables, one function each: (spark, source_dir) -> DataFrame."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.decontamination import contamination_report
from adpulse.llm.language import identify_languages
from adpulse.llm.licenses import license_report
from adpulse.llm.multi_index import nearest_neighbours
from adpulse.llm.near_copies import near_copies
from adpulse.llm.packing import packing_report
from adpulse.llm.personal_data import replace_personal_data
from adpulse.llm.quality import grade_documents
from adpulse.llm.repeated_text import removal_report
from adpulse.llm.url_reputation import judge_pages

#: Keys the surrogates of these jobs. Whoever knows it can test guesses, so it is secret; without one, each process draws its own.
SURROGATE_KEY = os.environ.get("SURROGATE_KEY") or secrets.token_hex(32)


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with personal data and credentials replaced by surrogates."""
    return replace_personal_data(table(spark, source_dir, "documents"), SURROGATE_KEY)


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which pages to keep, by rules and host reputation; a page's outcome is the toxic label of the document of its id."""
    outcomes = table(spark, source_dir, "labels").select(F.col("doc_id").alias("page_id"), F.col("toxic").alias("bad"))
    return judge_pages(table(spark, source_dir, "pages"), outcomes)


def contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document stands in benchmark items."""
    return contamination_report(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What remains of each document without passages of 100 bytes that occur earlier."""
    return removal_report(table(spark, source_dir, "documents"))


def vector_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return nearest_neighbours(table(spark, source_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def copy_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_copies(table(spark, source_dir, "documents"))


def quality_grades(spark: SparkSession, source_dir: str) -> DataFrame:
    """An expected grade for each document, and whether to keep it."""
    return grade_documents(table(spark, source_dir, "documents"), table(spark, source_dir, "labels"))


def packed_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """The place of each piece of each document in sequences of 2048 tokens."""
    return packing_report(table(spark, source_dir, "documents"), tokenizer_file())


def languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The predicted language of each document."""
    return identify_languages(table(spark, source_dir, "documents"))


def license_statements(spark: SparkSession, source_dir: str) -> DataFrame:
    """The licences that each document names, for filtering by permission."""
    return license_report(table(spark, source_dir, "documents"))
