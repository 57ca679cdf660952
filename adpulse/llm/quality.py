"""Grades documents with an ordinal regression on hashed words.

A cumulative-link model has one weight for each hashed word, shared by all grades, and ordered thresholds between grades:
P(grade > k) = sigmoid(score - threshold k). It gives an expected grade and the probability of a grade or better.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.tables import materialize
from adpulse.llm.text import ALPHANUMERIC, NOT_SPACE, blocks, words

BUCKETS = 1 << 18
#: The most labelled documents that the model is fitted on.
SAMPLE_ROWS = 12_000
#: A word gets a weight only if the mean grade of its documents is so many standard errors from that of all; others would
#: only add noise, most of all to long texts.
LEAST_DEVIATION = 4.5
GRADES = ("toxic", "poor", "good")


def word_buckets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct hashed words and runs of punctuation of each text."""
    for block in blocks(texts):
        both = [words(block, kind) for kind in (ALPHANUMERIC, NOT_SPACE & ~ALPHANUMERIC)]
        buckets = [(found.hash % np.uint64(BUCKETS)).astype(np.int32) for found in both]
        for i in range(len(block.bounds) - 1):
            yield np.unique(np.concatenate([b[f.first[i] : f.first[i + 1]] for f, b in zip(both, buckets)]))


@dataclass
class OrdinalModel:
    weights: np.ndarray
    thresholds: np.ndarray  # ascending; one fewer than grades

    def above(self, buckets: np.ndarray) -> np.ndarray:
        """P(grade > k) for each k."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - self.weights[buckets].sum(), -30, 30)))


def fit(texts: list[np.ndarray], grades: np.ndarray, levels: int = len(GRADES), rounds: int = 300, rate: float = 0.05, decay: float = 1e-4) -> OrdinalModel:
    """Maximum likelihood by Adam over all rows. Exponentials keep thresholds in order."""
    flat, owner = np.concatenate([*texts, np.zeros(0, np.int32)]), np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    used, flat, count = np.unique(flat, return_inverse=True, return_counts=True)
    mean = np.bincount(flat, grades[owner], len(used)) / np.maximum(1, count)
    error = (grades.std() if len(grades) else 0) / np.sqrt(np.maximum(1, count)) + 1e-9
    known = ((count >= 5) & (np.abs(mean - grades.sum() / max(1, len(grades))) >= LEAST_DEVIATION * error))[flat]
    flat, owner = flat[known], owner[known]
    weights, base = np.zeros(len(used)), np.concatenate([[-1.0], np.zeros(levels - 2)])
    cuts = lambda: np.cumsum(np.concatenate([base[:1], np.exp(base[1:])]))
    moments = [np.zeros((2, len(p))) for p in (weights, base)]
    for step in range(1, rounds + 1 if len(texts) else 1):
        score, edges = np.bincount(owner, weights[flat], len(texts)), np.concatenate([[-np.inf], cuts(), [np.inf]])
        upper, lower = (1 / (1 + np.exp(np.clip(score - edges[grades + i], -30, 30))) for i in (1, 0))
        likely = np.maximum(upper - lower, 1e-9)
        slope_up, slope_low = upper * (1 - upper) / likely, lower * (1 - lower) / likely
        d_score = (slope_up - slope_low) / len(texts)
        d_cut = np.bincount(grades, -slope_up, levels)[:-1] + np.bincount(grades, slope_low, levels)[1:]
        d_base = np.cumsum(d_cut[::-1])[::-1] / len(texts) * np.concatenate([[1.0], np.exp(base[1:])])
        for p, g, m in ((weights, np.bincount(flat, d_score[owner], len(used)) + decay * weights, moments[0]), (base, d_base, moments[1])):
            m[0] += 0.1 * (g - m[0])
            m[1] += 0.01 * (g * g - m[1])
            p -= rate * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.99**step)) + 1e-8)
    full = np.zeros(BUCKETS)
    full[used] = weights
    return OrdinalModel(full, cuts())


def training_sample(docs: DataFrame, ratings: DataFrame, rows: int = SAMPLE_ROWS) -> tuple[list[np.ndarray], np.ndarray]:
    """Hashed words and grades of at most `rows` rated documents, chosen by a hash of doc_id."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([w.tobytes() for w in word_buckets(batch.column(1))], pa.binary())], ["grade", "words"])

    known = ratings.filter("doc_id IS NOT NULL AND grade IS NOT NULL").groupBy("doc_id").agg(F.min("grade").cast("int").alias("grade"))
    chosen = materialize(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows), "rated")
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most `rows` rows of two numbers
    found = texts.select("grade", "text").mapInArrow(hashed, "grade int, words binary").toArrow()
    return [np.frombuffer(w.as_py(), np.int32) for w in found["words"]], found["grade"].to_numpy().astype(int)


def grade(docs: DataFrame, model: OrdinalModel, least: int = 1) -> DataFrame:
    """doc_id, expected_grade, p_tail (probability of grade `least` or better) and keep (p_tail is at least a half).

    A null or empty text has no words and gets the grade of a score of 0. Rows are judged one by one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            above = np.array([shared.value.above(w) for w in word_buckets(batch.column(1))]).reshape(len(batch), -1)
            tail = above[:, least - 1]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(above.sum(axis=1)), pa.array(tail), pa.array(tail >= 0.5)], ["doc_id", "expected_grade", "p_tail", "keep"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(judge, "doc_id long, expected_grade double, p_tail double, keep boolean")


def grade_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Grades every document by a model of labels (doc_id, quality, toxic): toxic, else poor or good by quality."""
    rated = labels.select("doc_id", F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2).alias("grade"))
    return grade(docs, fit(*training_sample(docs, rated)))
