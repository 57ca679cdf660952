"""Finds passages of benchmark items in documents by a prefix-filtered containment join.

An item is cut into windows of WINDOW consecutive words. A document can only hold a window if it holds the window's
rarest word, so that word alone is the window's prefix in the join. A candidate then needs room for the whole window
around the word, and every word of the window in its place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.tables import SKETCH_BITS, count_sketch, materialize, sketched
from adpulse.llm.text import ALPHANUMERIC, blocks, words

WINDOW = 10


def _word_hashes(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    for block in blocks(batch.column(0)):
        yield words(block, ALPHANUMERIC).hash


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(values))


def item_windows(items: DataFrame, rarity: np.ndarray, window: int = WINDOW) -> DataFrame:
    """Each distinct window of each item: item_id, words (hashes), prefix (its rarest word) and place (of the prefix).

    An item of fewer than `window` words, but not none, is one window. `rarity` is a count sketch of the words of all
    documents; equally rare words are ordered by their hash, so equal windows have equal prefixes.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = shared.value
        for batch in batches:
            for block in blocks(batch.column(1)):
                found, rows = words(block, ALPHANUMERIC), []
                for i, (a, b) in enumerate(zip(found.first, found.first[1:])):
                    for at in range(a, max(b - window + 1, min(a + 1, b))):
                        inside = found.hash[at : min(at + window, b)]
                        place = int(np.lexsort((inside, sketched(counts, inside)))[0])
                        rows.append((batch.column(0)[block.first + i].as_py(), inside.view(np.int64).tolist(), int(inside.view(np.int64)[place]), place))
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)

    schema = pa.schema([("item_id", pa.int64()), ("words", pa.list_(pa.int64())), ("prefix", pa.int64()), ("place", pa.int32())])
    shared = items.sparkSession.sparkContext.broadcast(rarity)
    rows = items.select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(cut, "item_id long, words array<long>, prefix long, place int").distinct()


def candidate_words(docs: DataFrame, prefixes: np.ndarray, window: int = WINDOW) -> DataFrame:
    """Per document: its number of words, and the words that may be a prefix.

    `prefixes` is a count sketch of the prefixes. at lists the candidates' positions; around has, for each, the hashes of
    the 2 * window - 1 words centred on it, 0 where the document has none.
    """
    sides, span = window - 1, 2 * window - 1

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = shared.value
        for batch in batches:
            for block in blocks(batch.column(1)):
                found = words(block, ALPHANUMERIC)
                at = np.flatnonzero(wanted[(found.hash >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)])
                owner = np.searchsorted(found.first, at, "right") - 1
                beside = at[:, None] + np.arange(-sides, window)
                inside = (beside >= found.first[owner, None]) & (beside < found.first[owner + 1, None])
                around = np.where(inside, found.hash[np.clip(beside, 0, max(0, len(found.hash) - 1))] if len(at) else np.uint64(0), np.uint64(0))
                sizes = np.bincount(owner, minlength=len(block.bounds) - 1)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(block.first, len(sizes)),
                        pa.array(np.diff(found.first).astype(np.int64)),
                        _lists(at - found.first[owner], sizes),
                        _lists(around.view(np.int64).reshape(-1), sizes * span),
                    ],
                    ["doc_id", "n_words", "at", "around"],
                )

    shared = docs.sparkSession.sparkContext.broadcast(prefixes > 0)
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(find, "doc_id long, n_words long, at array<long>, around array<long>")


def benchmark_overlaps(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """doc_id, n_words, hits (positions of the words inside any occurrence of an item's window) and items (sorted item_ids).

    Words are runs of digits, ASCII letters and non-ASCII characters, A-Z in lower case. A null or empty text has none.
    Documents without hits are kept with empty lists. doc_id is taken as a key: repeated rows give repeated results, and
    items without an item_id are left out.
    """
    rarity = count_sketch(docs.select(F.col("text").cast("string")), _word_hashes)
    wanted = materialize(item_windows(items.filter(F.col("item_id").isNotNull()), rarity, window), "item-windows")
    prefixes = count_sketch(wanted.select("prefix"), lambda batch: iter([batch.column(0).to_numpy().view(np.uint64)]))
    found = materialize(candidate_words(docs, prefixes, window), "candidate-words")

    span = 2 * window - 1
    candidates = found.filter(F.size("at") > 0).select("doc_id", "around", F.posexplode("at").alias("nth", "at"))
    candidates = candidates.select("doc_id", "at", F.slice("around", F.col("nth") * span + 1, F.lit(span)).alias("around")).distinct()
    candidates = candidates.withColumn("prefix", F.col("around")[window - 1])
    size = F.size("words")
    passages = wanted.groupBy("prefix", "place", "words").agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    hits = candidates.join(passages, "prefix").filter(F.slice("around", F.lit(window) - F.col("place"), size) == F.col("words"))
    hits = hits.select("doc_id", (F.col("at") - F.col("place")).alias("first"), size.alias("size"), "items")
    covered = F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.sequence("first", F.col("first") + F.col("size") - 1)))))
    per_doc = hits.groupBy("doc_id").agg(covered.alias("hits"), F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
    empty = F.array().cast("array<long>")
    joined = found.select("doc_id", "n_words").join(per_doc, "doc_id", "left")
    return joined.select("doc_id", "n_words", F.coalesce("hits", empty).alias("hits"), F.coalesce("items", empty).alias("items"))


def contamination_report(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Counts per document of benchmark_overlaps(), with a digest of the item ids (sorted as strings, comma-joined)."""
    ids = F.array_join(F.array_sort(F.transform("items", lambda x: x.cast("string"))), ",")
    return benchmark_overlaps(docs, items).select(
        "doc_id",
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(ids.cast("binary"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )
