"""Near copies of documents by an exact Jaccard join on five-word shingles.

The join is a grouped prefix join. Shingles are ordered from rare to common, and two sets of 80% similarity must share
one of their first fifth. Documents whose prefix and size are equal form a group, and only groups are paired. Groups are
first paired with the one group per shingle that has it earliest, the hub; that links most of a large family of copies
with one comparison for each member. Pairs that are left apart are then filtered by size and position, expanded to the
groups' members and compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.components import connected_components
from adpulse.llm.tables import count_sketch, materialize, sketched
from adpulse.llm.text import NOT_SPACE, blocks, mix, window_hash, words

SHINGLE = 5


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The set of hashed shingles of each text, sorted; a text of fewer words, but not none, has all of them as one."""
    for block in blocks(texts):
        found = words(block, NOT_SPACE)
        shingles = window_hash(found.hash, SHINGLE)
        for a, b in zip(found.first, found.first[1:]):
            if b - a >= SHINGLE:
                yield np.unique(shingles[a : b - SHINGLE + 1])
            else:
                yield mix(window_hash(found.hash[a:b], b - a) + np.uint64(b - a)) if b > a else np.zeros(0, np.uint64)


def _enough(shared: F.Column, a: F.Column, b: F.Column) -> F.Column:
    """Whether sets of sizes a and b that share so many shingles have a Jaccard similarity of 0.8 or more."""
    return 9 * shared >= 4 * (a + b)


def signatures(docs: DataFrame, rarity: np.ndarray) -> DataFrame:
    """Per document: size of its shingle set, two hashes of the set, a hash of prefix and size, and the prefix itself."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = shared.value
        for batch in batches:
            rows = []
            for s in shingle_sets(batch.column(1)):
                size = len(s) - -(-4 * len(s) // 5) + 1 if len(s) else 0
                prefix = s[np.lexsort((s, sketched(counts, s)))[:size]]
                key = mix(np.bitwise_xor.reduce(mix(prefix + np.uint64(len(s)))) + prefix.sum(dtype=np.uint64))
                rows.append((len(s), s.sum(dtype=np.uint64), np.bitwise_xor.reduce(mix(s)), key, prefix.view(np.int64)))
            sizes, *hashes, prefixes = zip(*rows)
            ends = np.cumsum([0, *map(len, prefixes)])
            columns = [pa.array(np.array(h, np.uint64).view(np.int64)) for h in hashes]
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(prefixes)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), *columns, lists], names)

    names = ["doc_id", "n", "set_sum", "set_xor", "prefix_key", "prefix"]
    shared = docs.sparkSession.sparkContext.broadcast(rarity)
    return docs.mapInArrow(sign, "doc_id long, n long, set_sum long, set_xor long, prefix_key long, prefix array<long>")


def similar_pairs(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Keeps those pairs (a, b) of doc_ids whose texts really have a similarity of 0.8 or more."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, kept = None, None
        for batch in batches:
            for at in range(0, len(batch), 256):
                part, keep = batch.slice(at, 256), []
                for b, x, text in zip(part.column(1).to_pylist(), shingle_sets(part.column(2)), part.column(3), strict=True):
                    if b != last:  # rows come sorted by b
                        last, kept = b, next(shingle_sets(pa.array([text.as_py()], pa.string())))
                    both = len(np.intersect1d(x, kept, assume_unique=True))
                    keep.append(9 * both >= 4 * (len(x) + len(kept)))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1)], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    texts = pairs.join(docs.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    texts = texts.join(docs.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    return texts.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def near_copies(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles (size of its shingle set) and component_id of every document.

    Words are what white space separates, A-Z in lower case. Documents link when their shingle sets have a Jaccard
    similarity of 0.8 or more, and component_id is the smallest doc_id that links reach. A null, empty or blank text has
    no shingles and links with nothing. doc_id is taken as a key: repeated rows give repeated results.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rarity = count_sketch(docs.select("text"), lambda batch: shingle_sets(batch.column(0)))
    signed = materialize(signatures(docs, rarity), "signatures")

    # One node for each distinct set, and one group for each distinct prefix and size, both known by their smallest doc_id.
    same_set = ["n", "prefix_key", "set_sum", "set_xor"]
    nodes = signed.filter("n > 0").groupBy(same_set).agg(F.min("doc_id").alias("node"))
    first = nodes.groupBy("prefix_key").agg(F.min("node").alias("group"))
    nodes = materialize(nodes.join(first, "prefix_key").select("group", "node", "set_sum", "set_xor"), "shingle-sets")
    kept = signed.join(nodes.select("group").distinct(), F.col("doc_id") == F.col("group"), "left_semi")
    groups = materialize(kept.select(F.col("doc_id").alias("group"), F.col("n").cast("int").alias("n"), "prefix"), "groups")
    # Most shingles stand in one group only and are left behind here, before anything else is shuffled.
    postings = groups.select("group", "n", F.posexplode("prefix").alias("place", "shingle"))
    several = postings.groupBy("shingle").count().filter("count > 1").select("shingle")
    postings = materialize(postings.join(several, "shingle").select("group", "n", "place", "shingle"), "shared-shingles")

    earliest = postings.groupBy("shingle").agg(F.min(F.struct("place", "group", "n")).alias("hub"))
    earliest = earliest.select("shingle", F.col("hub.group").alias("b"), F.col("hub.n").alias("n_b"))
    paired = postings.join(earliest, "shingle").filter((5 * F.least("n", "n_b") >= 4 * F.greatest("n", "n_b")) & (F.col("b") != F.col("group")))
    to_hub = paired.select("group", "b").distinct().join(nodes, "group").select(F.col("node").alias("a"), "b")
    inside = nodes.filter("node <> group").select(F.col("node").alias("a"), F.col("group").alias("b"))
    links = materialize(similar_pairs(materialize(to_hub.union(inside).distinct(), "hub-pairs"), docs), "hub-links")
    found = connected_components(links)

    # What is left: groups, split by component, that share a shingle and are still apart. The parts of one group share its
    # whole prefix, so its first shingle is enough to pair them.
    placed = nodes.join(found, "node", "left").select("group", "node", F.coalesce("component", "node").alias("component"))
    parts = placed.select("group", "component").distinct()
    split = groups.join(parts.groupBy("group").count().filter("count > 1"), "group")
    firsts = split.select("group", "n", F.lit(0).alias("place"), F.col("prefix")[0].alias("shingle"))
    spread = postings.union(firsts).distinct().join(parts, "group")
    mixed = spread.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    apart = materialize(spread.join(mixed.select("shingle"), "shingle"), "apart")
    a, b = (apart.select("shingle", *(F.col(c).alias(f"{c}_{side}") for c in apart.columns if c != "shingle")) for side in "ab")
    room = F.least(F.col("n_a") - F.col("place_a"), F.col("n_b") - F.col("place_b"))  # from the shared shingle on
    close = a.join(b, "shingle").filter((F.col("component_a") < F.col("component_b")) & _enough(room, F.col("n_a"), F.col("n_b")))
    wide = close.select("group_a", "component_a", "group_b", "component_b").distinct()
    for side in "ab":
        wide = wide.join(placed.select(*(F.col(c).alias(f"{c}_{side}") for c in ("group", "component")), F.col("node").alias(side)), [f"group_{side}", f"component_{side}"])
    more = similar_pairs(materialize(wide.select("a", "b"), "group-pairs"), docs)
    final = connected_components(links.union(more))

    labelled = nodes.join(final, "node", "left").select("set_sum", "set_xor", F.coalesce("component", "node").alias("component"))
    joined = signed.select("doc_id", "n", "set_sum", "set_xor").join(labelled, ["set_sum", "set_xor"], "left")
    return joined.select("doc_id", F.col("n").alias("n_shingles"), F.coalesce(F.when(F.col("n") > 0, F.col("component")), "doc_id").alias("component_id"))
