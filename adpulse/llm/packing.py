"""Packs tokenised documents into training sequences of fixed capacity.

Best-fit decreasing runs over the histogram of piece lengths, not over pieces: a plan has one row for each run of equal
bins, so its size depends on the capacity alone. Pieces then take the planned places by their rank within their length.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.llm.tables import materialize, shuffle_partitions

CAPACITY = 2048
END_OF_DOCUMENT = 0

_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same split for texts of ASCII and Western European letters alone, where Python's faster expressions can state it.
_WESTERN = "A-Za-zÀ-ÖØ-öø-ÿ"
_WESTERN_SPLIT = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{_WESTERN}]+| ?[0-9]+| ?[^\s{_WESTERN}0-9]+|\s+(?!\S)|\s+")
_OTHER = re.compile(rf"[^\t-\r -~{_WESTERN}]")
#: Long runs of white space (\s of the split above), over which that expression would run out of stack.
_LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")


class Pieces(dict):
    """Token ids, as little-endian unsigned 32-bit bytes, of the pieces a text splits into; each is encoded once."""

    LIMIT = 400_000

    def __init__(self, encoding: tiktoken.Encoding, whole: tiktoken.Encoding):
        """`whole` has the same vocabulary as `encoding`, but takes its input as one piece."""
        self.encoding, self.whole = encoding, whole
        self.special = re.compile("|".join(map(re.escape, encoding.special_tokens_set)) or r"(?!)")

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= self.LIMIT:
            self.clear()
        ids = self[piece] = np.array(self.whole.encode_ordinary(piece), "<u4").tobytes()
        return ids

    def encode(self, text: str) -> bytes:
        if not _OTHER.search(text) and not self.special.search(text):
            return b"".join(map(self.__getitem__, _WESTERN_SPLIT.findall(text)))
        parts, at = [], 0
        for run in _LONG_SPACE.finditer(text):
            # The last space before a word belongs to what follows, but special tokens stand apart.
            end = run.end() - (run.end() < len(text) and not self.special.match(text, run.end()))
            parts += [self._split(text[at : run.start()]), self[text[run.start() : end]]]
            at = end
        return b"".join([*parts, self._split(text[at:])])

    def _split(self, text: str) -> bytes:
        return np.array(self.encoding.encode(text, allowed_special="all"), "<u4").tobytes()


@lru_cache(maxsize=1)
def byte_level_encoder(tokenizer_file: str) -> Pieces:
    """Reads a byte-level BPE vocabulary in the JSON format of the tokenizers library; ids are merge ranks."""
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = json.load(f)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    # Byte-level vocabularies write printable Latin-1 bytes as they are and the others as characters from 256 on.
    shown = [b for b in range(256) if chr(b).isprintable() and chr(b) != " " and b != 0xAD]
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    ranks = {bytes(byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    split, whole = (tiktoken.Encoding("byte_level", pat_str=p, mergeable_ranks=ranks, special_tokens=special) for p in (_SPLIT, r"[\s\S]+"))
    return Pieces(split, whole)


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Encodes whole texts, ends each with END_OF_DOCUMENT, and cuts those over `capacity` tokens.

    Returns doc_id, piece, start, length and ids (little-endian unsigned 32-bit). A null or empty text is the end token
    alone. Of a cut document only the first piece may be shorter than `capacity`. Rows are handled one by one, so
    repeated rows give repeated pieces; other columns are ignored. The tokenizer file must exist on every executor.
    Two more columns tell which task cut a piece (task) and how many of the same length it had cut before (nth); they
    belong together only within one stored table.
    """
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_level_encoder(tokenizer_file)
        task, cut_before = TaskContext.get().partitionId(), defaultdict(count)
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = []
                part = batch.slice(at, 500)
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                    ids = encoder.encode(text or "") + end
                    n = len(ids) // 4
                    edges = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                    rows += [(doc_id, i, a, b - a, ids[4 * a : 4 * b], task, next(cut_before[b - a])) for i, (a, b) in enumerate(zip(edges, edges[1:]))]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    names = ["doc_id", "piece", "start", "length", "ids", "task", "nth"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]
    schema = "doc_id long, piece int, start long, length long, ids binary, task int, nth long"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, schema)


def plan_places(histogram: Iterable[tuple[int, int]], capacity: int = CAPACITY) -> np.ndarray:
    """Best-fit decreasing over (length, count) rows.

    Each row of the result places `count` pieces of one length: length, first rank, count, first sequence, pieces per
    sequence, offset. Bins filled alike stay one group, so there are at most three new groups for each length.
    """
    free: dict[int, list[tuple[int, int]]] = defaultdict(list)  # groups (first sequence, bins) by free space
    places, sequences = [], 0
    for length, left in sorted(histogram, reverse=True):
        rank = 0
        while left:
            space = next((s for s in range(length, capacity + 1) if free[s]), None)
            if space is None:
                bins = -(-left // (capacity // length))
                free[capacity].append((sequences, bins))
                sequences += bins
                continue
            first, bins = free[space].pop()
            each = min(space // length, left)
            used = min(bins, left // each)
            places.append((length, rank, used * each, first, each, capacity - space))
            free[space - each * length].append((first, used))
            if bins > used:
                free[space].append((first + used, bins - used))
            rank, left = rank + used * each, left - used * each
    return np.array(places, np.int64).reshape(-1, 6)


def places_of(plan: np.ndarray, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of pieces, given by their length and their rank among all pieces of that length."""
    rows = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    keys = rows[:, 0] << 44 | rows[:, 1]
    _, first_rank, _, first, each, offset = rows[np.searchsorted(keys, length << 44 | rank, "right") - 1].T
    nth = rank - first_rank
    return first + nth // each, offset + nth % each * length


def assign_sequences(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Adds sequence_id and offset to pieces (doc_id, piece, length and any other columns), gapless from offset 0.

    `pieces` is read three times, so pass a stored table. Ranks are counted within (length, salt), and each salt starts
    where the one before it ends; a length that most pieces share is thus spread over all partitions.
    """
    parts = shuffle_partitions(pieces.sparkSession)
    salted = pieces.withColumn("_salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)).cast("int"))
    counts = salted.groupBy("length", "_salt").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("length").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("length", "_salt", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    histogram = [tuple(r) for r in counts.groupBy("length").agg(F.sum("_n")).collect()]  # at most `capacity` rows
    plan = pieces.sparkSession.sparkContext.broadcast(plan_places(histogram, capacity))

    names = [*pieces.columns, "sequence_id", "offset"]
    within = Window.partitionBy("length", "_salt").orderBy("doc_id", "piece")
    ranked = salted.withColumn("_rank", F.row_number().over(within) - 1).join(starts, ["length", "_salt"])
    ranked = ranked.select(*pieces.columns, (F.col("_rank") + F.col("_before")).cast("long").alias("_rank"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = places_of(plan.value, *(batch.column(c).to_numpy() for c in ("length", "_rank")))
            columns = [c for name, c in zip(batch.schema.names, batch.columns) if name != "_rank"]
            yield pa.RecordBatch.from_arrays([*columns, *map(pa.array, places)], names)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(place, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Packs documents into sequences; the ids of a sequence, in order of offset, are one training example.

    Ids are stored once and never shuffled: only the pieces of each task and length are counted, and each task's pieces
    rank after those of the tasks before it. These counts take 8 * `capacity` bytes for each task that cut texts.
    """
    pieces = materialize(tokenized_pieces(docs, tokenizer_file, capacity), "pieces")
    task, length, n = (c.to_numpy() for c in pieces.groupBy("task", "length").count().toArrow().columns)
    ranks = np.zeros((task.max(initial=-1) + 2, capacity + 1), np.int64)
    ranks[task + 1, length] = n
    ranks = ranks.cumsum(axis=0)
    histogram = [(i, int(ranks[-1, i])) for i in np.flatnonzero(ranks[-1]).tolist()]
    shared = pieces.sparkSession.sparkContext.broadcast((ranks[:-1], plan_places(histogram, capacity)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, plan = shared.value
        for batch in batches:
            task, length, nth = (batch.column(c).to_numpy() for c in ("task", "length", "nth"))
            places = places_of(plan, length, before[task, length] + nth)
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], *map(pa.array, places)], names)

    names = ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"]
    return pieces.mapInArrow(place, "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long")


def packing_report(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Where each piece of each document goes, with a CRC-32 of its ids in their place."""
    pieces = tokenized_pieces(docs, tokenizer_file, capacity).withColumn("ids_crc32", F.crc32("ids")).drop("ids", "task", "nth")
    placed = assign_sequences(materialize(pieces, "piece-lengths"), capacity)
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
