"""Removes passages of LENGTH bytes or more that occur earlier in the corpus, by a distributed sort of suffixes.

Sorting every suffix isn't needed. Each string of LENGTH bytes has an anchor: the ANCHOR bytes in it with the smallest hash.
Equal strings have equal anchors in equal places, so only suffixes that begin at an anchor are sorted, and only at anchors
that occur in different surroundings. Tasks send them as sorted, front-coded runs; a loser tree merges the runs and keeps
the length of the prefix that neighbours share, which is never compared again. Within a sorted stretch whose suffixes share
enough bytes after the anchor, strings are equal if the bytes before it are.

All suffixes at equal anchors go to one task. Where an anchor stands in many different surroundings, as in a line that many
documents share, its strings are dealt out by more of their bytes: those that reach far to the right of the anchor by the bytes
there, the others by the bytes to its left, and so on in halves while there are still too many.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.llm.tables import materialize, shuffle_partitions
from adpulse.llm.text import LETTERS, blocks, mix, prefix_hash, range_hash

LENGTH, ANCHOR = 100, 32
#: Suffixes in a sorted run at most, and suffixes that a merging task is planned for.
RUN_ROWS, MERGE_ROWS = 50_000, 200_000
_SPAN = LENGTH - ANCHOR + 1
#: Crowded anchors are looked for in so many documents or, if that is more, this share of all. A crowded one has at least so many
#: different surroundings there.
SAMPLE_DOCS, SAMPLE_SHARE, CROWDED = 2_000, 0.001, 20
NONE = np.zeros(0, np.uint64)


def divide(sums: np.ndarray, first: np.ndarray, size: np.ndarray, anchor: np.ndarray, crowded: np.ndarray) -> tuple[np.ndarray, ...]:
    """Divides stretches with crowded keys: index of the whole stretch, first start, starts, and key of each part.

    A key is the hash of the bytes that all strings with `low` to `high` bytes before the anchor have in common. It depends on
    a string alone, so equal strings always get equal keys.
    """
    most, least = anchor - first, anchor - first - size + 1
    row, low, high, parts = np.arange(len(first)), np.zeros(len(first), np.int64), np.full(len(first), _SPAN - 1), []
    while True:
        key = range_hash(sums, anchor[row] - low, anchor[row] - high + LENGTH)
        split = np.isin(key, crowded) & (low < high)
        parts.append([x[~split] for x in (row, low, high, key)])
        if not split.any():
            break
        row, low, high = row[split], low[split], high[split]
        middle = (low + high) // 2
        row, low, high = np.tile(row, 2), np.concatenate([low, middle + 1]), np.concatenate([middle, high])
        held = (low <= most[row]) & (high >= least[row])
        row, low, high = row[held], low[held], high[held]
    row, low, high, key = map(np.concatenate, zip(*parts))
    low, high = np.maximum(low, least[row]), np.minimum(high, most[row])
    return row, anchor[row] - high, high - low + 1, key


def anchored_stretches(data: np.ndarray, bounds: np.ndarray, crowded: np.ndarray = NONE) -> tuple[np.ndarray, ...]:
    """Stretches of neighbouring string starts that share an anchor: text, first start, starts, anchor, key (the anchor's hash
    unless crowded) and hash of all the stretch's bytes. Positions count from the block's begin."""
    if len(data) < LENGTH:
        return tuple(np.zeros(0, np.uint64 if i > 3 else np.int64) for i in range(6))
    sums = prefix_hash(LETTERS[data])
    at = np.arange(len(data) - ANCHOR + 1)
    hashes = range_hash(sums, at, at + ANCHOR)
    least, width = hashes >> np.uint64(32) << np.uint64(32) | at.astype(np.uint64), 1  # ties go to the left
    while 2 * width <= _SPAN:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    if rest := _SPAN - width:
        least = np.minimum(least[:-rest], least[rest:])
    anchor = (least & np.uint64(2**32 - 1)).astype(np.int64)
    room = np.diff(bounds) - LENGTH + 1
    text = np.repeat(np.arange(len(room)), np.maximum(0, room))
    start = bounds[text] + np.arange(len(text)) - np.repeat(np.cumsum(np.maximum(0, room)) - np.maximum(0, room), np.maximum(0, room))
    anchor = anchor[start]
    new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])])) if len(text) else np.zeros(0, int)
    size = np.diff(np.append(new, len(text)))
    text, anchor = text[new], anchor[new]
    row, first, size, key = divide(sums, start[new], size, anchor, crowded)
    return text[row], first, size, anchor[row], key, range_hash(sums, first, first + size - 1 + LENGTH)


def shared_prefix(a: bytes, b: bytes, known: int) -> int:
    """The length of the common prefix of two strings that agree on `known` bytes."""
    end = min(len(a), len(b))
    if a[known:end] == b[known:end]:
        return end
    while a[known] == b[known]:
        known += 1
    return known


def merge_runs(runs: list[Iterable[tuple[bytes, int, int]]]) -> Iterator[tuple[bytes, int, int]]:
    """Merges sorted runs of (string, prefix shared with the one before, tag) with a loser tree; yields the same.

    Each contender keeps the prefix that it shares with the last string put out. Of two, the one that shares more comes
    first; only equal ones are compared, from there on.
    """
    sources = [iter(r) for r in runs]
    heads = [next(s, None) for s in sources]
    shared = [0] * len(heads)

    def wins(a: int, b: int) -> bool:
        """Whether head a comes before head b; the loser's shared prefix is then that with the winner."""
        if heads[a] is None or heads[b] is None:
            return heads[a] is not None
        if shared[a] != shared[b]:
            return shared[a] > shared[b]
        x, y = heads[a][0], heads[b][0]
        n = shared_prefix(x, y, shared[a])
        first = n == len(x) or n < len(y) and x[n] < y[n]
        shared[b if first else a] = n
        return first

    size = len(heads)
    losers = [-1] * size

    def play(node: int) -> int:
        if node >= size:
            return node - size
        a, b = play(2 * node), play(2 * node + 1)
        winner, losers[node] = (a, b) if wins(a, b) else (b, a)
        return winner

    winner = play(1) if size > 1 else 0
    while heads and heads[winner] is not None:
        string, _, tag = heads[winner]
        yield string, shared[winner], tag
        heads[winner] = next(sources[winner], None)
        shared[winner] = heads[winner][1] if heads[winner] else 0
        node = (winner + size) // 2
        while node:
            if wins(losers[node], winner):
                winner, losers[node] = losers[node], winner
            node //= 2


def front_code(strings: list[bytes]) -> tuple[bytes, bytes, bytes]:
    """Sorted strings of under 256 bytes as shared prefix lengths, lengths of the rests, and the rests."""
    shared = [0, *(shared_prefix(a, b, 0) for a, b in zip(strings, strings[1:]))]
    rests = [s[n:] for s, n in zip(strings, shared)]
    return bytes(shared), bytes(map(len, rests)), b"".join(rests)


def read_front_coded(shared: bytes, sizes: bytes, rests: bytes, first_tag: int) -> Iterator[tuple[bytes, int, int]]:
    string, at = b"", 0
    for i, (n, size) in enumerate(zip(shared, sizes)):
        string, at = string[:n] + rests[at : at + size], at + size
        yield string, n, first_tag + i


def earlier_strings(prefixes: np.ndarray, lefts: list[bytes], sizes: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For suffixes in sorted order: which of their strings, by bytes before the anchor, also begin earlier.

    prefixes: bytes shared with the suffix before. lefts: bytes before the anchor. sizes: strings of each suffix, the first
    of which begins with its whole left side. order: the suffixes from the earliest in the corpus to the last.
    """
    reach = np.array([len(x) for x in lefts])
    left = np.frombuffer(b"".join(x.rjust(_SPAN, b"\0") for x in lefts), np.uint8).reshape(-1, _SPAN)
    before, found = np.zeros(len(lefts), np.uint64), np.zeros((len(lefts), _SPAN), bool)
    for offset in range(_SPAN):
        if offset:
            before = mix(before + LETTERS[left[:, -offset]])
        held = order[(offset <= reach[order]) & (offset > reach[order] - sizes[order])]
        stretch = np.cumsum(prefixes < LENGTH - offset).astype(np.uint64)
        _, first = np.unique((mix(stretch) ^ before)[held], return_index=True)
        found[held, offset] = True
        found[held[first], offset] = False
    return found


def _stretches(docs: DataFrame, crowded: np.ndarray) -> DataFrame:
    """Stretches of all texts; place packs start, number of strings and bytes before the anchor."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for block in blocks(batch.column(1)):
                text, first, size, anchor, key, around = anchored_stretches(block.data, block.bounds, keys.value)
                place, doc = (first - block.bounds[text]) << 14 | size << 7 | (anchor - first), ids[block.first + text]
                # Copies within the block are settled here. They get keys of their own, so a text that repeats itself
                # doesn't send all its stretches to one task.
                order, known = np.lexsort((place, doc, around)), np.zeros(len(place), bool)
                known[order[1:]] = around[order[1:]] == around[order[:-1]]
                key = np.where(known, mix(around + place.astype(np.uint64)), key)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (key.view(np.int64), around.view(np.int64), doc, place, known)], ["anchor", "around", "doc_id", "place", "known"])

    keys = docs.sparkSession.sparkContext.broadcast(crowded)
    return docs.mapInArrow(cut, "anchor long, around long, doc_id long, place long, known boolean")


def crowded_keys(texts: DataFrame) -> np.ndarray:
    """Keys with many different surroundings in a sample. They decide how strings are dealt out, never which are found."""
    share = max(SAMPLE_SHARE, SAMPLE_DOCS / max(1, texts.count()))
    sample = materialize(texts.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000), "sample")
    crowded = NONE
    while True:
        kinds = _stretches(sample, crowded).filter("NOT known").select("anchor", "around").distinct().groupBy("anchor").count()
        found = kinds.filter(F.col("count") >= CROWDED).select("anchor").toArrow()["anchor"].to_numpy().view(np.uint64)
        if not len(found):
            return crowded
        crowded = np.concatenate([crowded, found])


def _sorted_runs(asked: DataFrame, parts: int) -> DataFrame:
    """Front-coded sorted runs of the suffixes at the places asked for (text, doc_id, anchors, places), by merging task."""
    names = ["part", "shared", "sizes", "rests", "lefts", "docs", "places"]

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple] = []

        def flush() -> Iterator[pa.RecordBatch]:
            waiting.sort(key=lambda r: r[:2])
            edges = [i for i in range(len(waiting)) if not i or waiting[i][0] != waiting[i - 1][0]]
            for a, b in zip(edges, [*edges[1:], len(waiting)]):
                part, strings, lefts, docs, places = zip(*waiting[a:b])
                row = part[0], *front_code(strings), b"".join(bytes([len(x)]) + x for x in lefts), np.array(docs).tobytes(), np.array(places).tobytes()
                yield pa.RecordBatch.from_arrays([pa.array([row[0]], pa.int32()), *(pa.array([x], pa.binary()) for x in row[1:])], names)
            waiting.clear()

        for batch in batches:
            for doc_id, text, anchors, places in zip(*(batch.column(i) for i in range(4))):
                doc_id, text = doc_id.as_py(), text.as_py().encode()
                for anchor, place in zip(anchors.as_py(), places.as_py()):
                    start, size, left = place >> 14, place >> 7 & 127, place & 127
                    waiting.append((anchor % parts, text[start + left : start + size - 1 + LENGTH], text[start : start + left], doc_id, place))
                if len(waiting) >= RUN_ROWS:
                    yield from flush()
        yield from flush()

    return asked.mapInArrow(send, "part int, shared binary, sizes binary, rests binary, lefts binary, docs binary, places binary")


def _merge(rows: pa.Table) -> pa.Table:
    """Merges the runs of one task and returns the starts (first to last) of strings that also begin earlier."""
    runs, lefts, docs, places = [], [], [], []
    for shared, sizes, rests, left, doc, place in zip(*(rows[c].to_pylist() for c in ("shared", "sizes", "rests", "lefts", "docs", "places"))):
        runs.append(read_front_coded(shared, sizes, rests, len(lefts)))
        at = 0
        while at < len(left):
            lefts.append(left[at + 1 : at + 1 + left[at]])
            at += 1 + left[at]
        docs.append(np.frombuffer(doc, np.int64))
        places.append(np.frombuffer(place, np.int64))
    merged = [(n, tag) for _, n, tag in merge_runs(runs)]
    prefixes, tags = np.array(merged).T
    doc, place = np.concatenate(docs)[tags], np.concatenate(places)[tags]
    size, left = place >> 7 & 127, place & 127
    found = earlier_strings(prefixes, [lefts[t] for t in tags], size, np.lexsort((place >> 14, doc)))
    edges = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    (row, low), (_, high) = np.nonzero(edges == 1), np.nonzero(edges == -1)
    anchor = (place >> 14) + left
    return pa.table({"doc_id": doc[row], "first": anchor[row] - high + 1, "last": anchor[row] - low})


def repeated_strings(docs: DataFrame) -> DataFrame:
    """doc_id, first and last: starts of strings of LENGTH bytes that also begin earlier in the corpus (smaller doc_id, or
    the same document and an earlier start). doc_id is taken as a key."""
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).filter("doc_id IS NOT NULL")
    same = Window.partitionBy("anchor", "around").orderBy("doc_id", "place")
    spread = _stretches(texts, crowded_keys(texts)).repartition("anchor").withColumn("copy", F.col("known") | (F.row_number().over(same) > 1))
    kinds = spread.withColumn("kinds", F.sum(F.when(F.col("copy"), 0).otherwise(1)).over(Window.partitionBy("anchor")))
    marked = materialize(kinds.filter("copy OR kinds > 1").select("doc_id", "anchor", "place", "copy"), "stretches")

    start, size = F.shiftright("place", 14), F.shiftright("place", 7).bitwiseAND(127)
    copies = marked.filter("copy").select("doc_id", start.alias("first"), (start + size - 1).alias("last"))
    open_ = marked.filter("NOT copy")
    parts = max(shuffle_partitions(docs.sparkSession), -(-open_.count() // MERGE_ROWS))
    asked = open_.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "place")).alias("at"))
    asked = texts.join(asked, "doc_id").select("doc_id", "text", "at.anchor", "at.place")
    return copies.union(_sorted_runs(asked, parts).groupBy("part").applyInArrow(_merge, "doc_id long, first long, last long"))


def remove_repeated_text(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, removed (spans of bytes, first and end) and kept (the remaining bytes) of every document.

    Texts are UTF-8 bytes, null ones empty; strings never cross documents, and are judged on the text as it was given. What
    remains may begin or end inside a character, so it is binary.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = []
                for doc_id, text, starts in zip(*(c.slice(at, 500).to_pylist() for c in batch.columns)):
                    text, spans = (text or "").encode(), []
                    for s in sorted(starts or [], key=lambda s: s["first"]):
                        if spans and s["first"] <= spans[-1]["end"]:
                            spans[-1]["end"] = max(spans[-1]["end"], s["last"] + LENGTH)
                        else:
                            spans.append({"first": s["first"], "end": s["last"] + LENGTH})
                    edges = [0, *(x for s in spans for x in s.values()), len(text)]
                    kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
                    rows.append((doc_id, len(text), spans, kept))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["doc_id", "n_bytes", "removed", "kept"])

    types = [pa.int64(), pa.int64(), pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())])), pa.binary()]
    found = materialize(repeated_strings(docs), "repeated-strings").groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("starts"))
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(found, "doc_id", "left").select("doc_id", "text", "starts")
    return rows.mapInArrow(cut, "doc_id long, n_bytes long, removed array<struct<first:long,end:long>>, kept binary")


def removal_report(docs: DataFrame) -> DataFrame:
    """How much of each document is removed, with a digest of the bytes that remain."""
    return remove_repeated_text(docs).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
