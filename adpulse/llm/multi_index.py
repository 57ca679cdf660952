"""Approximate nearest neighbours by cosine with an inverted multi-index.

Unit vectors are cut in two halves, each with its own codebook; a pair of centroids names a cell. A query visits cells in
order of their summed distance until they hold a given share of all vectors, and enough to rank, and ranks what it finds there exactly.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.llm.tables import materialize

#: Centroids of each half, rows that codebooks are fitted on at most, and rows of vectors or queries in a task's block.
CENTROIDS, SAMPLE_ROWS, BLOCK_ROWS = 16, 20_000, 4096
#: Share of all vectors that a query looks at. Vectors without clusters need as much for a recall over 0.9; clustered ones
#: do with far less.
SHARE = 0.65


def codebook(points: np.ndarray, size: int, rounds: int = 15) -> np.ndarray:
    """k-means; fewer centroids if there are fewer distinct points."""
    distinct = np.unique(points, axis=0)
    centres = distinct[np.random.default_rng(1).permutation(len(distinct))[:size]].copy()
    for _ in range(rounds):
        nearest = distances(points, centres).argmin(axis=1)
        for j in np.unique(nearest):
            centres[j] = points[nearest == j].mean(axis=0)
    return centres


def distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points**2).sum(axis=1)[:, None] - 2 * points @ centres.T + (centres**2).sum(axis=1)


def nearest_cells(first: np.ndarray, second: np.ndarray, counts: np.ndarray, wanted: float) -> list[int]:
    """Cells in order of first[i] + second[j], until they hold `wanted` vectors; a heap holds the next of each row."""
    rows, columns = np.argsort(first), np.argsort(second)
    heap, cells, seen = [(first[rows[0]] + second[columns[0]], 0, 0)], [], 0
    while heap and seen < wanted:
        _, i, j = heapq.heappop(heap)
        cell = int(rows[i] * len(second) + columns[j])
        if counts[cell]:
            cells.append(cell)
            seen += counts[cell]
        if j + 1 < len(columns):
            heapq.heappush(heap, (first[rows[i]] + second[columns[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(rows):
            heapq.heappush(heap, (first[rows[i + 1]] + second[columns[0]], i + 1, 0))
    return cells


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.sqrt((x * x).sum(axis=1))[:, None]


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding (doubles) of vectors without null or non-finite components that aren't zero."""
    v = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return v.filter(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))


def nearest_neighbours(vectors: DataFrame, is_query: F.Column, k: int = 5, share: float = SHARE, centroids: int = CENTROIDS) -> DataFrame:
    """query_id, rank (from 1), vec_id and score (cosine) of the k nearest found for each row that is a query.

    A query is never its own neighbour; ties go to the smaller vec_id. Vectors that usable() leaves out take no part, and all
    others must have one length. Repeated rows count as vectors of their own.
    """
    spark = vectors.sparkSession
    rows = usable(vectors)
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("embedding").toArrow()
    if not len(sample):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    x = _unit(_matrix(sample["embedding"]))
    half = x.shape[1] // 2
    books = spark.sparkContext.broadcast((codebook(x[:, :half], centroids), codebook(x[:, half:], centroids)))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = _unit(_matrix(batch["embedding"]))
                a, b = distances(x[:, :half], books.value[0]), distances(x[:, half:], books.value[1])
                yield batch.append_column("cell", pa.array((a.argmin(axis=1) * b.shape[1] + b.argmin(axis=1)).astype(np.int32)))

    index = materialize(rows.mapInArrow(assign, "vec_id long, embedding array<double>, cell int"), "multi-index")
    counts = np.zeros(len(books.value[0]) * len(books.value[1]), np.int64)
    for r in index.groupBy("cell").count().collect():  # one row for each pair of centroids at most
        counts[r["cell"]] = r["count"]
    queries = index.filter(is_query).select(F.col("vec_id").alias("query_id"), "embedding")
    slices = -(-queries.count() // BLOCK_ROWS)
    blocks = -(-counts // BLOCK_ROWS)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = _unit(_matrix(batch["embedding"]))
                a, b = distances(x[:, :half], books.value[0]), distances(x[:, half:], books.value[1])
                cells = [nearest_cells(*pair, counts, max(share * counts.sum(), k + 1)) for pair in zip(a, b)]
                to = [(i, c, block) for i, own in enumerate(cells) for c in own for block in range(blocks[c])]
                at, cell, block = np.array(to).T
                yield pa.RecordBatch.from_arrays([*(c.take(pa.array(at)) for c in batch.columns), pa.array(cell.astype(np.int32)), pa.array(block.astype(np.int32))], ["query_id", "embedding", "cell", "block"])

    def rank(found: pa.Table, asking: pa.Table) -> pa.Table:
        out = []
        if len(found) and len(asking):
            x, ids = _unit(_matrix(found["embedding"])), found["vec_id"].to_numpy()
            q, own = _unit(_matrix(asking["embedding"])), asking["query_id"].to_numpy()
            scores = q @ x.T
            scores[own[:, None] == ids] = -np.inf
            least = np.partition(scores, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(q), -2.0)
            for i, row in enumerate(scores):
                near = np.flatnonzero(row >= max(least[i] - 1e-9, -2))
                exact = (x[near] * q[i]).sum(axis=1)  # equal vectors get equal scores
                best = np.lexsort((ids[near], -exact))[:k]
                out += [(own[i], ids[near[j]], exact[j]) for j in best]
        columns = zip(*out) if out else ([], [], [])
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], ["query_id", "vec_id", "score"])

    part = lambda column, parts: F.pmod(F.xxhash64(column), parts).cast("int")
    sizes = F.lit(blocks.tolist())[F.col("cell")]
    spread = index.withColumn("block", part("vec_id", sizes)).withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(max(0, slices - 1)))))
    asking = queries.mapInArrow(visit, "query_id long, embedding array<double>, cell int, block int").withColumn("slice", part("query_id", F.lit(max(1, slices))))
    keys = ["cell", "block", "slice"]
    near = spread.groupBy(keys).cogroup(asking.groupBy(keys)).applyInArrow(rank, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
