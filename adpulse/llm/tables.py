"""Intermediate tables and counts that every corpus job shares."""

from __future__ import annotations

import posixpath
import uuid
import zlib
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from adpulse.sources.store import checkpoint_dir

SKETCH_BITS = 22
_SLICE_BITS = 16


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Writes a table to a new folder in the shared checkpoint folder and reads it back.

    Later steps then start from files that every executor can read, so a lost executor costs only its running tasks.
    """
    path = posixpath.join(checkpoint_dir(df.sparkSession), f"{name}-{uuid.uuid4().hex}")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def count_sketch(df: DataFrame, hashes: Callable[[pa.RecordBatch], Iterator[np.ndarray]]) -> np.ndarray:
    """Counts of 64-bit hashes over all rows, by their top SKETCH_BITS bits.

    Tasks count into an array of fixed size and send it in compressed slices, so neither the shuffle per task nor the
    result (16 MB) grows with the data. A hash's count is at least its true count.
    """
    size = 1 << _SLICE_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SKETCH_BITS, np.uint32)
        waiting, held = [], 0
        for h in chain(chain.from_iterable(map(hashes, batches)), [None]):
            if h is not None:
                waiting.append((h >> np.uint64(64 - SKETCH_BITS)).astype(np.int32))
                held += len(h)
            if waiting and (h is None or held >= len(total)):
                total += np.bincount(np.concatenate(waiting), minlength=len(total)).astype(np.uint32)
                waiting, held = [], 0
        parts = total.reshape(-1, size)
        at = np.flatnonzero(parts.any(axis=1))
        yield pa.RecordBatch.from_pydict({"part": pa.array(at, pa.int32()), "counts": pa.array([zlib.compress(parts[i].tobytes(), 1) for i in at], pa.binary())})

    def add(key: tuple, rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.uint64)
        for batch in rows:
            for x in batch.column("counts"):
                total += np.frombuffer(zlib.decompress(x.as_py()), np.uint32)
        total = np.minimum(total, 2**32 - 1).astype(np.uint32)
        yield pa.RecordBatch.from_pydict({"part": pa.array([key[0].as_py()], pa.int32()), "counts": pa.array([zlib.compress(total.tobytes(), 1)], pa.binary())})

    schema = "part int, counts binary"
    out = np.zeros((1 << SKETCH_BITS - _SLICE_BITS, size), np.uint32)
    for row in df.mapInArrow(count, schema).groupBy("part").applyInArrow(add, schema).collect():
        out[row["part"]] = np.frombuffer(zlib.decompress(row["counts"]), np.uint32)
    return out.reshape(-1)


def sketched(counts: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The sketch's counts of the given hashes."""
    return counts[(hashes >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)]
