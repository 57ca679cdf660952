"""Vectorised word and window hashing over the UTF-8 bytes of whole texts.

Texts arrive in Arrow batches. They are handled in blocks of about a megabyte, so that a task's memory follows the
longest text, not the batch. Nothing here depends on Spark.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
#: Words of more bytes are hashed one by one. Range hashes are sums modulo 2**64, in which regular patterns of a thousand bytes cancel out.
LONG_WORD = 256
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
#: A random value for each byte.
LETTERS = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)

#: Bytes that belong to a word: everything but white space, or digits, ASCII letters and all non-ASCII characters.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
ALPHANUMERIC = np.array([chr(b).isalnum() or b > 127 for b in range(256)])

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class Block:
    """Some whole texts: their bytes on end, and where each begins. Text i is data[bounds[i]:bounds[i + 1]]."""

    first: int
    data: np.ndarray
    bounds: np.ndarray


def blocks(texts: pa.Array | pa.ChunkedArray, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cuts a column of texts (null: empty) into blocks of at most `size` bytes, or one longer text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_binary())
    if not len(texts):
        return
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + size, "right")) - 1)
        yield Block(i, data[bounds[i] : bounds[j]], bounds[i : j + 1] - bounds[i])
        i = j


def lower(data: np.ndarray) -> np.ndarray:
    """Bytes with A-Z in lower case."""
    return _LOWER[data]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all bits; a bijection."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    both = np.empty((2, n), np.uint64)
    both[:, 0] = 1
    both[0, 1:], both[1, 1:] = _BASE, _INVERSE
    return tuple(np.multiply.accumulate(both, axis=1))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """At least n powers of the hash base and of its inverse, modulo 2**64."""
    return _powers(1 << max(20, int(n).bit_length()))


def prefix_hash(values: np.ndarray) -> np.ndarray:
    """Sums of values times powers of the base; range_hash() reads the hash of any range from them."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(len(values))[0][: len(values)], out=out[1:])
    return out


def range_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of values[start:end] for each pair; equal ranges have equal hashes wherever they stand."""
    return mix((sums[end] - sums[start]) * powers(len(sums))[1][start])


@dataclass
class Words:
    """The words of a block. Text i has words first[i] to first[i + 1]."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hash: np.ndarray


def words(block: Block, kind: np.ndarray) -> Words:
    """Finds the maximal runs of `kind` bytes within each text and hashes them, ASCII letters in lower case."""
    data = lower(block.data)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = kind[data]
    starts, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = block.bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    starts[edges] = inside[1:-1][edges]
    ends[edges - 1] = inside[1:-1][edges - 1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    hashes = range_hash(prefix_hash(LETTERS[data]), start, end)
    for i in np.flatnonzero(end - start > LONG_WORD):
        hashes[i] = int.from_bytes(hashlib.blake2b(data[start[i] : end[i]], digest_size=8).digest())
    return Words(start, end, np.searchsorted(start, block.bounds), hashes)


def window_hash(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of `size` neighbouring values; shorter inputs have none."""
    if len(hashes) < size:
        return np.zeros(0, np.uint64)
    at = np.arange(len(hashes) - size + 1)
    return range_hash(prefix_hash(hashes), at, at + size)
