"""Whole texts as byte and word arrays inside Spark tasks.

Arrow hands a task its texts as one byte buffer with an offset per row. The
word rules used here separate words at ASCII bytes only, so words can be found
on the bytes of a UTF-8 text without decoding it. A word is known by a 64-bit
key of its bytes. All of it runs in bounded pieces of the buffer.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

PIECE = 1 << 19  # bytes hashed at once
SEED = 20240607
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_CODES = np.random.default_rng(SEED).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _CODES.copy()
_FOLDED[65:91] = _CODES[97:123]


@dataclass(frozen=True)
class WordRule:
    """Which bytes belong to words, and whether A-Z count as a-z."""

    keep: np.ndarray
    lower: bool


def _rule(keep: set[int], lower: bool) -> WordRule:
    return WordRule(np.isin(np.arange(256), list(keep)), lower)


_SPACES = {0x20, *range(0x09, 0x0E)}
#: Words between white space, as they are.
SPACED = _rule(set(range(256)) - _SPACES, False)
#: Words between white space, A-Z lower-cased.
SPACED_LOWER = _rule(set(range(256)) - _SPACES, True)
#: Runs of ASCII letters, digits and non-ASCII characters, A-Z lower-cased.
PLAIN_LOWER = _rule({*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)}, True)


@dataclass
class Words:
    """The words of several texts: text i has words first[i] to first[i + 1]."""

    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    key: np.ndarray


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit keys over all bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers: dict[int, np.ndarray] = {}


def powers(base: np.uint64, n: int) -> np.ndarray:
    got = _powers.get(int(base))
    if got is None or len(got) < n:
        steps = np.full(max(n, PIECE + 4096), base, np.uint64)
        steps[0] = 1
        got = _powers[int(base)] = np.cumprod(steps, dtype=np.uint64)
    return got[:n]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, and each text's offset in it; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]: offsets[-1]], offsets - offsets[0]


def pieces(batch: pa.RecordBatch, size: int = 1 << 21) -> Iterator[tuple[int, int]]:
    """Row ranges of a batch with about ``size`` text bytes each, one row at least."""
    lengths = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
    total = np.cumsum(lengths, dtype=np.int64)
    i = 0
    while i < len(total):
        j = max(i + 1, int(np.searchsorted(total, (total[i - 1] if i else 0) + size, "right")))
        yield i, j
        i = j


def keys_of(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool) -> np.ndarray:
    """The 64-bit key of every byte range; ranges ascend and do not overlap."""
    codes, out, i = _FOLDED if lower else _CODES, np.empty(len(start), np.uint64), 0
    while i < len(start):
        j = max(i + 1, int(np.searchsorted(end, start[i] + PIECE, "right")))
        lo, hi = int(start[i]), int(end[j - 1])
        run = np.zeros(hi - lo + 1, np.uint64)
        np.cumsum(codes[data[lo:hi]] * powers(_BASE, hi - lo), out=run[1:])
        a = start[i:j] - lo
        out[i:j] = (run[end[i:j] - lo] - run[a]) * powers(_INVERSE, hi - lo + 1)[a]
        i = j
    return mix(out)


def edges(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values, cut at the texts' offsets."""
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(inside))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def words_of(data: np.ndarray, offsets: np.ndarray, rule: WordRule) -> Words:
    start, end = edges(rule.keep[data], offsets)
    return Words(np.searchsorted(start, offsets), start, end, keys_of(data, start, end, rule.lower))


def shingle_keys(key: np.ndarray, size: int) -> np.ndarray:
    """Keys of every run of ``size`` words; of all words as one if there are fewer."""
    n = len(key)
    if not n:
        return key
    width = min(size, n)
    out = np.full(n - width + 1, np.uint64(width), np.uint64)
    for i in range(width):
        out = mix(out * _BASE + key[i: n - width + 1 + i])
    return out


_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)


def record(schema: pa.Schema, *columns) -> pa.RecordBatch:
    """A batch of the given columns.

    Python workers live on between tasks, several to an executor, so memory that
    is free again goes back to the system here.
    """
    pa.default_memory_pool().release_unused()
    if _trim:
        _trim(0)
    return pa.RecordBatch.from_arrays(
        [c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)
