"""Passages that stand in a corpus more than once.

A window is a fixed number of consecutive units (words or bytes) of one text. Of
the short runs of units in a window, the one with the least hash is its minimiser.
Neighbouring windows mostly share it and travel as one packed string to the bucket
of that hash; equal windows have equal minimisers, so they always meet.

Most minimisers occur once, and their windows can't repeat. A first pass over the
texts finds those that occur again and marks them in a sieve, a bitmap of fixed
size. Only windows that pass it travel. A sieve too full for a corpus lets more
windows through than need be, but never stops a repeated one.

Equal strings of one batch travel once, so that a text with very many copies
doesn't gather in one bucket. All strings of a batch for one task travel as one
compressed row, as strings of neighbouring texts have much in common.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.llm.sieves import passes, sieve_of
from carepulse.llm.text import SPACED, mix, pieces, record, text_bytes, words_of

BLOCK = 4 << 20  # bytes of packed strings compared at once
_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_ODD = 0x9E3779B97F4A7C15
_STEP = 1 << 17  # bytes hashed at once


@dataclass(frozen=True)
class Windows:
    """What is compared: ``size`` units, found by minimisers of ``short`` units (a power of two)."""

    unit: str
    size: int
    short: int
    #: Numbers that are equal for equal windows of the given strings, in order of place.
    ranks: Callable[[list[bytes], int], np.ndarray]


def _sliding(best: np.ufunc, x: np.ndarray, size: int) -> np.ndarray:
    """The least or greatest of every ``size`` consecutive numbers."""
    width = 1
    while 2 * width <= size:
        x, width = best(x[:-width], x[width:]), 2 * width
    return best(x[: len(x) - size + width], x[size - width:]) if width < size else x


def run_hashes(x: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive keys; ``size`` is a power of two."""
    width = 1
    while width < size:
        x = x[:-width] * np.uint64(pow(_ODD, width, 1 << 64)) + x[width:]
        width *= 2
    return mix(x) | np.uint64(1)


def window_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive bytes, put together from those of two runs that cover them."""
    short = 1 << (size.bit_length() - 1)
    out = np.empty(len(data) - size + 1, np.uint64)
    for i in range(0, len(out), _STEP):
        runs = run_hashes(_CODES[data[i: i + _STEP + size - 1]], short)
        n = len(runs) - size + short
        out[i: i + n] = runs[:n] * np.uint64(_ODD) + runs[size - short:]
    return out


@dataclass
class _Piece:
    """Some texts' units, and the least hash of every window in them (0 where none begins)."""

    first: np.ndarray
    start: np.ndarray | None
    end: np.ndarray | None
    hashes: np.ndarray
    least: np.ndarray


def _piece(data: np.ndarray, offsets: np.ndarray, w: Windows) -> _Piece | None:
    if w.unit == "words":
        words = words_of(data, offsets, SPACED)
        first, start, end, keys = words.first, words.start, words.end, words.key
    else:
        first, start, end, keys = offsets, None, None, _CODES[data]
    if len(keys) < w.size:
        return None
    hashes = run_hashes(keys, w.short)
    least = _sliding(np.minimum, hashes, w.size - w.short + 1).copy()
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        least[max(a, b - w.size + 1): b] = 0
    return _Piece(first, start, end, hashes, least)


def _minimisers(batch: pa.RecordBatch, w: Windows) -> list[np.ndarray]:
    """The hashes of all minimisers in a batch, once for each place."""
    found = []
    for i, j in pieces(batch, 1 << 18):
        p = _piece(*text_bytes(batch.column("text").slice(i, j - i)), w)
        if p is not None:
            pad = np.zeros(w.size - w.short, np.uint64)
            top = _sliding(np.maximum, np.concatenate([pad, p.least, pad]), w.size - w.short + 1)
            found.append(p.hashes[top == p.hashes])
    return found


_STRINGS = "key long, doc_id long, at int, windows int, copies int, string binary"
_ROWS = pa.schema([("key", pa.int64()), ("doc_id", pa.int64()), ("at", pa.int32()), ("windows", pa.int32()), ("copies", pa.int32()), ("string", pa.binary())])


def _packed(rows: pa.RecordBatch, parts: int) -> pa.RecordBatch:
    """One compressed row for each part that has rows, by their key."""
    part = rows.column("key").to_numpy() % parts
    order = np.argsort(part, kind="stable")
    own, start = np.unique(part[order], return_index=True)
    out = []
    for some in np.split(order, start[1:]):
        with pa.BufferOutputStream() as sink:
            with pa.ipc.new_stream(sink, _ROWS, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                stream.write_batch(rows.take(pa.array(some)))
            out.append(sink.getvalue().to_pybytes())
    return record(pa.schema([("part", pa.int32()), ("rows", pa.binary())]), own.astype(np.int32), out)


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in batch.column("rows"):
            yield from pa.ipc.open_stream(rows.as_buffer())


def _strings(docs: DataFrame, w: Windows) -> DataFrame:
    """The packed strings that passed the sieve, all with one key in one partition.

    Rows have no string where an equal one of the batch stands for it.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sieve = docs.sparkSession.sparkContext.broadcast(sieve_of(docs, lambda batch: _minimisers(batch, w), 2))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners = batch.column("doc_id").to_numpy()
            same: dict[bytes, list[tuple[int, int]]] = {}
            about: dict[bytes, tuple[int, int]] = {}
            for i, j in pieces(batch, 1 << 18):
                data, offsets = text_bytes(batch.column("text").slice(i, j - i))
                p = _piece(data, offsets, w)
                if p is None:
                    continue
                begin = np.flatnonzero(np.concatenate([[True], p.least[1:] != p.least[:-1]]))
                n = np.diff(np.append(begin, len(p.least)))
                key = p.least[begin]
                passed = (key != 0) & passes(sieve.value, key)
                begin, n, key = begin[passed], n[passed], key[passed].view(np.int64)
                row = np.searchsorted(p.first, begin, "right") - 1
                last = begin + n + w.size - 1
                a, b = (begin, last) if p.start is None else (p.start[begin], p.end[last - 1])
                raw = data.tobytes()
                for k, d, at, m, lo, hi in zip(key.tolist(), owners[row + i].tolist(), (begin - p.first[row]).tolist(), n.tolist(), a.tolist(), b.tolist(), strict=True):
                    s = raw[lo:hi] if p.start is None else b" ".join(raw[lo:hi].split())
                    same.setdefault(s, []).append((d, at))
                    about[s] = k, m
            rows = []
            for s, places in same.items():
                k, m = about[s]
                places = sorted(set(places))
                rows.append((k, *places[0], m, len(places), s))
                rows += [(d, d, at, m, 0, None) for d, at in places[1:]]
            del same, about
            for i in range(0, len(rows), 200_000):
                yield _packed(record(_ROWS, *zip(*rows[i: i + 200_000], strict=True)), parts)

    return docs.mapInArrow(run, "part int, rows binary").repartitionById(parts, "part").mapInArrow(_unpacked, _STRINGS)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Rows sorted by key, in blocks that end where a key does."""
    block: list[tuple] = []
    size = 0
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if size >= BLOCK and row[0] != block[-1][0]:
                yield block
                block, size = [], 0
            block.append(row)
            size += 40 + len(row[5] or b"")
    if block:
        yield block


def repeated_spans(docs: DataFrame, w: Windows, keep_first: bool = False) -> DataFrame:
    """(doc_id, spans): the units of each document in windows that also start elsewhere.

    ``spans`` is start, end, start, end, ... from 0, without overlaps; documents
    without any are left out. With ``keep_first``, a window's first place, by doc_id
    and then by position, is left out. Windows never cross documents; places in the
    same document count. Rows with the same doc_id count as one document.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null and text is not null")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("doc_id", pa.int64()), ("spans", pa.list_(pa.int32()))])
        for block in _blocks(batches):
            out: list[tuple[int, list[int]]] = []
            places: dict[bytes, list[tuple[int, int]]] = {}
            copies: dict[bytes, int] = {}
            buckets: dict[bytes, int] = {}
            for key, doc, at, n, count, s in block:
                if s is None:
                    out.append((doc, [at, at + n + w.size - 1]))
                else:
                    places.setdefault(s, []).append((doc, at))
                    copies[s] = max(copies.get(s, 0), count)
                    buckets[s] = key
            for s, found in places.items():
                # Rows of one document may come from several batches; a place counts once.
                places[s] = sorted(set(found))
                copies[s] = max(copies[s], len(places[s]))
            if not keep_first:
                # All windows of a string with copies are repeated; it's compared only if its bucket has others.
                others = Counter(buckets.values())
                for s in [s for s, n in copies.items() if n > 1 and others[buckets[s]] == 1]:
                    out += [(doc, [at, at + _windows_in(s, w) + w.size - 1]) for doc, at in places.pop(s)]
            strings = sorted(places, key=lambda s: places[s][0])
            if strings:
                _, lead, which = np.unique(w.ranks(strings, w.size), return_index=True, return_inverse=True)
                sizes = np.array([_windows_in(s, w) for s in strings])
                first = np.concatenate([[0], np.cumsum(sizes)])
                doc = np.repeat([places[s][0][0] for s in strings], sizes)
                at = np.arange(len(which)) + np.repeat([places[s][0][1] for s in strings] - first[:-1], sizes)
                again = (doc != doc[lead][which]) | (at != at[lead][which])
                if not keep_first:
                    again |= np.repeat([copies[s] > 1 for s in strings], sizes)
                    again = np.bincount(which, again)[which] > 0
                for i, s in enumerate(strings):
                    own = np.concatenate([[False], again[first[i]: first[i + 1]], [False]])
                    if own.any():
                        edge = np.flatnonzero(own[1:] != own[:-1])
                        edge[1::2] += w.size - 1
                        for doc, at in places[s][:1] if keep_first else places[s]:
                            out.append((doc, (edge + at).tolist()))
                    if keep_first:
                        out += [(doc, [at, at + int(sizes[i]) + w.size - 1]) for doc, at in places[s][1:]]
            if out:
                yield record(schema, *zip(*out, strict=True))

    def join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            merged = []
            for spans in batch.column("spans").to_pylist():
                x = np.array(spans, np.int64).reshape(-1, 2)
                x = x[np.argsort(x[:, 0], kind="stable")]
                reach = np.maximum.accumulate(x[:, 1])
                new = np.concatenate([[True], x[1:, 0] > reach[:-1]])
                last = np.append(np.flatnonzero(new)[1:] - 1, len(x) - 1)
                merged.append(np.stack([x[new, 0], reach[last]], axis=1).ravel())
            yield batch.set_column(1, "spans", pa.array(merged, pa.list_(pa.int32())))

    found = _strings(docs, w).sortWithinPartitions("key").mapInArrow(judge, "doc_id long, spans array<int>")
    return found.groupBy("doc_id").agg(F.flatten(F.collect_list("spans")).alias("spans")).mapInArrow(join_up, "doc_id long, spans array<int>")


def _windows_in(string: bytes, w: Windows) -> int:
    return (string.count(b" ") + 1 if w.unit == "words" else len(string)) - w.size + 1


def joined_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) with their spans, null where there are none."""
    return docs.select(F.col("doc_id").cast("long"), "text").join(spans, "doc_id", "left")
