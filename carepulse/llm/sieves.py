"""Bitmaps of fixed size that spare most rows a shuffle.

A sieve holds the hashes that occur at least once, or at least twice, in a table of
any size. It is built in Spark, one slice of the bitmap in each task, and is
broadcast: 2 ** SIEVE_BITS bits, whatever the input. It may let too much through, the more
the fuller it is, but holds nothing back; exact joins and comparisons follow.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.llm.text import mix, record

SIEVE_BITS = 28
_SHIFT = np.uint32(32 - SIEVE_BITS)


class Sieve:
    """A bitmap in compressed slices, which only the executors unpack."""

    def __init__(self, slices: list[bytes | None]):
        self.slices = slices

    @cached_property
    def bits(self) -> np.ndarray:
        size = (1 << SIEVE_BITS) // 8 // len(self.slices)
        out = np.zeros((len(self.slices), size), np.uint8)
        for row, packed in zip(out, self.slices, strict=True):
            if packed is not None:
                row[:] = np.frombuffer(pa.decompress(packed, size, codec="zstd"), np.uint8)
        return out.ravel()

    def close(self) -> None:
        """Drop the unpacked bits at the end of a task; a Python worker that waits for another one would keep them."""
        self.__dict__.pop("bits", None)


def _short(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(32)).astype(np.uint32)


def passes(sieve: Sieve, hashes: np.ndarray) -> np.ndarray:
    """Which of the 64-bit hashes may be in the sieve."""
    bit = (_short(hashes) >> _SHIFT).astype(np.int64)
    return (sieve.bits[bit >> 3] >> (7 - (bit & 7)).astype(np.uint8)) & 1 == 1


def sieve_of(rows: DataFrame, hashes: Callable[[pa.RecordBatch], list[np.ndarray]], least: int) -> Sieve:
    """The sieve of all hashes that ``hashes`` finds at ``least`` (1 or 2) places in the batches of ``rows``."""
    wanted = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = 1 << max(0, min(16, (wanted - 1).bit_length()))
    per = (1 << SIEVE_BITS) // parts

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("part", pa.int32()), ("once", pa.binary()), ("more", pa.binary())])
        for batch in batches:
            found = hashes(batch)
            if not found:
                continue
            value, count = np.unique(_short(np.concatenate(found)), return_counts=True)
            cut = np.searchsorted((value >> _SHIFT).astype(np.int64), np.arange(parts + 1) * per)
            once, more = [], []
            for a, b in zip(cut[:-1], cut[1:], strict=True):
                once.append(value[a:b][count[a:b] < least].tobytes())
                more.append(value[a:b][count[a:b] >= least].tobytes())
            yield record(schema, np.arange(parts, dtype=np.int32), once, more)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            for part, once, more in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                enough = np.frombuffer(more, np.uint32)
                by.setdefault(part, []).extend([np.frombuffer(once, np.uint32), enough, enough])
        for part, found in by.items():
            value = np.sort(np.concatenate(found))
            bits = np.zeros(per, bool)
            bits[(value[1:][value[1:] == value[:-1]] >> _SHIFT).astype(np.int64) - part * per] = True
            yield record(pa.schema([("part", pa.int32()), ("bits", pa.binary())]), [part], [pa.compress(np.packbits(bits), codec="zstd", asbytes=True)])

    found = rows.mapInArrow(scan, "part int, once binary, more binary").repartition(parts, "part").mapInArrow(merge, "part int, bits binary")
    slices: list[bytes | None] = [None] * parts
    for r in found.collect():  # packed, all slices together hold 2 ** SIEVE_BITS bits at most
        slices[r["part"]] = bytes(r["bits"])
    return Sieve(slices)


def _id_hashes(batch: pa.RecordBatch) -> np.ndarray:
    """Rows without an id get that of a number; exact joins tell them apart."""
    return mix(batch.column("doc_id").cast(pa.int64()).fill_null(0).to_numpy().view(np.uint64))


def _sifted(docs: DataFrame, ids: DataFrame) -> Callable[[bool], DataFrame]:
    sent = docs.sparkSession.sparkContext.broadcast(sieve_of(ids.select("doc_id"), lambda batch: [_id_hashes(batch)], 1))

    def rows(inside: bool) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array(passes(sent.value, _id_hashes(batch)) == inside))
            sent.value.close()

        return docs.mapInArrow(run, docs.schema)

    return rows


def joined(docs: DataFrame, others: DataFrame) -> DataFrame:
    """The rows of ``docs`` with those of ``others`` that have the same doc_id; few texts are shuffled in vain."""
    return _sifted(docs, others)(True).join(others, "doc_id")


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is not in ``ids``; few texts are shuffled."""
    rows = _sifted(docs, ids)
    return rows(False).unionByName(rows(True).join(ids.select("doc_id"), "doc_id", "left_anti").select(docs.columns))
