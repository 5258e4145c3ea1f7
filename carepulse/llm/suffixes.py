"""Repeated byte strings, found in suffix order.

Texts are dealt out by minimisers, so that equal strings meet in one bucket. There,
stretches with a hash that occurs again are put in suffix order, by as many bytes as
a string has to have. Positions that agree on all those bytes have one rank, and from
the second on they are later copies.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm.repeats import Windows, joined_spans, repeated_spans, window_hashes
from carepulse.llm.text import edges, read_table, record

LENGTH = 200


def _ranked(keys: np.ndarray) -> np.ndarray:
    order = np.argsort(keys)
    new = np.concatenate([[0], keys[order[1:]] != keys[order[:-1]]])
    out = np.empty(len(keys), np.uint64)
    out[order] = np.cumsum(new).astype(np.uint64)
    return out


def suffix_ranks(strings: list[bytes], size: int) -> np.ndarray:
    """Each position's rank in suffix order by its first ``size`` bytes, where so many follow in its string.

    Equal strings have equal hashes, so only stretches with a hash that occurs again
    are put in order. All other positions differ from each other and follow at the end.
    """
    raw = b"".join(strings)
    inside, end = np.ones(len(raw) - size + 1, bool), 0
    for s in strings:
        end += len(s)
        inside[end - size + 1: end] = False
    hashes = window_hashes(np.frombuffer(raw, np.uint8), size)
    found = np.sort(hashes[inside])
    twice = np.unique(found[1:][found[1:] == found[:-1]])
    again = inside.copy()
    again[inside] = twice[np.minimum(np.searchsorted(twice, hashes[inside]), len(twice) - 1)] == hashes[inside] if len(twice) else False
    begin, end = edges(again, np.array([0, len(again)]))
    rank = np.arange(len(raw), len(raw) + len(again), dtype=np.uint64)
    if len(begin):
        rank[again] = _suffix_order([raw[i: j + size - 1] for i, j in zip(begin.tolist(), end.tolist(), strict=True)], size)
    return rank[inside]


def _suffix_order(strings: list[bytes], size: int) -> np.ndarray:
    """The ranks by prefix doubling: those by 2n bytes come from pairs of ranks by n bytes."""
    text = np.frombuffer(b"".join(strings) + bytes(size), np.uint8)
    rank, width = text.astype(np.uint64), 1
    while width < 8 and 2 * width <= size:
        rank, width = rank[:-width] << np.uint64(8 * width) | rank[width:], 2 * width
    rank = _ranked(rank)
    while width < size:
        step = min(width, size - width)
        rank = _ranked(rank[:-step] << np.uint64(32) | rank[step:])
        width += step
    inside, end = np.ones(len(text) - size, bool), 0
    for s in strings:
        end += len(s)
        inside[end - size + 1: end] = False
    return rank[: len(inside)][inside]


def byte_windows(length: int = LENGTH) -> Windows:
    return Windows("bytes", length, 64 if length >= 128 else 1 << max(0, (length // 2).bit_length() - 1), suffix_ranks)


def cut_out(text: bytes, spans: list[int] | None, whole_characters: bool) -> tuple[bytes, int]:
    """A text without the given spans, and their number; on request without cutting characters apart."""
    parts, at = [], 0
    inner = lambda i: whole_characters and i < len(text) and text[i] & 0xC0 == 0x80
    for a, b in zip(spans[::2], spans[1::2], strict=True) if spans is not None else ():
        while inner(a):
            a += 1
        while inner(b):
            b -= 1
        parts.append(text[at:a])
        at = b
    return b"".join([*parts, text[at:]]), len(parts)


def without_later_copies(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` (doc_id, text and any columns) with only the first copy of strings of ``length`` bytes.

    Characters stay whole. Rows of which nothing is left go; rows that had no text stay.
    """
    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([t if s is None else cut_out(t.encode(), s, True)[0].decode() for t, s in zip(texts, spans, strict=True)], dtype=object)

    later = "_" + "_".join(docs.columns)  # a name that no column has
    spans = repeated_spans(docs, byte_windows(length), True).select("doc_id", F.col("spans").alias(later))
    rows = docs.join(spans, "doc_id", "left").withColumn("text", cut("text", F.col(f"`{later}`")))
    return rows.where(F.col(f"`{later}`").isNull() | (F.col("text") != "")).select(docs.columns)


def remove_repeated_bytes(docs: DataFrame, length: int = LENGTH, keep_first: bool = True, whole_characters: bool = True) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) without strings of ``length`` bytes that stand elsewhere too.

    With ``keep_first`` the first copy stays, by doc_id and then by position. With
    ``whole_characters`` a character that a string covers in part stays. Returns
    doc_id, n_bytes, n_removed, n_spans, kept (null unless ``whole_characters``)
    and kept_sha256. A null text counts as empty. Rows with the same doc_id count
    as one document, and each is returned.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.string()), ("kept_sha256", pa.string())])
        for batch in batches:
            rows = []
            for doc, text, spans in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.large_binary()).to_pylist(), batch.column("spans").to_pylist(), strict=True):
                text = text or b""
                kept, n = cut_out(text, spans, whole_characters)
                rows.append((doc, len(text), len(text) - len(kept), n, kept.decode("utf-8") if whole_characters else None, hashlib.sha256(kept).hexdigest()))
            yield record(schema, *(zip(*rows, strict=True) if rows else [[]] * 6))

    return joined_spans(docs, repeated_spans(docs, byte_windows(length), keep_first)).mapInArrow(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept string, kept_sha256 string")


def documents_without_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's bytes less those of strings that stand elsewhere too, all copies removed."""
    return remove_repeated_bytes(read_table(spark, data_dir, "documents"), keep_first=False, whole_characters=False).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
