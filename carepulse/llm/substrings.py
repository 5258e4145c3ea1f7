"""Repeated word passages, found by super-k-mer partitioning.

Consecutive word windows with one minimiser travel as one packed string to its
bucket. There the windows are sorted, and equal neighbours are repeated windows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from carepulse.llm.repeats import Windows, joined_spans, repeated_spans
from carepulse.llm.text import SPACED, mix, powers, read_table, record, text_bytes, words_of

WINDOW = 35
_STEP = np.uint64(0xD6E8FEB86659FD93)
_BACK = np.uint64(pow(0xD6E8FEB86659FD93, -1, 1 << 64))


def _window_keys(strings: list[bytes], size: int) -> np.ndarray:
    """A 64-bit key for every window of ``size`` words in each string."""
    data, offsets = text_bytes(pa.array(strings, pa.binary()))
    words = words_of(data, offsets, SPACED)
    run = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.key * powers(_STEP, len(words.key)), dtype=np.uint64)])
    keys = mix((run[size:] - run[:-size]) * powers(_BACK, len(run) - size))
    inside = np.ones(len(keys), bool)
    for end in words.first[1:-1].tolist():
        inside[max(0, end - size + 1): end] = False
    return keys[inside]


def word_windows(size: int = WINDOW) -> Windows:
    return Windows("words", size, 8, _window_keys)


def remove_repeated_words(docs: DataFrame, size: int = WINDOW, keep_first: bool = False) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) without the words in repeated windows.

    Returns doc_id, n_words, n_removed, kept (the other words, joined by one space)
    and kept_sha256. A null text has no words. Rows with the same doc_id count as
    one document, and each is returned.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string()), ("kept_sha256", pa.string())])
        for batch in batches:
            rows = []
            for doc, text, spans in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.large_binary()).to_pylist(), batch.column("spans").to_pylist(), strict=True):
                words = (text or b"").split()
                n = len(words)
                for a, b in zip(reversed(spans[::2]), reversed(spans[1::2]), strict=True) if spans else ():
                    del words[a:b]
                kept = b" ".join(words)
                rows.append((doc, n, n - len(words), kept.decode("utf-8"), hashlib.sha256(kept).hexdigest()))
            yield record(schema, *(zip(*rows, strict=True) if rows else [[]] * 5))

    return joined_spans(docs, repeated_spans(docs, word_windows(size), keep_first)).mapInArrow(
        run, "doc_id long, n_words long, n_removed long, kept string, kept_sha256 string")


def documents_without_repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's words less those of passages that stand elsewhere too."""
    return remove_repeated_words(read_table(spark, data_dir, "documents")).select("doc_id", "n_words", "n_removed", "kept_sha256")
