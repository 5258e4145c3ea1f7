"""Fingerprints of texts that notice how much was edited, and where.

A text's k-mers are all its runs of 8 bytes, the second occurrence of one being another k-mer
than the first. Each position of a fingerprint has an order of all k-mers of its own. It
takes the least two of a text, in the order in which they stand there, and keeps a hash
of that pair. So the share of positions in which two fingerprints agree falls with each
inserted, dropped or changed character, and also when passages change places.

The orders come from one hash: k-mers lie on a circle, and each position starts to
count at a point of its own. A text is thus sorted once for all positions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm.sorted_runs import regular_cuts, segment_of
from carepulse.llm.text import SEED, mix, read_table, record

K, POSITIONS = 8, 128
_STARTS = np.random.default_rng(SEED).integers(0, 1 << 64, POSITIONS, np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _sorted_places(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes in ascending order, without the low bits that hold their places instead, and these."""
    bits = np.uint64(max(24, len(hashes).bit_length()))
    both = np.sort((hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64))
    return both, (both & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)


def fingerprint(text: str) -> np.ndarray:
    """16 bits for each position; zeros for an empty text. A text shorter than a k-mer is one."""
    data = text.encode()
    if not data:
        return np.zeros(POSITIONS, np.uint16)
    data = data.ljust(K, b"\0")
    kmers = mix(np.ndarray(len(data) - K + 1, "<u8", data, strides=(1,)) + _ODD)
    both, place = _sorted_places(kmers)
    found = kmers[place]
    new = np.concatenate([[True], found[1:] != found[:-1]])
    if not new.all():
        index = np.arange(len(found))
        times = index - np.maximum.accumulate(np.where(new, index, 0))
        kmers[place] = np.where(times > 0, mix(found + times.astype(np.uint64) * _ODD), found)
        both, place = _sorted_places(kmers)
    at = np.searchsorted(both, _STARTS)
    pair = np.sort(np.stack([place[at % len(place)], place[(at + 1) % len(place)]]), axis=0)
    return (mix(kmers[pair[0]] * _ODD + kmers[pair[1]]) >> np.uint64(48)).astype(np.uint16)


def as_text(print_: np.ndarray) -> str:
    return print_.astype(">u2").tobytes().hex()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    return float((a == b).mean())


def _with_next(docs: DataFrame) -> DataFrame:
    """Partitions of consecutive documents by descending doc_id, sorted.

    Each partition ends with the document that follows its last one, marked ``ahead``.
    After the very last comes the first. Documents without an id come last; of rows with
    one id, the lesser text comes first.
    """
    segments = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The complement of a number descends as the number ascends.
    place = F.coalesce(F.bitwise_not(F.col("doc_id").cast("long")), F.lit((1 << 63) - 1)).alias("a")
    places = docs.select(place, F.lit(0).cast("long").alias("b"))
    first = places.agg(F.min("a")).first()[0]
    cuts = regular_cuts(places, segments)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("segment", pa.int32()), ("ahead", pa.bool_()), ("a", pa.int64()), ("doc_id", pa.int64()), ("text", pa.string())])
        for batch in batches:
            a = batch.column("a").to_numpy()
            segment = segment_of(a, np.zeros(len(a), np.int64), cuts)
            start = np.flatnonzero((a == first) | np.isin(a, cuts[:, 0]))
            before = np.where(a[start] == first, len(cuts), segment[start] - 1)
            rows = batch.take(pa.array(np.concatenate([np.arange(len(a)), start])))
            yield record(schema, np.concatenate([segment, before]).astype(np.int32), np.repeat([False, True], [len(a), len(start)]), *rows.columns)

    rows = docs.select(place, F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return (rows.mapInArrow(deal, "segment int, ahead boolean, a long, doc_id long, text string")
            .repartitionById(segments, "segment").sortWithinPartitions("segment", "ahead", "a", "text"))


def edited(text: str, other: str) -> str:
    """``text`` with its second half replaced by as much of ``other``'s beginning, or all of it."""
    half = len(text) // 2
    return text[: len(text) - half] + other[:half]


def fingerprints(docs: DataFrame) -> DataFrame:
    """The fingerprint of every row of ``docs`` (doc_id, text), compared with those of two other texts.

    These are the next document by descending doc_id, and the document's own text with
    the second half replaced by that one's beginning. Null texts count as empty. Repeated
    rows are documents of their own. A single document is its own next one.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
                            ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())])
        waiting = None
        for batch in batches:
            out = []
            for ahead, doc, text in zip(*(batch.column(c).to_pylist() for c in ("ahead", "doc_id", "text")), strict=True):
                if ahead and waiting is None:
                    continue
                own = fingerprint(text)
                if waiting is not None:
                    last, before, its = waiting
                    changed = edited(before, text)
                    print_ = fingerprint(changed)
                    out.append((last, len(before), hashlib.sha256(changed.encode()).hexdigest(), as_text(its), as_text(print_), likeness(its, print_), likeness(its, own)))
                waiting = None if ahead else (doc, text, own)
            if out:
                yield record(schema, *zip(*out, strict=True))

    return _with_next(docs).mapInArrow(compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents' fingerprints, and how far they change with an edited half."""
    return fingerprints(read_table(spark, data_dir, "documents"))
