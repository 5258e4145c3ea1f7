"""Drawing the documents that resemble a target corpus most.

Words and pairs of words are counted in buckets, over all documents and over all target
texts. A bucket's gain tells how much more frequent it is in the target. A document's
weight is the mean gain of its features. Adding random noise of the right kind to the
weights and taking the highest sums draws documents without replacement, each with a
chance in proportion to the exponential of its weight.

The sums are ranked by regular sampling: tasks sort runs of them, evenly spaced samples of all
runs cut them into segments, segments are merged on their own, and the lengths of
those before give every row its exact rank.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepulse.llm.scratch import stored
from carepulse.llm.sorted_runs import regular_cuts, segment_of
from carepulse.llm.text import PLAIN_LOWER, edges, pieces, read_table, record, text_bytes

BUCKETS, SEED, PERCENT, LEAST_WORDS = 10_000, 7, 25, 20
LONG = 64  # bytes of words that are hashed one by one
_ALL = np.uint32(0xFFFFFFFF)
#: How one byte changes a CRC-32, taken from those of single bytes.
_STEP = np.array([zlib.crc32(bytes([i ^ 255])) ^ 0xFF000000 for i in range(256)], np.uint32)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def crc32_of(data: np.ndarray, start: np.ndarray, end: np.ndarray, before: np.ndarray) -> np.ndarray:
    """The CRC-32 of each byte range, continued from that of what stands ``before`` it."""
    size = end - start
    order = np.argsort(-size, kind="stable")
    crc, at, size = before[order] ^ _ALL, start[order], size[order]
    long = int((size > LONG).sum())
    for i in range(long):
        crc[i] = zlib.crc32(data[at[i]: at[i] + size[i]].tobytes(), int(crc[i] ^ _ALL)) ^ 0xFFFFFFFF
    for k in range(int(size[long]) if long < len(size) else 0):
        n = int(np.searchsorted(-size, -k, "left"))  # ranges longer than k
        now = crc[long:n]
        crc[long:n] = _STEP[(now ^ data[at[long:n] + k]) & 255] ^ (now >> 8)
    out = np.empty_like(crc)
    out[order] = crc ^ _ALL
    return out


def feature_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's first word number, each word's bucket, and that of the pair it begins; -1 at a text's last word."""
    data, offsets = text_bytes(texts)
    start, end = edges(PLAIN_LOWER.keep[data], offsets)
    first = np.searchsorted(start, offsets)
    data = _LOWER[data]
    words = crc32_of(data, start, end, np.zeros(len(start), np.uint32))
    pairs = np.full(len(start), -1, np.int64)
    if len(start) > 1:
        now = words[:-1] ^ _ALL
        pairs[:-1] = crc32_of(data, start[1:], end[1:], _STEP[(now ^ 32) & 255] ^ (now >> 8) ^ _ALL) % BUCKETS
        pairs[first[1:][first[1:] > 0] - 1] = -1
    return first, words.astype(np.int64) % BUCKETS, pairs


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """How many features of all texts fall in each bucket. Only these counts reach the driver."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS + 1, np.int64)
        for batch in batches:
            for i, j in pieces(batch):
                _, words, pairs = feature_buckets(batch.column("text").slice(i, j - i))
                total += np.bincount(words, minlength=BUCKETS + 1) + np.bincount(np.where(pairs < 0, BUCKETS, pairs), minlength=BUCKETS + 1)
        at = np.flatnonzero(total[:BUCKETS])
        yield record(pa.schema([("bucket", pa.int64()), ("n", pa.int64())]), at, total[at])

    out = np.zeros(BUCKETS, np.int64)
    for r in docs.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[r["bucket"]] = r["n"]
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much more frequent each bucket is in the target, rounded down."""
    a, b = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1) * a / ((s + 1) * b))) for s, t in zip(source.tolist(), target.tolist(), strict=True)], np.int64)


def importance(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """doc_id, n_words, n_features and weight, the mean gain rounded down, of every row of ``docs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(c, pa.int64()) for c in ("doc_id", "n_words", "n_features", "weight")])
        by = np.append(gains, 0)
        for batch in batches:
            for i, j in pieces(batch):
                first, words, pairs = feature_buckets(batch.column("text").slice(i, j - i))
                total = np.concatenate([[0], np.cumsum(by[words] + by[pairs])])
                n_words = np.diff(first)
                n = n_words + np.maximum(n_words - 1, 0)
                yield record(schema, batch.column("doc_id").slice(i, j - i), n_words, n, np.diff(total[first]) // np.maximum(n, 1))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")


def noise(seed: int) -> F.Column:
    """A document's random number, always the same for one seed and doc_id."""
    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))


def highest(scored: DataFrame, may: F.Column, percent: int) -> DataFrame:
    """``scored`` (doc_id, score, ...) with the rank of its highest scores, ``percent`` of the rows that ``may`` be drawn."""
    segments = 4 * int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = scored.withColumn("a", F.when(may, -F.col("score"))).withColumn("b", F.col("doc_id"))
    cuts = regular_cuts(rows.where("a is not null").select("a", "b"), segments)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (batch.column(c).fill_null(0).to_numpy() for c in ("a", "b"))
            none = batch.column("a").is_null().to_numpy(zero_copy_only=False)
            yield batch.append_column("segment", pa.array(segment_of(a, b, cuts), pa.int64(), mask=none))

    fields = ", ".join(f"{c} long" for c in rows.columns)
    placed = stored(rows.mapInArrow(place, f"{fields}, segment long"), "segments")
    sizes = {r["segment"]: r["count"] for r in placed.where("segment is not null").groupBy("segment").count().collect()}
    drawn, before, starts = percent * sum(sizes.values()) // 100, 0, []
    for segment in sorted(sizes):
        if before < drawn:
            starts.append((segment, before))
        before += sizes[segment]
    starts = scored.sparkSession.createDataFrame(starts, "segment long, before long")
    rank = F.col("before") + F.row_number().over(Window.partitionBy("segment").orderBy("a", "b"))
    ranked = placed.join(starts, "segment").withColumn("rank", rank).withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    rest = placed.join(starts, "segment", "left_anti").withColumn("rank", F.lit(None).cast("long"))
    return ranked.select(*scored.columns, "rank").unionByName(rest.select(*scored.columns, "rank"))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """Draw ``percent`` of the ``docs`` (doc_id, text) that have ``least_words``, by likeness to the texts of ``target``.

    Returns every document's doc_id, n_features, weight, score and rank, null if it isn't
    drawn. Null texts have no words. Without features the weight is 0. Repeated rows are
    documents of their own. Those without doc_id have no score and are never drawn.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    scored = stored(importance(docs, gains).withColumn("score", F.col("weight") + noise(seed)), "weights")
    return highest(scored, F.col("score").isNotNull() & (F.col("n_words") >= least_words), percent).select("doc_id", "n_features", "weight", "score", "rank")


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the documents, drawn by their likeness to the benchmark items."""
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
