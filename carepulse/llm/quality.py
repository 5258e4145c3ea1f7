"""Quality scores from random Fourier features of document statistics.

Every text gives a row of statistics: shares of character kinds, lengths,
repetition of words, word pairs and lines. Cosines of random projections of them
approximate a Gaussian kernel, on which a ridge regression predicts the label.
Its normal equations are sums over rows, so Spark adds them up from all labelled
rows. They are kept apart by fold: each fold's rows are scored by a fit on the
other folds, and isotonic regression on those scores turns scores into shares of
good documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm.languages import id_share
from carepulse.llm.scratch import stored
from carepulse.llm.text import SPACED_LOWER, mix, pieces, read_table, record, text_bytes, words_of

FOURIER, FOLDS, RIDGE, SEED = 128, 3, 1e-3, 11
BINS = 2000
_KINDS = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n\r", b".,;:'\"?-()", b"!",
          b"|", b"#$%&*+/<=>@[\\]^_`{}~\t", bytes(range(128, 256))]
_KIND = np.full(256, len(_KINDS))
for _i, _k in enumerate(_KINDS):
    _KIND[list(_k)] = _i
WIDTH = len(_KINDS) + 9


def _distinct(keys: np.ndarray) -> float:
    return len(np.unique(keys)) / len(keys) if len(keys) else 1.0


def statistics(text: np.ndarray, keys: np.ndarray, lengths: np.ndarray) -> list[float]:
    """The statistics of one text from its bytes, word keys and word lengths."""
    kinds = np.bincount(_KIND[text], minlength=len(_KINDS) + 1)[: len(_KINDS)] / max(1, len(text))
    breaks = np.flatnonzero(text == 10)
    lines = np.diff(np.concatenate([[-1], breaks, [len(text)]]))
    n = len(keys)
    same = float((keys[1:] == keys[:-1]).mean()) if n > 1 else 0.0
    most = float(np.unique(keys, return_counts=True)[1].max() / n) if n else 0.0
    return [*np.sqrt(kinds), np.log1p(len(text)) / 10, np.log1p(n) / 8, float(lengths.mean()) / 10 if n else 0.0,
            float(lengths.std()) / 10 if n else 0.0, _distinct(keys), _distinct(mix(keys[1:] + mix(keys[:-1]))), same, most,
            np.log1p(lines.mean()) / 8]


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("doc_id", pa.int64()), ("stats", pa.list_(pa.float32()))])
    for batch in batches:
        rows = []
        for i, j in pieces(batch):
            data, offsets = text_bytes(batch.column("text").slice(i, j - i))
            words = words_of(data, offsets, SPACED_LOWER)
            for k in range(j - i):
                own = slice(words.first[k], words.first[k + 1])
                rows.append(statistics(data[offsets[k]: offsets[k + 1]], words.key[own], words.end[own] - words.start[own]))
        yield record(schema, batch.column("doc_id"), rows)


def document_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, stats) for every row of ``docs`` (doc_id, text); a null text counts as empty."""
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_measure, "doc_id long, stats array<float>")


@dataclass
class QualityModel:
    """Centre and scale of the statistics, ridge weights, and the isotonic steps."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    steps: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        rng = np.random.default_rng(SEED)
        x = np.clip((stats - self.centre) / self.scale, -6, 6)
        turn, phase = rng.normal(size=(WIDTH, FOURIER)) / np.sqrt(WIDTH), rng.uniform(0, 2 * np.pi, FOURIER)
        return np.hstack([np.ones((len(x), 1)), x / 6, np.cos(x @ turn + phase) * np.sqrt(2 / FOURIER)])

    def share(self, raw: np.ndarray) -> np.ndarray:
        return self.steps[_bin(raw)]


def _bin(raw: np.ndarray) -> np.ndarray:
    """Raw scores from -0.5 to 1.5 in equal bins; others go to the outer ones."""
    return np.clip(((raw + 0.5) / 2 * BINS).astype(np.int64), 0, BINS - 1)


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("stats").flatten().to_numpy(zero_copy_only=False).reshape(-1, WIDTH).astype(np.float64)


def _isotonic(total: np.ndarray, good: np.ndarray) -> np.ndarray:
    """The non-decreasing shares nearest to good / total, weighted by total; bins without rows take their left neighbour's."""
    blocks: list[list[float]] = []
    for i in np.flatnonzero(total):
        blocks.append([good[i], total[i], i])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            g, n, _ = blocks.pop()
            blocks[-1][0] += g
            blocks[-1][1] += n
    steps = np.zeros(len(total))
    for g, n, i in blocks:
        steps[int(i):] = g / n
    if blocks:
        steps[: int(blocks[0][2])] = blocks[0][0] / blocks[0][1]
    return steps


def fit_quality(rows: DataFrame) -> QualityModel:
    """A model from all ``rows`` (doc_id, stats, label 0 or 1).

    Only sums reach the driver: one matrix for each fold and a row for each bin of
    scores. Without rows, every document gets the score 0.5.
    """
    each = rows.select(F.posexplode("stats").alias("k", "v")).groupBy("k").agg(F.avg("v").alias("m"), F.stddev_pop("v").alias("s")).collect()
    model = QualityModel(np.zeros(WIDTH), np.ones(WIDTH), np.zeros(1 + WIDTH + FOURIER), np.full(BINS, 0.5))
    if not each:
        return model
    for r in each:
        model.centre[r["k"]], model.scale[r["k"]] = r["m"], max(r["s"], 1e-3)
    folded = rows.select("doc_id", "stats", F.col("label").cast("double").alias("label"), F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)).cast("int").alias("fold"))
    size = len(model.weights) + 1

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((FOLDS, size, size))
        for batch in batches:
            x = np.hstack([model.features(_matrix(batch)), batch.column("label").to_numpy()[:, None]])
            fold = batch.column("fold").to_numpy()
            for f in range(FOLDS):
                sums[f] += x[fold == f].T @ x[fold == f]
        schema = pa.schema([("k", pa.int32()), ("v", pa.float64())])
        yield record(schema, np.arange(sums.size, dtype=np.int32), sums.ravel())

    sums = np.zeros(FOLDS * size * size)
    for r in folded.mapInArrow(add_up, "k int, v double").groupBy("k").agg(F.sum("v").alias("v")).toLocalIterator():
        sums[r["k"]] = r["v"]
    sums = sums.reshape(FOLDS, size, size)

    def solve(gram: np.ndarray) -> np.ndarray:
        penalty = RIDGE * max(1.0, gram[0, 0]) ** 0.5 * np.eye(size - 1)
        penalty[0, 0] = 1e-9
        return np.linalg.solve(gram[:-1, :-1] + penalty, gram[:-1, -1])

    parts = np.stack([solve(sums.sum(axis=0) - sums[f]) if (sums.sum(axis=0) - sums[f])[0, 0] else np.zeros(size - 1) for f in range(FOLDS)])

    def held_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("bin", pa.int32()), ("label", pa.float64())])
        for batch in batches:
            raw = (model.features(_matrix(batch)) * parts[batch.column("fold").to_numpy()]).sum(axis=1)
            yield record(schema, _bin(raw).astype(np.int32), batch.column("label"))

    total, good = np.zeros(BINS), np.zeros(BINS)
    for r in folded.mapInArrow(held_out, "bin int, label double").groupBy("bin").agg(F.count("*").alias("n"), F.sum("label").alias("g")).collect():
        total[r["bin"]], good[r["bin"]] = r["n"], r["g"]
    model.weights, model.steps = solve(sums.sum(axis=0)), _isotonic(total, good)
    return model


def score_quality(stats: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score) for every row of ``stats`` (doc_id, stats); 0 to 1, higher for better texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("doc_id", pa.int64()), ("score", pa.float64())])
        for batch in batches:
            yield record(schema, batch.column("doc_id"), model.share(model.features(_matrix(batch)) @ model.weights))

    return stats.select("doc_id", "stats").mapInArrow(run, "doc_id long, score double")


def document_quality(spark: SparkSession, data_dir: str, least: float = 0.3) -> DataFrame:
    """The quality of every document, learned from the labels of four fifths of them.

    Returns doc_id, held_out (true for the fifth whose labels are never seen),
    score, and predicted (1 from the score ``least`` on, else 0).
    """
    stats = stored(document_statistics(read_table(spark, data_dir, "documents")), "statistics")
    labels = read_table(spark, data_dir, "labels").where("quality is not null").select("doc_id", F.col("quality").alias("label"))
    seen = stored(stats.where(id_share(5) != 0).join(labels.where(id_share(5) != 0), "doc_id"), "labelled")
    return score_quality(stats, fit_quality(seen)).select(
        "doc_id", (id_share(5) == 0).alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))
