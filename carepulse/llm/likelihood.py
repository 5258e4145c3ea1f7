"""Fluency scores from a bidirectional language model.

The model predicts each word from the words on both sides of it, the word itself
masked. A document's score is the sum of these conditional log-probabilities, its
pseudo-likelihood. A small network gives the probability of a word's class from the
embeddings of its neighbours; the word's share of its class comes from word counts
over the whole corpus. Classes hold words of similar frequency. Frequent words have an
embedding of their own, and there are the more of them the larger the corpus is. Rarer
words fall in further classes by hash; their counts stay in a table that is joined to
the scored words.

Learners train on their own share of all texts, and their weights are averaged after
each round.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import deepcopy
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm.scratch import stored
from carepulse.llm.text import SPACED_LOWER, pieces, read_table, record, text_bytes, words_of

VOCABULARY, CLASSES = 8192, 96  # frequent words and their classes, at least
GROWTH = 8  # frequent words for each root of the number of words in the corpus
WIDTH, HIDDEN, REACH = 16, 32, 2
LEARNERS, SHARE = 12, 4_000_000  # learners at least, and words a learner beyond that
ROUNDS, STEP, MINI = 2, 0.05, 2048
SLICE = 1 << 18  # weights averaged at once
_SLICES = pa.schema([("part", pa.int32()), ("n", pa.int64()), ("weights", pa.binary())])


def _word_keys(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for i, j in pieces(batch):
        words = words_of(*text_bytes(batch.column("text").slice(i, j - i)), SPACED_LOWER)
        yield i, words.key, words.first


class Vocabulary:
    """Frequent words by key, with their class and log-share of it; rarer ones fall in hashed classes."""

    def __init__(self, key: np.ndarray, n: np.ndarray, classes: int, rare: np.ndarray):
        root = np.cumsum(np.sqrt(n))
        group = np.minimum((root / max(1.0, root[-1] if len(root) else 0) * classes).astype(np.int64), classes - 1)
        total = np.bincount(group, n, classes)
        order = np.argsort(key)
        self.words = int(n.sum() + rare.sum())
        self.classes, self.key, self.group, self.share = classes, key[order], group[order], np.log(n / total[group])[order]
        #: Less the logarithm of its count, a rarer word's log-share of its class.
        self.rare = -np.log(np.maximum(rare, 1.0))

    def look_up(self, key: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Each word's row in the embeddings, class, and log-share of the class, and whether its count is still to be added."""
        bucket = (key & np.uint64(0xFFFF)).astype(np.int64) % len(self.rare)
        if not len(self.key):
            return bucket, self.classes + bucket, self.rare[bucket], np.ones(len(key), bool)
        at = np.minimum(np.searchsorted(self.key, key), len(self.key) - 1)
        known = self.key[at] == key
        return (np.where(known, at + len(self.rare), bucket), np.where(known, self.group[at], self.classes + bucket),
                np.where(known, self.share[at], self.rare[bucket]), ~known)


class CorpusWords(NamedTuple):
    """The frequent words, and a table (word, n) with the counts of all others."""

    frequent: Vocabulary
    others: DataFrame


def corpus_vocabulary(docs: DataFrame) -> CorpusWords:
    """Counts of all words of all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [key for _, key, _ in _word_keys(batch)]
            if found:
                key, n = np.unique(np.concatenate(found), return_counts=True)
                yield record(pa.schema([("word", pa.int64()), ("n", pa.int64())]), key.view(np.int64), n)

    counts = stored(docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "words")
    size = max(VOCABULARY, GROWTH * isqrt(counts.agg(F.sum("n")).first()[0] or 0))
    top = counts.orderBy(F.desc("n"), "word").limit(size).toPandas()
    classes = round(CLASSES * (size / VOCABULARY) ** (1 / 3))
    rare = np.zeros(max(1, classes // 6))
    others = counts.limit(0)
    if len(top) == size:
        n, word = (int(top[c].iloc[-1]) for c in ("n", "word"))
        others = counts.where((F.col("n") < n) | ((F.col("n") == n) & (F.col("word") > word)))
        for r in others.groupBy((F.col("word").bitwiseAND(F.lit(0xFFFF)) % len(rare)).alias("b")).agg(F.sum("n").alias("n")).collect():
            rare[r["b"]] = r["n"]
    return CorpusWords(Vocabulary(top["word"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(float), classes, rare), others)


class Network:
    """Neighbours' embeddings, one hidden layer, and a distribution over classes."""

    def __init__(self, words: Vocabulary, seed: int = 3):
        rng = np.random.default_rng(seed)
        out, sides = words.classes + len(words.rare), 2 * REACH * WIDTH
        #: The last row stands for a place before the first or after the last word.
        self.embed = rng.normal(0, 0.3, (len(words.key) + len(words.rare) + 1, WIDTH)).astype(np.float32)
        self.inner = rng.normal(0, sides ** -0.5, (sides, HIDDEN)).astype(np.float32)
        self.outer = np.zeros((HIDDEN, out), np.float32)
        self.bias = np.zeros(out, np.float32)

    NAMES = ("embed", "inner", "outer", "bias")

    def weights(self) -> np.ndarray:
        return np.concatenate([getattr(self, x).ravel() for x in self.NAMES])

    def set_weights(self, weights: np.ndarray) -> None:
        at = 0
        for x in self.NAMES:
            old = getattr(self, x)
            setattr(self, x, weights[at: at + old.size].reshape(old.shape).copy())
            at += old.size

    def forward(self, sides: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        x = self.embed[sides].reshape(len(sides), -1)
        h = np.tanh(x @ self.inner)
        z = h @ self.outer + self.bias
        z -= z.max(axis=1, keepdims=True)
        return x, h, z

    def log_class(self, sides: np.ndarray, group: np.ndarray) -> np.ndarray:
        _, _, z = self.forward(sides)
        return z[np.arange(len(z)), group] - np.log(np.exp(z).sum(axis=1))

    def learn(self, sides: np.ndarray, group: np.ndarray) -> None:
        x, h, z = self.forward(sides)
        p = np.exp(z)
        p /= p.sum(axis=1, keepdims=True)
        p[np.arange(len(p)), group] -= 1
        back = (p @ self.outer.T) * (1 - h * h)
        step = np.float32(STEP / len(p) ** 0.5)
        to_words = (back @ self.inner.T).reshape(-1, WIDTH)
        self.outer -= step * (h.T @ p)
        self.bias -= step * p.sum(axis=0)
        self.inner -= step * (x.T @ back)
        order = np.argsort(sides, axis=None)
        row = sides.ravel()[order]
        first = np.flatnonzero(np.concatenate([[True], row[1:] != row[:-1]]))
        self.embed[row[first]] -= step * np.add.reduceat(to_words[order], first, axis=0)


def neighbours(row: np.ndarray, first: np.ndarray, outside: int) -> np.ndarray:
    """The embedding rows on both sides of each word, within its text; ``outside`` where there is no word."""
    out = np.full((len(row), 2 * REACH), outside, np.int64)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    for d in range(1, REACH + 1):
        same = np.flatnonzero(text[d:] == text[:-d])
        out[same + d, d - 1] = row[same]
        out[same, REACH + d - 1] = row[same + d]
    return out


def train(docs: DataFrame, words: CorpusWords) -> Network:
    """A network trained on all texts, by tasks that each take a share of them and whose weights are averaged."""
    spark, net = docs.sparkSession, Network(words.frequent)
    texts = docs.select("text").coalesce(max(LEARNERS, words.frequent.words // SHARE))
    for k in range(ROUNDS):
        sent = spark.sparkContext.broadcast((net, words.frequent))

        def learn(batches: Iterator[pa.RecordBatch], sent=sent, k=k) -> Iterator[pa.RecordBatch]:
            own, vocabulary = sent.value
            own, n, rng = deepcopy(own), 0, np.random.default_rng(k)
            for batch in batches:
                for _, key, first in _word_keys(batch):
                    row, group, _, _ = vocabulary.look_up(key)
                    sides, order = neighbours(row, first, len(own.embed) - 1), rng.permutation(len(row))
                    for i in range(0, len(order), MINI):
                        own.learn(sides[order[i: i + MINI]], group[order[i: i + MINI]])
                    n += len(row)
            if n:
                weights = own.weights()
                for part, i in enumerate(range(0, len(weights), SLICE)):
                    yield record(_SLICES, [part], [n], [weights[i: i + SLICE].tobytes()])

        def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums: dict[int, tuple[int, np.ndarray]] = {}
            for batch in batches:
                for part, n, weights in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    before = sums.get(part, (0, 0.0))
                    sums[part] = before[0] + n, before[1] + n * np.frombuffer(weights, np.float32).astype(float)
            for part, (n, weights) in sums.items():
                yield record(_SLICES, [part], [n], [(weights / n).astype(np.float32).tobytes()])

        slices = "part int, n long, weights binary"
        found = texts.mapInArrow(learn, slices).repartition("part").mapInArrow(average, slices).collect()  # one network in all
        if found:
            net = deepcopy(net)
            net.set_weights(np.concatenate([np.frombuffer(r["weights"], np.float32) for r in sorted(found, key=lambda r: r["part"])]))
    return net


def score_likelihood(docs: DataFrame, words: CorpusWords, net: Network) -> DataFrame:
    """The pseudo-likelihood of every row of ``docs`` (doc_id, text).

    Returns doc_id, n_words, log_likelihood (sum over all words, natural logarithm)
    and mean_log_likelihood. Null texts and texts without words have 0 and null.
    """
    sent = docs.sparkSession.sparkContext.broadcast((words.frequent, net))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A line for each row, and one for each of its words whose count is still to be added."""
        schema = pa.schema([("row", pa.int64()), ("word", pa.int64()), ("doc_id", pa.int64()), ("n_words", pa.int64()), ("log", pa.float64())])
        vocabulary, own = sent.value
        at = TaskContext.get().partitionId() << 36
        for batch in batches:
            for i, key, first in _word_keys(batch):
                place, group, share, rare = vocabulary.look_up(key)
                sides, log = neighbours(place, first, len(own.embed) - 1), share.copy()
                for j in range(0, len(place), 4096):
                    log[j: j + 4096] += own.log_class(sides[j: j + 4096], group[j: j + 4096])
                upto = np.concatenate([[0.0], np.cumsum(log)])
                rows = at + i + np.arange(len(first) - 1)
                yield record(schema, rows, rows, batch.column("doc_id").slice(i, len(rows)), np.diff(first), upto[first[1:]] - upto[first[:-1]])
                if rare.any():
                    none = pa.nulls(int(rare.sum()), pa.int64())
                    yield record(schema, np.repeat(rows, np.diff(first))[rare], key[rare].view(np.int64), none, none, none.cast(pa.float64()))
            at += batch.num_rows

    lines = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "row long, word long, doc_id long, n_words long, log double")
    log = F.coalesce("log", F.log(F.coalesce("n", F.lit(1)).cast("double")))
    found = lines.join(words.others, "word", "left").groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.sum("n_words").alias("n_words"), F.sum(log).alias("log_likelihood")).drop("row")
    return found.withColumn("mean_log_likelihood", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's score by a model of all documents."""
    docs = read_table(spark, data_dir, "documents")
    words = corpus_vocabulary(docs)
    return score_likelihood(docs, words, train(docs, words))
