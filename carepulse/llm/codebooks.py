"""Vectors as short codes, by k-means on each of their parts.

A vector is rounded to whole numbers and cut into equal parts. Each part position has a
codebook, whose entries move to the mean of the parts nearest to them, as often as
asked. A part's code is the index of its nearest entry.

Once parts have an entry, most needn't be compared with all others again. An entry's
ball holds its parts; only entries nearer than twice its radius can take one away, and
these are its neighbours. A part is compared only with neighbours nearer to its entry
than twice its own distance: none in the ball's core, and more in each ring around
it. As all distances are whole numbers, ties are exact too.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm.scratch import stored
from carepulse.llm.text import read_table

PARTS, ENTRIES, ROUNDS, SCALE = 16, 64, 2, 256
LARGEST = 1 << 24  # of a rounded component, so that squares fit 64 bits


def nearest(x: np.ndarray, book: np.ndarray) -> np.ndarray:
    """The index of the entry nearest to each row of ``x``, the least among equals."""
    return np.concatenate([((x[i: i + 1000, None] - book) ** 2).sum(axis=2).argmin(axis=1) for i in range(0, len(x), 1000)])


def nearest_again(x: np.ndarray, book: np.ndarray, code: np.ndarray) -> np.ndarray:
    """As ``nearest``, for rows that had the entries ``code`` before ``book`` changed."""
    own = ((x - book[code]) ** 2).sum(axis=1)
    apart = ((book[:, None] - book) ** 2).sum(axis=2)
    apart[np.diag_indices(len(book))] = np.iinfo(np.int64).max
    order = np.argsort(apart, axis=1, kind="stable")
    apart = np.take_along_axis(apart, order, axis=1)
    radius = np.zeros(len(book), np.int64)
    np.maximum.at(radius, code, own)
    neighbours = (apart <= 4 * radius[:, None]).sum(axis=1)
    best, least = code.copy(), own.copy()
    left = np.flatnonzero(neighbours[code])
    for ring in range(int(neighbours.max(initial=0))):
        left = left[(ring < neighbours[code[left]]) & (apart[code[left], ring] <= 4 * own[left])]
        if not len(left):
            break
        other = order[code[left], ring]
        away = ((x[left] - book[other]) ** 2).sum(axis=1)
        nearer = (away < least[left]) | (away == least[left]) & (other < best[left])
        best[left[nearer]], least[left[nearer]] = other[nearer], away[nearer]
    return best


def _parts(batch: pa.RecordBatch, parts: int) -> np.ndarray:
    """The vectors of a batch as part, row and component."""
    x = batch.column("vector").flatten().to_numpy().astype(np.int64)
    return x.reshape(batch.num_rows, parts, -1).transpose(1, 0, 2)


def _codes(batch: pa.RecordBatch, parts: int) -> np.ndarray:
    return np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint8).reshape(-1, parts).T.astype(np.int64)


def _coded(vectors: DataFrame, books: np.ndarray, find: Callable[[pa.RecordBatch, np.ndarray], list[np.ndarray]]) -> DataFrame:
    """``vectors`` with the code that ``find`` gives each part, and the squared distance to the entries."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _parts(batch, len(books))
                code = find(batch, x)
                error = sum(((part - book[own]) ** 2).sum(axis=1) for part, book, own in zip(x, books, code, strict=True))
                rows = pa.array([c.tobytes() for c in np.stack(code, axis=1).astype(np.uint8)], pa.binary())
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("vec_id", "label", "vector")), rows, pa.array(error, pa.int64())],
                                                 ["vec_id", "label", "vector", "code", "error"])

    vectors = vectors.select("vec_id", "label", "vector", *[c for c in ("code",) if c in vectors.columns])
    label = vectors.schema["label"].dataType.simpleString()
    return stored(vectors.mapInArrow(run, f"vec_id long, label {label}, vector array<int>, code binary, error long"), "codes")


def _means(coded: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry moved to the mean of its parts, rounded down. Only sums for the entries reach the driver."""
    parts, entries, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, entries, width + 1), np.int64)  # components, and how many parts
        for batch in batches:
            for sums, x, code in zip(total, _parts(batch, parts), _codes(batch, parts), strict=True):
                order = np.argsort(code, kind="stable")
                own, start = np.unique(code[order], return_index=True)
                if len(own):
                    sums[own, :width] += np.add.reduceat(x[order], start)
                    sums[own, width] += np.diff(np.append(start, len(code)))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total.ravel()[at])], ["at", "total"])

    total = np.zeros(parts * entries * (width + 1), np.int64)
    for r in coded.mapInArrow(run, "at long, total long").groupBy("at").agg(F.sum("total").alias("total")).collect():
        total[r["at"]] = r["total"]
    total = total.reshape(parts, entries, width + 1)
    count = total[..., width:]
    return np.where(count > 0, total[..., :width] // np.maximum(count, 1), books)


def vector_codes(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """The codes of all ``vectors`` (vec_id, embedding, label), and how far they are from them.

    Rows whose vector is null or holds null, infinite or undefined components are left out.
    Codebooks start as the parts of the rows with the smallest vec_id, repeated rows counting
    each. Vectors of another length than the first of these, or of one that can't be cut
    evenly, get no code and no error. Components beyond 65,536 count as that. ``label_error`` sums
    the errors of all rows with an equal label.
    """
    e = F.col("embedding")
    whole = F.transform(e, lambda v: F.greatest(F.least(F.floor(v.cast("double") * SCALE), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int"))
    rows = vectors.where(F.forall(e, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))).select(
        F.col("vec_id").cast("long"), "label", whole.alias("vector"))
    first = [r["vector"] for r in rows.select("vec_id", "vector").orderBy("vec_id", "vector").limit(entries).collect()]
    width = len(first[0]) if first else 0
    fits = F.lit(width > 0 and width % parts == 0) & (F.size("vector") == width)
    books = np.array([v for v in first if len(v) == width], np.int64).reshape(-1, parts, width // parts).transpose(1, 0, 2) if width and width % parts == 0 else np.zeros((parts, 1, 1), np.int64)

    coded = _coded(rows.where(fits), books, lambda batch, x: [nearest(part, book) for part, book in zip(x, books, strict=True)])
    for _ in range(rounds):
        books = _means(coded, books)
        coded = _coded(coded, books, lambda batch, x, books=books: [
            nearest_again(part, book, own) for part, book, own in zip(x, books, _codes(batch, parts), strict=True)])

    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    sums = stored(coded.groupBy("label").agg(F.sum("error").alias("label_error")), "label_errors").withColumnRenamed("label", "same")
    out = coded.select("vec_id", "label", F.lower(F.hex("code")).alias("code"), "error").unionByName(
        rows.where(~fits).select("vec_id", "label", F.lit(None).cast("string").alias("code"), F.lit(None).cast("long").alias("error")))
    return out.join(sums, F.col("label").eqNullSafe(F.col("same")), "left").select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings as codes of 16 bytes."""
    return vector_codes(read_table(spark, data_dir, "embeddings"))
