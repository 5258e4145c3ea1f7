"""Packing documents into token sequences by cutting-stock column generation.

Documents longer than a sequence give full pieces and a rest. The lengths of all
pieces are counted in classes of a few tokens. A linear program over patterns
(which classes fill one sequence) minimises the number of sequences; a knapsack
recursion finds the pattern that pays most at the present prices until none pays.
Patterns are used a whole number of times, and the few pieces left over go where
they fit best. All pieces are then ranked by length in a distributed sort, and a
piece's rank tells its sequence. Only the histogram is handled on the driver.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepulse.llm.scratch import stored
from carepulse.llm.text import SPACED, keys_of, pieces, read_table, record, text_bytes
from carepulse.operators.ranking import global_positions

SEQUENCE, UNIT, END = 4096, 16, 2
TOKENIZER = "word_bpe_49k.json"
KNOWN_WORDS = 250_000  # remembered by a task at once
_LETTER = np.isin(np.arange(256), list(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"))
_SPLIT = ~_LETTER & (np.arange(256) < 128)


class WordTokens:
    """Token ids of texts, put together from those of their distinct words.

    The tokenizer never joins text across white space, nor a letter with an ASCII
    character after it that is none, so texts may be cut there. Texts that might
    spell a special token are tokenized whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.forget()

    def forget(self) -> None:
        self.at: dict[int, int] = {}
        self.first, self.ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def _learn(self, keys: list[int], words: list[str]) -> None:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        ends = self.first[-1] + np.cumsum([len(x) for x in found])
        self.at.update(zip(keys, range(len(self.first) - 1, len(self.first) - 1 + len(keys)), strict=True))
        self.first = np.concatenate([self.first, ends])
        self.ids = np.concatenate([self.ids, np.array([i for x in found for i in x], np.uint32)])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """The ids of each text."""
        inside = SPACED.keep[data]
        begins, ends = inside.copy(), inside.copy()
        parted = _LETTER[data[:-1]] & _SPLIT[data[1:]]
        begins[1:] &= ~inside[:-1] | parted
        ends[:-1] &= ~inside[1:] | parted
        cuts = offsets[(offsets > 0) & (offsets < len(data))]
        begins[cuts], ends[cuts - 1] = inside[cuts], inside[cuts - 1]
        start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        keys, one, which = np.unique(keys_of(data, start, end, True), return_index=True, return_inverse=True)
        if len(self.at) > KNOWN_WORDS:
            self.forget()
        keys = keys.tolist()
        raw = data.tobytes()
        new = [i for i, k in enumerate(keys) if k not in self.at]
        if new:
            self._learn([keys[i] for i in new], [raw[start[one[i]]: end[one[i]]].decode("utf-8", "replace") for i in new])
        slot = np.array([self.at[k] for k in keys], np.int64)[which] if keys else np.zeros(0, np.int64)
        size = self.first[slot + 1] - self.first[slot]
        upto = np.concatenate([[0], np.cumsum(size)])
        ids = self.ids[np.repeat(self.first[slot] - upto[:-1], size) + np.arange(upto[-1])]
        bounds = upto[np.searchsorted(start, offsets)]
        out = [ids[bounds[i]: bounds[i + 1]] for i in range(len(offsets) - 1)]
        for i in range(len(out)) if b"<|" in raw else ():
            text = raw[offsets[i]: offsets[i + 1]]
            if b"<|" in text:
                out[i] = np.array(self.tokenizer.encode(text.decode("utf-8", "replace"), add_special_tokens=False).ids, np.uint32)
        return out


_readers: dict[str, WordTokens] = {}


def token_pieces(docs: DataFrame, tokenizer: str, sequence: int = SEQUENCE) -> DataFrame:
    """The pieces of every row of ``docs`` (doc_id, text): full sequences, then the rest.

    Every document ends with the id ``END``, so a null or empty text gives one piece
    of one token. ids_crc32 is the CRC-32 of a piece's ids as little-endian 32-bit numbers.
    """
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, pa.int64()) for n in names])
        reader = _readers.get(tokenizer) or _readers.setdefault(tokenizer, WordTokens(tokenizer))
        for batch in batches:
            owners, rows = batch.column("doc_id").to_pylist(), []
            for i, j in pieces(batch):
                for k, ids in enumerate(reader.encode(*text_bytes(batch.column("text").slice(i, j - i))), i):
                    ids = np.append(ids, np.uint32(END)).astype("<u4")
                    rows += [(owners[k], a, len(part := ids[a: a + sequence]), zlib.crc32(part.tobytes()), len(ids)) for a in range(0, len(ids), sequence)]
            yield record(schema, *(zip(*rows, strict=True) if rows else [[]] * 5))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, ", ".join(f"{n} long" for n in names))


def _best_pattern(worth: np.ndarray, sizes: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The most valuable filling of ``room`` units with any number of each size."""
    value, last = np.zeros(room + 1), np.full(room + 1, -1)
    for c in range(1, room + 1):
        fits = int(np.searchsorted(sizes, c, "right"))
        value[c] = value[c - 1]
        if fits:
            gain = value[c - sizes[:fits]] + worth[:fits]
            best = int(np.argmax(gain))
            if gain[best] > value[c] + 1e-12:
                value[c], last[c] = gain[best], best
    pattern, c = np.zeros(len(sizes)), room
    while c > 0:
        if last[c] < 0:
            c -= 1
        else:
            pattern[last[c]] += 1
            c -= sizes[last[c]]
    return float(value[room]), pattern


def cutting_stock(demand: dict[int, int], room: int) -> list[tuple[dict[int, int], int]]:
    """Patterns {size: pieces}, each with how often it is used, that hold ``demand`` {size: pieces}.

    Column generation ends when no pattern can lower the number of sequences by
    more than a ten-thousandth.
    """
    if not demand:
        return []
    sizes = np.array(sorted(demand))
    need = np.array([demand[s] for s in sizes], float)
    basis = np.diag((room // sizes).astype(float))
    while True:
        inverse = np.linalg.inv(basis)
        for _ in range(60):
            value, pattern = _best_pattern(np.maximum(inverse.sum(axis=0), 0), sizes, room)
            if value <= 1 + 1e-4:
                break
            used, change = inverse @ need, inverse @ pattern
            ratio = np.full(len(sizes), np.inf)
            up = change > 1e-9
            ratio[up] = np.maximum(used[up], 0) / change[up]
            out = int(np.argmin(ratio))
            basis[:, out] = pattern
            row = inverse[out] / change[out]
            inverse -= np.outer(change, row)
            inverse[out] = row
        if value <= 1 + 1e-4:
            break
    times = np.floor(np.linalg.solve(basis, need) + 1e-6).clip(0)
    left = (need - basis @ times).round().astype(int)
    while (left < 0).any():  # rounding put a pattern in once too often
        over = int(np.flatnonzero(left < 0)[0])
        column = int(np.argmax((basis[over] > 0) * times))
        times[column] -= 1
        left += basis[:, column].round().astype(int)
    plan = [({int(s): int(n) for s, n in zip(sizes, basis[:, k], strict=True) if n}, int(times[k])) for k in range(len(sizes)) if times[k]]
    bins: list[list[int]] = []
    free: list[int] = []
    for size in [int(s) for s, n in zip(sizes[::-1], left[::-1], strict=True) for _ in range(n)]:
        fitting = [(f, i) for i, f in enumerate(free) if f >= size]
        if not fitting:
            bins.append([])
            free.append(room)
        i = min(fitting)[1] if fitting else len(bins) - 1
        bins[i].append(size)
        free[i] -= size
    return plan + [({s: b.count(s) for s in b}, 1) for b in bins]


def pack(docs: DataFrame, tokenizer: str, sequence: int = SEQUENCE) -> DataFrame:
    """Every piece of every document with its place: sequence_id, and offset in the sequence.

    A sequence holds at most ``sequence`` tokens and has no gaps. An empty table
    gives no pieces. Rows with the same doc_id are packed one by one.
    """
    parts = stored(token_pieces(docs, tokenizer, sequence), "pieces")
    size = F.ceil(F.col("length") / UNIT).cast("int")
    demand = {r["size"]: r["count"] for r in parts.groupBy(size.alias("size")).count().collect()}
    # For each size: from which rank on a pattern takes how many pieces a sequence, and its first sequence.
    table: dict[int, list[tuple[int, int, int]]] = {s: [] for s in demand}
    taken, first = dict.fromkeys(demand, 0), 0
    for pattern, times in cutting_stock(demand, sequence // UNIT):
        for s, n in pattern.items():
            table[s].append((taken[s], n, first))
            taken[s] += n * times
        first += times
    base, above = {}, 0
    for s in sorted(demand, reverse=True):
        base[s], above = above, above + demand[s]
    rules = {s: np.array(rows) for s, rows in table.items()}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = -(-batch.column("length").to_numpy() // UNIT)
            rank, out = batch.column("position").to_numpy(), np.zeros(len(sizes), np.int64)
            for s in np.unique(sizes).tolist():
                own = sizes == s
                r = rank[own] - base[s]
                rule = rules[s][np.searchsorted(rules[s][:, 0], r, "right") - 1]
                out[own] = rule[:, 2] + (r - rule[:, 0]) // rule[:, 1]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(out)], [*batch.schema.names[:-1], "sequence_id"])

    ranked = global_positions(parts, [F.desc("length"), F.col("doc_id"), F.col("start")])
    columns = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long"
    before = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "start", "ids_crc32").rowsBetween(Window.unboundedPreceding, -1)
    return ranked.mapInArrow(place, columns).withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences; ``tokenizer_dir`` defaults to TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack(read_table(spark, data_dir, "documents"), os.path.join(folder, TOKENIZER))
