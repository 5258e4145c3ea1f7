"""Test items found in training texts with a suffix automaton.

A generalised suffix automaton holds every word sequence of the test items.
Reading a text's words through it gives, at each word, the longest sequence that
ends there and stands in an item. A window is 13 consecutive words of an item, or
a shorter item as a whole; the states of all windows are marked, so each of their
occurrences shows at its last word. Stretches of a text that hold no word of any
item are passed over, as the automaton would be at its root there.

The items travel to the tasks in shards of bounded size, one automaton each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm.scratch import stored
from carepulse.llm.sieves import joined, without
from carepulse.llm.text import PLAIN_LOWER, edges, pieces, read_table, record, text_bytes, words_of

WINDOW = 13
#: Text bytes of the test items in one automaton.
SHARD_BYTES = 4 << 20  # an automaton takes about a hundred times as much memory


class ItemAutomaton:
    """All word sequences of the items, with the states of their windows marked."""

    def __init__(self, items: list[tuple[str, str]], window: int = WINDOW):
        data, offsets = text_bytes(pa.array([text for _, text in items], pa.string()))
        words = words_of(data, offsets, PLAIN_LOWER)
        self.vocabulary, ids = np.unique(words.key, return_inverse=True)
        self.step: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.least = window
        texts = [ids[words.first[i]: words.first[i + 1]].tolist() for i in range(len(items))]
        for text in texts:
            last = 0
            for word in text:
                last = self._extend(last, word)
        self.windows: list[dict[int, set[str]]] = [{} for _ in self.step]
        for (item, _), text in zip(items, texts, strict=True):
            size = min(window, len(text))
            self.least = min(self.least, size or window)
            for i in range(len(text) - size + 1 if size else 0):
                state = 0
                for word in text[i: i + size]:
                    state = self.step[state][word]
                self.windows[state].setdefault(size, set()).add(item)
        #: The nearest state on the way to the root, itself included, that has windows.
        self.marked = [0] * len(self.step)
        for state in sorted(range(1, len(self.step)), key=self.length.__getitem__):
            self.marked[state] = state if self.windows[state] else self.marked[self.link[state]]

    def _state(self, length: int, step: dict[int, int], link: int) -> int:
        self.length.append(length)
        self.step.append(step)
        self.link.append(link)
        return len(self.step) - 1

    def _split(self, state: int, word: int, to: int) -> int:
        """The state for sequences of ``state`` and ``word`` alone, parted from longer ones."""
        if self.length[state] + 1 == self.length[to]:
            return to
        copy = self._state(self.length[state] + 1, dict(self.step[to]), self.link[to])
        self.link[to] = copy
        while state != -1 and self.step[state].get(word) == to:
            self.step[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.step[last]:
            return self._split(last, word, self.step[last][word])
        new = self._state(self.length[last] + 1, {}, 0)
        while last != -1 and word not in self.step[last]:
            self.step[last][word] = new
            last = self.link[last]
        if last != -1:
            self.link[new] = self._split(last, word, self.step[last][word])
        return new

    def find(self, keys: np.ndarray) -> tuple[list[tuple[int, int]], set[str]]:
        """The places (start, end) of all windows among a text's words, and their items."""
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        if not len(self.vocabulary) or not len(keys):
            return spans, items
        ids = np.minimum(np.searchsorted(self.vocabulary, keys), len(self.vocabulary) - 1)
        begin, end = edges(self.vocabulary[ids] == keys, np.array([0, len(keys)]))
        for a, b in zip(begin.tolist(), end.tolist(), strict=True):
            if b - a < self.least:
                continue
            state = length = 0
            for at, word in enumerate(ids[a:b].tolist(), a + 1):
                while state and word not in self.step[state]:
                    state = self.link[state]
                    length = self.length[state]
                if word in self.step[state]:
                    state, length = self.step[state][word], length + 1
                up = self.marked[state]
                while up:
                    for size, owners in self.windows[up].items():
                        if size <= length:
                            spans.append((at - size, at))
                            items |= owners
                    up = self.marked[self.link[up]]
        return spans, items


def _shards(items: DataFrame) -> list[list[tuple[str, str]]]:
    """The items with an id and words, in shards that fit a task."""
    items = items.select(F.col("item_id").cast("string"), "text").where("item_id is not null and text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = -(-total // SHARD_BYTES) or 1
    shard = F.pmod(F.xxhash64("item_id", "text"), F.lit(n))
    return [[(r["item_id"], r["text"]) for r in items.where(shard == k).collect()] for k in range(n)]


SPANS = "doc_id long, same long, n_words long, spans array<int>, items array<string>"


def _search(docs: DataFrame, items: list[tuple[str, str]], window: int) -> DataFrame:
    built: list[ItemAutomaton] = []

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("doc_id", pa.int64()), ("same", pa.int64()), ("n_words", pa.int64()), ("spans", pa.list_(pa.int32())), ("items", pa.list_(pa.string()))])
        if not built:
            built.append(ItemAutomaton(items, window))
        for batch in batches:
            counts, places, owners = [], [], []
            for i, j in pieces(batch):
                data, offsets = text_bytes(batch.column("text").slice(i, j - i))
                words = words_of(data, offsets, PLAIN_LOWER)
                for k in range(j - i):
                    keys = words.key[words.first[k]: words.first[k + 1]]
                    spans, found = built[0].find(keys)
                    counts.append(len(keys))
                    places.append(_merged(spans))
                    owners.append(sorted(found))
            yield record(schema, batch.column("doc_id"), batch.column("same"), counts, places, owners)

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("same"), "text").mapInArrow(run, SPANS)


def _merged(spans: list[tuple[int, int]]) -> list[int]:
    """Spans as start, end, start, end, ... without overlaps."""
    out: list[int] = []
    for a, b in sorted(spans):
        if out and a <= out[-1]:
            out[-1] = max(out[-1], b)
        else:
            out += [a, b]
    return out


def _found(docs: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """As ``find_test_items``, with ``same``, a hash of the text."""
    parts = [_search(docs, shard, window) for shard in _shards(items)]
    if len(parts) == 1:
        return parts[0]
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [_merged([(s[i], s[i + 1]) for s in each for i in range(0, len(s), 2)]) for each in batch.column("spans").to_pylist()]
            yield batch.set_column(batch.schema.get_field_index("spans"), "spans", pa.array(spans, pa.list_(pa.int32())))

    # Each shard gives one row for every document. Those with equal id and text stay as many as they were.
    rows = F.array_repeat(F.lit(1), (F.count("*") / len(parts)).cast("int"))
    return (found.groupBy("doc_id", "same").agg(F.max("n_words").alias("n_words"), F.collect_set("spans").alias("spans"),
                                                F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"), rows.alias("rows"))
            .mapInArrow(merge, f"{SPANS}, rows array<int>").withColumn("rows", F.explode("rows")).drop("rows"))


def find_test_items(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Where the windows of test items occur in every row of ``docs`` (doc_id, text).

    Returns doc_id, n_words, spans (start, end, start, end, ... in words, from 0,
    without overlaps) and items (their ids as strings, sorted). Null and empty
    texts have no words. Items without id or words are never found. Repeated rows, and
    different ones with one doc_id, are documents of their own.
    """
    return _found(docs, items, window).drop("same")


def _with_hits(found: DataFrame, one_in: int) -> DataFrame:
    """``found`` with the number of words in spans, and whether these are one word in ``one_in`` or more."""
    hit = F.aggregate("spans", F.struct(F.lit(0).cast("long").alias("n"), F.lit(-1).alias("sign")),
                      lambda s, x: F.struct((s["n"] + s["sign"] * x).alias("n"), (-s["sign"]).alias("sign")), lambda s: s["n"])
    return found.withColumn("n_hit", hit).withColumn("contaminated", (F.col("n_hit") > 0) & (one_in * F.col("n_hit") >= F.col("n_words")))


def contamination(docs: DataFrame, items: DataFrame, one_in: int = 20) -> DataFrame:
    """How far every document consists of test items; from one word in ``one_in`` on it is contaminated."""
    return _with_hits(find_test_items(docs, items), one_in).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")


def _cut(text: str, spans: list[int], least: int) -> str:
    """``text`` without the words of all spans that hold ``least`` or more."""
    data, offsets = text_bytes(pa.array([text]))
    words = words_of(data, offsets, PLAIN_LOWER)
    raw, kept, at = data.tobytes(), [], 0
    for a, b in zip(spans[::2], spans[1::2], strict=True):
        if b - a >= least:
            kept.append(raw[at: words.start[a]])
            at = words.end[b - 1]
    return b"".join([*kept, raw[at:]]).decode()


def without_test_items(docs: DataFrame, items: DataFrame, least: int = WINDOW, one_in: int = 20) -> DataFrame:
    """``docs`` (doc_id, text, ...) without test items.

    Documents go if one word in ``one_in`` or more stands in windows of items. From the
    others, passages of ``least`` or more such words in a row are cut out. Only documents
    with items in them are shuffled. Those without doc_id are kept as they are.
    """
    found = stored(_with_hits(_found(docs, items, WINDOW).where("doc_id is not null and size(spans) > 0"), one_in)
                   .select(F.col("doc_id").alias("id"), "same", "spans", "contaminated").dropDuplicates(["id", "same"]), "test_items")
    ids = found.select(F.col("id").alias("doc_id")).distinct()
    # The whole row as one column, so that no name of it can clash.
    rows = joined(docs, ids).select(F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("same"), F.struct(*docs.columns).alias("row"))
    rows = rows.join(found, ["id", "same"], "left").where("contaminated is null or not contaminated").select("row", "spans")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, spans = batch.column("row"), batch.column("spans").to_pylist()
            texts = pa.array([_cut(t, s, least) if s else t for t, s in zip(row.field("text").to_pylist(), spans, strict=True)], pa.string())
            fields = [texts if f.name == "text" else row.field(f.name) for f in row.type]
            yield pa.RecordBatch.from_arrays([pa.StructArray.from_arrays(fields, fields=list(row.type))], ["row"])

    cut = rows.mapInArrow(run, rows.select("row").schema).select("row.*")
    return without(docs, ids).unionByName(cut)


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's words that stand in windows of the benchmark items."""
    return contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
