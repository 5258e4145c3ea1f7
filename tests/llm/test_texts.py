"""Operators on texts against brute force, on small rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from carepulse.llm import benchmarks, licences, packing, substrings, suffixes

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPACED = re.compile(r"[^\x20\x09-\x0D]+")


def by_id(df) -> dict:
    found = {r["doc_id"]: r for r in df.collect()}
    return found


def covered(units: dict[int, list], size: int, keep_first: bool) -> dict[int, list[bool]]:
    """Units in windows that also start elsewhere, or that started before."""
    count = Counter(tuple(u[i: i + size]) for u in units.values() for i in range(len(u) - size + 1))
    seen, out = set(), {}
    for k in sorted(units):
        u, hit = units[k], [False] * len(units[k])
        for i in range(len(u) - size + 1):
            w = tuple(u[i: i + size])
            if w in seen if keep_first else count[w] > 1:
                hit[i: i + size] = [True] * size
            seen.add(w)
        out[k] = hit
    return out


@pytest.mark.parametrize("keep_first", [False, True])
def test_repeated_words_are_removed(docs, rows, keep_first):
    words = {r[0]: SPACED.findall(r[1] or "") for r in rows}
    want = covered(words, 35, keep_first)
    got = by_id(substrings.remove_repeated_words(docs, keep_first=keep_first))
    assert len(got) == len(rows)
    for k, hit in want.items():
        kept = " ".join(w for w, h in zip(words[k], hit, strict=True) if not h)
        assert (got[k]["n_words"], got[k]["n_removed"], got[k]["kept"]) == (len(hit), sum(hit), kept)


@pytest.mark.parametrize("keep_first", [False, True])
def test_repeated_bytes_are_removed(docs, rows, keep_first):
    data = {r[0]: list((r[1] or "").encode()) for r in rows}
    want = covered(data, 200, keep_first)
    got = by_id(suffixes.remove_repeated_bytes(docs, keep_first=keep_first, whole_characters=False))
    for k, hit in want.items():
        kept = bytes(b for b, h in zip(data[k], hit, strict=True) if not h)
        assert (got[k]["n_removed"], got[k]["kept_sha256"]) == (sum(hit), hashlib.sha256(kept).hexdigest())


def test_first_copies_stay_and_other_columns_too(docs, no_docs):
    left = suffixes.without_later_copies(docs)
    assert left.columns == docs.columns
    texts = by_id(left)
    assert 3 in texts and 30 not in texts and texts[39]["text"] is None
    assert suffixes.without_later_copies(no_docs).count() == 0


def test_repeated_rows_count_as_one_document_in_any_partition(spark):
    # Made-up texts; the first one stands twice, its rows in different partitions.
    texts = [" ".join(f"{name}{i}" for i in range(90)) for name in ("ab", "cd")]
    rows = [(1, texts[0]), (2, texts[1]), (3, texts[1]), (1, texts[0])]
    for parts in (1, 4):
        docs = spark.createDataFrame(spark.sparkContext.parallelize(rows, parts), "doc_id long, text string")
        assert sorted(map(tuple, suffixes.without_later_copies(docs).collect())) == [(1, texts[0]), (1, texts[0]), (2, texts[1])]
        for found in (substrings.remove_repeated_words(docs), suffixes.remove_repeated_bytes(docs, keep_first=False)):
            assert sorted((r["doc_id"], r["n_removed"] > 0) for r in found.collect()) == [(1, False), (1, False), (2, True), (3, True)]


def test_base_phrases_are_found_at_every_place(spark):
    # Made-up licence lines.
    texts = ["Under the MIT License. under the mit license", "Apache License, Version 2.0 -- CC BY-NC 4.0", "the mit license", None,
             "Permission is hereby granted, free of charge, to any person obtaining a copy of this great software and associated "
             "documentation files (the Software), to deal in the Software without restriction"]
    got = by_id(licences.find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [tuple(got[i])[1:7] for i in range(5)] == [
        (8, 2, 0, 4, "mit", "mit"), (10, 2, 0, 5, "apache-2,cc-by-nc", "apache-2,cc-by-nc"), (3, 0, None, None, "", ""), (0, 0, None, None, "", ""),
        (len(PLAIN.findall(texts[4])), 0, None, None, "", "mit")]
    assert 0.6 <= got[4]["score"] <= 1


def test_test_items_are_found(spark, docs, rows, monkeypatch):
    items = [(1, " ".join(rows[1][1].split()[:20])), (2, "ab"), (3, None), (4, ""), (5, "never seen words " * 9), (None, "ab"), (1, rows[6][1])]
    windows: dict[tuple, set] = {}
    for k, text in items:
        w = PLAIN.findall((text or "").translate(LOWER))
        size = min(13, len(w))
        for i in range(len(w) - size + 1 if size and k is not None else 0):
            windows.setdefault(tuple(w[i: i + size]), set()).add(str(k))
    want = {}
    for k, text, *_ in rows:
        w, hit, found = PLAIN.findall((text or "").translate(LOWER)), set(), set()
        for size in {len(x) for x in windows}:
            for i in range(len(w) - size + 1):
                if own := windows.get(tuple(w[i: i + size])):
                    hit |= set(range(i, i + size))
                    found |= own
        want[k] = (len(w), len(hit), len(found), bool(hit) and 20 * len(hit) >= len(w))
    table = spark.createDataFrame(items, "item_id long, text string")
    for shard in (benchmarks.SHARD_BYTES, 300):  # one automaton, then several
        monkeypatch.setattr(benchmarks, "SHARD_BYTES", shard)
        got = by_id(benchmarks.contamination(docs, table))
        assert {k: (r["n_words"], r["n_hit"], r["n_items"], r["contaminated"]) for k, r in got.items()} == want


def test_rows_with_test_items_stay_as_many(spark, monkeypatch):
    item = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen"
    table = spark.createDataFrame([("a", item), ("b", "quite another item"), ("c", None), (None, item)], "item_id string, text string")
    rows = [(1, f"x {item} y"), (1, f"x {item} y"), (1, "plain text"), (None, item), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = []
    for shard in (benchmarks.SHARD_BYTES, 40):
        monkeypatch.setattr(benchmarks, "SHARD_BYTES", shard)
        found.append(sorted(map(str, benchmarks.contamination(docs, table).collect())))
    assert len(found[0]) == 5 and found[0] == found[1]
    assert benchmarks.contamination(docs, table.limit(0)).where("contaminated or n_hit > 0").count() == 0


def test_test_items_are_cut_out(spark):
    item = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen"
    table = spark.createDataFrame([("a", item), ("b", "quite another item")], "item_id string, text string")
    long = "Wörter — and so on. " * 100
    rows = [(1, f"{long}({item.upper()}!) {long}", "s"), (2, f"short {item}", "s"), (3, f"{long} quite another item", None), (4, None, "s"), (None, item, "s"), (1, "another text", "t")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string").withColumn("same", F.lit(1))
    got = benchmarks.without_test_items(docs, table)
    want = [(1, f"{long}(!) {long}", "s", 1), *((*r, 1) for r in rows[2:])]
    assert got.columns == docs.columns and sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))


def test_packed_pieces_hold_every_token_once(docs, rows, no_docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
    reader = Tokenizer.from_file(path)
    pieces = packing.pack(docs, path).toPandas().sort_values(["doc_id", "start"])
    for k, text, *_ in rows:
        ids = np.array([*reader.encode(text or "", add_special_tokens=False).ids, packing.END], "<u4")
        own = pieces[pieces.doc_id == k]
        assert own.length.sum() == len(ids) and (own.start == own.length.cumsum() - own.length).all()
        assert [zlib.crc32(ids[p.start: p.start + p.length].tobytes()) for p in own.itertuples()] == own.ids_crc32.tolist()
    placed = pieces.sort_values(["sequence_id", "offset"])
    assert (placed.groupby("sequence_id").length.cumsum() - placed.length == placed.offset).all()
    assert placed.groupby("sequence_id").length.sum().max() <= packing.SEQUENCE
    assert packing.pack(no_docs, path).count() == 0


def test_patterns_hold_the_demand():
    demand = {3: 7, 50: 400, 64: 200, 90: 333, 128: 100, 131: 250, 192: 50, 256: 12}
    plan = packing.cutting_stock(demand, 256)
    held = Counter()
    for pattern, times in plan:
        assert sum(s * n for s, n in pattern.items()) <= 256
        held.update({s: n * times for s, n in pattern.items()})
    assert held == demand
    exact = packing.cutting_stock({64: 200, 128: 100, 192: 50}, 256)  # fills 137.5 sequences
    assert sum(t for _, t in exact) == 138
