"""The draw of documents like a target corpus, against a plain version."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from carepulse.llm.resampling import crc32_of, highest, resample
from carepulse.llm.sorted_runs import regular_cuts, segment_of

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text: str | None) -> list[int]:
    words = WORD.findall((text or "").encode().lower())
    return [zlib.crc32(f) % 10_000 for f in words + [a + b" " + b for a, b in zip(words, words[1:])]]


def plain_draw(docs: dict[int, str | None], target: list[str | None], percent: int, least: int):
    s = Counter(f for text in docs.values() for f in features(text))
    t = Counter(f for text in target for f in features(text))
    a, b = sum(s.values()) + 10_000, sum(t.values()) + 10_000
    out, may = {}, []
    for i, text in docs.items():
        own = features(text)
        weight = sum(math.floor(1000 * math.log((t[f] + 1) * a / ((s[f] + 1) * b))) for f in own) // max(1, len(own))
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        out[i] = [len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
        if (len(own) + 1) // 2 >= least:
            may.append(i)
    for rank, i in enumerate(sorted(may, key=lambda i: (-out[i][2], i))[: percent * len(may) // 100], 1):
        out[i][3] = rank
    return out


@pytest.mark.parametrize("percent", [25, 100])
def test_draw_equals_plain_version(spark, rows, docs, percent):
    target = [rows[3][1], rows[8][1], None, "", "Ünï-code, Ünï code"]
    got = resample(docs.selectExpr("*", "1 as a", "2 as b", "3 as segment"), spark.createDataFrame([(t,) for t in target], "text string"), percent)
    want = plain_draw({r[0]: r[1] for r in rows}, target, percent, 20)
    assert {r["doc_id"]: list(r)[1:] for r in got.collect()} == want


def test_odd_tables(spark, docs, no_docs):
    assert resample(no_docs, docs).count() == 0
    assert resample(docs, no_docs).count() == docs.count()
    twice = spark.createDataFrame([(1, "a b " * 20), (1, "a b " * 20), (2, None), (None, "a b " * 20)], "doc_id long, text string")
    got = resample(twice, docs, 100).collect()
    assert sorted(r["rank"] for r in got if r["doc_id"] == 1) == [1, 2]
    assert [r["rank"] for r in got if r["doc_id"] != 1] == [None, None]


def test_ranks_with_ties_and_uneven_runs(spark):
    rng = random.Random(2)
    rows = [(i, 5 if i % 3 else rng.randrange(-50, 50)) for i in range(5000)]
    got = highest(spark.createDataFrame(rows, "doc_id long, score long").repartition(40), F.col("doc_id") % 10 != 0, 50)
    want = sorted((r for r in rows if r[0] % 10), key=lambda r: (-r[1], r[0]))[:2250]
    assert [r["doc_id"] for r in got.where("rank is not null").orderBy("rank").collect()] == [i for i, _ in want]
    assert got.count() == 5000


def test_cuts_part_a_table_evenly(spark):
    rows = [(i * i, i % 3) for i in range(20_000)]
    keys = spark.createDataFrame(rows, "a long, b long").repartition(300)
    cuts = regular_cuts(keys, 50)
    sizes = np.bincount(segment_of(*np.array(rows, np.int64).T, cuts))
    assert len(sizes) == 50 and sizes.max() < 800
    assert segment_of(np.array([1, 1, 2]), np.array([0, 1, 0]), np.array([[1, 1]])).tolist() == [0, 1, 1]


def test_checksums_of_byte_ranges():
    rng = np.random.default_rng(3)
    data = rng.integers(0, 256, 5000).astype(np.uint8)
    start = np.array([0, 5, 6, 100, 900, 2000])
    end = np.array([5, 6, 70, 900, 964, 2065])
    before = np.array([0, 1, 7, 0, 9, 2**32 - 1], np.uint32)
    assert crc32_of(data, start, end, before).tolist() == [zlib.crc32(data[a:b].tobytes(), c) for a, b, c in zip(start, end, before.tolist())]
