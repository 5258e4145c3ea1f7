"""Vector codes against a plain k-means over all entries."""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest

from carepulse.llm.codebooks import nearest, nearest_again, vector_codes

SCHEMA = "vec_id long, embedding array<double>, label string"


def plain_codes(rows, parts: int, entries: int, rounds: int):
    """Every part compared with every entry, in Python's own whole numbers."""
    kept = {i: [math.floor(256 * v) for v in x] for i, x, _ in rows if x is not None and all(v is not None and math.isfinite(v) for v in x)}
    width = len(next(iter(kept.values()))) // parts
    cut = {i: [x[p * width: (p + 1) * width] for p in range(parts)] for i, x in kept.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def assign():
        return {i: [min((sum((a - b) ** 2 for a, b in zip(x[p], e)), k) for k, e in enumerate(books[p])) for p in range(parts)] for i, x in cut.items()}

    for _ in range(rounds):
        found = assign()
        for p in range(parts):
            for k in range(len(books[p])):
                own = [cut[i][p] for i in cut if found[i][p][1] == k]
                if own:
                    books[p][k] = [sum(c) // len(own) for c in zip(*own)]
    found = assign()
    digest = hashlib.sha256(",".join(str(c) for book in books for e in book for c in e).encode()).hexdigest()
    return {i: ("".join(f"{k:02x}" for _, k in x), sum(d for d, _ in x)) for i, x in found.items()}, digest


@pytest.mark.parametrize(("parts", "entries", "spread"), [(16, 64, 0.3), (4, 7, 0.01), (2, 64, 0.0)])
def test_codes_equal_plain_k_means(spark, parts, entries, spread):
    rng = np.random.default_rng(parts)
    middles = rng.normal(size=(9, 32))
    rows = [(i, (middles[i % 9] + spread * rng.normal(size=32)).tolist(), [None, "a", "b"][i % 3]) for i in range(300)]
    rows += [(400, None, "a"), (401, [None] + [0.0] * 31, "a"), (402, [math.nan] * 32, None), (403, [math.inf] * 32, "b"), (404, [0.0] * 32, "c")]
    got = vector_codes(spark.createDataFrame(rows, SCHEMA).repartition(3), parts, entries).collect()
    codes, digest = plain_codes(rows, parts, entries, 2)
    assert {r["vec_id"]: (r["code"], r["error"]) for r in got} == codes
    assert {r["codebooks_sha256"] for r in got} == {digest}
    by_label = defaultdict(int)
    for i, _, label in rows:
        by_label[label] += codes[i][1] if i in codes else 0
    assert all(r["label_error"] == by_label[rows[r["vec_id"]][2] if r["vec_id"] < 400 else "c"] for r in got)


def test_balls_lose_no_nearer_entry():
    rng = np.random.default_rng(1)
    for spread in (2, 30, 1000):  # many ties, then few
        x, old = rng.integers(-spread, spread, (500, 4)), rng.integers(-spread, spread, (20, 4))
        new = old + rng.integers(-2, 3, old.shape)
        new[3] = new[5]
        assert (nearest_again(x, new, nearest(x, old)) == nearest(x, new)).all()


def test_odd_vectors(spark):
    assert vector_codes(spark.createDataFrame([], SCHEMA)).count() == 0
    assert vector_codes(spark.createDataFrame([(1, None, "a")], SCHEMA)).count() == 0
    rows = [(1, [1.0] * 16, "a"), (1, [1.0] * 16, "a"), (2, [1.0] * 8, "a"), (3, [1e300] * 16, None), (4, [], "a")]
    got = sorted((r["vec_id"], r["code"], r["error"], r["label_error"]) for r in vector_codes(
        spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as code", "2 as vector", "3 as same")).where("vec_id != 2 and vec_id != 4").collect())
    assert got == [(1, "00" * 16, 0, 0), (1, "00" * 16, 0, 0), (3, "02" * 16, 0, 0)]
    short = vector_codes(spark.createDataFrame([(1, [1.0] * 7, "a")], SCHEMA)).first()
    assert short["code"] is None and short["error"] is None
