"""Small documents with the odd rows that corpora hold."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, label int"


def sentence(rng: random.Random, n: int, names: str = "aeiou") -> str:
    return " ".join(rng.choice("bcdfg") + rng.choice(names) + rng.choice("lmnrst") + rng.choice(["", "a", "or"]) for _ in range(n))


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    """Made-up texts: copies, near copies, shared passages, null, empty and long ones."""
    rng = random.Random(5)
    texts = [sentence(rng, rng.choice([3, 40, 120, 200])) for _ in range(30)]
    shared = sentence(rng, 60)
    texts += [texts[3], texts[3], texts[4] + " end", f"start {texts[5]}", f"{texts[6]} {shared} x", f"{shared}\n\t{texts[7]}"]
    near = sentence(rng, 300).split()
    texts += [" ".join(w if i != k else "other" for i, w in enumerate(near)) for k in (5, 150, 290)]
    texts += [None, "", " \n ", "ab", "!!! 12", "la " * 300, sentence(rng, 9000), "Ünïcode Wörter — " * 20, "Under the MIT License. cc-by/nc, CC BY-NC!"]
    return [(i, t, None if i % 7 == 0 else "en", "s", None if t is None else len(t), None) for i, t in enumerate(texts)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
