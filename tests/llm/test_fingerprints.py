"""Document fingerprints against their definition, one text at a time."""

from __future__ import annotations

import hashlib
import random

import pytest

from carepulse.llm.fingerprints import POSITIONS, as_text, edited, fingerprint, fingerprints, likeness
from tests.llm.conftest import sentence


def test_every_document_meets_the_next_one(spark, rows, docs):
    # Extra columns may have any name.
    got = {r["doc_id"]: r for r in fingerprints(docs.selectExpr("*", "1 as segment", "2 as a", "3 as ahead")).collect()}
    ordered = sorted(((i, text or "") for i, text, *_ in rows), reverse=True)
    assert len(got) == len(rows)
    for (i, text), (_, after) in zip(ordered, ordered[1:] + ordered[:1], strict=True):
        half = len(text) // 2
        changed = text[: len(text) - half] + after[:half]
        r = got[i]
        assert (r["n_chars"], r["edited_sha256"]) == (len(text), hashlib.sha256(changed.encode()).hexdigest())
        assert r["fingerprint"] == as_text(fingerprint(text)) and r["edited_fingerprint"] == as_text(fingerprint(changed))
        assert r["near_edited"] == likeness(fingerprint(text), fingerprint(changed))
        assert r["near_next"] == likeness(fingerprint(text), fingerprint(after))


def test_more_edits_leave_less_likeness():
    rng = random.Random(3)
    text = sentence(rng, 400)
    words = text.split()
    near = [likeness(fingerprint(text), fingerprint(" ".join(words[:-n] + sentence(rng, n, "uy").split()))) for n in (4, 40, 200)]
    assert 1 > near[0] > near[1] > near[2] > 0
    # The same words in another order are less alike, although nearly all k-mers are there.
    moved = [" ".join(words[i: i + 20]) for i in range(0, 400, 20)]
    rng.shuffle(moved)
    assert likeness(fingerprint(text), fingerprint(" ".join(moved))) < 0.8
    assert likeness(fingerprint(text), fingerprint(sentence(random.Random(4), 400, "uy"))) < 0.05


def test_short_and_repetitive_texts():
    assert not fingerprint("").any() and likeness(fingerprint(""), fingerprint("")) == 1
    assert len(as_text(fingerprint("ab"))) == 4 * POSITIONS
    assert likeness(fingerprint("ab"), fingerprint("ac")) == 0
    # The second occurrence of a k-mer differs from the first.
    assert likeness(fingerprint("la " * 30), fingerprint("la " * 300)) < 0.3
    assert edited("abcde", "x") == "abcx" and edited("é€𝄞d", "12345") == "é€12"


def test_odd_tables(spark, no_docs):
    assert fingerprints(no_docs).count() == 0
    one = fingerprints(spark.createDataFrame([(5, "some text alone")], "doc_id long, text string")).first()
    assert one["near_next"] == 1 and one["edited_sha256"] == hashlib.sha256(b"some texsome te").hexdigest()
    # Rows that stand twice, and one without an id, are documents of their own; the latter comes last.
    rows = [(3, "three three three"), (3, "three three three"), (None, "no id at all here"), (9, "nine nine nine nine")]
    got = fingerprints(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert sorted(r["near_next"] for r in got if r["doc_id"] == 3)[1] == 1
    assert [r["edited_sha256"] for r in got if r["doc_id"] is None] == [hashlib.sha256(edited(rows[2][1], rows[3][1]).encode()).hexdigest()]


@pytest.mark.parametrize("partitions", [1, 7])
def test_partitions_change_nothing(spark, docs, partitions):
    a, b = (sorted(map(tuple, fingerprints(d).collect())) for d in (docs, docs.repartition(partitions)))
    assert a == b
