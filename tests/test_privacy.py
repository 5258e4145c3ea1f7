"""Extracts that identify nobody."""

from __future__ import annotations

from collections import Counter

from carepulse.operators.privacy import MEASURES, deidentified

K = 3


def test_rare_combinations_are_masked_or_left_out(spark):
    # Made-up members: (age, gender, city).
    people = ([(34, "F", "Ulm")] * 3 + [(39, "F", None)] * 3 + [(31, "F", "Bonn"), (32, "F", "Kiel"), (30, "F", "bonn")]
              + [(None, "M", "Ulm")] * 2 + [(-4, "M", "Ulm")] * 3 + [(80, None, "Ulm")])
    rows = [(i, "somebody", *p, *[i] * len(MEASURES)) for i, p in enumerate(people)]
    members = spark.createDataFrame(rows, f"member_id long, name string, age int, gender string, city string, {', '.join(f'{m} long' for m in MEASURES)}")
    got = deidentified(members, b"made-up secret", K).collect()
    assert Counter((r["age_band"], r["gender"], r["city"]) for r in got) == {
        (30, "F", "Ulm"): 3, (30, "F", None): 3, (30, "F", "*"): 3, (-10, "M", "Ulm"): 3}
    assert len({r["person_key"] for r in got}) == len(got) and {"member_id", "name"}.isdisjoint(got[0].asDict())
    keys = lambda secret: {r["risk_score"]: r["person_key"] for r in deidentified(members, secret, K).collect()}
    assert keys(b"made-up secret") == {r["risk_score"]: r["person_key"] for r in got}
    assert not set(keys(b"another").values()) & {r["person_key"] for r in got}
    assert deidentified(members.limit(0), b"x", K).collect() == []
