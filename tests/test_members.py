"""Episodes of care, expected costs, joint risk, its origin and its prediction, each against plain Python."""

from __future__ import annotations

import datetime
import math

import pytest

from carepulse.operators.claim_growth import final_claim_costs
from carepulse.operators.episodes import care_episodes
from carepulse.plans import members


def number(x):
    return 0.0 if x is None or math.isnan(x) else x


def test_gaps_and_missing_values_of_episodes(spark):
    day = lambda n: datetime.date(2024, 1, 1) + datetime.timedelta(n)
    visits = spark.createDataFrame(
        [(1, 7, day(0), "flu ", 1, float("nan"), None), (2, 7, day(30), "FLU", 0, 5.0, 2.0), (3, 7, day(61), "Flu", 0, 1.0, 1.0), (4, 7, day(1), None, 0, 1.0, 1.0)],
        "visit_id long, member_id long, visit_date date, diagnosis string, is_emergency int, billed_amt double, paid_amt double")
    payments = spark.createDataFrame([(1, 3.0), (1, None), (None, 9.0)], "visit_id long, amount double")
    got = {tuple(r) for r in care_episodes(visits, payments).collect()}
    assert got == {(7, "Flu", day(0), day(30), 2, 1, 5.0, 2.0, 2, 3.0), (7, "Flu", day(61), day(61), 1, 0, 1.0, 1.0, 0, 0.0),
                   (7, None, day(1), day(1), 1, 0, 1.0, 1.0, 0, 0.0)}


def expected_costs(claims):
    """(year, month) -> age, claims, billed so far, growth to come; every total is summed over all claims again."""
    month = lambda d: 12 * d.year + d.month
    rows = [(month(d), max(0, month(a) - month(d)), b) for d, b, a in claims if b is not None and math.isfinite(b)]
    now = max((month(a) for d, b, a in claims if b is not None and math.isfinite(b)), default=0)
    age = {s: max(0, now - s) for s, _, _ in rows}
    longest = max((k for _, k, _ in rows), default=0)
    total = lambda upto, older: sum(b for s, k, b in rows if k <= upto and age[s] > older)
    growth = [total(d + 1, d) / total(d, d) if total(d, d) else 1.0 for d in range(longest)]
    return {((s - 1) // 12, (s - 1) % 12 + 1): (a, sum(r[0] == s for r in rows), sum(b for t, _, b in rows if t == s), math.prod(growth[a:]))
            for s, a in age.items()}


def assert_costs(result, claims):
    got = {(r.year, r.month): (r.age, r.claims, r.billed_so_far, r.growth_to_come) for r in result.collect()}
    want = expected_costs(claims)
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k]) for k in want)


def test_final_costs_of_small_tables(spark):
    claims = [(datetime.date(2024, m, 3), float(b), datetime.datetime(2024, m + k, 5)) for m, k, b in
              [(1, 0, 100), (1, 1, 50), (1, 3, 30), (2, 0, 80), (2, 2, 40), (3, 1, 10), (4, 0, 60), (5, 0, 20)]]
    claims += [(datetime.date(2024, 6, 1), 5.0, datetime.datetime(2024, 4, 1)), (datetime.date(2024, 1, 1), None, datetime.datetime(2025, 4, 1)),
               (datetime.date(2024, 1, 1), float("nan"), datetime.datetime(2025, 4, 1)), (datetime.date(2024, 1, 1), float("inf"), datetime.datetime(2025, 4, 1))]
    for some in (claims, claims[:1], claims[3:5], []):
        assert_costs(final_claim_costs(spark.createDataFrame(some, "visit_date date, billed_amt double, arrived timestamp")), some)


def auc(rows):
    """Share of pairs with different outcomes that the probability puts in the right order."""
    yes = [r.probability for r in rows if r.later_high_cost]
    no = [r.probability for r in rows if not r.later_high_cost]
    return sum((y > n) + (y == n) / 2 for y in yes for n in no) / (len(yes) * len(no))


def test_predictions_without_any_outcome(spark, odd_dir):
    early, late = datetime.date(1900, 1, 1), datetime.date(2100, 1, 1)
    for cutoff in (early, late):
        rows = members.predict_high_cost_members(spark, odd_dir, cutoff).collect()
        assert rows and all(0 <= r.probability <= 1 for r in rows)
    assert not any(r.later_high_cost for r in rows)
