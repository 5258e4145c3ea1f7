"""Profile, risk level and risk score on small hand-built members."""

from __future__ import annotations

import datetime as dt

from carepulse.operators import rollups

D = dt.date(2020, 1, 1)


def members(spark, ids):
    return spark.createDataFrame([(i, f"m{i}", 30, "F", "Oslo", D) for i in ids],
                                 "member_id long, name string, age int, gender string, city string, join_date date")


def test_profile_spend_is_multiplied_by_visit_rows(spark):
    m = members(spark, [1, 2, 3])
    txns = spark.createDataFrame([(10, 1, 100.0), (11, 1, 200.0), (12, 3, None)],
                                 "txn_id long, member_id long, amount double")
    visits = spark.createDataFrame([(20, 1), (20, 1), (21, 1), (22, 9)], "visit_id long, member_id long")
    out = {r["member_id"]: r for r in rollups.member_profile(m, txns, visits).collect()}
    assert out[1]["total_spent"] == 900.0 and out[1]["total_visits"] == 2 and out[1]["total_transactions"] == 2
    assert out[2]["total_spent"] is None and out[2]["total_visits"] == 0 and out[2]["total_transactions"] == 0
    assert out[3]["total_spent"] is None and out[3]["total_transactions"] == 1
    true = {r["member_id"]: r["total_spent"] for r in rollups.member_profile(m, txns, visits, fanout=False).collect()}
    assert true[1] == 300.0
    levels = {r["member_id"]: r["risk_level"] for r in rollups.member_risk_level(
        rollups.member_profile(m, txns, visits)).collect()}
    assert levels == {1: "LOW", 2: "LOW", 3: "LOW"}


def test_profile_nan_spend(spark):
    m = members(spark, [1])
    txns = spark.createDataFrame([(10, 1, float("nan")), (11, 1, 5.0)], "txn_id long, member_id long, amount double")
    visits = spark.createDataFrame([], "visit_id long, member_id long")
    row = rollups.member_risk_level(rollups.member_profile(m, txns, visits)).first()
    assert row["total_spent"] != row["total_spent"] and row["risk_level"] == "HIGH"


def test_risk_score_zero_fills_and_ignores_orphans(spark):
    dm = spark.createDataFrame([(1, "a", 30, "F", "Oslo", "Low", 2020), (2, "b", 40, "M", "Rome", "High", 2021)],
                               "member_id long, name string, age int, gender string, city string, "
                               "income_bracket string, join_year int")
    dv = spark.createDataFrame([(1, 30000.0, 100.0, 1, 1), (1, 100.0, None, 0, 0), (9, 1.0, 1.0, 1, 1)],
                               "member_id long, billed_amt double, paid_amt double, is_emergency int, is_high_cost int")
    dt_ = spark.createDataFrame([(1, 6000.0, 1, 1, 1), (9, 1.0, 1, 1, 1)],
                                "member_id long, amount double, is_large_txn int, is_international int, "
                                "merchant_flag int")
    out = {r["member_id"]: r for r in rollups.risk_score(dm, dv, dt_, "2026-01-01 00:00:00").collect()}
    assert set(out) == {1, 2}
    assert out[1]["risk_score"] == 5 + 4 + 3 + 3 + 2 and out[1]["total_visits"] == 2 and out[1]["total_paid"] == 100.0
    assert out[2]["risk_score"] == 0 and out[2]["total_amount"] == 0.0 and out[2]["total_visits"] == 0
