"""Cast, flag and title-case rules on literal edge rows."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from carepulse.functions import casts as C
from carepulse.functions.scoring import risk_tier, weighted_score


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_id_cast(spark):
    values = ["7", "+7", "7.9", "abc", "1e3", "12345678901234567890", " 123 ", "-123", "123x", None, ".5", "n/a"]
    assert one_col(spark, values, C.id_cast) == [7, 7, 7, None, None, None, 123, -123, None, None, None, None]


def test_amount_cast(spark):
    got = one_col(spark, ["1e3", "1,000", "NaN", " 12.50 ", "-45.10", "12.5.0", "", "tbd", "1d", "Infinity", None],
                  C.amount_cast)
    assert got[0] == 1000.0 and got[1] is None and math.isnan(got[2])
    assert got[3:] == [12.5, -45.1, None, None, None, None, None, None]


def test_date_cast(spark):
    got = one_col(spark, ["2025-01-05", "2025-02-30", "05/01/2025", "2025-1-5", " 2025-06-01", "", None],
                  C.date_cast)
    assert got == [dt.date(2025, 1, 5), None, None, None, None, None, None]


def test_truthy_flag(spark):
    assert one_col(spark, ["1", "true", "True", "TRUE", "yes", None, "0"], C.truthy_flag) == [1, 1, 1, 0, 0, 0, 0]


def test_gender(spark):
    values = [None, "male", "FEMALE", "other", "f", "x", " male", "M", "F", "Other", " M"]
    assert one_col(spark, values, C.standardize_gender) == ["U", "M", "F", "O", "F", "X", " Male", "M", "F", "O", " M"]


def test_title_case_splits_on_spaces_only(spark):
    got = one_col(spark, ["COVID", "UPI", "Fraud-Suspect", "unknown traders", "ÉCOLE café"], C.title_case)
    assert got == ["Covid", "Upi", "Fraud-suspect", "Unknown Traders", "École Café"]


def test_threshold_flags(spark):
    billed = one_col(spark, [19999.99, 20000.0, None, float("nan")], lambda c: C.threshold_flag(c, 20000.0), "double")
    assert billed == [0, 1, 0, 1]
    amount = one_col(spark, [4999.99, 5000.0], lambda c: C.threshold_flag(c, 5000.0), "double")
    assert amount == [0, 1]


def test_merchant_flags(spark):
    values = ["SUSPECT", "Unknown Traders", "Shop", None, "fraud", "Fraud Mart"]
    assert one_col(spark, values, C.keyword_flag_contains) == [1, 1, 0, 0, 1, 1]
    assert one_col(spark, values, C.keyword_flag_exact) == [1, 0, 0, 0, 1, 0]


def test_risk_tier_boundaries(spark):
    rows = [(9999.99, 0), (10000.0, 0), (50000.0, 0), (50000.01, 0), (80000.0, 0), (80000.01, 0),
            (None, 10), (None, 11), (float("nan"), 0), (60000.0, 11)]
    df = spark.createDataFrame(rows, "spend double, visits long")
    got = [r[0] for r in df.select(risk_tier("spend", "visits")).collect()]
    assert got == ["LOW", "MEDIUM", "MEDIUM", "LOW", "LOW", "HIGH", "LOW", "HIGH", "HIGH", "HIGH"]


def test_weighted_score(spark):
    df = spark.createDataFrame([(1, 2, 3, 4, 5), (None, None, None, None, None)],
                               "high_cost_visits long, emergency_visits long, large_txn_count long, "
                               "suspicious_merchant_txn_count long, international_txn_count long")
    assert [r[0] for r in df.select(weighted_score()).collect()] == [5 + 8 + 9 + 12 + 10, 0]


def test_end_of_day(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 3, 4, 5, 6, 7),)], "t timestamp")
    assert df.select(C.end_of_day("t")).first()[0] == dt.datetime(2025, 3, 4, 23, 59, 59, 999999)


def test_a_text_is_matched_once(spark):
    # Most of the time of cleaning goes into patterns.
    for cast, pattern in ((C.id_cast, C.ID_PATTERN), (C.amount_cast, C.AMOUNT_PATTERN), (C.date_cast, C.DATE_PATTERN)):
        plan = spark.createDataFrame([("1",)], "text string").select(cast("text").alias("value"))
        assert plan._jdf.queryExecution().analyzed().toString().count(pattern) == 1
