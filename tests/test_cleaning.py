"""Cleaning of literal raw rows: survivor rule, drops, enrichment, readers."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from carepulse import schemas
from carepulse.operators import cleaning
from carepulse.sources import feeds as feed_io
from carepulse.sources.loader import ColumnCollisionError, conform_columns

RUN_TS = "2026-01-01 00:00:00"


def members_frame(spark, rows):
    return spark.createDataFrame(rows, schemas.raw_schema("members").add("file_id", "long").add(
        "landed_at", "timestamp"))


def test_survivor_takes_latest_file_then_greatest_row(spark):
    t1, t2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
    rows = [
        ("1", "Ann", 30, "F", "a", "2020-01-01", None, None, 10, t1),
        ("1", "Bob", 31, "M", "b", "2020-01-01", "Active", "Low", 11, t2),
        ("1", "Amy", 31, "M", "b", "2020-01-01", "Active", "Low", 11, t2),
        ("2", "Cat", 40, None, "c", "bad", None, None, 10, t1),
        (None, "Nul", 50, "x", "d", None, None, None, 10, t1),
        ("n/a", "Bad", 60, "x", "d", None, None, None, 11, t2),
    ]
    out = {r["member_id"]: r for r in cleaning.clean_members(members_frame(spark, rows), RUN_TS).collect()}
    assert set(out) == {1, 2, None}
    assert out[1]["name"] == "Bob"  # latest file, then greatest name
    assert out[2]["gender"] == "U" and out[2]["join_date"] is None and out[2]["member_status"] == "Active"
    assert out[2]["income_bracket"] == "Unknown"
    assert out[None]["name"] == "Bad"  # NULL ids form one group, latest file wins


def test_visit_rows_dropped_and_kept(spark):
    rows = [("1", "n/a", "2025-01-02", "flu", "100", "90", "p", "1", "paid", 1),
            ("2", "5", "not-a-date", "flu", "100", "90", "p", "1", "paid", 1),
            ("bad", "5", "2025-01-02", "flu", "100", "120", "p", "TRUE", "paid", 1)]
    raw = spark.createDataFrame(rows, schemas.raw_schema("visits").add("file_id", "long"))
    out = cleaning.clean_visit_rows(raw, RUN_TS, carry=()).collect()
    assert len(out) == 1
    r = out[0]
    assert r["visit_id"] is None and r["member_id"] == 5 and r["bill_gap"] == -20.0 and r["is_emergency"] == 0


def test_visits_keep_orphans_with_null_demographics(spark):
    members = spark.createDataFrame([(5, 40, "F", "High")], "member_id long, age int, gender string, income_bracket string")
    rows = [("1", "5", "2025-01-02", "flu", "100", "90", "p", "1", "paid", 1),
            ("2", "6", "2025-01-02", "flu", "100", "90", "p", "1", "paid", 1)]
    raw = spark.createDataFrame(rows, schemas.raw_schema("visits").add("file_id", "long"))
    out = {r["visit_id"]: r for r in cleaning.clean_visits(raw, members, RUN_TS).collect()}
    assert out[1]["age"] == 40 and out[2]["age"] is None
    assert list(cleaning.clean_visits(raw, members, RUN_TS).columns) == list(cleaning.VISIT_OUTPUT)


def test_transaction_flags(spark):
    rows = [("1", "5", "2025-03-04", "fraud-suspect", "5000", "upi", "Unknown Traders", "True", 1),
            ("2", "5", "2025-02-30", "food", "10", "card", "shop", "1", 1)]
    raw = spark.createDataFrame(rows, schemas.raw_schema("transactions").add("file_id", "long"))
    out = cleaning.clean_transactions(raw, RUN_TS).collect()
    assert len(out) == 1
    r = out[0]
    assert (r["category"], r["payment_method"], r["merchant"]) == ("Fraud-suspect", "Upi", "Unknown Traders")
    assert (r["is_large_txn"], r["merchant_flag"], r["is_international"], r["year"], r["month"]) == (1, 1, 1, 2025, 3)


def test_csv_scan_binds_by_position(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "m.csv"), "w") as fh:
        # Made-up member rows; the header names are in another order on purpose.
        fh.write("name,member_id,age,gender,city,join_date,member_status,income_bracket\n")
        fh.write("1,Ann,x,F,Oslo,2020-01-01,Active,Low,EXTRA\n")
        fh.write("2,Bob\n")
    df = feed_io.csv_scan(spark, folder, schemas.raw_schema("members"))
    rows = sorted(df.collect(), key=lambda r: r["member_id"])
    assert rows[0]["member_id"] == "1" and rows[0]["name"] == "Ann" and rows[0]["age"] is None
    assert rows[1]["member_id"] == "2" and rows[1]["city"] is None


def test_conform_columns(spark):
    df = spark.createDataFrame([(1, None)], "`a.b` int, c string").select("`a.b`", F.lit(None).alias("v"))
    out = conform_columns(df)
    assert out.columns == ["A_B", "V"] and dict(out.dtypes)["V"] == "string"
    clash = spark.createDataFrame([(1, 2)], "`a.b` int, a_b int")
    try:
        conform_columns(clash)
    except ColumnCollisionError:
        pass
    else:
        raise AssertionError("a rename collision must be an error")


def test_feed_tables_bind_by_position(spark, sf0001):
    df = feed_io.read_feed_table(spark, os.path.join(sf0001, "txn_feed.parquet"), "transactions")
    assert df.columns == list(schemas.TRANSACTION_COLUMNS) + ["file_id"]
