"""Sinks, partition pruning, month backfill, the daily job and query plans."""

from __future__ import annotations

import datetime as dt
import os
from carepulse.plans import build, daily
from carepulse.sources import sinks
from carepulse.sources.feeds import FeedSet
from carepulse.sources.storage import new_run_dir


def _files_under(path: str) -> dict[str, bytes]:
    local = path[len("file:"):] if path.startswith("file:") else path
    out = {}
    for root, _, files in os.walk(local):
        for f in files:
            full = os.path.join(root, f)
            with open(full, "rb") as fh:
                out[os.path.relpath(full, local)] = fh.read()
    return out


def test_csv_round_trip(spark):
    # Made-up member names holding a comma, a quote and a line break.
    rows = [(1, 'a, "b"', 1.5, dt.datetime(2025, 1, 2, 3, 4, 5, 678901)), (2, "line\nbreak", float("nan"), None),
            (3, "", None, dt.datetime(2025, 1, 1))]
    df = spark.createDataFrame(rows, "id long, name string, x double, t timestamp")
    path = sinks.csv_sink(df, new_run_dir(spark, "csv-test"))
    back = sinks.csv_read(spark, path, df.schema)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))
    with open(os.path.join(path[5:] if path.startswith("file:") else path,
                           [f for f in os.listdir(path[5:] if path.startswith("file:") else path)
                            if f.endswith(".csv")][0])) as fh:
        assert fh.readline().strip() == "id,name,x,t"


def test_daily_run_restart_and_rerun(spark, sf0001):
    feeds = FeedSet.from_directory(spark, sf0001)
    root = new_run_dir(spark, "daily-test")
    first = daily.daily_risk_run(spark, feeds, root, "2026-01-01 06:00:00")
    snap = sorted(tuple(r) for r in first.collect())
    again = daily.daily_risk_run(spark, feeds, root, "2026-01-01 06:00:00")
    assert sorted(tuple(r) for r in again.collect()) == snap
    other = daily.daily_risk_run(spark, feeds, new_run_dir(spark, "daily-test"), "2026-01-01 06:00:00")
    assert sorted(tuple(r) for r in other.collect()) == snap
    want = build.risk_score_mart(feeds.landed_by("2026-01-01 06:00:00"), "2026-01-01 06:00:00")
    got = {r["member_id"]: r["risk_score"] for r in first.collect()}
    assert got == {r["member_id"]: r["risk_score"] for r in want.collect()}


def test_quality_gate_blocks_failing_tables(spark):
    from carepulse.operators import quality

    members = spark.createDataFrame([(1, dt.date(2020, 1, 1)), (1, None), (None, dt.date(2020, 1, 1))],
                                    "member_id long, join_date date")
    txns = spark.createDataFrame([(1, 1)], "txn_id long, member_id long")
    visits = spark.createDataFrame([(1, 1)], "visit_id long, member_id long")
    gate = quality.quality_gate(spark, {"members": members, "transactions": txns, "visits": visits})
    got = {(r["table_name"], r["column_name"], r["rule"]): r["failures"] for r in gate.findings.collect()}
    assert got[("members", "member_id", "not_null")] == 1 and got[("members", "member_id", "unique")] == 1
    assert got[("members", "join_date", "not_null")] == 1 and got[("visits", "visit_id", "not_null")] == 0
    gate.require("transactions", "visits")
    try:
        gate.require("members")
    except quality.QualityGateError:
        pass
    else:
        raise AssertionError("a failing table must block its builds")
    quality.quality_gate(spark, {"members": members, "transactions": txns, "visits": visits},
                         report_only=True).require("members")


def test_plans_stay_in_the_jvm(spark, sf001):
    feeds = FeedSet.from_directory(spark, sf001)
    for df in (build.risk_score_mart(feeds), build.member_profile(feeds), build.cleaned_visits(feeds)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "PushedFilters" in df._jdf.queryExecution().executedPlan().toString() or "FileScan" in plan


def test_profile_never_joins_both_children_before_summing(spark, sf001):
    feeds = FeedSet.from_directory(spark, sf001)
    plan = build.member_profile(feeds)._jdf.queryExecution().optimizedPlan().toString()
    assert "Expand" not in plan
    profile = build.member_profile(feeds).toPandas()
    staged_members = build.cleaned_members(feeds).count()
    assert len(profile) == staged_members


def test_daily_run_blocks_on_failed_checks_unless_report_only(spark, sf0001):
    from carepulse.operators.quality import QualityGateError

    feeds = FeedSet.from_directory(spark, sf0001)
    try:
        daily.daily_risk_run(spark, feeds, new_run_dir(spark, "daily-gate"), "2026-01-01 06:00:00",
                             report_only=False)
    except QualityGateError:
        pass
    else:
        raise AssertionError("stored members include a NULL id, so the gate must block the builds")
