"""Reports checked against brute-force pandas versions over the same dimensions."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from carepulse.operators import analytics, approx, fraud, identity, matching, segmentation
from carepulse.plans import build
from carepulse.sources.feeds import FeedSet


@pytest.fixture(scope="module")
def feeds(spark, sf001):
    return FeedSet.from_directory(spark, sf001)


@pytest.fixture(scope="module")
def txns(feeds):
    return build.dim_transactions(feeds).cache()


@pytest.fixture(scope="module")
def visits(feeds):
    return build.dim_visits_merged(feeds).cache()


@pytest.fixture(scope="module")
def scores(feeds):
    return build.risk_score_mart(feeds).cache()


def finite(s):
    return s.notna() & ~np.isnan(s.astype(float))


def test_rolling_30d(txns):
    got = analytics.rolling_30d_member_spend(txns).toPandas()
    t = txns.select("member_id", "txn_date", "amount").toPandas()
    t = t[finite(t["amount"])]
    t["txn_date"] = pd.to_datetime(t["txn_date"])
    sample = got.sample(n=min(300, len(got)), random_state=1)
    by_member = dict(tuple(t.groupby("member_id")))
    for _, r in sample.iterrows():
        m = by_member[r["member_id"]]
        d = pd.Timestamp(r["txn_date"])
        win = m[(m["txn_date"] <= d) & (m["txn_date"] >= d - pd.Timedelta(days=29))]
        assert r["txn_count_30d"] == len(win)
        assert math.isclose(r["spend_30d"], win["amount"].sum(), rel_tol=1e-9, abs_tol=1e-6)
        assert math.isclose(r["day_spend"], m[m["txn_date"] == d]["amount"].sum(), rel_tol=1e-9, abs_tol=1e-6)


def test_readmission(visits):
    got = analytics.readmission_within_30d(visits).toPandas().set_index("visit_id")
    v = visits.select("visit_id", "member_id", "visit_date").toPandas().sort_values(["member_id", "visit_date", "visit_id"])
    v["next"] = v.groupby("member_id")["visit_id"].shift(-1)
    v["next_date"] = v.groupby("member_id")["visit_date"].shift(-1)
    assert len(got) == len(v)
    for _, r in v.iterrows():
        g = got.loc[r["visit_id"]]
        if pd.isna(r["next"]):
            assert pd.isna(g["next_visit_id"]) and not g["readmit_30d"]
        else:
            gap = (r["next_date"] - r["visit_date"]).days
            assert g["next_visit_id"] == r["next"] and g["days_to_next"] == gap and g["readmit_30d"] == (gap <= 30)


def test_nearest_visit(txns, visits):
    got = matching.healthcare_payment_claim_match(txns, visits).toPandas().set_index("txn_id")
    t = txns.select("txn_id", "member_id", "txn_date", "category").toPandas()
    t = t[t["category"].fillna("").str.strip() == "Healthcare"]
    v = visits.select("visit_id", "member_id", "visit_date").toPandas()
    by_member = dict(tuple(v.groupby("member_id")))
    assert len(got) == len(t)
    for _, r in t.iterrows():
        cand = by_member.get(r["member_id"])
        best = None
        if cand is not None:
            gaps = cand.assign(gap=(r["txn_date"] - cand["visit_date"]).apply(lambda x: x.days))
            gaps = gaps[gaps["gap"].abs() <= 7]
            if len(gaps):
                best = gaps.assign(a=gaps["gap"].abs()).sort_values(["a", "visit_date", "visit_id"]).iloc[0]
        g = got.loc[r["txn_id"]]
        if best is None:
            assert pd.isna(g["visit_id"])
        else:
            assert g["visit_id"] == best["visit_id"] and g["day_gap"] == best["gap"]


def test_top_risk_members(scores):
    got = analytics.top_risk_members(scores).toPandas()
    s = scores.select("member_id", "risk_score", "total_amount").toPandas()
    s["amt_key"] = s["total_amount"].fillna(-np.inf).replace(np.nan, np.inf)
    s["amt_key"] = np.where(np.isnan(s["total_amount"]), np.inf, s["total_amount"])
    want = s.sort_values(["risk_score", "amt_key", "member_id"], ascending=[False, False, True]).head(100)
    assert list(got.sort_values("rank")["member_id"]) == list(want["member_id"])
    assert list(got.sort_values("rank")["rank"]) == list(range(1, len(want) + 1))


def test_spend_quartiles(scores):
    got = segmentation.member_spend_quartiles(scores).toPandas().set_index("member_id")
    s = scores.select("member_id", "total_amount", "total_visits").toPandas()
    n = len(s)

    def ntile(order):
        base, extra = divmod(n, 4)
        sizes = [base + 1 if i < extra else base for i in range(4)]
        labels = np.repeat(np.arange(1, 5), sizes)
        return pd.Series(labels, index=order)

    amt_key = np.where(np.isnan(s["total_amount"]), np.inf, s["total_amount"])
    spend_order = s.assign(k=amt_key).sort_values(["k", "member_id"])["member_id"].values
    visit_order = s.sort_values(["total_visits", "member_id"])["member_id"].values
    sq, vq = ntile(spend_order), ntile(visit_order)
    assert len(got) == n
    assert (got.loc[sq.index, "spend_quartile"].values == sq.values).all()
    assert (got.loc[vq.index, "visit_quartile"].values == vq.values).all()


def test_identity_clusters_match_union_find(feeds):
    members = build.dim_members(feeds)
    got = identity.member_identity_clusters(members).toPandas().set_index("member_id")
    m = members.select("member_id", "name", "join_date", "city").toPandas()
    m["n"] = m["name"].fillna("").str.strip().str.replace(r"\s+", " ", regex=True).str.lower()
    m = m[m["n"] != ""]
    parent = {i: i for i in m["member_id"]}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for keys in (["n", "join_date"], ["n", "c"]):
        mm = m.assign(c=m["city"].str.lower()).dropna(subset=keys)
        for _, grp in mm.groupby(keys):
            ids = list(grp["member_id"])
            for other in ids[1:]:
                a, b = find(ids[0]), find(other)
                if a != b:
                    parent[max(a, b)] = min(a, b)
    comps = {}
    for i in parent:
        comps.setdefault(find(i), []).append(i)
    want = {i: (min(c), len(c)) for c in comps.values() if len(c) > 1 for i in c}
    assert len(got) == len(want)
    for i, (cid, size) in want.items():
        assert (got.loc[i, "cluster_id"], got.loc[i, "cluster_size"]) == (cid, size)


def test_approx_error_bounds(txns, visits, scores, feeds):
    q = approx.approx_billed_quantiles(visits).toPandas()
    v = visits.select("diagnosis", "billed_amt").toPandas()
    v = v[finite(v["billed_amt"])]
    v["diagnosis"] = v["diagnosis"].str.strip()
    for _, r in q.iterrows():
        vals = np.sort(v[v["diagnosis"].fillna("<null>") == (r["diagnosis"] if r["diagnosis"] is not None else "<null>")]
                       ["billed_amt"].values)
        n = len(vals)
        assert n == r["visits"]
        for p, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = np.searchsorted(vals, r[col], "left") + 1
            hi = np.searchsorted(vals, r[col], "right")
            target = p * n
            assert r[col] in vals and (abs(lo - target) <= 0.01 * n + 1 or abs(hi - target) <= 0.01 * n + 1
                                       or lo <= target <= hi)
    d = approx.approx_distinct_members_monthly(build.cleaned_transactions(feeds), build.cleaned_visits(feeds)).toPandas()
    t = build.cleaned_transactions(feeds).select("member_id", "year", "month").toPandas()
    exact = t.groupby(["year", "month"])["member_id"].nunique()
    for _, r in d.iterrows():
        e = exact.get((r["year"], r["month"]), 0)
        assert (e < 100 and r["payers_est"] == e) or abs(r["payers_est"] - e) <= 0.05 * e
    top = approx.approx_top_merchants(build.cleaned_transactions(feeds)).toPandas()
    mer = build.cleaned_transactions(feeds).select("merchant").toPandas()["merchant"].dropna().str.strip()
    counts, n = mer.value_counts(), mer.notna().sum()
    heavy = set(counts[counts >= 0.01 * n].index)
    assert heavy <= set(top["merchant"]) and len(top) <= 50
    assert all(counts[m] >= 0.005 * n and abs(counts[m] - c) <= 0.001 * n for m, c in zip(top["merchant"], top["est_count"]))


def test_kmeans_laws(scores):
    seg = segmentation.kmeans_segments(scores).toPandas().set_index("member_id")
    feats = segmentation.segment_features(scores).toPandas().set_index("member_id")
    x = feats.loc[seg.index, list(segmentation.SEGMENT_FEATURES)].values
    labels = seg["segment"].values
    assert set(labels) == set(range(5))
    centres = np.array([x[labels == k].mean(axis=0) for k in range(5)])
    assert (np.diff(centres[:, 0]) >= 0).all()
    d = np.sqrt(((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2))
    assert (d[np.arange(len(x)), labels] <= d.min(axis=1) + 1e-6).all()
    assert np.allclose(seg["distance"].values, d[np.arange(len(x)), labels], atol=1e-6)


def test_member_visit_surges(visits):
    got = analytics.member_visit_surges(visits).toPandas()
    v = visits.select("member_id", "visit_date").toPandas()
    v["m"] = pd.to_datetime(v["visit_date"]).dt.to_period("M")
    monthly = v.groupby(["member_id", "m"]).size().rename("visits").reset_index().sort_values(["member_id", "m"])
    want = set()
    for mid, grp in monthly.groupby("member_id"):
        counts = grp["visits"].tolist()
        months = grp["m"].tolist()
        for i in range(len(counts)):
            by_month = dict(zip(months, counts))
            hist = [by_month.get(months[i] - k, 0) for k in range(1, 7) if months[i] - k >= months[0]]
            if len(hist) < 3 or not sum(hist):
                continue
            mean, sd = float(np.mean(hist)), float(np.std(hist))
            spread = sd if sd > 0 else mean
            if (counts[i] - mean) / spread > 3.0:
                want.add((mid, months[i].year, months[i].month))
    assert set(zip(got["member_id"], got["year"], got["month"])) == want


def test_payments_of_one_very_active_member_are_split(spark):
    """Half of the payments belong to one member; several tasks share them in the join to the member's mean."""
    conf = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k", "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {k: spark.conf.get(k) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        rows = spark.range(0, 200_000, 1, 8).select(
            F.col("id").alias("txn_id"), F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 1000).alias("member_id"),
            F.when(F.col("id") == 4, 1e6).otherwise(F.col("id") % 7).cast("double").alias("amount"))
        got = analytics.transaction_amount_outliers(rows)
        assert [r["txn_id"] for r in got.collect()] == [4]
        assert "skew=true" in got._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_fraud_scores_without_decided_cases(spark, sf0001):
    feeds = FeedSet.from_directory(spark, sf0001)
    txns = build.dim_transactions(feeds)
    got = fraud.fraud_scores(txns, feeds.fraud_cases.limit(0)).groupBy("fraud_score", "labeled").count().collect()
    assert [tuple(r) for r in got] == [(0.0, False, txns.count())]
