"""Jobs over cutoffs, marks, loads and generated feeds."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from carepulse.operators import approx
from carepulse.plans import build
from carepulse.sources.feeds import FeedSet
from carepulse.sources.storage import new_run_dir


@pytest.fixture(scope="module")
def feeds(spark, sf001):
    return FeedSet.from_directory(spark, sf001)


def test_spend_deciles(spark, feeds):
    scores = build.risk_score_mart(feeds).cache()
    got = approx.approx_member_spend_quantiles(scores).toPandas().sort_values("decile")
    vals = np.sort(scores.where(~F.isnan("total_amount")).toPandas()["total_amount"].values)
    m = len(vals)
    assert list(got["decile"]) == list(range(1, 10)) and (got["members"] == m).all()
    for _, r in got.iterrows():
        lo, hi = np.searchsorted(vals, r["spend"], "left") + 1, np.searchsorted(vals, r["spend"], "right")
        target = r["decile"] * m / 10
        assert lo - 0.01 * m - 1 <= target <= hi + 0.01 * m + 1
