"""High-water marks, upserts and daily runs of the dimensions."""

from __future__ import annotations

import datetime as dt
import uuid

from carepulse.operators import dimensions
from carepulse.operators.incremental import incremental_refresh, merge_upsert
from carepulse.sources.storage import VersionedDataset, work_root

ORDER = ("k", "v", "source_load_time")


def target(spark):
    return VersionedDataset(spark, f"{work_root(spark)}/test-target-{uuid.uuid4().hex[:8]}")


def batch(spark, rows):
    return spark.createDataFrame(rows, "k long, v string, source_load_time timestamp, landed_at timestamp, file_id long")


def test_refresh_skips_rows_not_newer_than_mark(spark):
    t0, t1, t2 = (dt.datetime(2025, 1, d) for d in (1, 2, 3))
    tgt = target(spark)
    assert incremental_refresh(tgt, batch(spark, [(1, "a", t1, t1, 1), (2, "b", t1, t1, 1)]), ["k"], ORDER)
    b2 = batch(spark, [(2, "B", t2, t2, 2), (3, "c", t2, t2, 2), (4, "d", t1, t1, 1), (5, "e", t0, t0, 0)])
    assert incremental_refresh(tgt, b2, ["k"], ORDER)
    got = {r["k"]: r["v"] for r in tgt.read().collect()}
    assert got == {1: "a", 2: "B", 3: "c"}
    version = tgt.current_version()
    assert not incremental_refresh(tgt, b2, ["k"], ORDER)  # a rerun changes nothing
    assert tgt.current_version() == version


def test_merge_upsert_never_deletes(spark):
    t = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    b = spark.createDataFrame([(2, "B"), (3, "c")], "k long, v string")
    assert sorted(tuple(r) for r in merge_upsert(t, b, ["k"]).collect()) == [(1, "a"), (2, "B"), (3, "c")]


def test_partial_version_is_ignored(spark):
    tgt = target(spark)
    tgt.publish(spark.createDataFrame([(1,)], "k long"))
    # A version folder without its commit marker stands for a stopped write.
    spark.createDataFrame([(9,)], "k long").write.parquet(f"{tgt.root}/v000002")
    from carepulse.sources.storage import _fs

    fs, p = _fs(spark, f"{tgt.root}/v000002/_SUCCESS")
    fs.delete(p, False)
    assert [r["k"] for r in tgt.read().collect()] == [1]
    tgt.publish(spark.createDataFrame([(2,)], "k long"))
    assert tgt.current_version() == 3 and [r["k"] for r in tgt.read().collect()] == [2]
