"""Merging a month's small files."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from carepulse.sources.storage import new_run_dir
from carepulse.streaming.landing import BatchLog
from carepulse.streaming.months import MonthFiles

SCHEMA = T.StructType([T.StructField("txn_id", T.LongType()), T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType())])


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


@pytest.fixture
def log(spark):
    return BatchLog(spark, new_run_dir(spark, "months-test"), SCHEMA)


def add(log: BatchLog, batch: int) -> list[tuple]:
    new = [(i, 2025, 1 + (i + batch) % 2) for i in range(40)] * 2
    log.append(batch, log.spark.createDataFrame(new, SCHEMA).repartition(2), ("year", "month"))
    return new


def test_rows_stay_and_files_become_few(log):
    want = [r for b in (3, 7, 9) for r in add(log, b)]
    files = MonthFiles(log)
    first = rows(files.compact())
    assert [r[:3] for r in first] == [(2025, 1, 120), (2025, 2, 120)] and all(r[3] >= 3 and r[4] == 1 for r in first)
    assert rows(files.read()) == sorted(want) == rows(log.read().drop("batch_id"))
    parts = files.parts()
    assert [(*r[:3], 1, 1) for r in first] == rows(files.compact()) and files.parts() == parts  # nothing left to do
    want += add(log, 12)
    assert rows(files.read()) == sorted(want)
    assert all(r[4] == 1 for r in rows(files.compact())) and rows(files.read()) == sorted(want)


def test_large_files_are_left_alone(log):
    want = [r for b in (1, 2, 3) for r in add(log, b)]
    size = min(s for parts in MonthFiles(log).parts().values() for p in parts for s in p.sizes)
    files = MonthFiles(log, size)  # no file is under half of that
    before = files.parts()
    assert all(r[3] == r[4] for r in rows(files.compact())) and files.parts() == before
    files = MonthFiles(log, 3 * size)
    assert all(r[4] < r[3] for r in rows(files.compact())) and rows(files.read()) == sorted(want)
    assert all(files._small(parts) < 2 for parts in files.parts().values())


def test_stopped_merge_does_not_count(log, monkeypatch):
    want = [r for b in (1, 2) for r in add(log, b)]
    files = MonthFiles(log)
    files.compact()
    monkeypatch.setattr("carepulse.streaming.months.is_committed", lambda *_: False)  # as if no merge had ended
    assert rows(files.read()) == sorted(want) and not any(p.merged for parts in files.parts().values() for p in parts)
    monkeypatch.undo()
    assert rows(files.read()) == sorted(want)


def test_no_files(log):
    assert MonthFiles(log).compact().collect() == []
