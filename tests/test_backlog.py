"""A long backlog of small deliveries is taken in by a few passes, with the result of one file after another."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from carepulse import schemas
from carepulse.operators import dimensions
from carepulse.plans import build
from carepulse.plans.new_files import CleanedFeeds
from carepulse.sources.feeds import FeedSet
from carepulse.sources.storage import new_run_dir
from carepulse.streaming.changes import ChangeLog
from carepulse.streaming.jobs import CleanVisitsStream

FILES = 24


def test_visits_of_a_backlog_see_the_members_landed_by_then(spark):
    table = lambda feed, rows: spark.createDataFrame(rows, [*schemas.raw_schema(feed).names, "file_id"]) if rows else None
    landed = lambda i: dt.datetime(2025, 3, 1) + dt.timedelta(hours=i)
    # Members and visits land in turn; the member is a year older in each file.
    members = [("7", "Ann", str(30 + i), "F", "Ulm", "2020-01-01", "Active", "Low", i) for i in range(0, FILES, 2)]
    visits = [(str(i), "7", "2025-02-01", "Flu", "10", "5", "Clinic", "no", "Paid", i) for i in range(1, FILES, 2)]
    manifest = spark.createDataFrame([(i, "visits" if i % 2 else "members", f"f{i}", landed(i).date(), landed(i), "") for i in range(FILES)],
                                     "file_id bigint, feed string, file_path string, drop_date date, landed_at timestamp, header_line string")
    feeds = FeedSet(spark, table("members", members), table("visits", visits), None, manifest)
    root = new_run_dir(spark, "backlog-test").removeprefix("file:")
    for i in range(FILES):
        manifest.where(f"file_id = {i}").coalesce(1).write.mode("append").parquet(f"{root}/notices")
        new = max((os.path.join(f"{root}/notices", n) for n in os.listdir(f"{root}/notices") if n.startswith("part-")), key=os.path.getmtime)
        os.utime(new, (1_700_000_000 + i, 1_700_000_000 + i))
    got = CleanVisitsStream(spark, feeds, f"{root}/notices", f"{root}/job").run()
    assert sorted((r["visit_id"], r["age"], r["load_time"]) for r in got.collect()) == [(i, 29 + i, landed(i)) for i in range(1, FILES, 2)]
    assert 1 < sum(n.isdigit() for n in os.listdir(f"{root}/job/_checkpoint/commits")) < FILES // 2


def test_change_batches_share_their_reads(spark):
    batches = 80
    rows = [(i, i, str(i % 9), i, "update", "Ulm", "Active", "Low") for i in range(batches)]
    table = spark.createDataFrame(rows, "notice_id long, batch_id long, member_id string, change_no long, op string, "
                                        "city string, member_status string, income_bracket string")
    log = ChangeLog(spark, new_run_dir(spark, "backlog-test"))
    spark.sparkContext.setJobGroup("backlog", "change batches")
    log.take_in_all(table)
    spark.sparkContext.setJobGroup("other", "")
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("backlog")) < batches
    assert log.batches() == list(range(batches)) and any(s.level for s in log.segments())
    got = log.checked_state().collect()
    assert len(got) == 9 and all(r["same_as_log"] and r["change_no"] >= batches - 9 for r in got)


@pytest.fixture(scope="module")
def daily_files(spark):
    """A member file and a payment file on each of ``FILES`` days; the member moves every other day."""
    landed = lambda i: dt.datetime(2025, 3, 1, 6) + dt.timedelta(days=i)

    def table(feed, rows):
        fields = ", ".join(f"{f.name} string" for f in schemas.raw_schema(feed))
        return spark.createDataFrame(rows, f"{fields}, file_id bigint")

    members = [("7", "Ann", "30", "F", f"Town {i // 2}", "2020-01-01", "Active", "Low", i) for i in range(FILES)]
    visits = [("1", "7", "2025-02-01", "Flu", "10", "5", "Clinic", "no", "Paid", 2 * FILES)]
    payments = [(str(i // 3), "7", "2025-02-01", "Food", str(i), "Cash", "Shop", "no", FILES + i) for i in range(FILES)]
    files = [(i, "members", landed(i)) for i in range(FILES)] + [(FILES + i, "transactions", landed(i)) for i in range(FILES)]
    manifest = spark.createDataFrame([*files, (2 * FILES, "visits", landed(0))], "file_id bigint, feed string, landed_at timestamp")
    return FeedSet(spark, table("members", members), table("visits", visits), table("transactions", payments), manifest)


def _same_rows(a, b):
    return sorted(map(str, a.collect())) == sorted(map(str, b.select(a.columns).collect()))


def test_new_files_of_a_backlog_take_few_runs(spark, daily_files):
    cleaned = CleanedFeeds(daily_files, new_run_dir(spark, "backlog-test"))
    assert 1 < cleaned.bring_up_to_date() <= dimensions.BACKLOG_RUNS
    assert _same_rows(cleaned.transactions().drop("load_time"), build.cleaned_transactions(daily_files))
    assert cleaned.visits().select("age", F.to_date("load_time")).collect() == [(30, dt.date(2025, 3, 1))]
