"""Stream batches over a backlog of landed files: few of them, each reading its files once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Row

from carepulse import schemas
from carepulse.sources.feeds import FeedSet
from carepulse.streaming.jobs import CleanVisitsStream, DailySpendStream
from carepulse.streaming.landing import BACKLOG_BATCHES, ordered_files, run_landing_stream

DAY = dt.datetime(2025, 3, 1)


def landed(file_id: int, feed: str, hour: int) -> Row:
    return Row(file_id=file_id, feed=feed, landed_at=DAY + dt.timedelta(hours=hour))


def counted_feed(spark, feed: str, rows: list[tuple]):
    """A feed table, and a counter of the rows that jobs read from it."""
    read = spark.sparkContext.accumulator(0)

    def count(row):
        read.add(1)
        return row

    schema = schemas.raw_schema(feed).add("file_id", "long")
    return spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(count), schema, verifySchema=False), read


def test_backlog_takes_few_batches(spark, tmp_path):
    for i in range(8):
        notice = [(i, "visits", f"visits/{i}.csv", DAY.date(), DAY + dt.timedelta(hours=i), "")]
        spark.createDataFrame(notice, schemas.MANIFEST_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/parts/{i}")
        (tmp_path / "notices").mkdir(exist_ok=True)
        part = next((tmp_path / "parts" / str(i)).glob("*.parquet"))
        (tmp_path / "notices" / f"{i}.parquet").write_bytes(part.read_bytes())
    batches = []
    run_landing_stream(spark, f"{tmp_path}/notices", f"{tmp_path}/checkpoint",
                       lambda batch, _: batches.append([f["file_id"] for f in ordered_files(batch)]), "backlog")
    assert len(batches) <= BACKLOG_BATCHES
    assert sorted(sum(batches, [])) == list(range(8))


def test_visits_are_read_once_and_meet_the_member_known_when_they_landed(spark, tmp_path):
    members = [("1", "Ann", age, "F", "Town", "2020-01-01", "Active", "Low", file) for age, file in ((30, 11), (31, 13))]
    visits = [("7", member, "2025-02-01", "Flu", "300", "200", "Clinic", "0", "Paid", file)
              for member in ("1", "2") for file in (20, 22, 23, 24)]
    visit_feed, read = counted_feed(spark, "visits", visits)
    member_feed, _ = counted_feed(spark, "members", members)
    job = CleanVisitsStream(spark, FeedSet(spark, member_feed, visit_feed, None, None), "", str(tmp_path))
    job.handle_files(0, [landed(20, "visits", 0), landed(11, "members", 1), landed(22, "visits", 2),
                         landed(13, "members", 3), landed(23, "visits", 3), landed(24, "visits", 4)])
    assert read.value == len(visits)
    got = {(r["member_id"], (r["load_time"] - DAY).seconds // 3600): r["age"] for r in job.result().collect()}
    assert got == {(1, 0): None, (1, 2): 30, (1, 3): 31, (1, 4): 31, (2, 0): None, (2, 2): None, (2, 3): None, (2, 4): None}


def test_payments_are_read_once_for_spend_and_metrics(spark, tmp_path):
    payments = [("1", "5", "2025-02-20", "Food", "10.50", "Card", "Shop", "0", 31), ("2", "5", "2025-02-01", "Food", "4", "Card", "Shop", "0", 32),
                ("3", "5", "2025-02-20", "Food", "2", "Card", "Shop", "0", 32), ("4", None, "2025-02-20", "Food", "1", "Card", "Shop", "0", 32)]
    feed, read = counted_feed(spark, "transactions", payments)
    job = DailySpendStream(spark, FeedSet(spark, None, None, feed, None), "", str(tmp_path))
    job.handle_files(0, [landed(31, "transactions", 0), landed(32, "transactions", 1)])
    assert read.value == len(payments)
    assert [tuple(r) for r in job.result().collect()] == [(5, dt.date(2025, 2, 20), 12.5, 2)]
    metrics = {r["file_id"]: (r["raw_rows"], r["kept_rows"], r["late_rows"]) for r in job.file_metrics().collect()}
    assert metrics == {31: (1, 1, 0), 32: (3, 2, 1)}
