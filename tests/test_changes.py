"""The compacted log of change notices, and the erasure of deleted members."""

from __future__ import annotations

import random

import pytest

from carepulse.operators.erasure import ErasedMembers, MemberTable
from carepulse.plans import changes, daily
from carepulse.sources.feeds import FeedSet
from carepulse.sources.storage import VersionedDataset, new_run_dir
from carepulse.streaming.changes import ChangeLog

SCHEMA = "notice_id long, batch_id long, member_id string, change_no long, op string, city string, member_status string, income_bracket string"


def notices(seed: int) -> list[tuple]:
    """Invented notices: late, repeated, without a member or number, and of members that come back."""
    rng = random.Random(seed)
    rows = []
    for i in range(90):
        member = rng.choice(["1", " 2 ", "3.0", "4", "5", None, "x7"])
        number = rng.choice([None, *[i // 2 + rng.randint(-9, 9) for _ in range(9)]])
        op = rng.choice(["update", "delete", "delete", None])
        rows.append((i, i // 10 * 3, member, number, op, rng.choice(["Ulm", None]), rng.choice(["Active", None]), rng.choice(["Low", None])))
    return rows


def expected(rows: list[tuple]) -> list[tuple]:
    best: dict[int, list] = {}
    for notice, _, member, number, op, *values in rows:
        if member in (None, "x7") or number is None:
            continue
        now = best.setdefault(int(float(member)), [(-1000, -1), None, 0])
        now[2] += 1
        if (number, notice) > now[0]:
            now[:2] = (number, notice), (True, None, None, None) if op == "delete" else (False, *values)
    return sorted((m, key[0], *state, n, True) for m, (key, state, n) in best.items())


def result(log: ChangeLog) -> list[tuple]:
    return sorted(tuple(r) for r in log.checked_state().collect())


@pytest.mark.parametrize("seed, every", [(1, 2), (2, 3)])
def test_compacted_state_equals_the_notices(spark, seed, every):
    rows = notices(seed)
    table = spark.createDataFrame(rows, SCHEMA)
    log = ChangeLog(spark, new_run_dir(spark, "changes-test"), every)
    log.take_in_all(table.where("batch_id < 12"))
    assert result(log) == expected([r for r in rows if r[1] < 12])
    again = ChangeLog(spark, log.root, every)
    again.take_in_all(table)
    assert result(again) == expected(rows)
    assert len(again.segments()) < 9 and again.batches() == [3 * i for i in range(9)]
    again.take_in(table, 24)  # a batch delivered twice
    assert result(again) == expected(rows)
    with pytest.raises(ValueError):
        again.take_in(table, 4)


def test_stopped_compaction_is_done_again(spark, monkeypatch):
    rows = notices(3)
    table = spark.createDataFrame(rows, SCHEMA)
    log = ChangeLog(spark, new_run_dir(spark, "changes-test"), 3)
    monkeypatch.setattr("carepulse.streaming.changes.is_committed", lambda *_: False)
    monkeypatch.setattr(log, "compact", lambda: None)
    log.take_in_all(table.where("batch_id < 9"))
    # What a stopped write leaves: a folder without its commit marker.
    spark.createDataFrame([], "member_id long").write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{log.root}/merged/1-0-6-stopped")
    monkeypatch.undo()
    log.take_in_all(table)
    assert result(log) == expected(rows) and any(s.level for s in log.segments())


def test_batches_can_come_from_a_stream(spark):
    rows = notices(4)
    folder = new_run_dir(spark, "changes-test")
    table = spark.createDataFrame(rows, SCHEMA)
    table.repartition(4).write.parquet(f"{folder}/landed")
    log = ChangeLog(spark, f"{folder}/log", 2)
    stream = spark.readStream.schema(table.schema).option("maxFilesPerTrigger", 1).parquet(f"{folder}/landed")
    stream.writeStream.option("checkpointLocation", f"{folder}/progress").foreachBatch(log.take_in).trigger(availableNow=True).start().awaitTermination()
    assert len(log.batches()) == 4 and result(log) == expected(rows)


def test_no_log_no_members(spark):
    assert ChangeLog(spark, new_run_dir(spark, "changes-test")).checked_state().collect() == []


def stored(spark, path: str):
    df = VersionedDataset(spark, path).read()
    return df.toDF(*map(str.lower, df.columns))


def tables(spark, root: str, run_ts: str) -> dict[str, list]:
    return {n: sorted(map(str, stored(spark, p).drop("load_time").collect())) for n, p in daily.stored_tables(root, run_ts).items()}


def test_deleted_members_leave_every_table_for_good(spark, sf0001, monkeypatch):
    first, second = "2026-06-30 06:00:00", "2026-07-01 06:00:00"
    root = new_run_dir(spark, "erase-test")
    feeds = FeedSet.from_directory(spark, sf0001)
    daily.daily_risk_run(spark, feeds, root, first, all_files=True)
    before = {n: stored(spark, p) for n, p in daily.stored_tables(root, first).items()}
    log = ChangeLog(spark, f"{root}/member_changes")
    log.take_in_all(spark.read.parquet(f"{sf0001}/member_changes.parquet"))
    gone = {r["member_id"] for r in log.state().where("deleted").collect()}
    want = {n: sorted(str(r) for r in df.drop("load_time").collect() if r["member_id"] not in gone) for n, df in before.items()}
    counts = {(n, df.count() - len(want[n]), len(want[n])) for n, df in before.items()}

    publish, done = MemberTable.publish, []

    def stops(self, *args):
        if len(done) == 4:
            raise RuntimeError("stopped")
        done.append(1)
        return publish(self, *args)

    monkeypatch.setattr(MemberTable, "publish", stops)
    with pytest.raises(RuntimeError, match="stopped"):
        changes.erase_deleted_members(spark, sf0001, root, first)
    monkeypatch.undo()
    report = changes.erase_deleted_members(spark, sf0001, root, first)
    assert {tuple(r) for r in report.collect()} == counts and sum(n for _, n, _ in counts) > 0
    assert tables(spark, root, first) == want
    assert spark.table("carepulse_stg.members").count() == len(want["members"])
    assert changes.superseded_versions(spark, root, first)

    # The raw files still hold the members; a later run leaves them out.
    daily.daily_risk_run(spark, feeds, root, second, all_files=True)
    for name, path in daily.stored_tables(root, second).items():
        assert ErasedMembers(spark, root).count(VersionedDataset(spark, path).read())[0] == 0, name
