"""Jobs on members' change notices: their current state, and the erasure of deleted members."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carepulse.config import DEFAULT_RUN_TS
from carepulse.operators.erasure import ErasedMembers
from carepulse.plans import daily
from carepulse.sources import sinks
from carepulse.sources.feeds import FeedSet
from carepulse.sources.storage import VersionedDataset, list_dir_names, new_run_dir, write_once
from carepulse.streaming.changes import ChangeLog


def _change_log(spark: SparkSession, data_dir: str, root: str) -> ChangeLog:
    log = ChangeLog(spark, root)
    log.take_in_all(spark.read.parquet(f"{data_dir.rstrip('/')}/member_changes.parquet"))
    return log


def stream_compaction_check(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Members' current attributes from the compacted change log, each checked against the plain log.

    A schedule names the same ``root`` every time; only newer batches are then taken in.
    """
    return _change_log(spark, data_dir, root or new_run_dir(spark, "member_changes")).checked_state()


def _partition_columns(spark: SparkSession, path: str) -> tuple[str, ...]:
    """The columns that the folders of a dataset are named for."""
    names = [n for n in list_dir_names(spark, path) if "=" in n]
    return (names[0].split("=", 1)[0], *_partition_columns(spark, f"{path}/{names[0]}")) if names else ()


def erase_members(spark: SparkSession, root: str, run_ts, members: DataFrame, layer: str = "carepulse_stg") -> DataFrame:
    """Erase ``members`` (member_id) from every table that the daily run ``run_ts`` left under ``root``.

    Returns each table's name, ``rows_erased`` and ``rows_left``. The marks are written
    first, so that no later run lets the members in again. A table's counts are kept
    before it is replaced: a stopped job that starts again reports the same.
    Earlier versions still hold the rows; ``superseded_versions`` lists them.
    """
    erased = ErasedMembers(spark, root)
    erased.add(members)
    tables = daily.stored_tables(root, run_ts)
    run = daily.run_folder(root, run_ts)
    cleaned = {name: f"{run}/{name}" for name in ("clean_members", "clean_visits", "clean_transactions")}
    reports = []
    for name, path in {**cleaned, **tables}.items():
        table = erased.table(path)
        rows = table.read()
        gone, left = erased.count(rows)
        outcome = spark.createDataFrame([(name, gone, left)], "table_name string, rows_erased bigint, rows_left bigint")
        report = write_once(spark, f"{run}/erasures/{erased.marks.current_version()}/{name}", lambda: outcome)
        if gone:
            table.publish(rows, _partition_columns(spark, table.current_path()))
        if path.startswith(f"{run}/tables/"):
            sinks.register_table(spark, layer, name.upper(), table.current_path())
        if name in tables:
            reports.append(report)
    return spark.read.schema(outcome.schema).parquet(*reports)


def superseded_versions(spark: SparkSession, root: str, run_ts) -> list[str]:
    """Folders that the run's tables have replaced. They may hold erased members until storage removes them."""
    found = []
    for path in daily.stored_tables(root, run_ts).values():
        table = VersionedDataset(spark, path)
        found += [table._path(n) for n in table._numbers() if n != table.current_version()]
    return found


def erase_deleted_members(spark: SparkSession, data_dir: str, root: str | None = None, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Members deleted by their latest change notice leave every stored table, and later runs leave them out.

    Brings the tables under ``root`` up to date with all files first. Stopped anywhere
    and started again with the same root, it leaves the same tables.
    """
    root = root or new_run_dir(spark, "erase_deleted_members")
    daily.daily_risk_run(spark, FeedSet.from_directory(spark, data_dir), root, run_ts, all_files=True)
    deleted = _change_log(spark, data_dir, f"{root}/member_changes").state().where("deleted")
    return erase_members(spark, root, run_ts, deleted)
