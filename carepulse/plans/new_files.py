"""Keeping the cleaned datasets current by reading new files only.

Each daily run reads the files that landed on its day and adds their rows to the
cleaned members, visits and transactions. Neighbouring days of a long backlog share a
run, as each may write stored months anew. A visit carries its member's demographics:
if these change, the months that hold visits of such members are written anew from
the stored rows; no file is read again.

A dataset is the set of month folders that the record names. The record also lists
the files already read. Every run ends with one new version of it, so all three
datasets move on together, and a run stopped earlier leaves nothing behind that counts.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.config import DEFAULT_CONFIG, RiskConfig
from carepulse.functions import casts as C
from carepulse.operators import cleaning, dimensions
from carepulse.sources.feeds import FeedSet
from carepulse.sources.storage import VersionedDataset, list_dir_names, new_run_dir

DEMOGRAPHICS = ("age", "gender", "income_bracket")
RECORD = "dataset string, year int, month int, folder string, file_id bigint"
# A month in more folders than this is written anew as one.
MOST_FOLDERS = 32


class Part(NamedTuple):
    """A folder of a dataset; members have no month."""

    dataset: str
    year: int | None
    month: int | None
    folder: str


class CleanedFeeds:
    """The cleaned datasets under ``root``, kept current from ``feeds``."""

    def __init__(self, feeds: FeedSet, root: str, config: RiskConfig = DEFAULT_CONFIG):
        self.spark: SparkSession = feeds.spark
        self.feeds, self.root, self.config = feeds, root.rstrip("/"), config
        self.record = VersionedDataset(self.spark, f"{self.root}/record")

    def _record(self) -> DataFrame:
        record = self.record.read()
        return self.spark.createDataFrame([], RECORD) if record is None else record

    def _parts(self, dataset: str) -> list[Part]:
        rows = self._record().where(F.col("dataset") == dataset).select(*Part._fields).collect()
        return [Part(*r) for r in rows]

    # ------------------------------------------------------------- cleaning

    def _clean(self, feed: str, files: list[int]) -> DataFrame:
        """The files' rows, cleaned with the end of their landing day as run time."""
        landed = self.feeds.manifest.where(F.col("feed") == feed).select("file_id", "landed_at")
        raw = self.feeds.feed(feed).where(F.col("file_id").isin(files)).join(landed, "file_id")
        run_ts = C.end_of_day("landed_at")
        if feed == "members":
            return cleaning.clean_member_rows(raw, run_ts, self.config)
        if feed == "visits":
            return cleaning.clean_visit_rows(raw, run_ts, self.config, carry=("landed_at",)).drop("landed_at")
        return cleaning.clean_transaction_rows(raw, run_ts, self.config, carry=("landed_at",)).select(*cleaning.TRANSACTION_OUTPUT)

    # -------------------------------------------------------------- reading

    def _read(self, dataset: str, parts: list[Part]) -> DataFrame:
        if dataset == "members":
            empty = self._clean("members", [])
        elif dataset == "visits":
            empty = cleaning.enrich_visits(self._clean("visits", []), self._clean("members", [])).select(*cleaning.VISIT_OUTPUT)
        else:
            empty = self._clean("transactions", [])
        if not parts:
            return self.spark.createDataFrame([], empty.schema)
        rows = self.spark.read.schema(empty.schema).option("basePath", f"{self.root}/{dataset}")
        return rows.parquet(*[f"{self.root}/{p.folder}" for p in parts]).select(*empty.columns)

    def members(self) -> DataFrame:
        """One row per member id."""
        return self._read("members", self._parts("members")).select(*cleaning.MEMBER_OUTPUT)

    def visits(self) -> DataFrame:
        """All visits, with the present demographics of their members."""
        return self._read("visits", self._parts("visits"))

    def transactions(self) -> DataFrame:
        """All transactions."""
        return self._read("transactions", self._parts("transactions"))

    # -------------------------------------------------------------- writing

    def _write(self, dataset: str, rows: DataFrame) -> list[Part]:
        """Write ``rows`` by month into a folder of their own."""
        folder = f"{dataset}/run={uuid.uuid4().hex}"
        path = f"{self.root}/{folder}"
        if dataset == "members":
            rows.write.parquet(path)
            return [Part(dataset, None, None, folder)]
        rows.hint("rebalance", "year", "month").write.partitionBy("year", "month").parquet(path)
        names = [(y, m) for y in list_dir_names(self.spark, path) if y.startswith("year=")
                 for m in list_dir_names(self.spark, f"{path}/{y}")]
        return [Part(dataset, int(y[5:]), int(m[6:]), f"{folder}/{y}/{m}") for y, m in names]

    def _add(self, dataset: str, fresh: DataFrame, anew: set[tuple[int, int]], members: DataFrame | None = None) -> list[Part]:
        """Add ``fresh`` rows and write the months ``anew`` as a whole; returns all folders that then count."""
        parts = self._parts(dataset)
        months = [(p.year, p.month) for p in parts]
        anew = anew | {m for m in months if months.count(m) >= MOST_FOLDERS}
        stored = self._read(dataset, [p for p in parts if (p.year, p.month) in anew])
        if members is not None:
            rows = fresh.unionByName(stored.drop(*DEMOGRAPHICS))
            rows = cleaning.enrich_visits(rows, members).select(*cleaning.VISIT_OUTPUT)
        else:
            rows = fresh.unionByName(stored)
        return [p for p in parts if (p.year, p.month) not in anew] + self._write(dataset, rows)

    def _months_of_changed(self, before: DataFrame, after: DataFrame) -> set[tuple[int, int]]:
        """Months with stored visits of members whose demographics differ."""
        same = F.lit(True)
        for c in DEMOGRAPHICS:
            same = same & F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))
        changed = after.alias("a").join(before.alias("b"), "member_id", "left").where(~same).select("member_id")
        months = self.visits().join(changed, "member_id", "left_semi").select("year", "month").distinct().collect()
        return {tuple(m) for m in months}

    def _run(self, files: dict[str, list[int]]) -> None:
        """Read the files of a run and commit the datasets that they change."""
        parts = {name: self._parts(name) for name in ("members", "visits", "transactions")}
        before = self._read("members", parts["members"])
        after, anew = before, set()
        if "members" in files:
            order = ["landed_at", "file_id", *cleaning.MEMBER_OUTPUT]
            rows = before.unionByName(self._clean("members", files["members"]))
            parts["members"] = self._write("members", cleaning.survivor_pick(rows, ["member_id"], order, ()))
            after = self._read("members", parts["members"])
            anew = self._months_of_changed(before, after)
        if "visits" in files or anew:
            parts["visits"] = self._add("visits", self._clean("visits", files.get("visits", [])), anew, after)
        if "transactions" in files:
            parts["transactions"] = self._add("transactions", self._clean("transactions", files["transactions"]), set())
        done = self._record().where("dataset = 'files'").unionByName(self.spark.createDataFrame(
            [("files", None, None, None, f) for ids in files.values() for f in ids], RECORD))
        folders = self.spark.createDataFrame([(*p, None) for ps in parts.values() for p in ps], RECORD)
        self.record.publish(done.unionByName(folders).coalesce(1))

    def bring_up_to_date(self) -> int:
        """Run for the landing days with files not read yet, in order; returns the number of runs."""
        read = self._record().where("dataset = 'files'").select("file_id")
        new = self.feeds.manifest.join(read, "file_id", "left_anti").withColumn("day", F.to_date("landed_at"))
        days = [r["day"] for r in new.select("day").distinct().orderBy("day").collect()]
        runs = dimensions.backlog_groups(days)
        for run in runs:
            files = new.where(F.col("day").between(run[0], run[-1])).groupBy("feed").agg(F.collect_list("file_id").alias("ids")).collect()
            self._run({r["feed"]: r["ids"] for r in files})
        return len(runs)


def clean_new_files(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The cleaned visits after reading every file that was not read before.

    A schedule names the same ``root`` every day; without one, the job starts from nothing.
    """
    cleaned = CleanedFeeds(FeedSet.from_directory(spark, data_dir), root or new_run_dir(spark, "clean_new_files"))
    cleaned.bring_up_to_date()
    return cleaned.visits()
