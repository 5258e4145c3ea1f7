"""Members erased for good: lasting marks that every later write obeys.

A member's rows leave the stored tables once, and the marks keep them out: a
``MemberTable`` drops marked members from whatever is written to it, so a later run
over the raw files can't bring them back. Marks are only added. A member who enrols
again after an erasure stays erased under the old id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.sources.storage import VersionedDataset, write_once


class ErasedMembers:
    """The marks of the tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.marks = VersionedDataset(spark, f"{root.rstrip('/')}/erased_members")

    def add(self, members: DataFrame) -> None:
        """Mark more members (``member_id``); nothing is written if all are marked already."""
        new = self.without(members.select("member_id").where(F.col("member_id").isNotNull()).distinct())
        old = self.marks.read()
        if old is None:
            self.marks.publish(new)
        elif not new.isEmpty():
            self.marks.publish(old.unionByName(new))

    def without(self, rows: DataFrame) -> DataFrame:
        """``rows`` less those of marked members; rows without a member stay."""
        marks = self.marks.read()
        return rows if marks is None else rows.join(marks, "member_id", "left_anti").select(*rows.columns)

    def count(self, rows: DataFrame) -> tuple[int, int]:
        """How many rows belong to marked members, and how many don't."""
        marks = self.marks.read()
        if marks is None:
            return 0, rows.count()
        found = rows.select("member_id").join(marks.withColumn("marked", F.lit(True)), "member_id", "left")
        r = found.agg(F.count("marked").alias("marked"), F.count(F.lit(1)).alias("all")).first()
        return r["marked"], r["all"] - r["marked"]

    def table(self, path: str) -> MemberTable:
        return MemberTable(self, path)

    def write_once(self, path: str, build, partition_by: tuple[str, ...] = ()) -> str:
        """As ``storage.write_once``, without marked members."""
        return write_once(self.spark, path, lambda: self.without(build()), partition_by)


class MemberTable(VersionedDataset):
    """A dataset with a ``member_id`` that never takes in rows of erased members."""

    def __init__(self, erased: ErasedMembers, root: str):
        super().__init__(erased.spark, root)
        self.erased = erased

    def publish(self, df: DataFrame, partition_by: tuple[str, ...] = (), max_records_per_file: int = 5_000_000) -> str:
        return super().publish(self.erased.without(df), partition_by, max_records_per_file)
