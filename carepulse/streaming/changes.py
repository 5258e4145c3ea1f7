"""Current member attributes from a long run of small batches of change notices.

Every batch is committed once to a plain log. On the way the log is compacted:
whenever ``every`` or more neighbouring segments of one level have piled up, they are
merged into one segment of the next level, with one row per member. So a notice is
rewritten only as often as there are levels, and a reader opens few segments
however long the log grows.

A member's state comes from the notice with the greatest change number, whenever it
arrives. Merging is associative: batch sizes, points of compaction and restarts
leave the result unchanged.
"""

from __future__ import annotations

import uuid
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepulse.functions.casts import id_cast
from carepulse.sources.storage import is_committed, list_dir_names
from carepulse.streaming.landing import BatchLog

ATTRIBUTES = ("city", "member_status", "income_bracket")
NOTICES = T.StructType([
    T.StructField("notice_id", T.LongType()), T.StructField("member_id", T.StringType()),
    T.StructField("change_no", T.LongType()), T.StructField("op", T.StringType()),
    *[T.StructField(c, T.StringType()) for c in ATTRIBUTES],
])


# Groups of batches that a backlog is taken in by, unless they would be smaller than a compaction.
BACKLOG_GROUPS = 8


class Segment(NamedTuple):
    """Batches ``first`` to ``last``; level 0 is a single batch of the plain log."""

    level: int
    first: int
    last: int
    name: str = ""


def _per_notice(notices: DataFrame) -> DataFrame:
    """Notices with a usable member and change number, in the form that ``_per_member`` merges."""
    deleted = F.coalesce(F.col("op") == "delete", F.lit(False))
    last = F.struct("change_no", "notice_id", deleted.alias("deleted"), *[F.when(~deleted, F.col(c)).alias(c) for c in ATTRIBUTES])
    return (notices.select(id_cast("member_id").alias("member_id"), last.alias("last"), F.lit(1).cast("long").alias("notices"))
            .where(F.col("member_id").isNotNull() & F.col("last.change_no").isNotNull()))


def _per_member(rows: DataFrame) -> DataFrame:
    return rows.groupBy("member_id").agg(F.max("last").alias("last"), F.sum("notices").alias("notices"))


def _flat(rows: DataFrame) -> DataFrame:
    return rows.select("member_id", "last.change_no", "last.deleted", *[f"last.{c}" for c in ATTRIBUTES], "notices")


class ChangeLog:
    """The plain log of change notices under ``root``, and its compacted form."""

    def __init__(self, spark: SparkSession, root: str, every: int = 8):
        if every < 2:
            raise ValueError("a compaction merges at least two segments")
        self.spark, self.root, self.every = spark, root.rstrip("/"), every
        self.log = BatchLog(spark, f"{self.root}/log", NOTICES)

    def batches(self) -> list[int]:
        """The batches taken in so far."""
        return [s.last for s in self._plain()]

    def take_in(self, notices: DataFrame, batch_id: int) -> None:
        """Commit one batch; batches come in ascending order, and a repeated one changes nothing.

        Also the handler of a stream: ``writeStream.foreachBatch(log.take_in)``.
        """
        if self.log.committed(batch_id):
            return
        taken = self.batches()
        if taken and batch_id < taken[-1]:
            raise ValueError(f"batch {batch_id} comes after batch {taken[-1]}")
        # What earlier batches left goes first, so a stop between the two steps leaves no gap.
        self.compact()
        self.log.append(batch_id, notices)

    def take_in_all(self, changes: DataFrame) -> None:
        """Take in every batch of a table with a ``batch_id`` that is newer than the last one.

        Neighbouring batches share a read of the table and a write, so a long
        backlog costs a few passes over its notices. Each is still committed on its
        own, in order, and the log is compacted between these groups.
        """
        taken = self.batches()
        newer = changes.where(F.col("batch_id") > taken[-1]) if taken else changes
        # One number for each delivered batch.
        ids = [r["batch_id"] for r in newer.select("batch_id").distinct().orderBy("batch_id").collect()]
        size = max(self.every, -(-len(ids) // BACKLOG_GROUPS))
        for i in range(0, len(ids), size):
            group = ids[i:i + size]
            self.compact()
            self.log.append_all(changes.where(F.col("batch_id").between(group[0], group[-1])))

    def _plain(self) -> list[Segment]:
        names = list_dir_names(self.spark, self.log.root)
        return sorted(Segment(0, int(n[9:]), int(n[9:])) for n in names if n.startswith("batch_id="))

    def segments(self) -> list[Segment]:
        """The widest committed segments that hold every batch once, in order."""
        merged = [Segment(*map(int, n.split("-")[:3]), n) for n in list_dir_names(self.spark, f"{self.root}/merged")]
        chosen: list[Segment] = []
        for s in sorted([*merged, *self._plain()], key=lambda s: (-s.last, s.first)):
            if (not chosen or s.last < chosen[-1].first) and (not s.level or is_committed(self.spark, self._path(s))):
                chosen.append(s)
        return chosen[::-1]

    def _path(self, segment: Segment) -> str:
        return f"{self.root}/merged/{segment.name}"

    def _rows(self, segments: list[Segment]) -> DataFrame:
        single = [f"{self.log.root}/batch_id={s.last}" for s in segments if not s.level]
        rows = _per_notice(self.spark.read.schema(NOTICES).parquet(*single) if single else self.spark.createDataFrame([], NOTICES))
        merged = [self._path(s) for s in segments if s.level]
        return rows.unionByName(self.spark.read.schema(rows.schema).parquet(*merged)) if merged else rows

    def compact(self) -> None:
        """Merge the newest segments of one level while there are at least ``every`` of them."""
        while True:
            segments = self.segments()
            tail = list(takewhile(lambda s: s.level == segments[-1].level, reversed(segments)))[::-1]
            if len(tail) < self.every:
                return
            name = f"{tail[0].level + 1}-{tail[0].first}-{tail[-1].last}-{uuid.uuid4().hex[:8]}"
            _per_member(self._rows(tail)).write.parquet(f"{self.root}/merged/{name}")

    def state(self) -> DataFrame:
        """One row per member with a usable notice, deleted members included, from the compacted log."""
        return _flat(_per_member(self._rows(self.segments())))

    def checked_state(self) -> DataFrame:
        """``state`` with ``same_as_log``: whether the plain log of all batches yields the same row."""
        plain = _flat(_per_member(_per_notice(self.log.read())))
        row = lambda side: F.struct(*[F.col(f"{side}.{c}") for c in plain.columns])
        state = self.state()
        both = state.alias("s").join(plain.alias("p"), F.col("s.member_id") == F.col("p.member_id"), "full_outer")
        return both.select(F.coalesce("s.member_id", "p.member_id").alias("member_id"), *[f"s.{c}" for c in state.columns[1:]],
                           row("s").eqNullSafe(row("p")).alias("same_as_log"))
