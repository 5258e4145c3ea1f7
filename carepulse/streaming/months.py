"""Merging the small files that a stream leaves in each month of a dataset.

A stream adds a folder of small files for every landed file. ``MonthFiles`` merges
those of a month into files of about a target size. A merged folder stands for a run
of batches; it counts once Spark has committed it. Readers take the widest committed
folders and the batches after them, so at any moment they see each row once, and
merged files of the right size are never written again. Replaced files stay until
the storage's own retention removes them.
"""

from __future__ import annotations

import re
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.sources.storage import _fs, is_committed
from carepulse.streaming.landing import BatchLog

TARGET = 256 << 20
_MONTH = re.compile(r"year=(\d+)/month=(\d+)")


class Part(NamedTuple):
    """One folder with a month's rows of the batches ``first`` to ``last``."""

    first: int
    last: int
    path: str
    sizes: list[int]
    merged: bool


class MonthFiles:
    """The files of a log that is written in folders by year and month."""

    def __init__(self, log: BatchLog, target: int = TARGET):
        self.spark: SparkSession = log.spark
        self.log, self.target = log, target
        self.merged = f"{log.root}/_merged"

    def _folders(self, pattern: str) -> dict[str, list[int]]:
        """Folders with data files, and the files' sizes."""
        fs, p = _fs(self.spark, f"{pattern}/*.parquet")
        found: dict[str, list[int]] = {}
        for status in fs.globStatus(p) or ():
            found.setdefault(status.getPath().getParent().toString(), []).append(status.getLen())
        return found

    def parts(self) -> dict[tuple[int, int], list[Part]]:
        """For each (year, month), the folders that hold every row once, in order of batches."""
        every: dict[tuple[int, int], list[Part]] = {}
        for merged, pattern in ((False, f"{self.log.root}/batch_id=*/year=*/month=*"), (True, f"{self.merged}/year=*/month=*/*")):
            for path, sizes in self._folders(pattern).items():
                year, month = map(int, _MONTH.search(path).groups())
                span = path.rsplit("/", 1)[1].split("-")[:2] if merged else [re.search(r"batch_id=(\d+)", path)[1]] * 2
                every.setdefault((year, month), []).append(Part(int(span[0]), int(span[1]), path, sizes, merged))
        return {month: self._widest(parts) for month, parts in sorted(every.items())}

    def _widest(self, parts: list[Part]) -> list[Part]:
        chosen: list[Part] = []
        for p in sorted(parts, key=lambda p: (-p.last, p.first, not p.merged)):
            if (not chosen or p.last < chosen[-1].first) and (not p.merged or is_committed(self.spark, p.path)):
                chosen.append(p)
        return chosen[::-1]

    def _read(self, parts: list[Part]) -> DataFrame:
        schema = self.log.schema
        single = [p.path for p in parts if not p.merged]
        merged = [p.path for p in parts if p.merged]
        frames = [self.spark.read.schema(schema).option("basePath", self.log.root).parquet(*single)] if single else []
        frames += [self.spark.read.schema(schema).parquet(*merged)] if merged else []
        rows = [df.select(*schema.names) for df in frames] or [self.spark.createDataFrame([], schema)]
        return rows[0] if len(rows) == 1 else rows[0].unionByName(rows[1])

    def read(self) -> DataFrame:
        """All rows, from merged files where there are any."""
        return self._read([p for parts in self.parts().values() for p in parts])

    def _small(self, parts: list[Part]) -> int:
        return sum(2 * size < self.target for p in parts for size in p.sizes)

    def _compact_month(self, month: tuple[int, int], parts: list[Part]) -> bool:
        """Merge a month's newest folders, from the first one with a small file on; False if there is nothing to merge."""
        if self._small(parts) < 2:
            return False
        parts = parts[next(i for i, p in enumerate(parts) if self._small([p])):]
        files = max(1, sum(map(sum, (p.sizes for p in parts))) // self.target)
        rows = self._read(parts)
        path = f"{self.merged}/year={month[0]}/month={month[1]}/{parts[0].first}-{parts[-1].last}-{uuid.uuid4().hex[:8]}"
        (rows.coalesce(1) if files == 1 else rows.repartition(files)).write.parquet(path)
        return True

    def compact(self) -> DataFrame:
        """Merge until each month has at most one file under half the target size.

        Returns year, month, ``row_count``, ``files_before`` and ``files_after``.
        """
        count = lambda parts: sum(len(p.sizes) for p in parts)
        before = after = self.parts()
        # Merged files compress better, so a month may need another turn. Each has fewer files than the one before.
        while any([self._compact_month(month, parts) for month, parts in after.items()]):
            after = self.parts()
        files = self.spark.createDataFrame([(*month, count(before[month]), count(after[month])) for month in before],
                                           "year int, month int, files_before bigint, files_after bigint")
        rows = self.read().groupBy("year", "month").agg(F.count(F.lit(1)).alias("row_count"))
        return rows.join(files, ["year", "month"]).select("year", "month", "row_count", "files_before", "files_after")
