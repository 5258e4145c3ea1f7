"""Processing files as they land, with Structured Streaming.

The stream source is the landing manifest: every landed file is announced
by a notification record (one manifest row), and the file source hands the
records to the job in landing order. ``foreachBatch`` then reads the announced
files' rows and processes them. A backlog is taken in by a few micro-batches,
however many files it holds: each batch reads the job's state, so batches of a
fixed number of files would cost the square of the backlog.

Exactly-once output and restart-safe state both use ``BatchLog``: an
append-only folder with one committed sub-folder per micro-batch. A batch's
rows are written to a hidden staging folder and renamed into
``batch_id=N`` only when complete, so a batch that Spark re-executes after a
stop finds its folder committed and writes nothing twice. Readers of the
log see only committed batches, and ``batch_id`` prunes to the batches
before the current one.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepulse.schemas import MANIFEST_SCHEMA
from carepulse.sources.storage import _fs, list_dir_names, path_exists


# Full micro-batches for the files that wait when a job starts.
BACKLOG_BATCHES = 4


class BatchLog:
    """Append-only Parquet log with one committed folder per micro-batch."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def _batch_path(self, batch_id: int) -> str:
        return f"{self.root}/batch_id={batch_id}"

    def committed(self, batch_id: int) -> bool:
        return path_exists(self.spark, self._batch_path(batch_id))

    def append(self, batch_id: int, df: DataFrame, partition_by: tuple[str, ...] = ()) -> None:
        """Commit the rows of a batch once; a repeated batch writes nothing."""
        if self.committed(batch_id):
            return
        staging = f"{self.root}/_staging/{batch_id}-{uuid.uuid4().hex[:8]}"
        rows = df.select(*[f.name for f in self.schema.fields])
        if partition_by:
            # Without it, every task would write a small file to each folder.
            rows = rows.hint("rebalance", *partition_by)
        writer = rows.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(staging)
        fs, src = _fs(self.spark, staging)
        dst = self.spark._jvm.org.apache.hadoop.fs.Path(self._batch_path(batch_id))
        fs.mkdirs(dst.getParent())
        if not fs.rename(src, dst) and not self.committed(batch_id):
            raise RuntimeError(f"could not commit batch {batch_id} of {self.root}")

    def append_all(self, df: DataFrame) -> None:
        """Write the rows of many new batches, told apart by ``batch_id``, at once and commit one batch after another."""
        staging = f"{self.root}/_staging/{uuid.uuid4().hex}"
        rows = df.select(*self.schema.names, "batch_id").hint("rebalance", "batch_id")
        rows.write.mode("errorifexists").partitionBy("batch_id").parquet(staging)
        fs, root = _fs(self.spark, self.root)
        for batch_id in sorted(int(n[9:]) for n in list_dir_names(self.spark, staging) if n.startswith("batch_id=")):
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(f"{staging}/batch_id={batch_id}")
            if self.committed(batch_id) or not fs.rename(folder, root):
                raise RuntimeError(f"could not commit batch {batch_id} of {self.root}")

    def read(self, before: int | None = None) -> DataFrame:
        """Committed rows (of batches before ``before``), with their ``batch_id``."""
        empty = self.spark.createDataFrame([], T.StructType(
            [*self.schema.fields, T.StructField("batch_id", T.LongType())]))
        if not path_exists(self.spark, self.root):
            return empty
        fs, p = _fs(self.spark, self.root)
        if not any(st.getPath().getName().startswith("batch_id=") for st in fs.listStatus(p)):
            return empty
        # Hidden staging folders are skipped; batch_id comes from the folder name.
        df = self.spark.read.schema(empty.schema).parquet(self.root)
        df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields],
                       F.col("batch_id").cast("long").alias("batch_id"))
        if before is not None:
            df = df.where(F.col("batch_id") < before)
        return df


    # ---------------------------------------------------------- compaction

    def _ids(self) -> list[int]:
        return sorted(int(n.split("=", 1)[1]) for n in list_dir_names(self.spark, self.root)
                      if n.startswith("batch_id="))

    def _snapshot_path(self, upto: int) -> str:
        return f"{self.root}/_snapshots/upto={upto}"

    def _snapshots(self) -> list[int]:
        return sorted(int(n.split("=", 1)[1]) for n in list_dir_names(self.spark, f"{self.root}/_snapshots")
                      if n.startswith("upto="))

    def _read_batches(self, ids: list[int]) -> DataFrame:
        paths = [self._batch_path(i) for i in ids]
        df = self.spark.read.schema(T.StructType([*self.schema.fields, T.StructField("batch_id", T.LongType())]))
        df = df.option("basePath", self.root).parquet(*paths)
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields],
                         F.col("batch_id").cast("long").alias("batch_id"))

    def read_reduced(self, before: int, reduce: Callable[[DataFrame], DataFrame], every: int = 64) -> DataFrame:
        """The log's state before a batch, ``reduce``d, read from a snapshot plus the newer batches.

        ``reduce`` must be idempotent (for example "latest row per key" or
        "distinct ids"): reducing a snapshot together with later batches then
        equals reducing every batch. When ``every`` or more batches have
        piled up after the newest snapshot, their reduced state is committed
        as a new snapshot, so later reads never list or scan the full history.
        """
        snaps = [u for u in self._snapshots() if u < before]
        base = snaps[-1] if snaps else None
        tail = [i for i in self._ids() if i < before and (base is None or i > base)]
        parts = []
        if base is not None:
            parts.append(self.spark.read.parquet(self._snapshot_path(base)))
        if tail:
            parts.append(self._read_batches(tail))
        if not parts:
            return reduce(self.read(before=0))
        df = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1], allowMissingColumns=True)
        state = reduce(df)
        if len(tail) >= every:
            self._commit_snapshot(tail[-1], state)
            state = self.spark.read.parquet(self._snapshot_path(tail[-1]))
        return state

    def _commit_snapshot(self, upto: int, state: DataFrame) -> None:
        target = self._snapshot_path(upto)
        if path_exists(self.spark, target):
            return
        staging = f"{self.root}/_staging/snapshot-{upto}-{uuid.uuid4().hex[:8]}"
        state.write.mode("errorifexists").parquet(staging)
        fs, src = _fs(self.spark, staging)
        dst = self.spark._jvm.org.apache.hadoop.fs.Path(target)
        fs.mkdirs(dst.getParent())
        if not fs.rename(src, dst) and not path_exists(self.spark, target):
            raise RuntimeError(f"could not commit snapshot {upto} of {self.root}")


def notifications_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Landing notifications (manifest rows); a micro-batch takes at most a share of those in the folder."""
    fs, p = _fs(spark, folder)
    announced = len(fs.listStatus(p)) if fs.exists(p) else 0
    return (spark.readStream.schema(MANIFEST_SCHEMA)
            .option("maxFilesPerTrigger", max(1, announced // BACKLOG_BATCHES))
            .option("maxFileAge", "36500d")
            .parquet(folder))


def run_landing_stream(spark: SparkSession, notifications: str, checkpoint: str,
                       handler: Callable[[DataFrame, int], None], name: str) -> None:
    """Process every notification available now, then stop.

    Progress lives in the checkpoint: a restarted job resumes after the last
    committed micro-batch and re-executes at most the one in flight.
    """
    query = (notifications_stream(spark, notifications).writeStream
             .queryName(f"{name}_{uuid.uuid4().hex[:6]}")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(handler)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def landing_order() -> list[Column]:
    """Sort order of landed files; of those landed at once, members come first, as activity refers to them."""
    return [F.col("landed_at"), F.col("feed") != "members", F.col("file_id")]


def ordered_files(batch: DataFrame) -> list:
    """The batch's announced files in landing order (one manifest row each)."""
    # A global sort would read the notifications twice, the first time to find its ranges.
    return batch.repartition(1).sortWithinPartitions(*landing_order()).collect()
