"""Where jobs keep their outputs, and atomic, restart-safe dataset versions.

A dataset is a folder of numbered versions. A version counts only once
Spark's job commit has written its ``_SUCCESS`` marker, so readers never see
a half-written replacement, and a stopped job simply writes the next number
on restart. Nothing is ever deleted: replacing a dataset commits a newer
version, and old versions stay readable for audits.

Paths go through the Hadoop FileSystem API, so the same code runs on a local
disk, HDFS or an object store.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

VERSION_RE = re.compile(r"^v(\d{6})$")
SUCCESS = "_SUCCESS"
WORK_DIR_CONF = "spark.carepulse.work.dir"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dir_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()]


def is_committed(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path.rstrip('/')}/{SUCCESS}")


def work_root(spark: SparkSession) -> str:
    """The shared folder jobs write to.

    Taken from ``spark.carepulse.work.dir`` when set, else from the cluster's
    ``spark.checkpoint.dir``; a job never falls back to a machine-local folder.
    """
    root = spark.conf.get(WORK_DIR_CONF, None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext.getCheckpointDir()
        root = jdir if jdir else None
    if not root:
        raise RuntimeError(
            "No shared work folder: set spark.checkpoint.dir (or spark.carepulse.work.dir) on the session"
        )
    return str(root).rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one invocation of a job."""
    return f"{work_root(spark)}/carepulse/{job}/{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    Rows of one very frequent key can be split over several tasks of a join only if
    the other side comes from storage. So a per-key aggregate is written before its
    own input is joined to it.
    """
    path = f"{new_run_dir(df.sparkSession, 'joins')}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class VersionedDataset:
    """A Parquet dataset replaced atomically by committing numbered versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _numbers(self) -> list[int]:
        out = []
        for name in list_dir_names(self.spark, self.root):
            m = VERSION_RE.match(name)
            if m:
                out.append(int(m.group(1)))
        return sorted(out)

    def _path(self, n: int) -> str:
        return f"{self.root}/v{n:06d}"

    def current_version(self) -> int | None:
        for n in reversed(self._numbers()):
            if is_committed(self.spark, self._path(n)):
                return n
        return None

    def current_path(self) -> str | None:
        n = self.current_version()
        return None if n is None else self._path(n)

    def exists(self) -> bool:
        return self.current_version() is not None

    def read(self) -> DataFrame | None:
        path = self.current_path()
        return None if path is None else self.spark.read.parquet(path)

    def publish(self, df: DataFrame, partition_by: tuple[str, ...] = (),
                max_records_per_file: int = 5_000_000) -> str:
        """Commit ``df`` as the new current version; returns its path.

        The version number is past every folder already present, committed or
        not, so a retry after a stop never touches a partial earlier attempt.
        """
        numbers = self._numbers()
        n = (numbers[-1] + 1) if numbers else 1
        path = self._path(n)
        writer_df = df
        if partition_by:
            # Rebalance lets adaptive execution split a big month over several
            # tasks and merge small ones, instead of one task per month.
            writer_df = df.hint("rebalance", *partition_by)
        writer = writer_df.write.mode("errorifexists").option("maxRecordsPerFile", max_records_per_file)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path


def write_once(spark: SparkSession, root: str, build, partition_by: tuple[str, ...] = ()) -> str:
    """Write a step's output unless an earlier attempt already committed it.

    ``build`` is called only when needed and returns the DataFrame to write.
    Returns the committed path. This is what makes restarted jobs resume
    without redoing or duplicating finished steps.
    """
    ds = VersionedDataset(spark, root)
    path = ds.current_path()
    if path is not None:
        return path
    return ds.publish(build(), partition_by)
