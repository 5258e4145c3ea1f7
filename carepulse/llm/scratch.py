"""Intermediate tables in the shared folder of the cluster."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from carepulse.sources.storage import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    This cuts its lineage: what follows reads the files, also after the loss of
    executors, and computes nothing anew.
    """
    path = f"{new_run_dir(df.sparkSession, 'corpus')}/{name}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1000, size: int = 8 << 20) -> Iterator[None]:
    """Jobs that run inside hand Python at most ``rows`` texts and about ``size`` bytes at once.

    An executor holds a batch several times over, in its own memory and in that of
    its Python workers, so batches of long texts need not be as large as those of numbers.
    """
    wanted = {"spark.sql.execution.arrow.maxRecordsPerBatch": rows, "spark.sql.execution.arrow.maxBytesPerBatch": size}
    before = {name: spark.conf.get(name, None) for name in wanted}
    for name, most in wanted.items():
        now = int(before[name] or 0)
        spark.conf.set(name, min(most, now) if now > 0 else most)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
