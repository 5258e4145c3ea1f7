"""Replacing chosen month folders of a partitioned Parquet dataset in place.

Spark's dynamic partition overwrite rewrites exactly the partitions present
in the new rows and leaves every other folder untouched. A listed month that
receives no row is overwritten with an empty result through a static
partition spec, so it ends up empty rather than keeping its old rows.
Rerunning after a stop repeats the same overwrites and ends in the same state.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def replace_months(spark: SparkSession, path: str, rows: DataFrame, months) -> None:
    """Replace the listed (year, month) folders of ``path`` with ``rows`` of those months."""
    months = sorted({(int(y), int(m)) for y, m in months})
    if not months:
        return
    wanted = spark.createDataFrame(months, "year int, month int")
    new_rows = rows.join(F.broadcast(wanted), ["year", "month"], "left_semi")
    table = f"backfill_{uuid.uuid4().hex[:10]}"
    data_cols = [c for c in rows.columns if c not in ("year", "month")]
    schema_ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}"
                           for f in rows.select(*data_cols, "year", "month").schema.fields)
    spark.sql(f"CREATE TABLE `{table}` ({schema_ddl}) USING parquet PARTITIONED BY (year, month) "
              f"LOCATION '{path}'")
    try:
        spark.sql(f"ALTER TABLE `{table}` RECOVER PARTITIONS")
        filled = {(r["year"], r["month"]) for r in new_rows.select("year", "month").distinct().collect()}
        if filled:
            previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
            spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
            try:
                new_rows.select(*data_cols, "year", "month").write.insertInto(table, overwrite=True)
            finally:
                spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
        empty_months = [(y, m) for y, m in months if (y, m) not in filled]
        if empty_months:
            # An empty source with the data columns; it reads nothing from the target.
            spark.createDataFrame([], rows.select(*data_cols).schema).createOrReplaceTempView(f"{table}_empty")
            for y, m in empty_months:
                spark.sql(f"INSERT OVERWRITE TABLE `{table}` PARTITION (year={y}, month={m}) "
                          f"SELECT * FROM `{table}_empty`")
    finally:
        # Dropping the catalog entry of an external table leaves its files in place.
        spark.sql(f"DROP TABLE IF EXISTS `{table}`")
