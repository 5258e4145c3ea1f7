"""Sinks: Parquet, partitioned Parquet, CSV, catalog tables and views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carepulse.sources.feeds import read_csv
from carepulse.sources.storage import VersionedDataset


def parquet_sink(df: DataFrame, root: str) -> str:
    """Replace an unpartitioned Parquet dataset; returns the committed path."""
    return VersionedDataset(df.sparkSession, root).publish(df)


def parquet_sink_partitioned(df: DataFrame, root: str, cols: tuple[str, ...] = ("year", "month")) -> str:
    """Replace a dataset with one folder per partition value."""
    return VersionedDataset(df.sparkSession, root).publish(df, partition_by=tuple(cols))


CSV_OPTIONS = {
    "header": "true",
    # Outer spaces are data (a gender of ' M' stays ' M').
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}


def csv_sink(df: DataFrame, root: str) -> str:
    """Write CSV files with one header line each into a new committed folder.

    Fields holding a comma, quote or line break are quoted; timestamps keep
    microseconds so the files read back to the same values.
    """
    ds = VersionedDataset(df.sparkSession, root)
    numbers = ds._numbers()
    path = ds._path((numbers[-1] + 1) if numbers else 1)
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
    return path


def csv_read(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read CSV files written by ``csv_sink`` with a known schema."""
    return read_csv(spark, path, schema, **{k: v for k, v in CSV_OPTIONS.items() if k != "header"})


def ensure_layer(spark: SparkSession, layer: str, location: str) -> None:
    """Create the catalog database of a layer if it is missing."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}` LOCATION '{location}'")


def register_table(spark: SparkSession, layer: str, name: str, path: str) -> None:
    """Point a catalog table of a layer at a committed Parquet folder.

    Repointing replaces the table for every later reader; the data itself is
    never copied.
    """
    spark.sql(f"DROP TABLE IF EXISTS `{layer}`.`{name}`")
    spark.sql(f"CREATE TABLE `{layer}`.`{name}` USING parquet LOCATION '{path}'")
    if _is_partitioned_folder(spark, path):
        spark.sql(f"ALTER TABLE `{layer}`.`{name}` RECOVER PARTITIONS")


def _is_partitioned_folder(spark: SparkSession, path: str) -> bool:
    from carepulse.sources.storage import list_dir_names

    return any("=" in n for n in list_dir_names(spark, path))


def table_sink(df: DataFrame, layer: str, name: str, root: str,
               partition_by: tuple[str, ...] = ()) -> str:
    """Replace a named table: commit a new version and repoint the table at it."""
    path = VersionedDataset(df.sparkSession, root).publish(df, partition_by)
    register_table(df.sparkSession, layer, name, path)
    return path


def materialize_view(spark: SparkSession, query: str, layer: str, name: str) -> DataFrame:
    """Publish a SQL query as a view of a layer; it holds no copy of the data."""
    spark.sql(f"CREATE OR REPLACE VIEW `{layer}`.`{name}` AS {query}")
    return spark.table(f"`{layer}`.`{name}`")


def materialize_table(df: DataFrame, layer: str, name: str, root: str) -> DataFrame:
    """Rebuild a table in full from a DataFrame."""
    table_sink(df, layer, name, root)
    return df.sparkSession.table(f"`{layer}`.`{name}`")
