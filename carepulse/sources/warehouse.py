"""Loading tables into a warehouse outside the job, through any connector Spark knows.

Format and options come from the caller and go to the connector as given. They may
hold credentials: neither messages, logs nor results repeat an option's value.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from carepulse.sources.storage import is_committed, path_exists

log = logging.getLogger("carepulse")

WRITE_MODES = ("overwrite", "append")


class WarehouseError(RuntimeError):
    """Some tables failed to load; ``report`` holds every table's outcome."""

    def __init__(self, failed: list[str], report: DataFrame):
        super().__init__(f"load failed for: {', '.join(failed)}")
        self.report = report


def table_options(options: Mapping[str, str], table: str) -> dict[str, str]:
    """The caller's options with the place of one table.

    Connectors to a database take its name as ``dbtable``; for those that write
    files the table is a folder below ``path``.
    """
    if "path" in options:
        return {**options, "path": f"{options['path'].rstrip('/')}/{table}"}
    return {**options, "dbtable": table}


def load_table(df: DataFrame, table: str, fmt: str, options: Mapping[str, str], write_mode: str) -> int:
    """Write one table and return the number of rows that the target then holds."""
    spark, target = df.sparkSession, table_options(options, table)
    if write_mode == "overwrite" and "path" in target and path_exists(spark, target["path"]) and not is_committed(spark, target["path"]):
        # Only a dataset is replaced, never a folder that holds something else.
        raise ValueError("the target folder holds no dataset")
    df.write.format(fmt).options(**target).mode(write_mode).save()
    return spark.read.format(fmt).options(**target).load().count()


def load_tables(spark: SparkSession, tables: Mapping[str, DataFrame], fmt: str, options: Mapping[str, str],
                write_mode: str = "overwrite") -> DataFrame:
    """Load every table, report each outcome, then fail if any load did.

    Returns table_name, write_mode, ``rows_loaded`` and ``rows_after``, the rows read
    back from the target; both counts of a failed table are null.
    """
    if write_mode not in WRITE_MODES:
        raise ValueError(f"write_mode is one of {WRITE_MODES}")
    outcomes, failed = [], []
    for name, df in tables.items():
        try:
            after = load_table(df, name, fmt, options, write_mode)
            outcomes.append((name, write_mode, df.count(), after))
        except Exception as e:  # every table is tried; a connector's own message may repeat its options
            log.error("loading %s failed with %s", name, type(e).__name__)
            outcomes.append((name, write_mode, None, None))
            failed.append(name)
    report = spark.createDataFrame(outcomes, "table_name string, write_mode string, rows_loaded bigint, rows_after bigint")
    if failed:
        raise WarehouseError(failed, report)
    return report
