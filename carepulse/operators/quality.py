"""Source data checks and the gate that blocks builds on failing tables.

All not-null checks of a table run in one aggregate; the uniqueness check is
one grouped count. Findings are plain rows that can be written and read back.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The source checks: (table, column, rule).
SOURCE_CHECKS = (
    ("members", "member_id", "not_null"),
    ("members", "join_date", "not_null"),
    ("members", "member_id", "unique"),
    ("transactions", "txn_id", "not_null"),
    ("transactions", "member_id", "not_null"),
    ("visits", "visit_id", "not_null"),
    ("visits", "member_id", "not_null"),
)

FINDINGS_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("rule", T.StringType()),
    T.StructField("failures", T.LongType()),
    T.StructField("passed", T.BooleanType()),
])


class QualityGateError(RuntimeError):
    """Raised before a build that reads a table with a failed check."""


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """The failing rows of a not-null check."""
    return df.where(F.col(col).isNull())


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Repeated non-NULL values with their counts."""
    return (df.where(F.col(col).isNotNull()).groupBy(col).count()
            .where(F.col("count") > 1))


def run_checks(tables: dict[str, DataFrame], checks=SOURCE_CHECKS) -> DataFrame:
    """One findings row per check: failures and whether it passed."""
    parts = []
    for table in dict.fromkeys(t for t, _, _ in checks):
        df = tables[table]
        nn = [c for t, c, r in checks if t == table and r == "not_null"]
        if nn:
            agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in nn])
            stack = ", ".join(f"'{c}', `{c}`" for c in nn)
            parts.append(agg.selectExpr(
                f"stack({len(nn)}, {stack}) as (column_name, failures)").select(
                F.lit(table).alias("table_name"), "column_name",
                F.lit("not_null").alias("rule"), F.col("failures").cast("long")))
        for t, c, r in checks:
            if t == table and r == "unique":
                n = check_unique(df, c).agg(F.count(F.lit(1)).alias("failures"))
                parts.append(n.select(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                                      F.lit("unique").alias("rule"), F.col("failures").cast("long")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = out.select("*", (F.col("failures") == 0).alias("passed"))
    return out


@dataclass
class GateResult:
    findings: DataFrame
    failed_tables: set[str]

    def require(self, *tables: str) -> None:
        """Raise before a build that reads any failing table."""
        bad = sorted(set(tables) & self.failed_tables)
        if bad:
            raise QualityGateError(f"quality checks failed on: {', '.join(bad)}")


def quality_gate(spark: SparkSession, tables: dict[str, DataFrame], findings_root: str | None = None,
                 report_only: bool = False) -> GateResult:
    """Run the checks, write the findings, and block builds on failing tables.

    In report-only mode nothing is blocked; the findings are still written.
    """
    from carepulse.sources.storage import VersionedDataset

    findings = run_checks(tables)
    if findings_root is not None:
        path = VersionedDataset(spark, findings_root).publish(findings.coalesce(1))
        findings = spark.read.parquet(path)
    failed = {r["table_name"] for r in findings.where(~F.col("passed")).select("table_name").distinct().collect()}
    return GateResult(findings, set() if report_only else failed)
