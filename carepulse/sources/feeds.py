"""Readers for raw feeds, the landing manifest and stored datasets.

Raw feed rows are bound by position to the fixed feed schema, whatever names
the delivered header or the storage format gives the columns. Each row keeps
``file_id``, the landed file it came from.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepulse import schemas
from carepulse.sources.storage import path_exists


def bind_by_position(df: DataFrame, schema: T.StructType, extra: tuple[str, ...] = ("file_id",)) -> DataFrame:
    """Rename the first len(schema) columns to the schema's names and types.

    Columns named in ``extra`` are kept under their own names. Missing
    trailing fields are NULL, as a short CSV line would be.
    """
    data_cols = [c for c in df.columns if c not in extra]
    exprs = []
    for i, field in enumerate(schema.fields):
        if i < len(data_cols):
            exprs.append(F.col(f"`{data_cols[i]}`").cast(field.dataType).alias(field.name))
        else:
            exprs.append(F.lit(None).cast(field.dataType).alias(field.name))
    exprs += [F.col(c) for c in extra if c in df.columns]
    return df.select(*exprs)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, **options) -> DataFrame:
    """Read CSV files so that quoted empty fields are empty texts, which Spark alone reads as NULL."""
    empty = "\ufdd0"  # a code point that is no character, so no file holds it
    rows = spark.read.schema(schema).options(header=True, multiLine=True, emptyValue=empty, **options).csv(path)
    return rows.withColumns({f.name: F.when(F.col(f.name) == empty, "").otherwise(F.col(f.name))
                             for f in schema.fields if isinstance(f.dataType, T.StringType)})


def csv_scan(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV files with a header line, binding fields by position.

    The header is skipped, not used for names; short lines are padded with
    NULL, extra fields ignored and unparseable values become NULL. Quotes
    inside a field are doubled, and quoted fields may hold line breaks.
    Nothing between two commas is NULL, a quoted empty field an empty text.
    Folders named ``file_id=...`` give a file_id column.
    """
    return read_csv(spark, path, schema, mode="PERMISSIVE", enforceSchema=True, quote='"', escape='"')


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet dataset; partition columns come back from folder names."""
    return spark.read.parquet(path)


def table_scan(spark: SparkSession, layer: str, name: str) -> DataFrame:
    """Read a table or view of a layer from the catalog."""
    return spark.table(f"{layer}.{name}")


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the landing manifest with session-zone landing timestamps."""
    df = spark.read.parquet(path)
    return df.select(
        F.col("file_id").cast("long").alias("file_id"),
        F.col("feed"),
        F.col("file_path"),
        F.col("drop_date").cast("date").alias("drop_date"),
        F.col("landed_at").cast("timestamp").alias("landed_at"),
        F.col("header_line"),
    )


def read_feed_table(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Read a stored raw feed (Parquet rows with file_id) bound by position."""
    return bind_by_position(spark.read.parquet(path), schemas.raw_schema(feed))


def with_landing(rows: DataFrame, manifest: DataFrame, how: str = "left") -> DataFrame:
    """Attach each row's file landing time from the manifest.

    The manifest holds one row per file, so the planner broadcasts it when
    its measured size is under the broadcast threshold and shuffles otherwise.
    """
    landing = manifest.select("file_id", "landed_at")
    return rows.join(landing, "file_id", how)


@dataclass
class FeedSet:
    """The raw inputs of one pipeline run: three feeds, the manifest, fraud cases."""

    spark: SparkSession
    members: DataFrame
    visits: DataFrame
    transactions: DataFrame
    manifest: DataFrame
    fraud_cases: DataFrame | None = None

    @classmethod
    def from_directory(cls, spark: SparkSession, data_dir: str) -> "FeedSet":
        """Load the stored feed tables of a directory (one Parquet table each)."""
        def path(name: str) -> str:
            return f"{data_dir.rstrip('/')}/{name}.parquet"

        fraud = path(schemas.FRAUD_CASES_TABLE)
        return cls(
            spark=spark,
            members=read_feed_table(spark, path(schemas.FEED_TABLES["members"]), "members"),
            visits=read_feed_table(spark, path(schemas.FEED_TABLES["visits"]), "visits"),
            transactions=read_feed_table(spark, path(schemas.FEED_TABLES["transactions"]), "transactions"),
            manifest=read_manifest(spark, path(schemas.MANIFEST_TABLE)),
            # The fraud case table is optional for most jobs.
            fraud_cases=spark.read.parquet(fraud) if path_exists(spark, fraud) else None,
        )

    @classmethod
    def from_csv(cls, spark: SparkSession, landing_dir: str, manifest: DataFrame) -> "FeedSet":
        """Read delivered CSV files from ``landing_dir``/<feed>/file_id=<id>/, with their manifest."""
        feeds = {f: csv_scan(spark, f"{landing_dir.rstrip('/')}/{f}", schemas.raw_schema(f))
                 .withColumn("file_id", F.col("file_id").cast("long")) for f in schemas.FEED_TABLES}
        return cls(spark, feeds["members"], feeds["visits"], feeds["transactions"], manifest)

    def feed(self, name: str) -> DataFrame:
        return {"members": self.members, "visits": self.visits, "transactions": self.transactions}[name]

    def landed_by(self, cutoff) -> "FeedSet":
        """Only rows of files that had landed by the cutoff time."""
        from carepulse.functions.casts import timestamp_literal

        files = self.manifest.where(F.col("landed_at") <= timestamp_literal(cutoff))
        keep = files.select("file_id")

        def cut(df: DataFrame) -> DataFrame:
            return df.join(keep, "file_id", "left_semi")

        return FeedSet(self.spark, cut(self.members), cut(self.visits), cut(self.transactions),
                       files, self.fraud_cases)
