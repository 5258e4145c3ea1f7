"""Type-2 history of member attributes from files in landing order.

Rows are reduced to one per (member, file) by the survivor rule, so a
member's history window holds one row per file that mentions it. A row
opens a new version when a tracked value differs from the row before it,
which is the current version at that point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepulse.operators.cleaning import MEMBER_OUTPUT, survivor_pick

TRACKED = ("name", "city", "member_status", "income_bracket")
HISTORY_COLUMNS = ("member_id", "version", *TRACKED, "valid_from", "valid_to", "is_current")


def member_file_rows(cleaned_rows: DataFrame) -> DataFrame:
    """One cleaned row per (member, file); rows need a member id and a landing time."""
    rows = cleaned_rows.where(F.col("member_id").isNotNull() & F.col("landed_at").isNotNull())
    return survivor_pick(rows, ["member_id", "file_id"], ("landed_at", "file_id", *MEMBER_OUTPUT), landing=())


def _changed(prev_prefix: str = "_p_") -> F.Column:
    cond = F.lit(False)
    for c in TRACKED:
        cond = cond | ~F.col(c).eqNullSafe(F.col(prev_prefix + c))
    return cond


def member_status_history(cleaned_rows: DataFrame) -> DataFrame:
    """All versions: tracked values, validity interval and the current flag."""
    per_file = member_file_rows(cleaned_rows)
    w = Window.partitionBy("member_id").orderBy("landed_at", "file_id")
    lagged = per_file.select("member_id", "landed_at", "file_id", *TRACKED,
                             *[F.lag(c).over(w).alias("_p_" + c) for c in TRACKED],
                             F.row_number().over(w).alias("_rn"))
    starts = lagged.where((F.col("_rn") == 1) | _changed())
    wv = Window.partitionBy("member_id").orderBy("landed_at", "file_id")
    versions = starts.select(
        "member_id", F.row_number().over(wv).cast("int").alias("version"), *TRACKED,
        F.col("landed_at").alias("valid_from"),
        F.lead("landed_at").over(wv).alias("valid_to"),
    )
    return versions.select(*HISTORY_COLUMNS[:-1], F.col("valid_to").isNull().alias("is_current"))


def append_history(history: DataFrame, batch_rows: DataFrame) -> DataFrame:
    """Append the versions a new batch of files opens and close the versions it supersedes.

    ``batch_rows`` are cleaned member rows of files landed after every file
    already in ``history``. Members untouched by the batch keep their rows.
    """
    per_file = member_file_rows(batch_rows)
    current = history.where("is_current").select(
        "member_id", F.col("version").alias("_cur_version"),
        *[F.col(c).alias("_p0_" + c) for c in TRACKED])
    w = Window.partitionBy("member_id").orderBy("landed_at", "file_id")
    seq = per_file.join(current, "member_id", "left").select(
        "member_id", "landed_at", "file_id", *TRACKED, "_cur_version",
        *[F.when(F.row_number().over(w) == 1, F.col("_p0_" + c)).otherwise(F.lag(c).over(w)).alias("_p_" + c)
          for c in TRACKED],
        F.row_number().over(w).alias("_rn"),
        F.col("_cur_version").isNull().alias("_new_member"))
    starts = seq.where((F.col("_new_member") & (F.col("_rn") == 1)) | _changed())
    wv = Window.partitionBy("member_id").orderBy("landed_at", "file_id")
    opened = starts.select(
        "member_id",
        (F.coalesce(F.col("_cur_version"), F.lit(0)) + F.row_number().over(wv)).cast("int").alias("version"),
        *TRACKED, F.col("landed_at").alias("valid_from"),
        F.lead("landed_at").over(wv).alias("valid_to"))
    first_open = opened.groupBy("member_id").agg(F.min("valid_from").alias("_close_at"))
    closed = (history.join(first_open, "member_id", "left")
              .select("member_id", "version", *TRACKED, "valid_from",
                      F.when(F.col("is_current") & F.col("_close_at").isNotNull(), F.col("_close_at"))
                      .otherwise(F.col("valid_to")).alias("valid_to")))
    allv = closed.unionByName(opened)
    return allv.select(*HISTORY_COLUMNS[:-1], F.col("valid_to").isNull().alias("is_current"))
