"""Member data for analysts that identifies nobody."""

from __future__ import annotations

import hashlib
import hmac

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MEASURES = ("total_visits", "total_billed", "total_transactions", "total_amount", "risk_score")
MASK = "*"


def pseudonym(c: Column | str, secret: bytes) -> Column:
    """A keyed hash (HMAC-SHA-256) of an id: without the secret nobody can compute it from the id.

    It runs in Python because a literal in a built-in expression would show the secret in query plans and event logs.
    """
    def keyed(ids: pd.Series) -> pd.Series:
        return ids.map(lambda i: hmac.new(secret, str(i).encode(), hashlib.sha256).hexdigest())

    return F.pandas_udf(keyed, "string")(F.col(c) if isinstance(c, str) else c)


def deidentified(members: DataFrame, secret: bytes, k: int = 5) -> DataFrame:
    """Members under a pseudonym, each sharing its age band, gender and city with at least ``k`` - 1 others.

    The city of members in smaller groups becomes ``*``. If those of one age band
    and gender are still fewer than ``k``, they are left out.
    """
    rows = members.withColumn("age_band", (F.floor(F.col("age") / 10) * 10).cast("int"))
    group = ("age_band", "gender", "city")
    same = lambda a, b, cols: [F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}")) for c in cols]
    sizes = rows.groupBy(*group).agg(F.count(F.lit(1)).alias("n"))
    # Only the groups' sizes are summed again, not the members.
    masked = sizes.where(F.col("n") < k).groupBy("age_band", "gender").agg(F.sum("n").alias("together"))
    shown = sizes.alias("s").join(masked.alias("m"), same("s", "m", group[:2]), "left").where((F.col("n") >= k) | (F.col("together") >= k))
    shown = shown.select(*[F.col(f"s.{c}") for c in group], F.when(F.col("n") >= k, F.col("s.city")).otherwise(F.lit(MASK)).alias("shown_city"))
    return rows.alias("r").join(shown.alias("g"), same("r", "g", group)).select(
        pseudonym("r.member_id", secret).alias("person_key"), "r.age_band", "r.gender", F.col("g.shown_city").alias("city"), *[f"r.{c}" for c in MEASURES])
