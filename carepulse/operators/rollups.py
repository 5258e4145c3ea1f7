"""Per-member rollups, the member profile, the risk level and the risk score.

Every child table is aggregated to one row per member *before* it is joined
to the members, so a join never multiplies rows and the partial aggregates
absorb heavy members on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.config import DEFAULT_CONFIG, RiskConfig
from carepulse.functions.casts import as_timestamp
from carepulse.functions.scoring import risk_tier, weighted_score

VISIT_METRICS = ("total_visits", "total_billed", "total_paid", "emergency_visits", "high_cost_visits")
TRANSACTION_METRICS = (
    "total_transactions", "total_amount", "large_txn_count", "international_txn_count",
    "suspicious_merchant_txn_count",
)
RISK_SCORE_COLUMNS = (
    "member_id", "name", "age", "gender", "city", "income_bracket", "join_year",
    *VISIT_METRICS, *TRANSACTION_METRICS, "risk_score", "load_time",
)
PROFILE_COLUMNS = (
    "member_id", "member_name", "age", "gender", "city", "join_date",
    "total_transactions", "total_spent", "total_visits",
)


def visit_rollup(visits: DataFrame) -> DataFrame:
    """Per member: visit rows, billed and paid sums, emergency and high-cost counts."""
    return visits.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("total_visits"),
        F.sum("billed_amt").alias("total_billed"),
        F.sum("paid_amt").alias("total_paid"),
        F.sum("is_emergency").cast("long").alias("emergency_visits"),
        F.sum("is_high_cost").cast("long").alias("high_cost_visits"),
    )


def transaction_rollup(txns: DataFrame) -> DataFrame:
    """Per member: transaction rows, amount sum, large, international and merchant counts."""
    return txns.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("amount").alias("total_amount"),
        F.sum("is_large_txn").cast("long").alias("large_txn_count"),
        F.sum("is_international").cast("long").alias("international_txn_count"),
        F.sum("merchant_flag").cast("long").alias("suspicious_merchant_txn_count"),
    )


def risk_score(dim_members: DataFrame, dim_visits: DataFrame, dim_transactions: DataFrame,
               run_ts, config: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per dimension member with zero-filled metrics and the weighted score.

    Activity of members missing from the dimension is ignored; metrics of
    members without activity are 0 (NaN sums stay NaN).
    """
    members = dim_members.select("member_id", "name", "age", "gender", "city",
                                 "income_bracket", "join_year")
    joined = (members
              .join(visit_rollup(dim_visits), "member_id", "left")
              .join(transaction_rollup(dim_transactions), "member_id", "left"))
    filled = joined.select(
        "member_id", "name", "age", "gender", "city", "income_bracket", "join_year",
        *[F.coalesce(F.col(m), F.lit(0).cast("double" if m in ("total_billed", "total_paid", "total_amount") else "long")).alias(m)
          for m in (*VISIT_METRICS, *TRANSACTION_METRICS)],
    )
    ts = as_timestamp(run_ts)
    return filled.select(
        *filled.columns,
        weighted_score(config.score_weights).alias("risk_score"),
        ts.alias("load_time"),
    )


def member_profile(members: DataFrame, txns: DataFrame, visits: DataFrame,
                   fanout: bool = True) -> DataFrame:
    """Per member row: attributes, distinct transactions and visits, total spent.

    With ``fanout`` (the pipeline's own definition) total spent is the plain
    spend times the member's visit rows, or times one without visits, as a
    join of both child tables before summing would give. The expansion itself
    is never materialised. Without ``fanout`` it is the true spend.
    """
    t = txns.groupBy("member_id").agg(
        F.countDistinct("txn_id").alias("total_transactions"),
        F.sum("amount").alias("spend"),
    )
    v = visits.groupBy("member_id").agg(
        F.countDistinct("visit_id").alias("total_visits"),
        F.count(F.lit(1)).alias("visit_rows"),
    )
    base = members.select(
        "member_id", F.col("name").alias("member_name"), "age", "gender", "city", "join_date")
    joined = base.join(t, "member_id", "left").join(v, "member_id", "left")
    multiplier = F.greatest(F.coalesce(F.col("visit_rows"), F.lit(0)), F.lit(1)) if fanout else F.lit(1)
    return joined.select(
        "member_id", "member_name", "age", "gender", "city", "join_date",
        F.coalesce(F.col("total_transactions"), F.lit(0)).cast("long").alias("total_transactions"),
        (F.col("spend") * multiplier.cast("double")).alias("total_spent"),
        F.coalesce(F.col("total_visits"), F.lit(0)).cast("long").alias("total_visits"),
    )


def member_risk_level(profile: DataFrame, config: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """The profile plus HIGH / MEDIUM / LOW from spend and visit count."""
    return profile.select(*profile.columns,
                          risk_tier("total_spent", "total_visits", config).alias("risk_level"))
