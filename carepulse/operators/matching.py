"""Matching healthcare payments to the member's nearest visit.

An as-of style range join. Visits are first reduced to one row per member
and visiting day (the smallest visit id, which is what a tie on the day
would pick), so even the heaviest member has at most one candidate per
calendar day. Each visit day is copied into the week buckets it can reach;
payments join on (member, bucket) and keep the best candidate. No payment
ever meets more than a couple of weeks of visit days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.functions import casts as C


def nearest_visit(payments: DataFrame, visits: DataFrame, max_days: int = 7) -> DataFrame:
    """Per payment: the visit whose date is nearest within ``max_days``.

    Ties go to the earlier visit date, then the smaller visit id. The
    payment keeps its own columns plus ``visit_id`` and ``day_gap``
    (payment date minus visit date), both NULL when no visit is near.
    """
    width = max_days  # a bucket of max_days days: matches lie in adjacent buckets
    vdays = (visits.where(F.col("visit_date").isNotNull() & F.col("member_id").isNotNull())
             .groupBy("member_id", "visit_date").agg(F.min("visit_id").alias("visit_id")))
    vday = F.unix_date("visit_date")
    reach = vdays.select(
        "member_id", "visit_date", "visit_id",
        F.explode(F.array(*[F.floor((vday + F.lit(k * width)) / width) for k in (-1, 0, 1)])).alias("bucket"))
    p = payments.select("*", F.floor(F.unix_date("txn_date") / width).alias("bucket"))
    cand = (p.join(reach.withColumnRenamed("member_id", "v_member"),
                   (p["member_id"] == F.col("v_member")) & (p["bucket"] == reach["bucket"]), "inner")
            .where(F.abs(F.datediff("txn_date", "visit_date")) <= max_days))
    best = cand.groupBy("txn_id").agg(F.min(F.struct(
        F.abs(F.datediff("txn_date", "visit_date")).alias("absgap"),
        F.col("visit_date"), F.col("visit_id"))).alias("b"))
    out = payments.join(best, "txn_id", "left")
    return out.select(*payments.columns, F.col("b.visit_id").alias("visit_id"),
                      F.datediff("txn_date", F.col("b.visit_date")).cast("int").alias("day_gap"))


def healthcare_payment_claim_match(txns: DataFrame, visits: DataFrame, max_days: int = 7) -> DataFrame:
    """Healthcare payments of the transaction dimension matched to visits."""
    pay = (txns.where(C.group_text("category") == F.lit("Healthcare"))
           .select("txn_id", "member_id", "txn_date", "amount"))
    return nearest_visit(pay, visits, max_days).select(
        "txn_id", "member_id", "txn_date", "amount", "visit_id", "day_gap")
