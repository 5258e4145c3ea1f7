"""Episodes of care: a member's visits for one diagnosis that follow each other closely.

Visits and the payments matched to them are first summed by member, diagnosis and
day. So the window that finds the gaps holds at most one row per calendar day,
however many visits a member has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepulse.functions import casts as C

EPISODE_COLUMNS = ("member_id", "diagnosis", "start_date", "end_date", "visits", "emergency_visits", "billed", "paid",
                   "payments", "payment_amount")


def _total(c: str) -> Column:
    """The sum of the values that are numbers; 0 without any."""
    return F.coalesce(F.sum(F.when(~F.isnan(c), F.col(c))), F.lit(0.0))


def care_episodes(visits: DataFrame, payments: DataFrame, gap: int = 30) -> DataFrame:
    """One row per episode: visits of a member and diagnosis, each at most ``gap`` days after the one before.

    ``visits`` has one row per ``visit_id``. ``payments`` (``visit_id``, ``amount``) count in the
    episode of their visit; those without one are left out. Diagnoses are equal if only case and
    outer white space differ, and no diagnosis is one of its own.
    """
    matched = payments.where(F.col("visit_id").isNotNull()).groupBy("visit_id").agg(
        F.count(F.lit(1)).alias("payments"), _total("amount").alias("payment_amount"))
    days = (visits.join(matched, "visit_id", "left")
            .groupBy("member_id", C.group_text("diagnosis").alias("diagnosis"), "visit_date")
            .agg(F.count(F.lit(1)).alias("visits"), F.count_if(F.col("is_emergency") == 1).alias("emergency_visits"),
                 _total("billed_amt").alias("billed"), _total("paid_amt").alias("paid"),
                 F.coalesce(F.sum("payments"), F.lit(0)).alias("payments"), _total("payment_amount").alias("payment_amount")))
    in_order = Window.partitionBy("member_id", "diagnosis").orderBy("visit_date")
    starts = F.coalesce(F.datediff("visit_date", F.lag("visit_date").over(in_order)) > gap, F.lit(True))
    numbered = days.withColumn("starts", starts.cast("int")).withColumn("episode", F.sum("starts").over(in_order))
    sums = [F.sum(c).alias(c) for c in EPISODE_COLUMNS[4:]]
    return (numbered.groupBy("member_id", "diagnosis", "episode")
            .agg(F.min("visit_date").alias("start_date"), F.max("visit_date").alias("end_date"), *sums)
            .select(*EPISODE_COLUMNS))
