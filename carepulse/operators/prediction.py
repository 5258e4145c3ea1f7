"""Members likely to have a high-cost visit, estimated from what was known at a cutoff date.

Every member's probability comes from a logistic model fitted on other members: the
members are dealt into folds, and each fold is scored by a model of the rest.
"""

from __future__ import annotations

import datetime
import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.operators.fraud import stratified_folds
from carepulse.sources.storage import written

NUMBERS = ("age", "unknown_age", "enrolled_years", "visits", "high_cost_visits", "emergency_visits", "billed",
           "days_since_visit", "payments", "spend", "large_payments", "international_payments", "healthcare_payments")
TEXTS = ("gender", "income_bracket", "member_status")


def middle_date(visits: DataFrame) -> datetime.date | None:
    """The earliest visit date with at least half of all visits on or before it."""
    middle = F.expr("percentile_disc(0.5) within group (order by unix_date(visit_date))")
    return visits.agg(F.date_from_unix_date(middle.cast("int")).alias("middle")).first()["middle"]


def _amounts(c: str) -> Column:
    """Amounts that can be summed; the others count as none."""
    return F.when(F.col(c).between(0, 1e12), F.col(c))


def features_at(members: DataFrame, visits: DataFrame, txns: DataFrame, cutoff: datetime.date) -> DataFrame:
    """Per member: attributes, activity up to ``cutoff``, and ``later_high_cost``, whether a high-cost visit follows."""
    day = F.lit(cutoff)
    past = F.col("visit_date") <= day
    v = visits.groupBy("member_id").agg(
        F.log1p(F.count_if(past)).alias("visits"),
        F.log1p(F.count_if(past & (F.col("is_high_cost") == 1))).alias("high_cost_visits"),
        F.log1p(F.count_if(past & (F.col("is_emergency") == 1))).alias("emergency_visits"),
        F.log1p(F.sum(F.when(past, _amounts("billed_amt")))).alias("billed"),
        F.datediff(day, F.max(F.when(past, F.col("visit_date")))).alias("days_since_visit"),
        F.coalesce(F.bool_or(~past & (F.col("is_high_cost") == 1)), F.lit(False)).alias("later_high_cost"))
    t = txns.where(F.col("txn_date") <= day).groupBy("member_id").agg(
        F.log1p(F.count(F.lit(1))).alias("payments"), F.log1p(F.sum(_amounts("amount"))).alias("spend"),
        F.log1p(F.sum("is_large_txn")).alias("large_payments"), F.log1p(F.sum("is_international")).alias("international_payments"),
        F.log1p(F.count_if(F.lower("category") == "healthcare")).alias("healthcare_payments"))
    known = members.select(
        "member_id", F.coalesce("age", F.lit(0)).alias("age"), F.col("age").isNull().alias("unknown_age"),
        F.greatest(F.coalesce(F.datediff(day, "join_date") / 365.25, F.lit(0)), F.lit(0)).alias("enrolled_years"), *TEXTS)
    joined = known.join(v, "member_id", "left").join(t, "member_id", "left")
    never = F.lit(3650)  # days since the last visit of members without one
    return joined.select(
        "member_id", F.coalesce("later_high_cost", F.lit(False)).alias("later_high_cost"),
        *[F.coalesce(F.col(c).cast("double"), (never if c == "days_since_visit" else F.lit(0)).cast("double")).alias(c) for c in NUMBERS],
        *[F.coalesce(c, F.lit("")).alias(c) for c in TEXTS])


def _model(features: DataFrame):
    """A regularised logistic regression; texts are hashed, so any number of spellings fits."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import FeatureHasher, VectorAssembler

    return Pipeline(stages=[
        FeatureHasher(inputCols=list(TEXTS), outputCol="texts", numFeatures=64),
        VectorAssembler(inputCols=[*NUMBERS, "texts"], outputCol="features"),
        LogisticRegression(labelCol="label", regParam=0.02, maxIter=50),
    ]).fit(features)


def high_cost_probabilities(members: DataFrame, visits: DataFrame, txns: DataFrame, cutoff: datetime.date | None = None,
                            folds: int = 5) -> DataFrame:
    """Per member: whether a high-cost visit follows after ``cutoff``, and its estimated probability.

    The default cutoff is the middle of all visits. Only attributes and activity up to it are
    used. Where the other folds hold one outcome only, that outcome's share is the estimate.
    """
    from pyspark.ml.functions import vector_to_array

    cutoff = cutoff or middle_date(visits) or datetime.date.today()
    data = written(features_at(members, visits, txns, cutoff).withColumn("label", F.col("later_high_cost").cast("int")), "features")
    dealt = written(data.join(stratified_folds(data, folds, key="member_id"), "member_id"), "folds")
    scored = []
    for fold in range(folds):
        train, rest = dealt.where(F.col("_fold") != fold), dealt.where(F.col("_fold") == fold)
        share = train.agg(F.avg("label")).first()[0] or 0.0
        if 0 < share < 1:
            rest = _model(train).transform(rest).withColumn("probability", vector_to_array("probability")[1])
        else:
            rest = rest.withColumn("probability", F.lit(float(share)))
        scored.append(rest.select("member_id", "later_high_cost", "probability"))
    return functools.reduce(DataFrame.unionByName, scored)
