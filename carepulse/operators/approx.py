"""Approximate summaries and sampling that stay cheap at any size.

Distinct counts use HyperLogLog sketches, quantiles the Greenwald-Khanna
summaries behind ``percentile_approx``; both merge partial sketches on the
map side, so memory per task is fixed whatever the group size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.functions import casts as C

# Registers of a distinct-count sketch, as a power of two: a standard error of 0.8 %.
SKETCH_BITS = 14
# Rank accuracy of the quantile summaries (rank error at most 1/accuracy).
QUANTILE_ACCURACY = 10000


def _finite(c: str) -> F.Column:
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def approx_distinct_members_monthly(txns: DataFrame, visits: DataFrame) -> DataFrame:
    """Estimated distinct paying and visiting members per calendar month.

    A sketch keeps small sets as they are, so small months come out exact.
    """
    def per_month(df: DataFrame, date_col: str, name: str) -> DataFrame:
        sketch = F.hll_sketch_agg("member_id", SKETCH_BITS)
        return (df.groupBy(F.year(date_col).alias("year"), F.month(date_col).alias("month"))
                .agg(F.hll_sketch_estimate(sketch).cast("double").alias(name)))

    p = per_month(txns, "txn_date", "payers_est")
    v = per_month(visits, "visit_date", "visitors_est")
    j = p.join(v, ["year", "month"], "full_outer")
    return j.select(F.col("year").cast("int"), F.col("month").cast("int"),
                    F.coalesce("payers_est", F.lit(0.0)).alias("payers_est"),
                    F.coalesce("visitors_est", F.lit(0.0)).alias("visitors_est"))


def approx_billed_quantiles(visits: DataFrame) -> DataFrame:
    """Per diagnosis: visits and estimated 50th, 90th and 99th percentile billed."""
    v = visits.where(_finite("billed_amt")).select(C.group_text("diagnosis").alias("diagnosis"), "billed_amt")
    q = F.percentile_approx("billed_amt", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = v.groupBy("diagnosis").agg(F.count(F.lit(1)).alias("visits"), q.alias("q"))
    return out.select("diagnosis", "visits", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


def approx_member_spend_quantiles(scores: DataFrame) -> DataFrame:
    """Estimated deciles of per-member total spend, with the member count."""
    s = scores.where(~F.isnan("total_amount"))
    probs = [d / 10 for d in range(1, 10)]
    agg = s.agg(F.count(F.lit(1)).alias("members"),
                F.percentile_approx("total_amount", probs, QUANTILE_ACCURACY).alias("q"))
    return agg.select(F.posexplode("q").alias("i", "spend"), "members").select(
        (F.col("i") + 1).cast("int").alias("decile"), "spend", "members")


def approx_top_merchants(txns: DataFrame, limit: int = 50, support: float = 0.01) -> DataFrame:
    """Merchants holding at least ``support`` of the rows, most frequent first.

    Counts are exact: a grouped count combines on the map side, so each task
    keeps one counter per merchant it has seen, spills beyond memory, and the
    shuffle moves one row per merchant and partition. The row total is one
    aggregated number, applied as a literal threshold.
    """
    t = txns.select(C.strip_white(C.title_case("merchant")).alias("merchant")).where(F.col("merchant").isNotNull())
    n = t.count()
    counts = t.groupBy("merchant").agg(F.count(F.lit(1)).alias("est_count"))
    return (counts.where(F.col("est_count") >= F.lit(support * n))
            .orderBy(F.col("est_count").desc(), F.col("merchant")).limit(limit))


def uniform_hash(seed: int, *cols) -> F.Column:
    """A reproducible number in [0, 1) from a seed and row values."""
    h = F.xxhash64(F.lit(seed), *cols)
    return F.pmod(h, F.lit(1 << 40)).cast("double") / float(1 << 40)


def stratified_sample(df: DataFrame, stratum: F.Column, id_col: str, fraction: float = 0.01,
                      seed: int = 7) -> DataFrame:
    """Independent Bernoulli sample per row; a stratum with no pick yields its lowest draw.

    The draw is a hash of the seed and the row id, so the same seed and input
    give the same sample on any cluster layout. The fallback row of each
    stratum comes from one grouped aggregate, partial on the map side.
    """
    u = uniform_hash(seed, F.col(id_col))
    x = df.select(stratum.alias("stratum"), *[F.col(c) for c in df.columns], u.alias("_u"))
    picked = x.where(F.col("_u") < fraction).drop("_u")
    per_stratum = x.groupBy("stratum").agg(
        F.max((F.col("_u") < fraction).cast("int")).alias("has_pick"),
        F.min_by(F.struct(*[F.col(c) for c in df.columns]), F.col("_u")).alias("r"))
    fallback = per_stratum.where(F.col("has_pick") == 0).select("stratum", "r.*")
    return picked.unionByName(fallback)
