"""Behavioural segmentation: spend and visit quartiles, and k-means segments."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.operators.ranking import global_positions, ntile_of_position

SEGMENT_FEATURES = ("f_amount", "f_billed", "f_visits", "f_txns", "f_score")


def member_spend_quartiles(scores: DataFrame) -> DataFrame:
    """Spend and visit quartile of every member, and the combined segment label.

    Quartiles are ntile buckets over a global order computed in parallel
    (see ``carepulse.operators.ranking``), not a one-task window.
    """
    base = scores.select("member_id", "total_amount", "total_visits")
    total = base.count()
    spend = global_positions(base.select("member_id", "total_amount"),
                             [F.col("total_amount").asc(), F.col("member_id").asc()], "p")
    visits = global_positions(base.select("member_id", "total_visits"),
                              [F.col("total_visits").asc(), F.col("member_id").asc()], "p")
    s = spend.select("member_id", ntile_of_position(F.col("p"), total, 4).alias("spend_quartile"))
    v = visits.select("member_id", ntile_of_position(F.col("p"), total, 4).alias("visit_quartile"))
    j = s.join(v, "member_id", "inner")
    label = F.concat(F.lit("S"), F.col("spend_quartile").cast("string"),
                     F.lit("V"), F.col("visit_quartile").cast("string"))
    return j.select("member_id", "spend_quartile", "visit_quartile", label.alias("segment"))


def segment_features(scores: DataFrame) -> DataFrame:
    """Standardised features of members with finite, non-negative spend and billing."""
    ok = (~F.isnan("total_amount") & (F.col("total_amount") >= 0) & (F.col("total_amount") < float("inf"))
          & ~F.isnan("total_billed") & (F.col("total_billed") >= 0) & (F.col("total_billed") < float("inf")))
    raw = scores.where(ok).select(
        "member_id",
        F.log1p("total_amount").alias("f_amount"),
        F.log1p("total_billed").alias("f_billed"),
        F.col("total_visits").cast("double").alias("f_visits"),
        F.col("total_transactions").cast("double").alias("f_txns"),
        F.col("risk_score").cast("double").alias("f_score"),
    )
    stats = raw.agg(*[F.avg(c).alias(f"m_{c}") for c in SEGMENT_FEATURES],
                    *[F.stddev_pop(c).alias(f"s_{c}") for c in SEGMENT_FEATURES]).first()
    cols = []
    for c in SEGMENT_FEATURES:
        mean, sd = stats[f"m_{c}"], stats[f"s_{c}"]
        if mean is None:
            cols.append(F.lit(0.0).alias(c))
        elif not sd:
            # A constant feature carries no information: it standardises to 0.
            cols.append(F.lit(0.0).alias(c))
        else:
            cols.append(((F.col(c) - F.lit(mean)) / F.lit(sd)).alias(c))
    return raw.select("member_id", *cols)


def _assign(features: DataFrame, centres: list[list[float]]) -> DataFrame:
    """Nearest centre (lowest index on ties) and its distance, as expressions."""
    d2 = []
    for centre in centres:
        expr = None
        for c, v in zip(SEGMENT_FEATURES, centre):
            term = (F.col(c) - F.lit(float(v))) * (F.col(c) - F.lit(float(v)))
            expr = term if expr is None else expr + term
        d2.append(expr)
    best_i = F.lit(0)
    best_d = d2[0]
    for i in range(1, len(d2)):
        closer = d2[i] < best_d
        best_i = F.when(closer, F.lit(i)).otherwise(best_i)
        best_d = F.when(closer, d2[i]).otherwise(best_d)
    return features.select("*", best_i.alias("segment"), F.sqrt(best_d).alias("distance"))


def _means(assigned: DataFrame, k: int) -> dict[int, list[float]]:
    rows = assigned.groupBy("segment").agg(*[F.avg(c).alias(c) for c in SEGMENT_FEATURES]).collect()
    return {r["segment"]: [r[c] for c in SEGMENT_FEATURES] for r in rows}


def kmeans_segments(scores: DataFrame, k: int = 5, seed: int = 11, tol: float = 1e-9) -> DataFrame:
    """Cluster members into ``k`` segments on standardised features.

    Spark ML's distributed k-means (k-means|| start) finds the clusters;
    exact Lloyd steps then run until no centre moves, so every centre is the
    mean of its members and every member sits at a nearest centre. Segments
    are renumbered by ascending centre of the first feature.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    feats = segment_features(scores).checkpoint(eager=True)
    vec = VectorAssembler(inputCols=list(SEGMENT_FEATURES), outputCol="features").transform(feats)
    model = KMeans(k=k, seed=seed, maxIter=50, tol=1e-6, featuresCol="features").fit(vec)
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    while True:
        assigned = _assign(feats, centres)
        means = _means(assigned, len(centres))
        if len(means) < len(centres):
            # Re-seed an empty segment at the member farthest from its centre.
            far = assigned.orderBy(F.col("distance").desc(), F.col("member_id")).first()
            if far is None or far["distance"] <= tol:
                break  # fewer different members than segments
            empty = min(i for i in range(len(centres)) if i not in means)
            means[empty] = [far[c] for c in SEGMENT_FEATURES]
            centres = [means.get(i, centres[i]) for i in range(len(centres))]
            continue
        new = [means[i] for i in range(len(centres))]
        shift = max(math.dist(a, b) for a, b in zip(new, centres))
        centres = new
        if shift <= tol and len(means) == len(centres):
            break
    order = sorted(range(len(centres)), key=lambda i: (centres[i][0], i))
    ordered = [centres[i] for i in order]
    return _assign(feats, ordered).select("member_id", F.col("segment").cast("int"), "distance")
