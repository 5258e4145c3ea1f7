"""Linking member ids that belong to one person enrolled twice.

Members sharing a normalised name and either a join date or a city are
linked; clusters are the connected groups of these links. Each matching
group contributes a *star* of edges to its smallest id, never all pairs, so
the edge count is linear in the members.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.operators.components import connected_components


def normalized_name(c: str = "name") -> F.Column:
    """Outer white space removed, inner runs made one space, case-folded."""
    trimmed = F.regexp_replace(F.col(c), r"^\s+|\s+$", "")
    return F.lower(F.regexp_replace(trimmed, r"\s+", " "))


def link_edges(members: DataFrame) -> DataFrame:
    """Edges (src, dst) from each matching group to its smallest id."""
    m = members.select("member_id", normalized_name().alias("nname"), "join_date",
                       F.lower(F.col("city")).alias("ncity"))
    m = m.where(F.col("member_id").isNotNull() & F.col("nname").isNotNull() & (F.col("nname") != ""))
    stars = []
    for key in ("join_date", "ncity"):
        g = m.where(F.col(key).isNotNull())
        hub = g.groupBy("nname", key).agg(F.min("member_id").alias("hub"), F.count(F.lit(1)).alias("n"))
        hub = hub.where(F.col("n") > 1)
        stars.append(g.join(hub, ["nname", key], "inner")
                     .where(F.col("member_id") != F.col("hub"))
                     .select(F.col("member_id").alias("src"), F.col("hub").alias("dst")))
    return stars[0].unionByName(stars[1]).distinct()


def member_identity_clusters(members: DataFrame) -> DataFrame:
    """Members in clusters of two or more, with cluster id and size."""
    comps = connected_components(link_edges(members))
    sizes = comps.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (comps.join(sizes, "label", "inner")
            .select(F.col("v").alias("member_id"), F.col("label").alias("cluster_id"), "cluster_size"))
