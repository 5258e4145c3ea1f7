"""Connected groups of linked ids.

Every id is tied to ever smaller ids of its group by turns: first its greater
neighbours go to the smallest one it knows (large star), then its smaller ones do
(small star). A chain of any length becomes a star in a few rounds, about the
logarithm of its length, and the work ends when all groups are stars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _only_stars(edges: DataFrame) -> bool:
    """Whether every id has at most one smaller neighbour, and that one has none itself."""
    end = lambda name, up: F.struct(F.col(name).alias("v"), F.lit(up).alias("up"))
    ids = edges.select(F.explode(F.array(end("src", 1), end("dst", 0))).alias("end")).groupBy("end.v")
    return ids.agg(F.sum("end.up").alias("up"), F.min("end.up").alias("least")).where("up > 1 or (up = 1 and least = 0)").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """(v, label) for every id of ``edges`` (src, dst); the label is the smallest id of its group.

    Edges count in both directions; repeated edges and edges to the id itself do no harm.
    """
    e = (edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
         .where("src is not null and dst is not null").distinct().checkpoint())
    loose = e.where("src = dst").select("src", "dst")
    e = e.where("src != dst")
    while not _only_stars(e):
        both = e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        # Read back from storage, so that a join on an id with very many links can be split.
        low = both.groupBy("src").agg(F.min("dst").alias("low")).select("src", F.least("src", "low").alias("low")).checkpoint()
        large = both.join(low, "src").where("dst > src").select(F.col("dst").alias("src"), F.col("low").alias("dst")).distinct().checkpoint()
        low = large.groupBy("src").agg(F.min("dst").alias("low"))
        tied = large.join(low, "src").select(F.explode(F.array("src", "dst")).alias("src"), F.col("low").alias("dst"))
        e = tied.where("src != dst").distinct().checkpoint()
    ids = e.unionByName(e.select(F.col("dst").alias("src"), "dst")).unionByName(loose)
    return ids.groupBy(F.col("src").alias("v")).agg(F.min("dst").alias("label"))
