"""People enrolled under several member ids, judged by all their activity together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.config import DEFAULT_CONFIG, RiskConfig
from carepulse.operators import rollups
from carepulse.sources.storage import written


def person_ids(members: DataFrame, clusters: DataFrame) -> DataFrame:
    """(member_id, person_id): the smallest id of a member's cluster, or the member's own."""
    return members.select("member_id").join(clusters.select("member_id", "cluster_id"), "member_id", "left").select(
        "member_id", F.coalesce("cluster_id", "member_id").alias("person_id"))


def person_risk(members: DataFrame, clusters: DataFrame, scores: DataFrame, txns: DataFrame, visits: DataFrame,
                config: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per person: member ids, the sum of their risk scores, and the risk level of their joint activity.

    The level follows the rules for a single member, as if every visit and payment
    carried the person's id. Activity of ids that are not in ``members`` is ignored.
    """
    # Read from storage, so that a join on a member with very much activity can be split.
    ids = written(person_ids(members, clusters), "person_ids")

    def of_persons(rows: DataFrame) -> DataFrame:
        return rows.join(ids, "member_id").drop("member_id").withColumnRenamed("person_id", "member_id")

    people = members.join(ids.select("person_id").distinct(), F.col("member_id") == F.col("person_id"), "left_semi")
    profile = rollups.member_profile(people, of_persons(txns.select("member_id", "txn_id", "amount")),
                                     of_persons(visits.select("member_id", "visit_id")))
    levels = rollups.member_risk_level(profile, config).select(F.col("member_id").alias("person_id"), "risk_level")
    joint = ids.join(scores.select("member_id", "risk_score"), "member_id", "left").groupBy("person_id").agg(
        F.sort_array(F.collect_list("member_id")).alias("member_ids"), F.sum("risk_score").alias("risk_score"))
    return joint.join(levels, "person_id", "left").select("person_id", "member_ids", "risk_score", "risk_level")
