"""Jobs on members as people: episodes of care, expected costs, joint risk and its origin."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.config import DEFAULT_CONFIG, DEFAULT_RUN_TS, RiskConfig
from carepulse.operators import claim_growth, cleaning, dimensions, episodes, identity, lineage, matching, persons, prediction
from carepulse.operators.incremental import latest_per_key
from carepulse.plans import build
from carepulse.sources.feeds import FeedSet
from carepulse.sources.storage import written


def care_episode_costs(spark: SparkSession, data_dir: str, gap: int = 30) -> DataFrame:
    """Each member's visits in episodes of care, with their full cost from claims and own payments."""
    feeds = FeedSet.from_directory(spark, data_dir)
    visits = written(build.dim_visits_merged(feeds), "visits")
    payments = matching.healthcare_payment_claim_match(build.dim_transactions(feeds), visits)
    return episodes.care_episodes(visits, payments, gap)


def final_claim_cost_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each service month will finally cost, once its late claims have arrived."""
    feeds = FeedSet.from_directory(spark, data_dir)
    arrivals = dimensions.run_rows(feeds, "visits").groupBy("visit_id").agg(F.min("landed_at").alias("arrived"))
    return claim_growth.final_claim_costs(build.dim_visits_merged(feeds).join(arrivals, "visit_id"))


def predict_high_cost_members(spark: SparkSession, data_dir: str, cutoff: datetime.date | None = None) -> DataFrame:
    """The chance that a member has a high-cost visit after the cutoff, from activity up to it."""
    feeds = FeedSet.from_directory(spark, data_dir)
    visits = written(build.dim_visits_merged(feeds), "visits")
    return prediction.high_cost_probabilities(build.dim_members(feeds), visits, build.dim_transactions(feeds), cutoff)


def merge_duplicate_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """The risk of people enrolled under several ids, from all their visits and payments together."""
    feeds = FeedSet.from_directory(spark, data_dir)
    members = written(build.dim_members(feeds), "members")
    visits = cleaning.clean_visit_rows(feeds.visits, DEFAULT_RUN_TS, carry=())
    return persons.person_risk(members, identity.member_identity_clusters(members), build.risk_score_mart(feeds),
                               build.cleaned_transactions(feeds), visits)


def transactions_with_file(feeds: FeedSet, config: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """The transaction dimension after all runs, with the ``file_id`` that each row's values come from."""
    rows = dimensions.run_rows(feeds, "transactions", config).where(F.col("txn_id").isNotNull())
    return latest_per_key(rows, ["txn_id"], [*dimensions.LANDING, *dimensions.DIM_TRANSACTIONS], ())


def risk_score_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rules and delivered files that every member's risk points come from."""
    feeds = FeedSet.from_directory(spark, data_dir)
    visits = cleaning.clean_visit_rows(feeds.visits, DEFAULT_RUN_TS, carry=("file_id",))
    return lineage.score_lineage(build.dim_members(feeds), visits, transactions_with_file(feeds))
