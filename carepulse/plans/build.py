"""Lazy builders: the pipeline's datasets as DataFrames over a ``FeedSet``.

Nothing here writes; the jobs in ``carepulse.plans.jobs`` decide what is
materialised. Each builder is a plain composition of operators, so Catalyst
sees one plan and prunes columns and pushes filters down to the scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.config import DEFAULT_CONFIG, DEFAULT_RUN_TS, RiskConfig
from carepulse.operators import cleaning, dimensions, rollups
from carepulse.sources.feeds import FeedSet, with_landing


def cleaned_members(feeds: FeedSet, run_ts=DEFAULT_RUN_TS, config: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """One cleaned row per member id, chosen by the survivor rule."""
    return cleaning.clean_members(with_landing(feeds.members, feeds.manifest), run_ts, config)


def cleaned_visits(feeds: FeedSet, run_ts=DEFAULT_RUN_TS, members: DataFrame | None = None,
                   config: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Cleaned visits enriched with the cleaned members' demographics."""
    members = cleaned_members(feeds, run_ts, config) if members is None else members
    return cleaning.clean_visits(feeds.visits, members, run_ts, config)


def cleaned_transactions(feeds: FeedSet, run_ts=DEFAULT_RUN_TS, config: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Cleaned, flagged transactions."""
    return cleaning.clean_transactions(feeds.transactions, run_ts, config)


def cleaned_rows_with_file(feeds: FeedSet, feed: str, run_ts=DEFAULT_RUN_TS,
                           config: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Cleaned rows of a feed that keep their ``file_id`` (before any dedupe)."""
    if feed == "members":
        return cleaning.clean_member_rows(feeds.members, run_ts, config, carry=("file_id",))
    if feed == "visits":
        return cleaning.clean_visit_rows(feeds.visits, run_ts, config, carry=("file_id",))
    return cleaning.clean_transaction_rows(feeds.transactions, run_ts, config, carry=("file_id",))


def dim_members(feeds: FeedSet, config: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    return dimensions.dimension_after_runs(feeds, "members", config)


def dim_transactions(feeds: FeedSet, config: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    return dimensions.dimension_after_runs(feeds, "transactions", config)


def dim_visits_merged(feeds: FeedSet, config: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    return dimensions.dimension_after_runs(feeds, "visits", config)


def dim_visits_rebuilt(feeds: FeedSet, run_ts=DEFAULT_RUN_TS, config: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """All cleaned visit rows as the rebuilt visit dimension.

    The dimension needs no demographics, so the member enrichment is skipped.
    """
    rows = cleaning.clean_visit_rows(feeds.visits, run_ts, config, carry=())
    return dimensions.dim_visits_rebuild(rows, run_ts)


def risk_score_mart(feeds: FeedSet, run_ts=DEFAULT_RUN_TS, config: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """The risk score of every dimension member after all runs."""
    return rollups.risk_score(
        dim_members(feeds, config),
        dim_visits_rebuilt(feeds, run_ts, config),
        dim_transactions(feeds, config),
        run_ts, config,
    ).select(*rollups.RISK_SCORE_COLUMNS)


def staging_members(members: DataFrame) -> DataFrame:
    return members.select("member_id", "name", "age", "gender", "city", "join_date",
                          "member_status", "income_bracket", "load_time")


def staging_transactions(txns: DataFrame) -> DataFrame:
    return txns.select("txn_id", "member_id", "txn_date", "category", "amount", "payment_method",
                       "merchant", "is_international", "is_large_txn", "load_time")


def staging_visits(visits: DataFrame) -> DataFrame:
    """Staged visits: ``visit_date`` is the raw date text, not the parsed date."""
    return visits.select("visit_id", "member_id", F.col("date").alias("visit_date"), "diagnosis",
                         "billed_amt", "paid_amt", "provider", "is_emergency", "claim_status",
                         "bill_gap", "is_high_cost", "load_time")


def member_profile(feeds: FeedSet, run_ts=DEFAULT_RUN_TS, fanout: bool = True,
                   config: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """The member profile over the staged cleaned datasets."""
    members = cleaned_members(feeds, run_ts, config)
    txns = staging_transactions(cleaned_transactions(feeds, run_ts, config))
    visits = cleaning.clean_visit_rows(feeds.visits, run_ts, config, carry=())
    return rollups.member_profile(staging_members(members), txns, visits, fanout)


def member_risk_level(feeds: FeedSet, run_ts=DEFAULT_RUN_TS, config: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    return rollups.member_risk_level(member_profile(feeds, run_ts, True, config), config)
