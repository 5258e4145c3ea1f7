"""Member, visit and transaction dimensions, and the daily runs that feed them.

A *run* takes the rows of the files that landed on one calendar day, cleaned
with that day's end (23:59:59.999999) as run time. Applying runs one by one
with ``incremental_refresh`` keeps a dimension current day by day. For a
catch-up over many days the result is the same as reducing every row of
every run at once to the row of its latest landing, which is one grouped
aggregate instead of one table rewrite per day; ``dimension_after_runs``
does that.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.config import DEFAULT_CONFIG, RiskConfig
from carepulse.functions import casts as C
from carepulse.operators import cleaning
from carepulse.operators.incremental import latest_per_key
from carepulse.sources.feeds import FeedSet

DIM_MEMBERS = (
    "member_id", "name", "age", "gender", "city", "join_date", "member_status",
    "income_bracket", "source_load_time", "join_year", "modified_time",
)
DIM_TRANSACTIONS = (
    "txn_id", "member_id", "txn_date", "category", "amount", "payment_method", "merchant",
    "is_international", "is_large_txn", "source_load_time", "year", "month", "merchant_flag",
    "modified_time",
)
DIM_VISITS = (
    "visit_id", "member_id", "visit_date", "diagnosis", "billed_amt", "paid_amt", "provider",
    "is_emergency", "claim_status", "bill_gap", "is_high_cost", "source_load_time", "year",
    "month", "modified_time",
)
DIM_KEYS = {"members": "member_id", "visits": "visit_id", "transactions": "txn_id"}
DIM_COLUMNS = {"members": DIM_MEMBERS, "visits": DIM_VISITS, "transactions": DIM_TRANSACTIONS}
LANDING = ("landed_at", "file_id")
# Runs that a backlog of landing days is taken in by.
BACKLOG_RUNS = 4


def dim_member_rows(members: DataFrame, run_ts=None) -> DataFrame:
    """Project cleaned member rows to the dimension; audit times from the load."""
    modified = F.col("load_time") if run_ts is None else C.as_timestamp(run_ts)
    carry = [F.col(c) for c in LANDING if c in members.columns]
    return members.select(
        "member_id", "name", "age", "gender", "city", "join_date", "member_status",
        "income_bracket", F.col("load_time").alias("source_load_time"), "join_year",
        modified.alias("modified_time"), *carry,
    )


def dim_transaction_rows(txns: DataFrame, run_ts=None, config: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Project cleaned transactions to the dimension, with the exact-match merchant flag."""
    modified = F.col("load_time") if run_ts is None else C.as_timestamp(run_ts)
    carry = [F.col(c) for c in LANDING if c in txns.columns]
    return txns.select(
        "txn_id", "member_id", "txn_date", "category", "amount", "payment_method", "merchant",
        "is_international", "is_large_txn", F.col("load_time").alias("source_load_time"),
        F.year("txn_date").alias("year"), F.month("txn_date").alias("month"),
        C.keyword_flag_exact("merchant", config.merchant_watch_words).alias("merchant_flag"),
        modified.alias("modified_time"), *carry,
    )


def dim_visit_rows(visits: DataFrame, run_ts=None) -> DataFrame:
    """Project cleaned visits to the dimension, with the parsed visit date."""
    modified = F.col("load_time") if run_ts is None else C.as_timestamp(run_ts)
    carry = [F.col(c) for c in LANDING if c in visits.columns]
    return visits.select(
        "visit_id", "member_id", "visit_date", "diagnosis", "billed_amt", "paid_amt", "provider",
        "is_emergency", "claim_status", "bill_gap", "is_high_cost",
        F.col("load_time").alias("source_load_time"),
        F.year("visit_date").alias("year"), F.month("visit_date").alias("month"),
        modified.alias("modified_time"), *carry,
    )


def run_rows(feeds: FeedSet, feed: str, config: RiskConfig = DEFAULT_CONFIG, days: Sequence = ()) -> DataFrame:
    """Every listed file's rows, cleaned with its landing day's run time; with ``days``, as in ``rows_of_run``.

    Rows of files missing from the manifest belong to no run. Columns are
    the dimension's, plus ``landed_at`` and ``file_id``.
    """
    files = feeds.manifest.where(F.col("feed") == feed).select("file_id", "landed_at")
    raw = feeds.feed(feed)
    if days:
        files = rows_of_run(files, *days)
        # Picked first, so that rows of other runs are not cleaned before they are left out.
        raw = raw.where(F.col("file_id").isin([r["file_id"] for r in files.select("file_id").collect()]))
    raw = raw.join(files, "file_id", "inner")
    run_ts = C.end_of_day("landed_at")
    if feed == "members":
        return dim_member_rows(cleaning.clean_member_rows(raw, run_ts, config))
    if feed == "visits":
        return dim_visit_rows(cleaning.clean_visit_rows(raw, run_ts, config))
    return dim_transaction_rows(cleaning.clean_transaction_rows(raw, run_ts, config), None, config)


def dimension_after_runs(feeds: FeedSet, feed: str, config: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """A dimension as it stands after applying every daily run in order.

    Each key keeps the row of its latest run, and within that run the
    survivor row; rows with a NULL key are left out.
    """
    key = DIM_KEYS[feed]
    rows = run_rows(feeds, feed, config).where(F.col(key).isNotNull())
    return latest_per_key(rows, [key], DIM_COLUMNS[feed], LANDING)


def run_dates(feeds: FeedSet, feed: str) -> list:
    """Landing days of a feed's files, ascending (one small aggregate)."""
    days = (feeds.manifest.where(F.col("feed") == feed)
            .select(F.to_date("landed_at").alias("d")).distinct().orderBy("d"))
    return [r["d"] for r in days.collect()]


def backlog_groups(days: list) -> list[list]:
    """Landing days, ascending, in at most ``BACKLOG_RUNS`` groups of neighbours.

    A run reads what is stored, so one for each day would cost the square of a backlog.
    """
    size = max(1, -(-len(days) // BACKLOG_RUNS))
    return [days[i:i + size] for i in range(0, len(days), size)]


def rows_of_run(rows: DataFrame, *days) -> DataFrame:
    """The rows of one daily run, or of those from the first to the last of ``days``."""
    return rows.where(F.to_date("landed_at").between(F.lit(days[0]), F.lit(days[-1])))


def dim_visits_rebuild(cleaned_visits: DataFrame, run_ts) -> DataFrame:
    """The visit dimension rebuilt in full: one row per cleaned visit row."""
    return dim_visit_rows(cleaned_visits, run_ts).select(*DIM_VISITS)
