"""Jobs that run one building block over the whole stored tables.

Each function applies a single reader, sink, expression or operator of the
library to the full input tables of ``data_dir`` and returns its result, so
every block can be checked, timed and read on real volumes on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse import schemas
from carepulse.config import DEFAULT_RUN_TS
from carepulse.functions import casts as C
from carepulse.functions.scoring import risk_tier, weighted_score
from carepulse.operators import cleaning, dimensions, quality, rollups
from carepulse.operators.incremental import incremental_filter, merge_upsert, high_water_value
from carepulse.plans import build
from carepulse.plans.runs import apply_runs
from carepulse.sources import feeds as feed_io
from carepulse.sources import loader, sinks
from carepulse.sources.feeds import FeedSet
from carepulse.sources.storage import VersionedDataset, new_run_dir


def _feeds(spark: SparkSession, data_dir: str) -> FeedSet:
    return FeedSet.from_directory(spark, data_dir)


def _raw_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return _feeds(spark, data_dir).visits


# ------------------------------------------------------------- readers, sinks

def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw transaction feed as CSV files, then read them back by position."""
    raw = _feeds(spark, data_dir).transactions.drop("file_id")
    path = new_run_dir(spark, "csv_scan")
    raw.write.options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)
    return feed_io.csv_scan(spark, path, schemas.raw_schema("transactions"))


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the month-partitioned cleaned transactions; year and month come from folders."""
    feeds = _feeds(spark, data_dir)
    path = sinks.parquet_sink_partitioned(build.cleaned_transactions(feeds), new_run_dir(spark, "parquet_scan"))
    return feed_io.parquet_scan(spark, path)


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the cleaned members as a table of a layer and read it through the catalog."""
    root = new_run_dir(spark, "table_scan")
    layer = f"stg_{root.rsplit('/', 1)[-1]}"
    sinks.ensure_layer(spark, layer, f"{root}/{layer}.db")
    sinks.table_sink(build.cleaned_members(_feeds(spark, data_dir)), layer, "members", f"{root}/members")
    return feed_io.table_scan(spark, layer, "members")


def parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace an unpartitioned Parquet dataset with the cleaned members and read it back."""
    path = sinks.parquet_sink(build.cleaned_members(_feeds(spark, data_dir)), new_run_dir(spark, "parquet_sink"))
    return spark.read.parquet(path)


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned members as CSV with a header and read them back with their schema."""
    members = build.cleaned_members(_feeds(spark, data_dir))
    return sinks.csv_read(spark, sinks.csv_sink(members, new_run_dir(spark, "csv_sink")), members.schema)


def materialize_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the risk level table in full and read it through the catalog."""
    root = new_run_dir(spark, "materialize_table")
    layer = f"mart_{root.rsplit('/', 1)[-1]}"
    sinks.ensure_layer(spark, layer, f"{root}/{layer}.db")
    return sinks.materialize_table(build.member_risk_level(_feeds(spark, data_dir)), layer,
                                   "member_risk_level", f"{root}/level")


# ----------------------------------------------------- projections, filters

def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged visit projection: the raw date text published as visit_date."""
    return build.staging_visits(cleaning.clean_visit_rows(_raw_visits(spark, data_dir), DEFAULT_RUN_TS, carry=()))


def filter_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visit rows with a usable member id and visit date, from all typed rows."""
    typed = cleaning.clean_visit_rows(_raw_visits(spark, data_dir), DEFAULT_RUN_TS, carry=(), keep_unusable=True)
    return typed.dropna(subset=["member_id", "visit_date"])


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member status and income bracket with their defaults filled in."""
    raw = _feeds(spark, data_dir).members
    return raw.select(C.id_cast("member_id").alias("member_id"),
                      C.fill_default("member_status", "Active").alias("member_status"),
                      C.fill_default("income_bracket", "Unknown").alias("income_bracket"))


def standardize_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw gender text and its standard code."""
    raw = _feeds(spark, data_dir).members
    return raw.select("member_id", "gender", C.standardize_gender("gender").alias("gender_code"))


def truthy_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw emergency flags and their 0/1 value."""
    return _raw_visits(spark, data_dir).select("visit_id", "is_emergency",
                                               C.truthy_flag("is_emergency").alias("flag"))


def threshold_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billed amounts and the high-cost flag."""
    billed = C.amount_cast("billed_amt")
    return _raw_visits(spark, data_dir).select("visit_id", billed.alias("billed_amt"),
                                               C.threshold_flag(billed, 20000.0).alias("is_high_cost"))


def keyword_flag_regex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchants and the substring watch-word flag."""
    raw = _feeds(spark, data_dir).transactions
    return raw.select("txn_id", C.title_case("merchant").alias("merchant"),
                      C.keyword_flag_contains("merchant").alias("merchant_flag"))


def keyword_flag_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchants and the exact-match watch-word flag."""
    raw = _feeds(spark, data_dir).transactions
    return raw.select("txn_id", C.title_case("merchant").alias("merchant"),
                      C.keyword_flag_exact(C.title_case("merchant")).alias("merchant_flag"))


def normalize_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned visits with load-ready column names."""
    return loader.normalize_column_names(build.cleaned_visits(_feeds(spark, data_dir)))


def void_to_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned members with a column of null type, retyped as text for loading."""
    members = build.cleaned_members(_feeds(spark, data_dir)).select("*", F.lit(None).alias("unused"))
    return loader.void_to_string(members)


# ---------------------------------------------------------------- scalars

def cast_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw transaction and member ids with their cast values."""
    raw = _feeds(spark, data_dir).transactions
    return raw.select("txn_id", C.id_cast("txn_id").alias("txn_id_cast"),
                      "member_id", C.id_cast("member_id").alias("member_id_cast"))


def cast_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw amounts with their cast values."""
    raw = _feeds(spark, data_dir).transactions
    return raw.select("txn_id", "amount", C.amount_cast("amount").alias("amount_cast"))


def trim_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw member names with outer spaces removed."""
    raw = _feeds(spark, data_dir).members
    return raw.select("member_id", "name", C.strip_spaces("name").alias("name_trimmed"))


def title_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw diagnosis, provider and claim status in title case."""
    raw = _raw_visits(spark, data_dir)
    return raw.select("visit_id", *[C.title_case(c).alias(c) for c in ("diagnosis", "provider", "claim_status")])


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw payment dates with their parsed values."""
    raw = _feeds(spark, data_dir).transactions
    return raw.select("txn_id", "txn_date", C.date_cast("txn_date").alias("txn_date_parsed"))


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year and month of every cleaned payment date."""
    txns = build.cleaned_transactions(_feeds(spark, data_dir))
    return txns.select("txn_id", "txn_date", F.year("txn_date").alias("year"), F.month("txn_date").alias("month"))


def audit_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned members stamped with the run time."""
    return build.cleaned_members(_feeds(spark, data_dir)).select("member_id", "load_time")


def bill_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billed minus paid of every cleaned visit."""
    visits = cleaning.clean_visit_rows(_raw_visits(spark, data_dir), DEFAULT_RUN_TS, carry=())
    return visits.select("visit_id", "billed_amt", "paid_amt", C.bill_gap("billed_amt", "paid_amt").alias("bill_gap"))


def weighted_score_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weighted score recomputed from the risk score's metric columns."""
    scores = build.risk_score_mart(_feeds(spark, data_dir))
    return scores.select("member_id", "risk_score", weighted_score().alias("weighted_score"))


def risk_tier_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """The risk tier of every profiled member."""
    profile = build.member_profile(_feeds(spark, data_dir))
    return profile.select("member_id", "total_spent", "total_visits",
                          risk_tier("total_spent", "total_visits").alias("risk_level"))


# ---------------------------------------------------------- joins, aggregates

def enrich_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned visits with the demographics of their members; orphans keep NULLs."""
    return build.cleaned_visits(_feeds(spark, data_dir))


def rollup_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members joined to their visit and transaction rollups."""
    feeds = _feeds(spark, data_dir)
    members = build.dim_members(feeds).select("member_id", "name")
    return (members.join(rollups.visit_rollup(build.dim_visits_rebuilt(feeds)), "member_id", "left")
            .join(rollups.transaction_rollup(build.dim_transactions(feeds)), "member_id", "left"))


def dedupe_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """One deterministic row per member id of the typed member rows."""
    rows = cleaning.clean_member_rows(_feeds(spark, data_dir).members, DEFAULT_RUN_TS, carry=())
    return cleaning.dedupe_by_key(rows, ["member_id"])


def row_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each cleaned dataset."""
    feeds = _feeds(spark, data_dir)
    parts = [
        build.cleaned_members(feeds).agg(F.count(F.lit(1)).alias("rows")).select(F.lit("members").alias("dataset"), "rows"),
        cleaning.clean_visit_rows(feeds.visits, DEFAULT_RUN_TS, carry=()).agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit("visits").alias("dataset"), "rows"),
        build.cleaned_transactions(feeds).agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit("transactions").alias("dataset"), "rows"),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def visit_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-member visit metrics of the rebuilt visit dimension."""
    return rollups.visit_rollup(build.dim_visits_rebuilt(_feeds(spark, data_dir)))


def transaction_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-member transaction metrics of the transaction dimension."""
    return rollups.transaction_rollup(build.dim_transactions(_feeds(spark, data_dir)))


# ------------------------------------------------------------ incremental

def _dim_target(spark: SparkSession, feeds: FeedSet, feed: str, name: str, first_days: int) -> VersionedDataset:
    """A dimension built from the first ``first_days`` landing days only."""
    target = VersionedDataset(spark, new_run_dir(spark, name))
    days = dimensions.run_dates(feeds, feed)[:first_days]
    rows = dimensions.run_rows(feeds, feed)
    from carepulse.operators.incremental import incremental_refresh

    for day in days:
        incremental_refresh(target, dimensions.rows_of_run(rows, day), [dimensions.DIM_KEYS[feed]],
                            dimensions.DIM_COLUMNS[feed])
    return target


def incremental_filter_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction run rows newer than the mark of a dimension built from the first day."""
    feeds = _feeds(spark, data_dir)
    target = _dim_target(spark, feeds, "transactions", "incremental_filter", 1)
    mark = high_water_value(target.read())
    return incremental_filter(dimensions.run_rows(feeds, "transactions"), mark, "source_load_time")


def merge_upsert_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """The member dimension of the first day upserted with every later run's latest rows."""
    feeds = _feeds(spark, data_dir)
    target = _dim_target(spark, feeds, "members", "merge_upsert", 1)
    current = target.read()
    later = incremental_filter(dimensions.run_rows(feeds, "members"), high_water_value(current), "source_load_time")
    batch = dimensions.latest_per_key(later.where(F.col("member_id").isNotNull()), ["member_id"],
                                      [*dimensions.LANDING, *dimensions.DIM_MEMBERS], ())
    return merge_upsert(current, batch, ["member_id"]).select(*dimensions.DIM_MEMBERS)


def incremental_refresh_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transaction dimension brought up to date run by run."""
    feeds = _feeds(spark, data_dir)
    target = VersionedDataset(spark, new_run_dir(spark, "incremental_refresh"))
    apply_runs(feeds, "transactions", target, one_merge=False)
    return target.read().select(*dimensions.DIM_TRANSACTIONS)


# ---------------------------------------------------------------- checks

def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned member rows that fail a not-null check, with the failing column."""
    members = build.cleaned_members(_feeds(spark, data_dir))
    a = quality.check_not_null(members, "member_id").select(F.lit("member_id").alias("column_name"), "*")
    b = quality.check_not_null(members, "join_date").select(F.lit("join_date").alias("column_name"), "*")
    return a.unionByName(b)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast member ids that occur in more than one raw member row, with their counts."""
    rows = cleaning.clean_member_rows(_feeds(spark, data_dir).members, DEFAULT_RUN_TS, carry=())
    return quality.check_unique(rows, "member_id")
