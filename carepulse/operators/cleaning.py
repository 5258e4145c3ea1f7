"""Cleaning of the three raw feeds into typed, flagged datasets.

Each feed is cleaned by one projection of built-in expressions. Members are
then reduced to one row per member id by the survivor rule; visits and
transactions only lose rows that lack a usable member or date.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.config import DEFAULT_CONFIG, RiskConfig
from carepulse.functions import casts as C
from carepulse.sources.storage import written

MEMBER_OUTPUT = (
    "member_id", "name", "age", "gender", "city", "join_date", "member_status",
    "income_bracket", "load_time", "join_year",
)
VISIT_OUTPUT = (
    "member_id", "visit_id", "date", "diagnosis", "billed_amt", "paid_amt", "provider",
    "is_emergency", "claim_status", "visit_date", "bill_gap", "is_high_cost", "load_time",
    "year", "month", "age", "gender", "income_bracket",
)
TRANSACTION_OUTPUT = (
    "txn_id", "member_id", "txn_date", "category", "amount", "payment_method", "merchant",
    "is_international", "is_large_txn", "load_time", "merchant_flag", "year", "month",
)


def _ts(run_ts) -> Column:
    return C.as_timestamp(run_ts)


def _carry(df: DataFrame, carry: Sequence[str]) -> list[Column]:
    return [F.col(c) for c in carry if c in df.columns]


def clean_member_rows(raw: DataFrame, run_ts, config: RiskConfig = DEFAULT_CONFIG,
                      carry: Sequence[str] = ("file_id", "landed_at")) -> DataFrame:
    """Type and standardise every member row; no row is dropped here."""
    join_date = C.date_cast("join_date")
    return raw.select(
        C.id_cast("member_id").alias("member_id"),
        C.strip_spaces("name").alias("name"),
        F.col("age").cast("int").alias("age"),
        C.standardize_gender("gender", config.gender_codes, config.gender_unknown).alias("gender"),
        C.title_case("city").alias("city"),
        join_date.alias("join_date"),
        C.fill_default("member_status", config.default_member_status).alias("member_status"),
        C.fill_default("income_bracket", config.default_income_bracket).alias("income_bracket"),
        _ts(run_ts).alias("load_time"),
        F.year(join_date).alias("join_year"),
        *_carry(raw, carry),
    )


def clean_visit_rows(raw: DataFrame, run_ts, config: RiskConfig = DEFAULT_CONFIG,
                     carry: Sequence[str] = ("file_id", "landed_at"),
                     keep_unusable: bool = False) -> DataFrame:
    """Type and flag visit rows; rows without a usable member id or date are dropped."""
    billed = C.amount_cast("billed_amt")
    paid = C.amount_cast("paid_amt")
    visit_date = C.date_cast("date")
    typed = raw.select(
        C.id_cast("member_id").alias("member_id"),
        C.id_cast("visit_id").alias("visit_id"),
        F.col("date"),
        C.title_case("diagnosis").alias("diagnosis"),
        billed.alias("billed_amt"),
        paid.alias("paid_amt"),
        C.title_case("provider").alias("provider"),
        C.truthy_flag("is_emergency", config.truthy_values).alias("is_emergency"),
        C.title_case("claim_status").alias("claim_status"),
        visit_date.alias("visit_date"),
        *_carry(raw, carry),
    )
    typed = typed.select(
        *[c for c in ("member_id", "visit_id", "date", "diagnosis", "billed_amt", "paid_amt",
                      "provider", "is_emergency", "claim_status", "visit_date")],
        C.bill_gap("billed_amt", "paid_amt").alias("bill_gap"),
        C.threshold_flag("billed_amt", config.high_cost_billed).alias("is_high_cost"),
        _ts(run_ts).alias("load_time"),
        F.year("visit_date").alias("year"),
        F.month("visit_date").alias("month"),
        *_carry(typed, carry),
    )
    if keep_unusable:
        return typed
    return typed.where(F.col("member_id").isNotNull() & F.col("visit_date").isNotNull())


def clean_transaction_rows(raw: DataFrame, run_ts, config: RiskConfig = DEFAULT_CONFIG,
                           carry: Sequence[str] = ("file_id", "landed_at"),
                           keep_unusable: bool = False) -> DataFrame:
    """Type and flag transaction rows; rows without a usable member id or date are dropped."""
    amount = C.amount_cast("amount")
    txn_date = C.date_cast("txn_date")
    merchant = C.title_case("merchant")
    typed = raw.select(
        C.id_cast("txn_id").alias("txn_id"),
        C.id_cast("member_id").alias("member_id"),
        txn_date.alias("txn_date"),
        C.title_case("category").alias("category"),
        amount.alias("amount"),
        C.title_case("payment_method").alias("payment_method"),
        merchant.alias("merchant"),
        C.truthy_flag("is_international", config.truthy_values).alias("is_international"),
        *_carry(raw, carry),
    )
    out = typed.select(
        "txn_id", "member_id", "txn_date", "category", "amount", "payment_method", "merchant",
        "is_international",
        C.threshold_flag("amount", config.large_txn_amount).alias("is_large_txn"),
        _ts(run_ts).alias("load_time"),
        C.keyword_flag_contains("merchant", config.merchant_watch_words).alias("merchant_flag"),
        F.year("txn_date").alias("year"),
        F.month("txn_date").alias("month"),
        *_carry(typed, carry),
    )
    if keep_unusable:
        return out
    return out.where(F.col("member_id").isNotNull() & F.col("txn_date").isNotNull())


def survivor_pick(rows: DataFrame, keys: Sequence[str], order: Sequence[str],
                  landing: Sequence[str] = ("landed_at", "file_id")) -> DataFrame:
    """One row per key: from the latest-landed file, then the greatest row.

    Rows compare by landing time, then file id, then the ``order`` columns in
    sequence, NULLs lowest. It is a single grouped ``max`` over a struct, so
    the map side reduces every key to one row per partition before the
    shuffle and a hot key costs no more than any other.
    """
    packed = F.struct(*[F.col(c) for c in landing], *[F.col(c) for c in order])
    best = rows.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*[F.col(f"_best.{c}").alias(c) for c in order])


def clean_members(raw_with_landing: DataFrame, run_ts, config: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Cleaned members, one row per cast member id (NULL ids form one row)."""
    rows = clean_member_rows(raw_with_landing, run_ts, config)
    return survivor_pick(rows, ["member_id"], MEMBER_OUTPUT)


def enrich_visits(visits: DataFrame, members: DataFrame, on: Sequence[str] = ("member_id",)) -> DataFrame:
    """Add age, gender and income bracket of the visit's member; orphans keep NULLs.

    Members hold one row per member id, or per combination of the columns ``on``,
    so no visit is multiplied. No broadcast is forced, as the member table grows
    with the data.
    """
    demo = members.where(F.col("member_id").isNotNull()).select(*on, "age", "gender", "income_bracket")
    return visits.join(demo, list(on), "left")


def clean_visits(raw: DataFrame, members: DataFrame, run_ts, config: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Cleaned, enriched visits in output column order; repeats stay."""
    rows = clean_visit_rows(raw, run_ts, config, carry=())
    demographics = written(members.select("member_id", "age", "gender", "income_bracket"), "demographics")
    return enrich_visits(rows, demographics).select(*VISIT_OUTPUT)


def clean_transactions(raw: DataFrame, run_ts, config: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Cleaned transactions in output column order; repeats stay."""
    return clean_transaction_rows(raw, run_ts, config, carry=()).select(*TRANSACTION_OUTPUT)


def dedupe_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the greatest row per key, deterministically (NULL keys form one group)."""
    order = list(keys) + [c for c in df.columns if c not in keys]
    return survivor_pick(df, keys, order, landing=())
