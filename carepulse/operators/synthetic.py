"""Seeded stand-in feeds with the raw feeds' domains, generated in parallel.

Each field is a pure function of (seed, row id, field name) through a 64-bit
hash, so any executor can produce any slice of rows and the same seed always
gives the same feed. Rows come from ``spark.range``, never from the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Value domains of the generated feeds.
GENDERS = ("M", "F")
STATUSES = ("Active", "Inactive")
INCOME_BRACKETS = ("Low", "Medium", "High")
DIAGNOSES = ("Diabetes", "Hypertension", "Asthma", "Flu", "Migraine", "COVID")
CLAIM_STATUSES = ("Paid", "Pending", "Denied")
CATEGORIES = ("Food", "Travel", "Shopping", "Healthcare", "Rent", "Utilities", "Fraud-Suspect")
PAYMENT_METHODS = ("Card", "UPI", "NetBanking", "Cash")
SHOPS = ("Corner Grocer", "City Pharmacy", "Metro Fuel", "Book Nook", "Home Depot Outlet",
         "Sky Travel", "Urban Threads")
WATCH_MERCHANTS = ("suspect", "unknown")
PROVIDERS = ("Northside Clinic", "Lakeview Hospital", "Central Medical", "Riverside Health",
             "Summit Care")
# Syllables that build invented person and place names.
SYLLABLES = ("ka", "lo", "mi", "ra", "ten", "dun", "sha", "vel", "or", "an", "bri", "zo", "ne", "qui")


def _u(seed: int, field: str, idcol: str = "id") -> Column:
    """Uniform [0, 1) draw for a field of a row."""
    h = F.xxhash64(F.lit(seed), F.lit(field), F.col(idcol))
    return F.pmod(h, F.lit(1 << 40)).cast("double") / float(1 << 40)


def _pick(values, seed: int, field: str) -> Column:
    arr = F.array(*[F.lit(v) for v in values])
    idx = (F.floor(_u(seed, field) * len(values)) + 1).cast("int")
    return F.element_at(arr, idx)


def _int_between(lo: int, hi: int, seed: int, field: str) -> Column:
    return (F.lit(lo) + F.floor(_u(seed, field) * (hi - lo + 1))).cast("long")


def _word(seed: int, field: str, parts: int = 3) -> Column:
    pieces = [_pick(SYLLABLES, seed, f"{field}{i}") for i in range(parts)]
    return F.initcap(F.concat(*pieces))


def generate_members(spark: SparkSession, n: int, seed: int = 1, as_of: str = "2025-12-31",
                     file_id: int = 900001) -> DataFrame:
    """Members 1..n: age 18-80, M/F, invented name and city, joined in the last five years."""
    base = spark.range(1, n + 1)
    join = F.date_sub(F.lit(as_of).cast("date"), _int_between(0, 5 * 365, seed, "join").cast("int"))
    return base.select(
        F.col("id").cast("string").alias("member_id"),
        F.concat_ws(" ", _word(seed, "first", 2), _word(seed, "last", 3)).alias("name"),
        _int_between(18, 80, seed, "age").cast("int").alias("age"),
        _pick(GENDERS, seed, "gender").alias("gender"),
        F.concat_ws(" ", _word(seed, "city", 2), F.lit("Town")).alias("city"),
        join.cast("string").alias("join_date"),
        _pick(STATUSES, seed, "status").alias("member_status"),
        _pick(INCOME_BRACKETS, seed, "income").alias("income_bracket"),
        F.lit(file_id).cast("long").alias("file_id"),
    )


def generate_visits(spark: SparkSession, n: int, n_members: int, seed: int = 2, as_of: str = "2025-12-31",
                    file_id: int = 900002) -> DataFrame:
    """Visits of members drawn with replacement; paid is billed less up to a third."""
    base = spark.range(1, n + 1)
    billed = _int_between(200, 20000, seed, "billed")
    paid = billed - F.floor(_u(seed, "discount") * (F.floor(billed / 3) + 1)).cast("long")
    date = F.date_sub(F.lit(as_of).cast("date"), _int_between(0, 365, seed, "date").cast("int"))
    return base.select(
        F.col("id").cast("string").alias("visit_id"),
        _int_between(1, n_members, seed, "member").cast("string").alias("member_id"),
        date.cast("string").alias("date"),
        _pick(DIAGNOSES, seed, "diagnosis").alias("diagnosis"),
        billed.cast("string").alias("billed_amt"),
        paid.cast("string").alias("paid_amt"),
        _pick(PROVIDERS, seed, "provider").alias("provider"),
        _int_between(0, 1, seed, "emergency").cast("string").alias("is_emergency"),
        _pick(CLAIM_STATUSES, seed, "status").alias("claim_status"),
        F.lit(file_id).cast("long").alias("file_id"),
    )


def generate_transactions(spark: SparkSession, n: int, n_members: int, seed: int = 3,
                          as_of: str = "2025-12-31", file_id: int = 900003) -> DataFrame:
    """Payments of members drawn with replacement; amounts in cents; some watch-word merchants."""
    base = spark.range(1, n + 1)
    cents = _int_between(1000, 1000000, seed, "amount")
    date = F.date_sub(F.lit(as_of).cast("date"), _int_between(0, 365, seed, "date").cast("int"))
    return base.select(
        F.col("id").cast("string").alias("txn_id"),
        _int_between(1, n_members, seed, "member").cast("string").alias("member_id"),
        date.cast("string").alias("txn_date"),
        _pick(CATEGORIES, seed, "category").alias("category"),
        F.format_number(cents / 100.0, 2).alias("_fmt"),
        _pick(PAYMENT_METHODS, seed, "method").alias("payment_method"),
        _pick(SHOPS + WATCH_MERCHANTS, seed, "merchant").alias("merchant"),
        _int_between(0, 1, seed, "intl").cast("string").alias("is_international"),
        F.lit(file_id).cast("long").alias("file_id"),
    ).select("txn_id", "member_id", "txn_date", "category",
             F.regexp_replace("_fmt", ",", "").alias("amount"), "payment_method", "merchant",
             "is_international", "file_id")


def generate_manifest(spark: SparkSession, as_of: str = "2025-12-31") -> DataFrame:
    """One manifest row per generated file, all landed on the as-of day."""
    rows = [(900001, "members"), (900002, "visits"), (900003, "transactions")]
    df = spark.createDataFrame(rows, "file_id bigint, feed string")
    return df.select(
        "file_id", "feed",
        F.concat(F.lit("generated/"), F.col("feed"), F.lit("/"), F.col("file_id").cast("string"),
                 F.lit(".csv")).alias("file_path"),
        F.lit(as_of).cast("date").alias("drop_date"),
        F.lit(f"{as_of} 06:00:00").cast("timestamp").alias("landed_at"),
        F.element_at(F.create_map(
            F.lit("members"), F.lit("member_id,name,age,gender,city,join_date,member_status,income_bracket"),
            F.lit("visits"), F.lit("visit_id,member_id,date,diagnosis,billed_amt,paid_amt,provider,"
                                   "is_emergency,claim_status"),
            F.lit("transactions"), F.lit("txn_id,member_id,txn_date,category,amount,payment_method,"
                                         "merchant,is_international")), F.col("feed")).alias("header_line"),
    )
