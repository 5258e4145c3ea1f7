"""Fixed schemas of the three raw feeds and the landing manifest.

Feed files are bound by position: whatever their header says, the n-th field
is the n-th column below.
"""

from __future__ import annotations

from pyspark.sql import types as T

MEMBER_COLUMNS = (
    "member_id", "name", "age", "gender", "city", "join_date",
    "member_status", "income_bracket",
)
VISIT_COLUMNS = (
    "visit_id", "member_id", "date", "diagnosis", "billed_amt", "paid_amt",
    "provider", "is_emergency", "claim_status",
)
TRANSACTION_COLUMNS = (
    "txn_id", "member_id", "txn_date", "category", "amount", "payment_method",
    "merchant", "is_international",
)

FEED_COLUMNS = {
    "members": MEMBER_COLUMNS,
    "visits": VISIT_COLUMNS,
    "transactions": TRANSACTION_COLUMNS,
}

# Table names of the raw feeds and the manifest.
FEED_TABLES = {
    "members": "member_feed",
    "visits": "visit_feed",
    "transactions": "txn_feed",
}
MANIFEST_TABLE = "feed_files"
FRAUD_CASES_TABLE = "fraud_cases"


def raw_schema(feed: str) -> T.StructType:
    """All-text schema of a feed, except the member age which is an int."""
    fields = []
    for name in FEED_COLUMNS[feed]:
        dtype = T.IntegerType() if (feed == "members" and name == "age") else T.StringType()
        fields.append(T.StructField(name, dtype, True))
    return T.StructType(fields)


MANIFEST_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType(), True),
    T.StructField("feed", T.StringType(), True),
    T.StructField("file_path", T.StringType(), True),
    T.StructField("drop_date", T.DateType(), True),
    T.StructField("landed_at", T.TimestampType(), True),
    T.StructField("header_line", T.StringType(), True),
])

# Header each feed's files are expected to carry.
EXPECTED_HEADERS = {feed: ",".join(cols) for feed, cols in FEED_COLUMNS.items()}

# Cast kind of each raw column, used by validation and profiling.
ID_COLUMNS = {
    "members": ("member_id",),
    "visits": ("visit_id", "member_id"),
    "transactions": ("txn_id", "member_id"),
}
DATE_COLUMNS = {
    "members": ("join_date",),
    "visits": ("date",),
    "transactions": ("txn_date",),
}
AMOUNT_COLUMNS = {
    "members": (),
    "visits": ("billed_amt", "paid_amt"),
    "transactions": ("amount",),
}
