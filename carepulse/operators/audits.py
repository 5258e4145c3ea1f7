"""Feed audits: file row counts, headers, manifest reconciliation, late files,
duplicate rows and ids, column profiles and row quarantine.

All of them are grouped aggregates over the raw or cleaned rows joined to
the manifest, which holds one row per delivered file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepulse import schemas
from carepulse.functions import casts as C
from carepulse.sources.feeds import FeedSet

FEEDS = ("members", "visits", "transactions")


def _kept_condition(feed: str) -> F.Column:
    if feed == "members":
        return F.lit(True)
    date_col = "date" if feed == "visits" else "txn_date"
    return C.id_cast("member_id").isNotNull() & C.date_cast(date_col).isNotNull()


def file_row_counts(feeds: FeedSet) -> DataFrame:
    """Per (feed, file_id) found in a feed table: raw rows and rows cleaning keeps."""
    parts = []
    for feed in FEEDS:
        parts.append(feeds.feed(feed).groupBy("file_id").agg(
            F.count(F.lit(1)).alias("raw_rows"),
            F.count_if(_kept_condition(feed)).alias("kept_rows"),
        ).select(F.lit(feed).alias("feed"), "file_id", "raw_rows", "kept_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def feed_row_count_audit(feeds: FeedSet) -> DataFrame:
    """One row per manifest file: raw, kept and dropped rows."""
    counts = file_row_counts(feeds)
    m = feeds.manifest.select("file_id", "feed")
    j = m.join(counts, ["feed", "file_id"], "left")
    raw = F.coalesce(F.col("raw_rows"), F.lit(0)).cast("long")
    kept = F.coalesce(F.col("kept_rows"), F.lit(0)).cast("long")
    return j.select("file_id", "feed", raw.alias("raw_rows"), kept.alias("kept_rows"),
                    (raw - kept).alias("dropped_rows"))


def feed_header_check(manifest: DataFrame) -> DataFrame:
    """Compare each file's header line with its feed's expected column names."""
    expected = F.create_map(*[F.lit(x) for kv in schemas.EXPECTED_HEADERS.items() for x in kv])
    exp = F.element_at(expected, F.col("feed"))
    got_names = F.split(F.lower(F.col("header_line")), ",")
    exp_names = F.split(F.lower(exp), ",")
    same_set = (F.size(got_names) == F.size(exp_names)) & (
        F.array_sort(got_names) == F.array_sort(exp_names))
    status = (F.when(F.col("header_line") == exp, "ok")
              .when(F.lower(F.col("header_line")) == F.lower(exp), "case_only")
              .when(same_set, "reordered")
              .when(F.size(got_names) != F.size(exp_names), "column_count")
              .otherwise("renamed"))
    return manifest.select("file_id", "feed", status.alias("status"))


def _row_hashes(df: DataFrame, cols) -> tuple[F.Column, F.Column]:
    """Two independent 64-bit hashes of a row, NULL-aware and position-aware."""
    parts = []
    for c in cols:
        parts += [F.col(c).isNull(), F.coalesce(F.col(c).cast("string"), F.lit(""))]
    return F.xxhash64(*parts), F.xxhash64(F.lit("second"), *parts)


def file_fingerprints(feeds: FeedSet) -> DataFrame:
    """Per (feed, file_id): row count and an order-free fingerprint of its row multiset.

    The fingerprint sums two independent 64-bit row hashes (as exact
    decimals), so two files match only if their row multisets are equal up
    to a vanishing collision chance, and the work is one grouped aggregate.
    """
    parts = []
    for feed in FEEDS:
        h1, h2 = _row_hashes(feeds.feed(feed), schemas.FEED_COLUMNS[feed])
        parts.append(feeds.feed(feed).groupBy("file_id").agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(h1.cast("decimal(38,0)")).alias("fp1"),
            F.sum(h2.cast("decimal(38,0)")).alias("fp2"),
        ).select(F.lit(feed).alias("row_feed"), "file_id", "rows", "fp1", "fp2"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def file_manifest_reconcile(feeds: FeedSet) -> DataFrame:
    """Files without rows, rows without a listed file, and resent files."""
    fp = file_fingerprints(feeds)
    m = feeds.manifest.select("file_id", "feed", "drop_date", "landed_at")
    j = m.join(fp, "file_id", "full_outer")
    j = j.select(
        "file_id", F.coalesce(F.col("feed"), F.col("row_feed")).alias("feed"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        F.col("drop_date").isNotNull().alias("listed"), "drop_date", "landed_at", "fp1", "fp2",
    )
    # A resent file repeats an earlier-landed listed file of the same feed and
    # day with the same rows: compare against the earliest such file.
    listed = j.where(F.col("listed") & (F.col("rows") > 0))
    first = listed.groupBy("feed", "drop_date", "rows", "fp1", "fp2").agg(
        F.min(F.struct("landed_at", "file_id")).alias("first"))
    k = j.join(first, ["feed", "drop_date", "rows", "fp1", "fp2"], "left")
    resent = F.col("listed") & (F.col("rows") > 0) & F.col("first").isNotNull() & (
        F.col("first.file_id") != F.col("file_id")) & (F.col("first.landed_at") < F.col("landed_at"))
    status = (F.when(~F.col("listed"), "unlisted").when(F.col("rows") == 0, "empty")
              .when(resent, "resent").otherwise("ok"))
    return k.select("file_id", "feed", "rows", "listed", status.alias("status"))


def late_file_report(feeds: FeedSet) -> DataFrame:
    """Files that landed after their drop day or after a file with a later drop day."""
    counts = file_row_counts(feeds).groupBy("feed", "file_id").agg(F.sum("raw_rows").alias("rows"))
    m = feeds.manifest
    # The manifest holds one row per file; a window per feed stays small.
    earlier = (Window.partitionBy("feed").orderBy(F.unix_date("drop_date"))
               .rangeBetween(Window.unboundedPreceding, -1))
    land_day = F.to_date("landed_at")
    x = m.select("file_id", "feed", "drop_date", "landed_at",
                 F.max("landed_at").over(earlier).alias("latest_earlier"))
    late = land_day > F.col("drop_date")
    ooo = F.coalesce(F.col("latest_earlier") > F.col("landed_at"), F.lit(False))
    x = x.select("file_id", "feed", "drop_date", "landed_at",
                 F.when(late, F.datediff(land_day, F.col("drop_date"))).otherwise(0).cast("int").alias("delay_days"),
                 late.alias("late"), ooo.alias("out_of_order"))
    x = x.where(F.col("late") | F.col("out_of_order"))
    return (x.join(counts, ["feed", "file_id"], "left")
            .select("file_id", "feed", "drop_date", "landed_at", "delay_days", "late", "out_of_order",
                    F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows")))


def exact_duplicate_feed_rows(feeds: FeedSet) -> DataFrame:
    """Per (feed, file): copies within the file and rows seen in an earlier file."""
    landing = feeds.manifest.select("file_id", "landed_at")
    parts = []
    for feed in FEEDS:
        cols = list(schemas.FEED_COLUMNS[feed])
        per_file = feeds.feed(feed).groupBy(*cols, "file_id").agg(F.count(F.lit(1)).alias("n"))
        per_file = per_file.join(landing, "file_id", "left")
        # Unlisted files have no landing time and sort after every listed one.
        order = F.struct(F.coalesce(F.col("landed_at"), F.lit("9999-12-31").cast("timestamp")),
                         F.col("file_id"))
        # Window over one row per (distinct row, file): as many rows as files holding it.
        first = F.min(order).over(Window.partitionBy(*[F.col(c) for c in cols]))
        tagged = per_file.select("file_id", "n", (first != order).alias("seen_before"))
        parts.append(tagged.groupBy("file_id").agg(
            (F.sum("n") - F.count(F.lit(1))).cast("long").alias("within_file"),
            F.count_if(F.col("seen_before")).alias("across_files"),
        ).select(F.lit(feed).alias("feed"), "file_id", "within_file", "across_files"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where((F.col("within_file") > 0) | (F.col("across_files") > 0))


def column_value_profile(feeds: FeedSet) -> DataFrame:
    """Per feed column: rows, NULLs, blanks, cast failures and distinct values.

    The feed is unpivoted to (column, value) once; distinct values are then
    counted with a two-level aggregate, partial on the map side.
    """
    parts = []
    for feed in FEEDS:
        cols = schemas.FEED_COLUMNS[feed]
        kinds = {c: "id" for c in schemas.ID_COLUMNS[feed]}
        kinds.update({c: "date" for c in schemas.DATE_COLUMNS[feed]})
        kinds.update({c: "amount" for c in schemas.AMOUNT_COLUMNS[feed]})
        entries = []
        for c in cols:
            v = F.col(c).cast("string")
            cast = {"id": C.id_cast(v), "date": C.date_cast(v), "amount": C.amount_cast(v)}.get(kinds.get(c))
            fails = (v.isNotNull() & cast.isNull()) if cast is not None else F.lit(False)
            entries.append(F.struct(F.lit(c).alias("column_name"), v.alias("value"), fails.alias("fails")))
        long = feeds.feed(feed).select(F.explode(F.array(*entries)).alias("e")).select("e.*")
        per_value = long.groupBy("column_name", "value").agg(
            F.count(F.lit(1)).alias("n"), F.count_if("fails").alias("fails"))
        blank = F.col("value").isNotNull() & (C.strip_white("value") == "")
        parts.append(per_value.groupBy("column_name").agg(
            F.sum("n").cast("long").alias("rows"),
            F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("nulls"),
            F.coalesce(F.sum(F.when(blank, F.col("n"))), F.lit(0)).cast("long").alias("blanks"),
            F.sum("fails").cast("long").alias("cast_failures"),
            F.count("value").alias("distinct_values"),
        ).select(F.lit(feed).alias("feed"), "column_name", "rows", "nulls", "blanks",
                 "cast_failures", "distinct_values"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_ids(rows: DataFrame, id_col: str, version_cols) -> DataFrame:
    """Ids held by more than one cleaned row: rows, distinct versions, files."""
    r = rows.where(F.col(id_col).isNotNull())
    # NaN == NaN and NULL == NULL inside a grouped struct, as required.
    version = F.struct(*[F.col(c) for c in version_cols])
    per_version = r.groupBy(id_col, version.alias("v")).agg(F.count(F.lit(1)).alias("n"))
    per_id = per_version.groupBy(id_col).agg(F.sum("n").cast("long").alias("rows"),
                                             F.count(F.lit(1)).alias("versions"))
    files = r.groupBy(id_col).agg(F.countDistinct("file_id").alias("files"))
    out = per_id.where(F.col("rows") > 1).join(files, id_col, "inner")
    return out.select(id_col, "rows", "versions", "files", (F.col("versions") > 1).alias("conflicting"))


def _reasons(checks) -> F.Column:
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))


def member_row_reasons() -> F.Column:
    jd = F.col("join_date")
    age = F.col("age")
    return _reasons([
        ("bad_member_id", C.id_cast("member_id").isNull()),
        ("bad_join_date", jd.isNotNull() & C.date_cast(jd).isNull()),
        ("missing_join_date", jd.isNull()),
        ("bad_age", age.isNull() | (age < 0) | (age > 120)),
    ])


def transaction_row_reasons() -> F.Column:
    amount = C.amount_cast("amount")
    return _reasons([
        ("bad_txn_id", C.id_cast("txn_id").isNull()),
        ("bad_member_id", C.id_cast("member_id").isNull()),
        ("bad_txn_date", C.date_cast("txn_date").isNull()),
        ("bad_amount", amount.isNull() | F.isnan(amount) | (amount < 0)),
    ])


def visit_row_reasons() -> F.Column:
    billed = C.amount_cast("billed_amt")
    paid = C.amount_cast("paid_amt")
    usable_b = billed.isNotNull() & ~F.isnan(billed)
    usable_p = paid.isNotNull() & ~F.isnan(paid)
    return _reasons([
        ("bad_visit_id", C.id_cast("visit_id").isNull()),
        ("bad_member_id", C.id_cast("member_id").isNull()),
        ("bad_date", C.date_cast("date").isNull()),
        ("bad_billed", ~usable_b),
        ("bad_paid", ~usable_p),
        ("paid_over_billed", usable_b & usable_p & (paid > billed)),
    ])


REASONS = {"members": member_row_reasons, "visits": visit_row_reasons,
           "transactions": transaction_row_reasons}


def quarantine_split(raw: DataFrame, feed: str) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into (accepted, quarantined with reasons); each row goes one way."""
    tagged = raw.select(*raw.columns, REASONS[feed]().alias("reasons"))
    bad = F.size("reasons") > 0
    accepted = tagged.where(~bad).drop("reasons")
    quarantined = tagged.where(bad)
    return accepted, quarantined
