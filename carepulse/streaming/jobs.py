"""Stream jobs over landing notifications.

Each job takes in the announced files in landing order. The files of one
micro-batch are handled together: one read of a feed serves them all, and the
landing time and file id that every row carries tell which file came first.
So a long backlog costs a few passes over its rows, not one for each file, and
the result is that of handling the files one after another. Rows of a file
carry ``load_time`` = the file's landing time.
"""

from __future__ import annotations

from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepulse.config import DEFAULT_CONFIG, RiskConfig
from carepulse.functions import casts as C
from carepulse.operators import cleaning, dimensions, rollups
from carepulse.operators.cleaning import survivor_pick
from carepulse.sources.feeds import FeedSet
from carepulse.sources.storage import written
from carepulse.streaming.landing import BatchLog, ordered_files, run_landing_stream

POSITION_BITS = 31


def sequence_number(batch_id: int, position: int = 0) -> int:
    """The number that keys the log writes of a batch, ascending, with room for 2^31 positions in each."""
    return (batch_id << POSITION_BITS) + position


def earliest_first(rows: DataFrame) -> DataFrame:
    """``rows`` with the columns ``EARLIEST``, which are greatest in the file that landed first."""
    return rows.withColumns({"_sooner": -F.unix_micros("landed_at"), "_lower_id": -F.col("file_id")})


EARLIEST = ("_sooner", "_lower_id")


def csv_file_reader(spark: SparkSession):
    """A reader of landed CSV files at their announced path, bound by position."""
    from carepulse import schemas
    from carepulse.sources.feeds import csv_scan

    def read(feed: str, file) -> DataFrame:
        rows = csv_scan(spark, file["file_path"], schemas.raw_schema(feed))
        return rows.select("*", F.lit(int(file["file_id"])).cast("long").alias("file_id"))

    return read


def of_feed(files: list[Row], feed: str) -> list[Row]:
    return [f for f in files if f["feed"] == feed]


class LandingJob:
    """Common frame of a stream job: logs under ``root``, files in order."""

    name = "landing"
    # Batches between snapshots of a log's reduced state.
    compact_every = 64

    def __init__(self, spark: SparkSession, feeds: FeedSet, notifications: str, root: str,
                 config: RiskConfig = DEFAULT_CONFIG, reader=None):
        self.spark = spark
        self.feeds = feeds
        self.reader = reader
        self.notifications = notifications
        self.root = root.rstrip("/")
        self.config = config

    def log(self, name: str, schema: T.StructType) -> BatchLog:
        return BatchLog(self.spark, f"{self.root}/{name}", schema)

    def handle_files(self, seq: int, files: list[Row]) -> None:
        """Take in the files of a batch, given in landing order."""
        raise NotImplementedError

    def _handler(self, batch: DataFrame, batch_id: int) -> None:
        self.handle_files(sequence_number(batch_id), ordered_files(batch))

    def run(self) -> DataFrame:
        run_landing_stream(self.spark, self.notifications, f"{self.root}/_checkpoint", self._handler, self.name)
        return self.result()

    def result(self) -> DataFrame:
        raise NotImplementedError

    def raw_rows(self, feed: str, files: list[Row]) -> DataFrame:
        """The rows of a feed's landed files, with their landing times.

        By default they come from the stored feed table by ``file_id``; a
        ``reader`` (for example ``csv_file_reader``) reads the landed files themselves.
        """
        files = of_feed(files, feed)
        if self.reader is not None and files:
            rows = reduce(DataFrame.unionByName, [self.reader(feed, f) for f in files])
        else:
            # Picked first, so that rows of other files are not cleaned before they are left out.
            rows = self.feeds.feed(feed).where(F.col("file_id").isin([f["file_id"] for f in files]))
        landed = self.spark.createDataFrame([(f["file_id"], f["landed_at"]) for f in files], "file_id bigint, landed_at timestamp")
        return rows.join(F.broadcast(landed), "file_id")

    # Cleaned rows of files, stamped with their landing times.
    def clean_txns(self, files: list[Row]) -> DataFrame:
        return cleaning.clean_transaction_rows(self.raw_rows("transactions", files), F.col("landed_at"), self.config)

    def clean_visits(self, files: list[Row]) -> DataFrame:
        return cleaning.clean_visit_rows(self.raw_rows("visits", files), F.col("landed_at"), self.config)

    def clean_members(self, files: list[Row]) -> DataFrame:
        return cleaning.clean_member_rows(self.raw_rows("members", files), F.col("landed_at"), self.config)


TXN_OUT = T.StructType([
    T.StructField("txn_id", T.LongType()), T.StructField("member_id", T.LongType()),
    T.StructField("txn_date", T.DateType()), T.StructField("category", T.StringType()),
    T.StructField("amount", T.DoubleType()), T.StructField("payment_method", T.StringType()),
    T.StructField("merchant", T.StringType()), T.StructField("is_international", T.IntegerType()),
    T.StructField("is_large_txn", T.IntegerType()), T.StructField("load_time", T.TimestampType()),
    T.StructField("merchant_flag", T.IntegerType()), T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
])


class CleanTransactionsStream(LandingJob):
    """Cleaned transactions, each kept row written once, month-partitioned."""

    name = "clean_transactions"

    def out(self) -> BatchLog:
        return self.log("transactions", TXN_OUT)

    def handle_files(self, seq, files):
        if of_feed(files, "transactions"):
            self.out().append(seq, self.clean_txns(files), ("year", "month"))

    def result(self):
        return self.out().read().select(*cleaning.TRANSACTION_OUTPUT)


def latest_member_rows(rows: DataFrame) -> DataFrame:
    """Latest row per member id, keeping the landing columns (an idempotent reduction)."""
    rows = rows.where(F.col("member_id").isNotNull())
    return survivor_pick(rows, ["member_id"], ("landed_at", "file_id", *cleaning.MEMBER_OUTPUT), landing=())


def distinct_ids(key: str):
    def reduce(rows: DataFrame) -> DataFrame:
        return rows.select(key).distinct()
    return reduce


MEMBER_LOG = T.StructType([
    T.StructField("member_id", T.LongType()), T.StructField("name", T.StringType()),
    T.StructField("age", T.IntegerType()), T.StructField("gender", T.StringType()),
    T.StructField("city", T.StringType()), T.StructField("join_date", T.DateType()),
    T.StructField("member_status", T.StringType()), T.StructField("income_bracket", T.StringType()),
    T.StructField("load_time", T.TimestampType()), T.StructField("join_year", T.IntegerType()),
    T.StructField("landed_at", T.TimestampType()), T.StructField("file_id", T.LongType()),
])

VISIT_OUT = T.StructType([
    T.StructField("member_id", T.LongType()), T.StructField("visit_id", T.LongType()),
    T.StructField("date", T.StringType()), T.StructField("diagnosis", T.StringType()),
    T.StructField("billed_amt", T.DoubleType()), T.StructField("paid_amt", T.DoubleType()),
    T.StructField("provider", T.StringType()), T.StructField("is_emergency", T.IntegerType()),
    T.StructField("claim_status", T.StringType()), T.StructField("visit_date", T.DateType()),
    T.StructField("bill_gap", T.DoubleType()), T.StructField("is_high_cost", T.IntegerType()),
    T.StructField("load_time", T.TimestampType()), T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()), T.StructField("age", T.IntegerType()),
    T.StructField("gender", T.StringType()), T.StructField("income_bracket", T.StringType()),
])


class CleanVisitsStream(LandingJob):
    """Cleaned visits enriched from member files that landed before them."""

    name = "clean_visits"

    def members(self) -> BatchLog:
        return self.log("members", MEMBER_LOG)

    def out(self) -> BatchLog:
        return self.log("visits", VISIT_OUT)

    def _member_versions(self, seq: int) -> DataFrame:
        """What was known of each member in the batch, from landing time ``since`` (null: from its start) until ``until``."""
        order = ("landed_at", "file_id", *cleaning.MEMBER_OUTPUT)
        row = F.struct(*order).alias("row")
        # What earlier batches brought is known to every file of this one.
        before = (self.members().read_reduced(seq, latest_member_rows, self.compact_every)
                  .select("member_id", F.lit(None).cast("timestamp").alias("since"), row))
        new = self.members().read().where((F.col("batch_id") == seq) & F.col("member_id").isNotNull())
        new = new.select("member_id", F.col("landed_at").alias("since"), row).groupBy("member_id", "since").agg(F.max("row").alias("row"))
        in_time = Window.partitionBy("member_id").orderBy("since")
        known = before.unionByName(new).select("member_id", "since", F.lead("since").over(in_time).alias("until"),
                                               F.max("row").over(in_time).alias("row"))
        return known.select("member_id", "since", "until", *[f"row.{c}" for c in ("age", "gender", "income_bracket")])

    def handle_files(self, seq, files):
        if of_feed(files, "members"):
            self.members().append(seq, self.clean_members(files))
        if of_feed(files, "visits") and not self.out().committed(seq):
            visits, known = self.clean_visits(files), written(self._member_versions(seq), "member_versions")
            # A member file counts for visits that landed with it or later, so each visit meets one version at most.
            landed = ((known["since"].isNull() | (known["since"] <= visits["landed_at"]))
                      & (known["until"].isNull() | (visits["landed_at"] < known["until"])))
            enriched = visits.join(known, (visits["member_id"] == known["member_id"]) & landed, "left").drop(known["member_id"])
            self.out().append(seq, enriched, ("year", "month"))

    def result(self):
        return self.out().read().select(*cleaning.VISIT_OUTPUT)


class DedupeTransactionsStream(LandingJob):
    """Each transaction id once, from the first file holding it."""

    name = "dedupe_transactions"

    def out(self) -> BatchLog:
        return self.log("first_seen", TXN_OUT)

    def handle_files(self, seq, files):
        if not of_feed(files, "transactions") or self.out().committed(seq):
            return
        rows = earliest_first(self.clean_txns(files).where(F.col("txn_id").isNotNull()))
        firsts = survivor_pick(rows, ["txn_id"], cleaning.TRANSACTION_OUTPUT, EARLIEST)
        seen = self.out().read_reduced(seq, distinct_ids("txn_id"), self.compact_every)
        self.out().append(seq, firsts.join(seen, "txn_id", "left_anti"), ("year", "month"))

    def result(self):
        return self.out().read().select(*cleaning.TRANSACTION_OUTPUT)


ALERTS = T.StructType([
    T.StructField("txn_id", T.LongType()), T.StructField("file_id", T.LongType()),
    T.StructField("alert_time", T.TimestampType()), T.StructField("reasons", T.ArrayType(T.StringType())),
])


class LargeTransactionAlertsStream(LandingJob):
    """One alert per transaction that is large or has a watch-word merchant."""

    name = "large_txn_alerts"

    def out(self) -> BatchLog:
        return self.log("alerts", ALERTS)

    def handle_files(self, seq, files):
        if not of_feed(files, "transactions") or self.out().committed(seq):
            return
        rows = self.clean_txns(files).where(
            F.col("txn_id").isNotNull() & ((F.col("is_large_txn") == 1) | (F.col("merchant_flag") == 1)))
        per_file = rows.groupBy("txn_id", "file_id", "landed_at").agg(F.max("is_large_txn").alias("large"),
                                                                      F.max("merchant_flag").alias("merchant"))
        first = survivor_pick(earliest_first(per_file), ["txn_id"], per_file.columns, EARLIEST)
        reasons = F.array_compact(F.array(F.when(F.col("large") == 1, F.lit("large")),
                                          F.when(F.col("merchant") == 1, F.lit("merchant"))))
        alerts = first.select("txn_id", "file_id", F.col("landed_at").alias("alert_time"), reasons.alias("reasons"))
        seen = self.out().read_reduced(seq, distinct_ids("txn_id"), self.compact_every)
        self.out().append(seq, alerts.join(seen, "txn_id", "left_anti"))

    def result(self):
        return self.out().read().select("txn_id", "file_id", "alert_time", "reasons")


DAILY = T.StructType([
    T.StructField("member_id", T.LongType()), T.StructField("txn_date", T.DateType()),
    T.StructField("spend", T.DoubleType()), T.StructField("txn_count", T.LongType()),
])
FILE_MARKS = T.StructType([
    T.StructField("file_id", T.LongType()), T.StructField("feed", T.StringType()),
    T.StructField("max_date", T.DateType()), T.StructField("raw_rows", T.LongType()),
    T.StructField("kept_rows", T.LongType()), T.StructField("late_rows", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
])


def latest_transaction_mark(marks: DataFrame) -> DataFrame:
    """The greatest payment date seen in transaction files (an idempotent reduction)."""
    return (marks.where(F.col("feed") == "transactions").groupBy("feed")
            .agg(F.max("max_date").alias("max_date")))


class DailySpendStream(LandingJob):
    """Daily spend per member with a lateness allowance, plus per-file metrics.

    Before each transaction file the watermark is the latest payment date of
    the files before it, minus the allowance; rows dated earlier are late and
    dropped. Daily partial sums of each batch are logged and summed at read.
    """

    name = "daily_member_spend"
    allowance_days = 7

    def spend(self) -> BatchLog:
        return self.log("daily_spend", DAILY)

    def marks(self) -> BatchLog:
        return self.log("file_marks", FILE_MARKS)

    def _typed(self, feed: str, files: list[Row]) -> DataFrame:
        """Rows by file and whether cleaning keeps them; payments also with member, date and amount (date null unless the amount counts)."""
        kept, member, day, amount = F.lit(True), F.lit(None).cast("long"), F.lit(None).cast("date"), F.lit(None).cast("double")
        if feed != "members":
            date = C.date_cast("date" if feed == "visits" else "txn_date")
            kept = C.id_cast("member_id").isNotNull() & date.isNotNull()
        if feed == "transactions":
            member, amount = C.id_cast("member_id"), C.amount_cast("amount")
            day = F.when(kept & amount.isNotNull() & ~F.isnan(amount), date)
        return self.raw_rows(feed, files).select("file_id", kept.alias("kept"), member.alias("member_id"), day.alias("day"), amount.alias("amount"))

    def handle_files(self, seq, files):
        if self.marks().committed(seq):
            return
        # The files are read and typed once, for their counts and for the spend.
        rows = written(reduce(DataFrame.unionByName, [self._typed(feed, files) for feed in sorted({f["feed"] for f in files})]), "typed_rows")
        per_day = written(rows.groupBy("file_id", "kept", "day").agg(F.count(F.lit(1)).alias("rows")), "rows_per_day")
        counts = {r["file_id"]: r for r in per_day.groupBy("file_id").agg(
            F.sum("rows").alias("raw"), F.sum(F.when(F.col("kept"), F.col("rows")).otherwise(0)).alias("kept"),
            F.max("day").alias("max_date")).collect()}
        # A file is judged by the latest payment date of the transaction files before it.
        last = self.marks().read_reduced(seq, latest_transaction_mark, self.compact_every).agg(F.max("max_date").alias("m")).first()["m"]
        payments = of_feed(files, "transactions")
        dates = [counts[f["file_id"]]["max_date"] if f["file_id"] in counts else None for f in payments]
        marks = accumulate([last, *dates], lambda a, b: max((d for d in (a, b) if d is not None), default=None))
        cutoffs = F.broadcast(self.spark.createDataFrame([(f["file_id"], m) for f, m in zip(payments, marks)], "file_id bigint, mark date")
                              .select("file_id", F.date_sub("mark", self.allowance_days).alias("cutoff")))
        late = {r["file_id"]: r["late"] for r in per_day.join(cutoffs, "file_id").where(F.col("day") < F.col("cutoff"))
                .groupBy("file_id").agg(F.sum("rows").alias("late")).collect()}
        if payments:
            counted = rows.where(F.col("day").isNotNull()).join(cutoffs, "file_id").withColumnRenamed("day", "txn_date")
            kept = counted.where(F.col("cutoff").isNull() | (F.col("txn_date") >= F.col("cutoff"))).groupBy("member_id", "txn_date").agg(
                F.sum("amount").alias("spend"), F.count(F.lit(1)).alias("txn_count"))
            self.spend().append(seq, kept)
        none = Row(max_date=None, raw=0, kept=0)
        found = [(f, counts.get(f["file_id"], none)) for f in files]
        self.marks().append(seq, self.spark.createDataFrame(
            [(f["file_id"], f["feed"], c["max_date"], c["raw"], c["kept"], late.get(f["file_id"], 0), f["landed_at"]) for f, c in found],
            FILE_MARKS).coalesce(1))

    def result(self):
        return (self.spend().read().groupBy("member_id", "txn_date")
                .agg(F.sum("spend").alias("spend"), F.sum("txn_count").cast("long").alias("txn_count")))

    def file_metrics(self) -> DataFrame:
        marks = self.marks().read()
        w = Window.partitionBy("feed").orderBy("batch_id", "landed_at", "file_id")
        return marks.select(
            "file_id", "feed", F.row_number().over(w).cast("int").alias("arrival_rank"),
            "raw_rows", "kept_rows", (F.col("raw_rows") - F.col("kept_rows")).alias("dropped_rows"),
            F.col("late_rows").cast("long").alias("late_rows"))


SCORE_OUT = T.StructType([
    T.StructField("member_id", T.LongType()), T.StructField("name", T.StringType()),
    T.StructField("age", T.IntegerType()), T.StructField("gender", T.StringType()),
    T.StructField("city", T.StringType()), T.StructField("income_bracket", T.StringType()),
    T.StructField("join_year", T.IntegerType()), T.StructField("total_visits", T.LongType()),
    T.StructField("total_billed", T.DoubleType()), T.StructField("total_paid", T.DoubleType()),
    T.StructField("emergency_visits", T.LongType()), T.StructField("high_cost_visits", T.LongType()),
    T.StructField("total_transactions", T.LongType()), T.StructField("total_amount", T.DoubleType()),
    T.StructField("large_txn_count", T.LongType()), T.StructField("international_txn_count", T.LongType()),
    T.StructField("suspicious_merchant_txn_count", T.LongType()), T.StructField("risk_score", T.LongType()),
    T.StructField("load_time", T.TimestampType()),
])


class RiskScoreStream(LandingJob):
    """Risk scores kept current as member, visit and transaction files land.

    The files' rows join their feed's log. The members they touch
    (their own member ids, plus the previous owners of re-sent visit and
    transaction ids) are re-scored from the latest version of every key, and
    their new rows are appended; the table is the latest row per member.
    Activity that arrives before its member waits in the logs and counts as
    soon as the member lands.
    """

    name = "risk_score"

    def _dim_rows(self, feed: str, raw: DataFrame) -> DataFrame:
        ts = F.col("landed_at")
        if feed == "members":
            return dimensions.dim_member_rows(cleaning.clean_member_rows(raw, ts, self.config))
        if feed == "visits":
            return dimensions.dim_visit_rows(cleaning.clean_visit_rows(raw, ts, self.config))
        return dimensions.dim_transaction_rows(cleaning.clean_transaction_rows(raw, ts, self.config),
                                               None, self.config)

    def _log(self, feed: str) -> BatchLog:
        empty = self.feeds.feed(feed).limit(0).select("*", F.lit(None).cast("timestamp").alias("landed_at"))
        sample = self._dim_rows(feed, empty)
        cols = list(dimensions.DIM_COLUMNS[feed]) + ["landed_at", "file_id"]
        fields = {f.name: f for f in sample.schema.fields}
        return self.log(f"dim_{feed}", T.StructType([fields[c] for c in cols]))

    def _state(self, feed: str, before: int) -> DataFrame:
        """Latest version of every key of a feed, from the batches before ``before``."""
        key = dimensions.DIM_KEYS[feed]
        cols = ("landed_at", "file_id", *dimensions.DIM_COLUMNS[feed])

        def reduce(rows: DataFrame) -> DataFrame:
            return survivor_pick(rows.where(F.col(key).isNotNull()), [key], cols, landing=())

        return self._log(feed).read_reduced(before, reduce, self.compact_every)

    def _latest(self, feed: str, upto: int, members: DataFrame) -> DataFrame:
        """Latest version of every key that belongs to one of the given members."""
        return self._state(feed, upto + 1).join(members, "member_id", "left_semi").select(*dimensions.DIM_COLUMNS[feed])

    def scores(self) -> BatchLog:
        return self.log("scores", SCORE_OUT)

    def _touched(self, feed: str, seq: int) -> DataFrame:
        """Members touched by the batch's rows of a feed, with the landing times."""
        key = dimensions.DIM_KEYS[feed]
        rows = self._log(feed).read().where(F.col("batch_id") == seq)
        touched = rows.select("member_id", "landed_at")
        if feed == "members":
            return touched
        resent = rows.groupBy(key).agg(F.max("landed_at").alias("landed_at"))
        previous = self._state(feed, seq).select(key, "member_id").join(resent, key)
        return touched.unionByName(previous.select("member_id", "landed_at"))

    def handle_files(self, seq, files):
        if self.scores().committed(seq):
            return
        feeds = sorted({f["feed"] for f in files})
        for feed in feeds:
            self._log(feed).append(seq, self._dim_rows(feed, self.raw_rows(feed, files)))
        touched = reduce(DataFrame.unionByName, [self._touched(feed, seq) for feed in feeds]).where(F.col("member_id").isNotNull())
        touched = touched.groupBy("member_id").agg(F.max("landed_at").alias("load_time")).checkpoint(eager=True)
        scored = rollups.risk_score(*[self._latest(feed, seq, touched) for feed in ("members", "visits", "transactions")],
                                    F.lit(None).cast("timestamp"), self.config)
        self.scores().append(seq, scored.drop("load_time").join(touched, "member_id"))

    def result(self):
        log = self.scores().read()
        latest = log.groupBy("member_id").agg(F.max("batch_id").alias("batch_id"))
        return log.join(latest, ["member_id", "batch_id"], "inner").select(*rollups.RISK_SCORE_COLUMNS)
