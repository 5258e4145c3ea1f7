"""Spending, utilisation and behaviour reports over the dimensions.

Each report aggregates before it joins. Windows run over per-member *daily*
or per-file reductions, never over a heavy member's raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepulse.functions import casts as C
from carepulse.sources.storage import written


def _finite(c: str) -> F.Column:
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def monthly_member_spend(txns: DataFrame) -> DataFrame:
    """Per member and payment month: rows, spend, large and international counts."""
    return txns.groupBy("member_id", F.year("txn_date").alias("year"), F.month("txn_date").alias("month")).agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum("amount").alias("spend"),
        F.sum("is_large_txn").cast("long").alias("large_count"),
        F.sum("is_international").cast("long").alias("international_count"),
    )


def monthly_member_claims(visits: DataFrame) -> DataFrame:
    """Per member and service month: visits, billed and paid, emergency and high-cost counts."""
    return visits.groupBy("member_id", F.year("visit_date").alias("year"), F.month("visit_date").alias("month")).agg(
        F.count(F.lit(1)).alias("visits"),
        F.sum("billed_amt").alias("billed"),
        F.sum("paid_amt").alias("paid"),
        F.sum("is_emergency").cast("long").alias("emergency"),
        F.sum("is_high_cost").cast("long").alias("high_cost"),
    )


def rolling_30d_member_spend(txns: DataFrame, days: int = 30) -> DataFrame:
    """Per member and payment day: that day's spend and the trailing-window spend and count.

    Rows are first reduced to one per member and day, so the range window
    holds at most one row per calendar day of a member, however heavy.
    """
    daily = (txns.where(_finite("amount"))
             .groupBy("member_id", "txn_date")
             .agg(F.sum("amount").alias("day_spend"), F.count(F.lit(1)).alias("day_count")))
    w = (Window.partitionBy("member_id").orderBy(F.unix_date("txn_date"))
         .rangeBetween(-(days - 1), 0))
    return daily.select(
        "member_id", "txn_date", "day_spend",
        F.sum("day_spend").over(w).alias("spend_30d"),
        F.sum("day_count").over(w).cast("long").alias("txn_count_30d"),
    )


def provider_utilization(visits: DataFrame) -> DataFrame:
    """Per provider: visits, members, billed and paid, mean gap, emergency share."""
    v = visits.select(
        C.title_case("provider").alias("provider"), "member_id", "is_emergency",
        F.when(_finite("billed_amt"), F.col("billed_amt")).alias("billed_amt"),
        F.when(_finite("paid_amt"), F.col("paid_amt")).alias("paid_amt"),
        F.when(_finite("bill_gap"), F.col("bill_gap")).alias("bill_gap"),
    )
    return v.groupBy("provider").agg(
        F.count(F.lit(1)).alias("visits"),
        F.countDistinct("member_id").alias("members"),
        F.sum("billed_amt").alias("billed"),
        F.sum("paid_amt").alias("paid"),
        F.avg("bill_gap").alias("avg_bill_gap"),
        (F.sum("is_emergency") / F.count(F.lit(1))).alias("emergency_share"),
    )


def diagnosis_cost_summary(visits: DataFrame) -> DataFrame:
    """Per diagnosis and service month: visits, mean and maximum billed, high-cost visits."""
    v = visits.select(
        C.group_text("diagnosis").alias("diagnosis"), "year", "month", "is_high_cost",
        F.when(_finite("billed_amt"), F.col("billed_amt")).alias("billed_amt"),
    )
    return v.groupBy("diagnosis", "year", "month").agg(
        F.count(F.lit(1)).alias("visits"),
        F.avg("billed_amt").alias("avg_billed"),
        F.max("billed_amt").alias("max_billed"),
        F.sum("is_high_cost").cast("long").alias("high_cost_visits"),
    )


def claim_denial_rate(visits: DataFrame) -> DataFrame:
    """Per provider and month: claims, denied and pending counts, denial rate, denied billed."""
    v = visits.where(F.col("claim_status").isNotNull()).select(
        C.title_case("provider").alias("provider"), "year", "month",
        C.title_case("claim_status").alias("status"),
        F.when(_finite("billed_amt"), F.col("billed_amt")).alias("billed_amt"),
    )
    denied = F.col("status") == F.lit("Denied")
    out = v.groupBy("provider", "year", "month").agg(
        F.count(F.lit(1)).alias("claims"),
        F.count_if(denied).alias("denied"),
        F.count_if(F.col("status") == F.lit("Pending")).alias("pending"),
        F.coalesce(F.sum(F.when(denied, F.col("billed_amt"))), F.lit(0.0)).alias("denied_billed"),
    )
    return out.select("provider", "year", "month", "claims", "denied", "pending",
                      (F.col("denied") / F.col("claims")).alias("denial_rate"), "denied_billed")


def member_category_mix(txns: DataFrame) -> DataFrame:
    """Per member and category: rows, spend and share of the member's spend."""
    per = (txns.where(_finite("amount"))
           .select("member_id", C.group_text("category").alias("category"), "amount")
           .groupBy("member_id", "category")
           .agg(F.count(F.lit(1)).alias("txn_count"), F.sum("amount").alias("spend")))
    # Few categories per member: the window holds a handful of rows each.
    total = F.sum("spend").over(Window.partitionBy("member_id"))
    return per.select("member_id", "category", "txn_count", "spend",
                      F.when(total != 0, F.col("spend") / total).alias("share"))


def payment_method_mix(txns: DataFrame) -> DataFrame:
    """Per month and payment method: rows, spend and distinct members."""
    t = txns.select("year", "month", C.title_case("payment_method").alias("payment_method"),
                    "member_id", F.when(_finite("amount"), F.col("amount")).alias("amount"))
    return t.groupBy("year", "month", "payment_method").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("spend"),
        F.countDistinct("member_id").alias("members"),
    )


def international_spend_share(txns: DataFrame) -> DataFrame:
    """Per member: total and international spend, share, and a mostly-international flag."""
    t = txns.where(_finite("amount"))
    out = t.groupBy("member_id").agg(
        F.sum("amount").alias("total_spend"),
        F.coalesce(F.sum(F.when(F.col("is_international") == 1, F.col("amount"))), F.lit(0.0))
        .alias("international_spend"),
    )
    share = F.when(F.col("total_spend") != 0, F.col("international_spend") / F.col("total_spend"))
    return out.select("member_id", "total_spend", "international_spend", share.alias("share"),
                      F.coalesce(share >= 0.5, F.lit(False)).alias("mostly_international"))


def member_activity_span(members: DataFrame, visits: DataFrame, txns: DataFrame, as_of) -> DataFrame:
    """Per member: first and last visit and payment days, and days since last activity."""
    v = visits.groupBy("member_id").agg(F.min("visit_date").alias("first_visit"),
                                        F.max("visit_date").alias("last_visit"))
    t = txns.groupBy("member_id").agg(F.min("txn_date").alias("first_txn"),
                                      F.max("txn_date").alias("last_txn"))
    m = members.select("member_id").join(v, "member_id", "left").join(t, "member_id", "left")
    last = F.greatest("last_visit", "last_txn")
    return m.select("member_id", "first_visit", "last_visit", "first_txn", "last_txn",
                    F.datediff(F.lit(str(as_of)).cast("date"), last).cast("int").alias("days_inactive"))


def join_cohort_monthly_spend(members: DataFrame, txns: DataFrame) -> DataFrame:
    """Spend per enrolment-year cohort and payment month, with cohort size."""
    per_member = (txns.where(_finite("amount"))
                  .groupBy("member_id", "year", "month").agg(F.sum("amount").alias("spend")))
    cohort_of = members.select("member_id", "join_year")
    sizes = members.groupBy("join_year").agg(F.count(F.lit(1)).alias("cohort_members"))
    spend = (per_member.join(cohort_of, "member_id", "inner")
             .groupBy("join_year", "year", "month").agg(F.sum("spend").alias("spend")))
    joined = spend.join(sizes, spend["join_year"].eqNullSafe(sizes["join_year"]), "inner")
    return joined.select(spend["join_year"], "year", "month", "cohort_members", "spend",
                         (F.col("spend") / F.col("cohort_members")).alias("spend_per_member"))


def readmission_within_30d(visits: DataFrame, days: int = 30) -> DataFrame:
    """For each visit: the member's next visit, the days until it, and a readmission flag.

    Visits are ordered by day, then id. The next visit within the same day
    comes from a window over that (member, day); the first visit of the
    member's next visiting day comes from a window over one row per visiting
    day. No task ever holds all of a heavy member's visits.
    """
    v = visits.select("visit_id", "member_id", "visit_date")
    in_day = Window.partitionBy("member_id", "visit_date").orderBy("visit_id")
    with_next = v.select("*", F.lead("visit_id").over(in_day).alias("next_same_day"))
    days_tbl = v.groupBy("member_id", "visit_date").agg(F.min("visit_id").alias("first_id"))
    by_day = Window.partitionBy("member_id").orderBy("visit_date")
    next_day = days_tbl.select(
        "member_id", "visit_date",
        F.lead("visit_date").over(by_day).alias("next_date"),
        F.lead("first_id").over(by_day).alias("next_first_id"),
    )
    j = with_next.join(next_day, ["member_id", "visit_date"], "left")
    next_id = F.coalesce(F.col("next_same_day"), F.col("next_first_id"))
    next_date = F.when(F.col("next_same_day").isNotNull(), F.col("visit_date")).otherwise(F.col("next_date"))
    gap = F.datediff(next_date, F.col("visit_date")).cast("int")
    return j.select("visit_id", "member_id", "visit_date", next_id.alias("next_visit_id"),
                    gap.alias("days_to_next"),
                    F.coalesce(gap <= days, F.lit(False)).alias("readmit_30d"))


def transaction_amount_outliers(txns: DataFrame, min_rows: int = 10, z_limit: float = 3.0) -> DataFrame:
    """Transactions more than ``z_limit`` population deviations from the member's mean."""
    t = txns.where(_finite("amount")).select("txn_id", "member_id", "amount")
    stats = (t.groupBy("member_id")
             .agg(F.avg("amount").alias("member_mean"), F.stddev_pop("amount").alias("member_sd"),
                  F.count(F.lit(1)).alias("n"))
             .where((F.col("n") >= min_rows) & (F.col("member_sd") > 0)))
    j = t.join(written(stats.select("member_id", "member_mean", "member_sd"), "member-amounts"), "member_id", "inner")
    z = (F.col("amount") - F.col("member_mean")) / F.col("member_sd")
    return (j.where(F.abs(F.col("amount") - F.col("member_mean")) > F.lit(z_limit) * F.col("member_sd"))
            .select("txn_id", "member_id", "amount", "member_mean", "member_sd", z.alias("z")))


def merchant_flag_disagreement(txns: DataFrame, words=("fraud", "suspect", "unknown")) -> DataFrame:
    """Cleaned rows where the substring and exact-match merchant flags differ."""
    sub = C.keyword_flag_contains("merchant", words)
    exact = C.keyword_flag_exact("merchant", words)
    t = txns.select("txn_id", "member_id", "merchant", sub.alias("substring_flag"), exact.alias("exact_flag"))
    return t.where(F.col("substring_flag") != F.col("exact_flag"))


def paid_exceeds_billed(visits: DataFrame) -> DataFrame:
    """Cleaned visits with a negative billing gap."""
    return (visits.where((F.col("bill_gap") < 0) & ~F.isnan("bill_gap"))
            .select("visit_id", "member_id", "visit_date", "provider", "billed_amt", "paid_amt", "bill_gap"))


def orphan_activity(visits: DataFrame, txns: DataFrame, members: DataFrame) -> DataFrame:
    """Per feed and member id: activity rows whose member is not a cleaned member."""
    known = members.where(F.col("member_id").isNotNull()).select("member_id").distinct()

    def per_member(df: DataFrame, date_col: str, feed: str) -> DataFrame:
        agg = df.groupBy("member_id").agg(
            F.count(F.lit(1)).alias("orphan_rows"),
            F.min(date_col).alias("first_date"), F.max(date_col).alias("last_date"))
        return agg.join(known, "member_id", "left_anti").select(
            F.lit(feed).alias("feed"), "member_id", "orphan_rows", "first_date", "last_date")

    return per_member(visits, "visit_date", "visits").unionByName(
        per_member(txns, "txn_date", "transactions"))


def top_risk_members(scores: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` highest risk scores; ties by spend (NaN first), then member id.

    ``orderBy`` + ``limit`` plans as a per-partition top-n merged once, so
    only ``n`` rows per partition ever move.
    """
    order = [F.col("risk_score").desc(), F.col("total_amount").desc(), F.col("member_id").asc()]
    top = scores.select("member_id", "name", "risk_score", "total_amount").orderBy(*order).limit(n)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(rank.alias("rank"), "member_id", "name", "risk_score", "total_amount")


def top_risk_members_by_city(scores: DataFrame, n: int = 10) -> DataFrame:
    """Per city, the ``n`` highest risk scores (ties by member id).

    The rank filter is planned as a group limit that trims each city before
    the shuffle, so a large city does not arrive whole in one task.
    """
    w = Window.partitionBy("city").orderBy(F.col("risk_score").desc(), F.col("member_id").asc())
    ranked = scores.select("city", "member_id", "risk_score", F.row_number().over(w).alias("city_rank"))
    return ranked.where(F.col("city_rank") <= n).select(
        "city", F.col("city_rank").cast("int").alias("city_rank"), "member_id", "risk_score")


def risk_level_rollup(levels: DataFrame, members: DataFrame) -> DataFrame:
    """Members and spend by risk level, gender and income bracket, with subtotals."""
    j = levels.select("member_id", "risk_level", "gender", "total_spent").join(
        members.select("member_id", "income_bracket"), "member_id", "inner")
    g = j.rollup("risk_level", "gender", "income_bracket").agg(
        F.count(F.lit(1)).alias("members"), F.sum("total_spent").alias("total_spent"),
        F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 1, 2)
             .when(F.col("_gid") == 3, 1).otherwise(0)).cast("int")
    return g.select("risk_level", "gender", "income_bracket", level.alias("grouping_level"),
                    "members", "total_spent")


def member_visit_surges(visits: DataFrame, trailing_months: int = 6, min_history: int = 3,
                        z_limit: float = 3.0) -> DataFrame:
    """Member months whose visit count jumps above the member's own recent months.

    Visits are first counted per member and calendar month; the window then
    runs over at most one row per member and month. The history of a month is
    the ``trailing_months`` calendar months before it, from the member's first
    visit on; months without visits count as 0. A month is a surge when its
    visit count exceeds the history's mean by more than ``z_limit`` population
    deviations (or times the mean when all months were equal), given a
    history of at least ``min_history`` months that holds a visit.
    """
    monthly = (visits.where(F.col("visit_date").isNotNull())
               .groupBy("member_id", F.trunc("visit_date", "month").alias("month_start"))
               .agg(F.count(F.lit(1)).alias("visits")))
    monthly = monthly.withColumn("at", F.year("month_start") * 12 + F.month("month_start"))
    by_month = Window.partitionBy("member_id").orderBy("at")
    recent = by_month.rangeBetween(-trailing_months, -1)
    first = F.min("at").over(by_month.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    n, total = F.col("history_months"), F.col("total")
    stats = monthly.select(
        "member_id", "month_start", "visits",
        F.least(F.lit(trailing_months), F.col("at") - first).cast("long").alias("history_months"),
        F.sum("visits").over(recent).alias("total"),
        F.sum(F.col("visits") * F.col("visits")).over(recent).alias("squares"),
    ).where((n >= min_history) & (total > 0)).withColumns({
        "trailing_mean": total / n,
        "trailing_sd": F.sqrt(n * F.col("squares") - total * total) / n,
    })
    spread = F.when(F.col("trailing_sd") > 0, F.col("trailing_sd")).otherwise(F.col("trailing_mean"))
    z = (F.col("visits") - F.col("trailing_mean")) / spread
    return (stats.where(z > z_limit)
            .select("member_id", F.year("month_start").alias("year"), F.month("month_start").alias("month"),
                    "visits", "history_months", "trailing_mean", "trailing_sd", z.alias("z")))
