"""DuckDB SQL that states what some queries return, for testing the jobs.

Each statement is self-contained and runs over views named after the input
tables (``member_feed``, ``visit_feed``, ``txn_feed``, ``feed_files``). The
cast and title-case rules are spelled out as SQL expressions by the helpers
below, so the statements read like the rules they check.
"""

from __future__ import annotations

from carepulse.config import DEFAULT_RUN_TS

RUN_TS = f"TIMESTAMP '{DEFAULT_RUN_TS}'"


def id_cast(e: str) -> str:
    return (f"(CASE WHEN regexp_full_match({e}, '\\s*[+-]?[0-9]+(\\.[0-9]+)?\\s*') "
            f"THEN TRY_CAST(regexp_extract({e}, '^\\s*([+-]?[0-9]+)', 1) AS BIGINT) END)")


def amount_cast(e: str) -> str:
    return (f"(CASE WHEN regexp_full_match({e}, '\\s*([+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)\\s*') "
            f"THEN TRY_CAST(trim({e}) AS DOUBLE) END)")


def date_cast(e: str) -> str:
    return f"(CASE WHEN regexp_full_match({e}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({e} AS DATE) END)"


def flag(e: str) -> str:
    return f"(CASE WHEN {e} IN ('1', 'true', 'True') THEN 1 ELSE 0 END)"


def title_case(e: str) -> str:
    return (f"(CASE WHEN {e} IS NOT NULL THEN array_to_string(list_transform(string_split(lower({e}), ' '), "
            f"lambda w: upper(w[1:1]) || w[2:]), ' ') END)")


def gender(e: str) -> str:
    t = title_case(f"coalesce({e}, 'U')")
    return (f"(CASE {t} WHEN 'M' THEN 'M' WHEN 'Male' THEN 'M' WHEN 'F' THEN 'F' WHEN 'Female' THEN 'F' "
            f"WHEN 'O' THEN 'O' WHEN 'Other' THEN 'O' ELSE {t} END)")


def end_of_day(e: str) -> str:
    return f"(CAST(CAST({e} AS DATE) AS TIMESTAMP) + INTERVAL 1 DAY - INTERVAL 1 MICROSECOND)"


def _member_rows(run_ts: str) -> str:
    return f"""
    SELECT {id_cast('m.member_id')} AS member_id, trim(m.name, ' ') AS name, m.age AS age,
           {gender('m.gender')} AS gender, {title_case('m.city')} AS city,
           {date_cast('m.join_date')} AS join_date, coalesce(m.member_status, 'Active') AS member_status,
           coalesce(m.income_bracket, 'Unknown') AS income_bracket, {run_ts} AS load_time,
           CAST(year({date_cast('m.join_date')}) AS INTEGER) AS join_year, f.landed_at, m.file_id
    FROM member_feed m JOIN feed_files f ON f.file_id = m.file_id AND f.feed = 'members'"""


def _txn_rows(run_ts: str) -> str:
    amt = amount_cast("t.amount")
    return f"""
    SELECT * FROM (
      SELECT {id_cast('t.txn_id')} AS txn_id, {id_cast('t.member_id')} AS member_id,
             {date_cast('t.txn_date')} AS txn_date, {title_case('t.category')} AS category, {amt} AS amount,
             {title_case('t.payment_method')} AS payment_method, {title_case('t.merchant')} AS merchant,
             {flag('t.is_international')} AS is_international,
             CASE WHEN {amt} >= 5000 OR isnan({amt}) THEN 1 ELSE 0 END AS is_large_txn,
             {run_ts} AS source_load_time,
             CAST(year({date_cast('t.txn_date')}) AS INTEGER) AS year,
             CAST(month({date_cast('t.txn_date')}) AS INTEGER) AS month,
             CASE WHEN lower(t.merchant) IN ('fraud', 'suspect', 'unknown') THEN 1 ELSE 0 END AS merchant_flag,
             {run_ts} AS modified_time, f.landed_at, t.file_id
      FROM txn_feed t JOIN feed_files f ON f.file_id = t.file_id AND f.feed = 'transactions')
    WHERE member_id IS NOT NULL AND txn_date IS NOT NULL"""


def _visit_rows(run_ts: str, source: str = "visit_feed v LEFT JOIN feed_files f ON f.file_id = v.file_id") -> str:
    b, p = amount_cast("v.billed_amt"), amount_cast("v.paid_amt")
    return f"""
    SELECT * FROM (
      SELECT {id_cast('v.visit_id')} AS visit_id, {id_cast('v.member_id')} AS member_id,
             {date_cast('v.date')} AS visit_date, {title_case('v.diagnosis')} AS diagnosis,
             {b} AS billed_amt, {p} AS paid_amt, {title_case('v.provider')} AS provider,
             {flag('v.is_emergency')} AS is_emergency, {title_case('v.claim_status')} AS claim_status,
             {b} - {p} AS bill_gap, CASE WHEN {b} >= 20000 OR isnan({b}) THEN 1 ELSE 0 END AS is_high_cost,
             {run_ts} AS source_load_time,
             CAST(year({date_cast('v.date')}) AS INTEGER) AS year,
             CAST(month({date_cast('v.date')}) AS INTEGER) AS month,
             {run_ts} AS modified_time, f.landed_at, v.file_id
      FROM {source})
    WHERE member_id IS NOT NULL AND visit_date IS NOT NULL"""


def _latest(rows: str, key: str, cols: list[str]) -> str:
    order = ", ".join(f"{c} DESC NULLS LAST" for c in cols)
    return (f"SELECT {', '.join(cols)} FROM ({rows}) WHERE {key} IS NOT NULL "
            f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY landed_at DESC, file_id DESC, {order}) = 1")


DIM_MEMBER_COLS = ["member_id", "name", "age", "gender", "city", "join_date", "member_status",
                   "income_bracket", "source_load_time", "join_year", "modified_time"]
DIM_TXN_COLS = ["txn_id", "member_id", "txn_date", "category", "amount", "payment_method", "merchant",
                "is_international", "is_large_txn", "source_load_time", "year", "month", "merchant_flag",
                "modified_time"]

DIM_MEMBERS_SQL = _latest(
    f"SELECT *, load_time AS source_load_time, load_time AS modified_time FROM ({_member_rows(end_of_day('f.landed_at'))})",
    "member_id", DIM_MEMBER_COLS)
DIM_TRANSACTIONS_SQL = _latest(_txn_rows(end_of_day("f.landed_at")), "txn_id", DIM_TXN_COLS)

RISK_SCORE_SQL = f"""
WITH dm AS ({DIM_MEMBERS_SQL}),
dt AS ({DIM_TRANSACTIONS_SQL}),
dv AS ({_visit_rows(RUN_TS)}),
vr AS (SELECT member_id, count(*) AS total_visits, sum(billed_amt) AS total_billed, sum(paid_amt) AS total_paid,
              sum(is_emergency) AS emergency_visits, sum(is_high_cost) AS high_cost_visits
       FROM dv GROUP BY member_id),
tr AS (SELECT member_id, count(*) AS total_transactions, sum(amount) AS total_amount,
              sum(is_large_txn) AS large_txn_count, sum(is_international) AS international_txn_count,
              sum(merchant_flag) AS suspicious_merchant_txn_count
       FROM dt GROUP BY member_id),
s AS (
  SELECT dm.member_id, dm.name, dm.age, dm.gender, dm.city, dm.income_bracket, dm.join_year,
         CAST(coalesce(vr.total_visits, 0) AS BIGINT) AS total_visits,
         coalesce(vr.total_billed, 0.0) AS total_billed, coalesce(vr.total_paid, 0.0) AS total_paid,
         CAST(coalesce(vr.emergency_visits, 0) AS BIGINT) AS emergency_visits,
         CAST(coalesce(vr.high_cost_visits, 0) AS BIGINT) AS high_cost_visits,
         CAST(coalesce(tr.total_transactions, 0) AS BIGINT) AS total_transactions,
         coalesce(tr.total_amount, 0.0) AS total_amount,
         CAST(coalesce(tr.large_txn_count, 0) AS BIGINT) AS large_txn_count,
         CAST(coalesce(tr.international_txn_count, 0) AS BIGINT) AS international_txn_count,
         CAST(coalesce(tr.suspicious_merchant_txn_count, 0) AS BIGINT) AS suspicious_merchant_txn_count
  FROM dm LEFT JOIN vr USING (member_id) LEFT JOIN tr USING (member_id))
SELECT *, CAST(5 * high_cost_visits + 4 * emergency_visits + 3 * large_txn_count
               + 3 * suspicious_merchant_txn_count + 2 * international_txn_count AS BIGINT) AS risk_score,
       {RUN_TS} AS load_time
FROM s
"""

CLEAN_MEMBERS_SQL = f"""
SELECT member_id, name, age, gender, city, join_date, member_status, income_bracket, load_time, join_year
FROM ({_member_rows(RUN_TS).replace("JOIN feed_files f ON f.file_id = m.file_id AND f.feed = 'members'",
                                    "LEFT JOIN feed_files f ON f.file_id = m.file_id")})
QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY landed_at DESC NULLS LAST, file_id DESC,
  name DESC NULLS LAST, age DESC NULLS LAST, gender DESC NULLS LAST, city DESC NULLS LAST,
  join_date DESC NULLS LAST, member_status DESC NULLS LAST, income_bracket DESC NULLS LAST) = 1
"""

MONTHLY_MEMBER_SPEND_SQL = f"""
SELECT member_id, year, month, count(*) AS txn_count, sum(amount) AS spend,
       CAST(sum(is_large_txn) AS BIGINT) AS large_count, CAST(sum(is_international) AS BIGINT) AS international_count
FROM ({DIM_TRANSACTIONS_SQL}) GROUP BY member_id, year, month
"""

FEED_ROW_COUNT_AUDIT_SQL = f"""
WITH rows AS (
  SELECT 'members' AS feed, file_id, count(*) AS raw_rows, count(*) AS kept_rows FROM member_feed GROUP BY file_id
  UNION ALL
  SELECT 'visits', file_id, count(*),
         count(*) FILTER (WHERE {id_cast('member_id')} IS NOT NULL AND {date_cast('date')} IS NOT NULL)
  FROM visit_feed GROUP BY file_id
  UNION ALL
  SELECT 'transactions', file_id, count(*),
         count(*) FILTER (WHERE {id_cast('member_id')} IS NOT NULL AND {date_cast('txn_date')} IS NOT NULL)
  FROM txn_feed GROUP BY file_id)
SELECT f.file_id, f.feed, CAST(coalesce(r.raw_rows, 0) AS BIGINT) AS raw_rows,
       CAST(coalesce(r.kept_rows, 0) AS BIGINT) AS kept_rows,
       CAST(coalesce(r.raw_rows, 0) - coalesce(r.kept_rows, 0) AS BIGINT) AS dropped_rows
FROM feed_files f LEFT JOIN rows r ON r.file_id = f.file_id AND r.feed = f.feed
"""

MERCHANT_FLAG_DISAGREEMENT_SQL = f"""
SELECT txn_id, member_id, merchant, substring_flag, exact_flag FROM (
  SELECT txn_id, member_id, merchant,
         CASE WHEN regexp_matches(lower(merchant), 'fraud|suspect|unknown') THEN 1 ELSE 0 END AS substring_flag,
         merchant_flag AS exact_flag
  FROM ({_txn_rows(RUN_TS).replace("JOIN feed_files f ON f.file_id = t.file_id AND f.feed = 'transactions'",
                                   "LEFT JOIN feed_files f ON f.file_id = t.file_id")}))
WHERE substring_flag <> exact_flag
"""

ORACLE_SQL = {
}


# ---------------------------------------------------------------- more marts

DIM_VISIT_COLS = ["visit_id", "member_id", "visit_date", "diagnosis", "billed_amt", "paid_amt", "provider",
                  "is_emergency", "claim_status", "bill_gap", "is_high_cost", "source_load_time", "year", "month",
                  "modified_time"]
DIM_VISITS_MERGE_SQL = _latest(
    _visit_rows(end_of_day("f.landed_at"),
                "visit_feed v JOIN feed_files f ON f.file_id = v.file_id AND f.feed = 'visits'"),
    "visit_id", DIM_VISIT_COLS)

ALL_TXN_ROWS = _txn_rows(RUN_TS).replace(
    "JOIN feed_files f ON f.file_id = t.file_id AND f.feed = 'transactions'",
    "LEFT JOIN feed_files f ON f.file_id = t.file_id")
ALL_VISIT_ROWS = _visit_rows(RUN_TS)

# The profile in its literal form: both child tables joined to the members
# before summing, so the spend is multiplied by the member's visit rows.
MEMBER_PROFILE_SQL = f"""
WITH m AS ({CLEAN_MEMBERS_SQL}), t AS ({ALL_TXN_ROWS}), v AS ({ALL_VISIT_ROWS})
SELECT m.member_id, m.name AS member_name, m.age, m.gender, m.city, m.join_date,
       count(DISTINCT t.txn_id) AS total_transactions, sum(t.amount) AS total_spent,
       count(DISTINCT v.visit_id) AS total_visits
FROM m LEFT JOIN t ON m.member_id = t.member_id LEFT JOIN v ON m.member_id = v.member_id
GROUP BY m.member_id, m.name, m.age, m.gender, m.city, m.join_date
"""

MEMBER_RISK_LEVEL_SQL = f"""
SELECT *, CASE WHEN round(total_spent, 2) > 80000 OR isnan(total_spent) OR total_visits > 10 THEN 'HIGH'
               WHEN round(total_spent, 2) BETWEEN 10000 AND 50000 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level
FROM ({MEMBER_PROFILE_SQL})
"""

VISIT_ROLLUP_SQL = f"""
SELECT member_id, count(*) AS total_visits, sum(billed_amt) AS total_billed, sum(paid_amt) AS total_paid,
       CAST(sum(is_emergency) AS BIGINT) AS emergency_visits, CAST(sum(is_high_cost) AS BIGINT) AS high_cost_visits
FROM ({ALL_VISIT_ROWS}) GROUP BY member_id
"""

TRANSACTION_ROLLUP_SQL = f"""
SELECT member_id, count(*) AS total_transactions, sum(amount) AS total_amount,
       CAST(sum(is_large_txn) AS BIGINT) AS large_txn_count,
       CAST(sum(is_international) AS BIGINT) AS international_txn_count,
       CAST(sum(merchant_flag) AS BIGINT) AS suspicious_merchant_txn_count
FROM ({DIM_TRANSACTIONS_SQL}) GROUP BY member_id
"""

MONTHLY_MEMBER_CLAIMS_SQL = f"""
SELECT member_id, year, month, count(*) AS visits, sum(billed_amt) AS billed, sum(paid_amt) AS paid,
       CAST(sum(is_emergency) AS BIGINT) AS emergency, CAST(sum(is_high_cost) AS BIGINT) AS high_cost
FROM ({DIM_VISITS_MERGE_SQL}) GROUP BY member_id, year, month
"""

PROVIDER_UTILIZATION_SQL = f"""
SELECT provider, count(*) AS visits, count(DISTINCT member_id) AS members,
       sum(billed_amt) FILTER (WHERE NOT isnan(billed_amt)) AS billed,
       sum(paid_amt) FILTER (WHERE NOT isnan(paid_amt)) AS paid,
       avg(bill_gap) FILTER (WHERE NOT isnan(bill_gap)) AS avg_bill_gap,
       sum(is_emergency) / count(*) AS emergency_share
FROM ({DIM_VISITS_MERGE_SQL}) GROUP BY provider
"""

PAYMENT_METHOD_MIX_SQL = f"""
SELECT year, month, payment_method, count(*) AS txn_count,
       coalesce(sum(amount) FILTER (WHERE NOT isnan(amount)), 0.0) AS spend,
       count(DISTINCT member_id) AS members
FROM ({DIM_TRANSACTIONS_SQL}) GROUP BY year, month, payment_method
"""

INTERNATIONAL_SPEND_SHARE_SQL = f"""
SELECT member_id, total_spend, international_spend,
       CASE WHEN total_spend <> 0 THEN international_spend / total_spend END AS share,
       coalesce(CASE WHEN total_spend <> 0 THEN international_spend / total_spend END >= 0.5, false)
         AS mostly_international
FROM (SELECT member_id, sum(amount) AS total_spend,
             coalesce(sum(amount) FILTER (WHERE is_international = 1), 0.0) AS international_spend
      FROM ({DIM_TRANSACTIONS_SQL}) WHERE amount IS NOT NULL AND NOT isnan(amount) GROUP BY member_id)
"""

TRANSACTION_AMOUNT_OUTLIERS_SQL = f"""
WITH t AS (SELECT txn_id, member_id, amount FROM ({DIM_TRANSACTIONS_SQL})
           WHERE amount IS NOT NULL AND NOT isnan(amount)),
s AS (SELECT member_id, avg(amount) AS member_mean, stddev_pop(amount) AS member_sd FROM t
      GROUP BY member_id HAVING count(*) >= 10 AND stddev_pop(amount) > 0)
SELECT txn_id, member_id, amount, member_mean, member_sd, (amount - member_mean) / member_sd AS z
FROM t JOIN s USING (member_id) WHERE abs(amount - member_mean) > 3 * member_sd
"""

ORACLE_SQL.update({
})


# ---------------------------------------------------------------- reports

def _group_text(e: str) -> str:
    """Title case, then outer white space removed."""
    return f"regexp_replace({title_case(e)}, '^\\s+|\\s+$', '', 'g')"


DIAGNOSIS_COST_SUMMARY_SQL = f"""
SELECT diagnosis, year, month, count(*) AS visits,
       avg(billed_amt) FILTER (WHERE NOT isnan(billed_amt)) AS avg_billed,
       max(billed_amt) FILTER (WHERE NOT isnan(billed_amt)) AS max_billed,
       CAST(sum(is_high_cost) AS BIGINT) AS high_cost_visits
FROM (SELECT {_group_text('diagnosis')} AS diagnosis, year, month, billed_amt, is_high_cost
      FROM ({DIM_VISITS_MERGE_SQL}))
GROUP BY diagnosis, year, month
"""

CLAIM_DENIAL_RATE_SQL = f"""
SELECT provider, year, month, count(*) AS claims,
       count(*) FILTER (WHERE claim_status = 'Denied') AS denied,
       count(*) FILTER (WHERE claim_status = 'Pending') AS pending,
       count(*) FILTER (WHERE claim_status = 'Denied') / count(*) AS denial_rate,
       coalesce(sum(billed_amt) FILTER (WHERE claim_status = 'Denied' AND NOT isnan(billed_amt)), 0.0)
         AS denied_billed
FROM ({DIM_VISITS_MERGE_SQL}) WHERE claim_status IS NOT NULL
GROUP BY provider, year, month
"""

MEMBER_CATEGORY_MIX_SQL = f"""
SELECT member_id, category, txn_count, spend,
       CASE WHEN sum(spend) OVER (PARTITION BY member_id) <> 0
            THEN spend / sum(spend) OVER (PARTITION BY member_id) END AS share
FROM (SELECT member_id, {_group_text('category')} AS category, count(*) AS txn_count, sum(amount) AS spend
      FROM ({DIM_TRANSACTIONS_SQL}) WHERE amount IS NOT NULL AND NOT isnan(amount)
      GROUP BY member_id, {_group_text('category')})
"""

ROLLING_30D_MEMBER_SPEND_SQL = f"""
WITH t AS (SELECT member_id, txn_date, amount FROM ({DIM_TRANSACTIONS_SQL})
           WHERE amount IS NOT NULL AND NOT isnan(amount)),
d AS (SELECT member_id, txn_date, sum(amount) AS day_spend FROM t GROUP BY member_id, txn_date)
SELECT d.member_id, d.txn_date, d.day_spend, sum(t.amount) AS spend_30d, count(*) AS txn_count_30d
FROM d JOIN t ON t.member_id = d.member_id AND t.txn_date BETWEEN d.txn_date - 29 AND d.txn_date
GROUP BY d.member_id, d.txn_date, d.day_spend
"""

READMISSION_WITHIN_30D_SQL = f"""
SELECT visit_id, member_id, visit_date, next_visit_id,
       CAST(next_date - visit_date AS INTEGER) AS days_to_next,
       coalesce(next_date - visit_date <= 30, false) AS readmit_30d
FROM (SELECT visit_id, member_id, visit_date,
             lead(visit_id) OVER (PARTITION BY member_id ORDER BY visit_date, visit_id) AS next_visit_id,
             lead(visit_date) OVER (PARTITION BY member_id ORDER BY visit_date, visit_id) AS next_date
      FROM ({DIM_VISITS_MERGE_SQL}))
"""

MEMBER_ACTIVITY_SPAN_SQL = f"""
WITH v AS (SELECT member_id, min(visit_date) AS first_visit, max(visit_date) AS last_visit
           FROM ({DIM_VISITS_MERGE_SQL}) GROUP BY member_id),
t AS (SELECT member_id, min(txn_date) AS first_txn, max(txn_date) AS last_txn
      FROM ({DIM_TRANSACTIONS_SQL}) GROUP BY member_id)
SELECT m.member_id, first_visit, last_visit, first_txn, last_txn,
       CAST(DATE '2026-01-01' - greatest(last_visit, last_txn) AS INTEGER) AS days_inactive
FROM ({DIM_MEMBERS_SQL}) m LEFT JOIN v USING (member_id) LEFT JOIN t USING (member_id)
"""

JOIN_COHORT_MONTHLY_SPEND_SQL = f"""
WITH m AS ({DIM_MEMBERS_SQL}),
sizes AS (SELECT join_year, count(*) AS cohort_members FROM m GROUP BY join_year),
s AS (SELECT m.join_year, t.year, t.month, sum(t.amount) AS spend
      FROM ({DIM_TRANSACTIONS_SQL}) t JOIN m USING (member_id)
      WHERE t.amount IS NOT NULL AND NOT isnan(t.amount)
      GROUP BY m.join_year, t.year, t.month)
SELECT s.join_year, s.year, s.month, sizes.cohort_members, s.spend, s.spend / sizes.cohort_members AS spend_per_member
FROM s JOIN sizes ON s.join_year IS NOT DISTINCT FROM sizes.join_year
"""

TOP_RISK_MEMBERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY risk_score DESC, total_amount DESC, member_id) AS INTEGER) AS rank,
       member_id, name, risk_score, total_amount
FROM ({RISK_SCORE_SQL})
ORDER BY risk_score DESC, total_amount DESC, member_id LIMIT 100
"""

TOP_RISK_MEMBERS_BY_CITY_SQL = f"""
SELECT city, city_rank, member_id, risk_score FROM (
  SELECT city, CAST(row_number() OVER (PARTITION BY city ORDER BY risk_score DESC, member_id) AS INTEGER)
           AS city_rank, member_id, risk_score
  FROM ({RISK_SCORE_SQL}))
WHERE city_rank <= 10
"""

PAID_EXCEEDS_BILLED_SQL = f"""
SELECT visit_id, member_id, visit_date, provider, billed_amt, paid_amt, bill_gap
FROM ({ALL_VISIT_ROWS}) WHERE bill_gap < 0 AND NOT isnan(bill_gap)
"""

ORPHAN_ACTIVITY_REPORT_SQL = f"""
WITH known AS (SELECT DISTINCT member_id FROM ({CLEAN_MEMBERS_SQL}) WHERE member_id IS NOT NULL)
SELECT 'visits' AS feed, member_id, count(*) AS orphan_rows, min(visit_date) AS first_date,
       max(visit_date) AS last_date
FROM ({ALL_VISIT_ROWS}) WHERE member_id NOT IN (SELECT member_id FROM known) GROUP BY member_id
UNION ALL
SELECT 'transactions', member_id, count(*), min(txn_date), max(txn_date)
FROM ({ALL_TXN_ROWS}) WHERE member_id NOT IN (SELECT member_id FROM known) GROUP BY member_id
"""

ORACLE_SQL.update({
})


# ---------------------------------------------------------------- audits

FEED_HEADER_CHECK_SQL = """
WITH e AS (
  SELECT * FROM (VALUES
    ('members', 'member_id,name,age,gender,city,join_date,member_status,income_bracket'),
    ('visits', 'visit_id,member_id,date,diagnosis,billed_amt,paid_amt,provider,is_emergency,claim_status'),
    ('transactions', 'txn_id,member_id,txn_date,category,amount,payment_method,merchant,is_international')
  ) AS t(feed, expected))
SELECT f.file_id, f.feed,
       CASE WHEN f.header_line = e.expected THEN 'ok'
            WHEN lower(f.header_line) = lower(e.expected) THEN 'case_only'
            WHEN list_sort(string_split(lower(f.header_line), ',')) = list_sort(string_split(lower(e.expected), ','))
              THEN 'reordered'
            WHEN len(string_split(f.header_line, ',')) <> len(string_split(e.expected, ',')) THEN 'column_count'
            ELSE 'renamed' END AS status
FROM feed_files f JOIN e USING (feed)
"""

LATE_FILE_REPORT_SQL = """
WITH rows AS (
  SELECT file_id, count(*) AS n FROM member_feed GROUP BY file_id
  UNION ALL SELECT file_id, count(*) FROM visit_feed GROUP BY file_id
  UNION ALL SELECT file_id, count(*) FROM txn_feed GROUP BY file_id),
f AS (
  SELECT f.*, CAST(f.landed_at AS DATE) > f.drop_date AS late,
         EXISTS (SELECT 1 FROM feed_files o WHERE o.feed = f.feed AND o.drop_date < f.drop_date
                 AND o.landed_at > f.landed_at) AS out_of_order
  FROM feed_files f)
SELECT f.file_id, f.feed, f.drop_date, f.landed_at,
       CAST(CASE WHEN late THEN CAST(f.landed_at AS DATE) - f.drop_date ELSE 0 END AS INTEGER) AS delay_days,
       late, out_of_order, CAST(coalesce((SELECT sum(n) FROM rows r WHERE r.file_id = f.file_id), 0) AS BIGINT) AS rows
FROM f WHERE late OR out_of_order
"""

QUARANTINE_TRANSACTION_ROWS_SQL = f"""
SELECT txn_id, member_id, txn_date, category, amount, payment_method, merchant, is_international, file_id, reasons
FROM (
  SELECT *, list_filter([
      CASE WHEN {id_cast('txn_id')} IS NULL THEN 'bad_txn_id' END,
      CASE WHEN {id_cast('member_id')} IS NULL THEN 'bad_member_id' END,
      CASE WHEN {date_cast('txn_date')} IS NULL THEN 'bad_txn_date' END,
      CASE WHEN {amount_cast('amount')} IS NULL OR isnan({amount_cast('amount')}) OR {amount_cast('amount')} < 0
           THEN 'bad_amount' END], lambda x: x IS NOT NULL) AS reasons
  FROM txn_feed)
WHERE len(reasons) > 0
"""

DUPLICATE_TXN_IDS_SQL = f"""
WITH t AS (SELECT * FROM ({ALL_TXN_ROWS}) WHERE txn_id IS NOT NULL)
SELECT txn_id, count(*) AS rows,
       count(DISTINCT (member_id, txn_date, category, amount, payment_method, merchant, is_international,
                       is_large_txn, merchant_flag)) AS versions,
       count(DISTINCT file_id) AS files,
       count(DISTINCT (member_id, txn_date, category, amount, payment_method, merchant, is_international,
                       is_large_txn, merchant_flag)) > 1 AS conflicting
FROM t GROUP BY txn_id HAVING count(*) > 1
"""

ORACLE_SQL.update({
})


MEMBER_PROFILE_TRUE_SPEND_SQL = f"""
WITH m AS ({CLEAN_MEMBERS_SQL}), t AS ({ALL_TXN_ROWS}), v AS ({ALL_VISIT_ROWS}),
tt AS (SELECT member_id, count(DISTINCT txn_id) AS tx, sum(amount) AS spend FROM t GROUP BY member_id),
vv AS (SELECT member_id, count(DISTINCT visit_id) AS vis FROM v GROUP BY member_id)
SELECT m.member_id, m.name AS member_name, m.age, m.gender, m.city, m.join_date,
       coalesce(tt.tx, 0) AS total_transactions, tt.spend AS total_spent, coalesce(vv.vis, 0) AS total_visits
FROM m LEFT JOIN tt ON m.member_id = tt.member_id LEFT JOIN vv ON m.member_id = vv.member_id
"""

RISK_LEVEL_ROLLUP_SQL = f"""
WITH r AS ({MEMBER_RISK_LEVEL_SQL}), m AS ({CLEAN_MEMBERS_SQL})
SELECT r.risk_level, r.gender, m.income_bracket,
       CAST(CASE grouping(r.risk_level, r.gender, m.income_bracket)
            WHEN 0 THEN 3 WHEN 1 THEN 2 WHEN 3 THEN 1 ELSE 0 END AS INTEGER) AS grouping_level,
       count(*) AS members, sum(r.total_spent) AS total_spent
FROM r JOIN m ON r.member_id = m.member_id
GROUP BY ROLLUP (r.risk_level, r.gender, m.income_bracket)
"""

DIM_HIGH_WATER_MARKS_SQL = f"""
SELECT 'dim_members' AS table_name, coalesce(max(source_load_time), TIMESTAMP '1900-01-01 00:00:00')
         AS high_water_mark FROM ({DIM_MEMBERS_SQL})
UNION ALL
SELECT 'dim_transactions', coalesce(max(source_load_time), TIMESTAMP '1900-01-01 00:00:00')
FROM ({DIM_TRANSACTIONS_SQL})
"""

ORACLE_SQL.update({
})
