"""The daily job: raw files to both marts in one Spark application.

Steps run in order: clean the three feeds, load them as tables, run the
quality gate, bring the dimensions up to date, then build the profile, the
risk level and the risk score. Every step's output is committed once per run
time under the job's root, so a job stopped anywhere and started again with
the same run time skips what already finished and redoes the rest; merges
are idempotent through the dimensions' high-water marks and the score
table's load time. A second run with the same run time changes nothing. Members marked
as erased under the root are left out of everything that is written.
"""

from __future__ import annotations

import logging
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.config import DEFAULT_CONFIG, DEFAULT_RUN_TS, RiskConfig
from carepulse.functions.casts import timestamp_literal
from carepulse.operators import quality, rollups
from carepulse.operators.erasure import ErasedMembers
from carepulse.operators.incremental import merge_upsert
from carepulse.plans import build
from carepulse.plans.runs import apply_runs
from carepulse.sources import sinks
from carepulse.sources.feeds import FeedSet
from carepulse.sources.loader import conform_columns
from carepulse.sources.storage import write_once

log = logging.getLogger("carepulse")


def _run_key(run_ts) -> str:
    return re.sub(r"[^0-9]", "", str(run_ts))


def run_folder(root: str, run_ts) -> str:
    """Where a run keeps the outputs that it writes once."""
    return f"{root}/runs/{_run_key(run_ts)}"


def stored_tables(root: str, run_ts) -> dict[str, str]:
    """The folders of the tables that a run leaves: loaded tables, dimensions and marts."""
    run = run_folder(root, run_ts)
    return {
        "members": f"{run}/tables/MEMBERS", "visits": f"{run}/tables/VISITS", "transactions": f"{run}/tables/TRANSACTIONS",
        "dim_members": f"{root}/core/dim_members", "dim_visits": f"{run}/dim_visits",
        "dim_transactions": f"{root}/core/dim_transactions",
        "risk_level": f"{run}/member_risk_level", "risk_score": f"{root}/mart/risk_score",
    }


def daily_risk_run(spark: SparkSession, feeds: FeedSet, root: str, run_ts=DEFAULT_RUN_TS,
                   config: RiskConfig = DEFAULT_CONFIG, layer: str = "carepulse_stg",
                   report_only: bool = True, all_files: bool = False) -> DataFrame:
    """Run the whole pipeline for ``run_ts``; returns member_id, risk_score, risk_level.

    Only files that had landed by then count, unless ``all_files`` is set.

    The quality findings are always written. In report-only mode (the
    default) the builds go on, and rows with a NULL key stay out of the
    dimensions; otherwise a failed check stops the builds that read its
    table before they write anything.
    """
    feeds = feeds if all_files else feeds.landed_by(run_ts)
    run = run_folder(root, run_ts)
    erased = ErasedMembers(spark, root)

    members_path = erased.write_once(f"{run}/clean_members", lambda: build.cleaned_members(feeds, run_ts, config))
    txns_path = erased.write_once(f"{run}/clean_transactions",
                                  lambda: build.cleaned_transactions(feeds, run_ts, config), ("year", "month"))
    visits_path = erased.write_once(
        f"{run}/clean_visits",
        lambda: build.cleaned_visits(feeds, run_ts, spark.read.parquet(members_path), config), ("year", "month"))

    sinks.ensure_layer(spark, layer, f"{root}/{layer}.db")
    loaded = {}
    for table, path in (("MEMBERS", members_path), ("TRANSACTIONS", txns_path), ("VISITS", visits_path)):
        table_path = write_once(spark, f"{run}/tables/{table}",
                                lambda p=path: conform_columns(spark.read.parquet(p)))
        sinks.register_table(spark, layer, table, table_path)
        loaded[table.lower()] = spark.table(f"`{layer}`.`{table}`")

    findings_path = write_once(spark, f"{run}/quality_findings",
                               lambda: quality.run_checks(loaded).coalesce(1))
    failing = {r["table_name"] for r in spark.read.parquet(findings_path).where(~F.col("passed"))
               .select("table_name").distinct().collect()}
    if failing:
        log.warning("source checks failed on %s for run %s", sorted(failing), run_ts)
    gate = quality.GateResult(spark.read.parquet(findings_path), set() if report_only else failing)
    gate.require("members", "transactions", "visits")

    dim_members = erased.table(f"{root}/core/dim_members")
    dim_txns = erased.table(f"{root}/core/dim_transactions")
    apply_runs(feeds, "members", dim_members, config)
    apply_runs(feeds, "transactions", dim_txns, config)
    dim_visits_path = erased.write_once(f"{run}/dim_visits", lambda: build.dim_visits_rebuilt(feeds, run_ts, config))

    level_path = erased.write_once(f"{run}/member_risk_level", lambda: rollups.member_risk_level(
        rollups.member_profile(
            build.staging_members(spark.read.parquet(members_path)),
            build.staging_transactions(spark.read.parquet(txns_path)),
            spark.read.parquet(visits_path)), config))

    score_table = erased.table(f"{root}/mart/risk_score")
    current = score_table.read()
    applied = (current is not None and current.where(F.col("load_time") >= timestamp_literal(run_ts))
               .limit(1).count() > 0)
    if not applied:
        scores = rollups.risk_score(dim_members.read(), spark.read.parquet(dim_visits_path), dim_txns.read(),
                                    run_ts, config).select(*rollups.RISK_SCORE_COLUMNS)
        score_table.publish(scores if current is None else merge_upsert(current, scores, ["member_id"]))

    scores = score_table.read()
    levels = spark.read.parquet(level_path).select("member_id", "risk_level")
    return scores.select("member_id", "risk_score").join(levels, "member_id", "left")


def daily_risk_run_job(spark: SparkSession, data_dir: str, run_ts=DEFAULT_RUN_TS, root: str | None = None) -> DataFrame:
    """The daily job over the stored feeds of ``data_dir``.

    A schedule names the same ``root`` every day: its tables live there from run
    to run, and a stopped run goes on where it was. Without one, the job starts
    from nothing in a fresh folder.
    """
    from carepulse.sources.storage import new_run_dir

    return daily_risk_run(spark, FeedSet.from_directory(spark, data_dir), root or new_run_dir(spark, "daily"), run_ts)

