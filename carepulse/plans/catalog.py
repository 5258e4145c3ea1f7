"""Jobs that hand the pipeline's tables to their users: the layered catalog, an outside warehouse, an extract for analysts."""

from __future__ import annotations

import secrets
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from carepulse.config import DEFAULT_RUN_TS
from carepulse.operators import rollups
from carepulse.operators.erasure import ErasedMembers
from carepulse.operators.privacy import deidentified
from carepulse.plans import build, daily, jobs
from carepulse.sources import sinks, warehouse
from carepulse.sources.feeds import FeedSet
from carepulse.sources.loader import conform_columns
from carepulse.sources.storage import VersionedDataset, new_run_dir

#: The tables of each layer; the staging views come on top.
LAYERS = {
    "STG": ("members", "transactions", "visits"),
    "CORE": ("dim_members", "dim_transactions", "dim_visits", "int_member_profile"),
    "MART": ("risk_score", "risk_level"),
}


def _clear(spark: SparkSession, layer: str, kinds: Mapping[str, str]) -> None:
    """Take objects out of a layer that it no longer has, or has as another kind.

    Only entries go, never data: a table that the catalog itself keeps the files of is
    none of ours, and stops the job.
    """
    for t in spark.catalog.listTables(layer):
        kind = "view" if t.tableType == "VIEW" else "table"
        if t.isTemporary or kinds.get(t.name.lower()) == kind:
            continue
        if t.tableType == "MANAGED":
            raise RuntimeError(f"{layer}.{t.name} was not published by this job")
        spark.sql(f"DROP {kind} IF EXISTS `{layer}`.`{t.name}`")


def publish_layers(spark: SparkSession, root: str, run_ts=DEFAULT_RUN_TS, prefix: str = "") -> DataFrame:
    """Publish the tables that the daily run ``run_ts`` left under ``root``, by layer.

    Returns layer, object_name, kind and ``row_count``, read through the catalog.
    ``prefix`` goes before the layers' database names, for catalogs shared with others.
    """
    run = daily.run_folder(root, run_ts)
    cleaned = {n: VersionedDataset(spark, f"{run}/clean_{n}").read() for n in LAYERS["STG"]}
    paths = {name: VersionedDataset(spark, p).current_path() for name, p in daily.stored_tables(root, run_ts).items()}
    paths["int_member_profile"] = ErasedMembers(spark, root).write_once(f"{run}/int_member_profile", lambda: rollups.member_profile(
        build.staging_members(cleaned["members"]), build.staging_transactions(cleaned["transactions"]), cleaned["visits"]))
    published = []
    for layer, tables in LAYERS.items():
        database = prefix + layer
        sinks.ensure_layer(spark, database, f"{root}/catalog/{layer}.db")
        views = tuple(jobs.STAGING_COLUMNS) if layer == "STG" else ()
        _clear(spark, database, {**dict.fromkeys(tables, "table"), **dict.fromkeys(views, "view")})
        for name in tables:
            sinks.register_table(spark, database, name, paths[name])
        if views:
            jobs.publish_staging(spark, database)
        published += [(layer, name, kind, spark.table(f"`{database}`.`{name}`").count())
                      for names, kind in ((tables, "table"), (views, "view")) for name in names]
    return spark.createDataFrame(published, "layer string, object_name string, kind string, row_count bigint")


def publish_catalog_layers(spark: SparkSession, data_dir: str, root: str | None = None, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Loaded tables, staging views, dimensions and marts in the catalog, each under its layer."""
    root = root or new_run_dir(spark, "publish_catalog_layers")
    daily.daily_risk_run(spark, FeedSet.from_directory(spark, data_dir), root, run_ts, all_files=True)
    return publish_layers(spark, root, run_ts)


def load_external_warehouse(spark: SparkSession, data_dir: str, fmt: str = "parquet", options: Mapping[str, str] | None = None,
                            write_mode: str = "overwrite") -> DataFrame:
    """The cleaned members, transactions and visits in an outside warehouse.

    ``fmt`` and ``options`` name the connector's target. Without options it is a folder of the job's own.
    """
    feeds = FeedSet.from_directory(spark, data_dir)
    root = new_run_dir(spark, "external_warehouse")
    members = jobs.write_clean_members(feeds, f"{root}/clean/members")
    paths = {"MEMBERS": members, "TRANSACTIONS": jobs.write_clean_transactions(feeds, f"{root}/clean/transactions"),
             "VISITS": jobs.write_clean_visits(feeds, f"{root}/clean/visits", members)}
    tables = {name: conform_columns(spark.read.parquet(path)) for name, path in paths.items()}
    return warehouse.load_tables(spark, tables, fmt, {"path": f"{root}/warehouse"} if options is None else options, write_mode)


def deidentified_risk_extract(spark: SparkSession, data_dir: str, secret: bytes | None = None, k: int = 5) -> DataFrame:
    """Members' risk data under pseudonyms, every combination of age band, gender and city at least ``k`` times.

    Extracts made with one secret share their pseudonyms. Without one, each extract has its own.
    """
    return deidentified(jobs.risk_score_mart(spark, data_dir), secret or secrets.token_bytes(32), k)
