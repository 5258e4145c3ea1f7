"""Catalog layers and loads into an outside warehouse."""

from __future__ import annotations

import logging

import pytest

from carepulse.plans import catalog
from carepulse.sources.storage import new_run_dir
from carepulse.sources.warehouse import WarehouseError, load_tables


def test_warehouse_modes(spark, sf0001):
    options = {"path": f"{new_run_dir(spark, 'warehouse-test')}/target"}
    first = {r["table_name"]: r for r in catalog.load_external_warehouse(spark, sf0001, options=options).collect()}
    assert set(first) == {"MEMBERS", "TRANSACTIONS", "VISITS"} and all(r["rows_after"] == r["rows_loaded"] > 0 for r in first.values())
    for mode, times in (("append", 2), ("overwrite", 1)):
        for r in catalog.load_external_warehouse(spark, sf0001, "parquet", options, mode).collect():
            assert r["rows_after"] == times * r["rows_loaded"] and r["rows_loaded"] == first[r["table_name"]]["rows_loaded"]


def test_failed_loads_are_reported_without_option_values(spark, caplog):
    folder = new_run_dir(spark, "warehouse-test")
    rows = spark.range(5)
    rows.write.parquet(f"{folder}/A/inner")  # a folder that is no dataset itself
    with caplog.at_level(logging.ERROR), pytest.raises(WarehouseError) as failure:
        load_tables(spark, {"A": rows, "B": rows}, "parquet", {"path": folder, "password": "made-up-secret"})
    assert [tuple(r) for r in failure.value.report.collect()] == [("A", "overwrite", None, None), ("B", "overwrite", 5, 5)]
    assert spark.read.parquet(f"{folder}/A/inner").count() == 5
    assert "made-up-secret" not in caplog.text + str(failure.value) and folder not in caplog.text + str(failure.value)
    with pytest.raises(ValueError):
        load_tables(spark, {}, "parquet", {}, "ignore")
