"""Incremental maintenance of keyed tables: high-water marks, filters, upserts.

A target table is a ``VersionedDataset``. A run reads the current version,
keeps only batch rows newer than the target's high-water mark, overwrites
rows whose key matches and inserts the rest, then commits the result as the
next version. Nothing is ever deleted, and re-applying a run that already
landed finds no newer rows and changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.config import HIGH_WATER_FLOOR
from carepulse.functions.casts import timestamp_literal
from carepulse.operators.cleaning import survivor_pick
from carepulse.sources.storage import VersionedDataset


def high_water_mark(df: DataFrame | None, col: str = "source_load_time",
                    floor: str = HIGH_WATER_FLOOR) -> DataFrame:
    """One-row frame holding the greatest ``col``, or the floor when empty."""
    if df is None:
        raise ValueError("high_water_mark needs a table; use the floor for an absent one")
    return df.agg(F.coalesce(F.max(col), timestamp_literal(floor)).alias("high_water_mark"))


def high_water_value(df: DataFrame | None, col: str = "source_load_time",
                     floor: str = HIGH_WATER_FLOOR):
    """The high-water mark as a Python value (one aggregated row)."""
    if df is None:
        return None
    return high_water_mark(df, col, floor).first()[0]


def incremental_filter(source: DataFrame, mark, col: str = "load_time") -> DataFrame:
    """Rows strictly newer than the mark; ties and late rows are skipped.

    The mark is a literal, so the comparison reaches the Parquet scan as a
    pushed filter instead of being evaluated after a join.
    """
    if mark is None:
        return source
    return source.where(F.col(col) > F.lit(mark))


def merge_upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Overwrite target rows whose key is in the batch and insert the rest.

    The batch must hold one row per key. NULL keys never match, and no
    target row is deleted unless the batch replaces it. A daily batch is
    usually far smaller than the table: adaptive execution broadcasts its keys
    when it measures them as small, and shuffles both sides otherwise.
    """
    kept = target.join(batch.select(*keys).distinct(), list(keys), "left_anti")
    return kept.unionByName(batch.select(*target.columns))


def latest_per_key(batch: DataFrame, keys: Sequence[str], order: Sequence[str],
                   landing: Sequence[str] = ("landed_at", "file_id")) -> DataFrame:
    """Reduce a batch to one row per key: latest landing, then greatest row."""
    return survivor_pick(batch, keys, order, landing)


def incremental_refresh(target: VersionedDataset, batch: DataFrame, keys: Sequence[str],
                        order: Sequence[str], landing: Sequence[str] = ("landed_at", "file_id")) -> bool:
    """Build the target if absent, else merge the rows of files landed since.

    ``batch`` carries the table's columns, ``order``, and the ``landing`` columns.
    The target keeps the latter with each row, and the greatest of them is its
    mark: a file that lands later on a day already merged is still newer. Rows
    with a NULL key are left out. Returns True when a new version was
    committed, False when nothing was newer.
    """
    batch = batch.where(F.col(keys[0]).isNotNull()) if len(keys) == 1 else batch
    columns = [*landing, *order]
    current = target.read()
    if current is None:
        target.publish(latest_per_key(batch, keys, columns, ()))
        return True
    mark = current.agg(F.max(F.struct(*landing)).alias("m")).first()["m"]
    if mark is not None:
        newer, same = F.lit(False), F.lit(True)
        for c in landing:
            newer = newer | (same & (F.col(c) > F.lit(mark[c])))
            same = same & (F.col(c) == F.lit(mark[c]))
        batch = batch.where(newer)
    if batch.isEmpty():
        return False
    target.publish(merge_upsert(current, latest_per_key(batch, keys, columns, ()), keys))
    return True


def recompute_merge(target: VersionedDataset, result: DataFrame, keys: Sequence[str]) -> None:
    """Upsert a fully recomputed result: rows of keys gone from it stay."""
    current = target.read()
    if current is None:
        target.publish(result)
    else:
        target.publish(merge_upsert(current, result, keys))
