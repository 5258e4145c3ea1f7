"""Conforming datasets before they are loaded as warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class ColumnCollisionError(ValueError):
    """Two columns map to the same conformed name."""


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Replace '.' with '_' and upper-case every name, in one projection."""
    names = [c.replace(".", "_").upper() for c in df.columns]
    seen: dict[str, str] = {}
    for old, new in zip(df.columns, names):
        if new in seen:
            raise ColumnCollisionError(f"columns {seen[new]!r} and {old!r} both become {new!r}")
        seen[new] = old
    return df.select(*[F.col(f"`{old}`").alias(new) for old, new in zip(df.columns, names)])


def void_to_string(df: DataFrame) -> DataFrame:
    """Retype columns of null type as all-NULL strings."""
    return df.select(*[
        (F.lit(None).cast("string").alias(f.name) if isinstance(f.dataType, T.NullType)
         else F.col(f"`{f.name}`"))
        for f in df.schema.fields
    ])


def conform_columns(df: DataFrame) -> DataFrame:
    """Names conformed, null-typed columns as strings; rows and values unchanged."""
    return void_to_string(normalize_column_names(df))
