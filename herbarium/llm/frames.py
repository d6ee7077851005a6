"""Small helpers for operators that work on frames with unknown extra columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T


def fresh_name(df: DataFrame, base: str) -> str:
    """A column name starting with ``base`` that the frame does not have yet."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def with_source(df: DataFrame, column: str, *replaced: str) -> tuple[DataFrame, list[T.StructField], str]:
    """The frame without the replaced columns, its fields, and a last column that holds ``column`` under a fresh name."""
    source = fresh_name(df, f"_{column}")
    dropped = {c.lower() for c in replaced}
    fields = [f for f in df.schema.fields if f.name.lower() not in dropped]
    return df.select(*[df[f.name] for f in fields], df[column].alias(source)), fields, source
