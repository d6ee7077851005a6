"""Typed readers for the staging import and stored catalog tables.

Each table is a Parquet dataset named ``<name>.parquet`` inside a data folder.
Columns are matched by name; extra columns are ignored and a missing or
mistyped declared column fails the read before any job runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from herbarium.model import CATALOG, STAGING_SCHEMA, TableSpec


class SchemaMismatch(ValueError):
    """A declared column is missing from a source or has another type."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def conform_schema(df: DataFrame, schema: T.StructType, source: str) -> DataFrame:
    """Select the declared columns by name, failing on a missing or mistyped one."""
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in schema.fields:
        if f.name not in found:
            problems.append(f"missing column {f.name}")
        elif found[f.name] != f.dataType:
            problems.append(
                f"column {f.name} is {found[f.name].simpleString()}, expected {f.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{source}: " + "; ".join(problems))
    return df.select(*[f.name for f in schema.fields])


def read_staging(spark: SparkSession, path: str) -> DataFrame:
    """The flat specimen import with its twenty declared columns, rows unchanged."""
    return conform_schema(spark.read.parquet(path), STAGING_SCHEMA, path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored catalog table by name, in its declared column order and types."""
    if name not in CATALOG:
        raise ValueError(f"unknown catalog table {name!r}; expected one of {sorted(CATALOG)}")
    spec: TableSpec = CATALOG[name]
    path = table_path(data_dir, name)
    return conform_schema(spark.read.parquet(path), spec.schema, path)


def read_catalog_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in CATALOG}


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Any other table of the data folder (request logs), as stored."""
    return spark.read.parquet(table_path(data_dir, name))
