"""Writing catalog tables as plain Parquet: whole results, and rows that loads add.

A job that changes tables writes the result into a new folder, so its input stays as it is
and a job that stops half-way leaves nothing that anyone reads.  Loads only add rows; a
:class:`GrowingCatalog` reads them together with the stored tables.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from herbarium.model import CATALOG
from herbarium.session import new_workspace
from herbarium.sources.tables import read_table, table_path

# Partition columns of added rows: the load, and the import batch that brought the row.
LOAD, ADDED_BY = "load_id", "added_by_batch"
REPORT = "rows_added"
REPORT_SCHEMA = T.StructType(
    [
        T.StructField("import_batch", T.IntegerType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("rows_added", T.LongType()),
        T.StructField("highest_id", T.LongType()),  # of generated keys, so that none is issued twice
        T.StructField(LOAD, T.StringType()),
    ]
)


def write_tables(spark: SparkSession, job: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write the tables into a new folder for this run, in the given order, and read them back."""
    folder = new_workspace(spark, job)
    for name, df in tables.items():
        df.write.parquet(table_path(folder, name))
    return {name: spark.read.schema(df.schema).parquet(table_path(folder, name)) for name, df in tables.items()}


def create_empty_tables(spark: SparkSession, folder: str) -> None:
    """Create the five catalog tables, empty and typed, in a folder; tables that are there stay."""
    for name, spec in CATALOG.items():
        spark.createDataFrame([], spec.schema).write.mode("ignore").parquet(table_path(folder, name))


def read_if_written(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A Parquet table, or no rows when nothing was written to it yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


class GrowingCatalog:
    """The stored tables of a data folder and the rows that loads added to them.

    Each load appends its rows to the tables of ``folder`` under an id of its own, parents
    first, and its report last.  Rows of a load without a report are never read, so a
    stopped load can simply run again.
    """

    def __init__(self, spark: SparkSession, data_dir: str, folder: str):
        self.spark, self.data_dir, self.folder = spark, data_dir, folder

    def report(self) -> DataFrame:
        """Rows added by every finished load: import_batch, table_name, rows_added, highest_id, load_id."""
        return read_if_written(self.spark, table_path(self.folder, REPORT), REPORT_SCHEMA)

    def added(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """What finished loads wrote to one table, with load_id and added_by_batch."""
        fields = (schema or CATALOG[name].schema).fields
        whole = T.StructType([*fields, T.StructField(LOAD, T.StringType()), T.StructField(ADDED_BY, T.IntegerType())])
        finished = [row[0] for row in self.report().select(LOAD).distinct().collect()]  # one for each load
        return read_if_written(self.spark, table_path(self.folder, name), whole).where(F.col(LOAD).isin(finished))

    def read(self, name: str) -> DataFrame:
        """One catalog table with all rows added so far."""
        return read_table(self.spark, self.data_dir, name).unionByName(self.added(name).drop(LOAD, ADDED_BY))

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.read(name) for name in CATALOG}

    def highest_issued(self) -> dict[str, int]:
        """The highest generated id that loads gave out, by table."""
        tops = self.report().groupBy("table_name").agg(F.max("highest_id").alias("top")).where("top IS NOT NULL")
        return {row["table_name"]: row["top"] for row in tops.collect()}

    def add(self, tables: dict[str, DataFrame], report: DataFrame) -> None:
        """Append the rows of one load (each with ``added_by_batch``), then its report."""
        load = uuid.uuid4().hex
        for name, df in tables.items():
            marked = df.withColumn(LOAD, F.lit(load))
            marked.write.mode("append").partitionBy(LOAD, ADDED_BY).parquet(table_path(self.folder, name))
        report.withColumn(LOAD, F.lit(load)).select(*REPORT_SCHEMA.names).coalesce(1).write.mode("append").parquet(
            table_path(self.folder, REPORT)
        )
