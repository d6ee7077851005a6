"""Streaming versions of the load, the de-duplication, the daily counts and the quarantine.

Every stream reads its source folder as new files arrive and keeps its progress in a folder
of its own, so it goes on where it stopped.  Results are plain Parquet.  A micro-batch that
Spark runs again after a failure may append rows a second time; each result is read in a way
that counts them once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from herbarium.model import CATALOG, STAGING_SCHEMA
from herbarium.operators import cleaning
from herbarium.plans import catalog_load, requests
from herbarium.sources.growing_catalog import GrowingCatalog, read_if_written


def read_stream(spark: SparkSession, path: str, schema: T.StructType = STAGING_SCHEMA) -> DataFrame:
    """Parquet files read as a stream.

    ``path`` is a folder that receives files, or a file ``<name>.parquet``;
    then the stream takes every arriving file named ``<name>*.parquet``
    beside it, the first one included.
    """
    reader = spark.readStream.schema(schema)
    if path.endswith(".parquet"):
        path = path[: -len(".parquet")] + "*.parquet"
    return reader.parquet(path)


def _run(stream: DataFrame, folder: str, mode: str = "append", handle: Callable[[DataFrame, int], None] | None = None) -> None:
    """Process everything available now, then stop; without ``handle`` rows go to the folder's table ``rows``."""
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", f"{folder}/progress").trigger(availableNow=True)
    writer = writer.foreachBatch(handle) if handle else writer.format("parquet").option("path", f"{folder}/rows")
    writer.start().awaitTermination()


def stream_load(catalog: GrowingCatalog, source: str, last_is_complete: bool = True) -> DataFrame:
    """Load staging files as they arrive into a catalog; rows added per table over the whole stream.

    Arriving rows first land in a table of their own, exactly once.  An import batch is
    loaded when all its files are there: when rows of a later batch have arrived, or at the
    end of the import (``last_is_complete``).  Files of a batch may therefore arrive before and after a restart.
    """
    spark = catalog.spark
    landing = f"{catalog.folder}/landing"
    _run(read_stream(spark, source), landing)
    landed = read_if_written(spark, f"{landing}/rows", STAGING_SCHEMA)
    if not last_is_complete:
        newest = landed.agg(F.max("import_batch")).first()[0]
        landed = landed.where(F.col("import_batch") < F.lit(newest))
    totals = catalog_load.replay_batches(catalog, landed).groupBy("table_name").agg(F.sum("rows_added").alias("rows_added"))
    tables = spark.createDataFrame([(name,) for name in CATALOG], "table_name string")
    return tables.join(totals, "table_name", "left").select("table_name", F.coalesce("rows_added", F.lit(0)).alias("rows_added"))


def stream_dedup(spark: SparkSession, folder: str, source: str) -> DataFrame:
    """One row per specimen_id: its earliest, whenever its copies arrive.

    Each micro-batch keeps its first row of every id; the earliest of these is the result,
    so an earlier copy that arrives after a restart still wins.
    """

    def handle(batch: DataFrame, epoch: int) -> None:
        cleaning.dedup_by_key(batch, "specimen_id").write.mode("append").parquet(f"{folder}/rows")

    _run(read_stream(spark, source), folder, handle=handle)
    return cleaning.dedup_by_key(read_if_written(spark, f"{folder}/rows", STAGING_SCHEMA), "specimen_id")


def stream_daily_counts(spark: SparkSession, folder: str, source: str) -> DataFrame:
    """Running counts per day of imported_at: rows, incomplete rows and distinct batches.

    A streaming aggregation keeps the counts in its state store, so late rows
    update the day they are stamped and counts survive restarts.  The set of
    batches per day is small (a day lies in one or two monthly batches).
    """
    counts = (
        read_stream(spark, source)
        .groupBy(F.to_date("imported_at").alias("day"))
        .agg(
            F.count("*").alias("rows"),
            F.count(F.when(~cleaning.is_complete(), 1)).alias("incomplete"),
            F.size(F.collect_set("import_batch")).cast("bigint").alias("batches"),
        )
    )
    schema = T.StructType([*counts.schema.fields, T.StructField("epoch", T.LongType())])

    def handle(batch: DataFrame, epoch: int) -> None:
        batch.withColumn("epoch", F.lit(epoch).cast("long")).write.mode("append").parquet(f"{folder}/rows")

    _run(counts, folder, "complete", handle)
    written = read_if_written(spark, f"{folder}/rows", schema)
    latest = written.agg(F.max("epoch")).first()[0]
    return written.where(F.col("epoch") == F.lit(latest)).drop("epoch").dropDuplicates(["day"])


def stream_quarantine(spark: SparkSession, folder: str, source: str) -> DataFrame:
    """Divert incomplete rows to a quarantine table as they arrive, exactly once.

    The Parquet file sink records committed files in its own log, so rows of
    a micro-batch re-run after a restart are never written twice.
    """
    quarantined = cleaning.quarantine_incomplete(read_stream(spark, source))
    _run(quarantined, folder)
    return read_if_written(spark, f"{folder}/rows", quarantined.schema)


def stream_requests(spark: SparkSession, tables: dict[str, DataFrame], folder: str, source: str, schema: T.StructType) -> DataFrame:
    """Apply specimen insert requests as they arrive, in order; every request with its status and arguments.

    Each micro-batch is decided against the specimens stored so far, including those that
    earlier ones inserted.  Statuses and inserted rows are one table, so they cannot part, and
    requests found there are never decided again.
    """
    decided = T.StructType(
        [T.StructField("request_id", T.LongType()), T.StructField("status", T.StringType()), *CATALOG["specimen"].schema.fields]
    )

    def handle(batch: DataFrame, epoch: int) -> None:
        before = read_if_written(spark, f"{folder}/rows", decided)
        specimen = tables["specimen"].select("specimen_id").unionByName(before.where("status = 'inserted'").select("specimen_id"))
        new = batch.join(before.select("request_id"), "request_id", "left_anti")
        rows = requests.apply_specimen_requests(new, specimen, tables["taxon"], tables["gathering"])
        rows.select(*decided.names).write.mode("append").parquet(f"{folder}/rows")

    _run(read_stream(spark, source, schema), folder, handle=handle)
    return read_if_written(spark, f"{folder}/rows", decided)
