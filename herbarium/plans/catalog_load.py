"""Loading a staging import into a catalog that keeps growing.

A load cleans the import, derives the rows that each table gains, holds them in the
checkpoint folder, and validates them all.  Only then does it write: parents first, with the
outcome of every staged specimen and the withheld keys, and the report last.  A load that
stops before its report has added nothing, and running it again gives the same rows and ids.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from herbarium.model import LOAD_ORDER, REFERENCES
from herbarium.operators import cleaning, constraints
from herbarium.plans import loads
from herbarium.session import materialize
from herbarium.sources.growing_catalog import ADDED_BY, GrowingCatalog

log = logging.getLogger(__name__)

OUTCOMES = "load_outcome"
WITHHELD = "load_withheld"
OUTCOME_SCHEMA = T.StructType(
    [
        T.StructField("specimen_id", T.LongType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("staging_rows", T.LongType()),
    ]
)
GENERATED = {"gathering_responsible": "gathering_responsible_id", "gathering": "gathering_id"}


class LoadRejected(RuntimeError):
    """A delta broke a catalog rule; nothing was written."""


def _tagged_keys(frames: dict[str, DataFrame], columns: dict[str, str]) -> DataFrame:
    return constraints.union_all(
        [
            frames[name].select(F.lit(name).alias("table_name"), F.col(col).cast("bigint").alias("key"))
            for name, col in columns.items()
        ]
    )


def validate_additions(stored: dict[str, DataFrame], added: dict[str, DataFrame]) -> None:
    """Check keys, references and mandatory values of the rows about to be appended.

    All rules run as one job over three tagged unions (new keys, parent
    keys, references), so the cost is a few shuffles whatever the number of
    tables.  The loads build deltas that satisfy the rules, so a failure
    means the stored catalog or the plan is broken, and the load stops
    before any write.
    """
    pks = {name: constraints.CATALOG[name].primary_key for name in LOAD_ORDER}
    new_keys = _tagged_keys(added, pks)
    stored_keys = _tagged_keys(stored, pks).where(F.col("key").isNotNull()).distinct()

    repeated = (
        new_keys.groupBy("table_name", "key")
        .count()
        .where("count > 1 OR key IS NULL")
        .select(F.concat(F.lit("repeated or NULL new key in "), "table_name").alias("problem"))
    )
    clashes = new_keys.join(stored_keys, ["table_name", "key"], "left_semi").select(
        F.concat(F.lit("new key already stored in "), "table_name").alias("problem")
    )
    parents = stored_keys.unionByName(new_keys)
    refs = constraints.union_all(
        [
            added[r.child].select(
                F.lit(r.parent).alias("table_name"), F.col(r.column).cast("bigint").alias("key"), F.lit(r.name).alias("ref")
            )
            for r in REFERENCES
        ]
    )
    orphans = refs.join(parents, ["table_name", "key"], "left_anti").select(
        F.concat(F.lit("dangling or NULL reference "), "ref").alias("problem")
    )
    nulls = constraints.union_all(
        [
            added[name].where(~cleaning.is_complete(constraints.CATALOG[name].not_null)).select(
                F.lit(f"NULL in a mandatory column of {name}").alias("problem")
            )
            for name in LOAD_ORDER
        ]
    )
    found = repeated.unionByName(clashes).unionByName(orphans).unionByName(nulls).distinct().collect()
    if found:
        raise LoadRejected("; ".join(sorted(r["problem"] for r in found)))


def _withheld(delta: loads.CatalogDelta) -> DataFrame:
    """Taxa and sites held back in each batch, with the number of versions that disagree."""
    frames = {"taxon": (delta.withheld_taxon, "taxon_id"), "site": (delta.withheld_site, "site_id")}
    return constraints.union_all(
        [
            df.select(loads.BATCH, F.lit(name).alias("table_name"), F.col(key).alias("id"), "versions", "within_limits")
            for name, (df, key) in frames.items()
        ]
    )


def _report(keyed: DataFrame, added: dict[str, DataFrame]) -> DataFrame:
    """Rows added and highest generated id for every batch of the import and table, zero included."""
    counts = constraints.union_all(
        [
            df.groupBy(ADDED_BY).agg(
                F.lit(name).alias("table_name"),
                F.count("*").alias("rows_added"),
                (F.max(GENERATED[name]) if name in GENERATED else F.lit(None)).cast("bigint").alias("highest_id"),
            )
            for name, df in added.items()
        ]
    )
    tables = F.explode(F.array(*[F.lit(name) for name in LOAD_ORDER])).alias("table_name")
    every = keyed.select(ADDED_BY).distinct().select(ADDED_BY, tables)
    return every.join(counts, [ADDED_BY, "table_name"], "left").select(
        F.col(ADDED_BY).alias("import_batch"), "table_name", F.coalesce("rows_added", F.lit(0)).alias("rows_added"), "highest_id"
    )


def load_import(catalog: GrowingCatalog, staging: DataFrame, batch: str | None = None) -> None:
    """Load a staging import into the catalog; its report tells what was added.

    ``batch`` names the column that splits the import into batches, which add their rows as
    if loaded in ascending order, each seeing what earlier ones stored.  Without it the
    import is one batch, 0.
    """
    keyed = staging.withColumn(ADDED_BY, (F.col(batch) if batch else F.lit(0)).cast("int"))
    stored = catalog.tables()
    clean = materialize(loads.clean_batches(keyed, ADDED_BY))
    delta = loads.plan_batched_load(clean, stored, catalog.highest_issued(), reuse_outcome=True)
    added = {name: df.withColumnRenamed(loads.BATCH, ADDED_BY) for name, df in delta.additions(with_batch=True).items()}
    # New specimens are rows of the outcome, which is written already.
    added = {name: df if name == "specimen" else materialize(df) for name, df in added.items()}
    validate_additions(stored, added)
    outcomes = loads.staging_outcome(keyed, delta, F.col(ADDED_BY))
    beside = {OUTCOMES: outcomes, WITHHELD: _withheld(delta)}
    beside = {name: df.withColumnRenamed(loads.BATCH, ADDED_BY) for name, df in beside.items()}
    catalog.add({**{name: added[name] for name in LOAD_ORDER}, **beside}, _report(keyed, added))


def replay_batches(catalog: GrowingCatalog, staging: DataFrame) -> DataFrame:
    """Load the import batch by batch; rows added by import_batch and table over all loads so far.

    Batches that a finished load reported are done and never loaded again, so a replay can
    be repeated or continued with a longer import.
    """
    done = [row[0] for row in catalog.report().select("import_batch").distinct().collect()]
    pending = staging.where(F.col("import_batch").isNotNull() & ~F.col("import_batch").isin(done))
    if not pending.isEmpty():
        load_import(catalog, pending, "import_batch")
    return catalog.report().select("import_batch", "table_name", "rows_added")


def load_audit(catalog: GrowingCatalog) -> DataFrame:
    """Per import batch, how its specimens fared in the loads, beside the specimen rows really added."""

    def having(*outcomes: str) -> Column:
        return F.count(F.when(F.col("outcome").isin(*outcomes), 1))

    fared = catalog.added(OUTCOMES, OUTCOME_SCHEMA).groupBy(ADDED_BY).agg(
        F.sum("staging_rows").alias("staging_rows"),
        having("loaded").alias("loaded"),
        having("stored").alias("left_stored"),
        having("incomplete").alias("incomplete"),
        (F.count("*") - having("loaded", "stored", "incomplete")).alias("withheld"),
    )
    lengthened = catalog.added("specimen").groupBy(ADDED_BY).agg(F.count("*").alias("specimens_added"))
    return fared.join(lengthened, ADDED_BY, "left").select(
        F.col(ADDED_BY).alias("import_batch"),
        "staging_rows",
        "loaded",
        "left_stored",
        "incomplete",
        "withheld",
        F.coalesce("specimens_added", F.lit(0)).alias("specimens_added"),
    )


def withdraw_batch(catalog: GrowingCatalog, batch: int) -> dict[str, DataFrame]:
    """Rows that loads added to each table, with ``withdrawn`` marking those to take back for a batch.

    The batch's specimens go first, then the parents it added that no other batch's rows
    still refer to: taxa and gatherings by specimens, responsibles and sites by the gatherings
    that remain.  Rows stored before the loads are not looked at.
    """
    marked: dict[str, DataFrame] = {}
    for name in reversed(LOAD_ORDER):
        rows = catalog.added(name)
        needed = [
            marked[r.child].where("NOT withdrawn").select(F.col(r.column).alias(r.parent_column))
            for r in REFERENCES
            if r.parent == name
        ]
        if needed:
            used = constraints.union_all(needed).distinct().withColumn("used", F.lit(True))
            rows = rows.join(used, constraints.CATALOG[name].primary_key, "left")
            withdrawn = (F.col(ADDED_BY) == batch) & F.col("used").isNull()
            marked[name] = materialize(rows.withColumn("withdrawn", withdrawn).drop("used"))
        else:
            marked[name] = rows.withColumn("withdrawn", F.col(ADDED_BY) == batch)
    return marked
