"""Exact duplicate removal in two passes around a Bloom filter.

The first pass counts, for every text, two cells of a fixed-size filter and keeps
the cells that were hit more than once.  A text whose cells were both hit again may
be repeated; any other text is certainly unique.  The second pass sends only the
possibly repeated rows through a shuffle; the rest pass straight through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herbarium.llm.frames import fresh_name
from herbarium.operators.key_filter import bitmaps, key_cells, maybe_listed
from herbarium.session import materialize

WHITESPACE_RUN = r"[\x20\x09-\x0D]+"


def normalized(text: Column) -> Column:
    """The text with each run of ASCII whitespace as one space; NULL as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITESPACE_RUN, " ")


def repeated_cells(rows: DataFrame, key: str) -> DataFrame:
    """The filter of the cells that were hit more than once."""
    return bitmaps(rows.select(F.explode(key_cells(key)).alias("cell")).groupBy("cell").count().where("count > 1"))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: which document of its group of equal texts stays.

    Reads ``doc_id`` and ``text``; returns doc_id, keep_id, group_size, kept and
    text_sha256.  Texts are equal when they match after runs of ASCII whitespace
    become one space; NULL counts as empty.  The smallest doc_id stays, and a NULL id
    only when the group has no other.  Of rows that repeat both id and text, one is kept.
    """
    rows = materialize(
        docs.select(
            "doc_id",
            F.sha2(normalized(F.col("text")), 256).alias("text_sha256"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    flagged = maybe_listed(rows, ["text_sha256"], repeated_cells(rows, "text_sha256"), "again")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    repeated = flagged.where("again")
    groups = repeated.groupBy("text_sha256").agg(F.min(order).alias("first"), F.count("*").alias("group_size"))
    decided = repeated.join(groups, "text_sha256").select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256"
    )
    alone = flagged.where("NOT again").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256"
    )
    return alone.unionByName(decided)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The documents without later copies, all columns kept, by the rules of exact_duplicates.

    Only possibly repeated rows are shuffled, and each task first reduces its own
    copies to one, so a text that fills a third of the corpus reaches one task as a few rows.
    """
    key, flag, row = (fresh_name(docs, x) for x in ("text_key", "again", "whole_row"))
    keyed = docs.withColumn(key, F.sha2(normalized(F.col("text")), 256))
    flagged = maybe_listed(keyed, [key], repeated_cells(keyed.select(key), key), flag)
    first = F.min_by(F.struct(*docs.columns), F.struct(F.col("doc_id").isNull(), F.col("doc_id")))
    survivors = flagged.where(F.col(flag)).groupBy(key).agg(first.alias(row)).select(f"{row}.*")
    return flagged.where(~F.col(flag)).select(*docs.columns).unionByName(survivors)
