"""Cheap, bounded-error summaries for profiling a large import before an exact run.

Distinct counts use theta sketches: they are exact while a group holds at
most ``2**lg_entries`` distinct values and keep a relative standard error
of about ``1/sqrt(2**lg_entries)`` beyond, in bounded memory per group.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 4096 entries: exact up to 4096 distinct values, about 1.6% error beyond.
LG_ENTRIES = 12


def approx_distinct(c: Column, lg_entries: int = LG_ENTRIES) -> Column:
    """Estimated number of distinct non-NULL values of a column (aggregate expression).

    The sketch takes a 64-bit hash of each value, since it would skip empty strings.
    """
    return F.theta_sketch_estimate(F.theta_sketch_agg(F.when(c.isNotNull(), F.xxhash64(c)), lg_entries)).cast("double")


def top_counts(df: DataFrame, key: Column, k: int) -> DataFrame:
    """The k most frequent non-NULL keys; every row counts, combined in each task before the shuffle."""
    counts = df.select(key.alias("key")).where(F.col("key").isNotNull()).groupBy("key").count()
    return counts.select("key", F.col("count").cast("double").alias("count_estimate")).orderBy(
        F.col("count_estimate").desc(), F.col("key")
    ).limit(k)


def hash_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row with probability ``fraction``, decided by a seeded hash of the row.

    The choice depends only on the row's values and the seed, never on
    partitioning or file order, so a rerun returns the same rows.  Identical
    rows are counted first and each copy draws under its own number.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    threshold = int(math.floor(fraction * (1 << 53)))
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    numbered = copies.select(*df.columns, F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy"))
    # xxhash64 of the seed, every column and the copy number; the low 53 bits are a uniform draw.
    draw = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns], F.col("_copy")).bitwiseAND(F.lit((1 << 53) - 1))
    return numbered.where(draw < F.lit(threshold)).drop("_copy")
