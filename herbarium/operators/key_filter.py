"""A Bloom filter over row keys, so that rows without a listed key stay out of a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 1 << 27  # at most 16 MB when sent to the tasks, however large the input


def key_cells(*key: str) -> Column:
    """The two cells of the filter that a key sets."""
    return F.array(*[F.pmod(F.xxhash64(*key, F.lit(seed)), F.lit(FILTER_BITS)) + 1 for seed in (1, 2)])


def bitmaps(cells: DataFrame) -> DataFrame:
    """The filter with the given cells (column ``cell``) set: one row per 32,768 cells."""
    return cells.groupBy(F.bitmap_bucket_number("cell").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("bits")
    )


def maybe_listed(rows: DataFrame, key: list[str], filled: DataFrame, flag: str) -> DataFrame:
    """Add ``flag``: whether both cells of the row's key are set.

    The filter goes to every task, which FILTER_BITS bounds; no row is shuffled.
    """
    columns, hits = rows.columns, []
    for k in range(2):
        cell = key_cells(*key)[k]
        bucket, bits = f"{flag}_bucket{k}", f"{flag}_bits{k}"
        side = filled.select(F.col("bucket").alias(bucket), F.col("bits").alias(bits))
        rows = rows.join(F.broadcast(side), F.bitmap_bucket_number(cell) == F.col(bucket), "left")
        at = F.bitmap_bit_position(cell).cast("int")
        byte = F.conv(F.hex(F.substring(bits, F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        hits.append(F.getbit(byte, at % 8) == 1)
    return rows.select(*columns, F.coalesce(hits[0] & hits[1], F.lit(False)).alias(flag))
