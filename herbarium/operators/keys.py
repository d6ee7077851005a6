"""Generated keys: dense numbering after a stored high-water mark.

A global ``row_number()`` would pull every row through one task.  Instead each
row keeps the partition it already lives in, partitions are sorted by the
natural key, each row records its position, and the numbered frame is
written once to the shared checkpoint folder so that positions cannot change
on recomputation.  The row counts, one per partition and group, become a small
table of offsets that is joined back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from herbarium.session import materialize


def high_water(df: DataFrame, key: str) -> int:
    """Largest stored value of a generated key, 0 for an empty table."""
    value = df.agg(F.max(key)).first()[0]
    return int(value) if value is not None else 0


def assign_keys(
    df: DataFrame, order: Sequence[str | Column], key: str, start: int, group: str | None = None
) -> DataFrame:
    """Add ``key`` numbering the rows start+1 .. start+n, each id used once.

    With ``group`` (an integer column such as an import batch), every id of a
    smaller group is lower than every id of a larger one, as if the groups
    were numbered one after another.  Within a partition ids follow
    ``order``.  The result is written once to the checkpoint folder, so the
    ids it holds are fixed for every later action on it.
    """
    lead = [F.col(group)] if group else []
    positioned = materialize(
        df.sortWithinPartitions(*lead, *order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    cell = F.struct((F.col(group) if group else F.lit(0)).cast("bigint").alias("group"), F.col("_part").alias("part"))
    counts = positioned.groupBy(cell.alias("_cell")).agg(F.count(F.lit(1)).alias("n"), F.min("_pos").alias("first"))
    # Rows of one cell hold consecutive positions from ``first``.  Cells are summed within their
    # group, and groups through one array that has an entry for each.
    cells = counts.select("_cell", "_cell.*", "n", "first")
    sizes = cells.groupBy("group").agg(F.sum("n").alias("n")).agg(F.sort_array(F.collect_list(F.struct("group", "n"))).alias("sizes"))
    earlier = F.aggregate(F.slice("sizes", F.lit(1), F.col("at")), F.lit(0).cast("bigint"), lambda total, size: total + size["n"])
    groups = sizes.select("sizes", F.posexplode("sizes").alias("at", "size")).select("size.group", earlier.alias("before_group"))
    within = F.sum("n").over(Window.partitionBy("group").orderBy("part")) - F.col("n")
    offsets = (
        cells.withColumn("within", within)
        .join(groups, "group")
        .select("_cell", (F.col("before_group") + F.col("within") + F.lit(start) - F.col("first")).alias("_offset"))
    )
    return (
        positioned.withColumn("_cell", cell)
        .join(offsets, "_cell")
        .withColumn(key, (F.col("_offset") + F.col("_pos") + 1).cast("bigint"))
        .drop("_cell", "_offset", "_part", "_pos")
    )
