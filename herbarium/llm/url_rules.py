"""Allow and block lists for page addresses, applied as a sort-merge range join.

The labels of a host are reversed ("www.example.com" becomes "com.example.www."), so
all hosts below a rule's host share its key as a prefix and form one interval of the
sorted keys.  Addresses are dealt out by key range, every rule goes to the ranges its
interval touches, and each range is read once in key order with a stack of the
rules whose intervals are open.  Neither side is broadcast and a host that holds much of the
table is spread over several ranges by its paths.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herbarium.session import materialize

LAST = "\U0010ffff"  # sorts after every key that continues a prefix


def url_host(url: Column) -> Column:
    """What stands after the first "://" up to "/", "?", "#" or the end, A-Z lower-cased; empty without "://"."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to "?", "#" or the end; empty without "://"."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def reversed_host(host: Column) -> Column:
    """The host's labels from the top down, each closed by a dot."""
    return F.when(host == "", F.lit("")).otherwise(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit(".")))


def _range_starts(keys: DataFrame) -> list[str]:
    """The first key of every range of a range-partitioned copy: one string per partition."""
    parts = keys.sparkSession.conf.get("spark.sql.shuffle.partitions")
    dealt = keys.repartitionByRange(int(parts), "key").select("key", F.spark_partition_id().alias("part"))
    return sorted(row.start for row in dealt.groupBy("part").agg(F.min("key").alias("start")).collect())


def _sweep(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Walk ranges in key order, keeping the open rules; answer each address with the longest that fits."""
    current, stack = None, []  # stack entries: host prefix, {path: (text, verdict)}, path lengths
    for batch in rows:
        ids, found, verdicts = [], [], []
        columns = (batch.column(c).to_pylist() for c in ("part", "key", "row", "path", "rule", "verdict"))
        for part, key, row, path, rule, verdict in zip(*columns, strict=True):
            if part != current:
                current, stack = part, []
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if row is None:
                if not stack or stack[-1][0] != key:
                    stack.append((key, {}, []))
                stack[-1][1].setdefault(path, (rule, verdict))
                if len(path) not in stack[-1][2]:
                    stack[-1][2].append(len(path))
                continue
            best = (-1, None, None)
            for _, paths, sizes in stack:
                for size in sizes:
                    if size <= len(path) and (hit := paths.get(path[:size])):
                        best = max(best, (len(hit[0]), *hit))
            ids.append(row)
            found.append(best[1])
            verdicts.append(best[2])
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(found, pa.string()), pa.array(verdicts, pa.string())],
            names=["row", "rule", "verdict"],
        )


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """One row per page: page_id, host, path, rule and verdict.

    Reads ``page_id`` and ``url`` of ``pages`` and ``host``, ``path``, ``verdict`` of
    ``rules``.  A rule fits its host and every host below it when the address' path starts
    with the rule's path; the longest rule (host and path together) wins, and between
    equally long ones the last in alphabetical order.  Without a fitting rule ``rule`` is NULL and the
    verdict is ``default``.  A NULL address, or one without "://", has an empty host and path.
    Rules with a NULL host, path or verdict are ignored; for repeated rules the first verdict
    in alphabetical order ("allow" before "block") holds.
    """
    seen = materialize(
        pages.select(
            "page_id",
            url_host(F.col("url")).alias("host"),
            url_path(F.col("url")).alias("path"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    keyed = seen.select(reversed_host(F.col("host")).alias("host_key"), "path", "row")
    # The path and the row follow the host, so one large host still spans several ranges.
    keyed = keyed.withColumn("key", F.concat("host_key", F.lit(" "), "path", F.lit(" "), F.col("row").cast("string")))
    starts = _range_starts(keyed.select("key"))

    def part_of(keys: pa.Array) -> list[int]:
        return [max(0, bisect_right(starts, key) - 1) for key in keys.to_pylist()]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(part_of(batch.column("key")), pa.int32()), *batch.columns], names=["part", *batch.schema.names])

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_pylist()
            firsts = part_of(batch.column("key"))
            lasts = [max(0, bisect_left(starts, key + LAST) - 1) for key in keys]
            at = [k for k, (a, b) in enumerate(zip(firsts, lasts, strict=True)) for _ in range(a, b + 1)]
            parts = [p for a, b in zip(firsts, lasts, strict=True) for p in range(a, b + 1)]
            rows = batch.take(pa.array(at, pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), *rows.columns], names=["part", *batch.schema.names])

    addresses = keyed.select("key", "row", "path").mapInArrow(place, "part int, key string, row long, path string")
    listed = rules.where("host IS NOT NULL AND path IS NOT NULL AND verdict IS NOT NULL").select(
        reversed_host(F.lower("host")).alias("key"), "path", F.concat("host", "path").alias("rule"), "verdict"
    )
    intervals = listed.mapInArrow(spread, "part int, key string, path string, rule string, verdict string")
    together = addresses.unionByName(intervals, allowMissingColumns=True)
    swept = (
        together.repartition("part")
        .sortWithinPartitions("part", "key", F.col("row").isNotNull(), "path", "verdict")
        .mapInArrow(_sweep, "row long, rule string, verdict string")
    )
    return seen.join(swept, "row", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict")
    )
