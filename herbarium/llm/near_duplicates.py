"""Near-duplicate groups from circulant MinHash signatures with exact verification.

Two permutations generate the whole signature: the first scatters the shingles, the
second is applied after a circular shift, once for each coordinate.  Coordinates are
banded; documents that share a band are candidates, and every link is confirmed on
the full shingle sets.

Documents with equal shingle sets are reduced to one representative first.  Within a
band, members are compared with its centre, the one that shares most bands with others.
Members still apart after those links are followed are described by the shingles in
which they differ from the centre: two of them can only be similar when enough of these
differences agree.  That bound is exact, so no link is lost, and large groups of near
copies do not turn into all their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herbarium.llm.words import hashed_words, mix, shingles
from herbarium.operators.components import connected_components
from herbarium.session import materialize

BANDS, ROWS = 32, 4  # a pair at similarity 0.8 misses every band once in twenty million


def _signature(items: np.ndarray) -> np.ndarray:
    """All coordinates of the set: smallest value of the shifted second permutation."""
    first = (items >> np.uint64(32)).astype(np.uint32)
    out = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    shifts = np.arange(BANDS * ROWS, dtype=np.uint32)[:, None]
    for low in range(0, len(first), 1024):
        x = first[None, low : low + 1024] + shifts
        x ^= x >> np.uint32(16)
        x *= np.uint32(0x7FEB352D)
        x ^= x >> np.uint32(15)
        x *= np.uint32(0x846CA68B)
        x ^= x >> np.uint32(16)
        np.minimum(out, x.min(axis=1), out=out)
    return out


def signatures(docs: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id, n_shingles, a 128-bit key of the shingle set, and one hash per band."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        band_no = np.arange(BANDS, dtype=np.uint64)
        for batch in batches:
            sizes = np.zeros(len(batch), np.int64)
            keys = np.zeros((len(batch), 2), np.uint64)
            bands = np.zeros((len(batch), BANDS), np.uint64)
            for part in hashed_words(batch.column("text")):
                for k in range(len(part.bounds) - 1):
                    items = np.unique(shingles(part.hashes[part.bounds[k] : part.bounds[k + 1]], shingle_words))
                    if len(items):
                        row = part.first + k
                        sizes[row] = len(items)
                        keys[row] = items.sum(dtype=np.uint64), mix(items ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64)
                        joined = band_no
                        for column in _signature(items).reshape(BANDS, ROWS).T:
                            joined = mix(joined * np.uint64(0x9FB21C651E98DF25) + column)
                        bands[row] = joined
            lists = pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), bands.view(np.int64).ravel())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes), *(pa.array(x) for x in keys.view(np.int64).T.copy()), lists],
                names=["doc_id", "n_shingles", "key_a", "key_b", "bands"],
            )

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_shingles long, key_a long, key_b long, bands array<long>"
    return docs.select("doc_id", "text").mapInArrow(sign, schema)


def _with_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) with both texts as text_a and text_b.

    Pairs are narrow but slow to compare, so the last join keeps all its partitions.
    """
    partitions = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    half = pairs.select("a", "b").join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
    return half.repartition(partitions, "b").join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")


def _sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """The sorted shingle set of every text; equal texts share one."""
    coded = texts.dictionary_encode()
    sets = []
    for part in hashed_words(coded.dictionary):
        for k in range(len(part.bounds) - 1):
            sets.append(np.unique(shingles(part.hashes[part.bounds[k] : part.bounds[k + 1]], shingle_words)))
    return [sets[k] for k in coded.indices.to_numpy()]


def _confirmed(pairs: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(*(_sets(batch.column(c), shingle_words) for c in ("text_a", "text_b")), strict=True):
                shared = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return _with_texts(pairs, texts).select("a", "b", "text_a", "text_b").mapInArrow(compare, pairs.select("a", "b").schema)


def _differences(pairs: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """How each member b differs from its centre a: a, b, far, slack, n_differences and differences.

    Let D(x) be the shingles that only one of x and the centre has.  Members x and y are
    similar exactly when D(x) and D(y) share at least (slack(x) + slack(y)) / (2 * (100 +
    percent)) shingles.  ``far`` members are not similar to the centre itself.  ``differences`` lists the first part of D(x), in an order common to
    all members of the centre, that meets the list of every similar member which is not
    linked through the centre already.
    """

    def differ(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            far, slacks, counts, lists = [], [], [], []
            for centre, own in zip(*(_sets(batch.column(c), shingle_words) for c in ("text_a", "text_b")), strict=True):
                # Shingles that the centre lacks come first: few other members have the same.
                found = np.concatenate([np.setdiff1d(own, centre, assume_unique=True), np.setdiff1d(centre, own, assume_unique=True)])
                slack = (100 + percent) * len(found) - (100 - percent) * len(own)
                most = (100 - percent) * len(centre)  # up to this slack a member is similar to the centre
                far.append(slack > most)
                partner = -most if far[-1] else most  # the least slack of a member in another group
                needed = max(1, -(-(slack + partner) // (2 * (100 + percent))))
                slacks.append(slack)
                counts.append(len(found))
                lists.append(found[: max(0, len(found) - needed + 1)].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [*batch.select(["a", "b"]).columns, pa.array(far, pa.bool_()), pa.array(slacks, pa.int64()), pa.array(counts, pa.int64()), pa.array(lists, pa.list_(pa.int64()))],
                names=["a", "b", "far", "slack", "n_differences", "differences"],
            )

    kind = pairs.schema["a"].dataType.simpleString()
    schema = f"a {kind}, b {kind}, far boolean, slack long, n_differences long, differences array<long>"
    return _with_texts(pairs, texts).select("a", "b", "text_a", "text_b").mapInArrow(differ, schema)


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    Reads ``doc_id`` and ``text``.  Words are runs of non-whitespace, A-Z lower-cased; a
    text shorter than a shingle is one shingle, and a text without words (or NULL) is
    linked with nothing.  Documents link when their sets' Jaccard similarity is at least
    ``percent`` hundredths; component_id is the smallest doc_id reachable through links,
    and only that document is kept.  Repeated ids get one answer per row; rows with a
    NULL id are their own component and are kept.
    """
    signed = materialize(signatures(docs, shingle_words))
    known = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = materialize(known.groupBy("key_a", "key_b").agg(F.min("doc_id").alias("id")))
    # A band's hash already holds its number.
    members = materialize(
        known.join(classes.withColumnRenamed("id", "doc_id"), ["key_a", "key_b", "doc_id"], "left_semi")
        .select(F.col("doc_id").alias("id"), "n_shingles", F.explode("bands").alias("band"))
        .distinct()
    )
    sizes = members.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    crowded = members.join(sizes, "band")
    # The original of a group shares more bands than its altered copies do, so most copies link to it at once.
    standing = crowded.groupBy("id").agg(F.sum("size").alias("neighbours"))
    crowded = materialize(crowded.join(standing, "id").select("band", "id", "n_shingles", "neighbours"))
    centres = crowded.groupBy("band").agg(F.min(F.struct((-F.col("neighbours")).alias("order"), "id", "n_shingles")).alias("centre"))
    shared = materialize(crowded.drop("neighbours").join(centres, "band"))
    fits = f"100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)"
    pairs = (
        shared.select(F.col("centre.id").alias("a"), F.col("id").alias("b"), F.col("centre.n_shingles").alias("n_a"), F.col("n_shingles").alias("n_b"))
        .where(f"a <> b AND {fits}")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )
    wanted = shared.select(F.col("id")).distinct()
    texts = materialize(
        docs.select(F.col("doc_id").alias("id"), "text").join(wanted, "id", "left_semi").groupBy("id").agg(F.min("text").alias("text"))
    )
    links = materialize(_confirmed(pairs, texts, shingle_words, percent))
    groups = connected_components(links, "a", "b")

    # Members of one band that are still apart are compared when their differences from its centre agree enough.
    placed = shared.join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "band", "centre", "id", "n_shingles", F.coalesce("component", "id").alias("component")
    )
    mixed = placed.groupBy("band").agg((F.min("component") < F.max("component")).alias("mixed")).where("mixed").select("band")
    apart = materialize(
        placed.join(mixed, "band").select(F.col("centre.id").alias("a"), F.col("id").alias("b"), "n_shingles", "component").distinct()
    )
    listed = materialize(
        _differences(apart.select("a", "b"), texts, shingle_words, percent)
        .join(apart, ["a", "b"])
        .select("a", "b", "n_shingles", "component", "far", "slack", "n_differences", F.posexplode("differences").alias("place", "difference"))
        .withColumn("left", F.col("n_differences") - F.col("place"))
        .drop("n_differences", "place")
    )
    # Two members that are both similar to the centre are in one group already, so one side is a far one.
    x, y = (
        rows.select(
            F.col("a").alias("centre"), "difference", F.col("b").alias(side), F.col("n_shingles").alias(f"n_{side}"),
            F.col("component").alias(f"c_{side}"), F.col("far").alias(f"far_{side}"), F.col("slack").alias(f"slack_{side}"), F.col("left").alias(f"left_{side}"),
        )
        for side, rows in (("a", listed.where("far")), ("b", listed))
    )
    enough = f"2 * (100 + {percent}) * least(left_a, left_b) >= slack_a + slack_b"
    rest = x.join(y, ["centre", "difference"]).where(f"(a < b OR NOT far_b) AND c_a <> c_b AND {fits} AND {enough}")
    rest = rest.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    more = materialize(_confirmed(rest.join(pairs, ["a", "b"], "left_anti"), texts, shingle_words, percent))
    if not more.isEmpty():
        groups = connected_components(links.unionByName(more), "a", "b")

    answer = classes.join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "key_a", "key_b", F.coalesce("component", "id").alias("component_id")
    )
    return signed.join(answer, ["key_a", "key_b"], "left").select(
        "doc_id",
        "n_shingles",
        F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near copies, all columns kept, by the rules of near_duplicates.

    Rows that share a doc_id stay when one of them is kept.
    """
    gone = near_duplicates(docs, shingle_words, percent).groupBy("doc_id").agg(F.max("kept").alias("kept")).where("NOT kept")
    return docs.join(gone.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)
