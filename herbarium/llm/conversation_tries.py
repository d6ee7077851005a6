"""Prefix tree of conversations, from double-array tries built per shard.

Conversations that begin with the same turns share nodes of one tree.  Equal conversations
are merged first.  Then the tree is cut: the root and every *crowded* prefix, one with more
than ``shard_size`` different continuations, form a small upper tree, and what hangs below
it is dealt to shards by prefix, so no shard grows with the most common beginning.

Each shard packs its part into a double-array trie over dense turn ids: the child of node s
by turn c stands at BASE[s] + c, and CHECK there names s.  Walking all conversations through
the two arrays gives the nodes' figures.  What shards add to the upper tree is summed by
node on the cluster.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from herbarium.session import materialize

NO_TURNS = b""  # the root's key
ID_RANGE = 10000  # conversations listed together when the members of a node are digested
_FREE, _ROOT = -1, -2
_NOBODY = np.iinfo(np.int64).max

SEQUENCES = "key binary, first_conv long, n long, ends string, ids array<binary>, words array<long>, prefixes array<binary>"
NODES = (
    "conv_id long, depth long, parent_conv_id long, parent binary, n_convs long, n_children long, n_leaves long, "
    "saved_tokens long, ends_sha256 string, path array<binary>, words array<long>"
)


def turn_sequences(table: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, and ids and words (lengths) of its turns in order.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.  Turns
    come in order of ``turn``, NULL first, then role, then text.  A NULL role or text is
    empty, repeated rows are repeated turns, and rows without conv_id are left out.  A turn's id is a
    128-bit digest of role and text, so texts are not moved.  One row holds a conversation.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = table.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").isNotNull().alias("numbered"),
        F.coalesce("turn", F.lit(0)).alias("turn"),
        F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("id"),
        role.alias("role"),
        text.alias("text"),
    )
    slot = ["conv_id", "numbered", "turn"]
    # Only where one number stands for different turns do role and text decide.
    tied = turns.groupBy(*slot).agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a <> b").select(*slot)
    by_text = Window.partitionBy(*slot).orderBy("role", "text")
    ranks = turns.join(tied, slot).distinct().select(*slot, "id", F.row_number().over(by_text).alias("rank"))
    counted = turns.select(*slot, "id", F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    placed = counted.join(ranks, [*slot, "id"], "left")
    in_order = F.sort_array(F.collect_list(F.struct("numbered", "turn", F.coalesce("rank", F.lit(0)).alias("rank"), "id", "words")))
    return placed.groupBy("conv_id").agg(in_order.alias("turns")).select("conv_id", F.col("turns.id").alias("ids"), F.col("turns.words").alias("words"))


def _chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add a key for each beginning of a conversation, made from the key before and the next turn."""
    for batch in batches:
        prefixes = []
        for ids in batch.column("ids").to_pylist():
            last, keys = NO_TURNS, []
            for turn in ids:
                last = hashlib.blake2b(last + turn, digest_size=16).digest()
                keys.append(last)
            prefixes.append(keys)
        keys = pa.array([p[-1] if p else NO_TURNS for p in prefixes], pa.binary())
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, keys, pa.array(prefixes, pa.list_(pa.binary()))], names=[*batch.schema.names, "key", "prefixes"]
        )


def _digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge neighbouring rows of one key; their member lists, in order, run through one digest."""
    names = ["key", "first_conv", "n", "ends", "ids", "words", "prefixes"]
    types = [pa.binary(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.binary()), pa.list_(pa.int64()), pa.list_(pa.binary())]
    current, digest = None, None

    def close() -> list:
        current["ends"] = digest.hexdigest()
        return [current]

    for batch in batches:
        done = []
        for row in batch.to_pylist():
            listed = ",".join(map(str, row["members"]))
            if current is not None and current["key"] == row["key"]:
                digest.update(b"," + listed.encode())
                current["n"] += len(row["members"])
                continue
            if current is not None:
                done += close()
            digest = hashlib.sha256(listed.encode())
            current = {**row, "first_conv": row["members"][0], "n": len(row["members"])}
        yield pa.RecordBatch.from_arrays([pa.array([r[c] for r in done], t) for c, t in zip(names, types)], names=names)
    if current is not None:
        yield pa.RecordBatch.from_arrays([pa.array([r[c] for r in close()], t) for c, t in zip(names, types)], names=names)


def _distinct_sequences(conversations: DataFrame) -> DataFrame:
    """One row per different conversation, with the number, smallest id and digest of its members.

    Members are first listed by ranges of ids, so that copies of one conversation, however
    many, reach the digest as few rows.
    """
    source = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), "ids", "words")
    chained = source.mapInArrow(_chained, "conv_id long, ids array<binary>, words array<long>, key binary, prefixes array<binary>")
    ranges = (
        chained.groupBy("key", F.floor(F.col("conv_id") / ID_RANGE).alias("range"))
        .agg(
            F.sort_array(F.collect_set("conv_id")).alias("members"),
            *[F.any_value(c).alias(c) for c in ("ids", "words", "prefixes")],
        )
        .repartition("key")
        .sortWithinPartitions("key", "range")
    )
    return materialize(ranges.select("key", "members", "ids", "words", "prefixes").mapInArrow(_digested, SEQUENCES))


class DoubleArray:
    """BASE and CHECK over dense turn ids; ``roots`` nodes exist from the start."""

    def __init__(self, roots: int):
        self.base = np.zeros(2 * roots + 64, np.int64)
        self.check = np.full(2 * roots + 64, _FREE, np.int64)
        self.check[:roots] = _ROOT
        self.next_free = roots
        self.end = roots  # all places from here on are free

    def _first_place(self, turns: np.ndarray) -> int:
        """Where the first child can stand so that all find a free place; after some tries, behind everything."""
        at, tries = self.next_free, 0
        while at < self.end and tries < 64:
            if self.check[at] == _FREE:
                places = at - turns[0] + turns
                if (self.check[places[places < self.end]] == _FREE).all():
                    return at
                tries += 1
            at += 1
        return self.end

    def add_children(self, node: int, turns: np.ndarray) -> np.ndarray:
        """Give a node its children by these (rising) turns: choose its base and take their places."""
        at = self._first_place(turns)
        places = at - turns[0] + turns
        while places[-1] >= len(self.check):
            self.base = np.concatenate([self.base, np.zeros(len(self.base), np.int64)])
            self.check = np.concatenate([self.check, np.full(len(self.check), _FREE, np.int64)])
        self.base[node] = at - turns[0]
        self.check[places] = node
        self.end = max(self.end, int(places[-1]) + 1)
        while self.next_free < self.end and self.check[self.next_free] != _FREE:
            self.next_free += 1
        return places

    def step(self, nodes: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """The children that these nodes have by these turns."""
        places = self.base[nodes] + turns
        if not (self.check[places] == nodes).all():
            raise KeyError("a conversation left the trie")
        return places


def _shard_nodes(shard: pa.Table) -> pa.Table:
    """All nodes of one shard, then one row for each node of the upper tree that it hangs below."""
    shard = shard.combine_chunks()
    skipped = shard["skipped"].to_numpy()
    lists = shard["ids"].chunk(0)
    lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    starts = np.concatenate([[0], np.cumsum(lengths)])[:-1]
    depth_of = np.arange(lengths.sum()) - np.repeat(starts, lengths)
    by_level = np.argsort(depth_of, kind="stable")  # children of one node get neighbouring turn ids
    turn = np.empty(len(by_level), np.int64)
    turn[by_level] = lists.flatten().take(pa.array(by_level)).dictionary_encode().indices.to_numpy()
    words = shard["words"].chunk(0).flatten().to_numpy(zero_copy_only=False)

    # Each shard can hang below several upper nodes; these are the trie's roots.
    parents = pa.array([p[k - 1] if k else NO_TURNS for p, k in zip(shard["prefixes"].to_pylist(), skipped)], pa.binary())
    parents = parents.dictionary_encode()
    roots = len(parents.dictionary)
    root_of = parents.indices.to_numpy()
    trie = DoubleArray(roots)

    node, depth = root_of.astype(np.int64), skipped.copy()
    active = np.arange(len(shard))
    levels = []
    while len(active):
        at = starts[active] + depth[active]
        pairs = np.unique(np.stack([node[active], turn[at]], axis=1), axis=0)
        owners, first = np.unique(pairs[:, 0], return_index=True)
        for owner, turns in zip(owners, np.split(pairs[:, 1], first[1:])):
            trie.add_children(owner, turns)
        node[active] = trie.step(node[active], turn[at])
        levels.append((active, node[active], at))
        depth[active] += 1
        active = active[depth[active] < lengths[active]]

    size = trie.end
    n_convs, children, leaves, saved, last_words, level = (np.zeros(size, np.int64) for _ in range(6))
    first_conv = np.full(size, _NOBODY)
    n, conv = shard["n"].to_numpy(), shard["first_conv"].to_numpy()
    steps = [(np.arange(len(shard)), root_of.astype(np.int64), None), *levels]
    for members, nodes, at in steps:
        np.add.at(n_convs, nodes, n[members])
        np.minimum.at(first_conv, nodes, conv[members])
        if at is not None:
            last_words[nodes] = words[at]
            level[nodes] = depth_of[at] + 1
    for _, nodes, _ in reversed(levels):
        nodes = np.unique(nodes)
        leaves[nodes] += children[nodes] == 0
        saved[nodes] += (n_convs[nodes] - 1) * last_words[nodes]
        above = trie.check[nodes]
        np.add.at(children, above, 1)
        np.add.at(leaves, above, leaves[nodes])
        np.add.at(saved, above, saved[nodes])

    ends = np.full(size, hashlib.sha256().hexdigest(), object)
    ends[node] = np.array(shard["ends"].to_pylist(), object)
    found = np.concatenate([np.arange(roots), *(np.unique(nodes) for _, nodes, _ in levels)])
    is_root = found < roots
    above = np.where(is_root, 0, trie.check[found])
    below_root = ~is_root & (above < roots)
    keys = parents.dictionary.to_pylist()
    sample = np.zeros(roots, np.int64)
    sample[root_of] = np.arange(len(shard))  # any member shows the way to its upper node
    path = [shard["prefixes"][k].as_py()[: skipped[k]] for k in sample]
    path_words = [shard["words"][k].as_py()[: skipped[k]] for k in sample]
    count = len(found) - roots
    return pa.table(
        {
            "conv_id": first_conv[found],
            "depth": np.where(is_root, [*(len(p) for p in path), *[0] * count], level[found]),
            "parent_conv_id": pa.array(first_conv[above], mask=is_root | below_root),
            "parent": pa.array([keys[a] if b else None for a, b in zip(above, below_root)], pa.binary()),
            "n_convs": n_convs[found],
            "n_children": children[found],
            "n_leaves": leaves[found],
            "saved_tokens": saved[found],
            "ends_sha256": pa.array([None] * roots + ends[found[roots:]].tolist(), pa.string()),
            "path": pa.array([*path, *[None] * count], pa.list_(pa.binary())),
            "words": pa.array([*path_words, *[None] * count], pa.list_(pa.int64())),
        }
    )


def _upper_nodes(parts: DataFrame) -> DataFrame:
    """Merge what shards and ended conversations say about the upper tree's nodes.

    Every part counts for its node and all nodes above.  What needs a node's totals first,
    the tokens it saves and whether it is a leaf, is passed upwards the same way afterwards.
    """

    def key(depth: Column) -> Column:
        return F.when(depth <= 0, F.lit(NO_TURNS)).otherwise(F.get("path", depth - 1))

    here, own = F.col("depth"), F.col("depth") == F.size("path")
    every_depth = F.explode(F.sequence(F.lit(0), F.size("path"))).alias("depth")
    nodes = materialize(
        parts.drop("depth")
        .select("*", every_depth)
        .groupBy(key(here).alias("node"), "depth")
        .agg(
            F.min("conv_id").alias("conv_id"),
            F.sum("n_convs").alias("n_convs"),
            F.sum(F.when(own, F.col("n_children")).otherwise(0)).alias("n_children"),
            F.sum("n_leaves").alias("n_leaves"),
            F.sum("saved_tokens").alias("saved_tokens"),
            F.max(F.when(own, F.col("ends_sha256"))).alias("ends_sha256"),
            F.any_value(F.slice("path", F.lit(1), here)).alias("path"),
            F.any_value(F.coalesce(F.get("words", here - 1), F.lit(0))).alias("last_words"),
        )
        .withColumn("above", F.when(here > 0, key(here - 1)))
    )
    upper_children = nodes.where("depth > 0").groupBy(F.col("above").alias("node")).agg(F.count("*").alias("more_children"))
    counted = nodes.join(upper_children, "node", "left").withColumn(
        "n_children", F.col("n_children") + F.coalesce("more_children", F.lit(0))
    )
    passed_up = (
        counted.select(
            (F.col("n_children") == 0).cast("long").alias("leaf"),
            ((F.col("n_convs") - 1) * F.col("last_words")).alias("saved"),
            "path",
            every_depth,
        )
        .groupBy(key(here).alias("node"))
        .agg(F.sum("leaf").alias("more_leaves"), F.sum("saved").alias("more_saved"))
    )
    parents = nodes.select(F.col("node").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    return (
        counted.join(passed_up, "node")
        .join(parents, "above", "left")
        .select(
            "node",
            "conv_id",
            F.col("depth").cast("long").alias("depth"),
            "parent_conv_id",
            "n_convs",
            "n_children",
            (F.col("n_leaves") + F.col("more_leaves")).alias("n_leaves"),
            (F.col("saved_tokens") + F.col("more_saved")).alias("saved_tokens"),
            F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"),
        )
    )


def prefix_tree(conversations: DataFrame, shard_size: int = 5000) -> DataFrame:
    """One row for each different beginning of a conversation, the empty one included.

    Takes ``conv_id`` with the ``ids`` and ``words`` of the turns, as from
    :func:`turn_sequences`; a conversation without turns belongs to the root alone.  Returns
    conv_id (the smallest member), depth, parent_conv_id (the parent's conv_id), n_convs,
    n_children, n_leaves (in the subtree), saved_tokens (words not stored again, in the
    subtree) and ends_sha256 (digest of the members that end here).  No conversations, no rows.
    """
    sequences = _distinct_sequences(conversations)
    beginnings = sequences.select("key", F.posexplode("prefixes").alias("position", "prefix"))
    crowded = materialize(beginnings.groupBy("prefix").agg(F.count("*").alias("n")).where(F.col("n") > shard_size).select("prefix"))
    skipped = beginnings.join(crowded, "prefix").groupBy("key").agg((F.max("position") + 1).alias("crowded"))
    cut = sequences.join(skipped, "key", "left").withColumn("skipped", F.coalesce(F.col("crowded").cast("long"), F.lit(0).cast("long")))
    below = F.size("prefixes") > F.col("skipped")

    shards = -(-sequences.count() // shard_size)
    shard = F.pmod(F.xxhash64(F.get("prefixes", F.col("skipped").cast("int"))), F.lit(max(shards, 1)))
    columns = ["skipped", "first_conv", "n", "ends", "ids", "words", "prefixes"]
    built = materialize(cut.where(below).select(shard.alias("shard"), *columns).groupBy("shard").applyInArrow(_shard_nodes, NODES))
    ended = cut.where(~below).select(
        F.col("first_conv").alias("conv_id"),
        F.col("n").alias("n_convs"),
        *[F.lit(0).cast("long").alias(c) for c in ("n_children", "n_leaves", "saved_tokens")],
        F.col("ends").alias("ends_sha256"),
        F.col("prefixes").alias("path"),
        "words",
    )
    result = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    parts = built.where("path IS NOT NULL").select(*ended.columns).unionByName(ended)
    upper = materialize(_upper_nodes(parts))
    parents = upper.select(F.col("node").alias("parent"), F.col("conv_id").alias("upper_conv_id"))
    lower = built.where("path IS NULL").join(parents, "parent", "left")
    return lower.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "upper_conv_id")).select(*result).unionByName(upper.select(*result))
