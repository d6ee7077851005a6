"""Removal of long byte strings that an earlier document already has.

A byte goes when some string of ``width`` bytes over it also starts in a document with a
smaller id, that is, when the longest previous factor of a suffix reaches ``width``.  Only
suffixes that agree in their first ``width`` bytes matter for that, so suffixes are dealt
out by content: the key of a string of ``width`` bytes is its smallest hashed sub-string,
and neighbouring strings with the same key travel as one piece of text.

1. Texts are packed into blocks of a few megabytes, written once.  Each block removes what
   its own documents repeat, so a passage that a third of the corpus shares goes on about
   once a block.
2. Blocks ask, by key alone, which of their keys occur elsewhere.  Equal strings have equal
   keys, so text with a key of its own stays where it is.
3. The other pieces go to the bucket of their key.  Keys with more text than a bucket should
   hold have their strings dealt out one by one, by all their ``width`` bytes.
4. A task puts the suffixes of one bucket in order.  The previous and the next suffix of a
   smaller document tell how long the longest earlier match is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herbarium.llm.words import mix, polynomial_sums, text_buffers
from herbarium.session import materialize

SEED_BYTES = 16
SLICE_BYTES = 4 << 20
BUCKET_BYTES = 4 << 20
KEYED_BYTES = 8 << 20  # text whose keys are compared at once
COMPARED_BYTES = 1 << 20


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values, by doubling."""
    out, reach = values, 1
    while 2 * reach <= width:
        out, reach = np.minimum(out[:-reach], out[reach:]), 2 * reach
    rest = width - reach
    return np.minimum(out[: len(out) - rest], out[rest:]) if rest else out


def _spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the ranges, one range after the other."""
    shift = np.repeat(starts - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths)
    return shift + np.arange(len(shift))


def _pieces(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Start, end, text number, bucket key and fingerprint of every piece of the texts."""
    none = (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    if len(data) < width:
        return none
    total, down = polynomial_sums(data)
    seeds = mix((total[SEED_BYTES:] - total[:-SEED_BYTES]) * down[: len(data) - SEED_BYTES + 1])
    least = _smallest(seeds, width - SEED_BYTES + 1)
    first = np.repeat(True, len(least))
    first[1:] = least[1:] != least[:-1]
    valid = np.zeros(len(least) + 1, np.int64)
    sizes = np.diff(offsets)
    at = offsets[:-1][sizes >= width]
    np.add.at(valid, at, 1)
    np.add.at(valid, at + sizes[sizes >= width] - width + 1, -1)
    valid = np.cumsum(valid[:-1]) > 0
    first[at] = True
    first[1:] |= valid[1:] & ~valid[:-1]
    last = np.append(first[1:] | ~valid[1:], True)
    starts, ends = np.flatnonzero(first & valid), np.flatnonzero(last & valid) + width
    if not len(starts):
        return none
    prints = mix((total[ends] - total[starts]) * down[starts]) ^ mix((ends - starts).astype(np.uint64))
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1, least[starts], prints


def _same_bytes(data: np.ndarray, a: np.ndarray, b: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Whether the strings at ``a`` equal those at ``b``, about a megabyte at a time."""
    equal = np.zeros(len(a), bool)
    ends = np.cumsum(lengths)
    low = 0
    while low < len(a):
        high = max(low + 1, int(np.searchsorted(ends, ends[low] - lengths[low] + COMPARED_BYTES, "right")))
        size = lengths[low:high]
        alike = data[_spread(a[low:high], size)] == data[_spread(b[low:high], size)]
        equal[low:high] = np.logical_and.reduceat(alike, np.cumsum(size) - size)
        low = high
    return equal


def _copies(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, ids: np.ndarray, prints: np.ndarray) -> np.ndarray:
    """Which of the strings an earlier document of the same block has too."""
    copy = np.zeros(len(ids), bool)
    if not len(ids):
        return copy
    order = np.lexsort((ids, prints))
    begins = np.append(True, prints[order][1:] != prints[order][:-1])
    first = order[begins][np.cumsum(begins) - 1]
    lengths = ends - starts
    later = (ids[order] > ids[first]) & (lengths[order] == lengths[first])
    order, first = order[later], first[later]
    copy[order] = _same_bytes(data, starts[order], starts[first], lengths[order])
    return copy


def _packed(*arrays: np.ndarray) -> bytes:
    """Integer columns as compressed differences."""
    return zstandard.compress(b"".join(np.diff(x.astype(np.int64), prepend=0).tobytes() for x in arrays), 1)


def _unpacked(packed: bytes, count: int) -> list[np.ndarray]:
    return [np.cumsum(x) for x in np.frombuffer(zstandard.decompress(packed), np.int64).reshape(count, -1)]


def _runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """First and last position (exclusive) of each run of equal values."""
    inner = (np.flatnonzero(values[1:] != values[:-1]) + 1).tolist()
    return zip([0, *inner], [*inner, len(values)], strict=True) if len(values) else iter(())


def _batch(rows: list[tuple], **kinds: pa.DataType) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else ((),) * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds.values(), strict=True)], names=list(kinds))


def _by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[list]]]:
    """Each bucket, which the first column names, and the rest of its rows."""
    current, waiting = None, []
    for batch in batches:
        for bucket, *row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if bucket != current and waiting:
                yield current, waiting
                waiting = []
            current = bucket
            waiting.append(row)
    if waiting:
        yield current, waiting


def _blocks(docs: DataFrame) -> DataFrame:
    """The documents packed into numbered blocks: doc_ids, sizes and texts."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffers(batch.column(1))
            low = 0
            while low < batch.num_rows:
                high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + SLICE_BYTES, "right")) - 1)
                ids = batch.column(0).slice(low, high - low)
                texts = zstandard.compress(data[offsets[low] : offsets[high]].tobytes(), 3)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                        pa.array([np.diff(offsets[low : high + 1])], pa.list_(pa.int64())),
                        pa.array([texts], pa.binary()),
                    ],
                    names=["doc_ids", "sizes", "texts"],
                )
                low = high

    kind = docs.schema["doc_id"].dataType.simpleString()
    packed = docs.select("doc_id", "text").mapInArrow(pack, f"doc_ids array<{kind}>, sizes array<long>, texts binary")
    return materialize(packed.withColumn("block", F.monotonically_increasing_id()))


def _opened(batches: Iterator[pa.RecordBatch], *others: str) -> Iterator[tuple]:
    """Bytes, offsets and doc_ids of each block, and its values of the other columns."""
    for batch in batches:
        for k in range(batch.num_rows):
            data = np.frombuffer(zstandard.decompress(batch.column("texts")[k].as_py()), np.uint8)
            offsets = np.append(0, np.cumsum(batch.column("sizes")[k].values.to_numpy()))
            yield data, offsets, batch.column("doc_ids")[k].values, *(batch.column(name)[k].as_py() for name in others)


def _keyed(data: np.ndarray, offsets: np.ndarray, doc_ids: pa.Array, width: int) -> tuple[np.ndarray, ...]:
    """Start, end, document, key of every piece of a block, and whether an earlier document there has it."""
    ids = doc_ids.cast(pa.int64()).fill_null(2**63 - 1).to_numpy()
    starts, ends, text_no, keys, prints = _pieces(data, offsets, width)
    return starts, ends, ids[text_no], mix(keys), _copies(data, starts, ends, ids[text_no], prints)


def _shared_keys(blocks: DataFrame, width: int) -> DataFrame:
    """By block and range of keys: whether each key is alone (0), shared (1) or crowded (2), and the bytes to compare."""
    n_bytes = blocks.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    ranges = np.uint64(min(1 << 24, 1 + n_bytes // KEYED_BYTES))
    crowd = BUCKET_BYTES // (2 * width)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for data, offsets, doc_ids, block in _opened(batches, "block"):
            *_, keys, copy = _keyed(data, offsets, doc_ids, width)
            keys, counts = np.unique(keys[~copy], return_counts=True)
            part = ((keys >> np.uint64(40)) * ranges) >> np.uint64(24)
            rows = [(int(part[a]), block, keys[a:b].astype(np.uint32).tobytes(), _packed(counts[a:b])) for a, b in _runs(part)]
            yield _batch(rows, part=pa.int64(), block=pa.int64(), keys=pa.binary(), counts=pa.binary())

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, rows in _by_bucket(batches):
            blocks, keys, counts = zip(*rows, strict=True)
            keys = [np.frombuffer(k, np.uint32) for k in keys]
            counts = np.concatenate([_unpacked(c, 1)[0] for c in counts])
            _, at = np.unique(np.concatenate(keys), return_inverse=True)
            total = np.bincount(at, counts)[at]
            state = (total > 1).astype(np.uint8) + (total > crowd)
            size = counts * np.array([0, 2 * width, width * width])[state]
            cuts = np.cumsum([0, *map(len, keys)])
            yield _batch(
                [(block, part, zstandard.compress(state[a:b].tobytes(), 1), int(size[a:b].sum())) for block, a, b in zip(blocks, cuts[:-1], cuts[1:], strict=True)],
                block=pa.int64(),
                part=pa.int64(),
                states=pa.binary(),
                size=pa.int64(),
            )

    asked = blocks.mapInArrow(ask, "part long, block long, keys binary, counts binary")
    dealt = asked.repartition("part").sortWithinPartitions("part")
    return materialize(dealt.mapInArrow(answer, "block long, part long, states binary, size long"))


def _dealt(blocks: DataFrame, width: int) -> DataFrame:
    """The pieces that may be repeated, by bucket; ``known`` ones are later copies already."""
    shared = _shared_keys(blocks, width)
    buckets = np.uint64(1 + (shared.agg(F.sum("size")).first()[0] or 0) // BUCKET_BYTES)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for data, offsets, doc_ids, block, answers in _opened(batches, "block", "answers"):
            starts, ends, ids, keys, copy = _keyed(data, offsets, doc_ids, width)
            state = np.zeros(len(keys), np.uint8)
            answers = sorted((a["part"], a["states"]) for a in answers)
            state[~copy] = np.frombuffer(b"".join(zstandard.decompress(s) for _, s in answers), np.uint8)[np.unique(keys[~copy], return_inverse=True)[1]]
            whole, split = copy | (state == 1), state == 2
            if split.any():
                times = (ends - starts)[split] - width + 1
                single, owner = _spread(starts[split], times), np.repeat(ids[split], times)
                total, down = polynomial_sums(data)
                prints = mix((total[single + width] - total[single]) * down[single])
                starts, ends = np.append(starts[whole], single), np.append(ends[whole], single + width)
                copy = np.append(copy[whole], _copies(data, single, single + width, owner, prints))
                ids, keys = np.append(ids[whole], owner), np.append(keys[whole], prints)
            else:
                starts, ends, ids, keys, copy = (x[whole] for x in (starts, ends, ids, keys, copy))
            bucket = np.where(copy, np.int64(-1), (mix(keys) % buckets).astype(np.int64))
            order = np.argsort(bucket, kind="stable")
            rows = []
            for a, b in _runs(bucket[order]):
                part = order[a:b]
                known, lengths = bool(copy[part[0]]), (ends - starts)[part]
                text = b"" if known else zstandard.compress(data[_spread(starts[part], lengths)].tobytes(), 3)
                home = block % int(buckets) if known else int(bucket[part[0]])
                rows.append((home, known, block, _packed(ids[part], starts[part], lengths), text))
            yield _batch(rows, bucket=pa.int64(), known=pa.bool_(), block=pa.int64(), places=pa.binary(), pieces=pa.binary())

    answers = shared.groupBy("block").agg(F.collect_list(F.struct("part", "states")).alias("answers"))
    return blocks.join(answers, "block").mapInArrow(cut, "bucket long, known boolean, block long, places binary, pieces binary")


def _suffix_order(text: np.ndarray, at: np.ndarray, begins: np.ndarray, sizes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of some groups by their first ``width`` bytes, and whether neighbours agree in these.

    Group ``k`` is the ``sizes[k]`` positions from ``at[begins[k]]`` on.  Its members have one fingerprint,
    so its first member is put in order for all; if any of them differ after all, everything is sorted.
    """
    eight = np.ndarray(len(text) - 7, ">u8", text, strides=(1,)).astype(np.uint64)  # the eight bytes from each position on

    def words(at: np.ndarray) -> list[np.ndarray]:
        return [eight[at + k] for k in (*range(0, width - 8, 8), width - 8)]

    def agree(at: np.ndarray) -> np.ndarray:
        return np.logical_and.reduce([word[1:] == word[:-1] for word in words(at)])

    order = np.lexsort(words(at[begins])[::-1])
    ordered = at[_spread(begins[order], sizes[order])]
    same = agree(ordered)
    if np.count_nonzero(same) != len(ordered) - len(begins):
        ordered = ordered[np.lexsort(words(ordered)[::-1])]
        same = agree(ordered)
    return ordered, same


def _earlier_matches(text: np.ndarray, docs: np.ndarray, lengths: np.ndarray, width: int) -> np.ndarray:
    """Positions in ``text`` (pieces laid end to end) whose longest previous factor reaches ``width`` bytes.

    Factors of ``width`` bytes or more lie within a run of the suffix order whose neighbours agree
    in ``width`` bytes.  The order is therefore carried no further than that, and within a run
    the factor is found where a smaller document comes before or after.
    """
    total, down = polynomial_sums(text)
    laid = np.cumsum(lengths) - lengths
    at = _spread(laid, lengths - width + 1)
    prints = (total[at + width] - total[at]) * down[at]
    order = np.argsort(prints)
    prints = prints[order]
    same = np.zeros(len(at) + 1, bool)
    same[1:-1] = prints[1:] == prints[:-1]
    at, begins = at[order], np.flatnonzero(~same[:-1] & same[1:])
    sizes = np.flatnonzero(same[:-1] & ~same[1:]) + 1 - begins
    if not len(begins):  # a suffix without its equal has no such factor
        return begins
    at, agree = _suffix_order(text, at, begins, sizes, width)
    run = np.append(0, np.cumsum(~agree))
    doc = np.unique(docs, return_inverse=True)[1][np.searchsorted(laid, at, "right") - 1]
    # Numbering the runs down (or up) keeps a running minimum from reaching into the next one.
    falling, rising = doc - run * len(docs), doc + run * len(docs)
    previous_smaller = np.minimum.accumulate(falling) < falling
    next_smaller = np.minimum.accumulate(rising[::-1])[::-1] < rising
    return np.sort(at[previous_smaller | next_smaller])


def _repeated_spans(blocks: DataFrame, width: int) -> DataFrame:
    """Removed stretches by block, as packed starts and ends within its text; they may overlap."""

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in _by_bucket(batches):
            spans = []
            for known, block, places, _ in rows:
                if known:
                    _, starts, lengths = _unpacked(places, 3)
                    spans.append((block, _packed(starts, starts + lengths)))
            rows = [row[1:] for row in rows if not row[0]]
            if rows:
                places = [_unpacked(row[1], 3) for row in rows]
                home = np.repeat([row[0] for row in rows], [len(p[0]) for p in places])
                ids, starts, lengths = (np.concatenate(x) for x in zip(*places, strict=True))
                text = np.frombuffer(b"".join(zstandard.decompress(row[2]) for row in rows), np.uint8)
                found = _earlier_matches(text, ids, lengths, width)
                laid = np.cumsum(lengths) - lengths
                piece = np.searchsorted(laid, found, "right") - 1
                new = np.append(True, (np.diff(found) != 1) | (np.diff(piece) != 0))[: len(found)]
                a = np.flatnonzero(new)
                b = np.append(a[1:], len(found))[: len(a)] - 1
                shift = (starts - laid)[piece[a]]
                first, last, home = found[a] + shift, found[b] + shift + width, home[piece[a]]
                spans += [(int(home[i]), _packed(first[i:j], last[i:j])) for i, j in _runs(home)]
            yield _batch(spans, block=pa.int64(), spans=pa.binary())

    dealt = _dealt(blocks, width).repartition("bucket").sortWithinPartitions("bucket")
    return dealt.mapInArrow(match, "block long, spans binary")


def remove_repeated_passages(docs: DataFrame, width: int = 50) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans, kept_sha256 and kept_bytes.

    Reads ``doc_id`` (an integer) and ``text`` as UTF-8 bytes, NULL as empty.  Strings are judged
    on the input and never run across documents; overlaps count.  Rows that share a doc_id
    never remove each other's text, and a NULL doc_id counts as the largest id.
    """
    blocks = _blocks(docs)
    spans = _repeated_spans(blocks, width).groupBy("block").agg(F.collect_list("spans").alias("spans"))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for data, offsets, doc_ids, spans in _opened(batches, "spans"):
            change = np.zeros(len(data) + 1, np.int64)
            for packed in spans or ():
                starts, ends = _unpacked(packed, 2)
                np.add.at(change, starts, 1)
                np.add.at(change, ends, -1)
            gone = np.cumsum(change)[:-1] > 0
            fresh = gone.copy()
            fresh[1:] &= ~gone[:-1]
            inner = offsets[:-1][offsets[:-1] < len(data)]
            fresh[inner] = gone[inner]  # a removed stretch ends with its document
            removed, runs = (np.diff(np.append(0, np.cumsum(x))[offsets]) for x in (gone, fresh))
            kept, ends = data[~gone].tobytes(), np.cumsum(np.diff(offsets) - removed)
            texts = [kept[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [doc_ids, pa.array(np.diff(offsets)), pa.array(removed), pa.array(runs), pa.array([hashlib.sha256(t).hexdigest() for t in texts]), pa.array(texts, pa.binary())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_bytes"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return blocks.join(spans, "block", "left").mapInArrow(
        finish, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_bytes binary"
    )
