"""Benchmark items that found their way into a corpus, also when reworded.

Retrieval is latent and semantic.  Documents and items are read as TF-IDF vectors over
the items' informative words, with document frequencies counted over the whole corpus.  A randomised
SVD of all overlapping document passages gives a small latent space: the passages'
matrix is multiplied with a random one in the tasks, and only its word-sized product
reaches the driver.  Long items are cut into overlapping parts of a passage's length.
Passages near an item's part by cosine are candidates, and so are places that
share many runs of words with it, which finds copies of items that are widespread or made
of everyday words, whatever their weights; the longest common
subsequence of words, and for loose matches the item's closing words (where an
answer stands), decide.

The items are taken in blocks of a fixed size, which bounds what goes to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herbarium.llm.words import PUNCTUATION, hashed_words, shingles
from herbarium.session import materialize

BLOCK_ITEMS = 1000
RANK = 64
STEP, STEPS = 10, 4  # passages of 40 words, one every 10 words
COMMON = 0.01  # words in more documents than this share count only for items that have few rarer ones
RAREST = 8  # words of an item that always count
LEAST_WEIGHT = 0.1  # of a word that every document has
RUN = 5  # words
RUNS_SHARED = 0.25  # of an item's runs, in one place
ANSWER_WORDS = 6


class _Block(NamedTuple):
    """A block of items: their ids and word hashes, and the sorted vocabulary with its weights."""

    ids: list
    words: list[np.ndarray]
    vocabulary: np.ndarray
    weights: np.ndarray


def _lookup(vocabulary: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the words that the vocabulary has, and their places in it."""
    table = np.zeros(1 << 16, bool)
    table[vocabulary >> np.uint64(48)] = True
    at = np.flatnonzero(table[words >> np.uint64(48)])
    place = np.minimum(np.searchsorted(vocabulary, words[at]), max(len(vocabulary) - 1, 0))
    hit = vocabulary[place] == words[at] if len(vocabulary) else np.zeros(len(at), bool)
    return at[hit], place[hit]


def _word_counts(docs: DataFrame, vocabulary: np.ndarray) -> tuple[np.ndarray, int]:
    """In how many documents each word of the vocabulary occurs, and the number of documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, rows = np.zeros(len(vocabulary) + 1, np.int64), 0
        for batch in batches:
            rows += len(batch)
            for part in hashed_words(pc.utf8_lower(batch.column(0)), PUNCTUATION):
                at, place = _lookup(vocabulary, part.hashes)
                owner = np.searchsorted(part.bounds, at, "right")
                seen += np.bincount(np.unique(owner * len(seen) + place) % len(seen), minlength=len(seen))
        seen[-1] = rows
        yield pa.RecordBatch.from_pydict({"place": np.flatnonzero(seen), "n": seen[seen > 0]})

    out = np.zeros(len(vocabulary) + 1, np.int64)
    total = docs.select("text").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toPandas()
    out[total.place] = total.n
    return out[:-1], int(out[-1])


def _passages(bounds: np.ndarray, at: np.ndarray, place: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sums of word rows over every passage with a known word: document, first word, vector; and each hit's cell."""
    owner = np.searchsorted(bounds, at, "right") - 1
    cells = (np.diff(bounds) // STEP) + STEPS  # room so that passages never mix documents
    base = np.cumsum(cells) - cells
    cell = base[owner] + (at - bounds[owner]) // STEP + STEPS - 1
    sums = np.zeros((int(cells.sum()) + STEPS, rows.shape[1]), np.float32)
    if len(cell):
        heads = np.flatnonzero(np.append(True, np.diff(cell) > 0))
        sums[cell[heads]] = np.add.reduceat(rows[place], heads, axis=0)
    passages = sum(sums[k : len(sums) - STEPS + 1 + k] for k in range(STEPS))
    return base, cell, passages


def _latent_space(docs: DataFrame, block: _Block) -> np.ndarray:
    """An orthonormal basis (words x RANK) of the passages' strongest directions."""
    basis = np.random.default_rng(11).standard_normal((len(block.vocabulary), RANK)).astype(np.float32)
    weights = block.weights[:, None]

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        product = np.zeros((len(block.vocabulary), RANK))
        rows = basis * weights
        for batch in batches:
            for part in hashed_words(pc.utf8_lower(batch.column(0)), PUNCTUATION):
                at, place = _lookup(block.vocabulary, part.hashes)
                if not len(at):
                    continue
                _, cell, passages = _passages(part.bounds, at, place, rows)
                over = sum(passages[np.maximum(cell - k, 0)] for k in range(STEPS))
                order = np.argsort(place, kind="stable")
                heads = np.flatnonzero(np.append(True, np.diff(place[order]) > 0))
                product[place[order[heads]]] += np.add.reduceat(over[order], heads, axis=0)
        used = np.flatnonzero(product.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(x) for x in (product[used] * weights[used]).T)], names=names)

    names = ["place", *(f"y{k}" for k in range(RANK))]
    parts = docs.select("text").mapInArrow(multiply, ", ".join(["place long", *(f"{n} double" for n in names[1:])]))
    total = parts.groupBy("place").agg(*(F.sum(n).alias(n) for n in names[1:])).toPandas()
    out = basis.astype(np.float64) * 1e-3  # keeps items apart that no passage resembles
    scale = max(1e-9, float(np.abs(total[names[1:]].to_numpy()).max())) if len(total) else 1.0
    out[total.place] += total[names[1:]].to_numpy() / scale
    return np.linalg.qr(out)[0].astype(np.float32)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _places(item: np.ndarray) -> dict[int, int]:
    """For each word of the item, the places where it stands, as bits."""
    where: dict[int, int] = {}
    for k, word in enumerate(item.tolist()):
        where[word] = where.get(word, 0) | 1 << k
    return where


def _common_subsequence(where: dict[int, int], size: int, text: list[int], least: float) -> int:
    """Length of the longest common subsequence of an item and a text, or 0 when it cannot reach ``least``.

    Words shared in any order bound it from above, so most texts need no comparison in order.
    """
    hits = [where[word] for word in text if word in where]
    if len(hits) < least:
        return 0
    shared = 0
    for hit in hits:
        shared |= hit
    if shared.bit_count() < least:
        return 0
    full = (1 << size) - 1
    row = full
    for places in hits:
        if hit := row & places:
            row = ((row + hit) | (row - hit)) & full
    return size - row.bit_count()


class _Runs:
    """The runs of words of a block's items, to find where texts share many of them."""

    def __init__(self, items: list[np.ndarray]) -> None:
        runs = [shingles(words, RUN) if len(words) >= RUN else words[:0] for words in items]
        self.sizes = np.array([len(x) for x in runs], np.int64)
        hashes = np.concatenate([*runs, np.zeros(0, np.uint64)])
        order = np.argsort(hashes, kind="stable")
        self.hashes, heads = np.unique(hashes[order], return_index=True)
        self.bounds = np.append(heads, len(hashes))
        self.items = np.repeat(np.arange(len(items)), self.sizes)[order]
        self.places = np.concatenate([*map(np.arange, self.sizes), np.zeros(0, np.int64)]).astype(np.int64)[order]

    def shared(self, bounds: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, item and the word at which the item would begin, for every place that shares enough runs."""
        at, place = _lookup(self.hashes, shingles(words, RUN))
        text = np.searchsorted(bounds, at, "right") - 1
        inside = at + RUN <= bounds[text + 1]
        at, place, text = at[inside], place[inside], text[inside]
        times = self.bounds[place + 1] - self.bounds[place]
        entry = np.repeat(self.bounds[place] - np.cumsum(times) + times, times) + np.arange(times.sum())
        item, text = self.items[entry], np.repeat(text, times)
        start = np.repeat(at, times) - self.places[entry]
        key = (text * len(self.sizes) + item << 32) + start // STEP + (1 << 31)
        _, first, count = np.unique(key, return_index=True, return_counts=True)
        first = first[count >= RUNS_SHARED * self.sizes[item[first]]]
        return text[first], item[first], start[first]


def _parts(words: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """First word and words of an item's overlapping parts; short items are one part."""
    size = STEP * STEPS
    if 2 * len(words) <= 3 * size:
        yield 0, words
        return
    for first in range(0, len(words) - size // 2, size // 2):
        yield first, words[first : first + size]


def _leaks_of_block(docs: DataFrame, block: _Block, cosine: float, copied: float, reworded: float) -> DataFrame:
    space = _latent_space(docs, block) * block.weights[:, None]
    parts = [(k, first, words) for k, own in enumerate(block.words) for first, words in _parts(own)]
    owners, offsets = (np.array([part[n] for part in parts], np.int64) for n in (0, 1))
    items = _unit(np.array([space[_lookup(block.vocabulary, words)[1]].sum(axis=0) for _, _, words in parts], np.float32))
    runs = _Runs(block.words)
    places, answers = ([_places(words) for words in own] for own in (block.words, [words[-ANSWER_WORDS:] for words in block.words]))
    sizes = np.array([len(words) for words in block.words], np.int64)
    least = min(copied, reworded)
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item int, overlap double, answered boolean"

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best: dict[tuple[int, int], tuple[float, bool]] = {}
            for part in hashed_words(pc.utf8_lower(batch.column(1)), PUNCTUATION):
                found = [np.stack(runs.shared(part.bounds, part.hashes))]
                at, place = _lookup(block.vocabulary, part.hashes)
                if len(at):
                    base, _, passages = _passages(part.bounds, at, place, space)
                    filled = np.flatnonzero(passages.any(axis=1))
                    for low in range(0, len(filled), 4096):
                        rows = filled[low : low + 4096]
                        near, which = np.nonzero(_unit(passages[rows]) @ items.T >= cosine)
                        doc = np.searchsorted(base, rows[near], "right") - 1
                        first = part.bounds[doc] + (rows[near] - base[doc] - STEPS + 1) * STEP - offsets[which]
                        found.append(np.stack([doc, owners[which], first]))
                doc, item, first = np.concatenate(found, axis=1)
                # The text around each place, as far as the item can reach, within its document.
                begin, end, size = part.bounds[doc], part.bounds[doc + 1], sizes[item]
                margin = np.minimum(size, size // 2 + STEP * STEPS)
                low = np.maximum(begin, first - margin)
                high = np.maximum(begin, np.minimum(end, first + np.maximum(size, STEP * STEPS) + margin))
                hashes = part.hashes.tolist()
                for doc, item, low, high in np.unique(np.stack([part.first + doc, item, low, high], axis=1), axis=0).tolist():
                    text, size = hashes[low:high], len(block.words[item])
                    overlap = _common_subsequence(places[item], size, text, least * size) / size
                    if overlap < least:
                        continue
                    closing = min(ANSWER_WORDS, size)
                    answered = _common_subsequence(answers[item], closing, text, 0) >= 0.8 * closing
                    if overlap >= copied or overlap >= reworded and answered:
                        best[doc, item] = max(best.get((doc, item), (0.0, False)), (overlap, answered))
            if best:
                rows, numbers = zip(*best, strict=True)
                overlaps, answered = zip(*best.values(), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(numbers, pa.int32()), pa.array(overlaps), pa.array(answered, pa.bool_())],
                    names=["doc_id", "item", "overlap", "answered"],
                )

    return docs.select("doc_id", "text").mapInArrow(search, schema)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, cosine: float = 0.5, copied: float = 0.75, reworded: float = 0.5) -> DataFrame:
    """Documents that hold a benchmark item: doc_id, item_id, overlap and answered.

    Reads ``doc_id`` and ``text`` of ``docs``, ``item_id`` and ``text`` of ``benchmark``.
    ``overlap`` is the share of the item's words found in order in one passage; a
    document is reported from ``copied`` on, or from ``reworded`` on when the closing words of the
    item stand there too.  Words ignore case and punctuation.  NULL and empty texts
    match nothing.  Repeated rows are reported once.
    """
    numbered = materialize(
        benchmark.select("item_id", "text").where("text IS NOT NULL").distinct().withColumn("part", F.xxhash64("text"))
    )
    blocks = max(1, -(-numbered.count() // BLOCK_ITEMS))
    results = []
    for k in range(blocks):
        items = numbered.where(F.pmod("part", F.lit(blocks)) == k).orderBy("part", "item_id").toPandas()
        words = [np.zeros(0, np.uint64)] * len(items)
        for part in hashed_words(pc.utf8_lower(pa.array(items.text, pa.string())), PUNCTUATION):
            words[part.first : part.first + len(part.bounds) - 1] = np.split(part.hashes, part.bounds[1:-1])
        vocabulary = np.unique(np.concatenate([*words, np.zeros(0, np.uint64)]))
        counts, n_docs = _word_counts(docs, vocabulary)
        known = counts <= max(COMMON * n_docs, 5)
        for own in (part for item in words for _, part in _parts(item)):
            places = np.searchsorted(vocabulary, np.unique(own))
            known[places[np.argsort(counts[places], kind="stable")[:RAREST]]] = True
        weights = np.maximum(np.log((1 + n_docs) / (1 + counts[known])), LEAST_WEIGHT).astype(np.float32)
        block = _Block(list(items.item_id), words, vocabulary[known], weights)
        if not known.any():
            continue
        names = numbered.sparkSession.createDataFrame(
            [(n, x) for n, x in enumerate(items.item_id.tolist())], f"item int, item_id {benchmark.schema['item_id'].dataType.simpleString()}"
        )
        found = _leaks_of_block(docs, block, cosine, copied, reworded)
        # One block bounds the list of names.
        results.append(found.join(F.broadcast(names), "item").select("doc_id", "item_id", "overlap", "answered"))
    if not results:
        return docs.select("doc_id").join(benchmark.select("item_id"), F.lit(False)).withColumns({"overlap": F.lit(0.0), "answered": F.lit(False)})
    out = results[0]
    for more in results[1:]:
        out = out.unionByName(more)
    return out.groupBy("doc_id", "item_id").agg(F.max("overlap").alias("overlap"), F.max("answered").alias("answered"))


def drop_benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, all columns kept; documents without an id stay."""
    leaking = benchmark_leaks(docs, benchmark).select("doc_id").distinct()
    return docs.join(leaking, "doc_id", "left_anti").select(*docs.columns)
