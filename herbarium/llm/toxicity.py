"""Toxicity scores from FTRL-proximal logistic regression over hashed word features.

Features of a text are its distinct words, neighbouring word pairs and pairs
that skip one word, hashed into a fixed number of slots.  Training visits a bounded
sample of labelled texts in one task, with a learning rate for each slot; the L1
term leaves most weights at zero, so the model that goes to every task is
a short list of slots, whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herbarium.llm.words import PUNCTUATION, hashed_words, mix

SLOT_BITS = 20


class ToxicityModel(NamedTuple):
    """Non-zero weights by slot; ``trained`` is False when there were no labelled texts."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float
    trained: bool


def _features(words: np.ndarray) -> np.ndarray:
    """Slots of the words, the word pairs and the pairs around one skipped word."""
    shift = np.uint64(64 - SLOT_BITS)
    pairs = mix(words[:-1] * np.uint64(3) + words[1:])
    skips = mix(words[:-2] * np.uint64(5) + words[2:])
    return (np.concatenate([words, pairs, skips]) >> shift).astype(np.int64)


def _fit(examples: list[tuple[np.ndarray, int]], alpha: float, beta: float, l1: float, l2: float, epochs: int):
    size = 1 << SLOT_BITS
    z, n = np.zeros(size + 1), np.zeros(size + 1)  # the last slot is the bias
    for _ in range(epochs):
        for slots, label in examples:
            zs, ns = z[slots], n[slots]
            penalty = np.where(slots == size, 0.0, l1)
            w = np.where(np.abs(zs) <= penalty, 0.0, (np.sign(zs) * penalty - zs) / ((beta + np.sqrt(ns)) / alpha + l2))
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            after = ns + gradient * gradient
            z[slots] = zs + gradient - (np.sqrt(after) - np.sqrt(ns)) / alpha * w
            n[slots] = after
    penalty = np.full(size + 1, l1)
    penalty[-1] = 0.0
    return np.where(np.abs(z) <= penalty, 0.0, (np.sign(z) * penalty - z) / ((beta + np.sqrt(n)) / alpha + l2))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 12_000,
    alpha: float = 3.0,
    beta: float = 1.0,
    l1: float = 6.0,
    l2: float = 0.0,
    epochs: int = 4,
) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, toxic) joined to ``docs`` (doc_id, text).

    At most ``max_rows`` labelled documents are used, chosen and ordered by a hash of
    their id.  Rows with a NULL id or label teach nothing; a repeated id counts once.
    """
    chosen = (
        labels.select(F.col("doc_id").alias("id"), F.col("toxic").cast("int").alias("label"))
        .where("id IS NOT NULL AND label IS NOT NULL")
        .groupBy("id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_rows)
    )
    # max_rows bounds this side, so it may go to every task.
    sample = (
        docs.select(F.col("doc_id").alias("id"), "text")
        .join(F.broadcast(chosen), "id")
        .repartition(1)
        .sortWithinPartitions(F.xxhash64("id"), "id", "text")
    )

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = []
        for batch in batches:
            label = batch.column("label").to_numpy()
            for part in hashed_words(pc.utf8_lower(batch.column("text")), PUNCTUATION):
                for k in range(len(part.bounds) - 1):
                    slots = np.unique(_features(part.hashes[part.bounds[k] : part.bounds[k + 1]]))
                    examples.append((np.append(slots, 1 << SLOT_BITS).astype(np.int32), label[part.first + k]))
        if examples:
            w = _fit(examples, alpha, beta, l1, l2, epochs)
            kept = np.append(np.flatnonzero(w[:-1]), 1 << SLOT_BITS)
            yield pa.RecordBatch.from_pydict({"slot": kept, "weight": w[kept]})

    model = sample.select("label", "text").mapInArrow(learn, "slot long, weight double").toPandas()
    if model.empty:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), 0.0, False)
    return ToxicityModel(model.slot.to_numpy()[:-1], model.weight.to_numpy()[:-1], float(model.weight.iloc[-1]), True)


def _scores(texts: pa.Array, table: np.ndarray, bias: float) -> np.ndarray:
    totals = np.full(len(texts), bias)
    shift = np.uint64(64 - SLOT_BITS)
    for part in hashed_words(pc.utf8_lower(texts), PUNCTUATION):
        words, bounds = part.hashes, part.bounds
        owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        hits = []
        for gap, factor in ((0, 1), (1, 3), (2, 5)):
            if gap:
                same = owner[:-gap] == owner[gap:]
                slots = mix(words[:-gap] * np.uint64(factor) + words[gap:]) >> shift
            else:
                same, slots = True, words >> shift
            found = np.flatnonzero((table[slots] != 0) & same)
            hits.append((owner[found] << SLOT_BITS) | slots[found].astype(np.int64))
        each = np.unique(np.concatenate(hits))  # a feature counts once in a text
        np.add.at(totals, part.first + (each >> SLOT_BITS), table[each & ((1 << SLOT_BITS) - 1)])
    return 1 / (1 + np.exp(-np.clip(totals, -35, 35)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, score_col: str = "score") -> DataFrame:
    """Add the probability that ``text`` is toxic; every other column passes through.

    NULL and empty texts get the score of a text without features.  With an untrained
    model every score is 0.  An input column named ``score_col`` is replaced.
    """
    docs = docs.drop(score_col)
    schema = docs.withColumn(score_col, F.lit(0.0)).schema
    text_at = [c.lower() for c in docs.columns].index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << SLOT_BITS)
        table[model.slots] = model.weights
        for batch in batches:
            found = _scores(batch.column(text_at), table, model.bias) if model.trained else np.zeros(len(batch))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found)], names=[*batch.schema.names, score_col])

    return docs.mapInArrow(score, schema)
