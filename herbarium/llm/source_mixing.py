"""Corpus mixing by iterative proportional fitting.

Tokens are counted per cell of source, language and topic.  The cells' weights are raked:
scaled to the wanted source shares, then to the language shares, then to the topic shares,
again and again until all three hold.  Documents are then drawn with the probability that
gives their cell its part of a stated total; cells too small for their part stay whole, and
the others fill up the total.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herbarium.llm.frames import fresh_name
from herbarium.llm.words import PUNCTUATION, hashed_words, mix
from herbarium.session import materialize

TOPIC_PLANES = 3  # topics are the cells between random planes in word space: 2 ** planes
KEPT_SHARE = 0.4  # of all words, when no total is stated
LEAST_WORD = 6  # bytes; shorter words are mostly grammar and would make topics follow the language


def with_topics(docs: DataFrame, tokens_col: str, topic_col: str) -> DataFrame:
    """Add the number of words and the topic of ``text``; NULL and empty texts have 0 words and topic 0."""
    schema = docs.withColumn(tokens_col, F.lit(0).cast("long")).withColumn(topic_col, F.lit(0)).schema
    text_at = [c.lower() for c in docs.columns].index("text")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, topics = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int32)
            for part in hashed_words(batch.column(text_at), PUNCTUATION):
                here = slice(part.first, part.first + len(part.bounds) - 1)
                tokens[here] = np.diff(part.bounds)
                long = part.ends - part.starts >= LEAST_WORD
                scattered = mix(part.hashes)
                for k in range(TOPIC_PLANES):
                    side = np.where(long, ((scattered >> np.uint64(k)) & np.uint64(1)).astype(np.int64) * 2 - 1, 0)
                    total = np.concatenate([[0], np.cumsum(side)])
                    topics[here] |= (total[part.bounds[1:]] > total[part.bounds[:-1]]).astype(np.int32) << k
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(tokens), pa.array(topics)], names=[*batch.schema.names, tokens_col, topic_col]
            )

    return docs.mapInArrow(measure, schema)


def _shares(cells: DataFrame, column: str, wanted: Mapping[str, float] | None, temperature: float) -> DataFrame:
    """Wanted share of each value: as given (0 if left out), or its present share to the power ``temperature``."""
    sums = cells.groupBy(column).agg(F.sum("tokens").alias("tokens")).where("tokens > 0")
    share = F.pow("tokens", F.lit(temperature))
    if wanted is not None:
        share = F.lit(0.0)
        for value, size in wanted.items():
            share = F.when(F.col(column).eqNullSafe(F.lit(value)), float(size)).otherwise(share)
    shares = sums.select(F.col(column).alias("value"), share.alias("share"))
    return shares.withColumn("share", F.col("share") / (shares.agg(F.sum("share")).first()[0] or 1.0))


def rake(
    cells: DataFrame,
    targets: Mapping[str, Mapping[str, float] | None],
    temperature: float = 0.5,
    tolerance: float = 1e-3,
    max_rounds: int = 50,
) -> DataFrame:
    """Add ``weight`` to ``cells`` so that its sums match the wanted shares of every column in ``targets``.

    ``cells`` has those columns and ``tokens``; NULL is a value of its own.  Rounds end when
    every share is within ``tolerance`` of its target, or at ``max_rounds`` when the targets
    contradict each other.
    """
    wanted = {c: materialize(_shares(cells, c, shares, temperature)) for c, shares in targets.items()}
    fitted = materialize(cells.withColumn("weight", F.col("tokens").cast("double")))
    for _ in range(max_rounds):
        gaps = []
        for column, shares in wanted.items():
            sums = fitted.groupBy(F.col(column).alias("value")).agg(F.sum("weight").alias("present"))
            factors = sums.join(shares, sums["value"].eqNullSafe(shares["value"])).select(sums["value"], "present", "share")
            fitted = fitted.join(factors, fitted[column].eqNullSafe(factors["value"]), "left").select(
                *cells.columns,
                F.when(F.col("present") > 0, F.col("weight") * F.col("share") / F.col("present")).otherwise(0.0).alias("weight"),
                *gaps,
                F.abs(F.coalesce(F.col("present") - F.col("share"), F.lit(0.0))).alias(f"gap_{len(gaps)}"),
            )
            gaps.append(f"gap_{len(gaps)}")
        fitted = materialize(fitted)
        worst = fitted.agg(F.max(F.greatest(*gaps, F.lit(0.0)))).first()[0]
        fitted = fitted.drop(*gaps)
        if worst is None or worst <= tolerance:
            break
    return fitted


def _scale(weights: DataFrame, total: float) -> float:
    """The factor k for which the sum of min(tokens, k * weight) is ``total``, or as near as the cells allow.

    Every step sets k as if no further cell were used up; that never goes too far and ends at the exact factor.
    """
    k = 0.0
    while True:
        used_up = F.col("tokens") <= F.col("weight") * k
        whole, free = weights.where("weight > 0").agg(
            F.sum(F.when(used_up, F.col("tokens")).otherwise(0)), F.sum(F.when(used_up, 0.0).otherwise(F.col("weight")))
        ).first()
        following = (total - whole) / free if free else k
        if following <= k * (1 + 1e-9):
            return k
        k = following


def mix_sources(
    docs: DataFrame,
    source_shares: Mapping[str, float] | None = None,
    language_shares: Mapping[str, float] | None = None,
    topic_shares: Mapping[str, float] | None = None,
    temperature: float = 0.5,
    seed: int = 0,
    total_tokens: float | None = None,
) -> DataFrame:
    """Add n_tokens, topic, probability, shortfall and selected to every document.

    Reads ``doc_id``, ``text``, ``source`` and ``lang``; columns of those five new names are
    replaced.  Shares are of tokens; without given shares the present ones are flattened by
    ``temperature``.  The mixture is expected to have ``total_tokens`` words, or KEPT_SHARE of
    all words.  A cell with fewer words than its part of that is kept whole, ``shortfall`` says
    how many words it lacks, and the other cells make up for them in proportion; where no
    cell is short, expected token shares meet the targets.  Documents of cells without any
    word are kept, as they count for no target.  A draw depends on the doc_id and ``seed``
    alone: it can be repeated, and rows that share an id stay or go together.
    """
    docs = docs.drop("n_tokens", "topic", "probability", "shortfall", "selected")
    source, lang = (fresh_name(docs, x) for x in ("cell_source", "cell_lang"))
    measured = with_topics(docs, "n_tokens", "topic")
    cells = measured.groupBy(F.col("source").alias(source), F.col("lang").alias(lang), F.col("topic").cast("string").alias("cell_topic")).agg(
        F.sum("n_tokens").alias("tokens")
    )
    cells = materialize(cells)
    weights = rake(cells, {source: source_shares, lang: language_shares, "cell_topic": topic_shares}, temperature)
    present, weight = weights.agg(F.sum("tokens"), F.sum("weight")).first()
    total = KEPT_SHARE * (present or 0) if total_tokens is None else total_tokens
    wanted = F.col("weight") * (total / (weight or 1.0))
    weights = weights.select(
        source,
        lang,
        "cell_topic",
        F.when(F.col("tokens") > 0, F.least(F.lit(1.0), F.col("weight") * _scale(weights, total) / F.col("tokens"))).otherwise(1.0).alias("probability"),
        F.greatest(F.lit(0.0), wanted - F.col("tokens")).alias("shortfall"),
    )
    same = (
        measured["source"].eqNullSafe(weights[source])
        & measured["lang"].eqNullSafe(weights[lang])
        & (measured["topic"].cast("string") == weights["cell_topic"])
    )
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) / float(1 << 52)
    return measured.join(weights, same).select(
        *measured.columns, "probability", "shortfall", (draw < F.col("probability")).alias("selected")
    )
