"""The corpus pipeline: from raw documents to a balanced, clean training mixture.

Each stage takes ``(spark, docs, folder)`` and returns the documents that go on.  ``run``
writes every stage's result to the shared checkpoint folder and reads it back, so a lost
executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herbarium.llm.benchmark_leaks import drop_benchmark_leaks
from herbarium.llm.exact_duplicates import drop_exact_duplicates
from herbarium.llm.frames import fresh_name
from herbarium.llm.near_duplicates import drop_near_duplicates
from herbarium.llm.source_mixing import mix_sources
from herbarium.llm.toxicity import score_toxicity, train_toxicity
from herbarium.session import materialize


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    model = train_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    score = fresh_name(docs, "toxicity")
    return score_toxicity(docs, model, score).where(F.col(score) < 0.5).select(*docs.columns)


def without_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares most of its five-word runs."""
    return drop_near_duplicates(docs)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold benchmark items, copied or reworded."""
    return drop_benchmark_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def balanced_mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draw documents so that sources, languages and topics meet their target shares."""
    return mix_sources(docs).where("selected").drop("selected")


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_copies),
    ("near_dedup", without_near_copies),
    ("benchmark_decontamination", without_benchmark_items),
    ("source_mixing", balanced_mixture),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder))
    return docs
