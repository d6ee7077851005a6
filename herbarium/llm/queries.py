"""Ready-to-run corpus jobs taking ``(spark, data_folder)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herbarium.llm.benchmark_leaks import benchmark_leaks
from herbarium.llm.exact_duplicates import exact_duplicates
from herbarium.llm.near_duplicates import near_duplicates
from herbarium.llm.personal_data import personal_data
from herbarium.llm.repeated_passages import remove_repeated_passages
from herbarium.llm.piece_encoding import decode_pieces, encode_pieces
from herbarium.llm.secrets import find_secrets
from herbarium.llm.source_mixing import mix_sources
from herbarium.llm.toxicity import score_toxicity, train_toxicity
from herbarium.llm.url_rules import judge_urls
from herbarium.llm.web_archive import read_page_archive, write_page_archive
from herbarium.llm.whitening import fit_whitening, quantized, usable_vector, whiten


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity; a fifth of the ids is held out of the training."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    model = train_toxicity(docs, _read(spark, folder, "labels").where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_duplicates(_read(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share most of their word pairs."""
    return near_duplicates(_read(spark, folder, "documents"), shingle_words=2, percent=80)


URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which crawled addresses the site rules allow or block."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(_read(spark, folder, "pages"), rules)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all crawled pages and list the records as read back from the archives."""
    archive = write_page_archive(_read(spark, folder, "pages"))
    return read_page_archive(archive).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document."""
    return find_secrets(_read(spark, folder, "documents"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data(_read(spark, folder, "documents"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 50-byte strings that earlier documents have."""
    return remove_repeated_passages(_read(spark, folder, "documents")).drop("kept_bytes")


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, copied or reworded."""
    return benchmark_leaks(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the probability that balances sources, languages and topics, and the draw."""
    return mix_sources(_read(spark, folder, "documents")).select(
        "doc_id", "source", "lang", "topic", "n_tokens", "probability", "shortfall", "selected"
    )


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's piece ids, and a digest of the text they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_pieces(_read(spark, folder, "documents").select("doc_id", "text"), model).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        "ids",
    )
    return decode_pieces(encoded, model, text="decoded").select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256")
    )


WHITENED = "vec_id {id}, component int, n long, deviation long, whitened double, explained double, identity_error double"


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the 16 leading directions, with how far it lies from the mean and what they explain."""
    table = _read(spark, folder, "embeddings")
    vectors = table.where(usable_vector(F.col("embedding"))).select("vec_id", quantized(F.col("embedding"), 64, 1000000).alias("x"))
    fitted = fit_whitening(vectors, "x", components=16)
    if fitted is None or not len(fitted.eigenvalues):
        return spark.createDataFrame([], WHITENED.format(id=table.schema["vec_id"].dataType.simpleString()))
    n = F.lit(fitted.n).cast("long")
    from_mean = F.zip_with("x", F.lit(fitted.sums).cast("array<long>"), lambda x, total: (n * x - total) * (n * x - total))
    rows = vectors.withColumn("deviation", F.aggregate(from_mean, F.lit(0).cast("long"), lambda a, b: a + b))
    explained = F.lit([float(v) for v in fitted.eigenvalues / fitted.variance])
    return (
        whiten(rows, fitted, "x")
        .select("vec_id", "deviation", F.posexplode("whitened").alias("position", "whitened"))
        .select(
            "vec_id",
            (F.col("position") + 1).alias("component"),
            n.alias("n"),
            "deviation",
            "whitened",
            explained[F.col("position")].alias("explained"),
            F.lit(fitted.identity_error).alias("identity_error"),
        )
    )
