"""The corpus pipeline on documents made up for the test, odd rows included."""

import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_pipeline_removes_what_each_stage_is_for(spark, tmp_path):
    rng = random.Random(6)
    say = lambda n: " ".join("".join(rng.choice("aeiourstln") for _ in range(rng.randint(3, 8))) for _ in range(n))
    item, base = say(30), say(300)
    rows = [(i, say(60) + (" vile filthy fool" if i % 5 == 0 else ""), "en", f"s{i % 3}", 1) for i in range(400)]
    rows += [(500, base, "en", "s0", 1), (501, base, "en", "s0", 1), (502, base + " more", "en", "s0", 1), (503, say(50) + " " + item, "en", "s0", 1)]
    rows += [(504, None, None, None, None), (505, "", "en", "s0", 0), (None, say(20), "en", "s1", 1)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").withColumn("toxicity", F.lit(0.25)).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(300)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES:
        before = docs.columns
        docs = corpus_pipeline.materialize(stage(spark, docs, str(tmp_path)))
        left[name] = {r.doc_id for r in docs.select("doc_id").collect()}
        assert name == "source_mixing" or docs.columns == before
        assert docs.where("toxicity <=> 0.25").count() == docs.count()
    clean = {i for i in range(400) if i % 5}
    assert clean <= left["benchmark_decontamination"]
    assert not {i for i in range(0, 400, 5)} & left["toxicity"]
    assert {500, 502} <= left["exact_dedup"] and 501 not in left["exact_dedup"]
    assert 500 in left["near_dedup"] and 502 not in left["near_dedup"]
    assert 503 in left["near_dedup"] and 503 not in left["benchmark_decontamination"]
    assert left["source_mixing"]
