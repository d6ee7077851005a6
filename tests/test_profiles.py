"""Sketched profiles against exact counts, the review sample and name clusters against brute force."""

import itertools
import unicodedata

from pyspark.sql import functions as F

from herbarium.jobs import profiles, reports
from herbarium.operators.name_clusters import clusters_of, one_edit_edges
from herbarium.operators.sketches import approx_distinct, hash_sample


def test_approx_profile_within_ten_percent(spark, sf001):
    exact = {r["column_name"]: r["distinct_values"] for r in reports.staging_profile(spark, sf001).collect()}
    approx = {r["column_name"]: r for r in profiles.approx_staging_profile(spark, sf001).collect()}
    for name, n in exact.items():
        est = approx[name]["distinct_estimate"]
        if n <= 100:
            assert est == n, name
        else:
            assert abs(est - n) <= 0.1 * n, name


def test_top_responsibles_meet_the_error_bound(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/specimen_staging.parquet")
    total = rows.count()
    exact = {
        r[0]: r[1]
        for r in rows.where(F.col("gathering_responsible").isNotNull())
        .groupBy(F.rtrim(F.lower("gathering_responsible")))
        .count()
        .collect()
    }
    top = profiles.approx_top_responsibles(spark, sf001).collect()
    assert len(top) == 20
    for r in top:
        assert abs(r["count_estimate"] - exact[r["match_key"]]) <= 0.01 * total
    twentieth = sorted(exact.values(), reverse=True)[19]
    must = {k for k, c in exact.items() if c > twentieth + 0.02 * total}
    assert must <= {r["match_key"] for r in top}


def test_sketch_counts_the_empty_string(spark):
    df = spark.createDataFrame([("",), ("a",), ("a",), (None,)], "v string")
    assert df.agg(approx_distinct(F.col("v"))).first()[0] == 2


def test_hash_sample_is_reproducible_and_near_its_rate(spark):
    df = spark.range(0, 20000).withColumn("v", F.col("id") % 17)
    a = sorted(r["id"] for r in hash_sample(df, 0.01, 7).collect())
    b = sorted(r["id"] for r in hash_sample(df.repartition(5), 0.01, 7).collect())
    assert a == b
    assert abs(len(a) - 200) <= 4 * 200**0.5 + 2
    copies = spark.range(0, 20000).select(F.lit("same").alias("v"))
    assert abs(hash_sample(copies, 0.01, 7).count() - 200) <= 4 * 200**0.5 + 2


def test_a_long_chain_of_names_is_one_cluster(spark):
    df = spark.createDataFrame([("a" * n,) for n in range(1, 301)], "node string")
    assert {r["component"] for r in clusters_of(df, one_edit_edges(df)).collect()} == {"a"}


def _fold(s):
    d = unicodedata.normalize("NFD", s)
    d = "".join(c for c in d if not unicodedata.combining(c)).lower()
    return " ".join(p for p in d.split(" ") if p != "") if d.strip(" ") else ""


def _one_edit(a, b):
    if a == b:
        return True
    if abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long_ = (a, b) if len(a) < len(b) else (b, a)
    return any(long_[:i] + long_[i + 1:] == short for i in range(len(long_)))


def test_clusters_match_brute_force(spark):
    # Invented spellings of collectors' names.
    names = ["Ana", "ana ", "Aná", "Anna", "Ann", "Bob", "Rob", "Robb", "Eva", "Ivan", "Iván  Ruiz", "Ivan Ruiz", "Zoe", "x"]
    nodes = sorted({_fold(n) for n in names})
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in itertools.combinations(nodes, 2):
        if _one_edit(a, b):
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    want = {n: min(m for m in nodes if find(m) == find(n)) for n in nodes}
    df = spark.createDataFrame([(n,) for n in nodes], "node string")
    got = {r["node"]: r["component"] for r in clusters_of(df, one_edit_edges(df)).collect()}
    assert got == want
