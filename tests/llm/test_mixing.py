"""Poisson replication: shares, the law of the counts, odd rows."""

import math
from collections import Counter

from pyspark.sql import functions as F

from hitlog.llm.mixing import mix_sources, repetition_rates


def test_shares_meet_the_weights(spark):
    df = spark.range(30_000).select(
        F.col("id").alias("doc_id"),
        F.lit("some ten c").alias("text"),
        F.when(F.col("id") % 3 == 0, "a").when(F.col("id") % 100 == 1, "b").otherwise("c").alias("source"),
    )
    got = {r.source: r["count"] for r in mix_sources(df, {"a": 1, "b": 1, "c": 2}).groupBy("source").count().collect()}
    total = sum(got.values())
    assert abs(total - 30_000) < 900
    assert all(abs(got[s] / total - w) < 0.02 for s, w in {"a": 0.25, "b": 0.25, "c": 0.5}.items())


def test_counts_follow_the_poisson_law(spark):
    df = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"), F.lit("s").alias("source"))
    for mean in (1.5, 40.0):
        counts = Counter(r.doc_id for r in mix_sources(df, epochs=mean).select("doc_id").collect())
        values = [counts[i] for i in range(20_000)]
        average = sum(values) / len(values)
        spread = sum((v - average) ** 2 for v in values) / len(values)
        assert abs(average - mean) < 0.1 * math.sqrt(mean) and abs(spread / mean - 1) < 0.06


def test_odd_rows(spark, docs):
    df = docs({"doc_id": 1, "text": "x" * 1_000_000, "source": None}, (2, None), (None, ""), (3, "a"), (3, "a"))
    df = df.withColumn("rate", F.lit("clash")).withColumn("weight", F.lit(1))
    got = mix_sources(df, epochs=30.0)
    assert got.columns == df.columns
    ids = Counter(r.doc_id for r in got.select("doc_id").collect())
    assert set(ids) == {1, 2, 3, None} and ids[3] % 2 == 0
    assert mix_sources(df.where("false")).count() == 0
    assert mix_sources(df, {"other": 1.0}).count() == 0
    rates = repetition_rates(docs({"doc_id": 1, "text": "", "source": "empty"}, {"doc_id": 2, "text": "ab", "source": "s"}))
    assert {r.source: r.rate for r in rates.collect()} == {"empty": 1.0, "s": 1.0}


def test_result_does_not_depend_on_partitions(spark, docs):
    df = docs(*[(i, f"text {i}") for i in range(300)])
    runs = [Counter(r.doc_id for r in mix_sources(df.repartition(n)).collect()) for n in (1, 7)]
    assert runs[0] == runs[1]
