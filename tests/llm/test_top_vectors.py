"""Exact top-k search against brute force."""

import numpy as np
from pyspark.sql import functions as F

from hitlog.llm import top_vectors as module
from hitlog.llm.top_vectors import top_vectors, whole_numbers, with_rings
from hitlog.sources.tables import read_table


def _brute(rows, k):
    """rows: {id: vector}; queries are the ids divisible by 5."""
    out = set()
    for q, x in rows.items():
        if q % 5 == 0:
            scored = sorted((-int(np.dot(x, y)), i) for i, y in rows.items() if i != q)
            out |= {(q, r + 1, i, -s) for r, (s, i) in enumerate(scored[:k])}
    return out


def _got(df, k=5):
    found = top_vectors(df, F.col("vec_id") % 5 == 0, k)
    return {(r.query_id, r.rank, r.vec_id, r.score) for r in found.collect()}


def test_equals_brute_force_on_clusters(spark, monkeypatch):
    """Made-up clusters with many equal vectors, in rings so small that most are never visited."""
    monkeypatch.setattr(module, "BLOCK_ROWS", 20)
    rng = np.random.default_rng(3)
    centres = rng.integers(-900, 900, (9, 12))
    rows = {i: (centres[i % 9] + (rng.integers(-30, 30, 12) if i % 3 else 0)).tolist() for i in range(1500)}
    df = spark.createDataFrame(list(rows.items()), "vec_id long, vector array<long>")
    assert _got(df) == _brute(rows, 5)


def test_equals_brute_force_on_embeddings(spark, tables_dir):
    df = read_table(spark, f"{tables_dir}/sf0.01", "embeddings").select("vec_id", whole_numbers(F.col("embedding")).alias("vector"))
    rows = {r.vec_id: r.vector for r in df.collect() if r.vector is not None}
    assert _got(df) == _brute(rows, 5)


def test_odd_rows(spark):
    rows = [(5, [1.0, 2.0]), (5, [1.0, 2.0]), (6, [0.5]), (7, None), (8, [1.0, None]), (9, [float("nan"), 1.0]), (None, [1.0, 1.0]), (10, [float("inf"), 0.0]), (11, [-0.001, 0.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("score", F.lit("clash"))
    df = df.withColumn("vector", whole_numbers(F.col("embedding")))
    assert _got(df) == {(5, 1, 6, 256 * 128), (5, 2, 11, -256)}
    assert _got(df.where("false")) == set()
    assert _got(df.where("vec_id = 5")) == set()


def test_queries_and_rings_never_pass_the_driver(spark):
    """However small both seem to be, neither is broadcast."""
    pairs = spark.createDataFrame([(1, b"q")], "block long, q_matrix binary")
    plan = with_rings(pairs, spark.createDataFrame([(1, b"m")], "block long, matrix binary"))._jdf.queryExecution().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
