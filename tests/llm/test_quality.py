"""Quality classifier: accuracy on labels it hasn't seen, co-training, odd rows."""

import numpy as np
from pyspark.sql import functions as F

from hitlog.llm import quality
from hitlog.llm.quality import co_train, keep_good, with_quality
from hitlog.sources.tables import read_table


def test_held_out_accuracy(spark, tables_dir):
    folder = f"{tables_dir}/sf0.1"
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    found = with_quality(docs, labels.where("doc_id % 3 != 0"))
    found = found.join(labels.where("doc_id % 3 = 0").withColumnRenamed("quality", "truth"), "doc_id")
    bad, good = (found.where(f"truth = {k}").agg(F.avg(F.col("rejected").cast("int"))).first()[0] for k in (0, 1))
    assert bad > 0.9 and good < 0.01, (bad, good)


def test_sure_view_teaches_the_other():
    """Made-up views: the first tells good from bad, the second too, but has few labels of one kind."""
    rng = np.random.default_rng(0)
    truth = rng.integers(0, 2, 4000)
    views = [np.eye(2, dtype=np.float32)[truth] + rng.normal(0, s, (4000, 2)).astype(np.float32) for s in (0.2, 0.4)]
    labels = np.where(np.arange(4000) < 200, truth, -1)
    model = co_train(*views, labels)
    assert ((model.probability(*views) > 0.5) == truth)[200:].mean() > 0.97
    noise = rng.normal(size=(4000, 2)).astype(np.float32)
    assert ((co_train(views[0], noise, labels).probability(views[0], noise) > 0.5) == truth).mean() > 0.97


def test_all_unlabelled_documents_teach(spark, monkeypatch):
    """Made-up documents, more than any sample holds: each one without a label is scored in every step."""
    seen = []
    learn = quality._learn

    def watched(views, y, others, start):
        def count(learners):
            found = others(learners)
            d = len(start[0])
            seen.append(found[0] + found[2 + d + d * d])
            return found

        return learn(views, y, count, start)

    monkeypatch.setattr(quality, "_learn", watched)
    texts = F.when(F.col("id") % 3 > 0, "a plain line of words, and more of it.").otherwise("BUY!! NOW!! BUY!!")
    source = F.when(F.col("id") % 3 > 0, "good").otherwise("bad")
    df = spark.range(20_000).select(F.col("id").alias("doc_id"), texts.alias("text"), source.alias("source"), F.lit("en").alias("lang"), F.lit(9).alias("n_chars"))
    labels = df.where("doc_id < 200").select("doc_id", (F.col("doc_id") % 3 > 0).cast("int").alias("quality"))
    quality.fit_quality(df, labels)
    assert seen and set(seen) == {19_800}


def test_few_labels_make_a_model_whatever_the_order(spark, docs):
    """Made-up documents of two kinds, five of which have a label."""
    good = [{"doc_id": i, "text": f"a plain line of words number {i}, and more of it.", "source": "s"} for i in range(30)]
    bad = [{"doc_id": 100 + i, "text": "BUY!! NOW!! " * 9, "source": "t"} for i in range(30)]
    labels = spark.createDataFrame([(1, 1), (2, 1), (3, 1), (101, 0), (102, 0)], "doc_id long, quality int")
    found = [{r.doc_id: r.quality for r in with_quality(docs(*rows).coalesce(1), labels).collect()} for rows in (good + bad, bad[::-1] + good[::-1])]
    assert min(found[0][i] for i in range(30)) > 0.5 > max(found[0][100 + i] for i in range(30))
    assert all(abs(found[1][i] - q) < 1e-3 for i, q in found[0].items())


def test_odd_rows(spark, docs):
    good = [{"doc_id": i, "text": f"a plain line of words number {i}, and more of it.", "source": "s"} for i in range(40)]
    bad = [{"doc_id": 100 + i, "text": "BUY!! NOW!! " * 9, "source": None} for i in range(40)]
    df = docs(*good, *bad, (1, None), (None, ""), (None, "word " * 90_000)).withColumn("quality", F.lit("clash"))
    labels = spark.createDataFrame([(i, 1) for i in range(30)] + [(100 + i, 0) for i in range(30)] + [(None, 1), (5, None)], "doc_id long, quality int")
    kept = keep_good(df, labels)
    assert kept.columns == df.columns
    ids = [r.doc_id for r in kept.collect() if r.doc_id is not None]
    assert set(range(40)) <= set(ids) and max(ids) < 100
    assert keep_good(df, labels.where("quality = 1")).count() == df.count()
    assert with_quality(df.where("false"), labels).count() == 0
