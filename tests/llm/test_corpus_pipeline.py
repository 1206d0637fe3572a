"""The stages from documents to packed sequences, one after another."""

import corpus_pipeline
from pyspark.sql import functions as F

from hitlog.sources.tables import read_table, stored


def test_stages_take_effect(spark, tables_dir, docs):
    folder = f"{tables_dir}/sf0.01"
    every = read_table(spark, folder, "documents")
    original = every.where(F.length("text") > 2000).orderBy("doc_id").first()
    copies = [{"doc_id": 10**9 + i, "text": original.text, "lang": original.lang, "source": original.source} for i in range(3)]
    foreign = {"doc_id": -1, "text": "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan"}
    rows = every.unionByName(docs(*copies, foreign))

    assert [name for name, _ in corpus_pipeline.STAGES] == ["language", "quality", "near_copies", "mixing", "packing"]
    ids = {}
    for name, stage in corpus_pipeline.STAGES:
        rows = stored(stage(spark, rows, folder), name)
        ids[name] = {r.doc_id for r in rows.select("doc_id").distinct().collect()}
        assert name == "packing" or set(every.columns) <= set(rows.columns)
    assert -1 not in ids["language"] and len(ids["language"]) >= 0.99 * (every.count() + 3)
    assert len(ids["quality"]) < len(ids["language"]) and ids["quality"] <= ids["language"]
    assert len(ids["near_copies"] & {original.doc_id, *(c["doc_id"] for c in copies)}) <= 1
    assert ids["packing"] == ids["mixing"] <= ids["near_copies"]
