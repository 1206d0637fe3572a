"""Server-error and bot models: confusion-matrix laws and save/load round trips."""

import pytest
from pyspark.sql import functions as F

from hitlog.operators.models import ServerErrorModel, confusion_matrix, own_request_features
from hitlog.plans import table_jobs
from hitlog.sources.tables import fresh_path


@pytest.fixture(scope="module")
def folder(tables_dir):
    return f"{tables_dir}/sf0.001"


def _laws(matrix, labels):
    rows = matrix.collect()
    total = sum(r["count"] for r in rows)
    assert total == labels.count()
    per_label = {r["label"]: r["count"] for r in labels.groupBy("label").count().collect()}
    for lab, n in per_label.items():
        assert sum(r["count"] for r in rows if r["label"] == lab) == n
    correct = sum(r["count"] for r in rows if r["label"] == r["prediction"])
    assert correct >= max(per_label.values())
    assert {r["prediction"] for r in rows} <= {0.0, 1.0}


def test_server_error_model(spark, folder):
    rows = table_jobs._error_training_rows(spark, folder).checkpoint(eager=True)
    model = ServerErrorModel.train(rows)
    pred = ServerErrorModel.label(model.predict(rows))
    _laws(confusion_matrix(pred), pred.select("label"))
    path = model.save(spark, fresh_path(spark, "model"))
    with pytest.raises(FileExistsError):
        model.save(spark, path)
    loaded = ServerErrorModel.load(spark, path)
    a = {r["seq"]: r["prediction"] for r in model.predict(rows).select("seq", "prediction").collect()}
    b = {r["seq"]: r["prediction"] for r in loaded.predict(rows).select("seq", "prediction").collect()}
    assert a == b


def test_bot_classifier_laws(spark, folder):
    matrix = table_jobs.train_bot_classifier(spark, folder)
    labelled = table_jobs._labelled_clients(spark, folder)
    _laws(matrix, labelled.select("label"))


def test_bot_scores(spark, folder):
    scored = table_jobs.predict_bot_clients(spark, folder)
    bad = scored.where((F.col("bot_probability") < 0) | (F.col("bot_probability") > 1)).count()
    assert bad == 0
    assert scored.where(F.col("is_bot") != (F.col("bot_probability") > 0.5)).count() == 0
    clients = table_jobs.parse_access_log(spark, folder).select("client").distinct().count()
    assert scored.count() == clients


def test_features_can_be_made_before_the_session_gap(spark):
    """So no text of a request has to go through the steps that find its session."""
    kinds = "seq long, method string, request string, status string, size_in_bytes long, referer string, user_agent string"
    made_up = [(i, "GET", f"/api/{i}?q" if i % 3 else None, "500" if i % 3 else "200", i * 100 if i % 5 else None, "-", None if i % 2 else "curl") for i in range(60)]
    rows = spark.createDataFrame(made_up, kinds)
    gap = F.lit(5.0).alias("datetime_delta_ms_in_session")
    narrow = own_request_features(rows, "seq", "method")
    assert not {"request", "referer", "user_agent"} & set(narrow.columns)
    model = ServerErrorModel.train(rows.select("*", gap), {"maxIter": 5})
    got = [{r.seq: r.probability for r in model.predict(part.select("*", gap)).collect()} for part in (rows, narrow)]
    assert got[0] == got[1] and len(got[0]) == 60
