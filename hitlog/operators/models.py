"""Classifiers on request and client features, with Spark ML.

Two models share one shape: features are built with DataFrame expressions
(fitted scaling and encoding where needed), then a ``PipelineModel`` of a
``VectorAssembler`` and a classifier is trained.  A model saves as a folder
holding the Spark ML pipeline and the fitted feature values, and predicts the
same after loading.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlog.operators.features import FittedFeatures, apply_features, fit_features
from hitlog.operators.ordering import default_groups
from hitlog.sources.tables import path_exists

# Agent words that mark scripted clients.
BOT_AGENT_WORDS = ("bot", "crawl", "spider", "scanner", "python", "curl", "wget", "headless", "http-client")


def _log1p(c: Column) -> Column:
    return F.log1p(F.greatest(F.coalesce(c.cast("double"), F.lit(0.0)), F.lit(0.0)))


def own_request_features(rows: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep`` and all features of parsed requests but the session gap, without the texts behind them."""
    req = F.coalesce(F.col("request"), F.lit(""))
    return rows.select(
        *keep,
        _log1p(F.col("size_in_bytes")).alias("f_size"),
        F.col("size_in_bytes").isNull().cast("double").alias("f_size_missing"),
        F.log1p(F.length(req).cast("double")).alias("f_path_len"),
        req.contains("?").cast("double").alias("f_query"),
        req.startswith("/api").cast("double").alias("f_api"),
        req.startswith("/static").cast("double").alias("f_static"),
        (F.coalesce(F.col("referer"), F.lit("-")) == "-").cast("double").alias("f_no_referer"),
        F.col("user_agent").isNull().cast("double").alias("f_no_agent"),
    )


def request_feature_frame(rows: DataFrame) -> DataFrame:
    """Numeric request features from parsed columns and the session gap; no status.

    ``rows`` may come from :func:`own_request_features`; then only the session gap is added.
    """
    rows = rows if "f_size" in rows.columns else own_request_features(rows, "*")
    return rows.withColumn("f_session_gap", _log1p(F.col("datetime_delta_ms_in_session")))


REQUEST_FEATURES = (
    "f_size",
    "f_size_missing",
    "f_session_gap",
    "f_path_len",
    "f_query",
    "f_api",
    "f_static",
    "f_no_referer",
    "f_no_agent",
)


class ServerErrorModel:
    """Predicts whether a request is a server error (status '500')."""

    def __init__(self, fitted: FittedFeatures, pipeline: PipelineModel):
        self.fitted = fitted
        self.pipeline = pipeline

    @staticmethod
    def label(rows: DataFrame) -> DataFrame:
        return rows.withColumn("label", (F.col("status") == "500").cast("double"))

    def _features(self, rows: DataFrame) -> DataFrame:
        return apply_features(request_feature_frame(rows), self.fitted)

    def feature_columns(self) -> list[str]:
        from hitlog.operators.features import indicator_name

        ind = [indicator_name(c, v) for c, vals in self.fitted.categories.items() for v in vals]
        return ind + list(REQUEST_FEATURES)

    @classmethod
    def train(cls, rows: DataFrame, params: Mapping | None = None) -> ServerErrorModel:
        """Fit on sessionized request rows; ``params`` go to ``LogisticRegression``."""
        base = request_feature_frame(rows)
        fitted = fit_features(base, scale=[], encode=["method"])
        model = cls(fitted, None)
        data = cls.label(model._features(rows))
        lr = LogisticRegression(
            featuresCol="features", labelCol="label", **({"maxIter": 50, "regParam": 0.0} | dict(params or {}))
        )
        assembler = VectorAssembler(inputCols=model.feature_columns(), outputCol="features")
        model.pipeline = Pipeline(stages=[assembler, lr]).fit(data)
        return model

    def predict(self, rows: DataFrame) -> DataFrame:
        """Adds ``probability`` (of status 500) and ``prediction`` (probability > 0.5)."""
        out = self.pipeline.transform(self._features(rows))
        out = out.withColumn("_p", vector_to_array("probability")[1])
        return (
            out.withColumn("probability", F.col("_p"))
            .withColumn("prediction", (F.col("_p") > 0.5).cast("double"))
            .drop("_p")
        )

    def save(self, spark: SparkSession, path: str, overwrite: bool = False) -> str:
        if path_exists(spark, path) and not overwrite:
            raise FileExistsError(f"{path} exists; pass overwrite=True to replace it")
        writer = self.pipeline.write()
        if overwrite:
            writer = writer.overwrite()
        writer.save(f"{path}/pipeline")
        self.fitted.save(spark, f"{path}/features", mode="overwrite")
        return path

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ServerErrorModel:
        return cls(FittedFeatures.load(spark, f"{path}/features"), PipelineModel.load(f"{path}/pipeline"))


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """``(label, prediction, count)`` for each pair that occurs."""
    return predictions.groupBy("label", "prediction").agg(F.count(F.lit(1)).cast("bigint").alias("count"))


# ---- client (bot) model -----------------------------------------------------


def client_features(requests: DataFrame) -> DataFrame:
    """One row per client of its request behaviour (one grouped aggregate).

    ``requests`` holds one row per ``seq`` with client, method, request,
    status, size, referer, user_agent and ``ts``.
    """
    agent = F.lower(F.coalesce(F.col("user_agent"), F.lit("")))
    botty = F.lit(False)
    for w in BOT_AGENT_WORDS:
        botty = botty | agent.contains(w)
    n = F.count(F.lit(1))
    span_s = (F.max(F.unix_micros("ts")) - F.min(F.unix_micros("ts"))) / 1e6
    agg = requests.groupBy("client").agg(
        n.alias("_n"),
        F.avg((F.col("method") == "GET").cast("double")).alias("f_get"),
        F.avg((F.col("method") == "HEAD").cast("double")).alias("f_head"),
        F.avg((~F.col("method").isin("GET", "HEAD", "POST")).cast("double")).alias("f_other_method"),
        F.avg(F.col("status").startswith("4").cast("double")).alias("f_4xx"),
        F.avg(F.col("status").startswith("5").cast("double")).alias("f_5xx"),
        F.avg((F.coalesce(F.col("referer"), F.lit("-")) == "-").cast("double")).alias("f_no_referer"),
        F.avg(botty.cast("double")).alias("f_bot_agent"),
        F.avg(F.col("request").startswith("/static").cast("double")).alias("f_static"),
        F.avg(F.col("request").contains("?").cast("double")).alias("f_query"),
        F.approx_count_distinct("request").alias("_paths"),
        F.approx_count_distinct("user_agent").alias("_agents"),
        span_s.alias("_span"),
    )
    return agg.select(
        "client",
        F.log1p(F.col("_n").cast("double")).alias("f_requests"),
        "f_get",
        "f_head",
        "f_other_method",
        "f_4xx",
        "f_5xx",
        "f_no_referer",
        "f_bot_agent",
        "f_static",
        "f_query",
        (F.col("_paths") / F.col("_n")).alias("f_path_ratio"),
        F.log1p(F.col("_agents").cast("double")).alias("f_agents"),
        F.log1p(F.coalesce(F.col("_n") / (F.col("_span") / 3600.0 + 1.0), F.lit(0.0))).alias("f_rate"),
    )


CLIENT_FEATURES = (
    "f_requests",
    "f_get",
    "f_head",
    "f_other_method",
    "f_4xx",
    "f_5xx",
    "f_no_referer",
    "f_bot_agent",
    "f_static",
    "f_query",
    "f_path_ratio",
    "f_agents",
    "f_rate",
)


def train_client_model(labelled: DataFrame, params: Mapping | None = None) -> PipelineModel:
    """Random forest on client features; ``labelled`` has the features and ``label``."""
    rf = RandomForestClassifier(
        featuresCol="features", labelCol="label", **({"numTrees": 50, "maxDepth": 8, "seed": 7} | dict(params or {}))
    )
    assembler = VectorAssembler(inputCols=list(CLIENT_FEATURES), outputCol="features")
    return Pipeline(stages=[assembler, rf]).fit(labelled)


def score_clients(model: PipelineModel, features: DataFrame) -> DataFrame:
    """``(client, bot_probability, is_bot)`` for every client row of ``features``."""
    out = model.transform(features)
    p = vector_to_array("probability")[1]
    return out.select("client", p.alias("bot_probability"), (p > 0.5).alias("is_bot"))


def cross_validate_clients(labelled: DataFrame, folds: int = 5, params: Mapping | None = None) -> DataFrame:
    """Score each client with a model trained on the other folds only.

    Returns ``client, label, fold, bot_probability, prediction``.  The fold depends on the
    client's text alone.  Where the other folds hold one label, that is the answer; where
    they hold no client, the probability is 0.5.
    """
    spark = labelled.sparkSession
    fold = F.pmod(F.xxhash64("client"), F.lit(folds)).cast("int")
    # One fixed order of rows, since a forest draws its samples from them in order.
    rows = labelled.withColumn("fold", fold).repartition(default_groups(spark), "client").sortWithinPartitions("client")
    rows = rows.checkpoint(eager=True)
    scored = []
    for k in range(folds):
        train, held_out = rows.where(F.col("fold") != k), rows.where(F.col("fold") == k)
        found = [r["label"] for r in train.select("label").distinct().collect()]
        if len(found) > 1:
            p = vector_to_array("probability")[1]
            held_out = train_client_model(train, params).transform(held_out)
        else:
            p = F.lit(found[0] if found else 0.5)
        scored.append(held_out.select("client", "label", "fold", p.alias("bot_probability")))
    every = reduce(DataFrame.unionByName, scored)
    return every.withColumn("prediction", (F.col("bot_probability") > 0.5).cast("double"))


def bot_metrics(scored: DataFrame) -> DataFrame:
    """One row: clients, accuracy, and precision and recall for bots (null where undefined)."""
    said, true = F.col("prediction") == 1, F.col("label") == 1
    return scored.agg(
        F.count(F.lit(1)).alias("clients"),
        F.avg((said == true).cast("double")).alias("accuracy"),
        F.try_divide(F.count_if(said & true), F.count_if(said)).alias("precision"),
        F.try_divide(F.count_if(said & true), F.count_if(true)).alias("recall"),
    )


# ---- kinds of sessions --------------------------------------------------------


class SessionGroups:
    """Groups sessions by length, duration, bytes and distinct pages, with k-means."""

    FIGURES = ("num_requests", "duration_ms", "total_bytes", "distinct_requests")

    def __init__(self, fitted: FittedFeatures, clusters: KMeansModel | None):
        self.fitted, self.clusters = fitted, clusters

    @classmethod
    def _logs(cls, sessions: DataFrame) -> DataFrame:
        return sessions.select("session_global_id", *[_log1p(F.col(c)).alias(c) for c in cls.FIGURES])

    def _points(self, sessions: DataFrame) -> DataFrame:
        points = apply_features(self._logs(sessions), self.fitted, first=("session_global_id",))
        return VectorAssembler(inputCols=list(self.FIGURES), outputCol="features").transform(points)

    @classmethod
    def fit(cls, sessions: DataFrame, groups: int = 8, seed: int = 7) -> SessionGroups:
        """Fit scaling and groups on rows of ``session_summary``; without rows there are no groups."""
        fitted = fit_features(cls._logs(sessions), scale=cls.FIGURES, encode=[])
        model = cls(fitted, None)
        if None not in fitted.bounds["num_requests"]:
            means = KMeans(k=groups, seed=seed, maxIter=100, tol=1e-5)
            model.clusters = means.fit(model._points(sessions))
        return model

    def assign(self, sessions: DataFrame) -> DataFrame:
        """``session_global_id`` and ``group_id``, the nearest group."""
        if self.clusters is None:
            return sessions.select("session_global_id", F.lit(None).cast("int").alias("group_id"))
        found = self.clusters.transform(self._points(sessions))
        return found.select("session_global_id", F.col("prediction").cast("int").alias("group_id"))

    def save(self, spark: SparkSession, path: str) -> str:
        self.fitted.save(spark, f"{path}/features")
        if self.clusters is not None:
            self.clusters.save(f"{path}/clusters")
        return path

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SessionGroups:
        clusters = KMeansModel.load(f"{path}/clusters") if path_exists(spark, f"{path}/clusters") else None
        return cls(FittedFeatures.load(spark, f"{path}/features"), clusters)
