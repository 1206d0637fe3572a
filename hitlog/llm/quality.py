"""Quality classifier by co-training: what a text says, and what is known about its page.

Two logistic models see two views of a document.  The text view holds the shape of the
writing and hashed words; the metadata view holds source, language and length.  Over a few
rounds each model labels those of all unlabelled documents that it is sure of, and the
other learns from them, by sums that each partition adds up.  The two are then calibrated
together on labelled documents that neither has seen.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlog.llm.words import chunks, mix, split_words, sums
from hitlog.sources.tables import stored

#: Hashed word features of the text view, and buckets for each metadata column.
WORD_BUCKETS = 256
META_BUCKETS = 64
SHAPE = 12
#: Tasks that add up the partitions' sums first; a last one adds up theirs.
ADDING_TASKS = 64


def text_view(texts: list[str]) -> np.ndarray:
    """Shape of the writing (shares of capitals, signs, digits, repeats ...) and hashed words."""
    out = np.zeros((len(texts), SHAPE + WORD_BUCKETS), np.float32)
    for a, b in chunks(texts):
        own = texts[a:b]
        words = split_words(own)
        counts = words.counts()
        some = np.maximum(counts, 1)
        codes = np.frombuffer("\n".join([*own, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
        ends = np.concatenate([[0], np.cumsum([len(t) + 1 for t in own])])
        size = np.maximum(np.diff(ends), 1)
        share = lambda mask: sums(mask.astype(np.float32), ends) / size
        doc = np.repeat(np.arange(b - a), counts)
        # A word that equals the one before it, and the number of different words.
        same = np.append(False, (words.hashes[1:] == words.hashes[:-1]) & (doc[1:] == doc[:-1]))[: len(doc)]
        order = np.lexsort((words.hashes, doc))
        new = np.ones(len(doc), bool)
        new[1:] = (words.hashes[order][1:] != words.hashes[order][:-1]) | (doc[order][1:] != doc[order][:-1])
        lengths = (words.ends - words.starts).astype(np.float32)
        shape = out[a:b]
        shape[:, 0] = share((codes >= 65) & (codes <= 90))
        shape[:, 1] = share((codes >= 48) & (codes <= 57))
        shape[:, 2] = share(codes == 33)
        shape[:, 3] = share(codes == 124)
        shape[:, 4] = share((codes < 128) & (codes > 32) & ~_LETTERS[np.minimum(codes, 127)])
        shape[:, 5] = share((codes == 46) | (codes == 44))
        shape[:, 6] = share(codes <= 32)
        shape[:, 7] = sums(same, words.offsets) / some
        shape[:, 8] = sums(new, words.offsets) / some
        shape[:, 9] = sums(lengths, words.offsets) / some / 10
        shape[:, 10] = np.log1p(counts) / 10
        shape[:, 11] = counts == 0
        bucket = (words.hashes & np.uint64(WORD_BUCKETS - 1)).astype(np.int64)
        bag = np.bincount(doc * WORD_BUCKETS + bucket, minlength=(b - a) * WORD_BUCKETS)
        shape[:, SHAPE:] = np.sqrt(bag.reshape(b - a, WORD_BUCKETS) / some[:, None])
    return out


_LETTERS = np.array([chr(c).isalnum() for c in range(128)])


def metadata_view(values: pd.DataFrame) -> np.ndarray:
    """Hashed values of each metadata column; numbers by the power of two below them."""
    out = np.zeros((len(values), META_BUCKETS * max(values.shape[1], 1)), np.float32)
    for k, name in enumerate(values):
        column = values[name]
        if pd.api.types.is_numeric_dtype(column):
            column = np.log2(column.fillna(0).clip(lower=0).astype(float) + 1).astype(int)
        hashes = mix(pd.util.hash_array(column.astype(str).to_numpy(object)))
        out[np.arange(len(values)), k * META_BUCKETS + (hashes & np.uint64(META_BUCKETS - 1)).astype(int)] = 1
    return out


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, steps: int = 150, l2: float = 1e-3) -> np.ndarray:
    """Weights and, last, the bias of a logistic model, by accelerated gradient steps."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    w = ahead = np.zeros(x.shape[1])
    rate = 4.0 / max(float((x * x).sum(axis=1).max()), 1e-6)
    for t in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30)))
        slope = x.T @ (weight * (p - y)) / weight.sum() + l2 * ahead
        before, w = w, ahead - rate * slope
        ahead = w + t / (t + 3) * (w - before)
    return w


def _logit(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return np.clip(x @ w[:-1] + w[-1], -30, 30)


@dataclass
class QualityModel:
    """Scale and weights of each view, and how their scores add up."""

    centre: tuple[np.ndarray, np.ndarray]
    views: tuple[np.ndarray, np.ndarray]
    combine: np.ndarray

    def probability(self, text: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        """Of good quality, from both views."""
        scores = np.stack([_logit(x - c, w) for x, c, w in zip((text, metadata), self.centre, self.views)], axis=1)
        return 1 / (1 + np.exp(-_logit(scores, self.combine)))


def _slopes(x: np.ndarray, y: np.ndarray, weight: np.ndarray, w: np.ndarray) -> np.ndarray:
    """Weight, loss, gradient and curvature of a logistic model, summed over rows, as one vector."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    z = np.clip(x @ w, -30, 30)
    p = 1 / (1 + np.exp(-z))
    curve = (x * (weight * p * (1 - p))[:, None].astype(np.float32)).T @ x
    return np.concatenate([[weight.sum(), (weight * (np.logaddexp(0, z) - y * z)).sum()], x.T @ (weight * (p - y)), curve.ravel()])


@dataclass
class Lesson:
    """Each view's centre, its weights as a teacher, the scores up to and from which it is
    sure of bad and good, and its weights as a learner."""

    centre: tuple[np.ndarray, np.ndarray]
    teachers: list[np.ndarray]
    bars: list[tuple[float, float]]
    learners: list[np.ndarray]

    def sums(self, *views: np.ndarray) -> np.ndarray:
        """For both learners, the slopes over rows that the other view calls bad, and good."""
        views = [x - c for x, c in zip(views, self.centre)]
        out = []
        for k, x in enumerate(views):
            score = _logit(views[1 - k], self.teachers[1 - k])
            low, high = self.bars[1 - k]
            for label, sure in ((0, score <= low), (1, score >= high)):
                out.append(_slopes(x[sure], np.full(sure.sum(), label), np.ones(sure.sum()), self.learners[k]))
        return np.concatenate(out)


def co_train(
    text: np.ndarray,
    metadata: np.ndarray,
    labels: np.ndarray,
    rounds: int = 3,
    sure: float = 0.95,
    unlabelled: Callable[[Lesson], np.ndarray] | None = None,
) -> QualityModel:
    """Co-train on rows whose label is 1 (good), 0 (bad) or -1 (unknown).

    ``unlabelled`` returns a lesson's sums over rows that are kept elsewhere; without it
    they are taken over the unknown rows given.  Every fourth row of each label is kept aside;
    where a label has a single row, all labelled rows also teach.
    A view hands on its labels only above a confidence at which it was right on ``sure``
    of those rows, so a view that knows nothing teaches nothing.
    """
    centre = (text.mean(axis=0), metadata.mean(axis=0))
    views = (text - centre[0], metadata - centre[1])
    known = np.flatnonzero(labels >= 0)
    aside = np.concatenate([known[labels[known] == label][::4] for label in (0, 1)])
    taught = np.setdiff1d(known, aside)
    if len(np.unique(labels[taught])) < 2:
        taught = known
    unlabelled = unlabelled or (lambda lesson: lesson.sums(text[labels < 0], metadata[labels < 0]))
    y = labels[taught].astype(float)
    weight = np.where(y == 1, 0.5 / max(y.mean(), 1e-9), 0.5 / max(1 - y.mean(), 1e-9))
    models = [fit_logistic(x[taught], y, weight) for x in views]
    for _ in range(rounds - 1):
        bars = [_sure_scores(_logit(x[aside], w), labels[aside], sure) for x, w in zip(views, models)]
        models = _learn([x[taught] for x in views], y, lambda learners: unlabelled(Lesson(centre, models, bars, learners)), models)
    scores = np.stack([_logit(x[aside], w) for x, w in zip(views, models)], axis=1).astype(np.float32)
    truth = labels[aside].astype(float)
    spread = np.maximum(np.abs(scores).max(axis=0), 1e-6)
    combine = fit_logistic(scores / spread, truth, np.ones(len(truth)), steps=600, l2=1e-4)
    return QualityModel(centre, (models[0], models[1]), np.append(combine[:2] / spread, combine[2]))


def _learn(
    views: list[np.ndarray], y: np.ndarray, others: Callable[[list[np.ndarray]], np.ndarray], start: list[np.ndarray], steps: int = 6, l2: float = 1e-3
) -> list[np.ndarray]:
    """Newton steps of both views on labelled rows and on what the other view calls the rest.

    A row that a view labelled counts half, and all of them together at most as much as the
    labelled ones, so mistakes of a view don't outvote true labels in a large corpus.
    """
    now, best = list(start), [(np.inf, w) for w in start]
    for _ in range(steps):
        found, at = others(now), 0
        for k, x in enumerate(views):
            d = len(now[k])
            bad, good = found[at : at + 2 * (2 + d + d * d)].reshape(2, -1)
            at += 2 * len(bad)
            part = min(0.5, len(y) / max(bad[0] + good[0], 1))
            share = (y.sum() + part * good[0]) / (len(y) + part * (bad[0] + good[0]))
            for_bad, for_good = 0.5 / max(1 - share, 1e-9), 0.5 / max(share, 1e-9)
            total = _slopes(x, y, np.where(y == 1, for_good, for_bad), now[k]) + part * (for_bad * bad + for_good * good)
            total /= total[0]
            loss = total[1] + l2 / 2 * now[k] @ now[k]
            if loss > best[k][0]:
                now[k] = (now[k] + best[k][1]) / 2
                continue
            best[k] = (loss, now[k])
            now[k] = now[k] - np.linalg.solve(total[2 + d :].reshape(d, d) + l2 * np.eye(d), total[2 : 2 + d] + l2 * now[k])
    return [w for _, w in best]


def _sure_scores(score: np.ndarray, labels: np.ndarray, sure: float) -> tuple[float, float]:
    """The scores up to which a view is sure of bad documents, and from which on of good ones."""
    bars = []
    for label, sign in ((0, -1), (1, 1)):
        order = np.argsort(-sign * score)
        right = np.cumsum(labels[order] == label) / np.arange(1, len(order) + 1)
        # Rows that score alike are called alike.  Scores of equal rows differ by rounding.
        ends = np.append(np.abs(np.diff(score[order])) > 1e-4, True)
        enough = np.flatnonzero((right >= sure) & ends & (np.arange(len(order)) >= 9))
        bars.append(float(score[order[enough[-1]]]) - sign * 5e-5 if len(enough) else sign * np.inf)
    return bars[0], bars[1]


def fit_quality(
    df: DataFrame,
    labels: DataFrame,
    metadata: tuple[str, ...] = ("source", "lang", "n_chars"),
    id_col: str = "doc_id",
    text_col: str = "text",
    max_labelled: int = 12_000,
) -> QualityModel | None:
    """Fit on about ``max_labelled`` labelled documents, by hash, and on all others.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); of several labels the
    lowest counts.  Returns None unless both kinds are among them.  The model doesn't
    depend on the order in which the documents are read.
    """
    known = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("_label"))
    place = F.pmod(F.xxhash64(F.lit(7), "doc_id"), F.lit(1 << 20))
    share = min(1.0, max_labelled / max(known.count(), 1))
    # At most about max_labelled rows of two numbers, so every task can hold them.
    known = F.broadcast(known.where(place < int(share * (1 << 20)) + 1))
    rows = df.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("_text"), *metadata)
    rows = rows.join(known, "doc_id", "left").withColumn("_place", F.xxhash64("doc_id"))

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            both = np.hstack([text_view(pdf["_text"].tolist()), metadata_view(pdf[[*metadata]])])
            yield pd.DataFrame({"place": pdf["_place"], "label": pdf["_label"].fillna(-1).astype(int), "x": [r.tobytes() for r in both.astype(np.float16)]})

    rows = stored(rows.mapInPandas(features, "place long, label int, x binary"), "quality-views")
    got = rows.where("label >= 0").toPandas().sort_values(["place", "x"], ignore_index=True)
    if not {0, 1} <= set(got["label"]):
        return None

    def views(column: pd.Series) -> tuple[np.ndarray, np.ndarray]:
        x = np.frombuffer(b"".join(column), np.float16).reshape(len(column), -1).astype(np.float32)
        return x[:, : SHAPE + WORD_BUCKETS], x[:, SHAPE + WORD_BUCKETS :]

    def over_all(lesson: Lesson) -> np.ndarray:
        def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = sum(lesson.sums(*views(pdf["x"])) for pdf in batches if len(pdf))
            if np.ndim(total):
                yield pd.DataFrame({"sums": [total.astype(np.float32).tobytes()]})

        def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = sum(np.frombuffer(one, np.float32).astype(float) for pdf in batches for one in pdf["sums"])
            if np.ndim(total):
                yield pd.DataFrame({"sums": [total.astype(np.float32).tobytes()]})

        found = rows.where("label < 0").select("x").mapInPandas(measure, "sums binary")
        found = found.repartition(ADDING_TASKS).mapInPandas(add, "sums binary").repartition(1).mapInPandas(add, "sums binary").toPandas()
        if not len(found):
            return lesson.sums(*(np.zeros((0, len(c)), np.float32) for c in lesson.centre))
        return np.frombuffer(found["sums"][0], np.float32).astype(float)

    return co_train(*views(got["x"]), got["label"].to_numpy(), unlabelled=over_all)


def quality_of(spark: SparkSession, model: QualityModel | None, text: Column, *metadata: Column) -> Column:
    """The probability that a document is good, from 0 to 1; 1 for all where there is no model.

    A null text counts as empty.  Null metadata is a value of its own.
    """
    if model is None:
        return F.lit(1.0)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series, *columns: pd.Series) -> pd.Series:
        own, known = texts.fillna("").tolist(), pd.concat(columns, axis=1, keys=range(len(columns)))
        out = np.zeros(len(own))
        for a, b in chunks(own, 1 << 21):
            out[a:b] = shared.value.probability(text_view(own[a:b]), metadata_view(known.iloc[a:b]))
        return pd.Series(out)

    return score.asNondeterministic()(text, *metadata)


def with_quality(df: DataFrame, labels: DataFrame, metadata: tuple[str, ...] = ("source", "lang", "n_chars"), threshold: float = 0.5, **fit) -> DataFrame:
    """Score every document: ``doc_id``, ``quality`` (probability) and ``rejected`` (below ``threshold``)."""
    model = fit_quality(df, labels, metadata, **fit)
    scored = df.select("doc_id", quality_of(df.sparkSession, model, F.col("text"), *map(F.col, metadata)).alias("quality"))
    return scored.withColumn("rejected", F.col("quality") < threshold)


def keep_good(df: DataFrame, labels: DataFrame, metadata: tuple[str, ...] = ("source", "lang", "n_chars"), threshold: float = 0.5, **fit) -> DataFrame:
    """The rows of ``df`` that the classifier doesn't reject, with their columns as they are."""
    model = fit_quality(df, labels, metadata, **fit)
    scored = df.withColumn("_quality_found", quality_of(df.sparkSession, model, F.col("text"), *map(F.col, metadata)))
    return scored.where(F.col("_quality_found") >= threshold).drop("_quality_found")
