"""Language identification by words, with character n-grams for words never seen.

Each known word scores its log frequency in each language.  A word that no language
knows is cut into character n-grams: the longest length at which the model knows any
of them decides.  A text's score is the sum over its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlog.llm.words import Words, chunks, find, spans, split_words, sums

#: What a text without letters gets.
UNDETERMINED = "und"
#: The n-grams that tell if a word could belong to a learned language.
FAMILIAR_ORDER = 4


@dataclass
class LanguageModel:
    """``tables[0]`` holds words, ``tables[n]`` character n-grams: sorted hashes and log frequencies."""

    languages: list[str]
    tables: dict[int, tuple[np.ndarray, np.ndarray]]


def _units(words: Words, order: int, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Character n-grams of the chosen words, with a separator at both ends, and each one's word."""
    begin = words.starts[which] - 1
    counts = np.maximum(words.ends[which] + 1 - begin - order + 1, 0)
    return words.stretch(spans(begin, counts), order), np.repeat(np.arange(len(which)), counts)


def _level(counts: list[int], most: int) -> float:
    """How many texts of each language to take, so that ``most`` are taken in all."""
    for i, count in enumerate(sorted(counts)):
        if count * (len(counts) - i) >= most:
            return most / (len(counts) - i)
        most -= count
    return max(counts, default=0)


def fit_languages(
    labelled: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    max_texts: int = 10_000,
    orders: tuple[int, ...] = (1, 2, 3, 4, 5),
) -> LanguageModel:
    """Learn from about ``max_texts`` texts, taken by hash from all that have a language.

    Each language has an equal part of them, and one with fewer texts gives all it has.
    The model keeps all of their words and n-grams, so its size depends on that sample's.
    """
    rows = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    rows = rows.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    level = _level([*sizes.values()], max_texts)
    shares = rows.sparkSession.createDataFrame([(k, min(1.0, level / n)) for k, n in sizes.items()], "lang string, share double")
    rows = rows.join(F.broadcast(shares), "lang").where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.col("share") * (1 << 20))
    rows = rows.select("text", "lang")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for lang, own in pdf.groupby("lang"):
                texts = own["text"].tolist()
                for a, b in chunks(texts, 1 << 21):
                    words = split_words(texts[a:b], letters_only=True)
                    every = np.arange(len(words.hashes))
                    for order in (0, *orders):
                        units = _units(words, order, every)[0] if order else words.hashes
                        units, counts = np.unique(units, return_counts=True)
                        yield pd.DataFrame(
                            {"lang": lang, "n": order, "unit": units.view(np.int64), "count": counts}
                        )

    counts = rows.mapInPandas(count, "lang string, n int, unit long, count long")
    counts = counts.groupBy("lang", "n", "unit").agg(F.sum("count").alias("count"))
    totals = counts.groupBy("lang", "n").agg(F.sum("count").alias("total"))
    table = counts.join(totals, ["lang", "n"]).select("lang", "n", "unit", F.log(F.col("count") / F.col("total")).alias("logp"))
    table = table.toArrow().to_pandas()

    languages = sorted(table["lang"].unique())
    tables = {}
    for order, own in table.groupby("n"):
        keys, at = np.unique(own["unit"].to_numpy().view(np.uint64), return_inverse=True)
        # A language without the unit counts as having seen it less than once.
        logp = np.full((len(keys), len(languages)), own["logp"].min() - 1.0, np.float32)
        logp[at, np.searchsorted(languages, own["lang"])] = own["logp"]
        tables[int(order)] = (keys, logp)
    return LanguageModel(languages, tables)


def score_texts(model: LanguageModel, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Summed log scores per text and language, each text's number of words, and how many are familiar.

    A word that the model knows counts as one familiar word, another by the share of its
    four-letter n-grams that the model knows.
    """
    words = split_words(texts, letters_only=True)
    score = np.zeros((len(words.hashes), len(model.languages)), np.float32)
    familiar = np.ones(len(words.hashes))
    open_ = np.arange(len(words.hashes))
    for order in [0, *sorted((n for n in model.tables if n), reverse=True)]:
        keys, logp = model.tables[order]
        if order == 0:
            at = find(keys, words.hashes)
            score[at >= 0] = logp[at[at >= 0]]
            open_ = np.flatnonzero(at < 0)
            familiar[open_] = 0
            if FAMILIAR_ORDER in model.tables:
                units, word = _units(words, FAMILIAR_ORDER, open_)
                edges = np.searchsorted(word, np.arange(len(open_) + 1))
                familiar[open_] = sums(find(model.tables[FAMILIAR_ORDER][0], units) >= 0, edges) / np.maximum(np.diff(edges), 1)
        elif len(open_):
            units, word = _units(words, order, open_)
            at = find(keys, units)
            word, at = word[at >= 0], at[at >= 0]
            edges = np.searchsorted(word, np.arange(len(open_) + 1))
            known = np.diff(edges)
            score[open_] = sums(logp[at], edges) / np.maximum(known, 1)[:, None]
            open_ = open_[known == 0]
    return sums(score, words.offsets), words.counts(), sums(familiar, words.offsets)


def language_of(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """The language of each text as a struct of ``lang_pred``, ``score`` and ``familiar``.

    ``score`` is the probability of the predicted language among those learned, from
    0 to 1.  A null text, or one without letters, gets ``und`` and score 0, and so does
    every text if the model has no language.  Ties go to the first language by name.
    ``familiar`` is the share of words that look like any learned language.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, familiar double")
    def identify(column: pd.Series) -> pd.DataFrame:
        model = shared.value
        texts = column.fillna("").tolist()
        labels, scores, known = [UNDETERMINED] * len(texts), np.zeros(len(texts)), np.zeros(len(texts))
        for a, b in chunks(texts) if model.languages else ():
            total, count, familiar = score_texts(model, texts[a:b])
            known[a:b] = familiar / np.maximum(count, 1)
            # Marks alone, such as those that follow an emoji, make words but no language.
            count = count * [any(map(str.isalpha, t)) for t in texts[a:b]]
            odds = np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
            scores[a:b] = np.where(count > 0, 1 / odds, 0.0)
            for i in np.flatnonzero(count):
                labels[a + i] = model.languages[total[i].argmax()]
        return pd.DataFrame({"lang_pred": labels, "score": scores, "familiar": known})

    # Declared so, Spark runs it once per text although two fields are read.
    return identify.asNondeterministic()(text)


def held_out(id_col: str = "doc_id") -> Column:
    """True for a fixed quarter of all ids, by CRC-32 of the id as text; false for a null id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))


def with_language(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", **fit) -> DataFrame:
    """Learn from the labelled texts that aren't held out and identify every text.

    Returns ``doc_id``, ``held_out``, ``lang_pred`` and ``score``.
    """
    model = fit_languages(df.where(~held_out(id_col)), text_col, lang_col, **fit)
    found = language_of(df.sparkSession, model, F.col(text_col)).alias("found")
    rows = df.select(F.col(id_col).alias("doc_id"), held_out(id_col).alias("held_out"), found)
    return rows.select("doc_id", "held_out", "found.lang_pred", "found.score")


def keep_identified(df: DataFrame, text_col: str = "text", lang_col: str = "lang", min_familiar: float = 0.5, **fit) -> DataFrame:
    """The rows of ``df`` whose language is known; columns and texts stay as they are.

    A text without letters goes, as does one in a language that was never learned: fewer than
    ``min_familiar`` of its words look like any learned language.
    """
    model = fit_languages(df, text_col, lang_col, **fit)
    found = df.withColumn("_language_found", language_of(df.sparkSession, model, F.col(text_col)))
    known = (F.col("_language_found.lang_pred") != UNDETERMINED) & (F.col("_language_found.familiar") >= min_familiar)
    return found.where(known).drop("_language_found")
