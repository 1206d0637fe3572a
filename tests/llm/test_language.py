"""Language identification: held-out accuracy, unseen words, odd rows."""

import random

from pyspark.sql import functions as F

from hitlog.llm.language import fit_languages, keep_identified, language_of, with_language
from hitlog.sources.tables import read_table

#: Made-up syllables per made-up language.
SYLLABLES = {"aa": ["ka", "ko", "mi", "ta"], "bb": ["sch", "ung", "ver", "ein"], "cc": ["ção", "lh", "es", "ão"]}


def _text(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 5))) for _ in range(n))


def test_held_out_accuracy_on_documents(spark, tables_dir):
    docs = read_table(spark, f"{tables_dir}/sf0.01", "documents")
    found = with_language(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out and lang is not null")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_unseen_words_fall_back_to_ngrams(spark, docs):
    rng = random.Random(1)
    rows = [{"doc_id": i, "text": _text(rng, l, 40), "lang": l} for i, l in enumerate([*SYLLABLES] * 8)]
    model = fit_languages(docs(*rows))
    new = docs((1, "kakokomitakamitako"), (2, "VERSCHUNGSCHVEREIN"), (3, "çãolhlhesãoçãoes"), (4, "漢字"))
    got = {r.doc_id: r for r in new.select("doc_id", language_of(spark, model, new.text).alias("f")).select("doc_id", "f.*").collect()}
    assert [got[i].lang_pred for i in (1, 2, 3)] == ["aa", "bb", "cc"]
    assert all(0 <= r.score <= 1 for r in got.values())


def test_rare_language_is_learned_from_a_small_sample(spark, docs):
    """Made-up texts: three of one language among thousands of another."""
    rng = random.Random(2)
    rows = [{"doc_id": i, "text": _text(rng, "aa", 5), "lang": "aa"} for i in range(3000)]
    rows += [{"doc_id": 9000 + i, "text": _text(rng, "bb", 5), "lang": "bb"} for i in range(3)]
    model = fit_languages(docs(*rows), max_texts=30)
    assert model.languages == ["aa", "bb"]
    got = docs((1, "verschung einung")).select(language_of(spark, model, F.col("text")).alias("f")).first()
    assert got.f.lang_pred == "bb"


def test_odd_rows(spark, docs):
    rows = [{"doc_id": i, "text": "ka ko mi", "lang": "aa"} for i in range(9)]
    df = docs(*rows, (10, None), (11, ""), (12, "123 %%"), (13, "\u2764\ufe0f 5"), (None, "mi " * 90_000), {"doc_id": 14, "text": None, "lang": "zz"})
    got = {r.doc_id: (r.lang_pred, r.score) for r in with_language(df).collect()}
    assert got[10] == got[11] == got[12] == got[13] == got[14] == ("und", 0.0)
    assert got[None] == got[1] == ("aa", 1.0)
    extra = df.withColumn("score", F.lit("x")).withColumn("lang_pred", F.lit("y"))
    kept = keep_identified(df)
    assert kept.columns == df.columns and kept.count() == 10
    assert keep_identified(extra).count() == 10
    assert with_language(df.where("false")).count() == 0
    assert {r.lang_pred for r in with_language(df.withColumn("lang", F.lit(None).cast("string"))).collect()} == {"und"}


def test_texts_in_unlearned_languages_go(spark, tables_dir, docs):
    """Real sentences in languages that the documents don't have; the documents stay."""
    known = read_table(spark, f"{tables_dir}/sf0.01", "documents")
    foreign = [
        "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan",
        "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw",
        "Все люди рождаются свободными и равными в своем достоинстве и правах",
        "人人生而自由,在尊严和权利上一律平等",
    ]
    rows = known.unionByName(docs(*[(-1 - i, text) for i, text in enumerate(foreign)]))
    kept = {r.doc_id for r in keep_identified(rows).select("doc_id").collect()}
    every = {r.doc_id for r in known.select("doc_id").collect()}
    assert kept <= every and len(every - kept) <= 0.002 * len(every)
