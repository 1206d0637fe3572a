"""Benchmark passages in documents against plain search.  All texts are made up."""

import random
import re

from pyspark.sql import functions as F

from hitlog.llm.contamination import find_contamination

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _words(text):
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").translate(LOWER))


def _brute(docs, items, window=10):
    runs = {}
    for item, text in items:
        words = _words(text)
        n = min(window, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            runs.setdefault(tuple(words[i : i + n]), set()).add(str(item))
    out = []
    for doc, text in docs:
        words, hit, found = _words(text), set(), set()
        for n in {len(run) for run in runs}:
            for i in range(len(words) - n + 1):
                if (own := runs.get(tuple(words[i : i + n]))) is not None:
                    hit.update(range(i, i + n))
                    found |= own
        out.append((doc, len(words), len(hit), sorted(found - {"None"})))
    return sorted(out, key=repr)


def _rows(found):
    return sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found.collect()), key=repr)


def test_matches_plain_search(spark, docs):
    rng = random.Random(6)
    vocabulary = ["Alpha", "beta", "é1", "of", "7", "ÀB", "x"]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", "-", ".\n", "  "]) for _ in range(n))
    items = [(i, text(rng.choice([0, 1, 2, 3, 7, 10, 11, 25]) if i % 4 == 0 else 25)) for i in range(40)]
    items += [(41, None), (None, text(14)), (3, text(12)), items[5], (77, items[5][1])]
    rows = []
    for i in range(120):
        own = text(rng.randint(0, 40))
        if i % 3 == 0:
            own += (rng.choice(items)[1] or "").upper().replace(" ", "_") + text(5)
        rows.append((i, own))
    rows += [(200, None), (201, ""), (None, items[5][1]), rows[9], (9, "other text with the same id " + items[5][1])]
    item_df = spark.createDataFrame(items, "item_id long, text string").withColumn("shingle", F.lit("clash"))
    got = find_contamination(docs(*rows).withColumn("at", F.lit("clash")), item_df)
    assert _rows(got) == _brute(rows, items)


def test_long_text_full_of_one_passage(spark, docs):
    """The passage is in many items, and one text repeats it many times."""
    passage = "one two three four five six seven eight nine ten "
    items = spark.createDataFrame([(i, passage + f"item {i}") for i in range(30)], "item_id long, text string")
    got = {r.doc_id: r for r in find_contamination(docs((1, passage * 30_000), (2, "one two three")), items).collect()}
    assert got[1].n_hit == got[1].n_words == 300_000 and len(got[1]["items"]) == 30
    assert got[2].n_hit == 0 and got[2]["items"] == []


def test_no_rows(spark, docs):
    none = spark.createDataFrame([], "item_id long, text string")
    assert _rows(find_contamination(docs((1, "a b")), none)) == [(1, 2, 0, [])]
    assert find_contamination(docs((1, "a")).where("false"), none).count() == 0
