"""Similar texts against a brute-force comparison of all pairs."""

import random
import re

from hitlog.llm.similar_texts import choose_bands, drop_similar, group_labels, similar_texts


def _set(text):
    w = re.findall(r"\w+", (text or "").lower())
    return frozenset(tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))) if w else text or ""


def _alike(a, b):
    a, b = _set(a), _set(b)
    if isinstance(a, str) or isinstance(b, str):
        return a == b
    return len(a & b) >= 0.8 * len(a | b)


def _texts():
    """Made-up word salad: a text, a crowd of edited copies, short and odd texts."""
    rng = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    out = []
    for base in range(12):
        text = rng.choices(words, k=rng.choice([30, 120, 300]))
        for _ in range(1 if base % 3 else 9):
            copy = list(text)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            out.append(" ".join(copy))
    return out + [out[0], out[0].upper() + "!", "", None, "...", "one two", "One, two", "one two three", "É a b c d e f"]


def test_links_and_groups_equal_brute_force(spark, docs):
    texts = _texts()
    got = {r.doc_id: r for r in similar_texts(docs(*enumerate(texts)), recall=0.9999999).collect()}
    assert len(got) == len(texts)
    near = {i: {j for j in got if j != i and _alike(texts[i], texts[j])} for i in got}
    for i, r in got.items():
        group, todo = {i}, [i]
        while todo:
            new = near[todo.pop()] - group
            group |= new
            todo += new
        assert (r.links, r.class_id) == (len(near[i]), min(group)), (i, texts[i])


def test_large_bucket_is_cut_into_blocks(spark, docs, monkeypatch):
    import hitlog.llm.similar_texts as module

    monkeypatch.setattr(module, "BLOCK_CLASSES", 5)
    text = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join([*text[:i], f"edit{i}", *text[i + 1 :]])) for i in range(40)]
    got = similar_texts(docs(*rows)).collect()
    assert {(r.links, r.class_id) for r in got} == {(39, 0)}


def test_one_row_of_a_group_stays(spark, docs):
    long = " ".join(f"w{i}" for i in range(100))
    df = docs((3, long), (3, long), (2, long + " end"), (5, "other text"), (5, "another one"), (None, "no id"), (7, None), (8, ""))
    kept = drop_similar(df.withColumn("links", df.doc_id))
    assert kept.columns[-1] == "links"
    rows = sorted((r.doc_id or -1, r.text or "") for r in kept.collect())
    assert rows == [(-1, "no id"), (2, long + " end"), (5, "another one"), (5, "other text"), (7, "")]


def test_empty_table(spark, docs):
    assert similar_texts(docs((1, "a")).where("false")).count() == 0


def test_long_chain_is_one_group(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101)], "a long, b long")
    got = {r.node: r.label for r in group_labels(edges, "a", "b").collect()}
    assert got == {**{i: 0 for i in range(1, 61)}, 101: 100}


def test_bands_reach_the_recall():
    for threshold in (0.2, 0.3, 0.5, 0.8, 0.95):
        bands, rows = choose_bands(threshold, 0.999)
        assert 1 - (1 - threshold**rows) ** bands >= 0.999 > 1 - (1 - threshold**rows) ** (bands - 1)
        assert bands * rows <= 128
    assert choose_bands(0.8, 0.9995) == (20, 5) and choose_bands(0.01, 0.999)[1] == 1


def test_very_long_texts(spark, docs):
    """Made-up texts of 200,000 words, two of them alike."""
    rng = random.Random(6)
    one, other = ([f"w{rng.randrange(10**6)}" for _ in range(200_000)] for _ in range(2))
    copy = [w if i % 1000 else "edit" for i, w in enumerate(one)]
    got = {r.doc_id: (r.class_id, r.links) for r in similar_texts(docs(*enumerate(map(" ".join, (one, other, copy))))).collect()}
    assert got == {0: (0, 1), 1: (1, 0), 2: (0, 1)}
