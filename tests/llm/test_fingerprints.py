"""Order MinHash against a plain version, and its behaviour under edits."""

import random

from pyspark.sql import functions as F

from hitlog.llm.fingerprints import fingerprint, likeness, order_minhash


def _alike(a, b):
    return sum(a[i : i + 8] == b[i : i + 8] for i in range(0, len(a), 8)) / (len(a) / 8)


def _expected(a, b, k=12, draws=3000):
    """Made-up random order of numbered stretches: how often both texts choose the same pair in the same order."""

    def stretches(t):
        seen, out = {}, []
        for i in range(max(len(t) - k + 1, 1)):
            seen[t[i : i + k]] = seen.get(t[i : i + k], -1) + 1
            out.append((t[i : i + k], seen[t[i : i + k]]))
        return out

    x, y, rng, same = stretches(a), stretches(b), random.Random(0), 0
    every = sorted({*x, *y})
    for _ in range(draws):
        rank = {s: rng.random() for s in every}
        pairs = [[s[0] for s in sorted(sorted(t, key=rank.get)[:2], key=t.index)] for t in (x, y)]
        same += pairs[0] == pairs[1]
    return same / draws


def test_likeness_estimates_the_chance_of_equal_choices():
    a = "the quick brown fox jumps over the lazy dog and runs away"
    for b in (a.replace("lazy", "tired"), a[30:] + a[:30], "x" + a):
        got = [order_minhash([a, b], slots=2000)][0]
        assert abs(_alike(*got) - _expected(a, b)) < 0.05


def test_moved_text_and_repeats_change_the_fingerprint():
    rng = random.Random(1)
    text = "".join(rng.choices("abcdefgh ", k=3000))
    same, moved, edited, other = order_minhash([text, text[1500:] + text[:1500], text[:1480] + "!!" + text[1482:], text[::-1]])
    assert _alike(same, edited) > 0.9 > 0.7 > _alike(same, moved) > _alike(same, other) == 0
    assert len({*order_minhash(["ab" * n for n in (20, 40, 400)])}) == 3


def test_result_does_not_depend_on_neighbours():
    rng = random.Random(2)
    texts = ["".join(rng.choices("abé漢 ", k=rng.randint(0, 5000))) for _ in range(150)]
    assert order_minhash(texts) == [order_minhash([t])[0] for t in texts]


def test_odd_rows(spark, docs):
    df = docs((1, None), (2, ""), (3, "a"), (3, "a"), (None, "é" * 400_000)).withColumn("fingerprint", F.lit("clash"))
    got = df.select("doc_id", fingerprint(F.col("text")).alias("f")).withColumn("l", likeness(F.col("f"), F.col("f"))).collect()
    prints = [r.f for r in got]
    assert prints[0] == prints[1] != prints[2] == prints[3] and {len(p) for p in prints} == {192}
    assert {r.l for r in got} == {1.0}
    assert df.where("false").select(fingerprint(F.col("text"))).count() == 0
