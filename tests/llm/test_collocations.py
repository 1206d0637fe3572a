"""Collocations against plain counting.  All texts are made up."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from hitlog.llm.collocations import find_collocations

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _brute(rows, min_count, longest, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in range(1, longest + 1):
                counts[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, count in counts.items():
        phrases = {p: a for p, a in count.items() if len(p) > 1 and a >= min_count}
        inside = {p[i : i + k] for p, a in phrases.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if a >= phrases[p[i : i + k]]}
        rows = []
        for p, a in phrases.items():
            if p not in inside:
                cuts = [(1000 * a * totals[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                rows.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


def _rows(found):
    return sorted((r.lang, r["rank"], r.phrase, r.n, r.l, r.r, r.total, r.score) for r in found.collect())


@pytest.mark.parametrize("min_count,longest,top", [(1, 2, 2000), (4, 5, 2000), (9, 3, 5)])
def test_matches_plain_counting(spark, docs, min_count, longest, top):
    rng = random.Random(5)
    words = ["la", "LE", "é", "İx", "the", "of", "x y", "\x00", "日本", "a-b"]
    ends = [" ", "  ", "\t", " ", ", ", ".", "\n", "\x0b", " "]
    rows = [{"doc_id": i, "lang": rng.choice(["aa", "bb", None]), "text": "".join(rng.choice(words[: i % 9 + 2]) + rng.choice(ends) for _ in range(rng.randint(0, 60)))} for i in range(80)]
    rows += [{"doc_id": 100, "lang": "aa", "text": None}, {"doc_id": 101, "lang": "cc", "text": ""}, *[rows[7]] * 6]
    df = docs(*rows).withColumn("phrase", F.lit("clash")).withColumn("n", F.lit(0))
    assert _rows(find_collocations(df, min_count, longest, top)) == _brute([(r["lang"], r["text"]) for r in rows], min_count, longest, top)


def test_very_long_text_and_no_rows(spark, docs):
    text = "one two three " * 200_000
    got = _rows(find_collocations(docs({"doc_id": 1, "lang": "aa", "text": text}), 1000, 2))
    assert {(r[2], r[3]) for r in got} == {("one two", 200_000), ("two three", 200_000), ("three one", 199_999)}
    assert find_collocations(docs({"doc_id": 1, "text": "a b"}).where("false")).count() == 0
