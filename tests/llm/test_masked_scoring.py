"""Masked scoring: probabilities sum to one, patterns are learned, sums by hand, odd rows."""

import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from hitlog.llm.masked_scoring import AROUND, COMMON, Network, Vocabulary, count_tokens, encode, pseudo_likelihood, score_documents, train

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
SIZE = 3 * COMMON


@pytest.fixture()
def net():
    """A network with random output weights over tokens of very different counts."""
    net = Network(Vocabulary.from_counts(np.arange(SIZE) ** 3))
    net.tree[:] += np.random.default_rng(2).normal(0, 0.3, net.tree.shape)
    return net


def _encoded(spark, texts):
    rows = [(i, np.array(t, np.uint16).tobytes()) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, ids binary").coalesce(2)


def test_probabilities_sum_to_one(net):
    near = np.tile(np.array([[5, 9, SIZE, 2]]), (SIZE, 1))
    rng = np.random.default_rng(1)
    for _ in range(3):
        net.step(rng.integers(0, SIZE, (50, len(AROUND))), rng.integers(0, SIZE, 50), 0.1)
    assert math.isclose(np.exp(net.log_probability(near, np.arange(SIZE))).sum(), 1, rel_tol=1e-3)


def test_untrained_network_gives_corpus_frequencies():
    counts = np.array([0, 5, 90, 3, 1000, 1])
    got = np.exp(Network(Vocabulary.from_counts(counts)).log_probability(np.zeros((6, 4), int), np.arange(6)))
    assert np.allclose(got, (counts + 1) / (counts + 1).sum(), rtol=1e-4)


def test_step_follows_the_gradient(net):
    """With one position no row is shared, so parameters move by the rate times the gradient."""
    for token in (1, SIZE // 2, SIZE - 1):
        near, one = np.array([[3, 8, 20, SIZE]]), np.array([token])
        before, old = net.log_probability(near, one)[0], net.values.copy()
        net.step(near, one, 0.001)
        slope = (((net.values - old).astype(float) / 0.001) ** 2).sum()
        assert math.isclose(net.log_probability(near, one)[0] - before, 0.001 * slope, rel_tol=0.1)


def test_context_from_both_sides_helps(spark):
    """Made-up texts where each token tells the next; held-out ones score better than shuffled ones."""
    rng = random.Random(5)

    def text():
        at = rng.randrange(60)
        return [(at + k * 7) % 60 for k in range(200)]

    corpus = _encoded(spark, [text() for _ in range(300)])
    counts = count_tokens(corpus, 60)
    assert counts.sum() == 60_000 and (counts > 0).all()
    net, positions = train(corpus, Vocabulary.from_counts(counts), rounds=4)
    assert positions == 60_000
    fresh = [text() for _ in range(5)]
    mixed = [rng.sample(t, len(t)) for t in fresh]
    rows = _encoded(spark, fresh + mixed).select("doc_id", pseudo_likelihood(spark, net, F.col("ids")).alias("f"))
    got = [r.f.log_likelihood for r in sorted(rows.collect())]
    assert min(got[:5]) > 0.6 * max(got[5:]) and sum(got[5:]) < 1.5 * sum(got[:5]), got


def test_sum_equals_one_worked_out_by_hand(spark, net):
    texts = [[4], [], [7, 7, SIZE - 1, 0, 30, 200, 4, 9], [300, 2]]
    rows = _encoded(spark, texts).select("doc_id", pseudo_likelihood(spark, net, F.col("ids")).alias("f")).collect()
    tree = net.vocabulary
    for row in rows:
        text, total = texts[row.doc_id], 0.0
        for i, token in enumerate(text):
            seen = [x for k in AROUND for x in net.embed[text[i + k] if 0 <= i + k < len(text) else SIZE]]
            hidden = [1.0] + [math.tanh(sum(s * w for s, w in zip(seen, column))) for column in net.inner.T[1:]]
            for at in range(tree.first[token], tree.first[token + 1]):
                value = sum(h * w for h, w in zip(hidden, net.tree[tree.nodes[at]]))
                total -= math.log1p(math.exp(-value if tree.right[at] else value))
        assert row.f.tokens == len(text) and math.isclose(row.f.log_likelihood, total, rel_tol=1e-4, abs_tol=1e-9)


def test_every_position_is_trained_on(spark, docs):
    corpus = encode(docs(*[(i, f"one two w{i} three four") for i in range(20)]).coalesce(1), PATH)
    counts = count_tokens(corpus, 50_257)
    vocabulary = Vocabulary.from_counts(counts)
    (net, positions), (again, _) = train(corpus, vocabulary), train(corpus, vocabulary)
    assert positions == counts.sum() and np.array_equal(net.values, again.values)
    start = Network(vocabulary)
    assert (net.embed[:-1] != start.embed[:-1]).any(axis=1).tolist() == (counts > 0).tolist()


def test_rare_words_have_probabilities_of_their_own(spark, docs):
    """Made-up words that occur once each, beside one that occurs often."""
    rare = [f"{a}{b}" for a in ("xo", "ku", "vra", "plim") for b in ("dant", "gorf", "zeb", "mint")]
    df = docs(*enumerate(rare), (99, "known " * 2000))
    got = {r.doc_id: r.log_likelihood for r in score_documents(df, PATH).collect()}
    assert len({round(got[i], 6) for i in range(16)}) == 16


def test_odd_rows(spark, docs):
    df = docs((1, "a b c"), (1, "a b c"), (2, None), (3, ""), (None, "?!"), (5, "x " * 100_000)).withColumn("tokens", F.lit("clash"))
    got = {r.doc_id: r for r in score_documents(df, PATH).collect()}
    assert [got[i].tokens for i in (1, 2, 3)] == [3, 0, 0] and got[5].tokens >= 100_000
    assert got[1].log_likelihood < 0 and got[2].per_token is None and got[2].log_likelihood == 0
    assert score_documents(df.where("false"), PATH).count() == 0
    assert score_documents(df.where("text is null"), PATH).count() == 1
