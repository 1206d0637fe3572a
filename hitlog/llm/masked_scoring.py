"""Scoring documents with a masked language model: each token from the tokens on both sides.

A small network, trained in numpy, sees two tokens to the left and two to the right of a
hidden one and gives it a probability.  The sum of their logarithms over a document is its
pseudo-likelihood.  Tokens are those of a byte-level vocabulary, which spells every text
exactly, so a rare word has a probability of its own.

Texts are tokenized and stored once.  In each round every partition trains a copy of the
network on all of its own positions, and the copies are averaged for the next round.  So
what the model learns from grows with the corpus while its size stays the same.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlog.llm.packing import load_tokenizer, token_ids
from hitlog.llm.words import spans, sums
from hitlog.sources.tables import stored

AROUND = (-2, -1, 1, 2)
WIDTH, HIDDEN = 16, 32
#: Nodes near the root that most tokens pass; these are computed for all positions as one matrix.
COMMON = 128
#: Positions that are computed at once, which bounds memory for texts of any length.
BLOCK = 1 << 14
#: Positions that a task gathers and shuffles before it trains on them.
POOL = 1 << 18
#: Networks are sent and averaged in pieces of this many numbers.
PIECE = 1 << 12


@dataclass
class Vocabulary:
    """A binary tree with a token at each leaf, frequent ones near the root.

    Token ``t`` is reached over ``nodes[first[t]:first[t + 1]]``; ``right`` tells the side
    taken at each.  The root is node 0, and nodes with more occurrences come first.  ``odds`` are the log-odds of the right side at each node in the corpus.
    """

    first: np.ndarray
    nodes: np.ndarray
    right: np.ndarray
    odds: np.ndarray

    @property
    def size(self) -> int:
        return len(self.first) - 1

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> Vocabulary:
        """The tree of least mean depth (Huffman's); each count is raised by one."""
        size = len(counts)
        weight = [*(counts.astype(int) + 1).tolist(), *[0] * (size - 1)]
        above, right = np.zeros(2 * size - 1, np.int64), np.zeros(2 * size - 1, bool)
        odds = np.zeros(size - 1, np.float32)
        heap = [(w, i) for i, w in enumerate(weight[:size])]
        heapify(heap)
        for node in range(size, 2 * size - 1):
            (a, left), (b, other) = heappop(heap), heappop(heap)
            above[[left, other]], right[other] = node, True
            odds[node - size] = math.log(b / a)
            heappush(heap, (a + b, node))
        # All tokens go up to the root together, one level at a time.
        token, at, steps = np.arange(size), np.arange(size), []
        while len(at):
            steps.append((token, 2 * size - 2 - above[at], right[at]))
            at = above[at]
            token, at = token[at < 2 * size - 2], at[at < 2 * size - 2]
        token, nodes, side = (np.concatenate(x) for x in zip(*steps))
        order = np.argsort(token, kind="stable")
        first = np.concatenate([[0], np.cumsum(np.bincount(token, minlength=size))])
        return cls(first, nodes[order].astype(_kind(size)), side[order].astype(np.float32), odds[::-1].copy())


def _kind(size: int) -> type:
    """The smallest type for numbers below ``size``; two bytes also sort much faster."""
    return np.uint16 if size <= 1 << 16 else np.uint32


class Network:
    """Parameters as one vector, so that networks can be averaged and sent as they are."""

    def __init__(self, vocabulary: Vocabulary, values: np.ndarray | None = None) -> None:
        self.vocabulary = vocabulary
        shapes = ((vocabulary.size + 1, WIDTH), (len(AROUND) * WIDTH, HIDDEN), (vocabulary.size - 1, HIDDEN))
        ends = np.cumsum([math.prod(s) for s in shapes])
        self.values = np.zeros(ends[-1], np.float32) if values is None else values
        self.embed, self.inner, self.tree = (p.reshape(s) for p, s in zip(np.split(self.values, ends[:-1]), shapes))
        if values is None:
            # Random embeddings; the output begins at the corpus frequencies of the tokens.
            rng = np.random.default_rng(0)
            self.embed[:] = rng.normal(0, 0.5, self.embed.shape)
            self.inner[:] = rng.normal(0, 1 / math.sqrt(len(self.inner)), self.inner.shape)
            self.tree[:, 0] = vocabulary.odds

    def _forward(self, near: np.ndarray, token: np.ndarray) -> tuple[np.ndarray, ...]:
        seen = self.embed.take(near, axis=0).reshape(len(near), -1)
        hidden = np.tanh(seen @ self.inner)
        hidden[:, 0] = 1
        start = self.vocabulary.first[token]
        steps = self.vocabulary.first[token + 1] - start
        at = spans(start, steps)
        nodes, row = self.vocabulary.nodes[at], np.repeat(np.arange(len(token)), steps)
        common, rare = np.flatnonzero(nodes < COMMON), np.flatnonzero(nodes >= COMMON)
        value = np.empty(len(at), np.float32)
        top = hidden @ self.tree[:COMMON].T
        # Places in the matrix as one number each, which numpy looks up faster than pairs.
        place = row[common] * top.shape[1] + nodes[common]
        value[common] = top.ravel().take(place)
        from_hidden, from_tree = hidden.take(row[rare], axis=0), self.tree.take(nodes[rare], axis=0)
        value[rare] = np.einsum("ij,ij->i", from_hidden, from_tree)
        return seen, hidden, self.vocabulary.right[at], value, row, nodes, common, rare, place, from_hidden, from_tree

    def log_probability(self, near: np.ndarray, token: np.ndarray) -> np.ndarray:
        """Of each token, given the tokens around it."""
        _, _, right, value, row, *_ = self._forward(near, token)
        value = np.where(right > 0, -value, value)
        loss = np.maximum(value, 0) + np.log1p(np.exp(-np.abs(value)))
        return -np.bincount(row, loss, len(token))

    def step(self, near: np.ndarray, token: np.ndarray, rate: float) -> None:
        """One step of gradient descent on a batch.

        A row of parameters that ``n`` positions share moves by their sum over the root of
        ``n``, so rare tokens learn from a single position and frequent ones stay stable.
        """
        seen, hidden, right, value, row, nodes, common, rare, place, from_hidden, from_tree = self._forward(near, token)
        off = rate * (right - 1 / (1 + np.exp(-np.clip(value, -30, 30))))
        top = np.zeros((len(token), min(COMMON, len(self.tree))), np.float32)
        top.ravel()[place] = off[common]
        back = top @ self.tree[:COMMON]
        passed = np.bincount(nodes[common], minlength=top.shape[1])
        moved = (top.T @ hidden) / np.sqrt(np.maximum(passed, 1), dtype=np.float32)[:, None]
        if len(rare):
            at, off = row[rare], off[rare, None]
            begins = np.flatnonzero(np.diff(at, prepend=-1))
            back[at[begins]] += np.add.reduceat(off * from_tree, begins, axis=0)
            _add_rows(self.tree, nodes[rare], off * from_hidden)
        self.tree[:COMMON] += moved
        back *= 1 - hidden**2
        into = (back @ self.inner.T).reshape(-1, WIDTH)
        self.inner += seen.T @ back / np.float32(math.sqrt(len(token)))
        _add_rows(self.embed, near.ravel(), into)


def _add_rows(table: np.ndarray, at: np.ndarray, rows: np.ndarray) -> None:
    """Sums by place first, since adding row by row is slow."""
    order = np.argsort(at.astype(_kind(len(table))), kind="stable")
    places = at[order]
    first = np.flatnonzero(np.concatenate([[True], places[1:] != places[:-1]]))
    count = np.diff(first, append=len(places)).astype(np.float32)
    table[places[first]] += np.add.reduceat(rows.take(order, axis=0), first, axis=0) / np.sqrt(count)[:, None]


def _positions(texts: list[np.ndarray], end: int) -> tuple[np.ndarray, np.ndarray]:
    """Every token of the texts and those around it; ``end`` stands for what lies beyond a text."""
    gap = np.full(max(AROUND), end, np.int32)
    row = np.concatenate([gap, *(part for text in texts for part in (text, gap))])
    at = np.flatnonzero(row != end)
    return np.stack([row[at + k] for k in AROUND], axis=1), row[at]


def encode(df: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Store the token ids of every text: ``doc_id`` and ``ids``, empty for a null text."""

    @F.pandas_udf("binary")
    def run(column: pd.Series) -> pd.Series:
        kind = _kind(load_tokenizer(tokenizer).n_vocab)
        return pd.Series([token_ids(tokenizer, text).astype(kind).tobytes() if text else b"" for text in column], dtype=object)

    return stored(df.select(F.col(id_col).alias("doc_id"), run.asNondeterministic()(text_col).alias("ids")), "token-ids")


def count_tokens(encoded: DataFrame, size: int) -> np.ndarray:
    """How often each of the ``size`` tokens occurs in all texts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size, np.int64)
        for pdf in batches:
            for ids in pdf["ids"]:
                found, times = np.unique(np.frombuffer(ids, _kind(size)), return_counts=True)
                total[found] += times
        found = np.flatnonzero(total)
        yield pd.DataFrame({"token": found, "count": total[found]})

    counts = encoded.select("ids").mapInPandas(count, "token long, count long").groupBy("token").agg(F.sum("count").alias("count")).toPandas()
    out = np.zeros(size, np.int64)
    out[counts["token"].to_numpy(int)] = counts["count"]
    return out


def train(encoded: DataFrame, vocabulary: Vocabulary, rounds: int = 2, rate: float = 0.05, batch: int = 2048) -> tuple[Network, int]:
    """Train on all positions of all texts; also returns how many each round had.

    In a round each partition trains its own copy of the network.  The copies are averaged
    by the number of positions, piece by piece, and the next round starts from there.
    """
    context = encoded.sparkSession.sparkContext
    network, positions = Network(vocabulary), 0
    for number in range(rounds):
        shared = context.broadcast((vocabulary, network.values))

        def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            vocabulary, values = shared.value
            net, seen = Network(vocabulary, values.copy()), 0
            for near, token in _pools(batches, vocabulary.size):
                order = np.random.default_rng(number).permutation(len(token))
                for a in range(0, len(order), batch):
                    at = order[a : a + batch]
                    net.step(near[at], token[at], rate)
                seen += len(token)
            if seen:
                pieces = [net.values[a : a + PIECE].tobytes() for a in range(0, len(values), PIECE)]
                yield pd.DataFrame({"piece": range(len(pieces)), "seen": seen, "part": pieces})

        def average(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total: dict[int, tuple[int, np.ndarray]] = {}
            for pdf in batches:
                for piece, seen, part in zip(pdf["piece"], pdf["seen"], pdf["part"]):
                    n, held = total.get(piece, (0, 0.0))
                    total[piece] = n + seen, held + seen * np.frombuffer(part, np.float32).astype(float)
            for piece, (n, held) in total.items():
                yield pd.DataFrame({"piece": [piece], "seen": [n], "part": [(held / n).astype(np.float32).tobytes()]})

        kind = "piece int, seen long, part binary"
        found = encoded.select("ids").mapInPandas(fit, kind).repartition("piece").mapInPandas(average, kind).toPandas()
        if len(found):
            positions = int(found["seen"][0])
            network = Network(vocabulary, np.frombuffer(b"".join(found.sort_values("piece")["part"]), np.float32).copy())
    return network, positions


def _pools(batches: Iterator[pd.DataFrame], size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of about ``POOL`` tokens of whole texts at a time."""
    held, count = [], 0
    for pdf in batches:
        for ids in pdf["ids"]:
            held.append(np.frombuffer(ids, _kind(size)))
            count += len(held[-1])
            if count >= POOL:
                yield _positions(held, size)
                held, count = [], 0
    if count:
        yield _positions(held, size)


def pseudo_likelihood(spark: SparkSession, network: Network, ids: Column) -> Column:
    """A struct of ``tokens`` and ``log_likelihood``, the sum of all tokens' log-probabilities.

    A text without tokens has a sum of 0.
    """
    shared = spark.sparkContext.broadcast((network.vocabulary, network.values))

    @F.pandas_udf("tokens long, log_likelihood double")
    def score(column: pd.Series) -> pd.DataFrame:
        net = Network(*shared.value)
        size = net.vocabulary.size
        texts = [np.frombuffer(ids, _kind(size)) for ids in column]
        offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts], dtype=np.int64)])
        total, begin = np.zeros(len(texts)), 0
        while begin < len(texts):
            end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + POOL, side="right")) - 1)
            near, token = _positions(texts[begin:end], size)
            parts = [net.log_probability(near[a : a + BLOCK], token[a : a + BLOCK]) for a in range(0, len(token), BLOCK)]
            if parts:
                total[begin:end] = sums(np.concatenate(parts), offsets[begin : end + 1] - offsets[begin])
            begin = end
        return pd.DataFrame({"tokens": np.diff(offsets), "log_likelihood": total})

    return score.asNondeterministic()(ids)


def score_documents(df: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", **training) -> DataFrame:
    """Train on all texts of ``df`` and score each: ``doc_id``, ``tokens``, ``log_likelihood``, ``per_token``.

    ``tokenizer`` is the path of a byte-level vocabulary, which has to exist on executors.  A
    null text counts as empty; ``per_token`` is null for a text without tokens.  Repeated rows
    are scored alike, an empty table gives an empty result, and other columns are ignored.
    """
    encoded = encode(df, tokenizer, id_col, text_col)
    vocabulary = Vocabulary.from_counts(count_tokens(encoded, load_tokenizer(tokenizer).n_vocab))
    network, _ = train(encoded, vocabulary, **training)
    found = pseudo_likelihood(df.sparkSession, network, F.col("ids")).alias("found")
    scored = encoded.select("doc_id", found).select("doc_id", "found.*")
    mean = F.when(F.col("tokens") > 0, F.col("log_likelihood") / F.col("tokens"))
    return scored.withColumn("per_token", mean)
