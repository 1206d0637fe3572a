"""Phrases whose words occur together more often than chance has it.

Phrases are counted in a graph.  Each word of the corpus begins one edge, the longest phrase
from there on; edges that begin alike leave the same node.  A shorter phrase occurs as often as
all edges that begin with it, those included that end early because a piece of text ends.

An edge also ends where two neighbouring words are rarely seen together, since no frequent
phrase runs over them.  Pairs are counted by hash first, and what may be frequent goes to all
tasks as one small filter.  Without it nearly every edge would be shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitlog.llm.byte_words import ByteWords, byte_chunks, byte_set, split_bytes
from hitlog.llm.hash_filter import HashFilter
from hitlog.llm.words import mix
from hitlog.sources.tables import stored

#: Phrases don't run over these characters: . , ; : ! ? and the line ends 0A to 0D.
BREAK_BYTES = byte_set(*((ord(c), ord(c)) for c in ".,;:!?"), (0x0A, 0x0D))
WORD_BYTES = ~BREAK_BYTES & ~byte_set((0x20, 0x20), (0x09, 0x09))

#: Pairs are counted in 2**32 slots, in blocks of 2**22, each of which is summed in one array.
_SLOT_BITS, _COUNT_BITS = 22, 10
_MOST = (1 << _COUNT_BITS) - 1
#: Pairs that a task gathers before it passes their counts on.
_GATHER = 1 << 21


def _cut(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, np.ndarray, ByteWords, np.ndarray]]:
    """Languages, each word's text, the words, and a number per word that depends on its language."""
    for a, b in byte_chunks(batch["text"]):
        words = split_bytes(batch["text"][a:b], WORD_BYTES, BREAK_BYTES)
        langs = batch["lang"][a:b].dictionary_encode()
        names = np.array([_number_of(name.as_py()) for name in langs.dictionary], np.uint64)
        text = np.repeat(np.arange(b - a), np.diff(words.offsets))
        yield batch["lang"][a:b], text, words, names[langs.indices.to_numpy()][text]


def _number_of(name: str) -> int:
    """The same number for a name in every process."""
    return int.from_bytes(name.encode("utf-8", "surrogatepass"), "little") * 0x9E3779B97F4A7C15 % (1 << 64)


def _pairs(words: ByteWords, seeds: np.ndarray) -> np.ndarray:
    """A hash per word for it and the next one, whatever lies between them."""
    hashes = [run for run, _ in zip(words.runs(seeds), range(2))]
    return hashes[1] if len(hashes) > 1 else np.zeros(0, np.uint64)


def _pack(hashes: list[np.ndarray]) -> pa.RecordBatch:
    """Counts of pairs as one row per block: each pair's slot and count in four bytes."""
    slots, counts = np.unique(np.concatenate(hashes) >> np.uint64(32), return_counts=True)
    low = slots & np.uint64((1 << _SLOT_BITS) - 1)
    packed = ((low << np.uint64(_COUNT_BITS)) | np.minimum(counts, _MOST).astype(np.uint64)).astype(np.uint32)
    blocks, begins = np.unique(slots >> np.uint64(_SLOT_BITS), return_index=True)
    ends = np.append(begins, len(slots)).astype(np.int32) * 4
    data = pa.BinaryArray.from_buffers(pa.binary(), len(blocks), [None, pa.py_buffer(ends), pa.py_buffer(packed)])
    return pa.RecordBatch.from_arrays([pa.array(blocks.astype(np.int32)), data], ["block", "counts"])


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting, size = [], 0
    for batch in batches:
        for _, _, words, seeds in _cut(batch):
            waiting.append(_pairs(words, seeds)[~words.last[:-1]])
            size += len(waiting[-1])
            if size >= _GATHER:
                yield _pack(waiting)
                waiting, size = [], 0
    if size:
        yield _pack(waiting)


def _frequent_slots(min_count: int):
    """Add up the counts of each block, whose rows come one after another."""

    def slots(block: int, counts: np.ndarray) -> pa.RecordBatch:
        found = np.flatnonzero(counts >= min_count) + (block << _SLOT_BITS)
        return pa.RecordBatch.from_arrays([pa.array(found)], ["slot"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, total = None, np.zeros(0, np.int64)
        for batch in batches:
            for own, packed in zip(batch["block"].to_pylist(), batch["counts"]):
                if own != block:
                    if block is not None:
                        yield slots(block, total)
                    block, total = own, np.zeros(1 << _SLOT_BITS, np.int64)
                packed = np.frombuffer(packed.as_buffer(), np.uint32)
                total[packed >> _COUNT_BITS] += packed & _MOST
        if block is not None:
            yield slots(block, total)

    return add


def _edges(frequent: HashFilter, longest: int):
    """Each word's longest phrase that may be frequent, with how often a chunk has it."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for langs, text, words, seeds in _cut(batch):
                n = len(words.hashes)
                ends = words.last.copy()
                ends[:-1] |= ~frequent.has(_pairs(words, seeds) >> np.uint64(32))
                stops = np.flatnonzero(ends)
                length = np.minimum(stops[np.searchsorted(stops, np.arange(n))] - np.arange(n) + 1, longest) if n else np.zeros(0, int)
                key = np.zeros(n, np.uint64)
                for k, hashes in zip(range(1, longest + 1), words.runs(seeds)):
                    own = np.flatnonzero(length[: len(hashes)] == k)
                    key[own] = mix(hashes[own] + np.uint64(k))
                _, at, counts = np.unique(key, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [langs.take(pa.array(text[at])), words.texts(at, length[at]).cast(pa.string()), pa.array(counts)],
                    ["lang", "phrase", "n"],
                )

    return cut


def count_phrases(docs: DataFrame, min_count: int = 100, longest: int = 5) -> DataFrame:
    """How often each phrase of up to ``longest`` words occurs, for all that occur ``min_count`` times.

    ``docs`` has ``lang`` and ``text``, and each language is counted by itself.  The result has
    ``lang, phrase, words, n``; the empty phrase has the number of all words.
    """
    if not 1 <= min_count <= _MOST:
        raise ValueError(f"min_count must lie between 1 and {_MOST}")
    blocks = docs.mapInArrow(_count_pairs, "block int, counts binary").repartition("block").sortWithinPartitions("block")
    frequent = HashFilter.of(blocks.mapInArrow(_frequent_slots(min_count), "slot long"), "slot")

    edges = docs.mapInArrow(_edges(frequent, longest), "lang string, phrase string, n long")
    edges = edges.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    # Each edge flows into all nodes on its way; the empty phrase is the root.
    size = F.size(F.split("phrase", " "))
    words = F.explode(F.sequence(F.lit(0), size)).alias("words")
    nodes = edges.select("lang", "phrase", "n", words).select(
        "lang", F.expr("substring_index(phrase, ' ', words)").alias("phrase"), "words", "n"
    )
    nodes = nodes.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))
    return nodes.where((F.col("n") >= min_count) | (F.col("words") == 0))


def drop_contained(phrases: DataFrame, share: float = 1.0) -> DataFrame:
    """Drop the phrases that nearly always continue in the same way.

    This compacts unary paths: a node from or to which one edge takes at least ``share`` of
    the flow is part of that longer phrase.  Looking one word ahead and back is enough: what holds for a phrase two
    words longer holds for the one in between.
    """
    parts = phrases.where(F.col("words") > 2).select(
        "lang",
        F.col("n").alias("longer"),
        F.explode(F.array(F.expr("substring_index(phrase, ' ', words - 1)"), F.expr("substring_index(phrase, ' ', 1 - words)"))).alias("phrase"),
    )
    parts = parts.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    open_ = F.coalesce(F.col("longer") < F.col("n") * share, F.lit(True))
    return phrases.where(F.col("words") > 1).join(parts, ["lang", "phrase"], "left").where(open_).drop("longer")


def score_phrases(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``l``, ``r`` and ``score`` of the cut at which a phrase holds together least.

    The score compares how often both parts occur together with what chance gives them, in
    thousandths.  All arithmetic is on whole numbers of up to 38 digits.
    """
    totals = counts.where(F.col("words") == 0).select("lang", F.col("n").alias("total"))
    part = lambda name: counts.select("lang", F.col("phrase").alias(f"{name}_part"), F.col("n").alias(name))
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    cuts = cuts.withColumn("l_part", F.expr("substring_index(phrase, ' ', cut)")).withColumn("r_part", F.expr("substring_index(phrase, ' ', cut - words)"))
    cuts = cuts.join(part("l"), ["lang", "l_part"]).join(part("r"), ["lang", "r_part"]).join(totals, "lang")
    whole = lambda c: F.col(c).cast("decimal(19,0)")
    cuts = cuts.withColumn("_over", F.lit(1000).cast("decimal(4,0)") * whole("n") * F.col("total").cast("decimal(14,0)")).withColumn("_under", whole("l") * whole("r"))
    best = F.min(F.struct(F.expr("_over div _under").alias("score"), "cut", "l", "r")).alias("best")
    return cuts.groupBy("lang", "phrase", "words", "n", "total").agg(best).select(
        "lang", "phrase", "words", "n", "total", "best.l", "best.r", "best.score"
    )


def find_collocations(
    docs: DataFrame, min_count: int = 100, longest: int = 5, top: int = 2000, text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """The ``top`` phrases of each language that hold together best, with ``rank`` from 1.

    Phrases have 2 to ``longest`` words (A to Z in lower case) and occur ``min_count`` times.
    Those that always continue in the same way are left out.  ``n`` is how often the phrase
    occurs, ``l`` and ``r`` how often its two parts do, and ``total`` the number of all words.
    Equal scores go by ``n``, then by the phrase in UTF-8 byte order.

    A null language is ``und``, null and empty texts have no words, and repeated rows count.
    """
    rows = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    counts = stored(count_phrases(rows, min_count, longest), "phrases")
    scored = score_phrases(drop_contained(counts), counts)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("n"), "phrase")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
