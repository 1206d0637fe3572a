"""Join of texts whose word n-gram sets overlap (Jaccard), by MinHash banding.

Texts with one and the same n-gram set form a class, which is handled once, however
many copies there are.  Classes that share the hash of a band of MinHash values meet
in a bucket, and a bucket's pairs are verified on their full n-gram sets.  Pairs never
become rows: each task counts the links of its classes and joins linked classes to
groups.  A large bucket is cut into blocks, and each pair of blocks is a task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitlog.llm.words import chunks, mix, spans, split_words
from hitlog.sources.tables import checkpoint_root, stored

#: Classes and n-grams at most in one block of a large bucket, on average.
BLOCK_CLASSES = 768
BLOCK_NGRAMS = 1_000_000


def choose_bands(threshold: float, recall: float, values: int = 128) -> tuple[int, int]:
    """Bands, and values in each, that bring pairs at ``threshold`` together with ``recall``.

    Longer bands let fewer unlike pairs meet, so they are as long as ``values`` in all allow.
    """
    if not 0 < threshold < 1:
        return 1, 5
    choices = [(max(1, math.ceil(math.log(1 - recall) / math.log1p(-(threshold**rows)))), rows) for rows in range(1, 17)]
    return max((c for c in choices if c[0] * c[1] <= values), key=lambda c: c[1], default=choices[0])


def ngram_sets(texts: list[str], n: int) -> list[np.ndarray]:
    """The sorted, distinct word n-gram hashes of each text.

    A text of fewer than ``n`` words has one n-gram, all of its words; one without
    words has none.
    """
    out: list[np.ndarray] = []
    for a, b in chunks(texts):
        words = split_words(texts[a:b])
        counts = words.counts()
        grams = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
        at = spans(words.offsets[:-1], grams)
        last = np.repeat(words.offsets[1:], grams)
        value = np.zeros(len(at), np.uint64)
        padded = np.append(words.hashes, np.zeros(n, np.uint64))
        for j in range(n):
            value = value * np.uint64(0x9E3779B97F4A7C15) + np.where(at + j < last, padded[at + j], np.uint64(j))
        value = mix(value)
        ends = np.cumsum(grams)
        out += [np.unique(value[e - g : e]) for e, g in zip(ends, grams)]
    return out


def band_hashes(sets: list[np.ndarray], bands: int, rows: int) -> np.ndarray:
    """One row per non-empty set: the hash of each band of MinHash values."""
    filled = [s for s in sets if len(s)]
    if not filled:
        return np.zeros((0, bands), np.int64)
    values = np.concatenate(filled)
    starts = np.cumsum([0, *map(len, filled)])[:-1]
    seeds = mix(np.arange(1, 2 * bands * rows + 1, dtype=np.uint64))
    out = np.zeros((len(filled), bands), np.uint64)
    for k in range(bands * rows):
        least = np.minimum.reduceat((values ^ seeds[2 * k]) * (seeds[2 * k + 1] | np.uint64(1)), starts)
        out[:, k // rows] = mix(out[:, k // rows] + least)
    return out.view(np.int64)


def _signatures(df: DataFrame, id_col: str, text_col: str, n: int, bands: int, rows: int) -> DataFrame:
    """Per document its class key, a key of its exact text, n-grams and band hashes."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            texts = pdf["text"].tolist()
            for a, b in chunks(texts, 1 << 20):
                sets = ngram_sets(texts[a:b], n)
                has = np.array([len(s) > 0 for s in sets])
                hashes = np.zeros((b - a, bands), np.int64)
                hashes[has] = band_hashes(sets, bands, rows)
                keys = [
                    xxhash.xxh3_128_digest(s.tobytes() if len(s) else b"-" + t.encode())
                    for s, t in zip(sets, texts[a:b])
                ]
                yield pd.DataFrame(
                    {
                        "id": pdf["id"].iloc[a:b].to_numpy(),
                        "text_key": pdf["text_key"].iloc[a:b].to_numpy(),
                        "class_key": keys,
                        "ngrams": [len(s) for s in sets],
                        "bands": [h if f else None for h, f in zip(hashes, has)],
                    }
                )

    return _keyed(df, id_col, text_col).mapInPandas(
        run, "id long, text_key binary, class_key binary, ngrams long, bands array<long>"
    )


def _keyed(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit(""))
    return df.select(F.col(id_col).cast("long").alias("id"), text.alias("text"), F.unhex(F.md5(text)).alias("text_key"))


def linked(matrix: list[np.ndarray], threshold: float, width: int = 8192) -> np.ndarray:
    """Which pairs of n-gram sets have a Jaccard similarity of at least ``threshold``."""
    sizes = np.array([len(s) for s in matrix], np.float64)
    member = np.repeat(np.arange(len(matrix)), sizes.astype(int))
    ngrams, column, uses = np.unique(np.concatenate(matrix), return_inverse=True, return_counts=True)
    shared = uses[column] > 1
    member, column = member[shared], column[shared]
    order = np.argsort(column, kind="stable")
    member, column = member[order], column[order]
    kept, column = np.unique(column, return_inverse=True)
    common = np.zeros((len(matrix), len(matrix)), np.float32)
    for first in range(0, len(kept), width):
        a, b = np.searchsorted(column, [first, first + width])
        part = np.zeros((len(matrix), min(width, len(kept) - first)), np.float32)
        part[member[a:b], column[a:b] - first] = 1
        common += part @ part.T
    union = sizes[:, None] + sizes[None, :] - common
    out = common >= threshold * union - 1e-9
    np.fill_diagonal(out, False)
    return out


def _verify(threshold: float):
    def run(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        """Links of a bucket, or between two blocks of it; a pair counts in the first band that it shares."""
        band, _, left, right = key
        sets = [np.asarray(s, np.int64).view(np.uint64) for s in pdf["sets"]]
        pairs = linked(sets, threshold)
        block = pdf["block"].to_numpy()
        if left != right:
            pairs &= block[:, None] != block[None, :]
        bands = np.stack(pdf["bands"].to_numpy())
        weight = pdf["copies"].to_numpy(np.int64)
        first = pairs.copy()
        for b in range(band):
            first &= bands[:, b][:, None] != bands[:, b][None, :]
        root = np.arange(len(pdf))
        while True:
            least = np.minimum(root, np.where(pairs, root[None, :], len(pdf)).min(axis=1))
            if (least == root).all():
                break
            root = least
        return pd.DataFrame(
            {
                "class_key": pdf["class_key"],
                "other_key": pdf["class_key"].to_numpy()[root],
                "links": first.astype(np.int64) @ weight,
            }
        )[pairs.any(axis=1)]

    return run


def group_labels(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Label the nodes of connected parts: ``node`` and ``label``, the part's least node.

    Every node points to a smaller neighbour; in turn edges move to the least
    neighbour of each end until each part is a star.  The number of steps grows
    with the logarithm of the longest chain, and each step is written to the
    shared folder.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    links = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u != v").distinct()
    links = links.checkpoint()
    before = None
    while True:
        # Each node's larger neighbours move to its least neighbour (or itself) ...
        both = links.unionAll(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u != v").distinct()
        # ... then the smaller neighbours, with the node itself, to the least of them.
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u")
        moved = small.select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v")
        links = moved.unionAll(low.select("u", F.col("m").alias("v"))).distinct().checkpoint()
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return links.select(F.col("u").alias("node"), F.col("v").alias("label"))


def similar_texts(
    df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    n: int = 5,
    threshold: float = 0.8,
    recall: float = 0.9995,
) -> DataFrame:
    """One row per row of ``df``: ``doc_id``, ``class_id``, ``links``, ``copies``, ``stays``, ``text_key``.

    ``class_id`` is the least id of all texts that are joined to this one, directly
    or through others, by a similarity of at least ``threshold``; ``links`` counts
    the other rows at least that similar to this one, ``copies`` those rows with the
    same n-gram set, this one included.  ``stays`` marks the text that stands for the
    group: the one with the least id, then the least ``text_key`` (the text's MD5).

    Words are compared without case and punctuation.  A null text counts as empty,
    and texts without words are alike only if they are equal.  Rows with a null id
    take part; a group that has no other id gets a null ``class_id``.  An empty table
    gives an empty result, and other columns are ignored.
    """
    bands, rows = choose_bands(threshold, recall)
    signed = stored(_signatures(df, id_col, text_col, n, bands, rows), "signatures")
    classes = signed.groupBy("class_key").agg(
        F.count("*").alias("copies"),
        F.min(F.struct(F.isnull("id").alias("no_id"), "id", "text_key")).alias("sample"),
        F.first("ngrams").alias("ngrams"),
        F.first("bands").alias("bands"),
    )
    classes = stored(classes, "classes")

    banded = classes.where("bands is not null").select(
        "class_key", "ngrams", F.posexplode("bands").alias("band", "hash")
    )
    # Buckets of several bands that hold the same classes are verified once, in the first.
    buckets = (
        banded.groupBy("band", "hash")
        .agg(
            F.count("*").alias("members"),
            F.sum("ngrams").alias("ngrams"),
            F.sum(F.xxhash64("class_key").cast("decimal(20,0)")).alias("who"),
            F.bit_xor(F.xxhash64(F.lit(1), "class_key")).alias("who_too"),
        )
        .where("members > 1")
        .groupBy("members", "ngrams", "who", "who_too")
        .agg(F.min(F.struct("band", "hash")).alias("b"))
        .select(
            "b.band",
            "b.hash",
            F.ceil(
                F.greatest(F.col("members") / BLOCK_CLASSES, F.col("ngrams") / BLOCK_NGRAMS)
            ).cast("int").alias("blocks"),
        )
    )
    members = stored(banded.join(buckets, ["band", "hash"]).select("class_key", "band", "hash", "blocks"), "members")

    wanted = members.select("class_key").distinct().join(classes, "class_key")
    wanted = wanted.select("class_key", "copies", "bands", F.col("sample.id").alias("id"), F.col("sample.text_key").alias("text_key"))
    sets = _sets_of(df, wanted, id_col, text_col, n)

    own = F.pmod(F.xxhash64("class_key"), F.col("blocks")).cast("int")
    cells = (
        members.join(sets, "class_key")
        .withColumn("block", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("left", F.least("block", "other"))
        .withColumn("right", F.greatest("block", "other"))
        .drop("other", "blocks")
    )
    verified = stored(
        cells.groupBy("band", "hash", "left", "right").applyInPandas(
            _verify(threshold), "class_key binary, other_key binary, links long"
        ),
        "links",
    )
    labels = group_labels(verified, "class_key", "other_key")
    links = verified.groupBy("class_key").agg(F.sum("links").alias("links"))

    found = classes.select("class_key", "copies", "sample").join(links, "class_key", "left")
    found = found.join(labels.withColumnRenamed("node", "class_key"), "class_key", "left")
    found = found.withColumn("label", F.coalesce("label", "class_key"))
    lowest = found.groupBy("label").agg(F.min("sample").alias("lowest"))
    found = found.join(lowest, "label").select(
        "class_key", "lowest", "copies", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")
    )
    own = F.struct(F.isnull("id").alias("no_id"), "id", "text_key")
    return signed.join(found, "class_key", "left").select(
        F.col("id").alias("doc_id"),
        F.col("lowest.id").alias("class_id"),
        "links",
        "copies",
        own.eqNullSafe(F.col("lowest")).alias("stays"),
        "text_key",
    )


def _sets_of(df: DataFrame, wanted: DataFrame, id_col: str, text_col: str, n: int) -> DataFrame:
    """The n-gram sets of the classes in ``wanted``, from one text of each."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            texts = pdf.pop("text").tolist()
            for a, b in chunks(texts, 1 << 20):
                yield pdf.iloc[a:b].assign(sets=[s.view(np.int64) for s in ngram_sets(texts[a:b], n)])

    texts = _keyed(df, id_col, text_col)
    one = texts.join(
        wanted.withColumnRenamed("id", "wanted_id"),
        (texts["text_key"] == wanted["text_key"]) & texts["id"].eqNullSafe(F.col("wanted_id")),
    ).select("class_key", "copies", "bands", "text")
    # Repeated rows hold one and the same text.
    one = one.groupBy("class_key").agg(*[F.first(c).alias(c) for c in ("copies", "bands", "text")])
    return one.mapInPandas(run, "class_key binary, copies long, bands array<long>, sets array<long>")


def drop_similar(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """Keep one row of each group of similar texts: the one with the least id, whole.

    Of rows that are equal in id and text one stays.  Columns are those of ``df``.
    See ``similar_texts`` for the settings and for what counts as similar.
    """
    found = similar_texts(df, id_col, text_col, **settings).where("stays")
    kept = found.select(F.col("doc_id").alias("_kept_id"), F.col("text_key").alias("_kept_text")).distinct()
    rows = df.withColumn("_text_key", F.unhex(F.md5(F.coalesce(F.col(text_col), F.lit("")))))
    rows = rows.join(
        kept, F.col(id_col).cast("long").eqNullSafe(F.col("_kept_id")) & (F.col("_text_key") == F.col("_kept_text"))
    )
    turn = F.row_number().over(Window.partitionBy("_kept_id", "_kept_text").orderBy(F.lit(1)))
    return rows.withColumn("_turn", turn).where("_turn = 1").select(*df.columns)
