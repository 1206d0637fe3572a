"""Passages of benchmark items in documents, found with a prefix-filtered join.

Each window of an item's words has to occur whole, so any of its shingles (runs of up to three
words) has to occur too.  It is enough to look for the one that is rarest in the documents.
Documents are joined with these shingles alone; what matches is then compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitlog.llm.byte_words import ByteWords, byte_chunks, byte_set, split_bytes
from hitlog.llm.hash_filter import HashFilter
from hitlog.sources.tables import stored

#: Words are runs of ASCII letters and digits and of all characters beyond ASCII.
WORD_BYTES = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
SHINGLE_WORDS = 3

_WORDS = "id string, n_words long, at long, word string, shingle long"
_MATCHES = "doc_id {id}, text_hash long, n_words long, at long, shingle long, head string, tail string"


def _shingles(words: ByteWords) -> list[np.ndarray]:
    """Hashes of the runs of 1, 2 and 3 words from each word on."""
    runs = [run for run, _ in zip(words.runs(), range(SHINGLE_WORDS))]
    return runs + [np.zeros(0, np.uint64)] * (SHINGLE_WORDS - len(runs))


def _room(words: ByteWords) -> np.ndarray:
    """How many words each text has from each word on."""
    return np.repeat(words.offsets[1:], np.diff(words.offsets)) - np.arange(len(words.hashes))


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word of each item with the shingle that begins there, null where too few words follow."""
    for batch in batches:
        for a, b in byte_chunks(batch["text"]):
            words = split_bytes(batch["text"][a:b], WORD_BYTES)
            counts = np.diff(words.offsets)
            size, every = np.repeat(counts, counts), np.arange(len(words.hashes))
            width, room = np.minimum(size, SHINGLE_WORDS), _room(words)
            shingle = np.zeros(len(every), np.uint64)
            for k, hashes in enumerate(_shingles(words), 1):
                own = np.flatnonzero((width == k) & (room >= k))
                shingle[own] = hashes[own]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["id"][a:b].take(pa.array(np.repeat(np.arange(b - a), counts))),
                    pa.array(size),
                    pa.array(size - room),
                    words.texts(every, np.ones(len(every), np.int64)).cast(pa.string()),
                    pa.array(shingle.view(np.int64), mask=room < width),
                ],
                ["id", "n_words", "at", "word", "shingle"],
            )


def _count_shingles(known: HashFilter):
    """Count the shingles of documents that items may have too."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in byte_chunks(batch["text"]):
                words = split_bytes(batch["text"][a:b], WORD_BYTES)
                room, found = _room(words), []
                for k, hashes in enumerate(_shingles(words), 1):
                    hashes = hashes[room[: len(hashes)] >= k]
                    found.append(hashes[known.has(hashes)])
                shingles, counts = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(shingles.view(np.int64)), pa.array(counts)], ["shingle", "n"])

    return count


def _match_documents(wanted: HashFilter, window: int):
    """A row per document, and one per place where a wanted shingle may begin, with the words around it."""

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in byte_chunks(batch["text"]):
                words = split_bytes(batch["text"][a:b], WORD_BYTES)
                room, counts = _room(words), np.diff(words.offsets)
                text, at, shingle = [np.arange(b - a)], [np.zeros(b - a, np.int64)], [np.zeros(b - a, np.uint64)]
                owner = np.repeat(text[0], counts)
                for k, hashes in enumerate(_shingles(words), 1):
                    own = np.flatnonzero(wanted.has(hashes) & (room[: len(hashes)] >= k))
                    text.append(owner[own])
                    at.append(own)
                    shingle.append(hashes[own])
                text, at, shingle = map(np.concatenate, (text, at, shingle))
                whole = np.arange(len(text)) < b - a
                begin = words.offsets[text]
                head = np.minimum(at - begin, window - 1)
                tail = np.minimum(words.offsets[text + 1] - at, window)
                head[whole] = tail[whole] = at[whole] = 0
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"][a:b].take(pa.array(text)),
                        batch["text_hash"][a:b].take(pa.array(text)),
                        pa.array(counts[text]),
                        pa.array(at - begin, mask=whole),
                        pa.array(shingle.view(np.int64), mask=whole),
                        words.texts(at - head, head).cast(pa.string()),
                        words.texts(at, tail).cast(pa.string()),
                    ],
                    ["doc_id", "text_hash", "n_words", "at", "shingle", "head", "tail"],
                )

    return match


def item_windows(items: DataFrame, counts: DataFrame, window: int = 10) -> DataFrame:
    """Every run of ``window`` words of each item, with its rarest shingle and what lies around it.

    ``items`` has a row per word and ``counts`` how often documents have each shingle.  An
    item of fewer words is one window.
    """
    words = items.join(counts, "shingle", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    order = Window.partitionBy("id").orderBy("at")
    # Equally rare ones go by hash, so that neighbouring windows mostly share theirs.
    rare = F.when(F.col("shingle").isNotNull(), F.struct("n", "shingle", F.col("at").alias("place")))
    words = words.select(
        *("id", "n_words", "at"),
        F.min(rare).over(order.rowsBetween(0, window - SHINGLE_WORDS)).alias("rare"),
        F.collect_list("word").over(order.rowsBetween(0, window - 1)).alias("words"),
    ).where(F.col("at") <= F.greatest(F.col("n_words") - window, F.lit(0)))
    offset = (F.col("rare.place") - F.col("at")).cast("int")
    return words.select(
        F.col("id"),
        F.col("rare.shingle").alias("shingle"),
        offset.alias("offset"),
        F.size("words").alias("length"),
        F.array_join(F.slice("words", F.lit(1), offset), " ").alias("before"),
        F.array_join(F.slice("words", offset + 1, F.size("words")), " ").alias("after"),
    )


def _ends_with(text: Column, words: Column) -> Column:
    return (words == "") | F.endswith(F.concat(F.lit(" "), text), F.concat(F.lit(" "), words))


def _starts_with(text: Column, words: Column) -> Column:
    return F.startswith(F.concat(text, F.lit(" ")), F.concat(words, F.lit(" ")))


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    window: int = 10,
    doc_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_hit`` and ``items``.

    ``n_hit`` counts the document's words that lie in any run of ``window`` words which an
    item has too; an item with fewer words has to occur whole.  ``items`` lists the ids, as
    text and sorted, of all items with such a run.  Case (A to Z) and what separates words don't matter.

    Repeated documents give repeated rows.  Items may repeat; one with a null id counts, but
    isn't listed.  Null and empty texts have no words.  Three steps are stored on the way.
    """
    item_rows = items.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text"))
    # A text is one item with all ids that share it.
    item_rows = item_rows.where(F.col("text").isNotNull()).withColumn("id", F.sha2("text", 256))
    texts = item_rows.select("id", "text").distinct()
    words = stored(texts.mapInArrow(_item_words, _WORDS), "item-words")

    rows = docs.select(F.col(doc_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    shingles = words.select("shingle").where(F.col("shingle").isNotNull()).distinct()
    counts = rows.select("text").mapInArrow(_count_shingles(HashFilter.of(shingles, "shingle")), "shingle long, n long")
    counts = counts.groupBy("shingle").agg(F.sum("n").alias("n"))
    windows = stored(item_windows(words, counts, window), "item-windows")

    wanted = HashFilter.of(windows, "shingle")
    schema = _MATCHES.format(id=rows.schema["doc_id"].dataType.simpleString())
    found = stored(rows.mapInArrow(_match_documents(wanted, window), schema), "matches")

    runs = windows.select("shingle", "offset", "length", "before", "after").distinct()
    hits = found.where(F.col("shingle").isNotNull()).join(runs, "shingle").where(
        # Room on both sides comes first: it is cheaper to test than the words.
        (F.col("offset") <= F.col("at"))
        & (F.col("length") - F.col("offset") <= F.col("n_words") - F.col("at"))
        & _ends_with(F.col("head"), F.col("before"))
        & _starts_with(F.col("tail"), F.col("after"))
    )
    begin = F.col("at") - F.col("offset")
    run = F.xxhash64("shingle", "offset", "before", "after")
    hits = hits.select("doc_id", "text_hash", begin.alias("begin"), (begin + F.col("length")).alias("end"), run.alias("run")).distinct()
    earlier = Window.partitionBy("doc_id", "text_hash").orderBy("begin", "end").rowsBetween(Window.unboundedPreceding, -1)
    new_from = F.greatest("begin", F.coalesce(F.max("end").over(earlier), F.lit(0)))
    per_doc = hits.withColumn("new", F.greatest(F.col("end") - new_from, F.lit(0))).groupBy("doc_id", "text_hash").agg(
        F.sum("new").alias("n_hit"), F.array_sort(F.collect_set("run")).alias("runs")
    )
    per_doc = stored(per_doc, "hits")

    # Documents with the same runs have the same items, so items are listed once for all of them.
    of_run = windows.select("id", run.alias("run")).distinct().join(item_rows.select("id", "item").distinct(), "id")
    listed = per_doc.select("runs").distinct().select("runs", F.explode("runs").alias("run")).join(of_run, "run")
    listed = listed.groupBy("runs").agg(F.array_sort(F.collect_set("item")).alias("items"))
    per_doc = per_doc.join(listed, "runs").select(F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_hash"), "n_hit", "items")

    whole = found.where(F.col("shingle").isNull())
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("text_hash") == F.col("_hash"))
    return whole.join(per_doc, same, "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )
