"""Packing token sequences of several lengths from documents of any length.

A document fills whole windows by itself first.  What is left of it goes to the tier of
the smallest context size that holds it.  Each tier then packs its own windows, from long
to short, and the gaps are filled with pieces from the shorter tiers; the last one is cut
to fit.  So windows are full, and only a few short ones remain, whose lengths are powers
of two.  Each task packs what it tokenizes, and nothing is shuffled.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cache
from heapq import heappop, heappush

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tokens that a task holds before it packs them.
POOL_TOKENS = 4_000_000
#: Windows of full length that a training step takes.
STEP_WINDOWS = 64
#: How a byte-level vocabulary splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space that ``SPLIT`` can't take in one go; the last blank belongs to what follows.
LONG_BLANK = re.compile(r"(?<![^\S\x1c-\x1f])[^\S\x1c-\x1f]{100000,}(?=[^\S\x1c-\x1f]|\Z)")


@cache
def load_tokenizer(path: str, split: str = SPLIT) -> tiktoken.Encoding:
    """A byte-level BPE vocabulary in the JSON format of the ``tokenizers`` library.

    The ids are those that library gives, at about ten times its speed.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    # The format writes a byte as a printable character: itself, or one from 256 on.
    byte_of = {chr(b): b for b in plain} | {
        chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)
    }
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding("vocabulary", pat_str=split, mergeable_ranks=ranks, special_tokens=special)


def token_ids(path: str, text: str) -> np.ndarray:
    """The ids of a text of any length."""
    tokenizer = load_tokenizer(path)
    if len(text) < 100_000 or not LONG_BLANK.search(text):
        return tokenizer.encode_to_numpy(text, allowed_special="all")
    parts, special = [], sorted(tokenizer.special_tokens_set, key=len, reverse=True)
    # Text ends at a special token, so the last blank before one belongs to the others.
    for piece in re.split(f"({'|'.join(map(re.escape, special))})", text) if special else [text]:
        at = 0
        for blank in LONG_BLANK.finditer(piece):
            parts.append(tokenizer.encode_to_numpy(piece[at : blank.start()], allowed_special="all"))
            parts.append(load_tokenizer(path, r"\s+").encode_to_numpy(blank[0]))
            at = blank.end()
        parts.append(tokenizer.encode_to_numpy(piece[at:], allowed_special="all"))
    return np.concatenate(parts)


def _powers(length: int, window: int) -> Iterator[int]:
    """``length`` as windows whose lengths are powers of two, longest first."""
    while length:
        part = min(window, 1 << (length.bit_length() - 1))
        yield part
        length -= part


def pack_lengths(lengths: list[int], window: int, shortest: int = 128) -> list[tuple[int, list[tuple[int, int, int]]]]:
    """Plan sequences for documents of the given token counts.

    Returns (length, pieces) per sequence; a piece is (document, start, length).  A
    sequence is ``window`` long or a power of two, and its pieces fill it without gaps.
    """
    plan: list[tuple[int, list[tuple[int, int, int]]]] = []
    tiers: dict[int, list[tuple[int, int, int]]] = {}
    size = window
    while size >= shortest:
        tiers[size] = []
        size //= 2
    sizes = sorted(tiers)
    for doc, total in enumerate(lengths):
        whole = total - total % window
        plan += [(window, [(doc, start, window)]) for start in range(0, whole, window)]
        if rest := total - whole:
            tiers[next(s for s in sizes if s >= rest)].append((doc, whole, rest))
    for tier in tiers.values():
        tier.sort(key=lambda piece: piece[2])
    for size in reversed(sizes):
        while tiers[size]:
            pieces, room = [], size
            while room:
                # The longest piece of this tier or a shorter one that fits ...
                fits = (s for s in reversed(sizes) if s <= size and tiers[s] and tiers[s][0][2] <= room)
                if (own := next(fits, None)) is not None:
                    tier = tiers[own]
                    low, high = 0, len(tier)
                    while low < high:
                        middle = (low + high) // 2
                        low, high = (middle + 1, high) if tier[middle][2] <= room else (low, middle)
                    doc, start, length = tier.pop(low - 1)
                # ... or a part of the shortest one that doesn't.
                elif (own := next((s for s in sizes if s <= size and tiers[s]), None)) is not None:
                    doc, start, length = tiers[own].pop(0)
                    rest, length = (doc, start + room, length - room), room
                    home = tiers[next(s for s in sizes if s >= rest[2])]
                    home.insert(next((i for i, p in enumerate(home) if p[2] >= rest[2]), len(home)), rest)
                else:
                    break
                pieces.append((doc, start, length))
                room -= length
            if room:
                plan += _cut(pieces, size - room, size)
            else:
                plan.append((size, pieces))
    return plan


def _cut(pieces: list[tuple[int, int, int]], total: int, window: int) -> Iterator[tuple[int, list[tuple[int, int, int]]]]:
    """The last pieces of a pool, which don't fill a window, as windows of lengths that are powers of two."""
    pieces = pieces[::-1]
    for size in _powers(total, window):
        own, room = [], size
        while room:
            doc, start, length = pieces.pop()
            part = min(length, room)
            own.append((doc, start, part))
            if part < length:
                pieces.append((doc, start + part, length - part))
            room -= part
        yield size, own


def step_groups(sizes: list[int], tokens: int) -> list[int]:
    """Deal sequences to groups of about ``tokens`` tokens, each to the group that has least."""
    groups = [(0, g) for g in range(max(1, round(sum(sizes) / tokens)))]
    out = [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        held, group = heappop(groups)
        out[i] = group
        heappush(groups, (held + sizes[i], group))
    return out


def pack_documents(
    df: DataFrame,
    tokenizer: str,
    window: int = 1024,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize every document, close it with ``end_id`` and pack all of them.

    One row per piece: ``doc_id``, ``start`` (ids of the document before it), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, ``sequence_length``,
    ``step`` (sequences of one step hold about as many ids as those of any other) and
    ``ids`` (little-endian unsigned 32-bit).  ``tokenizer`` is the path of a JSON
    vocabulary that every worker can read; ``window`` is a power of two.

    Every id of every document is in exactly one piece.  A null text counts as empty and
    has one id, ``end_id``.  Equal rows are packed like others.  An empty table gives no
    pieces.
    """
    if window < 1 or window & (window - 1):
        raise ValueError("window must be a power of two")
    columns = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, sequence_length long, step long, ids binary"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        numbers = [TaskContext.get().partitionId() << 33] * 2
        pool_ids: list = []
        pool: list[np.ndarray] = []
        held = 0
        for pdf in batches:
            for doc, text in zip(pdf["doc_id"].tolist(), pdf["text"].tolist()):
                pool.append(np.append(token_ids(tokenizer, text or ""), end_id).astype("<u4"))
                pool_ids.append(doc)
                held += len(pool[-1])
                if held >= POOL_TOKENS:
                    yield packed(pool_ids, pool, numbers)
                    pool_ids, pool, held = [], [], 0
        if pool:
            yield packed(pool_ids, pool, numbers)

    def packed(docs: list, tokens: list[np.ndarray], numbers: list[int]) -> pd.DataFrame:
        plan = pack_lengths([len(t) for t in tokens], window)
        groups = step_groups([size for size, _ in plan], STEP_WINDOWS * window)
        rows = []
        for k, ((size, pieces), group) in enumerate(zip(plan, groups)):
            offset = 0
            for doc, start, length in pieces:
                ids = tokens[doc][start : start + length].tobytes()
                rows.append((docs[doc], start, length, len(tokens[doc]), numbers[0] + k, offset, size, numbers[1] + group, ids))
                offset += length
        numbers[0] += len(plan)
        numbers[1] += max(groups, default=-1) + 1
        out = pd.DataFrame(rows, columns=[c.split()[0] for c in columns.split(", ")])
        return out.astype({"doc_id": "Int64"})

    rows = df.select(F.col(id_col).cast("string").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(_whole_ids(run), columns)


def _whole_ids(run):
    """Ids travel as text, since pandas would turn a column with nulls into floating-point numbers."""

    def outer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from run(b.assign(doc_id=[None if v is None else int(v) for v in b["doc_id"]]).astype({"doc_id": object}) for b in batches)

    return outer
