"""Document fingerprints by Order MinHash, which reflect edit distance.

Every stretch of ``k`` characters is numbered by its earlier occurrences in the text, so
repeats count.  For each slot the two stretches with the least hash are chosen and kept
in text order; the pair is hashed to the slot's value.  Moving text around thus changes a
fingerprint even if the same stretches remain.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from hitlog.llm.words import chunks, mix, powers, spans

SLOTS = 24
DIGITS = 8


def order_minhash(texts: list[str], k: int = 12, slots: int = SLOTS) -> list[str]:
    """The fingerprint of each text: ``slots`` values of eight hexadecimal digits.

    A text shorter than ``k`` is one stretch; an empty text is too.
    """
    out: list[str] = []
    for a, b in chunks(texts):
        out += _fingerprints(texts[a:b], k, slots)
    return out


def _fingerprints(texts: list[str], k: int, slots: int) -> list[str]:
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    begins = np.cumsum(lengths) - lengths
    factors, inverse = powers(len(codes) + 1)
    prefix = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * factors[: len(codes)], out=prefix[1:])
    counts = np.maximum(lengths - k + 1, 1)
    at = spans(begins, counts)
    size = np.repeat(np.minimum(lengths, k), counts)
    value = mix((prefix[at + size] - prefix[at]) * inverse[at])

    # Sorting hashes with their positions in the low bits brings equal stretches of a
    # text together in text order, which numbers their occurrences.
    bits = np.uint64(max(1, int(len(at)).bit_length()))
    low = (np.uint64(1) << bits) - np.uint64(1)
    own = mix(value + np.repeat(np.arange(len(texts), dtype=np.uint64), counts) * np.uint64(0x9E3779B97F4A7C15))
    order = np.sort((own & ~low) | np.arange(len(at), dtype=np.uint64))
    kind, place = order >> bits, (order & low).astype(np.int64)
    first = np.append(True, kind[1:] != kind[:-1])
    index = np.arange(len(at))
    number = index - np.maximum.accumulate(np.where(first, index, 0))
    repeated = np.flatnonzero(number)
    value[place[repeated]] = mix(value[place[repeated]] + number[repeated].astype(np.uint64))

    starts = np.cumsum(counts) - counts
    position = np.arange(len(at), dtype=np.uint64)
    seeds = mix(np.arange(1, 2 * slots + 1, dtype=np.uint64))
    result = np.empty((len(texts), slots), np.uint32)
    for s in range(slots):
        hashed = (value ^ seeds[2 * s]) * (seeds[2 * s + 1] | np.uint64(1))
        hashed &= ~low
        hashed |= position
        one = (np.minimum.reduceat(hashed, starts) & low).astype(np.int64)
        hashed[one] = ~np.uint64(0)
        two = np.where(counts > 1, (np.minimum.reduceat(hashed, starts) & low).astype(np.int64), one)
        pair = mix(value[np.minimum(one, two)]) + value[np.maximum(one, two)]
        result[:, s] = mix(pair) >> np.uint64(32)
    digits = result.astype(">u4").tobytes().hex()
    step = slots * DIGITS
    return [digits[i * step : (i + 1) * step] for i in range(len(texts))]


def fingerprint(text: Column, k: int = 12) -> Column:
    """The fingerprint of each text.  Equal texts have equal ones; a null text counts as empty."""

    @F.pandas_udf("string")
    def run(column: pd.Series) -> pd.Series:
        return pd.Series(order_minhash(column.fillna("").tolist(), k), dtype=object)

    return run.asNondeterministic()(text)


def likeness(a: Column, b: Column, slots: int = SLOTS) -> Column:
    """The share of slots, from 0 to 1, in which two fingerprints agree; null if one is null."""
    same = [(F.substring(a, 1 + i * DIGITS, DIGITS) == F.substring(b, 1 + i * DIGITS, DIGITS)).cast("int") for i in range(slots)]
    return sum(same[1:], same[0]) / F.lit(float(slots))
