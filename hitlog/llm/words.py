"""Words of many texts at once as 64-bit hashes, computed with numpy.

A word is a run of letters, marks and digits in lower case.  The code points of
a chunk of texts are hashed with one running polynomial sum, so any stretch of
text (a word, a character n-gram) gets its hash from two table entries.  This is
some twenty times faster than looking at each word in Python.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np

#: Code points from here on hold no letters.
CODE_LIMIT = 0x32400
#: Code points handled at once, which bounds the memory of a task; a longer text is a chunk of its own.
CHUNK_CHARS = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that near values become unlike."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@cache
def _code_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """By code point: part of a word, letter or mark, lower-case code point."""
    kinds = [unicodedata.category(chr(c))[0] for c in range(CODE_LIMIT)] + ["C"]
    letter = np.array([k in "LM" for k in kinds])
    word = letter | np.array([k == "N" for k in kinds])
    lower = np.arange(CODE_LIMIT + 1, dtype=np.uint64)
    for c in np.flatnonzero(letter):
        low = chr(c).lower()
        if len(low) == 1:
            lower[c] = ord(low)
    return word, letter, lower


_POWERS: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2**64."""
    if len(_POWERS[0]) < n:
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(max(n, CHUNK_CHARS * 2), base, np.uint64)
            steps[0] = 1
            _POWERS[k] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS[0], _POWERS[1]


@dataclass
class Words:
    """Words of a list of texts; text ``i`` has words ``offsets[i]`` to ``offsets[i + 1]``."""

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    prefix: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def stretch(self, at: np.ndarray, n: int) -> np.ndarray:
        """Hashes of the ``n`` characters from each position; separators are all alike."""
        return mix((self.prefix[at + n] - self.prefix[at]) * powers(0)[1][at] + np.uint64(n))


def split_words(texts: Sequence[str], letters_only: bool = False) -> Words:
    """Find and hash the words of ``texts``; with ``letters_only`` digits separate words."""
    word_table, letter_table, lower = _code_tables()
    joined = "\n" + "\n".join(texts) + "\n"
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.minimum(codes, CODE_LIMIT)
    inside = (letter_table if letters_only else word_table)[codes]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[0::2], edges[1::2]
    factors, inverse = powers(len(codes))
    values = np.where(inside, lower[codes], np.uint64(1))
    prefix = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(values * factors[: len(codes)], out=prefix[1:])
    hashes = mix((prefix[ends] - prefix[starts]) * inverse[starts])
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    begins = 1 + np.concatenate([[0], np.cumsum(lengths + 1)])
    return Words(hashes, np.searchsorted(starts, begins), starts, ends, prefix)


def chunks(texts: Sequence[str], limit: int = CHUNK_CHARS) -> Iterator[tuple[int, int]]:
    """Cut a list of texts into runs of about ``limit`` characters at most."""
    begin = size = 0
    for i, text in enumerate(texts):
        if i > begin and size + len(text) > limit:
            yield begin, i
            begin, size = i, 0
        size += len(text)
    if begin < len(texts):
        yield begin, len(texts)


def spans(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The positions ``starts[i] .. starts[i] + counts[i] - 1`` of all i, one after another."""
    total = int(counts.sum())
    before = np.cumsum(counts) - counts
    return np.arange(total) + np.repeat(starts - before, counts)


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` rows within each pair of neighbouring offsets; 0 for empty ones."""
    total = np.zeros((len(values) + 1, *values.shape[1:]), np.float64)
    np.cumsum(values, axis=0, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Position of each wanted value in the sorted ``keys``, or -1."""
    if not len(keys):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)
