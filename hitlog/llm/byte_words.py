"""Words of many texts at once, cut and hashed as bytes of UTF-8 with numpy.

Where only ASCII characters separate words, texts needn't be decoded: no byte of any other
character looks like one of them.  Words are put into one buffer in lower case, each followed
by one space, so any run of words is a stretch of that buffer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hitlog.llm.words import mix, powers, spans

#: Bytes of text handled at once, which bounds the memory of a task; a longer text is a chunk of its own.
CHUNK_BYTES = 1 << 20
_STEP = np.uint64(0xD6E8FEB86659FD93)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A table that is true for the bytes of all ranges, both ends included."""
    table = np.zeros(256, bool)
    for first, last in ranges:
        table[first : last + 1] = True
    return table


@dataclass
class ByteWords:
    """Words of a list of texts; text ``i`` has words ``offsets[i]`` to ``offsets[i + 1]``."""

    hashes: np.ndarray
    offsets: np.ndarray
    #: True for the last word before a break or the end of its text.
    last: np.ndarray
    #: Lower-case words with one space after each, and where each begins.
    buffer: np.ndarray
    begins: np.ndarray

    def runs(self, seeds: np.ndarray | None = None) -> Iterator[np.ndarray]:
        """Hashes of the runs of 1, 2, 3 ... words from each word; those beyond the end are missing.

        ``seeds`` has a number per word by which equal words become unlike.
        """
        words = self.hashes if seeds is None else mix(self.hashes + seeds)
        found = words
        while len(found):
            yield found
            n = len(words) - len(found) + 1
            found = mix(found[:-1] * _STEP + words[n:])

    def texts(self, at: np.ndarray, n: np.ndarray) -> pa.Array:
        """The ``n`` words from each position ``at``, joined by spaces."""
        lengths = np.maximum(self.begins[at + n] - self.begins[at] - 1, 0)
        ends = np.concatenate([[0], np.cumsum(lengths)])
        data = self.buffer[spans(self.begins[at], lengths)]
        return pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data))


def split_bytes(texts: pa.Array, inside: np.ndarray, breaks: np.ndarray | None = None) -> ByteWords:
    """Cut texts into runs of the bytes for which ``inside`` is true, in lower case (A to Z).

    ``breaks`` marks separators over which no phrase may run.  A null text has no words.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :][: len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]

    word = inside[data]
    first, final = word.copy(), word.copy()
    first[1:] &= ~word[:-1]
    final[:-1] &= ~word[1:]
    filled = bounds[1:] > bounds[:-1]
    heads, tails = bounds[:-1][filled], bounds[1:][filled] - 1
    first[heads], final[tails] = word[heads], word[tails]
    starts, ends = np.flatnonzero(first), np.flatnonzero(final) + 1

    lengths = ends - starts
    kept = _LOWER[data[word]]
    begins = np.concatenate([[0], np.cumsum(lengths + 1)])
    buffer = np.full(begins[-1], 32, np.uint8)
    buffer[np.arange(len(kept)) + np.repeat(np.arange(len(starts)), lengths)] = kept
    factors, inverse = powers(len(kept) + 1)
    prefix = np.zeros(len(kept) + 1, np.uint64)
    np.cumsum((kept + np.uint64(1)) * factors[: len(kept)], out=prefix[1:])
    edges = np.concatenate([[0], np.cumsum(lengths)])
    hashes = mix((prefix[edges[1:]] - prefix[edges[:-1]]) * inverse[edges[:-1]] + lengths.astype(np.uint64))

    offsets = np.searchsorted(starts, bounds)
    last = np.zeros(len(starts), bool)
    last[offsets[1:][offsets[1:] > offsets[:-1]] - 1] = True
    if breaks is not None:
        # The word before each break is the last one that begins before it.
        before = np.searchsorted(starts, np.flatnonzero(breaks[data])) - 1
        last[before[before >= 0]] = True
    return ByteWords(hashes, offsets, last, buffer, begins)


def byte_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Cut an array of texts into runs of about ``limit`` bytes at most."""
    sizes = np.nan_to_num(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(float))
    total, begin = np.cumsum(sizes), 0
    while begin < len(sizes):
        end = int(np.searchsorted(total, total[begin] - sizes[begin] + limit, "right"))
        yield begin, (begin := max(end, begin + 1))
