"""A set of hashes that every task can test, with a fixed bound on its size.

The set is one bit per hash, so a test may say yes by chance, never no by mistake.  What it
lets through has to be joined with the exact keys.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of a filter: it has 16 MB at most, however many hashes it holds.
FILTER_BITS = 1 << 27


class HashFilter:
    """Made from ``(position, bits)`` rows; only the parts of the filter that hold a hash are sent."""

    def __init__(self, positions: np.ndarray, bits: np.ndarray) -> None:
        self._positions, self._bits, self._table = positions, bits, None

    @classmethod
    def of(cls, keys: DataFrame, column: str) -> HashFilter:
        """A filter of the values of a BIGINT column; nulls don't count."""
        bit = F.pmod(F.col(column), F.lit(FILTER_BITS))
        parts = keys.where(F.col(column).isNotNull()).groupBy(F.shiftright(bit, 6).alias("position")).agg(
            F.bit_or(F.expr(f"shiftleft(1L, int(pmod({column}, 64)))")).alias("bits")
        )
        rows = parts.toArrow()
        return cls(rows["position"].to_numpy().astype(np.int64), rows["bits"].to_numpy().astype(np.int64).view(np.uint64))

    def __getstate__(self) -> tuple:
        return self._positions, self._bits

    def __setstate__(self, state: tuple) -> None:
        self._positions, self._bits = state
        self._table = None

    def has(self, hashes: np.ndarray) -> np.ndarray:
        """For each 64-bit hash, if it may be in the set."""
        if self._table is None:
            self._table = np.zeros(FILTER_BITS // 64, np.uint64)
            self._table[self._positions] = self._bits
        bit = hashes & np.uint64(FILTER_BITS - 1)
        return (self._table[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63))) & np.uint64(1) == 1
