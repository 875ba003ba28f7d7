"""A size-bounded Bloom filter, built with Spark and probed with NumPy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PROBES = 4
_BITS_PER_VALUE = 64
_MIN_BITS = 1 << 20
# 32 MB. A fuller filter gives more false positives, but never false negatives.
_MAX_BITS = 1 << 28


@dataclass(frozen=True)
class BloomFilter:
    bits: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, column: str, capacity: int) -> BloomFilter:
        """Build a filter for about ``capacity`` values, which must be well-mixed 64-bit hashes."""
        num_bits = min(
            _MAX_BITS, max(_MIN_BITS, 1 << (capacity * _BITS_PER_VALUE).bit_length())
        )
        start = F.col(column).bitwiseAND(num_bits - 1)
        stride = F.shiftright(column, 32)
        positions = [
            (start + probe * stride).bitwiseAND(num_bits - 1)
            for probe in range(_PROBES)
        ]
        word_table = (
            df.select(F.explode(F.array(*positions)).alias("place"))
            .groupBy(F.shiftright("place", 6).cast("int").alias("word"))
            .agg(F.expr("bit_or(shiftleft(1L, int(place % 64)))").alias("bits"))
            .toArrow()
        )
        words = np.zeros(num_bits // 64, "<i8")
        words[word_table["word"].to_numpy()] = word_table["bits"].to_numpy()
        return cls(words.view(np.uint8))

    def likely_members(self, values: np.ndarray) -> np.ndarray:
        """Return the indices of the ``values`` in the set. May include false positives."""
        indices = np.arange(len(values))
        for probe in range(_PROBES):
            positions = (values + probe * (values >> 32)) & (8 * len(self.bits) - 1)
            hits = np.flatnonzero(
                self.bits[positions >> 3] >> (positions & 7).astype(np.uint8) & 1
            )
            indices, values = indices[hits], values[hits]
        return indices
