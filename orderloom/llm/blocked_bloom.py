"""Sharded, blocked Bloom filters, built and broadcast with Spark and probed with NumPy.

All bits of a key lie in one 64-bit block (Putze, Sanders and Singler, 2007), so a probe is a single
memory access. Each shard is broadcast separately, so a worker loads only the shards it queries.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The low 36 bits of a key select six bits within a block. The remaining bits select the block.
_BIT_SHIFTS = range(0, 36, 6)
_BLOCK_SHIFT = _BIT_SHIFTS.stop
_BLOCK_BYTES = 8
_BYTES_PER_KEY = 4


@dataclass(frozen=True)
class ShardedBloom:
    shards: Mapping[int, Broadcast[np.ndarray]]

    @classmethod
    def of(
        cls, keys_df: DataFrame, counts: Mapping[int, int], max_bytes: int
    ) -> ShardedBloom:
        """Build the filters from rows with a ``shard`` and a well-mixed 64-bit ``key``.

        ``counts`` gives the number of keys per shard. Total size is capped at ``max_bytes`` plus
        one block per shard. Fuller filters give more false positives, but never false negatives.
        """
        bytes_per_key = min(_BYTES_PER_KEY, max_bytes / max(1, sum(counts.values())))
        sizes = {
            shard: int(n * bytes_per_key) // _BLOCK_BYTES + 1
            for shard, n in counts.items()
        }
        sizes_col = F.lit(
            [sizes.get(shard, 1) for shard in range(max(sizes, default=0) + 1)]
        )
        block_index = (
            F.shiftrightunsigned("key", _BLOCK_SHIFT) % sizes_col[F.col("shard")]
        )
        mask = " | ".join(
            f"shiftleft(1L, int((key >> {shift}) & 63))" for shift in _BIT_SHIFTS
        )
        block_table = (
            keys_df.groupBy(F.col("shard").cast("short"), block_index.cast("int"))
            .agg(F.bit_or(F.expr(mask)))
            .toArrow()
        )
        shard_ids, block_indices, bits = (
            column.to_numpy() for column in block_table.columns
        )

        def broadcast_shard(shard: int) -> Broadcast[np.ndarray]:
            blocks = np.zeros(sizes[shard], np.int64)
            in_shard = shard_ids == shard
            blocks[block_indices[in_shard]] = bits[in_shard]
            return keys_df.sparkSession.sparkContext.broadcast(blocks.view(np.uint64))

        return cls({shard: broadcast_shard(shard) for shard in sizes})

    def passes(self, shard: int, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the unsigned ``keys`` in the shard. May include false positives."""
        if shard not in self.shards:
            return np.arange(0)
        blocks = self.shards[shard].value
        indices = np.arange(len(keys))
        key_blocks = blocks[(keys >> _BLOCK_SHIFT) % len(blocks)]
        for shift in _BIT_SHIFTS:
            hits = np.flatnonzero(key_blocks >> (keys >> shift & 63) & 1)
            indices = indices[hits]
            keys = keys[hits]
            key_blocks = key_blocks[hits]
        return indices
