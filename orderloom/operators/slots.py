"""Hash slots: a 4 KB bitmap that identifies the partitions containing any number of keys.

Slots use Spark's bucketing hash. The partition count is a power of two, so a key's partition is its
slot modulo that count, and the same set of slots works for tables of any size.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.scratch import materialize_with_metrics

# The number of bits in a Spark bitmap, and therefore the maximum partition count of a table.
NUM_SLOTS = 32_768

Slots = frozenset[int]


def compute_partition_id(key: str, num_partitions: int) -> Column:
    """Return a row's partition id, which is also its Spark bucket id."""
    return F.pmod(F.hash(key), F.lit(num_partitions))


def slot_bitmap(key: str, only: Column | None = None) -> Column:
    """Aggregate the slots of all rows, or of those matching ``only``, into a bitmap.

    Use ``decode_slot_bitmap`` to read the result.
    """
    slot = compute_partition_id(key, NUM_SLOTS).cast("long")
    return F.bitmap_construct_agg(slot if only is None else F.when(only, slot))


def decode_slot_bitmap(bitmap: bytes) -> Slots:
    bits = np.unpackbits(np.frombuffer(bitmap, np.uint8), bitorder="little")
    return frozenset(np.flatnonzero(bits).tolist())


def collect_slots(df: DataFrame, key: str) -> Slots:
    """Collect the slots of an existing table in a single scan of its key column."""
    return decode_slot_bitmap(df.agg(slot_bitmap(key)).first()[0])


def materialize_with_slots(df: DataFrame, key: str) -> tuple[DataFrame, Slots]:
    """Materialize ``df`` and collect its slots in the same pass. An empty set means no rows."""
    table, metrics = materialize_with_metrics(df, slots=slot_bitmap(key))
    return table, decode_slot_bitmap(metrics["slots"])
