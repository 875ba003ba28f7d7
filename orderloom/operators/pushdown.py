"""Convert a small table of keys into a predicate that can be pushed down to Parquet.

A join decodes every row before filtering. A predicate on literals is first checked against file
statistics, Bloom filters and page indexes, so its cost scales with key count rather than table size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.frames import scanned_bytes

# With more keys than this, most row groups would match anyway.
MAX_PUSHDOWN_KEYS = 256
_MAX_KEY_LENGTH = 1000

# Collecting the keys triggers a job, which only pays off for a table this many times their size.
_KEY_FETCH_THRESHOLD = 64

# Spark pushes longer IN lists down as a set, and only its min and max are checked against statistics.
_KEYS_PER_LIST = 10


def collect_pushdown_keys(asked: DataFrame, key: str) -> list[str] | None:
    """Collect the sorted, distinct, non-null keys, or None if there are too many or one is too long."""
    short_key = F.when(F.length(key) <= _MAX_KEY_LENGTH, F.col(key))
    key_rows = (
        asked.where(F.col(key).isNotNull())
        .select(short_key)
        .distinct()
        .take(MAX_PUSHDOWN_KEYS + 1)
    )
    keys = [value for (value,) in key_rows]
    return None if len(keys) > MAX_PUSHDOWN_KEYS or None in keys else sorted(keys)


def keys_to_push(
    asked: DataFrame, key: str, tables: Sequence[DataFrame]
) -> list[str] | None:
    """Call ``collect_pushdown_keys`` if any of ``tables`` is much larger than ``asked``.

    Otherwise, return None without running a job.
    """
    threshold_bytes = _KEY_FETCH_THRESHOLD * scanned_bytes(asked)
    return (
        collect_pushdown_keys(asked, key)
        if any(scanned_bytes(df) > threshold_bytes for df in tables)
        else None
    )


def build_pushdown_filter(key: str, values: Sequence[str]) -> Column:
    """Build an ``isin`` filter from short IN lists, so row groups between values are skipped too."""
    if not _KEYS_PER_LIST < len(values) <= MAX_PUSHDOWN_KEYS:
        return F.col(key).isin(list(values))
    mid = len(values) // 2
    return build_pushdown_filter(key, values[:mid]) | build_pushdown_filter(
        key, values[mid:]
    )
