"""Exact medians for groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.sequences import Sequences, group_sum, running_sum


def compute_lower_medians(df: DataFrame, key: str, value: str) -> DataFrame:
    """Return each key's ``size`` and lower ``median``, the value at rank ceil(size / 2).

    Uses a cumulative histogram, because Spark's built-in exact median holds a whole group in memory.
    """
    by_value = Sequences([key], [value]).balanced_for(df)
    count = F.col("count")
    histogram = by_value.annotate(
        df.groupBy(key, value).count(),
        reached=running_sum(count),
        size=group_sum(count),
    )
    cumulative_count = F.col("reached")
    size = F.col("size")
    contains_median = (2 * cumulative_count >= size) & (
        2 * (cumulative_count - count) < size
    )
    return histogram.where(contains_median).select(
        key, F.col(value).alias("median"), "size"
    )
