"""Deterministic sampling by key hash, so task retries and reruns produce the same sample."""

from __future__ import annotations

from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.scratch import materialize_with_metrics

# Limits how much ``range_bounds`` collects to the driver. Larger inputs get larger ranges.
MAX_RANGES = 16_384
_SAMPLES_PER_RANGE = 16


def bounded_sample(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Return the rows for the ``limit`` keys with the smallest hashes. Only keys are shuffled."""
    key_hash = F.xxhash64(key)
    smallest_hashes = df.select(key_hash.alias("draw")).orderBy("draw").limit(limit)
    return df.where(key_hash <= F.lit(smallest_hashes.agg(F.max("draw")).first()[0]))


def range_bounds(df: DataFrame, key: str, rows_per_range: int) -> list[Any]:
    """Return sorted ``key`` values that split ``df`` into ranges of about ``rows_per_range``."""
    keys = df.select(key).dropna()
    num_rows = keys.count()
    num_ranges = min(MAX_RANGES, -(-num_rows // rows_per_range))
    if num_ranges <= 1:
        return []
    stride = max(1, num_rows // (num_ranges * _SAMPLES_PER_RANGE))
    sample = keys.where(F.xxhash64(key) % stride == 0).distinct()
    values = sorted(sample.toArrow()[key].to_pylist())
    return sorted(
        {values[len(values) * i // num_ranges] for i in range(1, num_ranges) if values}
    )


def weighted_range_bounds(
    df: DataFrame, key: str, weight: Column, weight_per_range: int
) -> list[Any]:
    """Like ``range_bounds``, but size each range by the sum of an integer ``weight``."""
    weighted_keys = df.select(
        F.col(key).alias("key"), weight.cast("long").alias("weight")
    ).dropna()
    weighted_keys, metrics = materialize_with_metrics(
        weighted_keys, total=F.sum("weight")
    )
    num_ranges = min(MAX_RANGES, -(-(metrics["total"] or 0) // weight_per_range))
    if num_ranges <= 1:
        return []
    stride = max(1, metrics["total"] // (num_ranges * _SAMPLES_PER_RANGE))
    sample = weighted_keys.where(
        F.pmod(F.xxhash64("key"), F.lit(stride)) < F.col("weight")
    )
    estimated_weight = F.sum(F.greatest("weight", F.lit(stride)))
    keys, weights = (
        sample.groupBy("key").agg(estimated_weight).toArrow().sort_by("key").columns
    )
    preceding_weights = np.cumsum(weights) - weights.to_numpy()
    range_ids = preceding_weights // (np.sum(weights.to_numpy()) / num_ranges)
    return keys.take(np.flatnonzero(np.diff(range_ids)) + 1).to_pylist()


def deduplicate_labels(labels: DataFrame) -> DataFrame:
    """Return the maximum ``label`` per ``doc_id``, dropping nulls and labels other than 0 or 1."""
    valid_labels = labels.select(
        F.col("doc_id").cast("long"), F.col("label").cast("int")
    ).dropna()
    valid_labels = valid_labels.where(F.col("label").isin(0, 1))
    return valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
