"""General helpers for combining and partitioning DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# All three sizes refer to compressed input.
_BYTES_PER_TASK = 8 * 1024 * 1024
_LEAST_BYTES_PER_TASK = 32 * 1024
_HELD_BYTES_PER_TASK = 4 * 1024 * 1024

_MAX_TASKS = 100_000
# Spark reports at least this value when a size is unknown.
UNKNOWN_SIZE = 2**62


@dataclass(frozen=True)
class DeferredProjection:
    """Narrow ``rows`` and a projection, ``complete``, to apply after their last shuffle.

    Useful for derived ids, which compress poorly and would otherwise dominate the shuffle size.
    """

    rows: DataFrame
    complete: Callable[[DataFrame], DataFrame]


def apply_deferred_projection(rows: DataFrame | DeferredProjection) -> DataFrame:
    """Apply the deferred projection, if any, and return the full DataFrame."""
    return rows.complete(rows.rows) if isinstance(rows, DeferredProjection) else rows


def attach(
    rows: DataFrame, lookup: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``lookup`` to ``rows`` so that Spark can split a hot key of ``rows`` across tasks.

    Adaptive query execution splits a skewed partition only if both join sides come directly from a
    shuffle. A lookup just aggregated by the join key does not, so the hot key would stay in one
    task. A null-safe join partitions by its own expressions, which forces that shuffle on both
    sides. It also lets null keys match each other, as they do in ``groupBy``.
    """
    key_aliases = {
        key: f"_lookup_{key}" for key in ([keys] if isinstance(keys, str) else keys)
    }
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(lookup.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def split_by_keys(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose key is null or in the single-column ``keys``, and the rest.

    Rows bucketed by that column are neither shuffled nor sorted if ``keys`` is materialized. If it
    comes directly from an aggregation, Spark shuffles ``rows`` to match its partitioning.
    """
    [key], hinted_keys = keys.columns, keys.hint("shuffle_hash")
    matched_df = union_by_name(
        rows.where(F.col(key).isNull()), rows.join(hinted_keys, key, "left_semi")
    )
    unmatched_df = rows.where(F.col(key).isNotNull()).join(
        hinted_keys, key, "left_anti"
    )
    return matched_df, unmatched_df.select(rows.columns)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def scanned_bytes(rows: DataFrame) -> int:
    """Estimate the total input size of ``rows`` without running a job. Very large if unknown."""
    # Use the leaves of the unoptimized plan, since optimizing would cost as much as a small job.
    leaves = rows._jdf.queryExecution().withCachedData().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks that can run concurrently."""
    return spark.sparkContext.defaultParallelism


def estimate_task_count(rows: DataFrame) -> int:
    """Estimate the task count for ``rows``: at least one per core, unless the input is tiny.

    Feeds compress so well that Spark's size-based partitioning would often leave most cores idle.
    """
    spark = rows.sparkSession
    size_bytes = scanned_bytes(rows)
    min_tasks = min(get_parallelism(spark), size_bytes // _LEAST_BYTES_PER_TASK)
    return max(
        1, min_tasks, min(get_shuffle_partitions(spark), size_bytes // _BYTES_PER_TASK)
    )


def estimate_tasks_to_fit_memory(*tables: DataFrame) -> int:
    """Estimate the task count needed to sort or hash each partition of ``tables`` in memory.

    Unlike ``estimate_task_count``, this scales past the shuffle partition count to bound task size.
    """
    total_bytes = sum(
        size for size in map(scanned_bytes, tables) if size < UNKNOWN_SIZE
    )
    return max(
        estimate_task_count(tables[0]),
        min(_MAX_TASKS, total_bytes // _HELD_BYTES_PER_TASK),
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the input size of ``rows`` is within the broadcast join threshold."""
    sql_conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return scanned_bytes(rows) <= sql_conf.autoBroadcastJoinThreshold()


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match ``schema``, filling missing nullable columns with nulls."""
    missing_cols = {field.name for field in schema if field.nullable} - set(
        rows.columns
    )
    exprs = {
        name: "NULL" if name in missing_cols else f"`{name}`" for name in schema.names
    }
    # SQL strings take one JVM call per column instead of a dozen, and this runs on every commit.
    casts = [
        f"CAST({exprs[f.name]} AS {f.dataType.simpleString()}) AS `{f.name}`"
        for f in schema
    ]
    return rows.selectExpr(*casts)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are eliminated."""
    return conform_to_schema(spark.range(1).select(), schema.toNullable()).where(
        F.lit(False)
    )
