"""Sampling-based hot key detection, and salted joins that avoid straggler tasks."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.frames import attach, scanned_bytes, get_shuffle_partitions

# A group is hot when its row count exceeds both this setting and the average shuffle partition size.
HOT_GROUP_ROWS = "spark.orderloom.hotGroupRows"
DEFAULT_HOT_GROUP_ROWS = 50_000

# Approximate minimum size of a compressed row. An input only a few times the hot group threshold
# is not worth a sampling job, unless it is all one group.
_BYTES_PER_ROW = 8
_SMALL_INPUT_GROUPS = 8

_SAMPLES_PER_HOT_GROUP = 64


@dataclass(frozen=True)
class HotGroups:
    """The hashes of the groups that have more than ``limit`` rows.

    Each exceeds an average shuffle partition, so there are fewer hot groups than partitions.
    """

    hashes: tuple[int, ...] = ()
    limit: int = 0

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def __or__(self, other: HotGroups) -> HotGroups:
        return HotGroups(self.hashes + other.hashes, max(self.limit, other.limit))

    def contain(self, *keys: str) -> Column:
        """Return a predicate matching the rows that belong to a hot group."""
        return group_hash(*keys).isin(list(self.hashes))


NO_HOT_GROUPS = HotGroups()


def group_hash(*keys: str) -> Column:
    """Hash the grouping keys. Without keys, all rows form one group."""
    return F.xxhash64(F.lit(0), *keys)


def fits_one_task(spark: SparkSession, row_count: int) -> bool:
    """Return whether ``row_count`` is too small for a hot group, so sampling can be skipped."""
    return row_count <= _get_hot_group_threshold(spark)


def detect_hot_groups(
    df: DataFrame, *keys: str, member: Column | None = None, limit: int = 0
) -> HotGroups:
    """Estimate which groups are too large for one task. Runs a Spark job unless ``df`` is small.

    Group size is the number of distinct ``member`` values, or the row count if it is omitted.
    When ``df`` is a subset of a larger input, pass the ``limit`` computed for the full input.
    """
    spark = df.sparkSession
    min_threshold = max(limit, _get_hot_group_threshold(spark))
    small_input_rows = _get_hot_group_threshold(spark) * (
        _SMALL_INPUT_GROUPS if keys else 1
    )
    if scanned_bytes(df) <= small_input_rows * _BYTES_PER_ROW:
        return NO_HOT_GROUPS

    stride = max(1, min_threshold // _SAMPLES_PER_HOT_GROUP)
    group = group_hash(*keys).alias("group")
    if member is None:
        sample = df.select(group).sample(1 / stride, seed=0)
    else:
        members = df.select(group, F.xxhash64(*keys, member).alias("member"))
        sample = members.where(F.col("member") % stride == 0).distinct()
    # The rollup adds a grand total row, which sorts ahead of the largest groups.
    group_sizes = (
        sample.groupBy("group")
        .count()
        .rollup("group")
        .agg(F.sum("count").alias("size"))
    )
    large_groups = group_sizes.where(F.col("size") * stride > min_threshold)
    largest = large_groups.orderBy(F.desc("size"), "group").take(
        get_shuffle_partitions(spark) + 1
    )
    if not largest:
        return NO_HOT_GROUPS
    limit = max(
        min_threshold, largest[0].size * stride // get_shuffle_partitions(spark)
    )
    return HotGroups(
        tuple(row.group for row in largest[1:] if row.size * stride > limit), limit
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    hot_left: HotGroups,
    hot_right: HotGroups,
) -> DataFrame:
    """Inner join, salting hot keys across all tasks and replicating the other side's matching rows.

    Use this for joins with high fan-out. Adaptive query execution only sees input sizes, so it
    would leave a key with modest input but very large output in a single task.
    """
    if not hot_left | hot_right:
        return left.join(right, key)
    num_salts = get_shuffle_partitions(left.sparkSession)
    is_left_salted = hot_left.contain(key)
    is_right_salted = hot_right.contain(key) & ~is_left_salted

    def add_salt(df: DataFrame, is_salted: Column, is_replicated: Column) -> DataFrame:
        row_salt = F.when(
            is_salted, F.pmod(F.hash(*df.columns), F.lit(num_salts))
        ).otherwise(0)
        all_salts = F.sequence(F.lit(0), F.lit(num_salts - 1))
        salt = F.explode(F.when(is_replicated, all_salts).otherwise(F.array(row_salt)))
        return df.withColumn("_salt", salt)

    salted_inputs = add_salt(left, is_left_salted, is_right_salted), add_salt(
        right, is_right_salted, is_left_salted
    )
    return attach(*salted_inputs, [key, "_salt"]).drop("_salt")


def _get_hot_group_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_GROUP_ROWS, str(DEFAULT_HOT_GROUP_ROWS)))
