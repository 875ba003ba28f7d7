"""Key salting for many-to-many joins that are skewed in their output rather than their input.

Adaptive query execution only considers input size, so a join key with a few thousand rows on each
side, and millions of matches, would be processed by a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 256


def assign_block(rows: DataFrame, size_col: str, member: str) -> DataFrame:
    """Add a ``block`` salt that splits each group into blocks of about ``BLOCK_ROWS`` members."""
    return rows.withColumn("block", F.pmod(F.xxhash64(member), _count_blocks(size_col)))


def replicate_across_blocks(rows: DataFrame, size_col: str) -> DataFrame:
    """Replicate each row once per ``block`` of its group. Most groups have only one block."""
    return rows.withColumn(
        "block", F.explode(F.sequence(F.lit(0), _count_blocks(size_col) - 1))
    )


def _count_blocks(size_col: str) -> Column:
    return F.ceil(F.col(size_col) / BLOCK_ROWS)
