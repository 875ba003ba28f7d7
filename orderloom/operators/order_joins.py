"""Bucket-aware joins and grouping for orders, lines and versions.

In a plain extract the three tables are linked only by ``order_id``, so a join requires a shuffle.
In a store all three are bucketed by the order's external id, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.backlog import ORDER_KEY
from orderloom.operators.pushdown import build_pushdown_filter, keys_to_push

Join = Callable[[DataFrame, DataFrame, str, str], DataFrame]


def get_order_grouping_keys(df: DataFrame) -> list[str]:
    """Return the columns for grouping ``df`` by order, including the bucket key if present."""
    return [ORDER_KEY, "order_id"] if ORDER_KEY in df.columns else ["order_id"]


def join_by_order(
    left: DataFrame,
    right: DataFrame,
    how: str = "inner",
    otherwise: Join = DataFrame.join,
) -> DataFrame:
    """Join on ``order_id``, using a bucketed join if both sides allow it and ``otherwise`` if not."""
    if ORDER_KEY not in left.columns or ORDER_KEY not in right.columns:
        return otherwise(left, right, "order_id", how)
    # An equality predicate would make the id a second join key, and Spark would shuffle on both.
    same_id = F.col("order_id").between(F.col("_id"), F.col("_id"))
    renamed_right = right.withColumnsRenamed({ORDER_KEY: "_name", "order_id": "_id"})
    return left.join(
        renamed_right, (F.col(ORDER_KEY) == F.col("_name")) & same_id, how
    ).drop("_name", "_id")


def filter_by_external_ids(
    tables: Sequence[DataFrame], external_ids: DataFrame
) -> list[DataFrame]:
    """Filter each store table to the rows whose external id appears in ``external_ids``.

    A small set of ids is pushed down into scans of large tables to skip non-matching row groups.
    """
    if (pushdown_keys := keys_to_push(external_ids, ORDER_KEY, tables)) is not None:
        predicate = build_pushdown_filter(ORDER_KEY, pushdown_keys)
        return [df.where(predicate) for df in tables]
    return [
        df.join(external_ids, ORDER_KEY, "left_semi").select(df.columns)
        for df in tables
    ]
