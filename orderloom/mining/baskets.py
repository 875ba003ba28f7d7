"""Exact frequent itemset mining for SKUs that are ordered together.

Itemsets grow level by level, as in Apriori: only frequent SKUs form pairs, and only frequent pairs
form triples. Even so, one order listing the whole catalogue would cause a combinatorial explosion.
A frequent itemset occurs in at least ``min_baskets`` baskets, and the smallest is enough to
generate it as a candidate. Each SKU can therefore skip candidate generation in its
``min_baskets - 1`` largest baskets, which only add support to candidates generated elsewhere.
Oversized baskets, however many, only pair up SKUs that appear in at least ``min_baskets`` of them.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.mining.blocks import BLOCK_ROWS, replicate_across_blocks, assign_block
from orderloom.operators.frames import attach, union_by_name
from orderloom.scratch import materialize

_ITEM_COLUMNS = ["sku_a", "sku_b", "sku_c"]


def find_frequent_itemsets(
    lines: DataFrame, min_baskets: int = 10, large_basket: int = BLOCK_ROWS
) -> DataFrame:
    """Return the SKU pairs and triples found in at least ``min_baskets`` orders, with their lift.

    ``large_basket`` is the size above which a basket may be excluded from candidate generation.
    It never affects the result.
    """
    items = materialize(lines.select("order_id", "sku").distinct())
    basket_sizes = materialize(
        items.groupBy("order_id").agg(F.count("*").alias("size"))
    )
    skus = items.groupBy("sku").agg(F.count("*").alias("baskets"))
    skus = materialize(skus.where(F.col("baskets") >= min_baskets))
    items = materialize(
        items.join(skus, "sku", "left_semi").join(basket_sizes, "order_id")
    )

    size_rank = F.row_number().over(
        Window.partitionBy("sku").orderBy(F.desc("size"), "order_id")
    )
    oversized = items.where(F.col("size") > large_basket).withColumn("place", size_rank)
    excluded = materialize(
        oversized.where(F.col("place") < min_baskets).select("sku", "order_id")
    )
    exclusions = excluded.groupBy("sku").agg(F.collect_list("order_id").alias("aside"))
    skus = skus.join(exclusions, "sku", "left").withColumn(
        "aside", F.coalesce("aside", F.array())
    )
    filter_frequent = partial(
        _filter_frequent_candidates, items, materialize(skus), min_baskets
    )

    candidate_items = items.join(excluded, ["order_id", "sku"], "left_anti")
    pair_rows = materialize(_extended(candidate_items, [], "sku", _ITEM_COLUMNS[:2]))
    pairs = materialize(filter_frequent(pair_rows, _ITEM_COLUMNS[:2]))
    frequent_pair_rows = materialize(
        pair_rows.join(pairs, _ITEM_COLUMNS[:2], "left_semi")
    )
    suffix_pairs = pairs.select(*_ITEM_COLUMNS[:2]).toDF(*_ITEM_COLUMNS[1:])
    triple_rows = _extended(
        frequent_pair_rows, ["sku_a"], "sku_b", _ITEM_COLUMNS[1:]
    ).join(suffix_pairs, _ITEM_COLUMNS[1:], "left_semi")
    triples = filter_frequent(triple_rows, _ITEM_COLUMNS)

    scale = F.pow(
        F.lit(basket_sizes.count()), F.when(F.col("sku_c").isNull(), 1).otherwise(2)
    )
    lift = (F.col("baskets") * scale / F.col("product")).alias("lift")
    return union_by_name(pairs, triples).select(*_ITEM_COLUMNS, "baskets", lift)


def _extended(
    rows: DataFrame, stem: list[str], last: str, ends: list[str]
) -> DataFrame:
    """Self-join the itemsets within each basket that differ only in their ``last`` SKU."""
    left = assign_block(rows, "size", last).withColumnRenamed(last, ends[0])
    right = (
        replicate_across_blocks(rows, "size")
        .withColumnRenamed(last, ends[1])
        .drop("size")
    )
    joined = left.join(right, ["order_id", *stem, "block"])
    return joined.where(F.col(ends[0]) < F.col(ends[1])).drop("block")


def _filter_frequent_candidates(
    items: DataFrame,
    skus: DataFrame,
    min_baskets: int,
    rows: DataFrame,
    members: list[str],
) -> DataFrame:
    """Count each candidate's support, including excluded baskets, and keep the frequent ones.

    ``product`` is the product of the members' individual support counts.
    """
    max_excluded = len(members) * skus.agg(F.max(F.size("aside"))).scalar()
    candidates = (
        rows.groupBy(*members)
        .count()
        .where(F.col("count") + max_excluded >= min_baskets)
    )
    for member in members:
        stats = F.struct("baskets", "aside").alias(f"of_{member}")
        candidates = attach(
            candidates, skus.select(F.col("sku").alias(member), stats), member
        )
    stats = [F.col(f"of_{member}") for member in members]
    excluded_orders = reduce(F.array_union, [s["aside"] for s in stats]).alias("aside")
    product = reduce(lambda acc, s: acc * s["baskets"], stats, F.lit(1.0)).alias(
        "product"
    )
    candidates = candidates.select(*members, product, "count", excluded_orders)
    candidates = materialize(
        candidates.where(F.col("count") + F.size("aside") >= min_baskets)
    )

    excluded_matches = candidates.select(
        *members, "product", F.explode("aside").alias("order_id")
    )
    for member in members:
        order_items = items.select("order_id", F.col("sku").alias(member))
        excluded_matches = excluded_matches.join(
            order_items, ["order_id", member], "left_semi"
        )
    partial_counts = union_by_name(
        candidates, excluded_matches.withColumn("count", F.lit(1))
    )
    support = partial_counts.groupBy(*members, "product").agg(
        F.sum("count").alias("baskets")
    )
    return support.where(F.col("baskets") >= min_baskets)
