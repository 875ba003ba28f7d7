"""Exact similarity search for pairs of customers that buy largely the same SKUs.

This is a set-similarity join with prefix, length and position filters (Xiao et al., "Efficient
Similarity Joins for Near Duplicate Detection", 2008). Each customer's SKUs are sorted from rare to
common. Two SKU sets can only be similar if their prefixes overlap, so best sellers, which nearly
every customer buys, generate no candidate pairs.
"""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.mining.blocks import replicate_across_blocks, assign_block
from orderloom.operators.frames import attach
from orderloom.operators.sequences import Sequences, group_sum, position
from orderloom.reports.customers import filter_lines_with_customer
from orderloom.scratch import materialize

# Requiring several prefix matches lengthens the prefixes slightly but prunes many candidates.
_PREFIX_MATCHES = 4


def find_similar_customers(
    lines: DataFrame, threshold: Fraction = Fraction(3, 10), min_skus: int = 10
) -> DataFrame:
    """Return all customer pairs whose SKU sets have a Jaccard similarity of at least ``threshold``.

    Only customers with at least ``min_skus`` distinct SKUs are considered.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    items = materialize(_rank_skus_by_rarity(lines).where(F.col("size") >= min_skus))
    overlap = F.col("shared_skus")
    return (
        _generate_candidate_pairs(items, threshold, min_skus)
        .join(items.select(F.col("customer_code").alias("small"), "sku"), "small")
        .join(
            items.select(F.col("customer_code").alias("large"), "sku"), ["large", "sku"]
        )
        .groupBy("small", "large", "sizes")
        .agg(F.count("*").alias("shared_skus"))
        .where(_meets_jaccard_threshold(overlap, F.col("sizes"), threshold))
        .select(
            F.least("small", "large").alias("customer_a"),
            F.greatest("small", "large").alias("customer_b"),
            overlap,
            (overlap / (F.col("sizes") - overlap)).alias("similarity"),
        )
    )


def _rank_skus_by_rarity(lines: DataFrame) -> DataFrame:
    """Rank each customer's distinct SKUs, adding the set ``size`` and count ``left`` after each."""
    items = materialize(
        filter_lines_with_customer(lines).select("customer_code", "sku").distinct()
    )
    buyer_counts = materialize(items.groupBy("sku").agg(F.count("*").alias("buyers")))
    items = attach(items, buyer_counts, "sku")
    by_customer = Sequences(["customer_code"], ["buyers", "sku"]).balanced_for(items)
    ranked = by_customer.annotate(items, place=position(), size=group_sum(F.lit(1)))
    return ranked.withColumn("left", F.col("size") - F.col("place")).drop("place")


def _generate_candidate_pairs(
    items: DataFrame, threshold: Fraction, min_skus: int
) -> DataFrame:
    """Return (``small``, ``large``) set pairs that pass the prefix, length and position filters."""
    min_matches = min(_PREFIX_MATCHES, ceil(2 * min_skus * threshold / (1 + threshold)))
    size = F.col("size")
    max_overlap = F.col("left") + min_matches

    def project(alias: str, df: DataFrame) -> DataFrame:
        return df.select(
            "sku", "block", F.struct("size", "customer_code", "left").alias(alias)
        )

    small_prefix = items.where(
        _meets_jaccard_threshold(max_overlap, 2 * size, threshold)
    )
    large_prefix = items.where(_meets_min_ratio(max_overlap, size, threshold))
    total_size = F.col("small.size") + F.col("large.size")
    return (
        project("small", replicate_across_blocks(small_prefix, "buyers"))
        .join(
            project("large", assign_block(large_prefix, "buyers", "customer_code")),
            ["sku", "block"],
        )
        .where(F.col("small") < F.col("large"))
        .where(_meets_min_ratio(F.col("small.size"), F.col("large.size"), threshold))
        .where(
            _meets_jaccard_threshold(
                F.least("small.left", "large.left") + min_matches, total_size, threshold
            )
        )
        .groupBy(
            F.col("small.customer_code").alias("small"),
            F.col("large.customer_code").alias("large"),
            total_size.alias("sizes"),
        )
        .count()
        .where(F.col("count") >= min_matches)
    )


def _meets_jaccard_threshold(
    overlap: Column, total_size: Column, threshold: Fraction
) -> Column:
    return _meets_min_ratio(overlap, total_size - overlap, threshold)


def _meets_min_ratio(
    numerator: Column, denominator: Column, min_ratio: Fraction
) -> Column:
    return numerator * min_ratio.denominator >= denominator * min_ratio.numerator
