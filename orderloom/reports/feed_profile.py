"""Lightweight feed profiling for cluster sizing and hot key detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.times import month_of
from orderloom.operators.backlog import ORDER_KEY

# 2^14 HyperLogLog registers give a standard error of about 0.8%.
_SKETCH_BITS = 14


def estimate_feed_cardinalities(rows: DataFrame) -> DataFrame:
    """Estimate distinct orders, lines, customers and SKUs per month sent and overall.

    The feed is scanned once. The overall row, labeled ``all``, merges the monthly HLL sketches.
    """

    def build_hll_sketch(*columns: str) -> Column:
        # Hash values first, because the sketch ignores empty strings.
        all_non_null = F.least(
            F.lit(True), *[F.col(name).isNotNull() for name in columns]
        )
        return F.hll_sketch_agg(
            F.when(all_non_null, F.xxhash64(*columns)), _SKETCH_BITS
        )

    sketches = {
        "order_count": build_hll_sketch(ORDER_KEY),
        "line_count": build_hll_sketch(ORDER_KEY, "line_no"),
        "customer_count": build_hll_sketch("customer_code"),
        "sku_count": build_hll_sketch("sku"),
    }
    monthly_sketches = rows.groupBy(month_of("sent_at").alias("month")).agg(
        F.count("*").alias("row_count"),
        *[column.alias(name) for name, column in sketches.items()],
    )
    labels = F.array(F.date_format("month", "yyyy-MM"), F.lit("all"))
    return (
        monthly_sketches.withColumn("sent_month", F.explode(labels))
        .groupBy("sent_month")
        .agg(
            F.sum("row_count").alias("row_count"),
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in sketches
            ],
        )
    )


def find_heavy_hitters(rows: DataFrame, min_fraction: float = 0.009) -> DataFrame:
    """Return the customers, orders and SKUs that appear in at least ``min_fraction`` of the rows.

    Counts are exact. With map-side partial aggregation, a hot key shuffles only one row per task.
    """
    total_rows = rows.count()
    return (
        rows.unpivot([], ["customer_code", ORDER_KEY, "sku"], "key_kind", "key_value")
        .where(F.col("key_value").isNotNull())
        .groupBy("key_kind", "key_value")
        .agg(F.count("*").alias("estimated_rows"))
        .where(F.col("estimated_rows") >= min_fraction * total_rows)
        .withColumn("all_rows", F.lit(total_rows).cast("long"))
    )
