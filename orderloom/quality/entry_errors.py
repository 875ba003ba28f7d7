"""Detection of data entry errors that pass validation but distort totals."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.ids import digest
from orderloom.functions.money import line_value
from orderloom.operators.frames import attach
from orderloom.operators.medians import compute_lower_medians
from orderloom.operators.sequences import with_window_measures, previous_row
from orderloom.scratch import materialize


def compute_median_prices(lines: DataFrame, min_lines: int = 5) -> DataFrame:
    """Return the ``median_price`` of each SKU that has at least ``min_lines`` positive prices."""
    medians = compute_lower_medians(
        lines.where(F.col("unit_price_cents") > 0), "sku", "unit_price_cents"
    )
    return medians.where(F.col("size") >= min_lines).toDF(
        "sku", "median_price", "sku_lines"
    )


def find_price_outliers(
    rows: DataFrame, median_prices: DataFrame, factor: int = 10
) -> DataFrame:
    """Return rows priced at least ``factor`` times above or below their SKU's median price.

    ``median_prices`` is the output of ``compute_median_prices``. Adds a ``direction`` column, either
    ``high`` or ``low``. ``rows`` may be a streaming DataFrame.
    """
    price = F.col("unit_price_cents").cast("long")
    median = F.col("median_price").cast("long")
    direction = F.when(price >= median * factor, "high").when(
        price * factor <= median, "low"
    )
    with_medians = attach(rows.where(price > 0), median_prices, "sku")
    return with_medians.withColumn("direction", direction).where(
        F.col("direction").isNotNull()
    )


def find_duplicate_orders(
    orders: DataFrame, lines: DataFrame, max_gap: timedelta = timedelta(days=7)
) -> DataFrame:
    """Return orders created within ``max_gap`` after one with the same customers, SKUs and quantities.

    Orders are compared by the sum of a 180-bit hash of each line. This fingerprint is independent of
    line order, accounts for repeated lines, and avoids collecting all lines of an order in one place.
    """
    hash_chunk_sums = [
        F.sum(F.conv(F.substring("digest", start, 15), 16, 10).cast("decimal(20, 0)"))
        for start in (1, 16, 31)
    ]
    fingerprints = (
        lines.withColumn("digest", digest("customer_code", "sku", "quantity"))
        .groupBy("order_id")
        .agg(
            F.concat_ws(" ", *hash_chunk_sums).alias("content"),
            F.count("*").alias("line_count"),
            F.sum(line_value()).alias("total"),
        )
    )
    with_previous = with_window_measures(
        materialize(
            fingerprints.join(orders.drop("order_date", "modified_date"), "order_id")
        ),
        keys=["content"],
        order=["created_date", "order_id"],
        earlier=previous_row("order_id", "created_date"),
    )
    gap = F.col("created_date") - F.col("earlier.created_date")
    return with_previous.where(
        gap <= F.make_dt_interval(secs=F.lit(max_gap.total_seconds()))
    ).select(
        "order_id",
        "order_external_id",
        F.col("earlier.order_id").alias("earlier_order_id"),
        "line_count",
        "total",
    )
