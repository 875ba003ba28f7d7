"""One-off migrations for tables inherited from a legacy system."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.money import line_value
from orderloom.functions.text import has_text
from orderloom.operators.sequences import with_window_measures, next_row, position


def renumber_versions(versions: DataFrame) -> DataFrame:
    """Renumber each order's versions chronologically, starting from 1.

    Adds ``old_number`` and ``valid_to`` (the next version's timestamp, or null for the latest).
    """
    ranked_versions = with_window_measures(
        versions,
        keys=["order_id"],
        order=["version_date", "version_number", "order_version_id"],
        place=position(),
        following=next_row("version_date"),
    )
    return ranked_versions.withColumns(
        {
            "old_number": F.col("version_number"),
            "version_number": F.col("place").cast("int"),
            "valid_to": F.col("following.version_date"),
        }
    ).drop("place", "following")


def add_customer_to_header(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Add a ``customer_code`` to each order, taken from its first line that has one.

    Also adds ``customers`` (the distinct customer count), the order ``total``, and ``moved_total``
    (the value that would be reassigned from other customers to the selected one).
    """
    customer_code = F.col("customer_code")
    customer_totals = lines.groupBy(
        "order_id",
        F.when(has_text("customer_code"), customer_code).alias("customer_code"),
    ).agg(
        F.min(F.struct("line_no", "order_line_id")).alias("first_line"),
        F.sum(line_value()).alias("total"),
    )
    first_customer = F.min(
        F.when(
            customer_code.isNotNull(), F.struct("first_line", "customer_code", "total")
        )
    )
    order_summaries = customer_totals.groupBy("order_id").agg(
        first_customer["customer_code"].alias("customer_code"),
        F.count(customer_code).alias("customers"),
        F.sum("total").alias("total"),
        (
            F.sum(F.when(customer_code.isNotNull(), F.col("total")))
            - first_customer["total"]
        ).alias("moved_total"),
    )
    enriched_orders = orders.join(order_summaries, "order_id", "left")
    return enriched_orders.fillna(0, ["customers", "total", "moved_total"])
