"""Order value per customer and per order.

The customer is a line-level attribute, so one order can contribute to several customers. Customer
codes are compared exactly, and lines with a null customer form one group.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.money import line_value
from orderloom.functions.times import day_of, month_of
from orderloom.operators.frames import attach
from orderloom.operators.order_joins import join_by_order, get_order_grouping_keys
from orderloom.reports.details import dated_within


def aggregate_order_values(lines: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate ``line_count`` and ``total`` by order and any extra grouping keys.

    Aggregating before any join keeps the shuffle small and reduces a huge order to a few rows.
    """
    return lines.groupBy(*get_order_grouping_keys(lines), *extra_keys).agg(
        F.count("*").alias("line_count"), F.sum(line_value()).alias("total")
    )


def order_summaries(
    orders: DataFrame, lines: DataFrame, versions: DataFrame
) -> DataFrame:
    """Add ``line_count``, ``total``, ``version_rows`` and the highest ``version_number``."""
    version_stats = versions.groupBy(*get_order_grouping_keys(versions)).agg(
        F.count("*").alias("version_rows"),
        F.max("version_number").alias("version_number"),
    )
    orders_with_totals = join_by_order(orders, aggregate_order_values(lines), "left")
    return join_by_order(orders_with_totals, version_stats, "left").fillna(
        0, ["line_count", "total", "version_rows"]
    )


def customer_totals(
    orders: DataFrame,
    lines: DataFrame,
    start: datetime | date,
    end: datetime | date | None = None,
) -> DataFrame:
    """Return customer totals for an order date range, sorted by customer. Each line counts once."""
    return (
        join_by_order(lines, dated_within(orders, start, end), "left_semi")
        .groupBy("customer_code")
        .agg(F.sum(line_value()).alias("total"))
        .orderBy("customer_code")
    )


def totals_per_version(
    orders: DataFrame,
    lines: DataFrame,
    versions: DataFrame,
    start: datetime | date,
    end: datetime | date | None = None,
) -> DataFrame:
    """Compute customer totals that count each line once per version, alongside the true totals.

    This reconciles reports that sum over all-version detail rows. Like those reports, it excludes
    customers that have no order with a version.
    """
    version_counts = versions.groupBy(*get_order_grouping_keys(versions)).agg(
        F.count("*").alias("versions")
    )
    orders_with_counts = join_by_order(
        dated_within(orders, start, end), version_counts, "left"
    )
    return (
        join_by_order(lines, orders_with_counts, otherwise=attach)
        .groupBy("customer_code")
        .agg(
            F.sum(line_value() * F.col("versions")).alias("total"),
            F.sum(line_value()).alias("true_total"),
        )
        .where(F.col("total").isNotNull())
        .withColumn("overstated", F.col("total") - F.col("true_total"))
        .orderBy("customer_code")
    )


def compute_totals_by_range(
    orders: DataFrame, lines: DataFrame, ranges: DataFrame
) -> DataFrame:
    """Compute customer totals for many date ranges in one pass over the lines.

    A null ``end_at`` defaults to ``requested_at``. Lines are pre-aggregated by customer and day.
    Each range is exploded into the years it spans, allowing an equi-join for any number of ranges.
    """
    daily_totals = (
        lines.join(orders, "order_id")
        .groupBy("customer_code", "order_date")
        .agg(F.count("*").alias("line_count"), F.sum(line_value()).alias("total"))
    )
    years = F.sequence(F.year(day_of("start_at")), F.year(day_of("end_at")))
    ranges_by_year = (
        ranges.withColumn("end_at", F.coalesce("end_at", "requested_at"))
        .where(F.col("start_at") <= F.col("end_at"))
        .withColumn("year", F.explode(years))
    )
    return (
        daily_totals.withColumn("year", F.year("order_date"))
        .join(ranges_by_year, "year")
        .where(F.col("order_date").between(F.col("start_at"), F.col("end_at")))
        .groupBy("report_id", "customer_code")
        .agg(F.sum("line_count").alias("line_count"), F.sum("total").alias("total"))
    )


def compute_monthly_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute monthly order count and total per customer, with prior-month and running totals."""
    monthly_totals = (
        aggregate_order_values(lines, "customer_code")
        .join(orders, "order_id")
        .groupBy("customer_code", month_of("order_date").alias("order_month"))
        .agg(F.count("*").alias("order_count"), F.sum("total").alias("total"))
    )
    # Window partitions stay small because each customer has at most one row per month.
    customer_window = Window.partitionBy("customer_code").orderBy("order_month")
    is_consecutive_month = F.add_months(
        F.lag("order_month").over(customer_window), 1
    ) == F.col("order_month")
    return monthly_totals.withColumns(
        {
            "previous_total": F.when(
                is_consecutive_month, F.lag("total").over(customer_window)
            ).otherwise(0),
            "running_total": F.sum("total").over(customer_window),
        }
    )


def compute_value_rollup(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Roll up orders, customers, lines, units and value by day, month and year, and overall.

    An order has one date, so daily order counts are additive. Only customers need a distinct
    count, which runs on lines pre-aggregated by customer and day.
    """
    order_customer_totals = lines.groupBy("order_id", "customer_code").agg(
        F.count("*").alias("line_count"),
        F.sum("quantity").alias("units"),
        F.sum(line_value()).alias("total"),
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("line_count", "units", "total")]
    daily_totals = (
        order_customer_totals.join(orders, "order_id")
        .groupBy("order_date", "customer_code")
        .agg(*sum_exprs)
    )
    order_counts = (
        orders.join(lines.select("order_id").distinct(), "order_id")
        .groupBy("order_date")
        .agg(F.count("*").alias("order_count"))
    )
    period_starts = {
        "day": F.col("order_date"),
        "month": F.trunc("order_date", "month"),
        "year": F.trunc("order_date", "year"),
        "all": F.lit(None).cast("date"),
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return (
        daily_totals.unionByName(order_counts, allowMissingColumns=True)
        .select("*", F.inline(F.array(*periods)))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("order_count").alias("order_count"),
            F.count_distinct("customer_code").alias("customer_count"),
            *sum_exprs,
        )
    )
