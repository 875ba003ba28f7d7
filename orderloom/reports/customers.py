"""Customer reports: top SKUs, ABC classification, cohort retention and account groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.money import line_value, widen_to_decimal
from orderloom.functions.text import has_text
from orderloom.functions.times import month_of
from orderloom.operators.frames import attach
from orderloom.operators.graphs import find_connected_components
from orderloom.operators.sequences import (
    group_sum,
    with_window_measures,
    position,
    running_sum,
)
from orderloom.scratch import materialize


def filter_lines_with_customer(lines: DataFrame) -> DataFrame:
    """Return lines with a non-null customer code."""
    return lines.where(F.col("customer_code").isNotNull())


def get_top_skus(lines: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each customer's ``top_n`` SKUs by spend, with the customer's total across all SKUs."""
    lines = filter_lines_with_customer(lines)
    spend = lines.groupBy("customer_code", "sku").agg(
        F.sum(line_value()).alias("total"),
        F.sum("quantity").alias("units"),
        F.count_distinct("order_id").alias("order_count"),
    )
    # Spark applies the row_number limit before the shuffle, so each task shuffles only its top rows.
    spend_window = Window.partitionBy("customer_code").orderBy(F.desc("total"), "sku")
    ranked = spend.withColumn("sku_rank", F.row_number().over(spend_window))
    totals = lines.groupBy("customer_code").agg(
        F.sum(line_value()).alias("customer_total")
    )
    return (
        ranked.where(F.col("sku_rank") <= top_n)
        .join(totals, "customer_code")
        .select("customer_code", "sku_rank", *spend.columns[1:], "customer_total")
    )


def assign_abc_classes(
    lines: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank customers by value and assign ABC classes by the cumulative share of those ranked higher."""
    total = F.col("total")
    totals = (
        filter_lines_with_customer(lines)
        .groupBy("customer_code")
        .agg(F.sum(line_value()).alias("total"))
    )
    ranked = with_window_measures(
        materialize(totals.where(total > 0)).withColumn("descending", -total),
        keys=[],
        order=["descending", "customer_code"],
        customer_rank=position(),
        running_total=running_sum(total),
        grand_total=group_sum(total),
    )
    scaled_preceding_total = (widen_to_decimal("running_total") - total) * 100
    abc_class = (
        F.when(
            scaled_preceding_total < widen_to_decimal("grand_total") * a_percent, "A"
        )
        .when(scaled_preceding_total < widen_to_decimal("grand_total") * b_percent, "B")
        .otherwise("C")
    )
    return ranked.select(
        "customer_code",
        "customer_rank",
        "total",
        "running_total",
        abc_class.alias("abc_class"),
    )


def compute_cohort_retention(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute monthly customer retention, with cohorts defined by first order month."""
    # collect_set stays small because it holds at most one entry per calendar month.
    active_months = (
        filter_lines_with_customer(lines)
        .join(orders, "order_id")
        .groupBy("customer_code")
        .agg(F.collect_set(month_of("created_date")).alias("months"))
        .select(
            F.array_min("months").alias("cohort_month"),
            F.explode("months").alias("month"),
        )
    )
    month_offset = (
        F.months_between("month", "cohort_month").cast("int").alias("months_later")
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        active_months.groupBy("cohort_month", month_offset)
        .agg(F.count("*").alias("active_customers"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", F.col("active_customers") / F.col("cohort_size"))
    )


def find_account_groups(lines: DataFrame) -> DataFrame:
    """Group accounts into connected components, where accounts that share an order are linked.

    Each account gets an edge only to the smallest customer code on the order, which yields the same
    components as linking all pairs.
    """
    lines = lines.where(has_text("customer_code"))
    shared_orders = (
        lines.groupBy("order_id")
        .agg(F.min("customer_code").alias("root"), F.max("customer_code").alias("last"))
        .where(F.col("root") != F.col("last"))
    )
    edges = (
        attach(lines, shared_orders, "order_id")
        .select(F.col("customer_code").alias("node"), "root")
        .where(F.col("node") != F.col("root"))
    )
    components = find_connected_components(edges).withColumnRenamed(
        "node", "customer_code"
    )
    accounts = materialize(
        lines.groupBy("customer_code")
        .agg(F.sum(line_value()).alias("total"))
        .join(components, "customer_code", "left")
        .select(
            "customer_code",
            F.coalesce("root", "customer_code").alias("group_code"),
            "total",
        )
    )
    groups = accounts.groupBy("group_code").agg(
        F.count("*").alias("group_size"), F.sum("total").alias("group_total")
    )
    return attach(accounts, groups, "group_code").select(
        "customer_code", "group_code", "group_size", "total", "group_total"
    )
