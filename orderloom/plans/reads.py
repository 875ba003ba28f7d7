"""Order details and reports from the stored tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.plans.rehearsal import JobSandbox
from orderloom.reports import customers, details, feed_profile, orders, totals
from orderloom.sources.tables import TableFolder
from orderloom.store.json_export import export_json

TOTALS_START = datetime(2024, 3, 1)
DETAILS_START = datetime(2025, 3, 3, 9)


def customer_totals(
    spark: SparkSession,
    data_dir: str,
    start: datetime = TOTALS_START,
    end: datetime | None = None,
) -> DataFrame:
    """Build the main report: total order value per customer over an order date range."""
    data = JobSandbox(spark, data_dir)
    return totals.customer_totals(data.orders, data.lines, start, end or data.clock)


def customer_totals_all_versions(
    spark: SparkSession,
    data_dir: str,
    start: datetime = TOTALS_START,
    end: datetime | None = None,
) -> DataFrame:
    """Compute totals counting each line once per version, and the resulting overstatement."""
    data = JobSandbox(spark, data_dir)
    return totals.totals_per_version(*data.order_tables, start, end or data.clock)


def customer_totals_by_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer totals for all requested date ranges at once."""
    data = TableFolder(spark, data_dir)
    return totals.compute_totals_by_range(data.orders, data.lines, data.report_ranges)


def order_details_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each line to its order and that order's latest version."""
    return details.order_details(*TableFolder(spark, data_dir).order_tables)


def order_details_all_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each line to every version of its order."""
    return details.order_details(
        *TableFolder(spark, data_dir).order_tables, all_versions=True
    )


def order_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of all logged lookups by internal order id."""
    data = TableFolder(spark, data_dir)
    return details.answer_log_by_id(
        data.order_lookups, data.order_tables, all_versions=True
    )


def orders_by_external_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of all logged lookups by lists of external order ids."""
    data = TableFolder(spark, data_dir)
    lookups = data.order_lookups
    tables = data.order_tables
    return details.answer_log_by_external_ids(lookups, tables, all_versions=True)


def order_lookup_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order for the latest logged request with three or more external ids."""
    data = TableFolder(spark, data_dir)
    requests = data.order_lookups.where(F.size("external_ids") >= 3)
    latest = requests.orderBy(F.desc("lookup_id")).first()
    return details.look_up_orders(
        *data.order_tables, latest.external_ids if latest else []
    )


def orders_by_date_range(
    spark: SparkSession,
    data_dir: str,
    start: datetime = DETAILS_START,
    end: datetime | None = None,
) -> DataFrame:
    """Join each line to every version of its order, for orders within a date range."""
    data = JobSandbox(spark, data_dir)
    orders_in_range = details.dated_within(data.orders, start, end or data.clock)
    return details.order_details(
        orders_in_range, data.lines, data.versions, all_versions=True
    )


def json_result_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all current order details as JSON and read the export back."""
    data = JobSandbox(spark, data_dir)
    return export_json(
        details.order_details(*data.order_tables), data.new_path("export")
    )


def customer_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly totals per customer, with the previous month's total and a running total."""
    data = TableFolder(spark, data_dir)
    return totals.compute_monthly_totals(data.orders, data.lines)


def order_value_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up orders, customers, units and value by day, month and year, with a grand total."""
    data = TableFolder(spark, data_dir)
    return totals.compute_value_rollup(data.orders, data.lines)


def top_skus_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's top five SKUs by spend."""
    return customers.get_top_skus(TableFolder(spark, data_dir).lines)


def customer_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by value and assign class A, B or C by cumulative share."""
    return customers.assign_abc_classes(TableFolder(spark, data_dir).lines)


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly customer retention for cohorts based on first order month."""
    data = TableFolder(spark, data_dir)
    return customers.compute_cohort_retention(data.orders, data.lines)


def customer_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts connected by shared orders, with each group's size and total."""
    return customers.find_account_groups(TableFolder(spark, data_dir).lines)


def order_amendment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report amendment frequency and time to amendment by order creation month."""
    data = TableFolder(spark, data_dir)
    return orders.build_amendment_profile(data.orders, data.versions)


def audit_line_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible audit sample of lines, with probability proportional to value."""
    return orders.sample_by_monetary_unit(TableFolder(spark, data_dir).lines)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly order value quantiles for typical and very large orders."""
    data = TableFolder(spark, data_dir)
    return orders.estimate_value_quantiles(data.orders, data.lines)


def approx_feed_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the feed's distinct order, line, customer and SKU counts, by month and overall."""
    return feed_profile.estimate_feed_cardinalities(
        TableFolder(spark, data_dir).payload_rows
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers, orders and SKUs that each account for roughly 1% or more of the feed."""
    return feed_profile.find_heavy_hitters(TableFolder(spark, data_dir).payload_rows)
