"""Data quality reports for the feeds and the store, and repair jobs for stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.backlog import ORDER_KEY
from orderloom.operators.frames import union_by_name
from orderloom.operators.history import reverted_changes
from orderloom.plans.rehearsal import JobSandbox
from orderloom.quality import channels, entry_errors, feed, imports, integrity, repairs
from orderloom.sources.tables import TableFolder


def order_date_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find submitted orders whose rows have missing or conflicting dates."""
    return feed.find_date_conflicts(TableFolder(spark, data_dir).payload_rows)


def duplicate_line_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows rejected for a duplicate line number and compare them with the retained row."""
    return feed.find_duplicate_conflicts(JobSandbox(spark, data_dir).backlog)


def ignored_date_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order date changes that an import ignores because no line changed."""
    data = JobSandbox(spark, data_dir)
    return feed.find_ignored_date_changes(data.backlog, data.changes, data.named_orders)


def vanished_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines omitted from their order's latest submission but still included in totals."""
    data = JobSandbox(spark, data_dir)
    return feed.find_omitted_lines(data.backlog, data.named_orders, data.lines)


def reverted_line_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find amendments reverted by the next change and flag reverts caused by a stale batch."""
    return reverted_changes(JobSandbox(spark, data_dir).backlog)


def rejected_line_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each rejected line had a valid resubmission, and the time to recovery."""
    return feed.reject_recovery(JobSandbox(spark, data_dir).backlog)


def customer_reject_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each customer's rejected lines by rejection reason."""
    return feed.build_reject_scorecard(JobSandbox(spark, data_dir).backlog)


def channel_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the final line values of orders submitted by both file and POST request."""
    data = JobSandbox(spark, data_dir)
    return channels.reconcile_channels(data.archive.records(), data.api_posts)


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find required-column, length, key and referential violations in stored and incoming rows."""
    data = TableFolder(spark, data_dir)
    return union_by_name(
        integrity.store_violations(*data.order_tables),
        integrity.find_payload_violations(data.payload_rows),
    )


def key_spelling_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order ids, customer codes and SKUs that differ only in case or trailing spaces."""
    data = TableFolder(spark, data_dir)
    return integrity.find_spelling_collisions(
        data.payload_rows, data.orders, data.lines
    )


def double_entered_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate orders entered under different ids within a week."""
    data = TableFolder(spark, data_dir)
    return entry_errors.find_duplicate_orders(data.orders, data.lines)


def sku_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored lines priced a factor of ten above or below their SKU's median."""
    lines = TableFolder(spark, data_dir).lines
    return entry_errors.find_price_outliers(
        lines, entry_errors.compute_median_prices(lines)
    ).select(
        "order_line_id",
        "sku",
        "unit_price_cents",
        "median_price",
        "sku_lines",
        "direction",
    )


def import_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily import volumes and flag days with an unusual rejection rate."""
    return imports.compute_daily_health(TableFolder(spark, data_dir).audits)


def version_import_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer which file import most likely wrote each stored version."""
    data = TableFolder(spark, data_dir)
    return imports.infer_version_lineage(data.versions, data.audits)


def version_renumbering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a versions table with unique, consecutive version numbers and validity intervals."""
    data = JobSandbox(spark, data_dir)
    return data.written(repairs.renumber_versions(data.versions), "versions").select(
        "order_version_id",
        "order_id",
        "old_number",
        F.col("version_number").alias("new_number"),
        F.col("version_date").alias("valid_from"),
        "valid_to",
    )


def lift_customer_to_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an orders table with a customer code and report value reassigned between customers."""
    data = JobSandbox(spark, data_dir)
    orders = data.written(
        repairs.add_customer_to_header(data.orders, data.lines), "orders"
    )
    return orders.select(
        "order_id", ORDER_KEY, "customer_code", "customers", "total", "moved_total"
    )
