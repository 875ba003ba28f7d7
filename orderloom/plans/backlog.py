"""Jobs that preview the changes in the archived batches and merge them into the store tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.ingest.batches import build_archived_batches
from orderloom.ingest.feeds import import_archive
from orderloom.ingest.run import ImportRun
from orderloom.operators.backlog import LINE_KEY, ORDER_KEY
from orderloom.operators.changes import (
    LINE_VALUE_COLUMNS,
    build_change_sets,
    current_lines,
    describe_changes,
    assign_version_numbers,
    aggregate_order_writes,
)
from orderloom.operators.frames import union_by_name
from orderloom.operators.history import line_history
from orderloom.operators.merge import Merge, with_batch_counts
from orderloom.plans.rehearsal import JobSandbox
from orderloom.reports.restatements import (
    compute_restated_totals,
    compute_point_in_time_totals,
)
from orderloom.scratch import materialize
from orderloom.store.table_set import Snapshot


def prior_order_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pre-import stored lines of every order referenced by the batches."""
    data = JobSandbox(spark, data_dir)
    return current_lines(data.named_orders, data.lines, data.versions)


def line_change_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify valid rows as new, changed or unchanged against the store and earlier batches."""
    return describe_changes(JobSandbox(spark, data_dir).changes)


def changed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders each batch would write, excluding unchanged resubmissions."""
    writes = aggregate_order_writes(JobSandbox(spark, data_dir).changes)
    return writes.select("batch_seq", ORDER_KEY, "order_date", "lines_written")


def next_order_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version number each batch would assign to each order it changes."""
    data = JobSandbox(spark, data_dir)
    writes = aggregate_order_writes(data.changes)
    versioned = assign_version_numbers(
        data.backlog, writes, data.named_orders, data.versions
    )
    return versioned.select("batch_seq", ORDER_KEY, "version_number", "new_order")


def order_change_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each write as a nested record of order header, new version and changed lines."""
    data = JobSandbox(spark, data_dir)
    return build_change_sets(
        data.backlog, data.changes, data.named_orders, data.versions
    )


def import_audit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that would be considered, applied and rejected in each batch."""
    data = JobSandbox(spark, data_dir)
    batches = data.payload_rows.select("batch_seq").distinct()
    change_columns = ["batch_seq", "row_pos", ORDER_KEY, "order_date", "change_type"]
    changes = materialize(data.changes.select(change_columns))
    counts = with_batch_counts(
        batches, data.payload_rows, changes, aggregate_order_writes(changes)
    )
    return counts.select(
        "batch_seq", "considered", "applied", "invalid", "versions_added"
    )


def upsert_order_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders table after upserting the batches, preserving ids and creation times."""
    return _build_merged_snapshot(JobSandbox(spark, data_dir))["orders"]


def upsert_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines table after upserting the batches, keeping the latest valid values."""
    lines = _build_merged_snapshot(JobSandbox(spark, data_dir))["lines"]
    return lines.select(
        "order_line_id", *LINE_KEY, *LINE_VALUE_COLUMNS, "create_date", "update_date"
    )


def append_order_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append one version per changed order per batch and return the full version history."""
    return _build_merged_snapshot(JobSandbox(spark, data_dir))["versions"].select(
        "order_version_id",
        ORDER_KEY,
        "version_number",
        "version_date",
        F.col("source").cast("long").alias("batch_seq"),
    )


def upsert_returned_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the batches and return the stored id of each upserted order."""
    data = JobSandbox(spark, data_dir)
    result = import_archive(data.payload_rows, data.store, data.options)
    return result.versions.select(ORDER_KEY, "order_id").distinct()


def assign_keys_and_stamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the surrogate key and audit timestamps of each order, line and version to write."""
    data = JobSandbox(spark, data_dir)
    merge = _prepare_merge(data)

    def select_metadata(
        table: str, df: DataFrame, id_col: str, created_col: str, written_col: str
    ) -> DataFrame:
        return df.select(
            F.lit(table).alias("table_name"),
            F.col(id_col).alias("row_id"),
            ORDER_KEY,
            "order_id",
            F.col(created_col).alias("created_at"),
            F.col(written_col).alias("written_at"),
        )

    versions = merge.version_rows()
    return union_by_name(
        select_metadata(
            "orders", merge.header_rows(), "order_id", "created_date", "modified_date"
        ),
        select_metadata(
            "lines", merge.line_rows(), "order_line_id", "create_date", "update_date"
        ),
        select_metadata(
            "versions", versions, "order_version_id", "version_date", "version_date"
        ),
    )


def line_value_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each line's value history, which the versions table does not record."""
    data = JobSandbox(spark, data_dir)
    return data.written(line_history(data.backlog), "history")


def totals_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how the batches would restate each customer's monthly totals."""
    data = JobSandbox(spark, data_dir)
    return compute_restated_totals(data.changes, data.orders, data.lines)


def customer_totals_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time customer totals from the data submitted as of each month end."""
    return compute_point_in_time_totals(JobSandbox(spark, data_dir).backlog)


def _prepare_merge(data: JobSandbox) -> Merge:
    run = ImportRun(data.spark, data.store, data.options)
    return run.compare(run.known, build_archived_batches(data.payload_rows)).merge


def _build_merged_snapshot(data: JobSandbox) -> Snapshot:
    return import_archive(data.payload_rows, data.store, data.options).snapshot
