"""Maintenance jobs that repair a store, roll back an import, and archive or restore orders."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.ingest import back_out
from orderloom.ingest.amendments import import_and_reopen
from orderloom.ingest.files import import_folder
from orderloom.operators.backlog import ORDER_KEY
from orderloom.operators.frames import create_empty_df, union_by_name
from orderloom.plans.rehearsal import JobSandbox
from orderloom.reports.totals import order_summaries
from orderloom.store import archive, upkeep
from orderloom.store.order_store import order_store, order_tables
from orderloom.store.table_set import Snapshot

SETTLED_BEFORE = datetime(2024, 7, 1)


def repair_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate stored lines by order and line number, and return the removed lines."""
    return upkeep.repair_repeated_lines(spark, JobSandbox(spark, data_dir).store)


def archive_settled_orders(
    spark: SparkSession, data_dir: str, cutoff: datetime = SETTLED_BEFORE
) -> DataFrame:
    """Archive orders inactive since the cutoff and summarize every order with its location."""
    data = JobSandbox(spark, data_dir)
    stores = archive.archive_settled_orders(
        spark, data.store, data.new_path("archive"), cutoff
    )
    return union_by_name(
        *[_build_inventory(location, snapshot) for location, snapshot in stores.items()]
    )


def reopen_archived_orders(
    spark: SparkSession, data_dir: str, cutoff: datetime = SETTLED_BEFORE
) -> DataFrame:
    """Archive inactive orders, import the batches, and report each resubmitted order's location."""
    data = JobSandbox(spark, data_dir)
    archive_path = data.new_path("archive")
    archive.archive_settled_orders(spark, data.store, archive_path, cutoff)
    return import_and_reopen(
        data.payload_rows, data.store, archive_path, data.options, "backlog"
    )


def back_out_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the drop folder, roll back its largest file, and return that file's order outcomes."""
    data = JobSandbox(spark, data_dir)
    if (file_name := data.largest_file) is None:
        return create_empty_df(spark, back_out.OUTCOMES)
    base_snapshot = order_store(spark, data.store).snapshot()
    import_folder(spark, data.drop_folder, data.store, data.options)
    return back_out.back_out_file(
        spark, data.store, base_snapshot, data.drop_folder, file_name, data.options
    )


def _build_inventory(location: str, snapshot: Snapshot) -> DataFrame:
    orders, lines, versions = order_tables(snapshot)
    orders_with_activity = archive.with_last_activity(orders, lines, versions)
    location_col = F.lit(location).alias("location")
    return order_summaries(orders_with_activity, lines, versions).select(
        "order_id",
        ORDER_KEY,
        location_col,
        "last_activity",
        "line_count",
        "version_rows",
        "total",
    )
