"""End-to-end ingestion jobs for the order store."""

from __future__ import annotations

import posixpath
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.ingest import service_log
from orderloom.ingest.amendments import import_and_replace
from orderloom.ingest.batches import build_file_batches
from orderloom.ingest.feeds import (
    import_archive,
    import_by_arrival,
    import_posts,
    post_responses,
)
from orderloom.ingest.files import (
    RECORD_OUTCOMES,
    OversizeFileError,
    file_outcomes,
    import_file,
    import_folder,
)
from orderloom.ingest.nightly import import_and_report
from orderloom.ingest.quarantine import quarantine
from orderloom.ingest.run import ImportRun
from orderloom.operators.backlog import ORDER_KEY
from orderloom.operators.changes import current_lines
from orderloom.operators.frames import create_empty_df, union_by_name
from orderloom.plans.rehearsal import JobSandbox
from orderloom.reports.totals import order_summaries
from orderloom.schemas import AUDIT_COUNTS
from orderloom.session import run_concurrently
from orderloom.sources.drop_folder import DropFolder
from orderloom.sources.listing import FileListing
from orderloom.sources.tables import STORE_EXTRACTS
from orderloom.store.order_store import (
    compute_control_totals,
    copy_store,
    order_store,
    order_tables,
)


def ingest_csv_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the drop folder in file name order and return all stored order lines."""
    data = JobSandbox(spark, data_dir)
    result = import_folder(spark, data.drop_folder, data.store, data.options)
    return current_lines(*order_tables(result.snapshot)).drop(
        "order_line_id", "order_id"
    )


def ingest_branch_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import files with mixed encodings and free-form dates, and summarize each written order."""
    data = JobSandbox(spark, data_dir)
    options = replace(data.options, free_form_dates=True)
    result = import_folder(spark, data.branch_folder, data.store, options)
    return result.written_orders.withColumnRenamed("last_source", "last_file_name")


def ingest_csv_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import only the largest file and return the outcome of each record."""
    data = JobSandbox(spark, data_dir)
    if (file_name := data.largest_file) is None:
        return create_empty_df(spark, RECORD_OUTCOMES)
    folder = data.archive.only(file_name).restore(data.new_path("drop"))
    return import_file(
        spark, posixpath.join(folder, file_name), data.store, data.options
    )


def import_audit_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the folder and return the full audit table, with one row appended per file."""
    data = JobSandbox(spark, data_dir)
    audits = import_folder(spark, data.drop_folder, data.store, data.options).snapshot[
        "audits"
    ]
    return audits.select(
        "import_id", "file_seq", "file_name", "processed_utc", *AUDIT_COUNTS
    )


def ingest_folder_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the folder twice and return both audits; the second counts replayed stale values."""
    data = JobSandbox(spark, data_dir)

    def run_import(run_number: int) -> DataFrame:
        audits = import_folder(spark, data.drop_folder, data.store, data.options).audits
        return audits.select(
            F.lit(run_number).alias("run"), "file_name", *AUDIT_COUNTS, "versions_added"
        )

    return union_by_name(run_import(1), run_import(2))


def ingest_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate an interrupted folder import, resume it, and summarize every order.

    The first run commits half of the files and stages the next one without committing it.
    """
    data = JobSandbox(spark, data_dir)
    folder = DropFolder(spark, data.drop_folder)
    listing = folder.listing().numbered()
    midpoint = listing.count // 2
    started_files = FileListing.of(
        listing.files.where(F.col("file_seq") <= midpoint + 1)
    )
    batches = build_file_batches(folder, started_files, data.options)
    aborted_run = ImportRun(spark, data.store, data.options)
    aborted_run.apply(batches.where(F.col("batch_seq") <= midpoint))
    aborted_run.stage(aborted_run.known, batches.where(F.col("batch_seq") > midpoint))

    result = import_folder(
        spark, data.drop_folder, data.store, data.options, aborted_run.run_id
    )
    return order_summaries(*order_tables(result.snapshot)).select(
        ORDER_KEY, "order_date", "line_count", "total", "version_rows", "version_number"
    )


def ingest_stop_on_oversize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the folder with the store's length limits enforced and return each file's outcome."""
    data = JobSandbox(spark, data_dir)
    files = DropFolder(spark, data.drop_folder).listing().numbered().files
    options = replace(data.options, enforce_limits=True)
    try:
        return file_outcomes(
            files, import_folder(spark, data.drop_folder, data.store, options)
        )
    except OversizeFileError as error:
        return file_outcomes(files, error)


def ingest_json_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the logged POST requests and return the orders written by each."""
    data = JobSandbox(spark, data_dir)
    return post_responses(import_posts(data.api_posts, data.store, data.options))


def replay_service_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the logged POST requests and resolve each logged lookup as of its timestamp."""
    data = JobSandbox(spark, data_dir)
    logs = data.api_posts, data.order_lookups
    return service_log.replay_service_log(*logs, data.store, data.options)


def replace_resent_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the archived batches, deleting any lines omitted from a resubmitted order."""
    data = JobSandbox(spark, data_dir)
    return import_and_replace(data.payload_rows, data.store, data.options)


def ingest_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all archived batches into an empty store and summarize every order."""
    data = JobSandbox(spark, data_dir)
    result = import_archive(data.payload_rows, data.new_path("store"), data.options)
    return order_summaries(*order_tables(result.snapshot)).select(
        ORDER_KEY, "order_id", "order_date", "version_number", "line_count", "total"
    )


def ingest_mixed_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import files and POST requests in arrival order and return each new version's lineage."""
    data = JobSandbox(spark, data_dir)
    result = import_by_arrival(
        data.drop_folder,
        data.api_posts,
        data.store,
        data.options,
        data.archive.arrival_log(),
    )
    return result.versions.select(
        ORDER_KEY, "version_number", "channel", "source", "arrived_at", "lines_written"
    )


def ingest_concurrent_writers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import a folder and POST requests into the same store concurrently.

    The second writer to commit hits a conflict and retries its merge on the new snapshot, so the
    outcome matches a serial run. The result has one row per written order: the number of versions
    added by each channel, their version range, and ``repeated_numbers``, which is always 0.
    """
    data = JobSandbox(spark, data_dir)
    folder, store = data.drop_folder, data.store
    run_concurrently(
        spark,
        [
            lambda: import_folder(spark, folder, store, data.options),
            lambda: import_posts(data.api_posts, store, data.options),
        ],
    )
    orders, lines, versions = order_tables(order_store(spark, store).snapshot())
    new_version_stats = (
        versions.where(F.col("run_id").isNotNull())
        .groupBy("order_id")
        .agg(
            *[
                F.count_if(F.col("channel") == c).alias(f"{c}_versions")
                for c in ("csv", "json")
            ],
            F.min("version_number").alias("first_version"),
            F.max("version_number").alias("last_version"),
            (F.count("*") - F.count_distinct("version_number")).alias(
                "repeated_numbers"
            ),
        )
    )
    summaries = order_summaries(orders, lines, versions)
    return (
        summaries.select("order_id", ORDER_KEY, "order_date", "line_count", "total")
        .join(new_version_stats, "order_id")
        .drop("order_id")
    )


def folder_to_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly job: import the folder, then publish customer totals since January 2025."""
    data = JobSandbox(spark, data_dir)
    report_path = data.new_path("totals")
    return import_and_report(
        spark,
        data.drop_folder,
        data.store,
        report_path,
        start=date(2025, 1, 1),
        options=data.options,
    )


def quarantine_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the records from files and POST requests that fail validation."""
    data = JobSandbox(spark, data_dir)
    quarantined = quarantine(
        data.archive.records(), data.api_posts, data.new_path("quarantine")
    )
    return quarantined.select("channel", "source", "row_pos", "reason", ORDER_KEY)


def order_tables_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the four store tables to a new store, verify the copy, and return its control totals."""
    data = JobSandbox(spark, data_dir)
    source = data.extracts
    copy = copy_store(spark, source, data.new_path("store"))
    totals = compute_control_totals(
        {name: copy[name].select(source[name].columns) for name in source}
    )
    return totals.replace(STORE_EXTRACTS, subset="table_name")
