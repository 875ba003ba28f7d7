"""Import posted orders, archived batches or multiple channels into a single store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.ingest.batches import (
    Batches,
    build_archived_batches,
    build_file_batches,
    build_post_batches,
)
from orderloom.ingest.options import DEFAULT_OPTIONS, ImportOptions
from orderloom.ingest.run import ImportRun, ImportResult
from orderloom.operators.backlog import ORDER_KEY
from orderloom.scratch import workspace
from orderloom.session import run_concurrently
from orderloom.sources.drop_folder import DropFolder


def import_posts(
    posts: DataFrame,
    store: str,
    options: ImportOptions = DEFAULT_OPTIONS,
    run_id: str | None = None,
) -> ImportResult:
    """Apply JSON requests (``request_id``, ``received_at``, ``body``) in the order received.

    Invalid lines are skipped and the rest of their request is kept. Requests already recorded in
    the store with the same id and timestamp are skipped. Posts do not produce audit rows.
    """
    run = ImportRun(posts.sparkSession, store, options, run_id)
    with workspace(posts.sparkSession):
        return run.apply(build_post_batches(run.pending_posts(posts), options))


def post_responses(result: ImportResult) -> DataFrame:
    """Return the orders written by each request in an ``import_posts`` result."""
    request_id = F.col("source").cast("long").alias("request_id")
    return result.versions.select(
        request_id, ORDER_KEY, "order_id", "version_number", "lines_written"
    )


def import_archive(
    payload_rows: DataFrame,
    store: str,
    options: ImportOptions = DEFAULT_OPTIONS,
    run_id: str | None = None,
) -> ImportResult:
    """Apply typed rows in ``batch_seq`` order, regardless of when they were sent.

    Rerunning with the same ``run_id`` resumes after the last committed batch.
    """
    with workspace(payload_rows.sparkSession):
        run = ImportRun(payload_rows.sparkSession, store, options, run_id)
        return run.apply(build_archived_batches(payload_rows, run.reached))


def import_by_arrival(
    folder: str,
    posts: DataFrame,
    store: str,
    options: ImportOptions = DEFAULT_OPTIONS,
    arrival_log: DataFrame | None = None,
) -> ImportResult:
    """Apply files and posts in arrival order, so each sees earlier writes from both channels.

    A file's arrival time is its modification time, unless overridden by ``arrival_log``
    (``file_name``, ``arrived_at``).
    """
    if options.enforce_limits or options.files_per_commit:
        raise ValueError(
            "enforce_limits and files_per_commit apply to imports of files alone."
        )
    spark = posts.sparkSession
    run = ImportRun(spark, store, options)

    def read_files() -> Batches:
        drop_folder = DropFolder(spark, folder, arrival_log=arrival_log)
        listing = drop_folder.listing().numbered("arrived_at")
        return build_file_batches(drop_folder, listing, options, among_posts=True)

    def read_posts() -> Batches:
        return build_post_batches(run.pending_posts(posts), options)

    with workspace(spark):
        file_batches, post_batches = run_concurrently(spark, [read_files, read_posts])
        return run.apply(file_batches + post_batches)
