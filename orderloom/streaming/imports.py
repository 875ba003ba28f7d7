"""Streaming ingestion of files and posts into the order store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderloom.ingest.feeds import import_posts
from orderloom.ingest.files import apply_files
from orderloom.ingest.options import DEFAULT_OPTIONS, ImportOptions
from orderloom.ingest.run import ImportRun
from orderloom.sources.drop_folder import DropFolder
from orderloom.sources.folder_stream import stream_entries
from orderloom.streaming.sink import AVAILABLE_NOW, Trigger, for_each_batch

FOLDER_STREAM = "folder-stream"
POST_STREAM = "post-stream"


def watch_folder(
    spark: SparkSession,
    folder: str,
    store: str,
    options: ImportOptions = DEFAULT_OPTIONS,
    trigger: Trigger = AVAILABLE_NOW,
    run_id: str = FOLDER_STREAM,
    arrival_log: DataFrame | None = None,
) -> StreamingQuery:
    """Import each order file exactly once, ordered by arrival time and then by name.

    Files must appear atomically, for example through a rename. Hidden files and files that land
    with an old timestamp are included. No micro-batch runs while the folder is unchanged.

    The whole stream is one import run, so a file that already has an audit row is never applied
    again, even if the checkpoint is lost. Each folder that feeds a store needs its own ``run_id``.
    """
    drop_folder = DropFolder(spark, folder, arrival_log=arrival_log)

    def import_new_files(entries_df: DataFrame, _batch_id: int) -> None:
        run = ImportRun(spark, store, options, run_id)
        listing = drop_folder.listing(entries_df)
        pending = run.pending_files(listing) if run.reached else listing
        apply_files(
            run, drop_folder, pending.numbered("arrived_at", after=run.reached or 0)
        )

    return for_each_batch(
        stream_entries(spark, folder), store, run_id, import_new_files, trigger
    )


def watch_posts(
    posts: DataFrame,
    store: str,
    options: ImportOptions = DEFAULT_OPTIONS,
    trigger: Trigger = AVAILABLE_NOW,
    run_id: str = POST_STREAM,
) -> StreamingQuery:
    """Import a stream of posts, skipping duplicate requests no matter how late they arrive."""

    def import_requests(batch: DataFrame, _batch_id: int) -> None:
        import_posts(batch, store, options, run_id)

    return for_each_batch(posts, store, run_id, import_requests, trigger)
