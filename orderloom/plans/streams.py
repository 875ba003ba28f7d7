"""Streaming jobs that replay the logged feeds.

Each log is split into ``deliveries`` chunks, and the job is stopped and resumed between them. The
result is independent of the number of chunks.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.ingest.run import ImportResult
from orderloom.operators.backlog import ORDER_KEY
from orderloom.operators.changes import current_lines
from orderloom.plans.rehearsal import JobSandbox
from orderloom.sources.file_archive import FileArchive
from orderloom.store.order_store import order_store, order_tables
from orderloom.streaming.feed_quality import FeedQuality
from orderloom.streaming.imports import POST_STREAM, watch_folder, watch_posts
from orderloom.streaming.live_totals import LiveTotals
from orderloom.streaming.order_sessions import OrderSessions
from orderloom.streaming.post_retries import PostRetries
from orderloom.streaming.price_alerts import PriceAlerts
from orderloom.streaming.replay import split_by_key, split_by_time, replay


def ingest_csv_stream(
    spark: SparkSession, data_dir: str, deliveries: int = 2
) -> DataFrame:
    """Import files as they arrive in a watched folder and return all stored order lines."""
    data = JobSandbox(spark, data_dir)
    folder = data.new_path("drop")
    for chunk in split_by_time(data.drop_files, "arrived_at", deliveries):
        FileArchive(chunk).restore(folder)
        watch_folder(
            spark,
            folder,
            data.store,
            data.options,
            arrival_log=data.archive.arrival_log(),
        ).awaitTermination()
    tables = order_tables(order_store(spark, data.store).snapshot())
    return current_lines(*tables).drop("order_line_id", "order_id")


def ingest_json_stream(
    spark: SparkSession, data_dir: str, deliveries: int = 2
) -> DataFrame:
    """Import POST requests as they arrive and summarize each written order."""
    data = JobSandbox(spark, data_dir)
    start_query = partial(watch_posts, store=data.store, options=data.options)
    replay(split_by_time(data.api_posts, "received_at", deliveries), start_query)

    written_orders = ImportResult(
        POST_STREAM, order_store(spark, data.store).snapshot()
    ).written_orders
    renamed = written_orders.withColumnRenamed("last_source", "last_request_id")
    return renamed.withColumn("last_request_id", F.col("last_request_id").cast("long"))


def stream_customer_totals(
    spark: SparkSession, data_dir: str, deliveries: int = 2
) -> DataFrame:
    """Update customer totals as batches arrive out of order."""
    data = JobSandbox(spark, data_dir)
    job = LiveTotals(spark, data.new_path("totals"))
    replay(split_by_key(data.payload_rows, "batch_seq", deliveries), job.start)
    return job.read()


def stream_feed_quality(
    spark: SparkSession, data_dir: str, deliveries: int = 2
) -> DataFrame:
    """Count rows by day and validation status, attributing late batches to their send date."""
    data = JobSandbox(spark, data_dir)
    job = FeedQuality(spark, data.new_path("quality"))
    replay(split_by_key(data.payload_rows, "batch_seq", deliveries), job.start)
    return job.read()


def stream_order_sessions(
    spark: SparkSession, data_dir: str, deliveries: int = 2
) -> DataFrame:
    """Sessionize each order's activity using a 48-hour inactivity gap."""
    data = JobSandbox(spark, data_dir)
    job = OrderSessions(spark, data.new_path("sessions"))
    rows = data.payload_rows.select("batch_seq", "sent_at", ORDER_KEY)
    replay(split_by_key(rows, "batch_seq", deliveries), job.start)
    return job.read()


def stream_post_retries(
    spark: SparkSession, data_dir: str, deliveries: int = 2
) -> DataFrame:
    """Detect requests that duplicate another request's body within ten minutes."""
    data = JobSandbox(spark, data_dir)
    job = PostRetries(spark, data.new_path("retries"))
    replay(split_by_key(data.api_posts, "request_id", deliveries), job.start)
    return job.read()


def stream_price_alerts(
    spark: SparkSession, data_dir: str, deliveries: int = 2
) -> DataFrame:
    """Detect incoming lines priced a factor of ten above or below their SKU's stored median."""
    data = JobSandbox(spark, data_dir)
    job = PriceAlerts(data.lines, data.new_path("alerts"))
    rows = data.payload_rows.select(
        "batch_seq", "row_pos", ORDER_KEY, "sku", "unit_price_cents"
    )
    replay(split_by_key(rows, "batch_seq", deliveries), job.start)
    return job.read()
