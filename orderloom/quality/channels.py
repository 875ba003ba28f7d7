"""Reconciliation of orders between the CSV file and JSON POST channels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.money import struct_line_value
from orderloom.ingest.batches import ROW_COLUMNS, parse_csv_rows, parse_post_rows
from orderloom.operators.backlog import LINE_KEY, ORDER_KEY, Backlog
from orderloom.operators.frames import attach
from orderloom.operators.history import TRACKED_COLUMNS
from orderloom.scratch import materialize
from orderloom.session import run_concurrently


def reconcile_channels(records: DataFrame, posts: DataFrame) -> DataFrame:
    """Compare each line's latest valid CSV and JSON rows, for orders sent through both channels."""
    csv_rows = parse_csv_rows(records).withColumn("batch_seq", F.col("file_name"))
    json_rows = parse_post_rows(posts).withColumn(
        "batch_seq", F.struct("received_at", "request_id")
    )
    latest_csv, latest_json = run_concurrently(
        posts.sparkSession,
        [
            lambda: _get_latest_valid_rows(csv_rows, "csv"),
            lambda: _get_latest_valid_rows(json_rows, "json"),
        ],
    )
    common_orders = (
        latest_csv.select(ORDER_KEY)
        .distinct()
        .join(latest_json.select(ORDER_KEY).distinct(), ORDER_KEY)
    )
    match_status = (
        F.when(F.col("json").isNull(), "csv_only")
        .when(F.col("csv").isNull(), "json_only")
        .when(F.col("csv.values") == F.col("json.values"), "equal")
        .otherwise("different")
    )
    return attach(
        latest_csv.join(latest_json, LINE_KEY, "full"),
        common_orders,
        ORDER_KEY,
        "left_semi",
    ).select(
        *LINE_KEY,
        match_status.alias("verdict"),
        F.col("csv.batch_seq").alias("file_name"),
        "json.batch_seq.request_id",
        struct_line_value("csv.values").alias("csv_value"),
        struct_line_value("json.values").alias("json_value"),
    )


def _get_latest_valid_rows(rows: DataFrame, channel: str) -> DataFrame:
    backlog = Backlog(materialize(rows.select(*ROW_COLUMNS)))
    row = F.struct("batch_seq", F.struct(*TRACKED_COLUMNS).alias("values"))
    return materialize(backlog.valid.groupBy(*LINE_KEY).agg(F.max(row).alias(channel)))
