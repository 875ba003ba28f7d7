"""Jobs that scan the CSV and JSON channels without writing to the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.convert import csv_date
from orderloom.functions.free_form_dates import free_form_date
from orderloom.plans.rehearsal import JobSandbox
from orderloom.quality.files import detect_header_drift, find_duplicate_files
from orderloom.sources.csv_records import bind_fields, convert_fields
from orderloom.sources.drop_folder import DropFolder
from orderloom.sources.json_posts import scan_posts


def csv_file_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the drop folder's importable files, numbered in processing order."""
    folder = DropFolder(spark, JobSandbox(spark, data_dir).drop_folder)
    return (
        folder.listing().numbered().files.select("file_name", "file_seq", "size_bytes")
    )


def csv_order_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the drop folder's records as eight string fields, mapped by each file's header."""
    folder = DropFolder(spark, JobSandbox(spark, data_dir).drop_folder)
    return bind_fields(folder.records()).drop("submitted")


def csv_encoded_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all branch records, detecting each file's encoding from its byte-order mark."""
    folder = DropFolder(spark, JobSandbox(spark, data_dir).branch_folder)
    return bind_fields(folder.records(), "encoding").drop("submitted")


def csv_parse_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record with typed fields and the first field that fails to parse, if any."""
    records = JobSandbox(spark, data_dir).archive.records()
    return convert_fields(bind_fields(records)).drop("submitted")


def csv_free_form_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each branch record's raw date string and the result of free-form date parsing.

    ``reading`` is ``fixed`` if the default parser also accepts the date, ``free_form`` if only
    the free-form parser does, and otherwise ``missing`` or ``unreadable``.
    """
    records = csv_encoded_scan(spark, data_dir)
    date_text = F.col("date_text")
    parse_status = (
        F.when(date_text.isNull(), "missing")
        .when(csv_date(date_text).isNotNull(), "fixed")
        .when(F.col("order_date").isNotNull(), "free_form")
        .otherwise("unreadable")
    )
    return (
        records.withColumnRenamed("order_date", "date_text")
        .select("file_name", "row_pos", "order_external_id", date_text)
        .withColumn("order_date", free_form_date(date_text))
        .withColumn("reading", parse_status)
    )


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files with missing, extra or reordered columns, which imports silently accept."""
    return detect_header_drift(JobSandbox(spark, data_dir).archive.records())


def duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact duplicates of earlier files, which would replay stale values if imported."""
    return find_duplicate_files(JobSandbox(spark, data_dir).archive.texts())


def json_order_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each POST body element into a typed line, flagging malformed elements and bodies."""
    return scan_posts(JobSandbox(spark, data_dir).api_posts).drop(
        "received_at", "submitted"
    )
