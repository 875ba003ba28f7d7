"""Jobs that apply validation rules to the archived batches, together or individually."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators.backlog import LINE_KEY, ORDER_KEY, Backlog
from orderloom.operators.validation import get_header_error, get_line_error
from orderloom.sources.tables import TableFolder

_ROW_KEY = ["batch_seq", "row_pos"]


def validate_order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each submitted row with its order date, line number and validation status."""
    return _load_validated_rows(spark, data_dir).select(
        *_ROW_KEY, ORDER_KEY, "order_date", "line_no", "status"
    )


def resolve_order_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's submitted date and resolved date (its order's first date in the batch)."""
    return _load_validated_rows(spark, data_dir).select(
        *_ROW_KEY, ORDER_KEY, "submitted_date", "order_date"
    )


def default_line_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's submitted and assigned line numbers; missing ones are numbered from 1."""
    return _load_validated_rows(spark, data_dir).select(
        *_ROW_KEY, ORDER_KEY, "submitted_line_no", "line_no"
    )


def reject_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag rows rejected for a duplicate line number within the same order and batch."""
    return _load_validated_rows(spark, data_dir).select(
        *_ROW_KEY, *LINE_KEY, "is_duplicate"
    )


def validate_order_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's header error, if any; a missing id or date rejects the whole order."""
    return _load_validated_rows(spark, data_dir).select(
        *_ROW_KEY, ORDER_KEY, get_header_error().alias("fault")
    )


def validate_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's first line-level validation error, regardless of its order's validity."""
    rows = TableFolder(spark, data_dir).payload_rows
    return rows.select(*_ROW_KEY, ORDER_KEY, get_line_error().alias("fault"))


def _load_validated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return Backlog(TableFolder(spark, data_dir).payload_rows).validated
