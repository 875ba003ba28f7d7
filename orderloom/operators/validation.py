"""Validation rules for submitted lines, regardless of ingestion channel.

A *submission* is the set of rows in one batch that share an external order id. Rows are validated
only within their own submission, so any number of batches can be validated in a single shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.text import has_text
from orderloom.operators.sequences import Sequences, group_first, group_sum, position

HOME_CURRENCY = "ZAR"

VALID = "valid"
DUPLICATE = "duplicate_line_no"
HEADER_ERRORS = ("missing_external_id", "missing_order_date")
LINE_ERRORS = (
    "bad_qty",
    "bad_price",
    "missing_sku",
    "bad_currency",
    "missing_customer",
)
STATUSES = (VALID, *HEADER_ERRORS, DUPLICATE, *LINE_ERRORS)

# ``stray_pos`` is null for rows that belong to an order. See ``isolate_orphan_rows``.
SUBMISSIONS = Sequences(["batch_seq", "order_external_id", "stray_pos"], ["row_pos"])
LINE_NUMBER_CLAIMS = Sequences([*SUBMISSIONS.keys, "line_no"], ["row_pos"])


def isolate_orphan_rows(df: DataFrame) -> DataFrame:
    """Mark orphan rows, which have a blank external id or a ``read_error``.

    ``stray_pos`` puts each orphan in its own group, so orphans do not supply an order date, take a
    line number or cause skew.
    """
    if "read_error" not in df.columns:
        df = df.withColumn("read_error", F.lit(None).cast("string"))
    is_orphan = ~has_text("order_external_id") | F.col("read_error").isNotNull()
    return df.withColumn("stray_pos", F.when(is_orphan, F.col("row_pos")))


def resolve_rows(
    df: DataFrame,
    by_submission: Sequences = SUBMISSIONS,
    by_line_no: Sequences = LINE_NUMBER_CLAIMS,
) -> DataFrame:
    """Resolve the order date and line number of each row from ``isolate_orphan_rows``.

    The order date is the submission's first non-null date, even if that row is later rejected.
    A submission's k missing line numbers are filled with 1 to k. ``is_duplicate`` marks rows whose
    number is taken by another row: generated numbers take precedence over submitted ones, and
    otherwise the first row wins. The original values are kept in ``submitted_date`` and
    ``submitted_line_no``.
    """
    submitted_line_no = F.col("line_no")
    df = by_submission.annotate(
        df,
        _date=group_first(F.col("order_date")),
        _unnumbered=group_sum(submitted_line_no.isNull().cast("int")),
    )
    df = by_line_no.annotate(df, _claim=position())
    has_order = F.col("stray_pos").isNull()
    occurrence = F.col("_claim")
    has_conflict = (occurrence > 1) | submitted_line_no.between(1, F.col("_unnumbered"))
    return df.withColumns(
        {
            "submitted_date": F.col("order_date"),
            "submitted_line_no": submitted_line_no,
            "is_duplicate": submitted_line_no.isNotNull() & has_conflict,
            "order_date": F.when(has_order, F.col("_date")),
            "line_no": F.when(
                has_order, F.coalesce(submitted_line_no, occurrence.cast("int"))
            ),
        }
    ).drop("_date", "_unnumbered", "_claim")


def get_header_error() -> Column:
    """Return the error that rejects a resolved row's whole order, or null if there is none."""
    return F.when(~has_text("order_external_id"), "missing_external_id").when(
        F.col("order_date").isNull(), "missing_order_date"
    )


def get_line_error(currency: str = HOME_CURRENCY) -> Column:
    """Return the row's first line-level validation error, or null if there is none."""

    def is_positive(column: str) -> Column:
        return F.coalesce(F.col(column), F.lit(0)) > 0

    return (
        F.when(~is_positive("qty"), "bad_qty")
        .when(~is_positive("unit_price_cents"), "bad_price")
        .when(~has_text("sku"), "missing_sku")
        .when(~F.col("currency").eqNullSafe(currency), "bad_currency")
        .when(F.coalesce("customer_code", F.lit("")) == "", "missing_customer")
    )


def get_row_status(currency: str = HOME_CURRENCY) -> Column:
    """Return a resolved row's validation status: its first rejection reason, or ``valid``."""
    return F.coalesce(
        "read_error",
        get_header_error(),
        F.when(F.col("is_duplicate"), DUPLICATE),
        get_line_error(currency),
        F.lit(VALID),
    )


def is_valid() -> Column:
    """Return a predicate matching the validated rows that passed every rule."""
    return F.col("status") == VALID
