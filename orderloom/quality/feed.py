"""Checks for data loss and conflicts in submitted batches under the import rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.money import line_value
from orderloom.functions.text import has_text
from orderloom.functions.times import seconds_between
from orderloom.operators.backlog import (
    LINE_KEY,
    ORDER_KEY,
    SUBMISSION_KEY,
    Backlog,
    per_order,
)
from orderloom.operators.changes import is_applied, get_matchable_lines
from orderloom.operators.frames import attach, union_by_name
from orderloom.operators.sequences import next_non_null, group_first, previous_non_null
from orderloom.operators.validation import (
    DUPLICATE,
    LINE_ERRORS,
    STATUSES,
    VALID,
    is_valid,
)
from orderloom.scratch import materialize


def find_date_conflicts(rows: DataFrame) -> DataFrame:
    """Return submissions with missing or conflicting order dates, and the date an import would use."""
    has_date = F.col("order_date").isNotNull()
    return (
        rows.where(has_text(ORDER_KEY))
        .groupBy("batch_seq", ORDER_KEY, "order_date")
        .agg(F.count("*").alias("rows"), F.min("row_pos").alias("first_pos"))
        .groupBy("batch_seq", ORDER_KEY)
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(F.when(has_date, 0).otherwise(F.col("rows"))).alias("undated_rows"),
            F.count("order_date").alias("distinct_dates"),
            F.min_by("order_date", F.when(has_date, F.col("first_pos"))).alias(
                "resolved_date"
            ),
            F.min("order_date").alias("earliest_date"),
            F.max("order_date").alias("latest_date"),
        )
        .where((F.col("undated_rows") > 0) | (F.col("distinct_dates") > 1))
    )


def find_duplicate_conflicts(backlog: Backlog) -> DataFrame:
    """Pair each row rejected for a duplicate line number with the row that deduplication retained.

    If ``same_values`` is false, the rows differ and submitted data was lost.
    """
    values = F.struct("customer_code", "sku", "qty", "unit_price_cents", "currency")
    retained_row = F.struct(
        "row_pos",
        "status",
        F.col("submitted_line_no").isNull().alias("filled"),
        values.alias("values"),
    )
    rows = backlog.by_claim.annotate(
        backlog.validated,
        winner=group_first(F.when(~F.col("is_duplicate"), retained_row)),
    )
    return rows.where(F.col("status") == DUPLICATE).select(
        "batch_seq",
        "row_pos",
        *LINE_KEY,
        F.col("winner.row_pos").alias("winner_row_pos"),
        F.col("winner.status").alias("winner_status"),
        F.col("winner.filled").alias("winner_filled"),
        (values == F.col("winner.values")).alias("same_values"),
    )


def build_reject_scorecard(backlog: Backlog) -> DataFrame:
    """Return row counts by status and the reject rate for each customer code as submitted."""
    submitted_count = F.col("submitted")
    return (
        backlog.validated.groupBy("customer_code")
        .agg(
            F.count("*").alias("submitted"),
            *[
                F.count_if(F.col("status") == status).alias(status)
                for status in STATUSES
            ],
        )
        .withColumn("reject_rate", (submitted_count - F.col(VALID)) / submitted_count)
    )


@per_order
def reject_recovery(backlog: Backlog) -> DataFrame:
    """For each line rejected for invalid values, find the next batch in which it is valid, if any."""
    valid_row = F.when(is_valid(), F.struct("batch_seq", "sent_at"))
    rows = backlog.by_line.annotate(
        backlog.validated.where(F.col("status").isin(VALID, *LINE_ERRORS)),
        fix=next_non_null(valid_row),
        earlier=previous_non_null(valid_row),
    )
    seconds_to_fix = F.floor(
        seconds_between(F.col("sent_at"), F.col("fix.sent_at"))
    ).cast("long")
    return rows.where(~is_valid()).select(
        "batch_seq",
        "row_pos",
        *LINE_KEY,
        "status",
        F.col("fix.batch_seq").alias("fixed_batch"),
        seconds_to_fix.alias("wait_seconds"),
        F.col("earlier").isNotNull().alias("valid_before"),
    )


def find_ignored_date_changes(
    backlog: Backlog, changes: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return submissions whose new order date is ignored because none of their lines changed."""
    submissions = changes.groupBy(*SUBMISSION_KEY).agg(
        F.min("order_date").alias("submitted_date"),
        F.bool_or(is_applied()).alias("writes"),
    )
    has_changes = F.col("writes")
    submissions = backlog.by_order.annotate(
        submissions,
        written_date=previous_non_null(F.when(has_changes, F.col("submitted_date"))),
    )
    retained_date = F.coalesce("written_date", "order_date").alias("kept_date")
    return (
        attach(submissions.where(~has_changes), orders, ORDER_KEY, "left")
        .select("batch_seq", ORDER_KEY, "submitted_date", retained_date)
        .withColumn("days_moved", F.datediff("submitted_date", "kept_date"))
        .where(F.col("days_moved") != 0)
    )


def find_omitted_lines(
    backlog: Backlog, orders: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return known lines missing from their order's latest submission. Imports never delete them."""
    line_snapshot = F.struct(
        "batch_seq", "customer_code", line_value().alias("line_value")
    )
    numbered_rows = backlog.validated.where(F.col("status").isin(VALID, *LINE_ERRORS))
    rows = materialize(
        numbered_rows.withColumnRenamed("qty", "quantity").select(
            *LINE_KEY, "batch_seq", F.when(is_valid(), line_snapshot).alias("seen")
        )
    )
    valid_rows = rows.where(F.col("seen").isNotNull())
    latest_batches = valid_rows.groupBy(ORDER_KEY).agg(
        F.max("batch_seq").alias("batch_seq")
    )
    stored_lines = (
        get_matchable_lines(orders, lines)
        .withColumn("batch_seq", F.lit(None))
        .select(*LINE_KEY, line_snapshot.alias("seen"))
    )
    known_lines = (
        union_by_name(valid_rows, stored_lines)
        .groupBy(*LINE_KEY)
        .agg(F.max("seen").alias("seen"))
    )
    return (
        attach(known_lines, latest_batches, ORDER_KEY)
        .where(~F.col("seen.batch_seq").eqNullSafe(F.col("batch_seq")))
        .join(rows.where(F.col("seen").isNull()), [*LINE_KEY, "batch_seq"], "left_anti")
        .select(
            *LINE_KEY,
            F.col("batch_seq").alias("last_batch"),
            F.col("seen.batch_seq").alias("last_seen_batch"),
            "seen.customer_code",
            "seen.line_value",
        )
    )
