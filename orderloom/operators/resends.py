"""Change detection for re-sent orders that replace the stored order, across all batches at once.

The batches with a valid row for an order are numbered in sequence (``turn``), with the stored state
first. A line survives only while every such batch includes its line number, valid or not.

This is a gaps-and-islands problem. Within an unbroken run (``streak``), the sequence number and the
running count of the line's occurrences (``carried``) increase together, so their difference
identifies the run. A few windows over each line can therefore replace a loop over batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.money import line_value, struct_line_value
from orderloom.operators.backlog import LINE_KEY, ORDER_KEY, SUBMISSION_KEY, Backlog
from orderloom.operators.changes import CHANGED, LINE_VALUE_COLUMNS, NEW, UNCHANGED
from orderloom.operators.frames import union_by_name
from orderloom.operators.sequences import previous_non_null, next_row, position
from orderloom.operators.validation import is_valid

DELETED = "deleted"


def compare_whole_orders(backlog: Backlog, lines: DataFrame) -> DataFrame:
    """Compute the ``changes`` of a merge in which each submission deletes the line numbers it omits.

    A deletion removes all stored lines with that number, and sets ``drops_stored`` if the line came
    from the store. A deleted line that is sent again counts as new.
    """
    values = F.col("values")
    streak = (F.col("turn") - F.col("carried")).alias("streak")
    previous = F.when(F.col("earlier.streak") == streak, F.col("earlier.values"))
    change_type = F.when(
        F.col("row_pos").isNotNull(),
        F.when(previous.isNull(), NEW)
        .when(previous == values, UNCHANGED)
        .otherwise(CHANGED),
    )
    line_history = backlog.by_line.annotate_in_steps(
        backlog.with_submission(
            union_by_name(
                _get_submitted_lines(backlog), _summarize_stored_lines(lines)
            ),
            _sequence_submissions(backlog),
        ),
        {"carried": position(), "origin": previous_non_null(F.col("own"))},
        {
            "earlier": previous_non_null(
                F.when(values.isNotNull(), F.struct(streak, values))
            ),
            "later": next_row(streak),
        },
        {"written": previous_non_null(F.when(change_type != UNCHANGED, streak))},
    )

    # The streak id is 0 only for a run that starts with a stored line.
    origin = F.when(streak == 0, F.coalesce("own", "origin"))
    current = F.coalesce(values, previous)
    is_written = (change_type != UNCHANGED) | (F.col("written") == streak)
    is_omitted_next = F.col("next_turn").isNotNull() & ~F.col(
        "later.streak"
    ).eqNullSafe(streak)
    classified = line_history.withColumns(
        {
            "previous": previous,
            "current": current,
            "origin": origin,
            "change_type": change_type,
            "is_final": F.col("next_turn").isNull() & is_written,
            "is_dropped": current.isNotNull() & is_omitted_next,
        }
    )
    return classified.select(
        *LINE_KEY,
        F.inline(
            F.array_compact(F.array(_build_row_change(), _build_deletion_change()))
        ),
    )


def _get_claiming_rows(backlog: Backlog) -> DataFrame:
    """Return the non-duplicate rows that have a line number, which includes all valid rows.

    All consumers of this result share one shuffle.
    """
    return backlog.validated.where(
        F.col("line_no").isNotNull() & ~F.col("is_duplicate")
    )


def _get_submitted_lines(backlog: Backlog) -> DataFrame:
    """Return one row per submission and line number. ``values`` is null for invalid rows."""
    deduplicated = _get_claiming_rows(backlog)
    return deduplicated.withColumnRenamed("qty", "quantity").select(
        *LINE_KEY,
        "batch_seq",
        F.when(is_valid(), F.col("row_pos")).alias("row_pos"),
        F.when(is_valid(), F.struct(*LINE_VALUE_COLUMNS)).alias("values"),
    )


def _summarize_stored_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate stored lines by line key, recording the count and total value of the duplicates."""
    identity = F.struct("order_line_id", "create_date").alias("identity")
    aggregated = lines.groupBy(*LINE_KEY).agg(
        F.min(F.struct(identity, F.struct(*LINE_VALUE_COLUMNS).alias("values"))).alias(
            "first"
        ),
        (F.count("*") - 1).alias("repeats"),
        F.sum(line_value()).alias("total"),
    )
    duplicate_value = (F.col("total") - struct_line_value("first.values")).alias(
        "repeated_value"
    )
    stored_summary = F.struct("first.identity", "repeats", duplicate_value).alias("own")
    return aggregated.select(*LINE_KEY, "first.values", stored_summary)


def _sequence_submissions(backlog: Backlog) -> DataFrame:
    """Number each order's submissions that have a valid row, and link each to the next.

    The stored state has a null ``batch_seq``, so it sorts first.
    """
    batch_seq = F.explode(F.array("batch_seq", F.lit(None))).alias("batch_seq")
    order_dates = (
        _get_claiming_rows(backlog)
        .where(is_valid())
        .select(ORDER_KEY, batch_seq, "order_date")
    )
    submissions = order_dates.groupBy(*SUBMISSION_KEY).agg(
        F.min("order_date").alias("order_date")
    )
    next_submission = next_row("batch_seq", "order_date")
    return backlog.by_order.annotate(
        submissions, turn=position(), next_turn=next_submission
    )


def _build_row_change() -> Column:
    """Build a valid row's change record. A rejected row gets one only to hold its line's final values."""
    current_values = [F.col(f"current.{name}") for name in LINE_VALUE_COLUMNS]
    final = F.when(
        F.col("is_final"),
        F.struct(*current_values, F.col("origin.identity").alias("stored")),
    )
    change = F.struct(
        "batch_seq",
        "row_pos",
        "order_date",
        "change_type",
        (F.col("change_type") == NEW).cast("long").alias("line_delta"),
        (
            struct_line_value("current") - F.zeroifnull(struct_line_value("previous"))
        ).alias("value_delta"),
        final.alias("final"),
        F.lit(False).alias("drops_stored"),
    )
    return F.when(F.col("row_pos").isNotNull() | F.col("is_final"), change)


def _build_deletion_change() -> Column:
    """Build the deletion record for a line that the next submission omits."""
    change = F.struct(
        "next_turn.batch_seq",
        F.lit(None).alias("row_pos"),
        "next_turn.order_date",
        F.lit(DELETED).alias("change_type"),
        (-1 - F.zeroifnull("origin.repeats")).alias("line_delta"),
        (-struct_line_value("current") - F.zeroifnull("origin.repeated_value")).alias(
            "value_delta"
        ),
        F.lit(None).alias("final"),
        F.col("origin").isNotNull().alias("drops_stored"),
    )
    return F.when(F.col("is_dropped"), change)
