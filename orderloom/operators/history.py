"""Reconstruct line value history from the feed, since order versions do not store it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.money import struct_line_value
from orderloom.operators.backlog import LINE_KEY, Backlog, per_order
from orderloom.operators.sequences import group_sum, next_row, position, previous_row

# Currency is excluded because it is the same for all valid rows.
TRACKED_COLUMNS = ["customer_code", "sku", "quantity", "unit_price_cents"]


@per_order
def line_history(backlog: Backlog) -> DataFrame:
    """Build an SCD Type 2 history with one row per line revision and its effective batch range.

    ``to_batch`` is the batch where the next revision starts, or null for the current revision.
    """
    revisions = backlog.by_line.annotate(
        _find_revision_starts(backlog),
        revision=position(),
        following=next_row("batch_seq", "place"),
    )
    end_position = F.coalesce("following.place", F.col("places") + 1)
    return revisions.select(
        *LINE_KEY,
        F.col("revision").cast("int"),
        F.col("batch_seq").alias("from_batch"),
        F.col("following.batch_seq").alias("to_batch"),
        (end_position - F.col("place")).alias("submissions"),
        "values.*",
    )


@per_order
def reverted_changes(backlog: Backlog) -> DataFrame:
    """Find revisions that revert the previous amendment, such as the last A in A, B, A.

    ``stale`` marks a late-arriving batch that was sent before the batch it reverted.
    """
    revisions = backlog.by_line.annotate(
        _find_revision_starts(backlog),
        undone=previous_row("batch_seq", "sent_at", "values", "replaced"),
    )
    return revisions.where(F.col("values") == F.col("undone.replaced")).select(
        *LINE_KEY,
        "batch_seq",
        F.col("undone.batch_seq").alias("undone_batch"),
        (F.col("sent_at") < F.col("undone.sent_at")).alias("stale"),
        (struct_line_value("values") - struct_line_value("undone.values")).alias(
            "value_delta"
        ),
    )


def _find_revision_starts(backlog: Backlog) -> DataFrame:
    """Return the valid rows whose ``values`` differ from the previous row's (``replaced``)."""
    values = F.struct(*TRACKED_COLUMNS)
    rows = backlog.by_line.annotate(
        backlog.valid,
        replaced=previous_row(*TRACKED_COLUMNS),
        place=position(),
        places=group_sum(F.lit(1)),
    )
    return rows.where(~values.eqNullSafe(F.col("replaced"))).withColumn(
        "values", values
    )
