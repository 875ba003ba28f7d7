"""Store maintenance: quarantine duplicate order lines."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.money import line_value
from orderloom.operators.backlog import ORDER_KEY
from orderloom.operators.changes import LINE_VALUE_COLUMNS
from orderloom.operators.slots import materialize_with_slots
from orderloom.scratch import materialize, workspace
from orderloom.store.order_store import order_store
from orderloom.store.table_set import TableChange, Snapshot

_LINE_KEY = ["order_id", "line_no"]


class MaintenanceError(RuntimeError):
    """The rewritten tables failed validation and were not published."""


def repair_repeated_lines(spark: SparkSession, store: str) -> DataFrame:
    """Deduplicate lines by order and line number, and return the removed lines.

    Among duplicates, imports only match the line with the smallest id, but the others still count
    toward the totals. They are moved from ``lines`` to ``surplus_lines`` in a single commit. A
    store without duplicates is left unchanged.
    """
    tables = order_store(spark, store)
    run_id = str(uuid.uuid4())

    def deduplicate(base: Snapshot) -> Snapshot | None:
        duplicate_keys_df = materialize(_find_duplicate_line_numbers(base["lines"]))
        audit_columns = {
            "kept_line_id": F.col("kept.order_line_id"),
            "same_values": F.struct(*LINE_VALUE_COLUMNS) == F.col("kept.values"),
            "run_id": F.lit(run_id),
        }
        duplicates_df = (
            base["lines"].join(duplicate_keys_df, _LINE_KEY).withColumns(audit_columns)
        )
        surplus_df, slots = materialize_with_slots(
            duplicates_df.where("order_line_id <> kept_line_id"), ORDER_KEY
        )
        if not slots:
            return None
        deletes = TableChange(slots, removed=[surplus_df.select("order_line_id")])
        staged = tables.stage(base, {"lines": deletes, "surplus_lines": surplus_df})
        if not _find_duplicate_line_numbers(staged.read("lines", slots)).isEmpty():
            raise MaintenanceError("An order still repeats a line number.")
        return staged

    with workspace(spark):
        snapshot = tables.transact(deduplicate)
    removed_df = snapshot["surplus_lines"].where(F.col("run_id") == run_id)
    return removed_df.join(snapshot["orders"], "order_id", "left").select(
        "order_line_id",
        "order_id",
        ORDER_KEY,
        "line_no",
        "customer_code",
        "kept_line_id",
        "same_values",
        line_value().alias("removed_value"),
    )


def _find_duplicate_line_numbers(lines_df: DataFrame) -> DataFrame:
    min_id_line = F.min(
        F.struct("order_line_id", F.struct(*LINE_VALUE_COLUMNS).alias("values"))
    )
    counts_df = lines_df.groupBy(*_LINE_KEY).agg(
        min_id_line.alias("kept"), F.count("*").alias("holders")
    )
    return counts_df.where(F.col("holders") > 1)
