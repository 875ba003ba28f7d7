"""Change detection across all batches of a backlog at once.

Batches are applied sequentially, but need not be computed that way. After any valid row, the stored
line equals that row, whether it was written or skipped as unchanged. Each row can therefore be
compared with the line's previous valid row or, if there is none, with the initially stored line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.money import line_value, struct_line_value
from orderloom.operators.backlog import LINE_KEY, ORDER_KEY, SUBMISSION_KEY, Backlog
from orderloom.operators.frames import attach, union_by_name
from orderloom.operators.order_joins import join_by_order, get_order_grouping_keys
from orderloom.operators.sequences import (
    previous_non_null,
    next_row,
    position,
    previous_row,
    running_sum,
)
from orderloom.operators.skew import HotGroups, group_hash, detect_hot_groups

# Columns compared for change detection. The order date is excluded.
LINE_VALUE_COLUMNS = [
    "customer_code",
    "sku",
    "quantity",
    "unit_price_cents",
    "currency",
]

NEW = "new"
CHANGED = "changed"
UNCHANGED = "unchanged"


def is_applied() -> Column:
    """Return a predicate for ``detect_changes`` rows that insert or update a line."""
    return F.col("change_type") != UNCHANGED


def named_orders(backlog: Backlog, orders: DataFrame) -> DataFrame:
    """Return the stored orders referenced by the backlog. No other stored order can change."""
    return orders.join(backlog.order_ids, ORDER_KEY, "left_semi")


def with_highest_version(orders: DataFrame, versions: DataFrame) -> DataFrame:
    """Add each order's highest ``version_number``; null if it has no version."""
    max_version = F.max("version_number").alias("version_number")
    return join_by_order(
        orders,
        versions.groupBy(*get_order_grouping_keys(versions)).agg(max_version),
        "left",
    )


def current_lines(
    orders: DataFrame, lines: DataFrame, versions: DataFrame
) -> DataFrame:
    """Return the given orders' lines, with each order's external id, date and highest version."""
    headers = with_highest_version(orders, versions)
    return join_by_order(lines, headers, otherwise=attach).select(
        "order_line_id",
        "order_id",
        ORDER_KEY,
        "order_date",
        "version_number",
        "line_no",
        *LINE_VALUE_COLUMNS,
    )


def get_matchable_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return one stored line per external order id and line number, to match submissions against.

    If an order has duplicate line numbers, the line with the smallest id is kept.
    """
    return deduplicate_by_line_number(_join_external_ids(orders, lines))


def detect_changes(backlog: Backlog, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Label each valid row ``new``, ``changed`` or ``unchanged`` in ``change_type``.

    ``previous`` holds the line's prior values, and ``stored`` the id and creation time of the
    stored line. Each is null if it does not exist. ``is_final`` marks the last row of each line
    that is written at least once; that row holds the line's final values.
    """
    stored_lines = _join_external_ids(orders, lines)
    return backlog.per_order(
        compare_lines, stored_lines, also_hot=_find_hot_orders(orders, lines)
    )


def describe_changes(changes: DataFrame) -> DataFrame:
    """Return the changed field names and the line value delta for each row."""
    field_diffs = [
        F.when(~F.col(name).eqNullSafe(F.col("previous")[name]), name)
        for name in LINE_VALUE_COLUMNS
    ]
    changed_fields = F.when(
        F.col("change_type") == CHANGED, F.concat_ws(",", *field_diffs)
    )
    delta = line_value() - F.coalesce(struct_line_value("previous"), F.lit(0))
    return changes.select(
        "batch_seq",
        "row_pos",
        *LINE_KEY,
        "change_type",
        changed_fields.alias("changed_fields"),
        delta.alias("value_delta"),
    )


def aggregate_order_writes(changes: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate applied changes per order and batch, with the order date and ``lines_written``."""
    return (
        changes.where(is_applied())
        .groupBy(*SUBMISSION_KEY)
        .agg(
            F.min("order_date").alias("order_date"),
            F.count("*").alias("lines_written"),
            *extra_aggs,
        )
    )


def assign_version_numbers(
    backlog: Backlog, writes: DataFrame, orders: DataFrame, versions: DataFrame
) -> DataFrame:
    """Assign each ``aggregate_order_writes`` row the next ``version_number`` of its order.

    Also adds ``new_order`` for the write that creates an order, and the stored ``order_id``.
    """
    stored_orders = with_highest_version(orders, versions).select(
        ORDER_KEY, "order_id", "version_number"
    )
    ranked_writes = backlog.by_order.annotate(writes, write_no=position())
    version_number = F.coalesce("version_number", F.lit(0)) + F.col("write_no")
    return (
        attach(ranked_writes, stored_orders, ORDER_KEY, "left")
        .withColumn("version_number", version_number.cast("int"))
        .withColumn("new_order", F.col("order_id").isNull() & (F.col("write_no") == 1))
        .drop("write_no")
    )


def build_change_sets(
    backlog: Backlog, changes: DataFrame, orders: DataFrame, versions: DataFrame
) -> DataFrame:
    """Build a preview with one nested record per write: header, version and written lines.

    Record size grows with the size of the submission. The import itself never nests rows.
    """
    line = F.struct("line_no", *LINE_VALUE_COLUMNS, "change_type")
    writes = aggregate_order_writes(
        changes, F.sort_array(F.collect_list(line)).alias("written_lines")
    )
    return assign_version_numbers(backlog, writes, orders, versions).select(
        "batch_seq",
        ORDER_KEY,
        "order_date",
        "version_number",
        "new_order",
        "written_lines",
    )


def deduplicate_by_line_number(lines: DataFrame) -> DataFrame:
    """Deduplicate as in ``get_matchable_lines``, for lines that already have an external order id."""
    line = F.struct("order_line_id", "create_date", *LINE_VALUE_COLUMNS)
    return (
        lines.groupBy(*LINE_KEY)
        .agg(F.min(line).alias("line"))
        .select(*LINE_KEY, "line.*")
    )


def compare_lines(backlog: Backlog, lines: DataFrame) -> DataFrame:
    """Implement ``detect_changes`` as a ``Backlog.per_order`` job, on lines with external ids."""
    stored_lines = deduplicate_by_line_number(lines)
    submitted_lines = backlog.valid.select(
        "batch_seq", "row_pos", *LINE_KEY, "order_date", *LINE_VALUE_COLUMNS
    )
    identity = F.struct("order_line_id", "create_date").alias("identity")
    is_submitted = F.col("identity").isNull()
    change_type = (
        F.when(F.col("previous").isNull(), NEW)
        .when(F.col("previous") == F.struct(*LINE_VALUE_COLUMNS), UNCHANGED)
        .otherwise(CHANGED)
    )
    write_flag = (is_submitted & (change_type != UNCHANGED)).cast("int")
    # A stored line has a null batch_seq, so it sorts before all submissions of that line.
    rows = backlog.by_line.annotate_in_steps(
        union_by_name(
            submitted_lines,
            stored_lines.select(*LINE_KEY, *LINE_VALUE_COLUMNS, identity),
        ),
        {
            "previous": previous_row(*LINE_VALUE_COLUMNS),
            "stored": previous_non_null(F.col("identity")),
        },
        {"writes": running_sum(write_flag), "later": next_row("row_pos")},
    )
    return rows.where(is_submitted).select(
        *submitted_lines.columns,
        "previous",
        "stored",
        change_type.alias("change_type"),
        (F.col("later").isNull() & (F.col("writes") > 0)).alias("is_final"),
    )


def _join_external_ids(orders: DataFrame, lines: DataFrame) -> DataFrame:
    return join_by_order(lines, orders.select("order_id", ORDER_KEY))


def _find_hot_orders(orders: DataFrame, lines: DataFrame) -> HotGroups:
    """Find orders with too many stored lines for one task, keyed by external id."""
    hot_groups = detect_hot_groups(lines, "order_id")
    if not hot_groups:
        return hot_groups
    key_hashes = orders.where(hot_groups.contain("order_id")).select(
        group_hash(ORDER_KEY)
    )
    return HotGroups(
        tuple(row[0] for row in key_hashes.take(len(hot_groups.hashes))),
        hot_groups.limit,
    )
