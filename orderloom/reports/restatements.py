"""Changes to customer totals as batches are applied."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.money import line_value, struct_line_value
from orderloom.functions.times import month_of
from orderloom.operators.backlog import LINE_KEY, ORDER_KEY, Backlog, per_order
from orderloom.operators.changes import is_applied
from orderloom.operators.frames import attach, union_by_name
from orderloom.reports.totals import aggregate_order_values
from orderloom.scratch import materialize


def compute_restated_totals(
    changes: DataFrame, orders: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return monthly customer totals before and after applying ``changes``, where they differ.

    Avoids building the merged tables. Stored totals are reassigned to each order's final month,
    and each change subtracts its line's old value and adds the new one.
    """
    applied_changes = materialize(
        changes.where(is_applied()).select(
            ORDER_KEY,
            "batch_seq",
            "order_date",
            _build_booking_entries().alias("bookings"),
        )
    )
    new_dates = applied_changes.groupBy(ORDER_KEY).agg(
        F.max_by("order_date", "batch_seq").alias("new_date")
    )
    order_dates = orders.join(new_dates, ORDER_KEY, "left")

    def build_entry(date: Column, before: Column, after: Column) -> Column:
        month = F.trunc(date, "month").alias("order_month")
        return F.struct(month, before.alias("before"), after.alias("after"))

    total = F.col("total")
    zero = F.lit(0).cast("long")
    before_entry = build_entry(F.col("order_date"), total, zero)
    after_entry = build_entry(F.coalesce("new_date", "order_date"), zero, total)
    stored_totals = aggregate_order_values(lines, "customer_code").join(
        order_dates, "order_id"
    )
    bookings = attach(applied_changes, new_dates, ORDER_KEY).select(
        "*", F.inline("bookings")
    )
    return (
        union_by_name(
            stored_totals.select(
                "customer_code", F.inline(F.array(before_entry, after_entry))
            ),
            bookings.select("customer_code", F.inline(F.array(after_entry))),
        )
        .groupBy("customer_code", "order_month")
        .agg(F.sum("before").alias("total_before"), F.sum("after").alias("total_after"))
        .withColumn("delta", F.col("total_after") - F.col("total_before"))
        .where(F.col("delta") != 0)
    )


def line_state() -> Column:
    """Build a struct of a valid row's batch, customer and line total. Later states sort higher."""
    return F.struct("batch_seq", "customer_code", line_value().alias("total"))


def compute_net_bookings(transitions: DataFrame, *keys: str) -> DataFrame:
    """Compute each customer's net change as lines go from their ``old`` to their ``new`` state."""

    def build_booking(state_column: str, sign: int) -> Column:
        total = (F.col(f"{state_column}.total") * sign).alias("total")
        return F.struct(
            F.col(f"{state_column}.customer_code"),
            F.lit(sign).alias("line_count"),
            total,
        )

    return (
        transitions.select(
            *keys, F.inline(F.array(build_booking("new", 1), build_booking("old", -1)))
        )
        .where(F.col("customer_code").isNotNull())
        .groupBy(*keys, "customer_code")
        .agg(F.sum("line_count").alias("line_count"), F.sum("total").alias("total"))
    )


def compute_point_in_time_totals(backlog: Backlog) -> DataFrame:
    """Compute each customer's line count and total at the end of every month with a submission.

    At a cutoff, each line takes its values from the latest batch sent before it. To avoid
    duplicating lines for every cutoff, only their deltas are summed and then carried forward.
    Every window partition has at most one row per month.
    """
    customer_window = Window.partitionBy("customer_code").orderBy("cutoff")
    balances = (
        compute_net_bookings(_get_monthly_transitions(backlog), "cutoff")
        .withColumns(
            {
                name: F.sum(name).over(customer_window)
                for name in ("line_count", "total")
            }
        )
        .withColumn("until", F.lead("cutoff").over(customer_window))
        .where(F.col("line_count") > 0)
    )

    def is_effective_on(day: Column) -> Column:
        return (day >= F.col("cutoff")) & (
            F.col("until").isNull() | (day < F.col("until"))
        )

    all_cutoffs = backlog.rows.agg(F.collect_set(_get_first_cutoff())).scalar()
    effective_cutoffs = F.explode(F.filter("calendar", is_effective_on)).alias("cutoff")
    return balances.withColumn("calendar", all_cutoffs).select(
        effective_cutoffs, "customer_code", "line_count", "total"
    )


def _get_first_cutoff() -> Column:
    """Return the first cutoff that includes a row: the start of the month after ``sent_at``."""
    return F.add_months(month_of("sent_at"), 1).alias("cutoff")


@per_order
def _get_monthly_transitions(backlog: Backlog) -> DataFrame:
    """Return each line's ``old`` and ``new`` state at every cutoff where it has a later batch."""
    history_window = (
        Window.partitionBy(*LINE_KEY)
        .orderBy("cutoff")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        backlog.valid.groupBy(*LINE_KEY, _get_first_cutoff())
        .agg(F.max(line_state()).alias("new"))
        .withColumn("old", F.max("new").over(history_window))
        .where(F.col("old").isNull() | (F.col("new") > F.col("old")))
    )


def _build_booking_entries() -> Column:
    """Build entries that book a line's new value and reverse its old one, each for its customer."""
    booking = F.struct("customer_code", line_value().alias("total"))
    reversal = F.struct(
        "previous.customer_code",
        F.zeroifnull(-struct_line_value("previous")).alias("total"),
    )
    return F.array(booking, reversal)
