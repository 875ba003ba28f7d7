"""Move orders between a live store and its archive, which is itself a regular store.

Commits are not atomic across stores, so an order is written to the target before it is deleted from
the source. Between the two commits, or after an interrupted run, it exists in both: the live copy
is authoritative and the archived one is a *stale copy*.

A stale copy is indistinguishable from one written by a concurrent archiver that is about to delete
the order from the live store. Cleanup must therefore read the archive, then read the live store,
and then successfully commit to the live store. Any such archiver is then on an outdated live
snapshot and must retry before it can delete anything.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.times import timestamp_literal
from orderloom.operators.backlog import ORDER_KEY
from orderloom.operators.frames import split_by_keys, union_by_name
from orderloom.operators.order_joins import (
    join_by_order,
    get_order_grouping_keys,
    filter_by_external_ids,
)
from orderloom.operators.slots import Slots, materialize_with_slots
from orderloom.scratch import workspace
from orderloom.store.commits import retrying
from orderloom.store.order_store import ORDER_TABLES, order_store, order_tables
from orderloom.store.table_set import TableChange, Snapshot
from orderloom.store.upkeep import MaintenanceError

# In the live store, counts commits that reopened orders; in the archive, those already cleaned up.
REOPEN_COUNT_KEY = "reopenings"


class Archive:
    """Manages the archive at ``location`` for the live store at ``store``."""

    def __init__(self, spark: SparkSession, store: str, location: str):
        self.live = order_store(spark, store)
        self.cold = order_store(spark, location)
        if self.live.location.qualified == self.cold.location.qualified:
            raise ValueError("The archive must not be the store itself.")

    def take(self, select_orders: Callable[[Snapshot], DataFrame]) -> None:
        """Archive the live orders returned by ``select_orders`` and delete all stale copies."""

        def try_archive() -> None:
            cold, live = self._without_leftovers()
            selected_df, slots = materialize_with_slots(
                select_orders(live).select(ORDER_KEY, "order_id"), ORDER_KEY
            )
            if not slots:
                return
            order_ids_df = selected_df.drop(ORDER_KEY)
            external_ids_df = selected_df.select(ORDER_KEY)
            inserts = {}
            for name, df in zip(ORDER_TABLES, order_tables(live, slots)):
                matched_df, _ = split_by_keys(df, external_ids_df)
                inserts[name] = TableChange(
                    slots,
                    matched_df.join(order_ids_df, "order_id", "semi"),
                    (),
                    external_ids_df,
                )
            staged_cold = self.cold.stage(cold, inserts)
            deletion = TableChange(
                slots, removed=[order_ids_df], within=external_ids_df
            )
            staged_live = self.live.stage(live, dict.fromkeys(inserts, deletion))
            _validate_row_counts((cold, live), (staged_cold, staged_live), slots)
            self.cold.publish(staged_cold)
            self.live.publish(staged_live)

        retrying(try_archive)

    def release(
        self, reopen_count: int | None = None, slots: Slots | None = None
    ) -> None:
        """Delete the archived copies of reopened orders. This is a no-op if there are none.

        A caller that has just reopened orders passes that commit's ``reopen_count`` and ``slots``.
        Only those partitions are read, unless another reopening is also pending cleanup.
        """

        def try_release() -> None:
            cold = self.cold.snapshot()
            live = self.live.snapshot()
            if get_reopen_count(cold) != get_reopen_count(live):
                is_only_pending = (
                    get_reopen_count(cold) + 1 == get_reopen_count(live) == reopen_count
                )
                self._drop_leftovers(cold, live, slots if is_only_pending else None)

        retrying(try_release)

    def _without_leftovers(self) -> tuple[Snapshot, Snapshot]:
        return self._drop_leftovers(self.cold.snapshot(), self.live.snapshot(), None)

    def _drop_leftovers(
        self, cold: Snapshot, live: Snapshot, slots: Slots | None
    ) -> tuple[Snapshot, Snapshot]:
        """Delete stale copies and return both updated snapshots.

        ``cold`` must have been read before ``live``.
        """
        with workspace(self.live.spark):
            duplicates_df = join_by_order(
                cold.read("orders", slots), live.read("orders", slots), "semi"
            )
            stale_df, slots = materialize_with_slots(duplicates_df, ORDER_KEY)
            if slots:
                live = self.live.publish(self.live.stage(live, {}))
            if slots or get_reopen_count(cold) != get_reopen_count(live):
                order_ids_df = stale_df.select("order_id")
                external_ids_df = stale_df.select(ORDER_KEY)
                deletion = TableChange(
                    slots, removed=[order_ids_df], within=external_ids_df
                )
                changes = dict.fromkeys(ORDER_TABLES, deletion)
                progress = {REOPEN_COUNT_KEY: get_reopen_count(live)}
                cold = self.cold.publish(self.cold.stage(cold, changes, progress))
        return cold, live


def archive_settled_orders(
    spark: SparkSession, store: str, archive: str, cutoff: datetime | date
) -> dict[str, Snapshot]:
    """Archive orders whose last activity is before ``cutoff``, with their lines and versions.

    Nothing is published unless the row counts reconcile. An interrupted run loses no data and is
    completed by the next one, and concurrent runs are safe. Returns a snapshot of each store,
    keyed by ``live`` and ``archive``.

    Set the ``archive`` option on imports, or a resubmitted archived order is treated as new.
    """

    def select_settled_orders(live: Snapshot) -> DataFrame:
        activity_df = with_last_activity(*order_tables(live))
        return activity_df.where(F.col("last_activity") < timestamp_literal(cutoff))

    archiver = Archive(spark, store, archive)
    with workspace(spark):
        archiver.take(select_settled_orders)
    return {"live": archiver.live.snapshot(), "archive": archiver.cold.snapshot()}


def get_archive_only_rows(
    cold: Snapshot, live: Snapshot, external_ids_df: DataFrame, slots: Slots
) -> list[DataFrame]:
    """Return the archived orders, lines and versions for the given external ids that are not live.

    ``cold`` must have been read after ``live``, or an order archived in between is in neither.
    """
    archived_df = (
        cold.read("orders", slots)
        .select(ORDER_KEY)
        .join(external_ids_df, ORDER_KEY, "left_semi")
    )
    archive_only_df, slots = materialize_with_slots(
        archived_df.join(live.read("orders", slots), ORDER_KEY, "anti"), ORDER_KEY
    )
    return filter_by_external_ids(order_tables(cold, slots), archive_only_df)


def get_reopen_count(snapshot: Snapshot) -> int:
    return snapshot.manifest.progress.get(REOPEN_COUNT_KEY, 0)


def with_last_activity(
    orders_df: DataFrame, lines_df: DataFrame, versions_df: DataFrame
) -> DataFrame:
    """Add ``last_activity``: the latest date or timestamp on an order, its lines and versions."""
    last_write = F.max(F.greatest("create_date", "update_date")).alias("written")
    last_version = F.max("version_date").alias("versioned")
    for df, agg_expr in ((lines_df, last_write), (versions_df, last_version)):
        orders_df = join_by_order(
            orders_df, df.groupBy(*get_order_grouping_keys(df)).agg(agg_expr), "left"
        )
    order_timestamps = [
        F.col("order_date").cast("timestamp_ntz"),
        "created_date",
        "modified_date",
    ]
    last_activity = F.greatest(*order_timestamps, "written", "versioned")
    return orders_df.withColumn("last_activity", last_activity).drop(
        "written", "versioned"
    )


def _validate_row_counts(
    before: tuple[Snapshot, ...], after: tuple[Snapshot, ...], slots: Slots
) -> None:
    signed_dfs = [
        snapshot.read(name, slots).select(
            F.lit(name).alias("table"), F.lit(sign).alias("rows")
        )
        for snapshots, sign in ((before, -1), (after, 1))
        for snapshot in snapshots
        for name in ORDER_TABLES
    ]
    count_deltas = (
        union_by_name(*signed_dfs)
        .groupBy("table")
        .agg(F.sum("rows").alias("rows"))
        .collect()
    )
    if mismatched_tables := sorted(table for table, delta in count_deltas if delta):
        raise MaintenanceError(
            f"Rows would be lost or doubled in: {', '.join(mismatched_tables)}"
        )
