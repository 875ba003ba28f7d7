"""Typed batch imports that extend upserts by replacing orders or reopening archived ones.

Both are available as options on every import. These functions also report the option's effect.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.ingest.batches import build_archived_batches
from orderloom.ingest.options import DEFAULT_OPTIONS, ImportOptions
from orderloom.ingest.run import ImportRun
from orderloom.operators.backlog import ORDER_KEY, Backlog
from orderloom.operators.frames import union_by_name
from orderloom.operators.order_joins import filter_by_external_ids
from orderloom.operators.slots import collect_slots, materialize_with_slots
from orderloom.reports.totals import order_summaries
from orderloom.scratch import materialize
from orderloom.store.order_store import order_tables
from orderloom.store.table_set import TableSet


def import_and_replace(
    payload_rows: DataFrame, store: str, options: ImportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Apply batches, replacing stored orders with re-sent ones, and return the write history.

    If a batch has a valid row for an order, it deletes that order's lines whose line number is
    absent from both its valid and invalid rows. A delete counts as a write: it applies the batch's
    date and adds a version. All batches are applied in a single commit.

    Each result row has the ``version_number`` that a batch added to an order, the lines it
    inserted, updated and deleted, and the order's resulting ``line_count`` and ``total``.
    """
    run = ImportRun(
        payload_rows.sparkSession, store, replace(options, replace_orders=True)
    )
    run.apply(build_archived_batches(payload_rows))
    return run.last.merge.history().drop("order_date")


def import_and_reopen(
    payload_rows: DataFrame,
    store: str,
    archive: str,
    options: ImportOptions = DEFAULT_OPTIONS,
    run_id: str | None = None,
) -> DataFrame:
    """Apply batches to a store and its archive, and summarize the archived orders they reference.

    An archived order that is updated is restored with all its lines and versions, keeping its
    original ids. One that is re-sent unchanged stays archived. Pass the ``run_id`` of a failed run
    to resume it without applying any batch twice; the result then covers the entire run.
    """
    run = ImportRun(
        payload_rows.sparkSession, store, replace(options, archive=archive), run_id
    )
    is_resumed = run.reached is not None
    batches = build_archived_batches(payload_rows, run.reached)
    run.apply(batches)

    payload_slots = (
        collect_slots(payload_rows, ORDER_KEY) if is_resumed else batches.order_slots
    )
    [matched_rows] = filter_by_external_ids(
        [payload_rows], run.first_archive.read("orders", payload_slots)
    )
    valid_rows = Backlog(materialize(matched_rows), options.currency).valid
    order_keys, slots = materialize_with_slots(
        valid_rows.select(ORDER_KEY).distinct(), ORDER_KEY
    )

    def summarize_orders(location: str, tables: TableSet) -> DataFrame:
        summaries = order_summaries(
            *filter_by_external_ids(order_tables(tables.snapshot(), slots), order_keys)
        )
        summary_columns = [
            "order_date",
            "version_number",
            "line_count",
            "version_rows",
            "total",
        ]
        return summaries.select(
            ORDER_KEY, "order_id", F.lit(location).alias("location"), *summary_columns
        )

    return union_by_name(
        summarize_orders("live", run.archive.live),
        summarize_orders("archive", run.archive.cold),
    )
