"""Revert an incorrectly imported file after later files have been committed.

Restoring the old values would also revert changes from later files, some of whose rows were skipped
only because they duplicated the bad file's. Instead, the affected orders are rebuilt by replaying
all other files onto their earlier state, and the store is corrected wherever it differs from that
target state.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.ingest.batches import CSV, read_file_rows
from orderloom.ingest.options import DEFAULT_OPTIONS, ImportOptions
from orderloom.ingest.run import build_order_changes
from orderloom.operators.backlog import LINE_KEY, ORDER_KEY, Backlog
from orderloom.operators.changes import LINE_VALUE_COLUMNS, deduplicate_by_line_number
from orderloom.operators.merge import Merge, CommitStamp, get_stored_headers
from orderloom.operators.order_joins import filter_by_external_ids
from orderloom.operators.slots import (
    Slots,
    decode_slot_bitmap,
    slot_bitmap,
    materialize_with_slots,
)
from orderloom.reports.totals import order_summaries
from orderloom.schemas import DATE, INT, LONG, TEXT, optional, required
from orderloom.scratch import materialize, materialize_with_metrics
from orderloom.sources.drop_folder import DropFolder
from orderloom.sources.listing import FileListing
from orderloom.store.order_store import order_store, order_tables
from orderloom.store.table_set import TableChange, Snapshot

BACK_OUT = "back_out"
REMOVED, CORRECTED, KEPT = "removed", "corrected", "kept"

OUTCOMES = StructType(
    [
        required(ORDER_KEY, TEXT),
        required("action", TEXT),
        required("lines_deleted", LONG),
        required("lines_reset", LONG),
        optional("order_date", DATE),
        optional("version_number", INT),
        optional("total", LONG),
    ]
)


class BackOutError(ValueError):
    """Raised when a file cannot be backed out without data loss. The store is left unchanged."""


def back_out_file(
    spark: SparkSession,
    store: str,
    baseline: Snapshot,
    folder: str,
    file_name: str,
    options: ImportOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Revert all imports of ``file_name`` since ``baseline``, preserving other files' changes.

    ``folder`` must still contain the files imported since then, and ``options`` must match those
    used to import them. The audit table determines which files to replay and in what order. Audit
    rows are never deleted; reverted imports are recorded in ``back_outs`` so that a later back-out
    does not reapply them.

    Returns one row per order with a valid row in the file. Its ``action`` is ``removed`` if the
    order exists only because of the file, ``corrected`` (adding a version) if its date or lines had
    to change, and otherwise ``kept``. Each row also has ``lines_deleted``, ``lines_reset``, and the
    order's resulting date, version and total. The operation is idempotent, uses a single commit,
    and leaves other orders unchanged.

    Raises ``BackOutError`` if the file was not imported, if another imported file is missing from
    the folder, or if an affected order has since been archived or written by a non-file source.
    """
    tables, bad_file_source = order_store(spark, store), DropFolder(
        spark, folder, only=file_name
    )
    bad_file_rows = materialize(
        read_file_rows(bad_file_source, bad_file_source.listing().numbered(), options)
    )
    order_keys, slots = materialize_with_slots(
        Backlog(bad_file_rows, options.currency).valid.select(ORDER_KEY).distinct(),
        ORDER_KEY,
    )
    order_actions = None

    def read_affected_rows(snapshot: Snapshot) -> list[DataFrame]:
        return filter_by_external_ids(order_tables(snapshot, slots), order_keys)

    def stage_back_out(current: Snapshot) -> Snapshot | None:
        nonlocal order_actions
        stamp, drop_folder = options.stamp(current.manifest.number), DropFolder(
            spark, folder
        )
        replay_files, reverted_imports = _find_imports_since(
            baseline, current, drop_folder, file_name
        )
        [replay_rows] = filter_by_external_ids(
            [read_file_rows(drop_folder, replay_files, options)], order_keys
        )
        baseline_tables, current_tables = read_affected_rows(
            baseline
        ), read_affected_rows(current)
        backlog = Backlog(materialize(replay_rows), options.currency)
        replay_changes = build_order_changes(
            Merge.prepare(backlog, baseline_tables, stamp, options.replace_orders)
        )

        line_diffs = materialize(
            _diff_lines(
                current_tables[1],
                replay_changes["lines"].applied_to(baseline_tables[1]),
            )
        )
        target_orders = replay_changes["orders"].applied_to(baseline_tables[0])
        order_actions, metrics = materialize_with_metrics(
            _plan_order_actions(
                order_keys,
                current_tables,
                baseline_tables[2],
                target_orders,
                line_diffs,
            ),
            slots=slot_bitmap(
                ORDER_KEY, only=(F.col("action") != KEPT) & F.col("header").isNotNull()
            ),
            blocked=F.min(F.when(F.col("is_blocked"), F.col(ORDER_KEY))),
        )
        if metrics["blocked"] is not None:
            raise BackOutError(
                f"{metrics['blocked']} has since been archived, or written by no file."
            )
        changes = _build_compensating_changes(
            order_actions,
            line_diffs,
            decode_slot_bitmap(metrics["slots"]),
            stamp,
            file_name,
        )
        back_out_rows, file_slots = materialize_with_slots(
            reverted_imports.withColumn("backed_out_at", stamp.now), "file_name"
        )
        changes["back_outs"] = TableChange(file_slots, back_out_rows)
        return (
            tables.stage(current, changes)
            if any(c.slots for c in changes.values())
            else None
        )

    summaries = order_summaries(*read_affected_rows(tables.transact(stage_back_out)))
    return (
        order_actions.drop("order_date")
        .join(summaries, ORDER_KEY, "left")
        .select(*OUTCOMES.names)
    )


def _find_imports_since(
    baseline: Snapshot, current: Snapshot, folder: DropFolder, file_name: str
) -> tuple[FileListing, DataFrame]:
    """Return the files to replay, in import order, and the audit rows of the imports to revert."""
    is_bad_file = F.col("file_name") == file_name
    recent_audits = current["audits"].where(
        F.col("commit_no") > baseline.manifest.number
    )
    audits, metrics = materialize_with_metrics(
        recent_audits, wrong=F.count_if(is_bad_file)
    )
    if not metrics["wrong"]:
        raise BackOutError(
            f"{file_name} was not imported after commit {baseline.manifest.number}."
        )
    active_imports = audits.join(current["back_outs"], "import_id", "left_anti").select(
        "import_id", "file_name", "commit_no", F.col("file_seq").alias("place")
    )
    files, metrics = materialize_with_metrics(
        active_imports.join(folder.listing().files, "file_name", "left"),
        missing=F.min(F.when(F.col("size_bytes").isNull(), F.col("file_name"))),
    )
    if metrics["missing"] is not None:
        raise BackOutError(f"{metrics['missing']} is no longer in {folder.path}.")
    return FileListing.of(files.where(~is_bad_file)).numbered(
        "commit_no", "place"
    ), files.where(is_bad_file)


def _diff_lines(current_lines: DataFrame, target_lines: DataFrame) -> DataFrame:
    """Return lines whose current and target values differ. ``stored`` or ``target`` may be null."""
    values = F.struct(*LINE_VALUE_COLUMNS)
    metadata = F.struct("order_line_id", "create_date")
    current = deduplicate_by_line_number(current_lines).select(
        *LINE_KEY, values.alias("held"), metadata.alias("stored")
    )
    target = deduplicate_by_line_number(target_lines).select(
        *LINE_KEY, values.alias("target")
    )
    return current.join(target, LINE_KEY, "full").where(
        ~F.col("held").eqNullSafe(F.col("target"))
    )


def _plan_order_actions(
    affected_orders: DataFrame,
    current_tables: Sequence[DataFrame],
    baseline_versions: DataFrame,
    target_orders: DataFrame,
    line_diffs: DataFrame,
) -> DataFrame:
    """Return each affected order's ``action``, stored ``header`` and target ``order_date``."""
    orders, _, versions = current_tables
    in_store = F.col("stored").isNotNull()
    in_target = F.col("target").isNotNull()
    change_counts = line_diffs.groupBy(ORDER_KEY).agg(
        F.count_if(~in_target).alias("lines_deleted"),
        F.count_if(in_store & in_target).alias("lines_reset"),
        F.count_if(in_target).alias("lines_written"),
    )
    non_file_versions = versions.where(~F.col("channel").isin(CSV, BACK_OUT))
    non_file_versions = non_file_versions.join(
        baseline_versions, "order_version_id", "left_anti"
    )
    attribute_dfs = [
        get_stored_headers(orders, versions),
        orders.select(ORDER_KEY, F.col("order_date").alias("held_date")),
        target_orders.select(ORDER_KEY, "order_date"),
        change_counts,
        non_file_versions.groupBy(ORDER_KEY).agg(F.count("*").alias("foreign_writes")),
    ]
    for df in attribute_dfs:
        affected_orders = affected_orders.join(df, ORDER_KEY, "left")

    target_date = F.col("order_date")
    stored_date = F.col("held_date")
    has_changes = (target_date != stored_date) | (
        F.col("lines_deleted") + F.col("lines_written") > 0
    )
    is_missing = target_date.isNotNull() & stored_date.isNull()
    return affected_orders.fillna(0).withColumns(
        {
            "action": F.when(target_date.isNull(), REMOVED)
            .when(has_changes, CORRECTED)
            .otherwise(KEPT),
            "is_blocked": is_missing | (F.col("foreign_writes") > 0),
        }
    )


def _build_compensating_changes(
    order_actions: DataFrame,
    line_diffs: DataFrame,
    slots: Slots,
    stamp: CommitStamp,
    file_name: str,
) -> dict[str, TableChange]:
    action = F.col("action")
    corrected_orders = order_actions.where(action == CORRECTED)
    line_upserts = line_diffs.where(F.col("target").isNotNull()).join(
        corrected_orders, ORDER_KEY
    )
    lines = stamp.on_lines(
        line_upserts.select(*LINE_KEY, "header", "stored", "target.*")
    )
    lineage = {"run_id": str(uuid.uuid4()), "channel": BACK_OUT, "source": file_name}
    versioned_orders = corrected_orders.withColumn(
        "version_number", F.zeroifnull("header.version_number") + 1
    )
    versions = stamp.on_versions(versioned_orders, "lines_written")
    versions = versions.withColumns(
        {name: F.lit(value) for name, value in lineage.items()}
    )
    changed_keys = order_actions.where(action != KEPT).select(ORDER_KEY)
    removed_keys = order_actions.where(action == REMOVED).select(ORDER_KEY)
    stale_line_ids = line_diffs.select("stored.order_line_id").dropna()
    return {
        "orders": TableChange(
            slots, stamp.on_orders(corrected_orders), [changed_keys], changed_keys
        ),
        "lines": TableChange(slots, lines, [stale_line_ids], changed_keys),
        "versions": TableChange(slots, versions, [removed_keys], changed_keys),
    }
