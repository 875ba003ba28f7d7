"""Commit an import run's batches to a store and track its progress and results."""

from __future__ import annotations

import uuid
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.ingest.batches import CSV, JSON, Batches
from orderloom.ingest.options import DEFAULT_OPTIONS, ImportOptions
from orderloom.operators.backlog import ORDER_KEY, Backlog
from orderloom.operators.frames import union_by_name
from orderloom.operators.merge import Merge, with_batch_counts
from orderloom.operators.order_joins import (
    join_by_order,
    get_order_grouping_keys,
    filter_by_external_ids,
)
from orderloom.operators.slots import Slots, collect_slots
from orderloom.reports.totals import aggregate_order_values
from orderloom.scratch import materialize
from orderloom.sources.listing import FileListing
from orderloom.store.archive import (
    REOPEN_COUNT_KEY,
    Archive,
    get_archive_only_rows,
    get_reopen_count,
)
from orderloom.store.order_store import (
    ORDER_TABLES,
    REQUEST_KEY,
    order_store,
    order_tables,
    with_hour,
)
from orderloom.store.table_set import TableChange, Snapshot


@dataclass(frozen=True)
class ImportResult:
    """The rows written by a run, read from the store as of ``snapshot``.

    If the ``slots`` of the written orders are known, only their partitions are read.
    """

    run_id: str
    snapshot: Snapshot
    slots: Slots | None = None

    @property
    def audits(self) -> DataFrame:
        """The run's audit rows, one per file."""
        return self.snapshot["audits"].where(F.col("run_id") == self.run_id)

    @property
    def versions(self) -> DataFrame:
        """The versions that the run added, each with its source and its order's external id."""
        return self.snapshot.read("versions", self.slots).where(
            F.col("run_id") == self.run_id
        )

    @property
    def written_orders(self) -> DataFrame:
        """The orders that the run wrote, with its version summary and totals over all lines."""
        orders, lines, versions = order_tables(self.snapshot, self.slots)
        run_versions = versions.where(F.col("run_id") == self.run_id)
        version_summary = run_versions.groupBy(
            *get_order_grouping_keys(run_versions)
        ).agg(
            F.max("version_number").alias("version_number"),
            F.count("*").alias("versions_added"),
            F.max_by("source", "version_number").alias("last_source"),
        )
        written = join_by_order(
            orders.select("order_id", ORDER_KEY, "order_date"), version_summary
        )
        return join_by_order(written, aggregate_order_values(lines)).drop("order_id")


@dataclass(frozen=True)
class BatchComparison:
    """The result of comparing batches with ``base`` and any archive-only (``dormant``) rows."""

    merge: Merge
    base: Snapshot
    archive: Snapshot | None = None
    dormant: list[DataFrame] | None = None


class ImportRun:
    """Applies each batch to a store exactly once. Cost scales with the orders referenced.

    Progress is tracked in the store: files by their audit rows for this ``run_id``, and requests
    by id and timestamp. A run restarted with the same id therefore resumes where it stopped,
    while a new run reapplies every file.

    Attributes:
        known: the latest store snapshot seen by this run.
        last: the comparison for the run's latest commit, used for row-level reporting.
    """

    def __init__(
        self,
        spark: SparkSession,
        store: str,
        options: ImportOptions = DEFAULT_OPTIONS,
        run_id: str | None = None,
    ):
        self.store = order_store(spark, store)
        self.archive = (
            Archive(spark, store, options.archive) if options.archive else None
        )
        if self.archive:
            # An earlier run may have stopped between its store commit and its archive commit.
            self.archive.release()
        self.options = options
        self.run_id = run_id or str(uuid.uuid4())
        self.known = self.store.snapshot()
        self.last: BatchComparison | None = None
        self._is_named = bool(run_id)
        self._is_only_writer = True
        self._written: Slots = frozenset()

    @property
    def receipt(self) -> ImportResult:
        # A run with an explicit run_id may have written to other slots before a restart.
        return ImportResult(
            self.run_id, self.known, None if self._is_named else self._written
        )

    @property
    def reached(self) -> int | None:
        """The sequence number of the last file or typed batch that this run has committed."""
        return self.known.manifest.progress.get(self.run_id)

    @property
    def first_archive(self) -> Snapshot:
        """The archive snapshot from the start of this run, even if the run has since resumed."""
        commit_no = self.known.manifest.progress.get(self._archive_mark)
        return (
            self.last.archive
            if commit_no is None
            else self.archive.cold.snapshot(commit_no)
        )

    def pending_files(self, listing: FileListing) -> FileListing:
        """Return the files this run has not committed, reading only their audit partitions."""
        committed_files = self._audited(self.known, listing.name_slots)
        return FileListing.of(
            listing.files.join(committed_files, "file_name", "left_anti")
        )

    def pending_posts(self, posts: DataFrame) -> DataFrame:
        """Return unprocessed posts, reading only the request partitions for their hours."""
        if not self.known.folders("requests"):
            return posts
        processed_requests = self.known.read(
            "requests", collect_slots(with_hour(posts), "hour")
        )
        return posts.join(processed_requests, REQUEST_KEY, "left_anti")

    def apply(self, batches: Batches) -> ImportResult:
        """Commit pending batches atomically, retrying the merge on a write conflict."""
        self.known = self.store.transact(lambda base: self.stage(base, batches))
        self._written |= self.last.merge.slots
        if self.archive and self.last.merge.slots:
            self.archive.release(get_reopen_count(self.known), self.last.merge.slots)
        return self.receipt

    def stage(self, base: Snapshot, batches: Batches) -> Snapshot | None:
        """Stage changes to ``base`` without publishing them. Return None if there are none."""
        self._is_only_writer &= base.manifest == self.known.manifest
        if not self._is_only_writer:
            batches = self._still_pending(base, batches)
        self.last = self.compare(base, batches)

        merge = self.last.merge
        sources = batches.sources.withColumn("run_id", F.lit(self.run_id))
        changes = build_order_changes(merge, sources, self.last.dormant)
        if CSV in batches.source_slots:
            audits = _build_audit_rows(
                sources.where(F.col("channel") == CSV), batches, self.last
            )
            changes["audits"] = TableChange(batches.source_slots[CSV], audits)
        if JSON in batches.source_slots:
            requests = sources.where(F.col("channel") == JSON)
            changes["requests"] = TableChange(batches.source_slots[JSON], requests)
        progress = self._progress(base, batches)
        has_changes = progress or any(change.slots for change in changes.values())
        return self.store.stage(base, changes, progress) if has_changes else None

    def compare(self, base: Snapshot, batches: Batches) -> BatchComparison:
        """Compare the batches with the partitions of ``base`` that contain their orders."""
        backlog = Backlog(batches.rows, self.options.currency)
        slots = batches.order_slots
        stored_tables, archive_snapshot, archive_only_rows = (
            order_tables(base, slots),
            None,
            None,
        )
        if self.archive:
            archive_snapshot = self.archive.cold.snapshot()
            archive_only_rows = get_archive_only_rows(
                archive_snapshot, base, backlog.order_ids, slots
            )
            stored_tables = [
                union_by_name(*pair) for pair in zip(stored_tables, archive_only_rows)
            ]
        stamp = self.options.stamp(base.manifest.number)
        merge = Merge.prepare(
            backlog, stored_tables, stamp, self.options.replace_orders
        )
        return BatchComparison(merge, base, archive_snapshot, archive_only_rows)

    @property
    def _archive_mark(self) -> str:
        return f"archive at the start of {self.run_id}"

    def _progress(self, base: Snapshot, batches: Batches) -> dict[str, int]:
        """Return the progress markers that this commit updates."""
        previous, markers = base.manifest.progress, {}
        if self.archive and self.last.merge.slots:
            markers[REOPEN_COUNT_KEY] = get_reopen_count(base) + 1
        if self._is_named and (last_seq := batches.last_number) is not None:
            markers[self.run_id] = max(last_seq, previous.get(self.run_id, last_seq))
            if self.archive and self._archive_mark not in previous:
                markers[self._archive_mark] = self.last.archive.manifest.number
        return dict(markers.items() - previous.items())

    def _audited(self, snapshot: Snapshot, name_slots: Slots) -> DataFrame:
        return snapshot.read("audits", name_slots).where(F.col("run_id") == self.run_id)

    def _still_pending(self, base: Snapshot, batches: Batches) -> Batches:
        """Drop batches that another writer has committed since this run read them."""
        sources = batches.sources
        slots = batches.source_slots
        if CSV in slots:
            committed_files = self._audited(base, slots[CSV]).select(
                F.lit(CSV), "file_name"
            )
            sources = sources.join(
                committed_files.toDF("channel", "source"), ["channel", "source"], "anti"
            )
        if JSON in slots:
            sources = sources.join(
                base.read("requests", slots[JSON]), REQUEST_KEY, "anti"
            )
        if not slots and self.run_id in base.manifest.progress:
            sources = sources.where(
                F.col("batch_seq") > base.manifest.progress[self.run_id]
            )
        return batches.only(materialize(sources))


def build_order_changes(
    merge: Merge,
    sources: DataFrame | None = None,
    archive_only_rows: list[DataFrame] | None = None,
) -> dict[str, TableChange]:
    """Build a merge's changes to the orders, lines and versions tables.

    ``sources`` identifies the origin of each batch. A written order's ``archive_only_rows`` are
    restored and treated as if they were already in the live tables.
    """
    superseded = merge.superseded_orders()
    written = merge.written_orders()
    changes = [
        TableChange(merge.slots, merge.header_draft(), [superseded], written),
        TableChange(merge.slots, merge.line_draft(), merge.superseded_lines(), written),
        TableChange(merge.slots, merge.version_draft(sources), within=written),
    ]
    if archive_only_rows:
        restored_rows = filter_by_external_ids(archive_only_rows, superseded)
        changes = [
            replace(c, added=c.applied_to(rows))
            for c, rows in zip(changes, restored_rows)
        ]
    return dict(zip(ORDER_TABLES, changes))


def _build_audit_rows(
    files: DataFrame, batches: Batches, comparison: BatchComparison
) -> DataFrame:
    merge, base = comparison.merge, comparison.base
    if (row_count := batches.lone_file_rows) is None:
        files_with_counts = with_batch_counts(
            files, batches.rows, merge.changes, merge.writes
        )
    else:
        # With a single file, reuse the observed metrics to avoid scanning the rows again.
        invalid_count = row_count - merge.counts["valid"]
        counts = dict(merge.counts, considered=row_count, invalid=invalid_count)
        files_with_counts = files.withColumns(
            {name: F.lit(count) for name, count in counts.items()}
        )
    return files_with_counts.withColumns(
        {
            "import_id": merge.stamp.new_id("import", "source"),
            "file_name": F.col("source"),
            "processed_utc": merge.stamp.now,
            "commit_no": F.lit(base.manifest.number + 1),
        }
    )
