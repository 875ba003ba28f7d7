"""Partitioned Parquet tables with atomic multi-table commits.

A commit merges its changes into the affected partitions, writes them to new folders, and publishes
a manifest of partition locations. On a conflict, the writer retries from the latest snapshot.
Files are never overwritten or deleted, so long-running readers keep a consistent snapshot.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from orderloom.locations import Location
from orderloom.operators.frames import (
    DeferredProjection,
    attach,
    apply_deferred_projection,
    scanned_bytes,
    split_by_keys,
    union_by_name,
)
from orderloom.operators.slots import (
    NUM_SLOTS,
    Slots,
    collect_slots,
    materialize_with_slots,
)
from orderloom.session import run_concurrently
from orderloom.store.commits import Commits, Manifest, retrying
from orderloom.store.layout import (
    PartitionsByFolder,
    TableLayout,
    TableSpec,
    partitions_for,
)

# When a change is this many times larger than the stored rows, shuffling them too costs little.
_SIZE_RATIO_THRESHOLD = 8


@dataclass(frozen=True)
class TableChange:
    """The deletes and inserts for one table in a commit. All must fall within ``slots``.

    Rows that match any DataFrame in ``removed`` on all of its columns are deleted, and ``added`` is
    inserted. ``within`` optionally lists every affected value of the table's ``spread_by`` column.
    Rows with other values are then copied bucket by bucket, without a shuffle. If every DataFrame
    in ``removed`` also has that column, only ``added`` is shuffled.

    ``is_shared_out`` means that ``added`` is already split into the number of shards given by
    ``get_shard_count``, so each task writes its shard directly.
    """

    slots: Slots
    added: DataFrame | DeferredProjection | None = None
    removed: Sequence[DataFrame] = ()
    within: DataFrame | None = None
    is_shared_out: bool = False

    def applied_to(self, df: DataFrame) -> DataFrame:
        for keys in self.removed:
            df = attach(df, keys, keys.columns, "left_anti")
        return (
            df
            if self.added is None
            else union_by_name(df, apply_deferred_projection(self.added))
        )


@dataclass(frozen=True)
class Snapshot:
    """All tables as of one commit."""

    source: TableSet
    manifest: Manifest

    def __getitem__(self, name: str) -> DataFrame:
        return self.layout(name).scan_buckets(self.folders(name))

    def read(self, name: str, slots: Slots | None) -> DataFrame:
        """Read the partitions for ``slots``, or all if None. Others are not opened or listed."""
        if slots is None:
            return self[name]
        layout, (folders, _) = self.layout(name), self.split(name, slots)
        bucketed_df = layout.worthwhile_buckets(folders)
        return layout.scan(folders) if bucketed_df is None else bucketed_df

    def matching(self, name: str, keys_df: DataFrame) -> DataFrame:
        """Return the rows that match ``keys_df`` on all of its columns (a left semi join)."""
        spread_by = self.source.tables[name].spread_by
        pruned_df = self.read(
            name, collect_slots(keys_df, spread_by) if self.folders(name) else None
        )
        return attach(pruned_df, keys_df, keys_df.columns, "left_semi")

    def folders(self, name: str) -> PartitionsByFolder:
        return self.manifest.folders.get(name, {})

    def split(
        self, name: str, slots: Slots
    ) -> tuple[PartitionsByFolder, PartitionsByFolder]:
        """Return the partitions that contain ``slots`` and the rest, each grouped by folder."""
        num_partitions = self.layout(name).partitions
        matched = {}
        unmatched = {}
        affected = {slot % num_partitions for slot in slots}
        for folder, parts in self.folders(name).items():
            for part in parts:
                (matched if part in affected else unmatched).setdefault(
                    folder, []
                ).append(part)
        return matched, unmatched

    def layout(self, name: str) -> TableLayout:
        table = self.source.tables[name]
        root = self.source.location / "data" / name
        return TableLayout(
            table, root, max(1, self.manifest.partitions // table.coarser)
        )


class TableSet:
    """A set of named tables at one location, initially empty.

    The first commit sets ``partitions``, a power of two that by default depends on the data size.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        tables: Mapping[str, TableSpec],
        partitions: int = 0,
    ):
        self.spark = spark
        self.location = Location(spark, location)
        self.tables = tables
        self._partitions, self._commits = partitions, Commits(self.location)

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the latest snapshot, or the snapshot as of commit number ``version``."""
        return Snapshot(
            self, self._commits.latest() if version is None else self._commits[version]
        )

    def commit(self, table_dfs: Mapping[str, DataFrame]) -> Snapshot:
        """Write and publish rows that do not depend on the current table contents."""
        return self.transact(lambda base: self.stage(base, table_dfs))

    def resize(self, partitions: int = 0) -> Snapshot:
        """Repartition all tables into ``partitions``, by default based on their current size."""

        def rewrite(base: Snapshot) -> Snapshot:
            empty_base = Snapshot(
                self, replace(base.manifest, partitions=partitions, folders={})
            )
            return self.stage(
                empty_base, {name: base[name] for name in base.manifest.folders}
            )

        return self.transact(rewrite)

    def transact(self, stage_fn: Callable[[Snapshot], Snapshot | None]) -> Snapshot:
        """Run ``stage_fn`` on the latest snapshot and publish the result, retrying on conflict.

        ``stage_fn`` returns None if there is nothing to commit.
        """

        def attempt() -> Snapshot:
            base = self.snapshot()
            return base if (staged := stage_fn(base)) is None else self.publish(staged)

        return retrying(attempt)

    def stage(
        self,
        base: Snapshot,
        changes: Mapping[str, TableChange | DataFrame],
        progress: Mapping[str, int] | None = None,
    ) -> Snapshot:
        """Write changes or upserts on top of ``base``. They are not visible until published."""
        if not base.manifest.partitions:
            added = [
                c.added if isinstance(c, TableChange) else c for c in changes.values()
            ]
            sizes = [
                scanned_bytes(apply_deferred_projection(df))
                for df in added
                if df is not None
            ]
            num_partitions = self._partitions or partitions_for(max(sizes, default=0))
            base = Snapshot(self, replace(base.manifest, partitions=num_partitions))
        if base.manifest.partitions < 0 or NUM_SLOTS % base.manifest.partitions:
            raise ValueError(
                f"The number of partitions must be a power of two up to {NUM_SLOTS}."
            )
        writes = [
            partial(_rewrite_partitions, base, *change) for change in changes.items()
        ]
        folders = dict(zip(changes, run_concurrently(self.spark, writes)))
        return Snapshot(self, base.manifest.followed_by(folders, progress or {}))

    def publish(self, staged: Snapshot) -> Snapshot:
        """Publish a staged snapshot as the next commit, or raise ``CommitConflict``."""
        self._commits.publish(staged.manifest)
        return staged


def _rewrite_partitions(
    base: Snapshot, name: str, change: TableChange | DataFrame
) -> PartitionsByFolder:
    """Rewrite a table's affected partitions and return the locations of all its partitions."""
    layout = base.layout(name)
    table = base.source.tables[name]
    if isinstance(change, DataFrame) and base.folders(name):
        df, slots = materialize_with_slots(change, table.spread_by)
        change = TableChange(slots, df, [df.select(*table.key)] if table.key else [])
    elif isinstance(change, DataFrame):
        change = TableChange(frozenset(range(layout.partitions)), change)
    if not change.slots:
        return base.folders(name)
    affected, unaffected = base.split(name, change.slots)
    folder = f"{base.manifest.number + 1:012d}-{uuid.uuid4().hex}"
    if change.is_shared_out:
        written = layout.write_shares(change.applied_to(layout.scan(affected)), folder)
    else:
        shuffle_df, in_place_df = _apply_change(layout, affected, change)
        written = layout.write(shuffle_df, folder, in_place_df)
    if set(written) & set().union(*unaffected.values()):
        raise ValueError(
            f"Rows for {name} lie outside the slots that were given for them."
        )
    return {**unaffected, folder: written} if written else unaffected


def _apply_change(
    layout: TableLayout, folders: PartitionsByFolder, change: TableChange
) -> tuple[DataFrame | DeferredProjection, DataFrame | None]:
    """Apply a change and return the rows to shuffle and any rows that stay in their buckets."""
    within = change.within
    spread_by = layout.table.spread_by
    bucketed_df = None if within is None else layout.worthwhile_buckets(folders)
    if bucketed_df is None or scanned_bytes(
        within
    ) > _SIZE_RATIO_THRESHOLD * scanned_bytes(bucketed_df):
        return change.applied_to(layout.scan(folders)), None
    affected_df, unaffected_df = split_by_keys(bucketed_df, within)
    if change.added is None or any(
        spread_by not in keys.columns for keys in change.removed
    ):
        return change.applied_to(affected_df), unaffected_df
    return change.added, union_by_name(
        unaffected_df, reduce(layout.without, change.removed, affected_df)
    )
