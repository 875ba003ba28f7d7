"""A job sandbox with a scratch store and drop folder, initialized from a folder of tables."""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.ingest.options import ImportOptions
from orderloom.operators.backlog import Backlog
from orderloom.operators.changes import detect_changes, named_orders
from orderloom.scratch import materialize, new_scratch_path
from orderloom.sources.file_archive import FileArchive, restore_files
from orderloom.sources.tables import TableFolder
from orderloom.store.order_store import copy_store

# Jobs use a fixed clock for reproducible results. The session config can override it.
CLOCK_SETTING = "spark.orderloom.clock"
CLOCK = datetime(2026, 1, 1)


class JobSandbox(TableFolder):
    """Source tables and scratch locations for running jobs without modifying the source data."""

    @property
    def clock(self) -> datetime:
        """The UTC timestamp that jobs use as the current time."""
        return datetime.fromisoformat(
            self.spark.conf.get(CLOCK_SETTING, CLOCK.isoformat())
        )

    @property
    def options(self) -> ImportOptions:
        return ImportOptions(clock=self.clock)

    @property
    def archive(self) -> FileArchive:
        return FileArchive(self.drop_files)

    @cached_property
    def backlog(self) -> Backlog:
        """The archived batches, none of which have been applied to the store."""
        return Backlog(self.payload_rows)

    @cached_property
    def named_orders(self) -> DataFrame:
        """The stored orders referenced by the backlog."""
        return materialize(named_orders(self.backlog, self.orders))

    @property
    def changes(self) -> DataFrame:
        """The backlog's valid rows, each compared with the prior state of its line."""
        return detect_changes(self.backlog, self.named_orders, self.lines)

    @cached_property
    def drop_folder(self) -> str:
        """The path to a scratch folder containing the files restored from the archive."""
        return self.archive.restore(self.new_path("drop"))

    @cached_property
    def largest_file(self) -> str | None:
        """The name of the largest order file in the drop folder, with ties broken by name."""
        files = self.archive.texts().select("file_name", "size_bytes")
        largest = files.orderBy(F.desc("size_bytes"), "file_name").first()
        return largest and largest.file_name

    @cached_property
    def branch_folder(self) -> str:
        """The path to a scratch folder containing byte-for-byte copies of the branch files."""
        return restore_files(self.branch_files, "file_bytes", self.new_path("branches"))

    @cached_property
    def store(self) -> str:
        """The path to a scratch store seeded from the table extracts."""
        store_path = self.new_path("store")
        copy_store(self.spark, self.extracts, store_path, verify=False)
        return store_path

    def new_path(self, label: str) -> str:
        return new_scratch_path(self.spark, label)

    def written(self, df: DataFrame, label: str) -> DataFrame:
        """Write ``df`` to a new scratch path as Parquet and read it back."""
        path = self.new_path(label)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
