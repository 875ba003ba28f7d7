"""Read the drop folder where senders deliver their order files.

Spark's built-in file sources skip names starting with ``_`` or ``.``, treat brackets as glob
patterns and fail on colons. External senders use all of these, so the folder is accessed through
PyArrow file systems instead. Both listing and reading run on the executors.
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.locations import Location
from orderloom.operators.frames import get_parallelism
from orderloom.shipping import ship_package
from orderloom.sources.csv_records import repartition_records
from orderloom.sources.entries import FILE_ENTRY_SCHEMA, list_entries
from orderloom.sources.file_pieces import (
    split_into_chunks,
    as_single_chunks,
    read_chunk_records,
)
from orderloom.sources.listing import FileListing

# Input split size. It affects only how the work is distributed.
WHOLE_FILE_BYTES = 8 * 1024 * 1024

_TASK_BYTES = 64 * 1024 * 1024
# Chunks below this size parse too quickly to cause straggler tasks.
_SLOW_PATH_CHUNK_BYTES = 1024 * 1024


@dataclass(frozen=True)
class DropFolder:
    """Lists and reads the order files in one folder. A missing folder is treated as empty.

    Files are decoded as UTF-8 unless a byte-order mark indicates UTF-16 or UTF-32.

    Attributes:
        only: read only the file with this name, regardless of its extension.
        arrival_log: ``file_name`` and ``arrived_at`` for files whose modification time differs from
            their original arrival time, such as files restored from a backup.
    """

    spark: SparkSession
    path: str
    only: str | None = None
    arrival_log: DataFrame | None = None
    whole_file_bytes: int = WHOLE_FILE_BYTES

    @classmethod
    def of_file(cls, spark: SparkSession, path: str) -> DropFolder:
        """Create a ``DropFolder`` restricted to the file at ``path``."""
        file = Location(spark, path)
        if not file.exists() or file.is_folder():
            raise FileNotFoundError(path)
        folder, name = posixpath.split(file.qualified)
        return cls(spark, f"{folder}/", only=name)

    def listing(self, entries: DataFrame | None = None) -> FileListing:
        """List the folder's current order files, or build a listing from the given ``entries``."""
        if entries is None:
            ship_package(self.spark)
            uri, only = self._uri, self.only
            single_row_df = self.spark.range(1, numPartitions=1)
            entries = single_row_df.mapInArrow(
                lambda _: list_entries(uri, only), FILE_ENTRY_SCHEMA
            )
        if self.arrival_log is None:
            return FileListing.of(
                entries.withColumnRenamed("modified_at", "arrived_at")
            )
        arrivals = self.arrival_log.select("file_name", "arrived_at")
        arrived_at = F.coalesce("arrived_at", "modified_at").alias("arrived_at")
        entries_with_arrivals = entries.join(arrivals, "file_name", "left")
        return FileListing.of(
            entries_with_arrivals.select("file_name", "size_bytes", arrived_at)
        )

    def records(self, listing: FileListing | None = None) -> DataFrame:
        """Read the CSV records of the listed files (all files by default), with their ``encoding``.

        Each record includes its file's metadata columns, which avoids a later join by file.
        """
        listing = listing or self.listing()
        split_bytes = self.whole_file_bytes
        files = listing.files
        largest_bytes = listing.largest_bytes
        total_bytes = listing.total_bytes
        num_partitions = max(
            1,
            min(
                get_parallelism(self.spark), listing.count + total_bytes // split_bytes
            ),
            total_bytes // _TASK_BYTES,
        )
        fits_one_split = largest_bytes <= split_bytes
        chunks = (
            as_single_chunks(files)
            if fits_one_split
            else split_into_chunks(files, self._uri, split_bytes, num_partitions)
        )
        records = read_chunk_records(chunks.repartition(num_partitions), self._uri)
        if min(largest_bytes, split_bytes) > max(
            _SLOW_PATH_CHUNK_BYTES, total_bytes / get_parallelism(self.spark)
        ):
            return repartition_records(records, get_parallelism(self.spark))
        return records

    @property
    def _uri(self) -> str:
        return Location(self.spark, self.path).arrow_uri
