"""Physical table layout: hash partitions of sorted Parquet files, exposed to Spark as buckets.

Each partition is a folder, so a writer can replace it and a reader can skip listing the others.
Spark supports bucketing only through its catalog, so the folders are registered as an external
table just long enough to write them or to plan a read.
"""

from __future__ import annotations

import posixpath
import re
import uuid
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from statistics import median

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.locations import Location
from orderloom.operators.frames import (
    UNKNOWN_SIZE,
    DeferredProjection,
    conform_to_schema,
    get_parallelism,
    create_empty_df,
    scanned_bytes,
    union_by_name,
)
from orderloom.operators.slots import NUM_SLOTS, compute_partition_id

# Maps each folder of a table to the ids of its current partitions.
PartitionsByFolder = Mapping[str, Sequence[int]]

_PARTITION_COLUMN = "part"
_PARTITION_BYTES = 128 * 1024 * 1024
# Over-partition small stores to leave room for growth.
_SMALL_PARTITION_BYTES = 128 * 1024
_FEWEST = 8
_MOST_SMALL = 32
# One task sorts each partition on write, using 10x its stored size or more and spilling the excess.
# Partitions therefore exceed this size only once adding more would create too many files.
_SORTABLE_BYTES = 32 * 1024 * 1024
_MOST_SORTABLE = 4096
# A row group is the smallest unit that statistics or a Bloom filter can skip.
_GROUP_ROWS = 32_768
# Bytes sorted by a task that writes to all partitions, leaving memory for the upstream join.
_SHARD_BYTES = _SORTABLE_BYTES // 2
# Cap the rows per shard file so that file counts still reveal skewed partitions.
_SHARD_FILE_ROWS = 2 * _GROUP_ROWS
# Parquet keeps the smallest candidate Bloom filter that suits a row group; each is half the last.
_BLOOM_BYTES, _BLOOM_SIZES = 64 * 1024, 7
# The false positive rate applies per id in a lookup, so it must be far below Parquet's default 1%.
_BLOOM_FILTER_FPP = 0.001
# A partition with this many times the median file count would be a straggler for the whole report.
_SKEW_FACTOR = 8
# Each bucket costs a task, so a bucketed scan needs this many bytes and 1 in N partitions to pay off.
_WORTH_BUCKETS_BYTES = 2 * 1024 * 1024
_WORTH_BUCKETS_ONE_IN = 4


def partitions_for(size_bytes: int) -> int:
    """Return a suitable partition count for tables of the given size."""
    if size_bytes >= UNKNOWN_SIZE:
        return _FEWEST
    min_for_growth = min(_MOST_SMALL, size_bytes // _SMALL_PARTITION_BYTES)
    min_for_sort = min(_MOST_SORTABLE, size_bytes // _SORTABLE_BYTES)
    target_count = max(
        _FEWEST, min_for_growth, min_for_sort, size_bytes // _PARTITION_BYTES
    )
    return min(NUM_SLOTS, 1 << (target_count - 1).bit_length())


def get_shard_count(df: DataFrame, num_partitions: int) -> int:
    """Return the task count for ``TableLayout.write_shares``, or 0 if files would be too small."""
    size_bytes = scanned_bytes(df)
    min_shards = size_bytes // _SHARD_BYTES
    max_shards = size_bytes // (num_partitions * _SMALL_PARTITION_BYTES)
    if size_bytes >= UNKNOWN_SIZE or min_shards > max_shards:
        return 0
    return max(min_shards, min(max_shards, get_parallelism(df.sparkSession)))


def is_skewed(df: DataFrame) -> bool:
    """Detect partition skew from file counts, which approximate size because files are capped."""
    file_counts = Counter(map(posixpath.dirname, df.inputFiles())).values()
    return bool(file_counts) and max(file_counts) > _SKEW_FACTOR * median(file_counts)


@dataclass(frozen=True)
class TableSpec:
    """Schema and storage settings for one table in a table set.

    Attributes:
        spread_by: the hash partitioning column. Its value must never change for a given key.
        key: the upsert key. Committed rows replace all existing rows with the same key. Without a
            key, they are appended.
        sort_by: the sort column within each file, so that range filters on it skip most row
            groups. Defaults to ``spread_by``.
        looked_up_by: the columns with Parquet Bloom filters.
        coarser: the divisor of the partition count, for tables much smaller than the others.
        plain: the columns with dictionary encoding disabled. Values that repeat only in adjacent
            rows compress better than their dictionary indices would.
    """

    schema: StructType
    spread_by: str
    key: Sequence[str] = ()
    sort_by: str | None = None
    looked_up_by: Sequence[str] = ()
    coarser: int = 1
    plain: Sequence[str] = ()


@dataclass(frozen=True)
class TableLayout:
    """Reads and writes a table stored as ``partitions`` hash partitions under ``root``."""

    table: TableSpec
    root: Location
    partitions: int

    def write(
        self,
        data: DataFrame | DeferredProjection,
        folder: str,
        bucketed_df: DataFrame | None = None,
    ) -> list[int]:
        """Write a new folder and return the ids of the non-empty partitions.

        Additional rows in ``bucketed_df`` come from a bucketed scan and are not shuffled.
        """
        if isinstance(data, DeferredProjection):
            partitioned_df = conform_to_schema(
                data.complete(self._dealt(data.rows)), self.table.schema
            )
        else:
            partitioned_df = self._dealt(conform_to_schema(data, self.table.schema))
        if bucketed_df is not None:
            partitioned_df = partitioned_df.union(
                conform_to_schema(bucketed_df, self.table.schema)
            )
        return self._insert(partitioned_df, folder)

    def write_shares(self, df: DataFrame, folder: str) -> list[int]:
        """Like ``write``, but with no shuffle: each task adds its own files to the partitions."""
        max_records_option = f"'maxRecordsPerFile' '{_SHARD_FILE_ROWS}'"
        return self._insert(
            conform_to_schema(df, self.table.schema), folder, max_records_option
        )

    def scan(self, folders: PartitionsByFolder) -> DataFrame:
        """Read the given partitions as plain Parquet files, with a task count based on size."""
        paths = [
            f"{self._escaped}/{name}/{_PARTITION_COLUMN}={n}"
            for name in folders
            for n in folders[name]
        ]
        spark, schema = self.root.spark, self.table.schema
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(spark, schema)
        )

    def scan_buckets(self, folders: PartitionsByFolder) -> DataFrame:
        """Read all partitions as buckets, so operations keyed on ``spread_by`` avoid a shuffle."""
        if not folders or self.partitions == 1:
            return self.scan(folders)
        globs = [
            f"{name}/{_PARTITION_COLUMN}={{{','.join(map(str, folders[name]))}}}"
            for name in folders
        ]
        with self._in_catalog(f"{self._escaped}/{{{','.join(globs)}}}") as name:
            return self.root.spark.table(name)

    def worthwhile_buckets(self, folders: PartitionsByFolder) -> DataFrame | None:
        """Read the given partitions as buckets, or return None if too few, too small or skewed."""
        num_selected = sum(map(len, folders.values()))
        if (
            self.partitions == 1
            or num_selected * _WORTH_BUCKETS_ONE_IN < self.partitions
        ):
            return None
        df = self.scan_buckets(folders)
        return None if scanned_bytes(df) < _WORTH_BUCKETS_BYTES or is_skewed(df) else df

    def without(self, bucketed_df: DataFrame, keys_df: DataFrame) -> DataFrame:
        """Drop the rows that match a row of ``keys_df``, preserving the bucketing of the rest.

        ``keys_df`` must include ``spread_by``. An anti join would shuffle both sides on all join
        keys, whereas a window only needs to shuffle the keys into the existing buckets.
        """
        bucket_column = self.table.spread_by
        partitioning = (self.partitions, "_spread")
        # Spark only recognizes the union inputs as co-partitioned if the column is renamed.
        bucketed_df, keys_df = (
            df.withColumnRenamed(bucket_column, "_spread")
            for df in (bucketed_df, keys_df)
        )
        combined_df = union_by_name(
            bucketed_df,
            keys_df.repartition(*partitioning).withColumn("_gone", F.lit(True)),
        )
        is_deleted = F.max("_gone").over(Window.partitionBy(*keys_df.columns))
        # Spark then optimizes away this repartition, which is for sessions without bucketed reads.
        remaining_df = (
            combined_df.repartition(*partitioning)
            .withColumn("_gone", is_deleted)
            .where(F.col("_gone").isNull())
        )
        return remaining_df.drop("_gone").withColumnRenamed("_spread", bucket_column)

    @cached_property
    def _escaped(self) -> str:
        """The root path with glob characters escaped, since Spark readers treat paths as globs."""
        return re.sub(r"([][{}*?\\])", r"\\\1", self.root.qualified)

    def _dealt(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` to co-locate the rows of each table partition."""
        if scanned_bytes(df) > _PARTITION_BYTES:
            # Unlike a repartition, this lets Spark split a hot key's partition into several files.
            return df.hint("rebalance", self.partitions, self.table.spread_by)
        # Opening small files costs more than writing them, so parallelize across the cores.
        num_tasks = min(
            self.partitions, 1 << get_parallelism(df.sparkSession).bit_length() - 1
        )
        return (
            df.repartition(num_tasks, self.table.spread_by)
            if num_tasks > 1
            else df.coalesce(1)
        )

    def _insert(self, df: DataFrame, folder: str, *extra_options: str) -> list[int]:
        options = ", ".join([self._parquet_options(), *extra_options])
        storage_clause = f"OPTIONS ({options}) PARTITIONED BY ({_PARTITION_COLUMN} INT)"
        partition_id = compute_partition_id(self.table.spread_by, self.partitions)
        with self._in_catalog((self.root / folder).qualified, storage_clause) as name:
            df.withColumn(_PARTITION_COLUMN, partition_id).write.insertInto(name)
            partition_specs = self.root.spark.sql(f"SHOW PARTITIONS {name}").collect()
        return sorted(
            int(spec.removeprefix(f"{_PARTITION_COLUMN}="))
            for (spec,) in partition_specs
        )

    @contextmanager
    def _in_catalog(self, path: str, storage_clause: str = "") -> Iterator[str]:
        """Register an external table and drop it on exit, which leaves its files intact."""
        table = self.table
        name = f"orderloom_{uuid.uuid4().hex}"
        escaped_path = re.sub(r"(['\\])", r"\\\1", path)
        self.root.spark.sql(
            f"CREATE TABLE {name} ({table.schema.toNullable().toDDL()}) USING parquet {storage_clause} "
            f"CLUSTERED BY ({table.spread_by}) SORTED BY ({table.sort_by or table.spread_by}) "
            f"INTO {self.partitions} BUCKETS LOCATION '{escaped_path}'"
        )
        try:
            yield name
        finally:
            self.root.spark.sql(f"DROP TABLE {name}")

    def _parquet_options(self) -> str:
        options = {
            "compression": "zstd",
            "block.row.count.limit": _GROUP_ROWS,
            "bloom.filter.adaptive.enabled": "true",
            "bloom.filter.max.bytes": _BLOOM_BYTES,
        }
        for column in self.table.looked_up_by:
            options[f"bloom.filter.enabled#{column}"] = "true"
            options[f"bloom.filter.candidates.number#{column}"] = _BLOOM_SIZES
            options[f"bloom.filter.fpp#{column}"] = _BLOOM_FILTER_FPP
        for column in self.table.plain:
            options[f"enable.dictionary#{column}"] = "false"
        return ", ".join(
            f"'parquet.{option}' '{value}'" for option, value in options.items()
        )
