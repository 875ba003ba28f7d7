"""Streaming source for order files that land in a folder.

Spark's file source ignores names that start with ``_`` or ``.``, relies on modification times,
which senders can set, and tracks every file name. This source stores no names. It hashes the file
names into a fixed number of buckets and uses the sum of the hashes in each bucket as its offset.
The offset changes exactly when the listing does, and a task detects new files by comparing these
checksums.

If a bucket has gained one file, the checksum delta equals that file's hash and only that file is
emitted. Any other changed bucket is emitted in full. Delivery is therefore at-least-once: no file
is missed, but the sink must deduplicate files that it has already processed.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from orderloom.locations import Location
from orderloom.sources.entries import FILE_ENTRY_SCHEMA, list_entries

NUM_HASH_BUCKETS = 512

Offset = dict[str, str]

# Pickle by value: the process that computes offsets cannot import packages shipped with the job.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(sys.modules[list_entries.__module__])


def stream_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Stream a ``FILE_ENTRY_SCHEMA`` row for each order file in ``folder``, at least once."""
    # Spark looks up the source name in the active session and rejects it if another session has it.
    spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
    spark.dataSource.register(FolderSource)
    reader = spark.readStream.format(FolderSource.name())
    return reader.option("uri", Location(spark, folder).arrow_uri).load()


class FolderSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "order_files"

    def schema(self) -> StructType:
        return FILE_ENTRY_SCHEMA

    def streamReader(self, schema: StructType) -> FolderReader:
        return FolderReader(self.options["uri"])


class FolderReader(DataSourceStreamReader):
    def __init__(self, uri: str):
        self.uri = uri

    def initialOffset(self) -> Offset:
        return _encode_offset(np.zeros(NUM_HASH_BUCKETS, "<u8"))

    def latestOffset(self) -> Offset:
        checksums = np.zeros(NUM_HASH_BUCKETS, "<u8")
        for entries in list_entries(self.uri):
            _update_checksums(checksums, _hash_file_names(entries))
        return _encode_offset(checksums)

    def partitions(self, start: Offset, end: Offset) -> Sequence[InputPartition]:
        return [InputPartition(start)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        """Emit all changes from the start offset until now, so no file arrives out of order."""
        hashed_batches = [
            (entries, _hash_file_names(entries)) for entries in list_entries(self.uri)
        ]
        deltas = -np.frombuffer(bytes.fromhex(partition.value["sums"]), "<u8")
        for _, hashes in hashed_batches:
            _update_checksums(deltas, hashes)
        needs_replay = deltas != 0
        for _, hashes in hashed_batches:
            needs_replay[
                hashes[hashes == deltas[hashes % NUM_HASH_BUCKETS]] % NUM_HASH_BUCKETS
            ] = False
        for entries, hashes in hashed_batches:
            bucket_ids = hashes % NUM_HASH_BUCKETS
            yield entries.filter(
                (hashes == deltas[bucket_ids]) | needs_replay[bucket_ids]
            )


def _hash_file_names(entries: pa.RecordBatch) -> np.ndarray:
    names = entries["file_name"].cast(pa.binary()).to_pylist()
    return np.frombuffer(
        b"".join(blake2b(name, digest_size=8).digest() for name in names), "<u8"
    )


def _update_checksums(checksums: np.ndarray, hashes: np.ndarray) -> None:
    np.add.at(checksums, hashes % NUM_HASH_BUCKETS, hashes)


def _encode_offset(checksums: np.ndarray) -> Offset:
    return {"sums": checksums.tobytes().hex()}
