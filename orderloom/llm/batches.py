"""Utilities for running NumPy code over size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderloom.shipping import ship_package

Columns = Mapping[str, Any]
Batches = Iterator[pa.RecordBatch]
Sliceable = TypeVar("Sliceable", pa.RecordBatch, pa.Array)

# Small enough that the arrays derived from a batch fit in the CPU cache.
BATCH_BYTES = 512 * 1024
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(column: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD, as all operators expect."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and sanitized ``text`` to avoid collisions with internal columns."""
    return docs.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )


def map_batches(
    rows: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each Arrow batch of ``rows`` to produce the columns in ``schema``."""
    return map_stream(rows, partial(map, func), schema)


def map_stream(
    rows: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Like ``map_batches``, but pass an iterator so ``func`` can keep state within a partition."""
    ship_package(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches):
        for columns in func(chunk for batch in batches for chunk in split_batch(batch)):
            yield pa.RecordBatch.from_pydict(columns, schema=arrow_schema)
        release_memory()

    return rows.mapInArrow(process_partition, schema)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of the Arrow batches sent to Python, unless the session already sets a limit.

    An executor holds several copies of each batch, off-heap and in the Python worker, so the 64 MB
    default uses far more memory than the processing itself. Oversized rows are still sent whole.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, 4 * BATCH_BYTES)


def split_batch(batch: Sliceable, max_bytes: int = BATCH_BYTES) -> Iterator[Sliceable]:
    """Yield non-empty slices of at most ``max_bytes``. An oversized row gets its own slice."""
    if len(batch) > 1 and batch.nbytes > max_bytes:
        yield from split_batch(batch.slice(0, len(batch) // 2), max_bytes)
        yield from split_batch(batch.slice(len(batch) // 2), max_bytes)
    elif len(batch):
        yield batch


def release_memory() -> None:
    """Release unused memory to the OS so reused workers don't stay at their peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_rows(batches: Batches) -> Iterator[dict[str, Any]]:
    """Iterate over the rows in ``batches`` as dicts."""
    return (row for batch in batches for row in batch.to_pylist())


def as_columns(rows: list[Mapping[str, Any]]) -> Columns:
    """Transpose a non-empty list of rows into a mapping of column names to values."""
    return {name: [row[name] for row in rows] for name in rows[0]}


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated string bytes and each string's offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray | pa.Buffer, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of ``get_bytes_and_offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def find_segment_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the segment, delimited by ``offsets``, that contains each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def index_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of all ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate values. This is several times faster here than NumPy's hashing."""
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]
