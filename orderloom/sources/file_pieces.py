"""Read order files of any size and encoding as *chunks*: complete records prefixed by the header.

A file that fits in one split is a single chunk. Larger files must be split at record boundaries,
but whether a line break ends a record depends on the preceding quotes. Each split is therefore
scanned independently, once per possible initial parser state. Chaining these state transitions
gives the chunk boundaries and record numbers. Every chunk then goes through the same parser, so
chunking never changes a row.
"""

from __future__ import annotations

import codecs
import posixpath
import re
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.operators.frames import union_by_name
from orderloom.schemas import TEXT, optional
from orderloom.scratch import materialize
from orderloom.shipping import ship_package
from orderloom.sources.csv_records import (
    CELL_PATTERN,
    OPEN_QUOTED_FIELD_PATTERN,
    split_into_records,
)

# Only an unclosed quote produces a record this long. A task could not hold much more in memory.
MAX_CHUNK_BYTES = 512 * 1024 * 1024

# Byte-order marks in detection order, each with its encoding and code unit dtype.
_BOM_ENCODINGS = (
    (codecs.BOM_UTF32_LE, "UTF-32LE", "<u4"),
    (codecs.BOM_UTF32_BE, "UTF-32BE", ">u4"),
    (codecs.BOM_UTF16_LE, "UTF-16LE", "<u2"),
    (codecs.BOM_UTF16_BE, "UTF-16BE", ">u2"),
    (codecs.BOM_UTF8, "UTF-8", "u1"),
    (b"", "UTF-8", "u1"),
)

# The shortest prefix that produces each parser state: at the start of a field, in unquoted text,
# inside quotes, and just after a quote that either closes them or starts an escaped quote.
_STATE_PREFIXES = (b"", b"x", b'"', b'""')
_LAST_CELL_PATTERNS = {
    0: " *+",
    2: OPEN_QUOTED_FIELD_PATTERN,
    3: f'{OPEN_QUOTED_FIELD_PATTERN}"',
    1: CELL_PATTERN,
}
_END_STATE_PATTERNS = {
    s: re.compile(f"(?:{CELL_PATTERN},)*+{cell}".encode())
    for s, cell in _LAST_CELL_PATTERNS.items()
}
_COMPLETE_RECORD_PATTERN = re.compile(
    rf'[^"\n]*+\n|{CELL_PATTERN}(?:,{CELL_PATTERN})*+\r?\n'.encode()
)

_BATCH_BYTES = 4 * 1024 * 1024
_CHUNK_POSITION_COLUMNS = ["header_end", "start", "end", "rows_before"]


def split_into_chunks(
    files: DataFrame, uri: str, split_bytes: int, num_partitions: int
) -> DataFrame:
    """Expand ``files`` to one row per chunk, adding the chunk position columns."""
    ship_package(files.sparkSession)
    split_bytes += -split_bytes % 4
    is_large = F.col("size_bytes") > split_bytes
    start_offsets = F.explode(
        F.sequence(F.lit(0), F.col("size_bytes") - 1, F.lit(split_bytes))
    )
    large_files = files.where(is_large).select("file_name", "size_bytes").distinct()
    splits = large_files.withColumn("start", start_offsets)
    scanned_splits = splits.repartition(num_partitions).mapInArrow(
        partial(_scan_splits, uri, split_bytes),
        "file_name string, size_bytes long, start long, outcomes array<array<long>>",
    )
    schema = "file_name string, " + ", ".join(
        f"{name} long" for name in _CHUNK_POSITION_COLUMNS
    )
    chunk_positions = scanned_splits.groupBy("file_name").applyInArrow(
        _resolve_chunk_boundaries, schema
    )
    return union_by_name(
        as_single_chunks(files.where(~is_large)),
        files.join(materialize(chunk_positions), "file_name"),
    )


def as_single_chunks(files: DataFrame) -> DataFrame:
    """Treat each file as one chunk, as ``split_into_chunks`` does for files that fit one split."""
    zero = F.lit(0).cast("long")
    return files.withColumns(
        dict.fromkeys(_CHUNK_POSITION_COLUMNS, zero) | {"end": F.col("size_bytes")}
    )


def read_chunk_records(chunks: DataFrame, uri: str) -> DataFrame:
    """Read the chunks' records with their file's ``encoding``. Undecodable bytes become U+FFFD."""
    ship_package(chunks.sparkSession)
    schema = StructType(
        [*chunks.schema, optional("encoding", TEXT), optional("file_text", TEXT)]
    )
    records = split_into_records(chunks.mapInArrow(partial(_read_chunks, uri), schema))
    is_repeated_header = (F.col("row_pos") == 0) & (F.col("start") > 0)
    row_pos = (F.col("rows_before") + F.col("row_pos")).cast("int")
    return (
        records.where(~is_repeated_header)
        .withColumn("row_pos", row_pos)
        .drop(*_CHUNK_POSITION_COLUMNS)
    )


def _read_chunks(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = FileSystem.from_uri(uri)
    for batch in batches:
        encodings, texts, buffered_bytes = [], [], 0
        for chunks_read, chunk in enumerate(
            batch.select(["file_name", *_CHUNK_POSITION_COLUMNS]).to_pylist(), 1
        ):
            name, header_end, start, end, _ = chunk.values()
            with file_system.open_input_file(posixpath.join(root, name)) as file:
                header = file.read_at(header_end, 0) if start else b""
                content = header + file.read_at(end - start, start)
            encodings.append(_detect_encoding(content)[1])
            texts.append(content.decode(encodings[-1], "replace"))
            buffered_bytes += len(content)
            if buffered_bytes >= _BATCH_BYTES or chunks_read == len(batch):
                rows = batch[chunks_read - len(texts) : chunks_read].append_column(
                    "encoding", encodings
                )
                yield rows.append_column("file_text", texts)
                encodings, texts, buffered_bytes = [], [], 0


def _detect_encoding(content: bytes) -> tuple[bytes, str, str]:
    return next(entry for entry in _BOM_ENCODINGS if content.startswith(entry[0]))


def _scan_splits(
    uri: str, split_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = FileSystem.from_uri(uri)
    for batch in batches:
        transitions = []
        for split in batch.to_pylist():
            with file_system.open_input_file(
                posixpath.join(root, split["file_name"])
            ) as file:
                bom, _, unit_dtype = _detect_encoding(file.read_at(4, 0))
                start = max(split["start"], len(bom))
                content = file.read_at(split["start"] + split_bytes - start, start)
            unit_bytes = np.dtype(unit_dtype).itemsize
            # One byte per code unit is enough to detect quotes, commas and line breaks.
            code_units = np.frombuffer(content, unit_dtype, len(content) // unit_bytes)
            transitions.append(
                _compute_state_transitions(
                    np.minimum(code_units, 255).astype("u1").tobytes(),
                    start,
                    unit_bytes,
                )
            )
        yield batch.append_column(
            "outcomes", pa.array(transitions, pa.list_(pa.list_(pa.int64())))
        )


def _compute_state_transitions(
    text: bytes, start: int, unit_bytes: int
) -> list[list[int]]:
    """Scan a split once for each initial parser state.

    Each result holds the final state, the number of records that end in the split, and the byte
    offsets at which the first and last of them end.
    """

    def get_end_state(partial_record: bytes) -> int:
        return next(
            state
            for state, pattern in _END_STATE_PATTERNS.items()
            if pattern.fullmatch(partial_record)
        )

    @cache
    def scan_from(first_end: int) -> list[int]:
        record_count, end = 1, first_end
        while record_match := _COMPLETE_RECORD_PATTERN.match(text, end):
            record_count = record_count + 1
            end = record_match.end()
        return [
            get_end_state(text[end:]),
            record_count,
            start + first_end * unit_bytes,
            start + end * unit_bytes,
        ]

    return [
        (
            scan_from(first_match.end() - len(prefix))
            if (first_match := _COMPLETE_RECORD_PATTERN.match(prefix + text))
            else [get_end_state(prefix + text), 0, 0, 0]
        )
        for prefix in _STATE_PREFIXES
    ]


def _resolve_chunk_boundaries(splits: pa.Table) -> pa.Table:
    """Compute one file's chunk positions by chaining the state transitions of its splits."""
    name = splits["file_name"][0].as_py()
    size = splits["size_bytes"][0].as_py()
    state, header_end, record_count, rows_before_by_offset = 0, 0, 0, {0: 0}
    for transitions in splits.sort_by("start")["outcomes"].to_pylist():
        state, split_record_count, first_end, last_end = transitions[state]
        if split_record_count:
            header_end, record_count = (
                header_end or first_end,
                record_count + split_record_count,
            )
            rows_before_by_offset[last_end] = record_count - 1
    rows_before_by_offset.pop(size, None)
    boundaries = np.array([*rows_before_by_offset, size])
    if np.diff(boundaries).max() > MAX_CHUNK_BYTES:
        raise ValueError(f"{name} has a record too long to read. Is a quote left open?")
    constant_columns = [
        [value] * len(rows_before_by_offset) for value in (name, header_end)
    ]
    columns = [
        *constant_columns,
        boundaries[:-1],
        boundaries[1:],
        list(rows_before_by_offset.values()),
    ]
    return pa.table(columns, ["file_name", *_CHUNK_POSITION_COLUMNS])
