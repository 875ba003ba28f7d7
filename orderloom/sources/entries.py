"""Which files of a folder are order files, and reading their directory entries within a task."""

from __future__ import annotations

import os
import posixpath
import re
from collections.abc import Iterator
from contextlib import suppress
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, LocalFileSystem
from pyspark.sql import Column
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderloom.schemas import LONG, TEXT, TIME, optional

FILE_ENTRY_SCHEMA = StructType(
    [
        optional("file_name", TEXT),
        optional("size_bytes", LONG),
        optional("modified_at", TIME),
    ]
)

_CSV_NAME_PATTERN = r"[^/]*\.[cC][sS][vV]"
_ENTRIES_PER_BATCH = 10_000


def is_order_file(name: Column, size: Column) -> Column:
    """An import takes the non-empty ``.csv`` files, in any letter case, but no subfolders."""
    return name.rlike(rf"\A{_CSV_NAME_PATTERN}\z") & (size > 0)


def list_entries(uri: str, only: str | None = None) -> Iterator[pa.RecordBatch]:
    """``ENTRIES`` for the order files of a folder, or for ``only`` the file of that name."""
    files, root = FileSystem.from_uri(uri)
    if only:
        found = [files.get_file_info(posixpath.join(root, only))]
    elif isinstance(files, LocalFileSystem):
        found = map(files.get_file_info, _iter_mounted_paths(root))
    else:
        found = files.get_file_info(FileSelector(root, allow_not_found=True))
    entries = (
        (entry.base_name, entry.size, entry.mtime_ns // 1000)
        for entry in found
        if entry.is_file
        and entry.size
        and (only or re.fullmatch(_CSV_NAME_PATTERN, entry.base_name))
    )
    while some := list(islice(entries, _ENTRIES_PER_BATCH)):
        yield pa.record_batch(
            list(zip(*some)), schema=to_arrow_schema(FILE_ENTRY_SCHEMA)
        )


def _iter_mounted_paths(folder: str) -> Iterator[str]:
    """PyArrow returns a listing whole. That of a mounted folder can be had entry by entry."""
    with suppress(FileNotFoundError), os.scandir(folder) as entries:
        yield from (entry.path for entry in entries)
