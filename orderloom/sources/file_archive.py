"""A drop folder archived as a table with ``file_path``, ``arrived_at`` and ``file_text``."""

from __future__ import annotations

import posixpath
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.locations import Location
from orderloom.operators.frames import estimate_task_count
from orderloom.sources.csv_records import repartition_records, split_into_records
from orderloom.sources.entries import is_order_file


@dataclass(frozen=True)
class FileArchive:
    """Reads archived files the same way as ``DropFolder``, or restores them to a folder."""

    table: DataFrame

    def only(self, file_path: str) -> FileArchive:
        """Filter the archive to a single file."""
        return FileArchive(self.table.where(F.col("file_path") == file_path))

    def texts(self) -> DataFrame:
        """Return the importable files with their text."""
        return self.table.select(
            F.col("file_path").alias("file_name"),
            F.octet_length("file_text").cast("long").alias("size_bytes"),
            "arrived_at",
            "file_text",
        ).where(is_order_file(F.col("file_name"), F.col("size_bytes")))

    def arrival_log(self) -> DataFrame:
        """Return each file's original arrival time, which restored files do not preserve."""
        return self.table.select(F.col("file_path").alias("file_name"), "arrived_at")

    def records(self) -> DataFrame:
        """Return the importable files' CSV records. Each file is loaded whole, however large."""
        return repartition_records(
            split_into_records(self.texts()), estimate_task_count(self.table)
        )

    def restore(self, folder: str) -> str:
        """Write every archived file under ``folder`` as UTF-8, and return ``folder``."""
        return restore_files(self.table, "file_text", folder)


def restore_files(table: DataFrame, content_column: str, folder: str) -> str:
    """Write ``content_column`` to each ``file_path`` under ``folder``, from the executors.

    Each file is written to a temporary path and then renamed, so watchers never see a partial file.
    """
    target = Location(table.sparkSession, folder)
    target.make_folder()
    uri = target.arrow_uri

    def write_files(batches):
        from pyarrow.fs import FileSystem

        file_system, root = FileSystem.from_uri(uri)
        for batch in batches:
            for name, content in zip(
                batch["file_path"].to_pylist(), batch[content_column]
            ):
                if name.startswith("/") or ".." in name.split("/"):
                    raise ValueError(f"Archived path leaves the folder: {name!r}")
                path = posixpath.join(root, name)
                temp_path = posixpath.join(root, f"{uuid.uuid4().hex}.partial")
                with file_system.open_output_stream(temp_path) as stream:
                    stream.write(content.as_buffer())
                if "/" in name:
                    file_system.create_dir(posixpath.dirname(path))
                file_system.move(temp_path, path)
        return iter(())

    files = table.select("file_path", content_column)
    files.mapInArrow(write_files, "written long").write.format("noop").mode(
        "append"
    ).save()
    return folder
