"""Make this package importable in the executors' Python workers."""

from __future__ import annotations

import io
import threading
import uuid
import zipfile
from collections.abc import Iterator
from importlib.resources import files
from importlib.resources.abc import Traversable

from pyspark.sql import SparkSession

from orderloom.scratch import get_shared_folder

_shipped_app_ids: set[str] = set()
_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Distribute the package's code to all current and future executors, once per application."""
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped_app_ids:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for name, module in _iter_modules(files(__package__), __package__):
                archive.writestr(name, module.read_bytes())
        target = get_shared_folder(spark) / f"orderloom-code-{uuid.uuid4().hex}.zip"
        target.write_bytes(zip_buffer.getvalue())
        sc.addPyFile(target.qualified)
        _shipped_app_ids.add(sc.applicationId)


def _iter_modules(folder: Traversable, path: str) -> Iterator[tuple[str, Traversable]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_modules(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry
