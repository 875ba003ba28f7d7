"""Discovery of built-in jobs by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from orderloom.plans import (
    backlog,
    imports,
    patterns,
    quality,
    reads,
    rules,
    scans,
    streams,
    upkeep,
)

Job = Callable[[SparkSession, str], DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return every public function defined in the job modules, keyed by name."""
    return {
        name: member
        for module in (
            imports,
            upkeep,
            scans,
            rules,
            backlog,
            reads,
            quality,
            streams,
            patterns,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
