"""Deterministic ids and fingerprints, derived from values to stay stable across task retries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def digest(*columns: Column | str) -> Column:
    """Return the SHA-256 hex digest of the values. Nulls and column boundaries affect the hash."""
    return F.sha2(F.to_json(F.array(*map(_cast_to_string, columns))), 256)


def deterministic_uuid(*columns: Column | str) -> Column:
    """Return a lowercase version 8 (custom) UUID derived only from the column values."""
    return F.regexp_replace(
        digest(*columns), r"^(.{8})(.{4})(.{3})(.{3})(.{12}).*", "$1-$2-8$3-8$4-$5"
    )


def _cast_to_string(column: Column | str) -> Column:
    return (F.col(column) if isinstance(column, str) else column).cast("string")
