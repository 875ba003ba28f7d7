"""String validation and normalization for codes and ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.schemas import MAX_LENGTHS


def has_text(column: str) -> Column:
    """Check that the value is not null, empty or only Unicode whitespace. Never returns null."""
    return F.coalesce(F.col(column).rlike(r"\P{IsWhite_Space}"), F.lit(False))


def exceeds_max_length(column: str) -> Column:
    """Check whether the length in code points exceeds the store's limit; false for null."""
    return F.coalesce(F.length(column) > MAX_LENGTHS[column], F.lit(False))


def normalize_for_collation(column: str) -> Column:
    """Lowercase and strip trailing spaces to match a case-insensitive database collation."""
    trimmed = F.rtrim(column)
    # The UNICODE collation makes ``lower`` independent of the JVM locale.
    return F.collate(F.lower(F.collate(trimmed, "UNICODE")), "UTF8_BINARY").cast(
        "string"
    )
