"""Strict string parsers that return null for invalid input.

A plain cast is too lenient for feed data: it accepts ``2024`` and ``2024-08-01 junk`` as dates and
`` 7 `` as a number. The format is therefore validated first, and the cast only checks the range.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_YEAR = r"(?!0000)\d{4}"
_ISO_DATE = rf"{_YEAR}-\d\d-\d\d"
_TIME_OF_DAY = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_MONTH_FIRST = rf"\A(\d\d?)/(\d\d?)/({_YEAR})\z"
_YEAR_FIRST = rf"\A{_YEAR}/\d\d?/\d\d?\z"


def to_int(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 32-bit integer."""
    return F.when(text.rlike(r"\A[+-]?\d+\z"), text.try_cast("int"))


def parse_iso_date(text: Column, time_separators: str = "T") -> Column:
    """Parse ``yyyy-MM-dd``, discarding an optional trailing separator and ``HH:mm:ss``."""
    pattern = rf"\A{_ISO_DATE}(?:[{time_separators}]{_TIME_OF_DAY})?\z"
    return F.when(text.rlike(pattern), F.substring(text, 1, 10).try_cast("date"))


def csv_date(text: Column) -> Column:
    """Parse an order file date: ISO with an optional time, ``M/d/yyyy`` or ``yyyy/M/d``."""
    normalized = F.when(
        text.rlike(_MONTH_FIRST), F.regexp_replace(text, _MONTH_FIRST, "$3-$1-$2")
    ).when(text.rlike(_YEAR_FIRST), F.translate(text, "/", "-"))
    return F.coalesce(parse_iso_date(text, "T "), normalized.try_cast("date"))
