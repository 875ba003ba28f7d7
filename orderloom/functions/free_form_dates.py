"""Lenient parsing of hand-entered and legacy dates from sources with no fixed format.

Parsing is locale-independent: month and day names are English, and the month precedes the day
unless a four-digit year comes first. ``13/01/2025`` is therefore rejected rather than guessed.
Dates without a year are also rejected, because their value would depend on the import date.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions.convert import csv_date

MONTHS = (
    "january february march april may june july august september october november december"
).split()
WEEKDAYS = "monday tuesday wednesday thursday friday saturday sunday".split()

# Two-digit years resolve to the 100-year window ending in this year.
LAST_TWO_DIGIT_YEAR = 2049


def _build_name_pattern(names: list[str]) -> str:
    return "|".join(f"{name}|{name[:3]}" for name in names)


# Matches a date with an optional weekday, time and zone. Capture group indices are defined below.
_DATETIME_PATTERN = (
    rf"\A(?:({_build_name_pattern(WEEKDAYS)})[.,]* )?"
    r"([-a-z0-9/., ]+?)"
    r"(?:(?:t|,? )(\d\d?)(?=:| ?[ap]m)(?::([0-5]?\d)(?::[0-5]?\d(?:[.,]\d+)?)?)? ?([ap]m)?"
    r"(?: ?(?:gmt)?([+-])(0?\d|1[0-4])(?::?([0-5]\d))?)?)?"
    r"(?: ?(?:z|gmt))?\z"
)
_WEEKDAY, _DATE, _HOUR, _MINUTE, _HALF_DAY, _ZONE_SIGN, _ZONE_HOURS, _ZONE_MINUTES = (
    range(8)
)

_SEPARATOR = r"(?: ?[-/.,] ?| |\., )"
_MONTH_NAME = f"({_build_name_pattern(MONTHS)})"
_ANY_YEAR = r"(\d{4}|\d\d)"

# (pattern, replacement) pairs that normalize a date to "year month day". The first match is used.
_DATE_FORMATS = (
    (rf"(\d{{4}}){_SEPARATOR}(\d\d?){_SEPARATOR}(\d\d?)", "$1 $2 $3"),
    (rf"(\d\d?){_SEPARATOR}(\d\d?){_SEPARATOR}{_ANY_YEAR}", "$3 $1 $2"),
    (rf"(\d{{4}}){_SEPARATOR}?{_MONTH_NAME}{_SEPARATOR}?(\d\d?)", "$1 $2 $3"),
    (rf"(\d\d?){_SEPARATOR}?{_MONTH_NAME}{_SEPARATOR}?{_ANY_YEAR}", "$3 $2 $1"),
    (rf"{_MONTH_NAME}{_SEPARATOR}?(\d\d?){_SEPARATOR}{_ANY_YEAR}", "$3 $1 $2"),
    (rf"(\d{{4}}){_SEPARATOR}(\d\d?|{_build_name_pattern(MONTHS)})", "$1 $2 1"),
    (rf"(\d\d?|{_build_name_pattern(MONTHS)}){_SEPARATOR}(\d{{4}})", "$2 $1 1"),
)


def free_form_date(text: Column) -> Column:
    """Parse ``text`` as a free-form date, returning null if it is invalid.

    Accepts month names, two-digit years, a leading weekday (which must match the date), a month
    without a day (defaults to the 1st), 12- and 24-hour times, and zone offsets. A time with an
    offset is converted to UTC before the date is extracted.
    """
    normalized = F.lower(F.trim(F.regexp_replace(text, r"\p{IsWhite_Space}+", " ")))
    groups = F.split(
        F.regexp_replace(normalized, _DATETIME_PATTERN, "$1;$2;$3;$4;$5;$6;$7;$8"), ";"
    )
    # Try the fixed formats first: they cover nearly all dates and are much cheaper to parse.
    return F.coalesce(
        csv_date(text),
        _evaluate_once(
            F.when(normalized.rlike(_DATETIME_PATTERN), groups), _to_utc_date
        ),
    )


def _to_utc_date(parts: Column) -> Column:
    def validate_and_convert(local_date: Column) -> Column:
        weekday_name = parts[_WEEKDAY]
        is_valid_weekday = (weekday_name == "") | (
            _place(weekday_name, WEEKDAYS) == F.weekday(local_date) + 1
        )
        return F.when(
            is_valid_weekday,
            F.date_add(local_date, F.floor(_to_utc_minutes(parts) / 1440).cast("int")),
        )

    return _evaluate_once(_parse_local_date(parts[_DATE]), validate_and_convert)


def _parse_local_date(text: Column) -> Column:
    candidates = [
        F.when(
            text.rlike(rf"\A{pattern}\z"),
            F.regexp_replace(text, rf"\A{pattern}\z", replacement),
        )
        for pattern, replacement in _DATE_FORMATS
    ]

    def build_date(fields: Column) -> Column:
        raw_year = fields[0].cast("int")
        expanded_year = LAST_TWO_DIGIT_YEAR - F.pmod(
            LAST_TWO_DIGIT_YEAR - raw_year, F.lit(100)
        )
        year = F.when(F.length(fields[0]) == 2, expanded_year).when(
            raw_year > 0, raw_year
        )
        month = F.coalesce(_place(fields[1], MONTHS), fields[1].try_cast("int"))
        return F.format_string("%04d-%d-%s", year, month, fields[2]).try_cast("date")

    return _evaluate_once(F.split(F.coalesce(*candidates), " "), build_date)


def _to_utc_minutes(parts: Column) -> Column:
    """Return the parsed time as minutes since UTC midnight of the input date; null if invalid."""

    def parse_int(group_index: int) -> Column:
        return F.concat(F.lit("0"), parts[group_index]).cast("int")

    am_pm = parts[_HALF_DAY]
    hour = F.when((am_pm == "") & (parse_int(_HOUR) < 24), parse_int(_HOUR)).when(
        parse_int(_HOUR) <= 12,
        parse_int(_HOUR) % 12 + F.when(am_pm == "pm", 12).otherwise(0),
    )
    offset = parse_int(_ZONE_HOURS) * 60 + parse_int(_ZONE_MINUTES)
    return (
        hour * 60
        + parse_int(_MINUTE)
        - F.when(parts[_ZONE_SIGN] == "-", -offset).otherwise(offset)
    )


def _place(name: Column, names: list[str]) -> Column:
    """Return the 1-based position of a full or three-letter name in ``names``; null if absent."""
    position = F.array_position(
        F.lit([full_name[:3] for full_name in names]), F.substring(name, 1, 3)
    )
    return F.when(position > 0, position.cast("int"))


def _evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``expr``, evaluating ``expr`` once even if it is referenced repeatedly."""
    return F.transform(F.array(expr), lambda x: func(x))[0]
