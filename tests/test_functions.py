"""Tests for conversions, string predicates and time arithmetic. Malformed values are synthetic."""

from datetime import date, datetime, timedelta, timezone
from uuid import UUID

import pytest
from pyspark.sql import functions as F

from orderloom.functions.convert import csv_date, parse_iso_date, to_int
from orderloom.functions.free_form_dates import free_form_date
from orderloom.functions.ids import deterministic_uuid
from orderloom.functions.text import (
    normalize_for_collation,
    has_text,
    exceeds_max_length,
)
from orderloom.functions.times import (
    micros_between,
    timestamp_literal,
    time_bucket,
    to_utc_ntz,
)
from tests.helpers import create_df, collect_tuples

MARCH_4 = date(2025, 3, 4)


@pytest.fixture
def check(spark):
    def assert_results(expr, expected: dict) -> None:
        input_df = create_df(spark, [(text,) for text in expected], "sku string")
        assert dict(collect_tuples(input_df.withColumn("result", expr))) == expected

    return assert_results


def test_to_int_parses_only_valid_32_bit_integers(check):
    valid = {
        "+5": 5,
        "007": 7,
        "-0": 0,
        "2147483647": 2**31 - 1,
        "-2147483648": -(2**31),
    }
    invalid = [
        "3.0",
        "2e2",
        "2147483648",
        " 7",
        "7\n",
        "1 200",
        "٣",
        "+",
        "",
        "0x1F",
        None,
    ]
    check(to_int(F.col("sku")), valid | {"0" * 30 + "1": 1} | dict.fromkeys(invalid))


def test_csv_date_parses_only_supported_formats(check):
    valid = [
        "2025-03-04",
        "2025-03-04T23:59:59",
        "2025-03-04 00:00:00",
        "3/4/2025",
        "2025/03/4",
    ]
    invalid = [
        "2025-3-4",
        "2025",
        "2025-02-29",
        "13/1/2025",
        "3/4/25",
        "0000-01-01",
        "20250304",
    ]
    invalid += [
        "2025-03-04T24:00:00",
        "2025-03-04 junk",
        "2025-03-04T10:00",
        "2025-03-04\n",
        None,
    ]
    boundary = {
        "1582-10-10": date(1582, 10, 10),
        "0001-01-01": date.min,
        "12/31/9999": date.max,
    }
    check(
        csv_date(F.col("sku")),
        dict.fromkeys(valid, MARCH_4) | dict.fromkeys(invalid) | boundary,
    )


def test_json_dates_are_iso_only(check):
    expected = {
        "2025-03-04T01:02:03": MARCH_4,
        "2025-03-04 01:02:03": None,
        "3/4/2025": None,
    }
    check(parse_iso_date(F.col("sku")), expected)


def test_free_form_date_parses_common_formats(check):
    inputs = [
        "2025-3-4",
        "2025.03.04",
        "03-04-2025",
        "3/4/25",
        "3.4.25",
        "4 March 2025",
    ]
    inputs += ["04-MAR-25", "4mar2025", "March 4, 2025", "Mar. 4, 25", "2025 Mar 4"]
    inputs += [
        "Tuesday, 04 March 2025",
        "Tue, 04 Mar 2025 23:59:59 GMT",
        " 3/4/2025\t7:05 PM ",
    ]
    inputs += ["2025-03-04T10:15", "2025-03-04T10:15:30.1234567Z", "March 4 2025 12am"]
    check(free_form_date(F.col("sku")), dict.fromkeys(inputs, MARCH_4))


def test_free_form_date_handles_two_digit_years_missing_days_and_utc_offsets(check):
    expected = {
        "1/1/49": date(2049, 1, 1),
        "1/1/50": date(1950, 1, 1),
        "1/1/00": date(2000, 1, 1),
        "March 2025": date(2025, 3, 1),
        "2025-03": date(2025, 3, 1),
        "2025-03-05T01:59:00+02:00": MARCH_4,
        "2025-03-04T02:00:00+02:00": MARCH_4,
        "2025-03-03 11:30 pm -0030": MARCH_4,
        "2025-03-05 12:10 AM GMT+1": MARCH_4,
    }
    check(free_form_date(F.col("sku")), expected)


def test_free_form_date_parses_spreadsheet_database_and_email_formats(check):
    inputs = ["04-MAR-25", "03-04-2025", "2025.03.04", "2025-3-4 14:32", "4 march 25"]
    inputs += [
        "Mar  4 2025  9:37AM",
        "Mar  4 2025 12:54AM",
        "Tuesday, March 4, 2025 4:18 PM",
    ]
    inputs += ["Tue, 04 Mar 2025 09:20:46 GMT", "Wed, 05 Mar 2025 12:16:50 +1300"]
    inputs += ["2025-03-04T11:14:59.0711581Z", "2025-03-05T01:59:59.9999999+02:00"]
    inputs += ["3/3/2025 11:18:16 PM -03:30", "2025/3/4 10:18:53", " 4 Mar 2025 "]
    check(free_form_date(F.col("sku")), dict.fromkeys(inputs, MARCH_4))


def test_free_form_date_returns_null_for_ambiguous_or_invalid_input(check):
    invalid = [
        "31/07/2025",
        "March 4",
        "2025",
        "20250304",
        "TBA",
        "30 Feb 2025",
        "4 Marsh 2025",
    ]
    invalid += [
        "Monday, 04 March 2025",
        "3/4/2025 25:00",
        "3/4/2025 13:00 PM",
        "0000-01-01",
    ]
    check(free_form_date(F.col("sku")), dict.fromkeys([*invalid, "a;b", "", None]))


def test_has_text_is_false_for_null_and_blank_strings(check):
    blanks = dict.fromkeys([None, "", " \t\r\n", "\u00a0", "\u0085\u2028\u3000"], False)
    check(has_text("sku"), blanks | dict.fromkeys([" x", "\u200b", "\x1f"], True))


def test_max_length_counts_code_points(check):
    check(
        exceeds_max_length("sku"), {"😀" * 64: False, "x" * 64 + " ": True, None: False}
    )


def test_collation_normalization_preserves_leading_spaces_and_accents(check):
    check(
        normalize_for_collation("sku"),
        {" ÉI  ": " éi", "A\t": "a\t", "ΟΔΟΣ": "οδος", "İ": "i\u0307"},
    )


def test_deterministic_uuids_are_valid_and_unique_per_key(spark):
    pairs = [("a", "bc"), ("ab", "c"), ("abc", None), (None, "abc")]
    keys = create_df(spark, pairs, "x string, y string")
    ids = [
        value for (value,) in collect_tuples(keys.select(deterministic_uuid("x", "y")))
    ]
    assert len(set(ids)) == 4
    assert all(str(UUID(value)) == value and UUID(value).version == 8 for value in ids)


def test_time_functions_ignore_session_time_zone(strained):
    new_york_dst_gap = datetime(2025, 3, 9, 2, 30)
    tz_aware = datetime(2025, 3, 9, 4, 30, tzinfo=timezone(timedelta(hours=2)))
    df = strained.range(1).withColumn("time", timestamp_literal(tz_aware))
    result = df.select(
        "time",
        to_utc_ntz(F.lit(tz_aware)),
        micros_between(timestamp_literal(date(2025, 3, 9)), F.col("time")),
        time_bucket("time", 3600) % 24,
    )
    assert collect_tuples(result) == [
        (new_york_dst_gap, new_york_dst_gap, 9_000_000_000, 2)
    ]
