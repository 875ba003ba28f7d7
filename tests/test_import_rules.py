"""Tests for line validation, change detection and versioning rules."""

from datetime import date

import pytest

from orderloom import schemas
from orderloom.operators.backlog import Backlog
from orderloom.operators.changes import build_change_sets, detect_changes
from tests.helpers import NOON, dicts, create_df, line, payload_rows, collect_tuples

JULY_1 = date(2025, 7, 1)
JULY_2 = date(2025, 7, 2)


def get_validation_results(spark, *lines, shown=("line_no", "status"), **options):
    validated = Backlog(payload_rows(spark, list(lines)), **options).validated
    return collect_tuples(validated.orderBy("row_pos"), *shown)


@pytest.fixture
def writes(spark):
    """Return a function that previews change sets against order PO-1 (two lines, version 3)."""
    orders = create_df(spark, [("o", "PO-1", JULY_1, NOON, None)], schemas.ORDERS)
    stored_lines = [
        (f"l{n}", "o", "ACME", n, "BOLT", 3, 250, "ZAR", NOON, NOON) for n in (1, 2)
    ]
    versions = create_df(
        spark, [(f"v{n}", "o", n, NOON) for n in (3, 1)], schemas.VERSIONS
    )

    def preview_changes(*batches):
        backlog = Backlog(payload_rows(spark, *batches))
        changes = detect_changes(
            backlog, orders, create_df(spark, stored_lines, schemas.LINES)
        )
        change_sets = dicts(
            build_change_sets(backlog, changes, orders, versions).orderBy("batch_seq")
        )
        return [
            (
                s["version_number"],
                [(w["line_no"], w["change_type"]) for w in s["written_lines"]],
            )
            for s in change_sets
        ]

    return preview_changes


@pytest.mark.parametrize(
    ("changes", "status"),
    [
        ({"qty": 0}, "bad_qty"),
        ({"qty": None}, "bad_qty"),
        ({"unit_price_cents": 0}, "bad_price"),
        ({"unit_price_cents": None, "sku": ""}, "bad_price"),
        ({"sku": "\t"}, "missing_sku"),
        ({"currency": "USD"}, "bad_currency"),
        ({"currency": "zar"}, "bad_currency"),
        ({"currency": None}, "bad_currency"),
        ({"customer_code": ""}, "missing_customer"),
        ({"customer_code": " "}, "valid"),
        ({"order_external_id": "", "qty": 0}, "missing_external_id"),
        ({"order_date": None, "qty": 0}, "missing_order_date"),
        ({"line_no": -1, "sku": "x" * 65}, "valid"),
    ],
)
def test_first_failed_rule_determines_status(spark, changes, status):
    assert get_validation_results(spark, line(**changes), shown=["status"]) == [
        (status,)
    ]


def test_accepted_currency_is_configurable(spark):
    result = get_validation_results(
        spark, line(currency="EUR"), line(line_no=2), currency="EUR"
    )
    assert result == [(1, "valid"), (2, "bad_currency")]


def test_generated_line_numbers_take_precedence_over_explicit_ones(spark):
    result = get_validation_results(
        spark, *[line(line_no=number) for number in (2, None, 3, None, 0)]
    )
    assert result == [
        (2, "duplicate_line_no"),
        *[(number, "valid") for number in (1, 3, 2, 0)],
    ]


def test_rejected_row_still_reserves_its_line_number(spark):
    assert get_validation_results(spark, line(qty=0), line()) == [
        (1, "bad_qty"),
        (1, "duplicate_line_no"),
    ]


def test_uses_first_non_null_order_date_even_from_rejected_row(spark):
    lines = [
        line(order_date=None),
        line(line_no=3, qty=0, order_date=JULY_2),
        line(line_no=2),
    ]
    assert (
        get_validation_results(spark, *lines, shown=["order_date"]) == [(JULY_2,)] * 3
    )


def test_valid_lines_of_partially_invalid_order_are_written(writes):
    new_order = {"order_external_id": "PO-2"}
    batch = [
        line(**new_order),
        line(**new_order, line_no=2, currency="USD"),
        line(**new_order, line_no=3, qty=0),
    ]
    assert writes(batch) == [(1, [(1, "new")])]


def test_only_changed_lines_are_written_under_one_new_version(writes):
    batch = [line(), line(line_no=2, qty=8), line(line_no=3)]
    assert writes(batch) == [(4, [(2, "changed"), (3, "new")])]


def test_resent_lines_are_noop_even_with_different_order_date(writes):
    assert writes([line(), line(line_no=2)], [line(order_date=JULY_2)]) == []


def test_reverting_line_creates_new_version(writes):
    assert writes([line(qty=9)], [line()]) == [
        (4, [(1, "changed")]),
        (5, [(1, "changed")]),
    ]


def test_change_detection_ignores_rejected_rows(writes):
    assert writes([line(qty=0)], [line()]) == []


def test_oversize_check_considers_only_valid_rows(spark):
    long_sku = line(sku="x" * 65)
    batches = [
        [long_sku],
        [line(), long_sku],
        [long_sku | {"qty": 0}],
        [line(sku="x" * 64)],
    ]
    assert collect_tuples(
        Backlog(payload_rows(spark, *batches)).oversize_batches()
    ) == [(1, 1)]
