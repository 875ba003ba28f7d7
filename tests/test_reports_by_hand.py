"""Boundary tests for report rules, using small tables and hand-calculated expected results."""

from datetime import date, datetime, timedelta

import pytest

from orderloom.plans import backlog, quality, reads
from tests.awkward_tables import write_tables
from tests.helpers import (
    OLD_TIMESTAMP,
    NOON,
    assert_rows_equal,
    line,
    stored_line,
    stored_order,
    stored_version,
    collect_tuples,
)

ONE_MICROSECOND = timedelta(microseconds=1)


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: job(spark, write_tables(tmp_path, tables))


def make_payload_row(
    batch_seq: int, position: int, timestamp: datetime = NOON, **overrides
) -> tuple:
    return (batch_seq, position, timestamp, *line(**overrides).values())


def test_totals_per_version_count_each_line_once_per_version_row(run):
    qty_price_pairs = [(25, 15_000), (5, 32_000), (2, 99_999)]
    result = run(
        reads.customer_totals_all_versions,
        stored_orders=[
            stored_order("a"),
            stored_order("b"),
            stored_order("c", date(2024, 2, 29)),
        ],
        stored_lines=[
            *[
                stored_line(f"a{n}", "a", n, quantity=q, price=p)
                for n, (q, p) in enumerate(qty_price_pairs)
            ],
            stored_line("a9", "a", 9, customer=None),
            stored_line("b1", "b", customer=None, price=30),
            stored_line("b2", "b", 2, customer="NO-VERSION"),
            stored_line("c1", "c"),
        ],
        stored_versions=[
            stored_version(f"v{n}", order) for n, order in enumerate("aac")
        ],
    )
    assert collect_tuples(result) == [
        (None, 200, 130, 70),
        ("ACME", 1_469_996, 734_998, 734_998),
    ]


def test_date_range_treats_order_dates_as_midnight(run):
    boundary_dates = [
        date(2025, 3, 3),
        date(2025, 3, 4),
        date(2026, 1, 1),
        date(2026, 1, 2),
    ]
    order_dates = dict(zip("abcd", boundary_dates))
    result = run(
        reads.orders_by_date_range,
        stored_orders=[stored_order(order, day) for order, day in order_dates.items()],
        stored_lines=[stored_line(f"{order}1", order) for order in order_dates],
        stored_versions=[
            stored_version(f"v{n}", order) for n, order in enumerate("abbcd")
        ],
    )
    expected = [("b1", "v1"), ("b1", "v2"), ("c1", "v3")]
    assert_rows_equal(result.select("order_line_id", "order_version_id"), expected)


def test_date_ranges_are_aggregated_independently(run):
    first = datetime(2025, 5, 1)
    second = datetime(2025, 5, 2)
    bounds = [(first, second)] * 2 + [
        (first + ONE_MICROSECOND, second),
        (first, None),
        (second, first),
    ]
    result = run(
        reads.customer_totals_by_range,
        stored_orders=[
            stored_order("a", first.date()),
            stored_order("b", second.date()),
        ],
        stored_lines=[
            stored_line("1", "a"),
            stored_line("2", "b", price=7),
            stored_line("3", "x"),
        ],
        report_ranges=[
            (n, second - ONE_MICROSECOND, *pair) for n, pair in enumerate(bounds)
        ],
    )
    assert_rows_equal(
        result.drop("customer_code"), [(0, 2, 107), (1, 2, 107), (2, 1, 7), (3, 1, 100)]
    )


def test_constraint_violations_are_reported_at_boundary_values(run):
    result = run(
        quality.constraint_violations,
        stored_orders=[
            ("a", "😀" * 250, *stored_order("a")[2:]),
            ("b", "x" * 251, *stored_order("b")[2:]),
        ],
        stored_lines=[
            stored_line("1", "a", sku="é" * 64),
            stored_line("2", "a", sku="s" * 65, currency=None),
            stored_line("3", "x", currency="ZAR "),
        ],
        stored_versions=[
            stored_version(f"v{n}", order) for n, order in enumerate("aax")
        ],
        payload_rows=[
            make_payload_row(7, 1, customer_code=None, currency=None),
            make_payload_row(7, 2, line_no=None, qty=None),
            make_payload_row(
                7, 3, order_external_id=" " * 251, sku="s" * 65, currency="RAND"
            ),
        ],
    )
    expected = {
        ("stored_orders", "b"): "id_too_long no_lines no_version",
        ("stored_lines", "1"): "repeated_number",
        ("stored_lines", "2"): "repeated_number sku_too_long",
        ("stored_lines", "3"): "orphan currency_too_long",
        ("stored_versions", "v0"): "repeated_number",
        ("stored_versions", "v1"): "repeated_number",
        ("stored_versions", "v2"): "orphan",
        ("payload_rows", "7:2"): "required_null",
        ("payload_rows", "7:3"): "id_too_long sku_too_long currency_too_long",
    }
    assert_rows_equal(
        result,
        [(*row, rule) for row, rules in expected.items() for rule in rules.split()],
    )


def test_order_date_change_also_restates_unchanged_lines(run):
    tables = {
        "stored_orders": [
            stored_order("po-1", date(2025, 5, 31)),
            stored_order("po-2"),
        ],
        "stored_lines": [
            stored_line("1", "po-1"),
            stored_line("2", "po-1", 2, customer=None, price=40),
            stored_line("3", "po-2", quantity=3, price=250),
        ],
        "payload_rows": [
            make_payload_row(1, 1),
            make_payload_row(1, 2, order_external_id="PO-2"),
        ],
    }
    may, june = date(2025, 5, 1), date(2025, 6, 1)
    expected = [("ACME", may, 100, 0, -100), ("ACME", june, 0, 750, 750)]
    expected += [(None, may, 40, 0, -40), (None, june, 0, 40, 40)]
    assert_rows_equal(run(backlog.totals_restatement, **tables), expected)
    assert_rows_equal(
        run(backlog.line_change_detection, **tables).select("value_delta"),
        [(650,), (0,)],
    )


def test_point_in_time_totals_use_highest_batch_seq_before_cutoff(run):
    august = datetime(2025, 8, 1)
    rows = [
        make_payload_row(1, 1, august - ONE_MICROSECOND),
        make_payload_row(3, 1, august, customer_code="NEW", qty=1),
        make_payload_row(2, 1, datetime(2025, 10, 5), qty=9),
        make_payload_row(4, 1, datetime(2025, 10, 6), qty=0),
    ]
    expected = [(date(2025, 8, 1), "ACME", 1, 750)]
    expected += [(date(2025, month, 1), "NEW", 1, 250) for month in (9, 11)]
    assert_rows_equal(
        run(backlog.customer_totals_as_known, payload_rows=rows), expected
    )


def test_rejected_or_unnumbered_rows_are_not_reported_as_missing_lines(run):
    result = run(
        quality.vanished_lines,
        stored_orders=[stored_order("po-1")],
        stored_lines=[
            stored_line("b", "po-1", 9, price=1),
            stored_line("a", "po-1", 9),
        ],
        payload_rows=[
            *[make_payload_row(1, number, line_no=number) for number in (1, 2, 3)],
            make_payload_row(2, 1, line_no=None),
            make_payload_row(2, 2, line_no=2, qty=0),
            make_payload_row(3, 1, line_no=3, qty=0),
        ],
    )
    assert_rows_equal(
        result, [("PO-1", 3, 2, 1, "ACME", 750), ("PO-1", 9, 2, None, "ACME", 100)]
    )


def test_import_alert_requires_invalid_rate_above_twice_28_day_baseline(run):
    daily_stats = [(0, "a", 100, 10), (28, "a", 100, 20), (29, "b", 100, 41)]
    daily_stats += [(30, "A", 0, 0), (59, "c", 1, 1)]
    audits = [
        (f"i{d}", name, NOON + timedelta(d), total, 0, invalid)
        for d, name, total, invalid in daily_stats
    ]
    result = run(quality.import_health_daily, import_audits=audits).orderBy(
        "import_day"
    )
    assert collect_tuples(
        result, "reimports", "unchanged", "invalid_rate", "prior_rate", "alert"
    ) == [
        (0, 90, 0.1, None, False),
        (1, 80, 0.2, 0.1, False),
        (0, 59, 0.41, 0.2, True),
        (0, 0, None, 0.305, False),
        (0, 0, 1.0, None, False),
    ]


def test_lineage_links_version_to_first_import_within_five_seconds(run):
    max_lag = timedelta(seconds=5)
    times = [
        NOON,
        NOON - max_lag,
        NOON - max_lag - ONE_MICROSECOND,
        NOON + ONE_MICROSECOND,
        NOON + max_lag + ONE_MICROSECOND,
    ]
    imports = {"b": NOON, "a": NOON, "0": NOON + max_lag}
    result = run(
        quality.version_import_lineage,
        stored_versions=[
            stored_version(f"v{n}", "a", time=time) for n, time in enumerate(times)
        ],
        import_audits=[(key, "f.csv", time, 0, 0, 0) for key, time in imports.items()],
    )
    expected = [
        ("a", 0),
        ("a", 5_000_000),
        (None, None),
        ("0", 4_999_999),
        (None, None),
    ]
    assert (
        collect_tuples(result.orderBy("order_version_id"), "import_id", "lag_micros")
        == expected
    )


def test_abc_class_uses_cumulative_share_of_preceding_customers(run):
    totals = {
        "big": 80,
        "a": 5,
        "Z": 5,
        "b": 5,
        "c": 5,
        "zero": 0,
        "refund": -9,
        None: 500,
    }
    lines = [
        stored_line(str(c), "o", customer=c, price=total) for c, total in totals.items()
    ]
    expected = [("big", 1, 80, 80, "A"), ("Z", 2, 5, 85, "B"), ("a", 3, 5, 90, "B")]
    expected += [("b", 4, 5, 95, "B"), ("c", 5, 5, 100, "C")]
    assert_rows_equal(run(reads.customer_abc_classes, stored_lines=lines), expected)


def test_audit_sample_selects_line_when_running_total_equals_sample_point(run):
    values = {
        "a": 4_999_999,
        "b": 1,
        "c": -7,
        "d": 9_999_999,
        "e": 20_000_001,
        "f": 10_000_000,
    }
    lines = [stored_line(key, "o", price=value) for key, value in values.items()]
    result = run(reads.audit_line_sample, stored_lines=lines)
    expected = [("b", 5_000_000, 1), ("e", 35_000_000, 3), ("f", 45_000_000, 1)]
    assert_rows_equal(result.select("order_line_id", "running_total", "hits"), expected)


def test_detects_duplicate_orders_within_168_hours(run):
    week = timedelta(hours=168)
    created = {
        "a": OLD_TIMESTAMP,
        "b": OLD_TIMESTAMP,
        "c": OLD_TIMESTAMP + week,
        "d": OLD_TIMESTAMP + 2 * week + ONE_MICROSECOND,
    }
    lines = [
        stored_line(f"{order}{offset}", order, i + offset, customer=None, price=i)
        for i, order in enumerate(created, 1)
        for offset in range(2)
    ]
    result = run(
        quality.double_entered_orders,
        stored_orders=[
            stored_order(o, created=created.get(o, OLD_TIMESTAMP)) for o in "abcde"
        ],
        stored_lines=[*lines, stored_line("only-one", "e", customer=None)],
    )
    assert_rows_equal(result, [("b", "B", "a", 2, 4), ("c", "C", "b", 2, 6)])
