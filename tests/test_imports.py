"""Integration tests for the import entry points, using real folders and stores."""

import json
from datetime import date, datetime

import pytest
from pyspark.errors import ArithmeticException

from orderloom import (
    ImportOptions,
    OversizeFileError,
    copy_store,
    customer_totals,
    import_and_report,
    import_file,
    import_folder,
    import_posts,
    order_details,
    order_store,
    order_tables,
    post_responses,
    schemas,
)
from orderloom.ingest.batches import build_file_batches, build_post_batches
from orderloom.ingest.quarantine import quarantine
from orderloom.ingest.run import ImportRun
from orderloom.quality.integrity import store_violations
from orderloom.sources.drop_folder import DropFolder
from orderloom.store.table_set import TableSet
from tests.helpers import (
    HEADER,
    OLD_TIMESTAMP,
    assert_rows_equal,
    csv_text,
    dicts,
    create_df,
    line,
    posts,
    collect_tuples,
)

COUNT_COLUMNS = ["file_name", "considered", "applied", "invalid"]
JANUARY = date(2025, 1, 1)


def write_quantities(drop, *quantities: int) -> None:
    for day, quantity in enumerate(quantities, 1):
        (drop / f"day{day}.csv").write_text(csv_text(line(qty=quantity)))


def read_quantities_and_versions(spark, store) -> tuple[list[int], list[int]]:
    _, lines, versions = order_tables(order_store(spark, store).snapshot())
    return (
        [row["quantity"] for row in dicts(lines.orderBy("line_no"))],
        sorted(row["version_number"] for row in dicts(versions)),
    )


def test_second_file_updates_existing_order(spark, drop, store):
    unchanged_lines = [line(line_no=2, qty=5), line(line_no=3, qty=2)]
    (drop / "a.csv").write_text(csv_text(line(qty=10), *unchanged_lines))
    (drop / "_b.txt").write_text(csv_text(line(qty=25), *unchanged_lines))
    monday = datetime(2025, 7, 7)
    tuesday = datetime(2025, 7, 8)

    import_file(spark, str(drop / "a.csv"), store, ImportOptions(clock=monday))
    before = order_store(spark, store).snapshot()
    report = import_file(
        spark, str(drop / "_b.txt"), store, ImportOptions(clock=tuesday)
    )
    after = order_store(spark, store).snapshot()

    statuses = report.select("line_no", "status", "version_number")
    assert_rows_equal(
        statuses, [(1, "changed", 2), (2, "unchanged", None), (3, "unchanged", None)]
    )
    assert read_quantities_and_versions(spark, store) == ([25, 5, 2], [1, 2])
    assert_rows_equal(
        after["audits"].select(COUNT_COLUMNS), [("a.csv", 3, 3, 0), ("_b.txt", 3, 1, 0)]
    )
    assert_rows_equal(
        after["lines"].select("order_line_id", "create_date"), dicts(before["lines"])
    )
    assert_rows_equal(
        after["lines"].select("update_date"), [(tuesday,), (monday,), (monday,)]
    )
    assert collect_tuples(after["orders"], "created_date", "modified_date") == [
        (monday, tuesday)
    ]
    assert order_details(*order_tables(after), all_versions=True).count() == 6
    assert store_violations(*order_tables(after)).count() == 0


def test_file_name_is_not_treated_as_glob(spark, drop, store):
    for name in ("[a] 12:30.csv", "a 12:30.csv"):
        (drop / name).write_text(csv_text(line()))
    report = import_file(spark, str(drop / "[a] 12:30.csv"), store)
    assert collect_tuples(report, "file_name", "status") == [("[a] 12:30.csv", "new")]


def test_malformed_records_are_counted_without_reserving_line_numbers(
    spark, drop, store
):
    (drop / "a.csv").write_text(csv_text(line(qty="many"), line()) + "\n")
    (drop / "b.csv").write_text(HEADER)
    audits = import_folder(spark, str(drop), store).audits
    assert_rows_equal(
        audits.select(COUNT_COLUMNS), [("a.csv", 3, 1, 2), ("b.csv", 0, 0, 0)]
    )


def test_free_form_date_parsing_can_be_enabled(spark, drop, store):
    (drop / "a.csv").write_text(csv_text(line(order_date="4 Mar 25")))
    receipt = import_folder(
        spark, str(drop), store, ImportOptions(free_form_dates=True)
    )
    assert collect_tuples(receipt.snapshot["orders"], "order_date") == [
        (date(2025, 3, 4),)
    ]


def test_missing_folder_or_empty_file_is_noop(spark, drop, store):
    (drop / "empty.csv").touch()
    import_folder(spark, str(drop / "missing"), store)
    assert import_file(spark, str(drop / "empty.csv"), store).count() == 0
    assert order_store(spark, store).snapshot().manifest.number == 0


def test_failed_run_resumes_from_last_commit(spark, drop, store, monkeypatch):
    write_quantities(drop, 1, 2, 3)
    options = ImportOptions(files_per_commit=2)
    original_publish = TableSet.publish

    def fail_on_second_commit(tables, staged):
        if staged.manifest.number == 2:
            raise OSError("made-up failure")
        return original_publish(tables, staged)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(TableSet, "publish", fail_on_second_commit)
        import_folder(spark, str(drop), store, options, run_id="monday")
    assert read_quantities_and_versions(spark, store) == ([2], [1, 2])

    for _ in range(2):
        receipt = import_folder(spark, str(drop), store, options, run_id="monday")
        assert receipt.snapshot.manifest.number == 2
    assert read_quantities_and_versions(spark, store) == ([3], [1, 2, 3])
    assert_rows_equal(receipt.audits.select("file_seq"), [(1,), (2,), (3,)])


def test_oversize_file_aborts_import_with_file_name_in_error(spark, drop, store):
    write_quantities(drop, 1, 2, 3)
    (drop / "day2.csv").write_text(csv_text(line(qty=2), line(line_no=2, sku="x" * 65)))
    with pytest.raises(OversizeFileError, match="day2.csv") as exc_info:
        import_folder(spark, str(drop), store, ImportOptions(enforce_limits=True))
    assert read_quantities_and_versions(spark, store) == ([1], [1])
    assert collect_tuples(exc_info.value.receipt.audits, "file_name") == [("day1.csv",)]


def test_merge_is_retried_after_commit_conflict(spark, drop, store):
    write_quantities(drop, 7)
    run = ImportRun(spark, store)
    folder = DropFolder(spark, str(drop))
    original_stage = run.stage

    def stage_with_concurrent_commit(base, batches):
        staged = original_stage(base, batches)
        if base.manifest.number == 0:
            import_posts(posts(spark, {1: [line(qty=1), line(line_no=2)]}), store)
        return staged

    run.stage = stage_with_concurrent_commit
    receipt = run.apply(
        build_file_batches(folder, folder.listing().numbered(), run.options)
    )
    assert read_quantities_and_versions(spark, store) == ([7, 3], [1, 2])
    assert receipt.snapshot["orders"].count() == 1


@pytest.mark.parametrize("resizes", [False, True])
def test_retry_picks_up_all_concurrent_changes(spark, store, resizes):
    other_lines = [line(order_external_id="STORED"), line(order_external_id="NEW")]
    import_posts(posts(spark, {1: [other_lines[0] | {"qty": 1}]}), store)
    run = ImportRun(spark, store)
    partition_counts = []
    original_compare = run.compare

    def compare_with_concurrent_commit(base, batches):
        partition_counts.append(base.manifest.partitions)
        if len(partition_counts) == 1:
            import_posts(posts(spark, {2: [line(qty=9)]}), store)
        if len(partition_counts) == 1 and resizes:
            run.store.resize(32)
        return original_compare(base, batches)

    run.compare = compare_with_concurrent_commit
    receipt = run.apply(
        build_post_batches(posts(spark, {3: [line(), *other_lines]}), run.options)
    )
    assert partition_counts == [8, 32 if resizes else 8]
    written = receipt.written_orders.select(
        "order_external_id", "version_number", "total"
    )
    assert_rows_equal(written, [("PO-1", 2, 750), ("STORED", 2, 750), ("NEW", 1, 750)])


def test_concurrent_writers_apply_request_exactly_once(spark, store):
    requests = posts(spark, {1: [line(qty=1)], 2: [line(qty=2)]})
    stale_run = ImportRun(spark, store)
    batches = build_post_batches(stale_run.pending_posts(requests), stale_run.options)
    import_posts(requests, store)
    stale_run.apply(batches)
    assert read_quantities_and_versions(spark, store) == ([2], [1, 2])


def test_orders_with_duplicate_external_id_are_preserved(spark, store):
    duplicates = [
        (order_id, "PO-1", JANUARY, OLD_TIMESTAMP, None) for order_id in ("a", "b")
    ]
    copy_store(spark, {"orders": create_df(spark, duplicates, schemas.ORDERS)}, store)
    orders = import_posts(posts(spark, {1: [line()]}), store).snapshot["orders"]
    assert_rows_equal(
        orders.select("order_id", "order_date"),
        [("a", JANUARY), ("b", date(2025, 6, 30))],
    )


def test_posts_return_responses_only_for_written_orders_and_skip_audit(spark, store):
    oversize = [line(qty=9), line(line_no=2, sku="x" * 65)]
    partly_valid = [line(), line(line_no=2, qty=0)]
    bodies = {1: partly_valid, 2: [line()], 3: oversize, 4: "[", 5: [line(qty=4)]}
    receipt = import_posts(posts(spark, bodies), store)
    assert_rows_equal(
        post_responses(receipt).select("request_id", "version_number"), [(1, 1), (5, 2)]
    )
    assert receipt.snapshot["audits"].count() == 0


def test_nightly_report_is_sorted_json(spark, drop, store, tmp_path):
    lines = [
        line(line_no=n, customer_code=code)
        for n, code in enumerate(["b", "Z", "a", "b"])
    ]
    (drop / "a.csv").write_text(csv_text(*lines))
    import_and_report(spark, str(drop), store, str(tmp_path / "report"), JANUARY)
    text = "".join(
        file.read_text() for file in sorted((tmp_path / "report").glob("*.json"))
    )
    assert list(map(json.loads, text.splitlines())) == [
        {"customerCode": "Z", "total": 750},
        {"customerCode": "a", "total": 750},
        {"customerCode": "b", "total": 1500},
    ]


def test_totals_are_exact_in_64_bits_and_raise_on_overflow(spark, store):
    int_max = 2**31 - 1
    body = [
        line(line_no=number, qty=int_max, unit_price_cents=int_max)
        for number in (1, 2, 3)
    ]
    orders, lines, _ = order_tables(
        import_posts(posts(spark, {1: body}), store).snapshot
    )
    one_line = lines.where("line_no = 1")
    assert collect_tuples(customer_totals(orders, one_line, JANUARY)) == [
        ("ACME", int_max**2)
    ]
    with pytest.raises(ArithmeticException):
        customer_totals(orders, lines, JANUARY).collect()


def test_quarantine_stores_raw_records_idempotently(spark, drop, store):
    (drop / "a.csv").write_text("sku,qty,unit_price_cents\nBOLT, six ,1\n")
    folder = DropFolder(spark, str(drop))
    for _ in range(2):
        requests = posts(spark, {7: '[{"sku":["~"]}]'})
        quarantined = quarantine(folder.records(), requests, store)
    expected = [
        ("a.csv", "parse_error", "BOLT, six ,1"),
        ("7", "parse_error", '{"sku":["~"]}'),
    ]
    assert_rows_equal(quarantined.select("source", "reason", "submitted"), expected)


def test_quarantine_appends_only_new_rejects_from_resent_file(spark, drop, store):
    folder = DropFolder(spark, str(drop))
    for rejected in (line(qty=0), line(currency="USD"), line(qty=0)):
        (drop / "orders.csv").write_text(csv_text(rejected))
        quarantined = quarantine(folder.records(), posts(spark, {}), store)
    assert_rows_equal(
        quarantined.select("row_pos", "reason"), [(1, "bad_qty"), (1, "bad_currency")]
    )
