"""Bulk reads and imports match a reference importer that processes batches sequentially."""

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from orderloom.functions.free_form_dates import free_form_date
from orderloom.plans.backlog import upsert_returned_ids
from orderloom.plans.rehearsal import CLOCK
from orderloom.schemas import PAYLOAD
from tests import slow_importer as slow
from tests.helpers import (
    assert_rows_equal,
    dicts,
    create_df,
    for_jobs,
    read_table,
    run_sql,
    collect_tuples,
)
from tests.slow_importer import ReferenceStore

UUID = re.compile(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}")


@pytest.fixture
def model(tables) -> ReferenceStore:
    return ReferenceStore(tables, CLOCK)


def assert_ids(result, column: str, existing_rows: list[dict]) -> None:
    ids = [row[column] for row in dicts(result)]
    assert all(map(UUID.fullmatch, ids))
    assert len(set(ids)) == len(ids)
    assert {row[column] for row in existing_rows} <= set(ids)


def expected_scan_rows(tables) -> list[dict]:
    return [
        row | {"file_name": file["file_path"]}
        for file in slow.order_files(tables)
        for row in slow.parse_csv_fields(file["file_text"])
    ]


@for_jobs("csv_file_discovery")
def test_file_discovery(result, tables):
    files = enumerate(slow.order_files(tables), 1)
    expected = [
        (file["file_path"], seq, len(file["file_text"].encode())) for seq, file in files
    ]
    assert_rows_equal(result, expected)


@for_jobs("csv_order_scan")
def test_csv_scan(result, tables):
    assert_rows_equal(result, expected_scan_rows(tables))


@for_jobs("csv_encoded_scan")
def test_encoded_scan(result, tables):
    expected = [
        row | {"file_name": name, "encoding": encoding}
        for name, encoding, text in slow.read_branch_texts(tables)
        for row in slow.parse_csv_fields(text)
    ]
    assert len({row["encoding"] for row in expected}) > 2
    assert_rows_equal(result, expected)


@for_jobs("ingest_branch_folder")
def test_branch_import(spark, result, tables, model):
    files = {
        name: slow.parse_csv_fields(text)
        for name, _, text in slow.read_branch_texts(tables)
    }
    raw_dates = {(row["order_date"],) for rows in files.values() for row in rows}
    text = F.col("text")
    normalized_date = F.coalesce(free_form_date(text).cast("string"), text)
    dates = dict(
        collect_tuples(
            create_df(spark, raw_dates, "text string").select(
                text, normalized_date.alias("iso")
            )
        )
    )

    def build_batch(name: str, rows: list[dict]) -> slow.Batch:
        typed_rows = [
            slow.typed(row | {"order_date": dates[row["order_date"]]}) for row in rows
        ]
        return slow.Batch("csv", name, CLOCK, slow.validate_rows(typed_rows))

    sources = defaultdict(list)
    for write in model.apply([build_batch(*file) for file in files.items()]).writes:
        sources[write["order_external_id"]].append(write["source"])
    expected = [
        order | {"versions_added": len(file_names), "last_file_name": file_names[-1]}
        for order in model.summaries()
        if (file_names := sources[order["order_external_id"]])
    ]
    assert_rows_equal(result, expected)


@for_jobs("csv_parse_rejects")
def test_csv_type_conversion(result, tables):
    assert_rows_equal(result, map(slow.typed, expected_scan_rows(tables)))


@for_jobs("csv_free_form_dates")
def test_free_form_date_parsing(result, tables):
    def parse_date_fields(text: str | None) -> dict:
        parsed_date = slow.free_form_date(text or "")
        kind = (
            "fixed"
            if slow.parse_date(text or "", slow.CSV_DATE_FORMATS)
            else "free_form"
        )
        kind = "missing" if text is None else kind if parsed_date else "unreadable"
        return {"date_text": text, "order_date": parsed_date, "reading": kind}

    expected = [
        row | {"file_name": name} | parse_date_fields(row["order_date"])
        for name, _, text in slow.read_branch_texts(tables)
        for row in slow.parse_csv_fields(text)
    ]
    assert_rows_equal(result, expected)


@for_jobs("json_order_scan")
def test_json_scan(result, tables):
    bodies = {
        post["request_id"]: post["body"] for post in read_table(tables, "api_posts")
    }
    expected = [
        row | {"request_id": key}
        for key in bodies
        for row in slow.parse_json_rows(bodies[key])
    ]
    assert_rows_equal(result, expected)


@for_jobs("csv_header_drift")
def test_header_drift(result, tables):
    expected = []
    for file in slow.order_files(tables):
        header, *records = slow.parse_csv_records(file["file_text"])
        known = [name for name in dict.fromkeys(header) if name in PAYLOAD.names]
        missing = [name for name in PAYLOAD.names if name not in header]
        extra = [
            name
            for i, name in enumerate(header)
            if name not in known or name in header[:i]
        ]
        reordered = known != sorted(known, key=PAYLOAD.names.index)
        if header != PAYLOAD.names:
            drift = (",".join(missing), ",".join(extra), reordered)
            expected.append((file["file_path"], *drift, len(records)))
    assert_rows_equal(result, expected)


@for_jobs("duplicate_files")
def test_duplicate_files(result, tables):
    files_by_content = defaultdict(list)
    for seq, file in enumerate(slow.order_files(tables)):
        files_by_content[file["file_text"]].append((seq, file["file_path"]))
    expected = [
        (name, first_name, len(duplicates) + 1, seq - first_seq - 1)
        for (first_seq, first_name), *duplicates in files_by_content.values()
        for seq, name in duplicates
    ]
    assert_rows_equal(result, expected)


@for_jobs("quarantine_rejected_rows")
def test_quarantine(result, tables):
    expected = [
        row
        | {
            "channel": batch.channel,
            "source": str(batch.source),
            "reason": row["status"],
        }
        for batch in slow.read_file_batches(tables) + slow.read_post_batches(tables)
        for row in batch.rows
        if row["status"] != "valid"
    ]
    assert_rows_equal(result, expected)


@for_jobs("channel_reconciliation")
def test_channel_reconciliation(result, tables):
    def get_latest_rows(batches):
        return {
            (row["order_external_id"], row["line_no"]): (
                batch.source,
                row["qty"] * row["unit_price_cents"],
                [row[name] for name in slow.VALUE_COLUMNS],
            )
            for batch in batches
            for row in batch.valid
        }

    csv_rows = get_latest_rows(slow.read_file_batches(tables))
    json_rows = get_latest_rows(slow.read_post_batches(tables))
    common_orders = {order for order, _ in csv_rows} & {order for order, _ in json_rows}
    expected = []
    for key in csv_rows | json_rows:
        csv_row = csv_rows.get(key, [None] * 3)
        json_row = json_rows.get(key, [None] * 3)
        status = "equal" if csv_row[2] == json_row[2] else "different"
        status = (
            "json_only"
            if key not in csv_rows
            else "csv_only" if key not in json_rows else status
        )
        if key[0] in common_orders:
            expected.append(
                (*key, status, csv_row[0], json_row[0], csv_row[1], json_row[1])
            )
    assert_rows_equal(result, expected)


@for_jobs("ingest_csv_folder")
def test_folder_import(result, tables, model):
    expected = model.apply(slow.read_file_batches(tables)).current_lines()
    assert_rows_equal(result, expected)


@for_jobs("ingest_csv_file")
def test_single_file_import(result, tables, model):
    largest_file = max(
        slow.order_files(tables), key=lambda file: len(file["file_text"].encode())
    )
    [batch] = [
        batch
        for batch in slow.read_file_batches(tables)
        if batch.source == largest_file["file_path"]
    ]
    versions = {
        w["order_external_id"]: w["version_number"] for w in model.apply([batch]).writes
    }
    for row in batch.rows:
        row |= {"file_name": batch.source, "status": row.get("outcome", row["status"])}
        is_written = row["status"] in ("new", "changed")
        row["version_number"] = (
            versions[row["order_external_id"]] if is_written else None
        )
    assert_rows_equal(result, batch.rows)


@for_jobs("import_audit_append")
def test_audit_table(result, tables, model):
    existing_audits = [
        audit | {"file_seq": None} for audit in read_table(tables, "import_audits")
    ]
    audits = enumerate(model.apply(slow.read_file_batches(tables)).audits, 1)
    new_audits = [
        audit | {"file_seq": seq, "processed_utc": CLOCK} for seq, audit in audits
    ]
    assert_rows_equal(result.drop("import_id"), existing_audits + new_audits)
    assert_ids(result, "import_id", existing_audits)


@for_jobs("ingest_folder_replay")
def test_folder_replay(result, tables, model):
    files = slow.read_file_batches(tables)
    audits = enumerate(model.apply(files + files).audits)
    expected = [audit | {"run": 1 + i // len(files)} for i, audit in audits]
    assert_rows_equal(result, expected)


@for_jobs("ingest_resume_after_stop")
def test_resumed_import_matches_uninterrupted_import(result, tables, model):
    expected = model.apply(slow.read_file_batches(tables)).summaries()
    assert_rows_equal(result, expected)


@for_jobs("ingest_stop_on_oversize")
def test_stop_on_oversize(result, tables, model):
    expected, outcome = [], "committed"
    for seq, batch in enumerate(slow.read_file_batches(tables), 1):
        if outcome != "committed":
            outcome = "not_started"
        elif batch.oversize_rows:
            outcome = "failed"
        applied = (
            model.apply([batch]).audits[-1]["applied"]
            if outcome == "committed"
            else None
        )
        expected.append((seq, batch.source, outcome, batch.oversize_rows, applied))
    assert_rows_equal(result, expected)


@for_jobs("folder_to_customer_totals")
def test_nightly_totals(result, tables, model):
    totals = defaultdict(int)
    for line in model.apply(slow.read_file_batches(tables)).current_lines():
        if "2025-01-01" <= line["order_date"].isoformat() <= "2026-01-01":
            totals[line["customer_code"]] += line["quantity"] * line["unit_price_cents"]
    sorted_totals = sorted(
        totals.items(), key=lambda pair: (pair[0] is not None, pair[0])
    )
    assert collect_tuples(result) == sorted_totals


@for_jobs("ingest_json_orders")
def test_post_import(result, tables, model):
    stored_ids = {
        external_id: order["order_id"] for external_id, order in model.orders.items()
    }
    writes = model.apply(slow.read_post_batches(tables)).writes
    assert_rows_equal(
        result.drop("order_id"), [w | {"request_id": int(w["source"])} for w in writes]
    )
    for external_id, order_id in collect_tuples(
        result, "order_external_id", "order_id"
    ):
        assert UUID.fullmatch(order_id)
        assert stored_ids.setdefault(external_id, order_id) == order_id


@for_jobs("ingest_mixed_channels")
def test_mixed_channels(result, tables, model):
    batches = slow.read_file_batches(tables) + slow.read_post_batches(tables)
    expected = model.apply(sorted(batches, key=lambda batch: batch.arrived_at)).writes
    assert_rows_equal(result, expected)


@for_jobs("ingest_initial_load")
def test_initial_load(result, tables):
    expected = (
        ReferenceStore(None, CLOCK)
        .apply(slow.read_archived_batches(tables))
        .summaries()
    )
    assert_rows_equal(result.drop("order_id"), expected)
    assert_ids(result, "order_id", [])


@for_jobs("upsert_order_headers")
def test_header_upsert(result, tables, model):
    expected = model.apply(slow.read_archived_batches(tables)).orders.values()
    assert_rows_equal(result.drop("order_id"), expected)
    assert_ids(result, "order_id", read_table(tables, "stored_orders"))


@for_jobs("upsert_order_lines")
def test_line_upsert(result, tables, model):
    expected = model.apply(slow.read_archived_batches(tables)).with_external_ids(
        model.lines
    )
    assert_rows_equal(result.drop("order_line_id"), expected)
    assert_ids(result, "order_line_id", read_table(tables, "stored_lines"))


@for_jobs("append_order_versions")
def test_version_append(result, tables, model):
    versions = model.apply(slow.read_archived_batches(tables)).with_external_ids(
        model.versions
    )
    expected = [
        v | {"batch_seq": int(v["source"]) if "source" in v else None} for v in versions
    ]
    assert_rows_equal(result.drop("order_version_id"), expected)
    assert_ids(result, "order_version_id", read_table(tables, "stored_versions"))


@for_jobs("assign_keys_and_stamps")
def test_written_order_ids_match_returned_ids(spark, result, tables, model):
    stored_ids = {
        external_id: order["order_id"] for external_id, order in model.orders.items()
    }
    writes = model.apply(slow.read_archived_batches(tables)).writes
    returned_ids = dict(collect_tuples(upsert_returned_ids(spark, tables)))
    assert set(returned_ids) == {write["order_external_id"] for write in writes}
    assert all(
        stored_ids.get(external_id, order_id) == order_id
        for external_id, order_id in returned_ids.items()
    )

    written_df = result
    assert_ids(written_df, "row_id", [])
    actual = set(
        collect_tuples(written_df, "order_external_id", "order_id", "written_at")
    )
    assert actual == {
        (external_id, order_id, CLOCK) for external_id, order_id in returned_ids.items()
    }


@for_jobs("ingest_csv_stream")
def test_folder_stream(result, tables, model):
    batches_by_arrival = sorted(
        slow.read_file_batches(tables), key=lambda batch: batch.arrived_at
    )
    assert_rows_equal(result, model.apply(batches_by_arrival).current_lines())


@for_jobs("ingest_json_stream")
def test_post_stream(result, tables, model):
    sources = defaultdict(list)
    for write in model.apply(slow.read_post_batches(tables)).writes:
        sources[write["order_external_id"]].append(int(write["source"]))
    expected = [
        order | {"versions_added": len(request_ids), "last_request_id": request_ids[-1]}
        for order in model.summaries()
        if (request_ids := sources[order["order_external_id"]])
    ]
    assert_rows_equal(result, expected)


@for_jobs("order_tables_roundtrip")
def test_store_copy(result, tables):
    control_exprs = {
        "stored_orders": ("created_date", "order_date - DATE '1970-01-01'"),
        "stored_lines": ("create_date", "quantity::BIGINT * unit_price_cents"),
        "stored_versions": ("version_date", "version_number"),
        "import_audits": ("processed_utc", "considered"),
    }
    expected = []
    for name, (time_col, amount_expr) in control_exprs.items():
        rows = read_table(tables, name)
        null_count = sum(value is None for row in rows for value in row.values())
        sql = f"SELECT min({time_col}), max({time_col}), sum({amount_expr}) FROM {name}"
        _, [aggregates] = run_sql(tables, sql)
        expected.append((name, len(rows), null_count, *aggregates))
    assert_rows_equal(result, expected)
