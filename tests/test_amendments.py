"""Tests that replace, reopen, back-out and replay match the sequential reference importer."""

from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from orderloom import (
    BackOutError,
    ImportOptions,
    archive_settled_orders,
    back_out_file,
    import_and_reopen,
    import_and_replace,
    import_file,
    import_folder,
    import_posts,
    order_store,
    order_tables,
    replay_service_log,
    schemas,
)
from orderloom.operators.changes import current_lines
from orderloom.operators.frames import union_by_name
from orderloom.plans.rehearsal import CLOCK, JobSandbox
from orderloom.plans.upkeep import SETTLED_BEFORE
from orderloom.store.table_set import TableSet
from tests import slow_importer as slow
from tests.helpers import (
    OLD_TIMESTAMP,
    NOON,
    assert_rows_equal,
    csv_text,
    create_df,
    line,
    for_jobs,
    payload_rows,
    posts,
    read_table,
    collect_tuples,
)
from tests.slow_importer import ReferenceStore

ORDER_KEY = "order_external_id"
AT_CLOCK = ImportOptions(clock=CLOCK)
FAR_AHEAD = date(2999, 1, 1)


def read_stores(spark, *locations: str):
    """Return the orders, lines and versions tables, each unioned across the given stores."""
    stores = [
        order_tables(order_store(spark, location).snapshot()) for location in locations
    ]
    return [union_by_name(*dfs) for dfs in zip(*stores)]


def assert_matches_model(tables, model: ReferenceStore) -> None:
    """Assert that rows, existing IDs and timestamps match the model, ignoring new IDs."""
    _, lines_df, versions_df = tables
    assert_rows_equal(
        current_lines(*tables).drop("order_line_id", "order_id"), model.current_lines()
    )
    comparisons = [
        (
            lines_df,
            model.lines,
            ["order_line_id", ORDER_KEY, "line_no", "create_date", "update_date"],
        ),
        (
            versions_df,
            model.versions,
            ["order_version_id", ORDER_KEY, "version_number", "version_date"],
        ),
    ]
    for df, rows_by_order, (id_col, *other_cols) in comparisons:
        expected = model.with_external_ids(rows_by_order)
        is_existing = F.col(id_col).isin(
            [row[id_col] for row in expected if row[id_col]]
        )
        assert_rows_equal(
            df.select(F.when(is_existing, F.col(id_col)).alias(id_col), *other_cols),
            expected,
        )


@for_jobs("replace_resent_orders")
def test_replace_writes_match_reference(result, tables):
    writes = (
        ReferenceStore(tables, CLOCK)
        .apply(slow.read_archived_batches(tables), replace=True)
        .writes
    )
    assert any(write["lines_deleted"] for write in writes)
    assert_rows_equal(
        result, [write | {"batch_seq": int(write["source"])} for write in writes]
    )


def test_store_matches_reference_after_replace(spark, awkward_tables):
    sandbox = JobSandbox(spark, awkward_tables)
    batches = slow.read_archived_batches(awkward_tables)
    import_and_replace(sandbox.payload_rows, sandbox.store, sandbox.options)
    assert_matches_model(
        read_stores(spark, sandbox.store),
        ReferenceStore(awkward_tables, CLOCK).apply(batches, True),
    )
    last_batch_df = sandbox.payload_rows.where(f"batch_seq = {batches[-1].source}")
    assert import_and_replace(last_batch_df, sandbox.store).count() == 0
    assert order_store(spark, sandbox.store).snapshot().manifest.number == 2


def test_rejected_rows_preserve_lines_and_reinserted_lines_get_new_ids(spark, store):
    line1, line2, line3 = (line(line_no=line_no) for line_no in (1, 2, 3))
    import_and_replace(payload_rows(spark, [line1, line2, line3]), store)
    ids_before = dict(
        collect_tuples(read_stores(spark, store)[1], "line_no", "order_line_id")
    )
    batches = [
        [line1 | {"qty": 0}],
        [line1, line2 | {"qty": 0}],
        [line1 | {"qty": 1}, line2, line3],
    ]
    writes_df = import_and_replace(payload_rows(spark, *batches), store)
    assert_rows_equal(
        writes_df, [("PO-1", 2, 2, 0, 0, 1, 2, 1500), ("PO-1", 3, 3, 1, 1, 0, 3, 1750)]
    )
    ids_after = dict(
        collect_tuples(read_stores(spark, store)[1], "line_no", "order_line_id")
    )
    assert [ids_after[line_no] == ids_before[line_no] for line_no in (1, 2, 3)] == [
        True,
        True,
        False,
    ]


def test_file_import_supports_replace_orders(spark, drop, store):
    (drop / "a.csv").write_text(csv_text(line(), line(line_no=2)))
    (drop / "b.csv").write_text(csv_text(line(), line(line_no=3, qty=0)))
    audits_df = import_folder(
        spark, str(drop), store, ImportOptions(replace_orders=True)
    ).audits
    counts_df = audits_df.select("considered", "applied", "invalid", "versions_added")
    assert_rows_equal(counts_df, [(2, 2, 0, 1), (2, 0, 1, 1)])
    assert collect_tuples(read_stores(spark, store)[1], "line_no") == [(1,)]


def expected_reopenings(
    tables: str, cutoff: datetime
) -> tuple[ReferenceStore, list[dict]]:
    model = ReferenceStore(tables, CLOCK)
    batches = slow.read_archived_batches(tables)
    archived_ids = {
        external_id
        for external_id in model.orders
        if model.last_activity(external_id) < cutoff
    }
    resent_ids = archived_ids & {
        row[ORDER_KEY] for batch in batches for row in batch.valid
    }
    written_ids = {write[ORDER_KEY] for write in model.apply(batches).writes}
    locations = {
        external_id: "live" if external_id in written_ids else "archive"
        for external_id in resent_ids
    }
    return model, [
        model.summary(external_id) | {"location": location}
        for external_id, location in locations.items()
    ]


@for_jobs("reopen_archived_orders")
def test_reopen_matches_import_without_archive(result, tables):
    assert_rows_equal(result, expected_reopenings(tables, SETTLED_BEFORE)[1])


@pytest.mark.parametrize("dies_in", ["live", "archive"])
def test_reopen_resumes_after_publish_failure(
    spark, awkward_tables, tmp_path, monkeypatch, dies_in
):
    sandbox = JobSandbox(spark, awkward_tables)
    cutoff = datetime(2025, 11, 9)
    stores = {"live": sandbox.store, "archive": str(tmp_path / "archive")}
    original_publish = TableSet.publish
    archive_settled_orders(spark, *stores.values(), cutoff)
    args = sandbox.payload_rows, *stores.values(), sandbox.options, "night"

    def failing_publish(table_set, staged):
        if table_set.location.path == stores[dies_in]:
            raise OSError("made-up failure")
        return original_publish(table_set, staged)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(TableSet, "publish", failing_publish)
        import_and_reopen(*args)
    model, expected = expected_reopenings(awkward_tables, cutoff)
    assert any(order["location"] == "live" for order in expected)
    assert_rows_equal(import_and_reopen(*args), expected)
    assert_matches_model(read_stores(spark, *stores.values()), model)


def test_post_reopens_only_amended_orders(spark, store, tmp_path):
    archive = str(tmp_path / "archive")
    unchanged_line = line(order_external_id="SAME")
    initial_posts_df = posts(spark, {1: [line(), line(line_no=2), unchanged_line]})
    order_ids = dict(
        collect_tuples(
            import_posts(initial_posts_df, store).versions, ORDER_KEY, "order_id"
        )
    )
    archive_settled_orders(spark, store, archive, FAR_AHEAD)
    import_posts(
        posts(spark, {2: [line(qty=9), unchanged_line]}),
        store,
        ImportOptions(archive=archive),
    )
    for location, external_id, counts in (
        (store, "PO-1", [1, 2, 2]),
        (archive, "SAME", [1, 1, 1]),
    ):
        actual = [collect_tuples(df, "order_id") for df in read_stores(spark, location)]
        assert actual == [[(order_ids[external_id],)] * count for count in counts]


@for_jobs("back_out_file")
def test_back_out_matches_import_without_file(result, tables):
    file_name = max(
        slow.order_files(tables), key=lambda f: len(f["file_text"].encode())
    )["file_path"]
    batches = slow.read_file_batches(tables)
    [bad_batch] = [batch for batch in batches if batch.source == file_name]
    current = ReferenceStore(tables, CLOCK).apply(batches)
    target = ReferenceStore(tables, CLOCK).apply(
        [batch for batch in batches if batch is not bad_batch]
    )

    def get_lines(model: ReferenceStore, external_id: str) -> dict:
        lines = (
            model.lines[model.orders[external_id]["order_id"]]
            if external_id in model.orders
            else []
        )
        return {
            (r["line_no"], r["order_line_id"]): [r[v] for v in slow.VALUE_COLUMNS]
            for r in lines
        }

    def build_expected_row(external_id: str) -> tuple:
        before = get_lines(current, external_id)
        after = get_lines(target, external_id)
        summary = current.summary(external_id)
        if external_id not in target.orders:
            return external_id, "removed", len(before), 0, None, None, None
        counts = len(before.keys() - after.keys()), sum(
            before[key] != after[key] for key in after
        )
        order_date, total = (
            target.summary(external_id)[column] for column in ("order_date", "total")
        )
        has_changes = any(counts) or order_date != summary["order_date"]
        version = summary["version_number"]
        action, version = (
            ("corrected", (version or 0) + 1) if has_changes else ("kept", version)
        )
        return external_id, action, *counts, order_date, version, total

    assert_rows_equal(
        result, map(build_expected_row, {row[ORDER_KEY] for row in bad_batch.valid})
    )


@pytest.fixture
def mistaken(spark, drop, store):
    """Import three files, with ``wrong.csv`` second, and return the pre-import snapshot."""
    a, b, c = (line(order_external_id=external_id) for external_id in "ABC")
    files = {
        "z.csv": [a, b],
        "wrong.csv": [a | {"qty": 7}, a | {"line_no": 2}, b | {"qty": 5}, c],
        "a.csv": [b | {"qty": 5}, line(order_external_id="OTHER")],
    }
    for file_name, lines in files.items():
        (drop / file_name).write_text(csv_text(*lines))
        import_file(spark, str(drop / file_name), store, AT_CLOCK)
    (drop / "not yet imported.csv").write_text(csv_text(c))
    return order_store(spark, store).snapshot(0)


def test_back_out_preserves_later_imports_and_is_idempotent(
    spark, drop, store, mistaken
):
    order_date = date(2025, 6, 30)
    other_order_filter = f"{ORDER_KEY} = 'OTHER'"
    unaffected_rows = [
        collect_tuples(df.where(other_order_filter)) for df in read_stores(spark, store)
    ]
    expected = [
        ("A", "corrected", 1, 1, order_date, 3, 750),
        ("B", "kept", 0, 0, order_date, 2, 1250),
        ("C", "removed", 1, 0, None, None, None),
    ]
    assert_rows_equal(
        back_out_file(spark, store, mistaken, str(drop), "wrong.csv"), expected
    )
    assert [df.count() for df in read_stores(spark, store)] == [3, 3, 6]
    assert [
        collect_tuples(df.where(other_order_filter)) for df in read_stores(spark, store)
    ] == unaffected_rows

    rerun_df = back_out_file(spark, store, mistaken, str(drop), "wrong.csv")
    assert_rows_equal(
        rerun_df.select("action", "lines_deleted"),
        [("kept", 0), ("kept", 0), ("removed", 0)],
    )
    snapshot = order_store(spark, store).snapshot()
    assert (snapshot.manifest.number, snapshot["audits"].count()) == (4, 3)

    second_back_out_df = back_out_file(spark, store, mistaken, str(drop), "a.csv")
    assert_rows_equal(
        second_back_out_df.select(ORDER_KEY, "total"), [("B", 750), ("OTHER", None)]
    )


def test_back_out_is_rejected_if_other_changes_would_be_lost(
    spark, drop, store, mistaken
):
    def assert_rejected(file_name: str, reason: str) -> None:
        with pytest.raises(BackOutError, match=reason):
            back_out_file(spark, store, mistaken, str(drop), file_name)

    assert_rejected("not yet imported.csv", "was not imported")
    import_posts(posts(spark, {1: [line(order_external_id="C", line_no=4)]}), store)
    assert_rejected("wrong.csv", "C has since been")
    (drop / "z.csv").rename(drop / "z.old")
    assert_rejected("wrong.csv", "z.csv is no longer")
    assert order_store(spark, store).snapshot().manifest.number == 4


@for_jobs("replay_service_log")
def test_replay_matches_sequential_log_processing(result, tables):
    model = ReferenceStore(tables, CLOCK)
    pending_batches = slow.read_post_batches(tables)
    expected = {}
    by_id = defaultdict(
        list,
        {
            order["order_id"]: [external_id]
            for external_id, order in model.orders.items()
        },
    )
    for lookup in sorted(
        read_table(tables, "order_lookups"), key=lambda row: row["requested_at"]
    ):
        while (
            pending_batches and pending_batches[0].arrived_at <= lookup["requested_at"]
        ):
            model.apply([pending_batches.pop(0)])
        last_request_ids = {
            write[ORDER_KEY]: int(write["source"]) for write in model.writes
        }
        for external_id in by_id[(lookup["order_id"] or "").lower()] + (
            lookup["external_ids"] or []
        ):
            order = model.summary(external_id) if external_id in model.orders else {}
            if order.get("line_count") and order["version_rows"]:
                response = {
                    "lookup_id": lookup["lookup_id"],
                    "last_request_id": last_request_ids.get(external_id),
                }
                expected[lookup["lookup_id"], external_id] = order | response
    assert any(response["last_request_id"] for response in expected.values())
    assert_rows_equal(result, expected.values())


def test_lookup_sees_post_with_same_timestamp_and_is_read_only(spark, store):
    second_post_at = NOON + timedelta(minutes=2)
    epsilon = timedelta(microseconds=1)
    lookup_times = enumerate([OLD_TIMESTAMP, second_post_at - epsilon, second_post_at])
    lookups_df = create_df(
        spark,
        [(n, t, None, ["PO-1", None]) for n, t in lookup_times],
        schemas.ORDER_LOOKUPS,
    )
    posts_df = posts(spark, {1: [line(qty=1)], 2: [line(qty=2)], 3: [line(qty=4)]})
    columns = ["lookup_id", "version_number", "total", "last_request_id"]
    responses_df = replay_service_log(posts_df, lookups_df, store)
    assert_rows_equal(responses_df.select(columns), [(1, 1, 250, 1), (2, 2, 500, 2)])

    second_replay_df = replay_service_log(posts(spark, {}), lookups_df, store)
    assert_rows_equal(
        second_replay_df.select(columns),
        [(lookup_id, 3, 1000, None) for lookup_id in range(3)],
    )
    assert order_store(spark, store).snapshot().manifest.number == 1
    assert (
        replay_service_log(
            posts(spark, {4: [line()]}), lookups_df.limit(0), store
        ).count()
        == 0
    )
    assert read_stores(spark, store)[2].count() == 4
