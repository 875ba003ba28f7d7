"""Imports that touch every partition of a store still shuffle only the orders in the feed."""

import re
from datetime import timedelta
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from orderloom import copy_store
from orderloom.ingest.batches import build_archived_batches, build_post_batches
from orderloom.ingest.feeds import import_archive
from orderloom.ingest.files import OversizeFileError, import_folder
from orderloom.ingest.options import ImportOptions
from orderloom.ingest.run import ImportRun, build_order_changes
from orderloom.operators.backlog import ORDER_KEY, Backlog
from orderloom.operators.resends import compare_whole_orders
from orderloom.quality.integrity import store_violations
from orderloom.scratch import materialize
from orderloom.sources.tables import TableFolder
from orderloom.store.order_store import order_store
from tests.awkward_tables import write_tables
from tests.helpers import (
    OLD_TIMESTAMP,
    NOON,
    assert_rows_equal,
    csv_text,
    get_final_plan,
    line,
    payload_rows,
    get_initial_plan,
    posts,
    settings,
    stored_line,
    stored_order,
    stored_version,
    collect_tuples,
)

ORDERS, LINES_EACH, NAMED = 2000, 20, 40
NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Write a synthetic store and feeds that amend its few settled orders."""
    created_times = {
        f"po-{n}": OLD_TIMESTAMP if n < NAMED else NOON for n in range(ORDERS)
    }
    order_keys = [f"PO-{n}" for n in range(NAMED)]
    amended_lines = [line(order_external_id=order_key) for order_key in order_keys]
    extended_lines = [
        row | {"line_no": n, "qty": 7} for row in amended_lines for n in (1, 99)
    ]
    line_numbers = range(1, LINES_EACH + 1)
    tables = {
        "stored_orders": [
            stored_order(key, created=time) for key, time in created_times.items()
        ],
        "stored_lines": [
            stored_line(f"{key}/{n}", key, n)
            for key in created_times
            for n in line_numbers
        ],
        "stored_versions": [stored_version(f"{key}/v", key) for key in created_times],
        "drop_files": [
            ("a.csv", NOON, csv_text(*amended_lines)),
            ("b.csv", NOON + timedelta(1), csv_text(*extended_lines)),
        ],
        "payload_rows": collect_tuples(
            payload_rows(spark, amended_lines, extended_lines)
        ),
        "api_posts": collect_tuples(
            posts(spark, {1: amended_lines, 2: extended_lines})
        ),
        "order_lookups": [(1, NOON + timedelta(1), None, order_keys)],
    }
    return write_tables(tmp_path_factory.mktemp("volume"), tables)


def count_shuffled_rows(spark, action) -> int:
    """Count the shuffle records written by all stages of ``action``, across all threads."""
    return sum(stage.shuffleWriteRecords() for stage in collect_stages(spark, action))


def collect_stages(spark, action) -> list:
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()

    def run_marker_stage() -> int:
        job_group = uuid4().hex
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
        spark.range(1).collect()
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        context.listenerBus().waitUntilEmpty()
        return tracker.getJobInfo(tracker.getJobIdsForGroup(job_group)[0]).stageIds[0]

    first_stage_id = run_marker_stage()
    action()
    # Long-running sessions evict skipped stages first. They wrote no shuffle data, so ignore them.
    retained_stage_ids = filter(
        tracker.getStageInfo, range(first_stage_id, run_marker_stage())
    )
    return list(map(context.statusStore().lastStageAttempt, retained_stage_ids))


def test_replacing_orders_shuffles_the_feed_once(spark, folder):
    tables = TableFolder(spark, folder)
    lines = tables.lines.withColumn(ORDER_KEY, F.upper("order_id"))
    with settings(spark, NO_BROADCASTS), pytest.MonkeyPatch.context() as patch:
        patch.setattr("orderloom.operators.frames._LEAST_BYTES_PER_TASK", 1)
        plan = get_final_plan(
            Backlog(tables.payload_rows).per_order(compare_whole_orders, lines)
        )
    assert len(re.findall(r"- Exchange hashpartitioning", plan)) == 2


def test_key_count_partitions_scale_with_table_size(spark, folder, monkeypatch):
    monkeypatch.setattr(
        "orderloom.operators.frames._HELD_BYTES_PER_TASK", 4096, raising=False
    )
    plan = get_initial_plan(store_violations(*TableFolder(spark, folder).order_tables))
    task_counts = re.findall(
        r"Exchange hashpartitioning\(order_line_id#\d+, (\d+)\)", plan
    )
    assert task_counts and min(map(int, task_counts)) > int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


@pytest.fixture
def large_run(spark, folder, store, monkeypatch):
    """Yield an import run for a store treated as large, with automatic broadcasts disabled."""
    tables = TableFolder(spark, folder).extracts
    first_line = tables["lines"].where("order_line_id = 'po-0/1'")
    duplicate = first_line.withColumn("order_line_id", F.lit("repeat"))
    orphan = first_line.withColumns(
        {"order_line_id": F.lit("orphan"), "order_id": F.lit("lost")}
    )
    tables["lines"] = tables["lines"].union(duplicate).union(orphan)
    copy_store(spark, tables, store, 4, verify=False)
    monkeypatch.setattr("orderloom.store.layout._WORTH_BUCKETS_BYTES", 0)
    monkeypatch.setattr("orderloom.operators.merge._LARGE_STORE_BYTES", 0)
    with settings(spark, NO_BROADCASTS):
        yield ImportRun(spark, store)


def changes_for(run: ImportRun, lines: list[dict]) -> dict:
    batches = build_archived_batches(payload_rows(run.store.spark, lines))
    return build_order_changes(run.compare(run.known, batches).merge, batches.sources)


def test_commit_does_not_shuffle_unchanged_lines_of_amended_orders(spark, large_run):
    amended_lines = [line(order_external_id=f"PO-{n}") for n in range(NAMED)]
    change = changes_for(large_run, amended_lines)["lines"]
    base = large_run.known
    staged = []
    shuffled_rows = count_shuffled_rows(
        spark, lambda: staged.append(large_run.store.stage(base, {"lines": change}))
    )
    assert shuffled_rows < NAMED * LINES_EACH / 2

    lines = staged[0]["lines"]
    assert lines.count() == ORDERS * LINES_EACH + 2
    assert_rows_equal(
        lines, collect_tuples(change.applied_to(base["lines"]), *lines.columns)
    )


def test_feed_sized_scratch_tables_use_zstd_compression(spark, store):
    run = ImportRun(spark, store)
    batches = build_post_batches(posts(spark, {1: [line()]}), run.options)
    merge = run.compare(run.known, batches).merge
    for table in (batches.rows, merge.changes, merge.writes):
        assert {path.split(".")[-2] for path in table.inputFiles()} == {"zstd"}


@pytest.mark.parametrize("table", ["lines", "versions", "orders"])
def test_new_ids_are_derived_after_the_last_shuffle(spark, large_run, table):
    new_lines = [line(order_external_id=f"NEW-{n}") for n in range(ORDERS)]
    change = changes_for(large_run, new_lines)[table]
    base = large_run.known
    staged = []
    stages = collect_stages(
        spark, lambda: staged.append(large_run.store.stage(base, {table: change}))
    )
    assert sum(stage.shuffleWriteBytes() for stage in stages) < ORDERS * len(
        str(uuid4())
    )

    new_rows = staged[0][table].where(F.col(ORDER_KEY).startswith("NEW-"))
    id_counts = F.count_distinct(new_rows.columns[0]).alias("ids"), F.count_distinct(
        "order_id"
    )
    assert collect_tuples(new_rows.agg(F.count("*"), *id_counts)) == [(ORDERS,) * 3]


def test_oversize_check_shuffles_only_affected_submissions(spark):
    valid_lines = [line(order_external_id=str(uuid4())) for _ in range(ORDERS)]
    rows = materialize(payload_rows(spark, valid_lines, [line(sku="x" * 65)]))
    oversize_batches = []
    # The feed exceeds this broadcast threshold, but a single-submission table does not.
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        shuffled_rows = count_shuffled_rows(
            spark,
            lambda: oversize_batches.extend(
                collect_tuples(Backlog(rows).oversize_batches())
            ),
        )
    assert oversize_batches == [(2, 1)]
    assert shuffled_rows < 10


def test_large_store_receipt_matches_stored_order_ids(spark, large_run, store):
    order_keys = ["NEW", *(f"PO-{n}" for n in range(NAMED))]
    rows = payload_rows(spark, [line(order_external_id=key) for key in order_keys])
    receipts = []
    shuffled_rows = count_shuffled_rows(
        spark, lambda: receipts.append(import_archive(rows, store))
    )
    assert shuffled_rows < 2.5 * NAMED * LINES_EACH

    orders = receipts[0].snapshot["orders"].where(F.col(ORDER_KEY).isin(order_keys))
    assert orders.count() == len(order_keys)
    assert_rows_equal(
        receipts[0].versions.select(ORDER_KEY, "order_id"),
        collect_tuples(orders, ORDER_KEY, "order_id"),
    )


def test_files_after_an_oversize_file_are_not_shuffled(spark, drop, store):
    valid_lines = [line(order_external_id=uuid4()) for _ in range(ORDERS)]
    (drop / "a.csv").write_text(csv_text(line(sku="x" * 65)))
    (drop / "b.csv").write_text(csv_text(*valid_lines))

    def run_failing_import() -> None:
        with pytest.raises(OversizeFileError, match="a.csv"):
            import_folder(spark, str(drop), store, ImportOptions(enforce_limits=True))

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        assert count_shuffled_rows(spark, run_failing_import) < ORDERS / 20


def test_folder_import_shuffles_stored_lines_only_for_comparison(
    spark, large_run, drop, store
):
    amended_lines = [line(order_external_id=f"PO-{n}", qty=7) for n in range(NAMED)]
    (drop / "a.csv").write_text(csv_text(*amended_lines))
    shuffled_rows = count_shuffled_rows(
        spark, lambda: import_folder(spark, str(drop), store)
    )
    assert shuffled_rows < 2.5 * NAMED * LINES_EACH

    quantity_counts = large_run.store.snapshot()["lines"].groupBy("quantity").count()
    assert_rows_equal(
        quantity_counts, [(7, NAMED), (1, ORDERS * LINES_EACH + 2 - NAMED)]
    )


def test_loading_a_store_shuffles_each_line_once(spark, folder, store, monkeypatch):
    tables = TableFolder(spark, folder).extracts
    snapshots = []
    first_line = tables["lines"].where("order_line_id = 'po-0/1'")
    orphans = first_line.withColumn("order_id", F.explode(F.lit(["lost", None])))
    tables["lines"] = tables["lines"].union(first_line).union(orphans)
    monkeypatch.setattr("orderloom.store.layout._SMALL_PARTITION_BYTES", 1024)
    with settings(spark, NO_BROADCASTS | {"spark.sql.shuffle.partitions": "200"}):
        shuffled_rows = count_shuffled_rows(
            spark, lambda: snapshots.append(copy_store(spark, tables, store, 4))
        )
    assert shuffled_rows < 1.5 * ORDERS * LINES_EACH
    assert (
        len(snapshots[0]["lines"].inputFiles())
        <= 4 * spark.sparkContext.defaultParallelism
    )

    order_ids = tables["orders"].select("order_id", ORDER_KEY)
    for name, rows_per_order in {"lines": LINES_EACH, "versions": 1}.items():
        rows = snapshots[0][name]
        assert_rows_equal(
            rows,
            collect_tuples(
                tables[name].join(order_ids, "order_id", "left"), *rows.columns
            ),
        )
        assert (
            snapshots[0].matching(name, order_ids.where("order_id = 'po-7'")).count()
            == rows_per_order
        )


def test_loading_a_store_does_not_write_small_files_to_avoid_a_shuffle(
    spark, folder, store
):
    with settings(spark, NO_BROADCASTS):
        snapshot = copy_store(
            spark, TableFolder(spark, folder).extracts, store, 16, verify=False
        )
    assert len(snapshot["lines"].inputFiles()) == 16


def test_aborted_import_skips_dictionary_encoding_for_order_level_columns(
    spark, drop, store
):
    (drop / "a.csv").write_text(
        csv_text(*[line(line_no=n + 1) for n in range(LINES_EACH)])
    )
    (drop / "b.csv").write_text(csv_text(line(sku="x" * 65)))
    with pytest.raises(OversizeFileError, match="b.csv") as exc_info:
        import_folder(spark, str(drop), store, ImportOptions(enforce_limits=True))

    [file] = exc_info.value.receipt.snapshot["lines"].inputFiles()
    row_group = pq.read_metadata(file).row_group(0).to_dict()
    dictionary_columns = {
        c["path_in_schema"] for c in row_group["columns"] if c["has_dictionary_page"]
    }
    assert row_group["num_rows"] == LINES_EACH
    assert "sku" in dictionary_columns
    assert not dictionary_columns & {"order_id", "create_date", "update_date"}


def test_folder_import_does_not_shuffle_rejected_row_values(spark, drop, store):
    # These synthetic invalid rows use random values that do not compress.
    missing_key_lines = [line(order_external_id="", sku=uuid4()) for _ in range(ORDERS)]
    zero_qty_lines = [
        line(line_no=n + 1, qty=0, sku=f"{uuid4()}{uuid4()}") for n in range(ORDERS)
    ]
    duplicate_line = line(line_no=ORDERS)
    valid_line = line(line_no=ORDERS + 1)
    (drop / "a.csv").write_text(
        csv_text(*missing_key_lines, *zero_qty_lines, duplicate_line, valid_line)
    )
    stages = collect_stages(spark, lambda: import_folder(spark, str(drop), store))
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 1.5 * ORDERS
    assert sum(stage.shuffleWriteBytes() for stage in stages) < ORDERS * len(
        str(uuid4())
    )

    snapshot = order_store(spark, store).snapshot()
    assert collect_tuples(snapshot["lines"], "line_no") == [(ORDERS + 1,)]
    counts = collect_tuples(snapshot["audits"], "considered", "applied", "invalid")
    assert counts == [(2 * ORDERS + 2, 1, 2 * ORDERS + 1)]
