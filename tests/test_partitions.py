"""The store layout limits I/O for small imports and lookups and avoids shuffles in report joins."""

import re
import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import orderloom
from orderloom import copy_store, order_store, order_tables, schemas, tables_near
from orderloom.operators.changes import current_lines
from orderloom.operators.slots import NUM_SLOTS, compute_partition_id, collect_slots
from orderloom.quality.integrity import store_violations
from orderloom.reports import totals
from orderloom.sources.tables import TableFolder
from orderloom.store.layout import partitions_for
from orderloom.store.order_store import ORDER_TABLES
from tests.helpers import (
    NOON,
    assert_rows_equal,
    count_jobs,
    csv_text,
    create_df,
    line,
    get_initial_plan,
    posts,
    get_max_scanned_rows,
    settings,
    collect_tuples,
)

ORDER = "order_external_id"
PARTITIONS = 64
START = date(2024, 3, 1)
NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
REPORTS = {
    "latest": orderloom.order_details,
    "all_versions": lambda *tables: orderloom.order_details(*tables, all_versions=True),
    "totals": lambda orders, lines, _: totals.customer_totals(
        orders, lines, START, NOON
    ),
    "totals_per_version": lambda *tables: totals.totals_per_version(
        *tables, START, NOON
    ),
    "summaries": totals.order_summaries,
    "current_lines": current_lines,
}


@pytest.fixture(scope="module")
def extract(spark, sample_tables) -> TableFolder:
    return TableFolder(spark, sample_tables)


@pytest.fixture(scope="module")
def loaded(spark, extract, tmp_path_factory):
    return copy_store(
        spark, extract.extracts, str(tmp_path_factory.mktemp("loaded")), PARTITIONS
    )


@pytest.fixture(scope="module")
def names(extract) -> list[str]:
    complete_orders = (
        orderloom.order_details(*extract.order_tables).select(ORDER).distinct()
    )
    return [external_id for (external_id,) in complete_orders.orderBy(ORDER).take(3)]


@pytest.fixture
def hollow(spark, loaded, names, store) -> str:
    """Copy the store with only three orders' partitions, so reading any other partition fails."""
    slots = collect_slots(create_df(spark, zip(names), f"{ORDER} string"), ORDER)
    partition_dirs = {f"part={slot % PARTITIONS}" for slot in slots}

    def ignore_other_partitions(folder: str, entries: list[str]) -> set[str]:
        is_order_table = Path(folder).parent.name in ORDER_TABLES
        return {
            name for name in entries if is_order_table and name not in partition_dirs
        }

    return shutil.copytree(
        loaded.source.location.path, store, ignore=ignore_other_partitions
    )


@pytest.fixture(scope="module")
def many_orders(spark, tmp_path_factory):
    """Create 500,000 synthetic orders spanning two years, stored in many row groups."""
    orders = spark.range(500_000).select(
        F.md5(F.col("id").cast("string")).alias("order_id"),
        F.hex(F.xxhash64("id")).alias(ORDER),
        F.date_add(F.lit(START), (F.col("id") % 730).cast("int")).alias("order_date"),
        F.lit(NOON).cast("timestamp_ntz").alias("created_date"),
    )
    return copy_store(
        spark, {"orders": orders}, str(tmp_path_factory.mktemp("many")), 2
    )["orders"]


@pytest.mark.parametrize("channel", ["file", "folder", "posts", "stream"])
def test_import_reads_and_rewrites_only_affected_partitions(
    spark, hollow, names, drop, channel
):
    new_lines = [
        line(order_external_id=external_id, line_no=-5) for external_id in names
    ]
    (drop / "a.csv").write_text(csv_text(*new_lines))
    request = posts(spark, {1: new_lines})
    importers = {
        "file": lambda: orderloom.import_file(
            spark, str(drop / "a.csv"), hollow
        ).count(),
        "folder": lambda: orderloom.import_folder(
            spark, str(drop), hollow
        ).written_orders.count(),
        "posts": lambda: orderloom.import_posts(request, hollow).versions.count(),
        "stream": lambda: orderloom.watch_folder(
            spark, str(drop), hollow
        ).awaitTermination()
        or 3,
    }
    assert importers[channel]() == 3

    snapshot = order_store(spark, hollow).snapshot()
    for table in ORDER_TABLES:
        unchanged, rewritten = snapshot.folders(table).values()
        assert len(rewritten) <= 3 and sorted([*unchanged, *rewritten]) == list(
            range(PARTITIONS)
        )
    details = orderloom.details_of_external_ids(*tables_near(snapshot, names), names)
    assert_rows_equal(details.where("line_no = -5").select(ORDER), zip(names))


def test_small_service_log_reads_only_referenced_partitions(spark, hollow, names):
    lookups = create_df(
        spark, [(1, NOON.replace(year=2026), None, names[1:])], schemas.ORDER_LOOKUPS
    )
    posts_df = posts(
        spark,
        {
            7: [
                line(order_external_id=external_id, line_no=-5)
                for external_id in names[:2]
            ]
        },
    )
    responses = orderloom.replay_service_log(posts_df, lookups, hollow)
    assert_rows_equal(
        responses.select(ORDER, "last_request_id"), zip(names[1:], [7, None])
    )


def test_reimporting_unchanged_order_rewrites_no_partitions(spark, store):
    first = orderloom.import_posts(posts(spark, {1: [line()]}), store).snapshot
    second = orderloom.import_posts(posts(spark, {2: [line()]}), store).snapshot
    assert all(first.folders(table) == second.folders(table) for table in ORDER_TABLES)


def test_repeated_imports_keep_job_count_stable_and_read_plans_simple(spark, store):
    def import_post(number: int) -> None:
        body = [
            line(order_external_id=f"PO-{n}", qty=number)
            for n in range(number, number + 3)
        ]
        orderloom.import_posts(posts(spark, {number: body}), store)

    with settings(spark, NO_BROADCASTS):
        job_counts = [count_jobs(spark, import_post, number) for number in range(1, 9)]
    assert max(job_counts) <= 30 and job_counts[-1] <= job_counts[1] + 2
    for df, expected_count in zip(
        order_tables(order_store(spark, store).snapshot()), (10, 10, 24)
    ):
        assert not re.search("Join|Window|Union|Exchange", get_initial_plan(df))
        assert df.count() == expected_count and len(df.inputFiles()) <= 8


@pytest.mark.parametrize("report", REPORTS)
def test_report_joins_avoid_shuffle_after_commit(spark, loaded, extract, report):
    store = order_store(spark, loaded.source.location.path)
    snapshot = store.commit(
        {"lines": loaded["lines"].orderBy(F.hash("sku", F.lit(report))).limit(9)}
    )
    with settings(spark, NO_BROADCASTS):
        result = REPORTS[report](*order_tables(snapshot))
        shuffle_keys = re.findall(r"Exchange \w+\(([a-z_]+)", get_initial_plan(result))
        assert "SortMergeJoin" in get_initial_plan(result) and set(shuffle_keys) <= {
            "customer_code"
        }
        assert_rows_equal(
            result, collect_tuples(REPORTS[report](*extract.order_tables))
        )


def test_reports_match_extract_with_orphans_skew_and_duplicate_ids(
    strained, awkward_tables, store
):
    data = TableFolder(strained, awkward_tables)
    orders_with_duplicates = data.orders.withColumn(
        ORDER, F.regexp_replace(ORDER, "^PO-1.$", "TWIN")
    )
    source_tables = orders_with_duplicates, data.lines, data.versions
    stored_tables = order_tables(
        copy_store(strained, dict(zip(ORDER_TABLES, source_tables)), store)
    )
    extra_reports = [
        store_violations,
        lambda orders, lines, _: totals.compute_monthly_totals(orders, lines),
    ]
    for report in [*REPORTS.values(), *extra_reports]:
        assert_rows_equal(
            report(*stored_tables), collect_tuples(report(*source_tables))
        )


def test_heavily_skewed_order_falls_back_to_shuffle(spark, extract, store, monkeypatch):
    monkeypatch.setattr("orderloom.store.layout._PARTITION_BYTES", 1024)
    orders, lines, versions = extract.order_tables
    copies = F.explode(F.sequence(F.lit(1), F.lit(12))).alias("copy")
    replicated_lines = lines.repartition(24).select("*", copies).drop("copy")
    source_tables = (
        orders,
        lines.union(replicated_lines.withColumn("order_id", F.lit(orders.first()[0]))),
        versions,
    )
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}):
        stored_tables = order_tables(
            copy_store(spark, dict(zip(ORDER_TABLES, source_tables)), store, 32)
        )
    with settings(spark, NO_BROADCASTS):
        result = REPORTS["totals"](*stored_tables)
        assert "Exchange hashpartitioning(order_id" in get_initial_plan(result)
    assert_rows_equal(result, collect_tuples(REPORTS["totals"](*source_tables)))


@pytest.mark.parametrize("column", [ORDER, "order_id"])
def test_bloom_filters_skip_non_matching_row_groups(many_orders, column):
    [(known_id,)] = many_orders.select(column).take(1)
    unknown_ids = [f"{known_id[:-1]}{letter}" for letter in "ghijklmnopqr"]
    for requested_ids in ([known_id], [known_id, *unknown_ids]):
        result = many_orders.where(F.col(column).isin(requested_ids))
        assert result.count() == 1
        assert get_max_scanned_rows(result) < 500_000 / 5


def test_one_week_date_filter_skips_most_row_groups(many_orders):
    week_df = orderloom.dated_within(many_orders, date(2025, 3, 3), date(2025, 3, 9))
    assert week_df.count() == 7 * 685
    assert get_max_scanned_rows(week_df) < 500_000 / 5


def test_lookup_by_internal_id_reads_one_bucket_per_table(
    spark, loaded, extract, names
):
    order_id = extract.orders.where(F.col(ORDER) == names[0]).first().order_id
    result = orderloom.details_of_order(*order_tables(loaded), order_id.upper())
    # Spark prunes buckets in any scan, but only reports it in the plan for a bucketed scan.
    with settings(
        spark, {"spark.sql.sources.bucketing.autoBucketedScan.enabled": "false"}
    ):
        assert (
            get_initial_plan(result).count(
                f"SelectedBucketsCount: 1 out of {PARTITIONS}"
            )
            == 3
        )
    assert_rows_equal(
        result,
        collect_tuples(orderloom.details_of_order(*extract.order_tables, order_id)),
    )
    assert orderloom.details_of_order(*order_tables(loaded), "unknown").count() == 0


def test_slots_map_to_partition_ids_across_partition_counts(spark):
    keys = create_df(spark, [(None,), ("",), ("PO-1",), ("😀",)], "key string")
    slots = collect_slots(keys, "key")
    for num_partitions in (1, 8, NUM_SLOTS):
        partition_ids = {
            part
            for (part,) in collect_tuples(
                keys.select(compute_partition_id("key", num_partitions))
            )
        }
        assert {slot % num_partitions for slot in slots} == partition_ids


def test_partition_count_scales_with_data_size():
    sizes = [0, 2**21, 2**30, 2**40, 100 * 2**40, 2**63 - 1]
    assert list(map(partitions_for, sizes)) == [8, 16, 32, 8192, NUM_SLOTS, 8]


@pytest.mark.parametrize("gigabytes", [1.4, 4, 100])
def test_partitions_are_small_enough_to_sort_in_memory(gigabytes):
    size_bytes = int(gigabytes * 2**30)
    assert size_bytes / partitions_for(size_bytes) <= 32 * 2**20
