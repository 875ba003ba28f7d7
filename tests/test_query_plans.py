"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from orderloom import details_of_external_ids, details_of_order, look_up_orders
from orderloom.plans import backlog, quality, reads, rules, scans
from orderloom.sources.tables import TableFolder
from tests.helpers import get_final_plan, get_initial_plan, settings


@pytest.fixture(autouse=True)
def full_plan_text(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield


@pytest.mark.parametrize(
    "job",
    [
        reads.customer_totals_by_range,
        reads.orders_by_external_ids,
        backlog.customer_totals_as_known,
        backlog.order_change_sets,
        quality.version_import_lineage,
        quality.import_health_daily,
        scans.csv_parse_rejects,
        scans.json_order_scan,
    ],
)
def test_plan_has_no_nested_loop_joins_or_python_udfs(spark, sample_tables, job):
    assert not re.search(
        "Cartesian|NestedLoop|Python|Arrow", get_final_plan(job(spark, sample_tables))
    )


@pytest.mark.parametrize("job", [scans.csv_order_scan, scans.csv_free_form_dates])
def test_files_are_read_in_python_and_parsed_natively_without_joins(
    spark, sample_tables, job
):
    downstream_plan, _ = get_final_plan(job(spark, sample_tables)).split("MapInArrow")
    assert "regexp_extract_all" in downstream_plan
    assert not re.search("Join|Cartesian|Python|Arrow", downstream_plan)


def test_totals_push_down_date_range_and_prune_columns(spark, sample_tables):
    plan = get_final_plan(reads.customer_totals(spark, sample_tables))
    assert "GreaterThanOrEqual(order_date,2024-03-01)" in plan
    assert "LessThanOrEqual(order_date,2026-01-01)" in plan
    assert "sku" not in plan


def test_lookup_pushes_down_order_id_to_all_scans(spark, sample_tables):
    data = TableFolder(spark, sample_tables)
    order_id = data.lines.join(data.versions, "order_id").first().order_id
    plan = get_final_plan(details_of_order(*data.order_tables, order_id))
    assert plan.count(f"EqualTo(order_id,{order_id})") == 3


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (rules.validate_order_rows, 1),
        (quality.duplicate_line_conflicts, 1),
        (quality.reverted_line_changes, 1),
        (quality.rejected_line_recovery, 1),
    ],
)
def test_window_functions_share_one_shuffle(spark, sample_tables, job, shuffles):
    assert (
        get_final_plan(job(spark, sample_tables)).count("Exchange hashpartitioning")
        == shuffles
    )


def test_next_order_version_does_not_reshuffle_by_batch_or_line(spark, sample_tables):
    plan = get_final_plan(backlog.next_order_version(spark, sample_tables))
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((.*)\), [A-Z]", plan)
    assert not [keys for keys in shuffle_keys if "batch_seq" in keys]
    assert not [keys for keys in shuffle_keys if "line_no" in keys]


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (reads.order_details_latest, 3),
        (backlog.line_change_detection, 4),
        (backlog.next_order_version, 8),
    ],
)
def test_shuffle_count_with_broadcast_joins_disabled(
    spark, sample_tables, job, shuffles
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_initial_plan(job(spark, sample_tables))
    assert plan.count("Exchange hashpartitioning") == shuffles
    assert plan.count("payload_rows.parquet") <= 1


@pytest.mark.parametrize("look_up", [details_of_external_ids, look_up_orders])
def test_lookup_by_external_id_pushes_down_order_id_to_all_scans(
    spark, sample_tables, look_up
):
    data = TableFolder(spark, sample_tables)
    order = data.orders.first()
    plan = get_initial_plan(
        look_up(*data.order_tables, [order.order_external_id, "unknown"])
    )
    assert (
        plan.count(f"EqualTo(order_id,{order.order_id})") == plan.count("FileScan") == 3
    )
