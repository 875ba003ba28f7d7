"""Predicate pushdown limits small imports and lookups to a few row groups at any partition size."""

import pytest
from pyspark.sql import functions as F

import orderloom
from orderloom import copy_store, order_tables, schemas
from orderloom.ingest.batches import build_post_batches
from orderloom.ingest.run import ImportRun
from orderloom.operators.frames import conform_to_schema
from orderloom.operators.order_joins import filter_by_external_ids
from orderloom.operators.pushdown import (
    MAX_PUSHDOWN_KEYS,
    collect_pushdown_keys,
    keys_to_push,
)
from orderloom.reports import details
from orderloom.scratch import materialize
from orderloom.sources.drop_folder import DropFolder
from orderloom.store.order_store import ORDER_TABLES, STORE_TABLES
from tests.helpers import (
    NOON,
    assert_rows_equal,
    count_jobs,
    csv_text,
    create_df,
    line,
    posts,
    get_max_scanned_rows,
    collect_tuples,
)

ORDER = "order_external_id"
ORDERS = 100_000
GROUP_ROWS = 500
EXTERNAL_IDS = [f"PO-{number}" for number in range(7, ORDERS, 3_400)]


@pytest.fixture(scope="module")
def large(spark, tmp_path_factory):
    """Store synthetic orders (one line and version each) in two partitions of many row groups."""
    base_line = line()
    external_id = F.concat(F.lit("PO-"), "id")
    timestamp_cols = ["created_date", "create_date", "update_date", "version_date"]
    id_cols = ["order_id", "order_line_id", "order_version_id"]
    values = (
        base_line
        | dict.fromkeys(timestamp_cols, NOON)
        | {"quantity": base_line["qty"], "version_number": 1}
    )
    columns = {column: F.lit(value) for column, value in values.items()} | {
        ORDER: external_id
    }
    columns |= {
        column: F.md5(F.concat(F.lit(column), external_id)) for column in id_cols
    }
    df = spark.range(ORDERS).withColumns(columns)
    tables = {
        table: conform_to_schema(df, STORE_TABLES[table].schema)
        for table in ORDER_TABLES
    }
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("orderloom.store.layout._GROUP_ROWS", GROUP_ROWS)
        return copy_store(
            spark, tables, str(tmp_path_factory.mktemp("large")), 2, verify=False
        )


def table(spark, rows, schema):
    return materialize(create_df(spark, rows, schema).coalesce(1))


def test_pushdown_keys_are_collected_only_within_count_and_length_limits(spark):
    def collect_keys(*keys):
        return collect_pushdown_keys(create_df(spark, zip(keys), "key string"), "key")

    assert collect_keys("b", None, "", "b", "it's") == ["", "b", "it's"]
    assert collect_keys(None) == []
    assert len(collect_keys(*map(str, range(MAX_PUSHDOWN_KEYS)))) == MAX_PUSHDOWN_KEYS
    assert collect_keys(*map(str, range(MAX_PUSHDOWN_KEYS + 1))) is None
    assert collect_keys("a", "x" * 5000) is None


def test_pushdown_triggers_no_job_for_similarly_sized_tables(spark, large):
    tables = order_tables(large)
    assert count_jobs(spark, keys_to_push, tables[0], ORDER, tables) == 0


def test_pushdown_filter_and_join_return_same_rows(spark, large):
    few_ids = [*EXTERNAL_IDS, EXTERNAL_IDS[0], None, "po-7", "unknown"]
    many_ids = [*few_ids, *map(str, range(MAX_PUSHDOWN_KEYS))]
    key_dfs = [table(spark, zip(ids), f"{ORDER} string") for ids in (few_ids, many_ids)]
    for filtered, joined in zip(
        *[filter_by_external_ids(order_tables(large), key_df) for key_df in key_dfs]
    ):
        assert filtered.columns == joined.columns and filtered.count() == len(
            EXTERNAL_IDS
        )
        assert_rows_equal(filtered, collect_tuples(joined))
        assert get_max_scanned_rows(filtered) < ORDERS / 5


def test_change_detection_scans_only_row_groups_of_imported_orders(spark, large):
    body = [
        line(order_external_id=external_id)
        for external_id in ("PO-7", "PO-50000", "PO-new")
    ]
    request = posts(spark, {1: [*body, line(order_external_id="PO-99999", qty=4)]})
    run = ImportRun(spark, large.source.location.path)
    merge = run.compare(large, build_post_batches(request, run.options)).merge
    expected = {"PO-7": "unchanged", "PO-50000": "unchanged", "PO-new": "new"}
    assert dict(collect_tuples(merge.changes, ORDER, "change_type")) == expected | {
        "PO-99999": "changed"
    }
    assert get_max_scanned_rows(merge.lines) <= 8 * GROUP_ROWS


@pytest.mark.parametrize("by_id", [False, True])
def test_small_lookup_log_scans_few_rows_per_table(spark, large, by_id):
    order_ids = dict(
        collect_tuples(
            large["orders"].where(F.col(ORDER).isin(EXTERNAL_IDS)), ORDER, "order_id"
        )
    )
    requests = list(enumerate(EXTERNAL_IDS * 2))
    log = [
        (lookup_id, NOON, order_ids[key].upper(), [key, None, "unknown"])
        for lookup_id, key in requests
    ]
    lookups = table(spark, [*log, (-1, NOON, "unknown", None)], schemas.ORDER_LOOKUPS)
    run_lookups = (
        details.answer_log_by_id if by_id else details.answer_log_by_external_ids
    )

    responses = run_lookups(lookups, order_tables(large), all_versions=True)
    assert_rows_equal(responses.select("lookup_id", ORDER), requests)
    assert get_max_scanned_rows(responses) < ORDERS / 5
    assert (
        run_lookups(lookups.where("lookup_id = -1"), order_tables(large)).count() == 0
    )


def test_id_list_lookup_skips_non_matching_row_groups(large):
    result = orderloom.details_of_external_ids(*order_tables(large), EXTERNAL_IDS)
    assert_rows_equal(result.select(ORDER), zip(EXTERNAL_IDS))
    assert get_max_scanned_rows(result) < ORDERS / 5


def test_numbering_small_file_listing_triggers_no_job(spark, drop):
    for name in ("b.csv", "a.csv"):
        (drop / name).write_text(csv_text(line()))
    listing = DropFolder(spark, str(drop)).listing()
    assert count_jobs(spark, listing.numbered) == 0
    numbered = listing.numbered(after=5)
    assert numbered.numbers == range(6, 8)
    assert_rows_equal(
        numbered.files.select("file_name", "file_seq"), [("a.csv", 6), ("b.csv", 7)]
    )
