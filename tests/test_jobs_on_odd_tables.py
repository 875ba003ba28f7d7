"""Reports match their reference SQL on sample tables with many nulls and duplicates."""

import pytest

from orderloom.plans.statements import load_statement
from tests.helpers import assert_rows_equal, for_jobs, run_sql


@pytest.fixture(scope="module")
def tables(data_root) -> str:
    if not (data_root / "odd").is_dir():
        pytest.skip("TEST_DATA_DIR has no folder named odd.")
    return str(data_root / "odd")


@for_jobs(
    "validate_order_rows",
    "line_change_detection",
    "constraint_violations",
    "customer_totals_all_versions",
    "customer_totals_by_range",
    "order_details_latest",
    "orders_by_external_ids",
    "totals_restatement",
    "replace_resent_orders",
    "reopen_archived_orders",
    "stream_customer_totals",
    "stream_order_sessions",
)
def test_job_matches_reference_sql(result, tables, job):
    assert_rows_equal(result, run_sql(tables, load_statement(job))[1])
