"""Every job runs successfully on empty input tables."""

import pytest

from orderloom.plans.catalog import discover_jobs
from tests.helpers import for_jobs


@pytest.fixture(scope="module")
def tables(empty_tables) -> str:
    return empty_tables


@for_jobs(*discover_jobs())
def test_job_handles_empty_tables(result, job):
    assert result.count() == (4 if job == "order_tables_roundtrip" else 0)
