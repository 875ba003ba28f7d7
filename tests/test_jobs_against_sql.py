"""Each job with an equivalent SQL statement matches DuckDB's result for that statement."""

from orderloom.plans.statements import load_statement, list_statement_names
from tests.helpers import assert_rows_equal, for_jobs, run_sql


@for_jobs(*list_statement_names())
def test_job_matches_reference_sql(result, tables, job):
    columns, expected = run_sql(tables, load_statement(job))
    assert expected
    assert result.columns == columns
    assert_rows_equal(result, expected)
