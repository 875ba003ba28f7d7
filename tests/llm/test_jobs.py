"""Every job runs from the command line and handles empty input tables."""

import pyarrow.parquet as pq
import pytest

from orderloom.llm.__main__ import JOBS, main

TABLES = ["documents", "labels", "pages", "benchmark", "embeddings", "conversations"]


@pytest.mark.parametrize("job", JOBS)
def test_empty_tables_produce_no_rows(spark, sample_tables, tmp_path, job):
    for name in TABLES:
        schema = pq.read_schema(f"{sample_tables}/{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    main([job, str(tmp_path), str(tmp_path / "result")])
    assert spark.read.parquet(str(tmp_path / "result")).count() == 0
