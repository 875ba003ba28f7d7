"""Shared test data builders and assertion helpers."""

from __future__ import annotations

import json
from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderloom import schemas

HEADER = ",".join(schemas.PAYLOAD.names)
NOON = datetime(2025, 7, 1, 12)
OLD_TIMESTAMP = datetime(2024, 3, 1)


def for_jobs(*job_names: str):
    """Parametrize a test to check the ``result`` of each given job."""
    return pytest.mark.parametrize("job", job_names)


def line(**overrides) -> dict:
    """Build a valid submitted order line with optional field overrides."""
    return {
        "order_external_id": "PO-1",
        "customer_code": "ACME",
        "order_date": date(2025, 6, 30),
        "line_no": 1,
        "sku": "BOLT",
        "qty": 3,
        "unit_price_cents": 250,
        "currency": "ZAR",
    } | overrides


def stored_order(
    order_id: str, order_date=OLD_TIMESTAMP.date(), created=OLD_TIMESTAMP, modified=None
) -> tuple:
    """Build a stored order row, using the uppercased order ID as its external ID."""
    return order_id, order_id.upper(), order_date, created, modified


def stored_line(
    line_id: str,
    order_id: str,
    line_no: int = 1,
    *,
    customer="ACME",
    sku="BOLT",
    quantity=1,
    price=100,
    currency="ZAR",
    updated=OLD_TIMESTAMP,
) -> tuple:
    return (
        line_id,
        order_id,
        customer,
        line_no,
        sku,
        quantity,
        price,
        currency,
        OLD_TIMESTAMP,
        updated,
    )


def stored_version(
    version_id: str, order_id: str, version_no: int = 1, time=OLD_TIMESTAMP
) -> tuple:
    return version_id, order_id, version_no, time


def csv_text(*lines: dict) -> str:
    records = [
        ",".join("" if v is None else str(v) for v in row.values()) for row in lines
    ]
    return "\n".join([HEADER, *records, ""])


def create_df(spark, rows, schema):
    """Create a DataFrame from dicts or tuples."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def payload_rows(spark, *batches: list[dict], first: int = 1):
    """Create a DataFrame of ``line`` batches, numbered from ``first`` and sent an hour apart."""
    rows = [
        {"batch_seq": seq, "row_pos": pos, "sent_at": NOON + timedelta(hours=seq)} | row
        for seq, batch in enumerate(batches, first)
        for pos, row in enumerate(batch, 1)
    ]
    return create_df(spark, rows, schemas.PAYLOAD_ROWS)


def posts(spark, bodies: dict[int, list[dict] | str | None]):
    """Create a DataFrame of API requests, using each ID as its offset in minutes from ``NOON``."""
    rows = [
        (
            key,
            NOON + timedelta(minutes=key),
            json.dumps(b, default=str) if type(b) is list else b,
        )
        for key, b in bodies.items()
    ]
    return create_df(spark, rows, schemas.API_POSTS)


def read_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Query the Parquet tables in ``data_dir`` with DuckDB and return column names and rows."""
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {file.stem} AS SELECT * FROM '{file}'")
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def dicts(result) -> list[dict]:
    return result.toArrow().to_pylist()


def collect_tuples(result, *columns: str) -> list[tuple]:
    return [tuple(row.values()) for row in dicts(result.select(*columns or "*"))]


def assert_rows_equal(result, expected) -> None:
    """Assert rows match in any order, counting duplicates. Dicts use the result's columns."""
    columns = result.columns
    expected_rows = [
        [row[name] for name in columns] if isinstance(row, dict) else row
        for row in expected
    ]
    actual_rows = Counter(map(_round_if_float, collect_tuples(result)))
    expected_rows = Counter(map(_round_if_float, expected_rows))
    unexpected = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (unexpected[:5], missing[:5]) == ([], [])


def get_final_plan(result) -> str:
    """Execute the query and return its final physical plan."""
    result.collect()
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_initial_plan(result) -> str:
    """Return the pre-execution physical plan, before AQE can switch to broadcast joins."""
    return result._jdf.queryExecution().executedPlan().toString()


def get_max_scanned_rows(result) -> int:
    """Return the maximum row count of any Parquet scan, before Spark's post-scan filter."""
    with settings(result.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        replanned_df = result.select("*")
        replanned_df.collect()
    leaves = replanned_df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [leaves.apply(i) for i in range(leaves.size())]
    parquet_scans = [
        scan for scan in scans if scan.nodeName().startswith("Scan parquet")
    ]
    return max(scan.metrics().apply("numOutputRows").value() for scan in parquet_scans)


def count_jobs(spark, action, *args) -> int:
    """Count the Spark jobs triggered by an action, including concurrent jobs."""
    sc, group_id = spark.sparkContext, str(uuid4())
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        action(*args)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(group_id))


@contextmanager
def settings(spark, values: dict[str, str]):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _round_if_float(value):
    if isinstance(value, dict):
        return _round_if_float(list(value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_round_if_float, value))
    return float(f"{value:.10g}") if isinstance(value, float) else value
