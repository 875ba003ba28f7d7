"""Materialize intermediate results in shared storage so that they survive executor loss."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from orderloom.locations import Location, ManagedFolder

LOCAL_SCRATCH_ENV_VAR = "ORDERLOOM_SCRATCH"
# Codec for tables that grow with a feed. It compresses their repeated IDs and codes much better.
COMPACT_CODEC = "zstd"
_WAREHOUSE_DIR_KEY = "spark.sql.warehouse.dir"

_workspace: ContextVar[Location | None] = ContextVar("workspace", default=None)


def get_shared_folder(spark: SparkSession) -> Location:
    """The folder named by ``spark.checkpoint.dir``, which a cluster must set.

    A local session may name a folder in the environment variable ``ORDERLOOM_SCRATCH`` instead.
    One that names none keeps its scratch tables beside its other tables, in its warehouse.
    """
    sc = spark.sparkContext
    if path := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return Location(spark, path)
    if not sc.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return Location(
        spark,
        os.environ.get(LOCAL_SCRATCH_ENV_VAR) or spark.conf.get(_WAREHOUSE_DIR_KEY),
    )


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the current workspace, or in the shared folder if there is none."""
    parent = _workspace.get() or get_shared_folder(spark)
    return (parent / _generate_unique_name(label)).path


def materialize(rows: DataFrame, codec: str | None = None) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and return a DataFrame that reads it.

    Besides truncating the lineage, this enables column pruning downstream and gives Spark accurate
    size statistics, so that a join broadcasts the table only when it really is small.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    rows.write.parquet(path, compression=codec)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, codec: str | None = None, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and collect aggregate metrics during the write, without an extra job."""
    observation = Observation()
    metric_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    observed_rows = rows.observe(observation, *metric_exprs)
    table = materialize(observed_rows, codec) if codec else materialize(observed_rows)
    return table, observation.get


@contextmanager
def workspace(spark: SparkSession) -> Iterator[None]:
    """Write the block's scratch tables to a temporary folder that is removed on success.

    DataFrames that read those tables must not outlive the block. The tables are retained on
    failure because the exception may refer to them.
    """
    folder = ManagedFolder.beneath(
        get_shared_folder(spark), _generate_unique_name("workspace")
    )
    token = _workspace.set(folder)
    try:
        yield
    finally:
        _workspace.reset(token)
    folder.remove()


def _generate_unique_name(label: str) -> str:
    return f"orderloom-{label}-{uuid.uuid4().hex}"
