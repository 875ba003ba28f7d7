"""The order store: current orders and lines, their version history and the import audit log.

Senders identify an order only by its external id, so lines and versions carry that id too and all
three tables are hash-partitioned on it. Imports and lookups read only the partitions of the orders
they reference, and reports join the tables partition by partition.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom import schemas
from orderloom.functions.money import line_value
from orderloom.functions.times import time_bucket
from orderloom.operators.backlog import ORDER_KEY
from orderloom.operators.frames import fits_broadcast, scanned_bytes, union_by_name
from orderloom.operators.skew import detect_hot_groups
from orderloom.operators.slots import Slots, collect_slots
from orderloom.store.layout import TableSpec, is_skewed, partitions_for, get_shard_count
from orderloom.store.table_set import TableChange, Snapshot, TableSet

ORDER_TABLES = ("orders", "lines", "versions")
REQUEST_KEY = ["request_id", "received_at"]

# Required in every commit, although it is null for orphan rows copied in without their order.
_EXTERNAL_ID_FIELD = schemas.required(ORDER_KEY, schemas.TEXT)
_LINES_SCHEMA = StructType([*schemas.LINES, _EXTERNAL_ID_FIELD])
_VERSIONS_SCHEMA = StructType([*schemas.TRACED_VERSIONS, _EXTERNAL_ID_FIELD])
_ORDER_LEVEL_COLUMNS = ["order_id", "create_date", "update_date"]
_SMALL_TABLE_RATIO = 32

STORE_TABLES = {
    "orders": TableSpec(
        schemas.ORDERS,
        ORDER_KEY,
        ["order_id"],
        sort_by="order_date",
        looked_up_by=["order_id", ORDER_KEY],
    ),
    # Every partition spans the full id range, so sorting alone leaves a row group to scan in each.
    "lines": TableSpec(
        _LINES_SCHEMA,
        ORDER_KEY,
        ["order_line_id"],
        looked_up_by=[ORDER_KEY],
        plain=_ORDER_LEVEL_COLUMNS,
    ),
    "versions": TableSpec(
        _VERSIONS_SCHEMA, ORDER_KEY, looked_up_by=[ORDER_KEY], plain=["order_id"]
    ),
    "audits": TableSpec(schemas.TRACED_AUDITS, "file_name", coarser=_SMALL_TABLE_RATIO),
    "requests": TableSpec(schemas.REQUESTS, "hour", coarser=_SMALL_TABLE_RATIO),
    "surplus_lines": TableSpec(
        schemas.SURPLUS_LINES, "order_id", coarser=_SMALL_TABLE_RATIO
    ),
    "back_outs": TableSpec(schemas.BACK_OUTS, "file_name", coarser=_SMALL_TABLE_RATIO),
}


class CopyMismatch(RuntimeError):
    """Raised when the rows of a copied table do not exactly match its source."""


def order_store(spark: SparkSession, location: str) -> TableSet:
    """Open the store at ``location``. A store that does not exist yet reads as empty."""
    return TableSet(spark, location, STORE_TABLES)


def order_tables(
    snapshot: Snapshot, slots: Slots | None = None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return orders, lines and versions in report argument order, optionally pruned to ``slots``.

    Reports join full tables bucket by bucket without a shuffle, but a bucket cannot be split. If a
    very large order skews a bucket, lines and versions are returned without their external id, so
    that reports shuffle them like a plain extract.
    """
    orders_df, lines_df, versions_df = (
        snapshot.read(name, slots) for name in ORDER_TABLES
    )
    if slots is None and (is_skewed(lines_df) or is_skewed(versions_df)):
        return orders_df, lines_df.drop(ORDER_KEY), versions_df.drop(ORDER_KEY)
    return orders_df, lines_df, versions_df


def tables_near(
    snapshot: Snapshot, external_ids: Iterable[str | None]
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return ``order_tables`` pruned to the partitions of a few ids, without listing the others."""
    external_id_col = F.explode(F.lit(list(external_ids)).cast("array<string>")).alias(
        ORDER_KEY
    )
    external_ids_df = snapshot.source.spark.range(1, numPartitions=1).select(
        external_id_col
    )
    return order_tables(snapshot, collect_slots(external_ids_df, ORDER_KEY))


def with_hour(requests_df: DataFrame) -> DataFrame:
    """Add the ``hour`` partitioning column, which co-locates recent requests."""
    return requests_df.withColumn("hour", time_bucket("received_at", 3600))


def copy_store(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    location: str,
    num_partitions: int = 0,
    verify: bool = True,
) -> Snapshot:
    """Write ``tables`` as a new store. With ``verify``, publish it only if it matches the source.

    Each table keeps its declared schema, and lines and versions gain their order's external id.
    If ``num_partitions`` is not given, it is derived from the table sizes.
    """
    tables_to_enrich = {
        n: t
        for n, t in tables.items()
        if n in ORDER_TABLES[1:] and ORDER_KEY not in t.columns
    }
    id_map_df = (
        tables["orders"].select("order_id", ORDER_KEY) if tables_to_enrich else None
    )
    enriched = {
        **tables,
        **{
            name: t.join(id_map_df, "order_id", "left")
            for name, t in tables_to_enrich.items()
        },
    }
    num_partitions = num_partitions or partitions_for(
        max(map(scanned_bytes, enriched.values()), default=0)
    )
    changes = {
        name: _try_sharded_join(t, id_map_df, num_partitions) or enriched[name]
        for name, t in tables_to_enrich.items()
    }
    table_specs = {
        name: replace(STORE_TABLES[name], schema=t.schema)
        for name, t in enriched.items()
    }
    store = TableSet(spark, location, STORE_TABLES | table_specs, num_partitions)
    staged = store.stage(store.snapshot(0), enriched | changes)
    if verify:
        _validate_copy(
            tables, {name: staged[name].select(t.columns) for name, t in tables.items()}
        )
    return store.publish(staged)


def compute_control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row of control totals per table, for manual reconciliation with another system."""
    measures = {
        "orders": ("created_date", F.unix_date("order_date")),
        "lines": ("create_date", line_value()),
        "versions": ("version_date", F.col("version_number")),
        "audits": ("processed_utc", F.col("considered")),
    }

    def summarize_table(name: str, df: DataFrame) -> DataFrame:
        timestamp_column, amount = measures[name]
        null_count = sum(F.col(column).isNull().cast("int") for column in df.columns)
        return df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.zeroifnull(F.sum(null_count)).alias("null_cells"),
            F.min(timestamp_column).alias("first_write"),
            F.max(timestamp_column).alias("last_write"),
            F.zeroifnull(F.sum(amount)).alias("control_total"),
        )

    return union_by_name(*[summarize_table(name, df) for name, df in tables.items()])


def _try_sharded_join(
    df: DataFrame, id_map_df: DataFrame, num_partitions: int
) -> TableChange | None:
    """Join external ids onto ``df`` so that the join tasks can write without a second shuffle.

    Returns None if the ids can be broadcast, the files would be too small or an order is a hot key.
    """
    num_shards = get_shard_count(union_by_name(df, id_map_df), num_partitions)
    if not num_shards or fits_broadcast(id_map_df) or detect_hot_groups(df, "order_id"):
        return None
    df, id_map_df = (
        side.repartition(num_shards, "order_id") for side in (df, id_map_df)
    )
    # If both sides came directly from a shuffle, Spark would raise their partition count to the
    # session's shuffle partition setting.
    id_map_df = id_map_df.withColumnRenamed("order_id", "_id")
    # A sort-merge join would compete for memory with the sort performed on write.
    joined_df = df.join(
        id_map_df.hint("shuffle_hash"), F.col("order_id") == F.col("_id"), "left"
    )
    return TableChange(
        frozenset(range(num_partitions)), joined_df.drop("_id"), is_shared_out=True
    )


def _validate_copy(*table_sets: Mapping[str, DataFrame]) -> None:
    checksum_dfs = [
        _compute_checksum(name, df)
        for tables in table_sets
        for name, df in tables.items()
    ]
    unmatched_df = (
        union_by_name(*checksum_dfs)
        .groupBy("table", "rows", "checksum")
        .count()
        .where("count = 1")
    )
    if mismatched_tables := sorted({row.table for row in unmatched_df.collect()}):
        raise CopyMismatch(
            f"The copy differs from its source in: {', '.join(mismatched_tables)}"
        )


def _compute_checksum(name: str, df: DataFrame) -> DataFrame:
    """Compute an order-independent checksum of all cells, to compare tables without a shuffle."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = F.xxhash64(
        *df.columns, *[F.col(column).isNull() for column in df.columns]
    )
    return df.agg(
        F.lit(name).alias("table"),
        F.count("*").alias("rows"),
        F.sum(row_hash.cast("decimal(38, 0)")).alias("checksum"),
    )
