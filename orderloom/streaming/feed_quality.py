"""Streaming counts of feed rows by day and validation status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from orderloom.functions.times import day_of
from orderloom.operators.backlog import Backlog
from orderloom.operators.frames import union_by_name
from orderloom.schemas import DATE, LONG, TEXT, required
from orderloom.store.layout import TableSpec
from orderloom.store.table_set import Snapshot, TableSet
from orderloom.streaming.sink import AVAILABLE_NOW, Trigger, start_upsert_query

_KEY_COLUMNS = ["sent_day", "status"]
_COUNTS_SCHEMA = StructType(
    [
        required("sent_day", DATE),
        required("status", TEXT),
        required("row_count", LONG),
        required("batch_count", LONG),
    ]
)


class FeedQuality:
    """Maintains daily row and batch counts by validation status.

    A late batch updates the day on which it was sent. All rows of a batch must arrive together.
    """

    def __init__(self, spark: SparkSession, location: str):
        counts_spec = TableSpec(_COUNTS_SCHEMA, "sent_day", _KEY_COLUMNS)
        self.tables = TableSet(spark, location, {"counts": counts_spec}, partitions=1)

    def start(
        self, stream_df: DataFrame, trigger: Trigger = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start the query on a stream of payload rows."""
        return start_upsert_query(stream_df, self.tables, _update, trigger)

    def read(self) -> DataFrame:
        """Return row and batch counts by day and status, with each status's share of daily rows."""
        daily_total = F.sum("row_count").over(Window.partitionBy("sent_day"))
        counts_df = self.tables.snapshot()["counts"]
        return counts_df.withColumn("day_share", F.col("row_count") / daily_total)


def _update(batch: DataFrame, base: Snapshot) -> dict[str, DataFrame]:
    """Add a micro-batch's counts to the stored counts.

    A feed batch never spans micro-batches, so distinct batch counts are additive too.
    """
    new_counts_df = (
        Backlog(batch)
        .validated.groupBy(day_of("sent_at").alias("sent_day"), "status", "batch_seq")
        .agg(F.count("*").alias("row_count"), F.lit(1).alias("batch_count"))
    )
    agg_exprs = [F.sum(name).alias(name) for name in ("row_count", "batch_count")]
    return {
        "counts": union_by_name(new_counts_df, base["counts"])
        .groupBy(*_KEY_COLUMNS)
        .agg(*agg_exprs)
    }
