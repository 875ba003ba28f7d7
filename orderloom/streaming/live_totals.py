"""Customer totals, updated incrementally as lines are re-sent, amended and reassigned."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from orderloom.operators.backlog import LINE_KEY, ORDER_KEY, Backlog
from orderloom.operators.frames import union_by_name
from orderloom.reports.restatements import line_state
from orderloom.schemas import LONG, TEXT, required
from orderloom.scratch import materialize
from orderloom.store.layout import TableSpec
from orderloom.store.table_set import Snapshot, TableSet
from orderloom.streaming.relay import ChainedQueries, chain_queries, accumulate_state
from orderloom.streaming.sink import AVAILABLE_NOW, Trigger, start_upsert_query

_TOTALS_SCHEMA = StructType(
    [
        required("customer_code", TEXT),
        required("line_count", LONG),
        required("total", LONG),
    ]
)
# Maximum line numbers per state store entry, regardless of order size.
_LINES_PER_ENTRY = 256


class LiveTotals:
    """Maintains customer totals, counting each line once using its latest valid row by batch.

    Batches may arrive out of order, but all rows of a batch must arrive together. Spark's state
    store keeps each line's latest values from every micro-batch that contained it, so a
    micro-batch only touches its own orders. Only the resulting deltas are applied to the totals
    table, whose partition count is set by ``partitions``.
    """

    def __init__(self, spark: SparkSession, location: str, partitions: int = 8):
        totals_spec = TableSpec(_TOTALS_SCHEMA, "customer_code", ["customer_code"])
        self.tables = TableSet(spark, location, {"totals": totals_spec}, partitions)

    def start(
        self, stream_df: DataFrame, trigger: Trigger = AVAILABLE_NOW
    ) -> ChainedQueries:
        """Start the queries on a stream of payload rows."""

        def start_downstream(lines_df: DataFrame) -> StreamingQuery:
            deltas_df = _compute_line_deltas(accumulate_state(lines_df, "lines"))
            return start_upsert_query(deltas_df, self.tables, _add_to_totals, trigger)

        return chain_queries(
            stream_df,
            self.tables.location,
            _get_latest_lines,
            start_downstream,
            trigger,
        )

    def read(self) -> DataFrame:
        """Return ``line_count`` and ``total`` for each customer with at least one line."""
        return self.tables.snapshot()["totals"].where(F.col("line_count") > 0)


def _get_latest_lines(batch: DataFrame) -> DataFrame:
    def build_state_entries(backlog: Backlog) -> DataFrame:
        latest_df = backlog.valid.groupBy(*LINE_KEY).agg(
            F.max(line_state()).alias("line")
        )
        entry_id = F.floor(F.col("line_no") / _LINES_PER_ENTRY).alias("entry")
        lines_df = latest_df.select(
            ORDER_KEY, entry_id, F.struct("line_no", "line.*").alias("line")
        )
        return lines_df.groupBy(ORDER_KEY, "entry").agg(
            F.collect_list("line").alias("lines")
        )

    return Backlog(batch).per_order(build_state_entries)


def _compute_line_deltas(state_df: DataFrame) -> DataFrame:
    """Emit deltas that retract each state entry's previous lines and add its current lines."""

    def build_deltas(versions: Column, sign: int) -> Column:
        def is_latest(line: Column, index: Column) -> Column:
            return ~F.get(versions, index + 1)["line_no"].eqNullSafe(line["line_no"])

        def to_delta(line: Column) -> Column:
            values = (
                line["customer_code"],
                F.lit(sign).cast("long"),
                line["total"] * sign,
            )
            return F.struct(
                *[
                    value.alias(name)
                    for value, name in zip(values, _TOTALS_SCHEMA.names)
                ]
            )

        return F.transform(F.filter(versions, is_latest), to_delta)

    deltas = F.concat(
        build_deltas(F.col("before"), -1), build_deltas(F.col("after"), 1)
    )
    return state_df.select(F.inline(deltas))


def _add_to_totals(bookings: DataFrame, base: Snapshot) -> dict[str, DataFrame]:
    agg_exprs = [F.sum(name).alias(name) for name in ("line_count", "total")]
    deltas_df = materialize(bookings.groupBy("customer_code").agg(*agg_exprs))
    existing_df = base.matching("totals", deltas_df.select("customer_code"))
    return {
        "totals": union_by_name(deltas_df, existing_df)
        .groupBy("customer_code")
        .agg(*agg_exprs)
    }
