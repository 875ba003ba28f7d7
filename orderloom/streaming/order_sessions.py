"""Sessionize order activity to show when an order has stopped changing."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.text import has_text
from orderloom.functions.times import (
    MICROS_PER_SECOND,
    micros_between,
    timestamp_literal,
    time_bucket,
)
from orderloom.locations import Location
from orderloom.operators.backlog import ORDER_KEY
from orderloom.streaming.relay import ChainedQueries, chain_queries, accumulate_state
from orderloom.streaming.sink import AVAILABLE_NOW, Trigger, append_once

# Timestamps in state are microseconds since this date, which avoids time zone conversions.
_EPOCH = date(1970, 1, 1)
_SESSION_COLUMNS = ["first_sent", "last_sent", "row_count", "last_batch"]
_ENTRIES_SCHEMA = ", ".join(
    [f"{ORDER_KEY} string", *(f"{name} long" for name in _SESSION_COLUMNS), "sign int"]
)
_TABLE_NAME = "sessions"


class OrderSessions:
    """Maintains per-order sessions, which end after inactivity longer than ``gap``.

    A late row can merge two sessions. Each order's activity intervals are kept in Spark's state
    store, so a micro-batch only touches its own orders. The ``sessions`` table is an append-only
    changelog: new sessions have a ``sign`` of 1, and those they replace are retracted with -1.
    """

    def __init__(
        self, spark: SparkSession, location: str, gap: timedelta = timedelta(hours=48)
    ):
        self.location = Location(spark, location)
        self.table = self.location / _TABLE_NAME
        self.gap_seconds = int(gap.total_seconds())

    def start(
        self, stream_df: DataFrame, trigger: Trigger = AVAILABLE_NOW
    ) -> ChainedQueries:
        """Start the queries on a stream of payload rows, which may arrive out of order."""

        def start_downstream(intervals_df: DataFrame) -> StreamingQuery:
            changelog_df = self._entries(accumulate_state(intervals_df, "spans"))
            return append_once(
                _with_timestamps(changelog_df), self.location, _TABLE_NAME, trigger
            )

        return chain_queries(
            stream_df, self.location, self._spans, start_downstream, trigger
        )

    def read(self) -> DataFrame:
        """Return all sessions, including open ones."""
        schema = _ENTRIES_SCHEMA.replace("_sent long", "_sent timestamp_ntz")
        reader = self.location.spark.read.schema(schema)
        changelog_df = reader.parquet(self.table.path, recursiveFileLookup=True)
        net_df = changelog_df.groupBy(ORDER_KEY, *_SESSION_COLUMNS).agg(
            F.sum("sign").alias("sign")
        )
        return net_df.where(F.col("sign") > 0).drop("sign")

    def _spans(self, batch: DataFrame) -> DataFrame:
        """Pre-aggregate rows into one activity interval per order and time bucket.

        Buckets are as wide as the gap, so an order's rows in one bucket always share a session.
        This limits even a hot key to one interval per bucket in each micro-batch.
        """
        sent_micros = micros_between(timestamp_literal(_EPOCH), F.col("sent_at"))
        agg_exprs = [
            F.min(sent_micros),
            F.max(sent_micros),
            F.count("*"),
            F.max("batch_seq"),
        ]
        grouped = batch.where(has_text(ORDER_KEY)).groupBy(
            ORDER_KEY, time_bucket("sent_at", self.gap_seconds)
        )
        aliased_exprs = [
            expr.alias(name) for expr, name in zip(agg_exprs, _SESSION_COLUMNS)
        ]
        return grouped.agg(*aliased_exprs).select(
            ORDER_KEY, F.array(F.struct(*_SESSION_COLUMNS)).alias("spans")
        )

    def _entries(self, state_df: DataFrame) -> DataFrame:
        """Build changelog rows by diffing each order's sessions before and after a micro-batch."""
        gap_micros = self.gap_seconds * MICROS_PER_SECOND
        sessions_df = state_df.withColumns(
            {n: _sessionize(F.col(n), gap_micros) for n in ("before", "after")}
        )

        def diff_sessions(left_col: str, right_col: str, sign: int) -> Column:
            unmatched = F.array_except(left_col, right_col)
            return F.transform(
                unmatched, lambda session: session.withField("sign", F.lit(sign))
            )

        changes = F.concat(
            diff_sessions("after", "before", 1), diff_sessions("before", "after", -1)
        )
        return sessions_df.select(ORDER_KEY, F.inline(changes))


def _sessionize(intervals: Column, gap_micros: int) -> Column:
    """Merge sorted intervals that are at most ``gap_micros`` apart into sessions."""

    def merge_interval(sessions: Column, interval: Column) -> Column:
        last = F.try_element_at(sessions, F.lit(-1))
        merged = F.struct(
            last["first_sent"].alias("first_sent"),
            F.greatest(last["last_sent"], interval["last_sent"]).alias("last_sent"),
            (last["row_count"] + interval["row_count"]).alias("row_count"),
            F.greatest(last["last_batch"], interval["last_batch"]).alias("last_batch"),
        )
        updated = F.concat(F.slice(sessions, 1, F.size(sessions) - 1), F.array(merged))
        is_within_gap = interval["first_sent"] - last["last_sent"] <= gap_micros
        return F.when(is_within_gap, updated).otherwise(
            F.concat(sessions, F.array(interval))
        )

    return F.aggregate(intervals, F.slice(intervals, 1, 0), merge_interval)


def _with_timestamps(df: DataFrame) -> DataFrame:
    epoch = timestamp_literal(_EPOCH)
    microsecond = F.expr("INTERVAL 1 MICROSECOND")
    return df.withColumns(
        {name: epoch + F.col(name) * microsecond for name in _SESSION_COLUMNS[:2]}
    )
