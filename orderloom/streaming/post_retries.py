"""Detect client retries: posts that repeat the same body within minutes."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from orderloom.functions.times import MICROS_PER_SECOND, micros_between, time_bucket
from orderloom.operators.frames import union_by_name
from orderloom.operators.sequences import with_window_measures, previous_row
from orderloom.schemas import LONG, TEXT, TIME, required
from orderloom.scratch import materialize
from orderloom.store.layout import TableSpec
from orderloom.store.table_set import Snapshot, TableSet
from orderloom.streaming.sink import AVAILABLE_NOW, Trigger, start_upsert_query

_REQUEST_FIELDS = [required("request_id", LONG), required("received_at", TIME)]
_REQUESTS_SCHEMA = StructType(
    [*_REQUEST_FIELDS, required("digest", TEXT), required("slot", LONG)]
)
_RETRIES_SCHEMA = StructType(
    [
        *_REQUEST_FIELDS,
        required("previous_request_id", LONG),
        required("gap_micros", LONG),
    ]
)


class PostRetries:
    """Flags a request as a retry if the previous one with the same body is ``within`` the limit.

    Duplicate log entries for one request are not retries. Bodies are stored as SHA-256 digests.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        within: timedelta = timedelta(minutes=10),
    ):
        tables = {
            "requests": TableSpec(_REQUESTS_SCHEMA, "slot"),
            "retries": TableSpec(
                _RETRIES_SCHEMA, "request_id", ["request_id"], coarser=8
            ),
        }
        self.tables = TableSet(spark, location, tables)
        self.seconds = int(within.total_seconds())

    def start(
        self, posts: DataFrame, trigger: Trigger = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start the query on a stream of posts, which may arrive out of order."""
        return start_upsert_query(posts, self.tables, self._update, trigger)

    def read(self) -> DataFrame:
        """Return each retry with the previous request's id and the time between the two."""
        return self.tables.snapshot()["retries"]

    def _update(self, batch: DataFrame, base: Snapshot) -> dict[str, DataFrame]:
        """Detect retries among new requests and stored ones in the same or adjacent time buckets.

        A late request can become the predecessor of a stored one, whose retry row is then upserted.
        This can only shorten a gap, so a retry never has to be retracted.
        """
        incoming_df = materialize(
            batch.where(F.col("body").isNotNull())
            .select("request_id", "received_at", F.sha2("body", 256).alias("digest"))
            .distinct()
            .withColumn("slot", time_bucket("received_at", self.seconds))
        )
        lookup_buckets = F.explode(
            F.sequence(F.col("slot") - 1, F.col("slot") + 1)
        ).alias("slot")
        existing_df = materialize(
            base.matching(
                "requests", incoming_df.select("digest", lookup_buckets).distinct()
            )
        )
        new_df = materialize(
            incoming_df.join(existing_df, ["request_id", "received_at"], "left_anti")
        )
        requests_df = with_window_measures(
            union_by_name(new_df.withColumn("is_new", F.lit(True)), existing_df),
            keys=["digest"],
            order=["received_at", "request_id"],
            previous=previous_row("request_id", "received_at", "is_new"),
        )
        gap = micros_between(F.col("previous.received_at"), F.col("received_at"))
        retries_df = (
            requests_df.where(F.col("is_new") | F.col("previous.is_new"))
            .withColumns(
                {"previous_request_id": F.col("previous.request_id"), "gap_micros": gap}
            )
            .where(F.col("gap_micros") <= self.seconds * MICROS_PER_SECOND)
        )
        return {"requests": new_df, "retries": retries_df}
