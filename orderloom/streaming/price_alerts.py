"""Alerts on incoming lines whose price is an outlier relative to the SKU's median price."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from orderloom.locations import Location
from orderloom.quality.entry_errors import find_price_outliers, compute_median_prices
from orderloom.schemas import INT, LONG, TEXT, optional, required
from orderloom.scratch import materialize
from orderloom.streaming.sink import AVAILABLE_NOW, Trigger

_ALERTS_SCHEMA = StructType(
    [
        required("batch_seq", LONG),
        required("row_pos", INT),
        optional("order_external_id", TEXT),
        required("sku", TEXT),
        required("unit_price_cents", INT),
        required("median_price", INT),
        required("direction", TEXT),
    ]
)


class PriceAlerts:
    """Joins the stream to static median prices, computed once from the stored ``lines``.

    The job is stateless, and Spark's file sink appends each alert exactly once.
    """

    def __init__(self, lines: DataFrame, location: str):
        self.lines = lines
        self.location = Location(lines.sparkSession, location)

    def start(
        self, stream_df: DataFrame, trigger: Trigger = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start the query on a stream of payload rows. Rows are not validated first."""
        alerts_df = find_price_outliers(stream_df, self._usual_prices).select(
            *_ALERTS_SCHEMA.names
        )
        writer = alerts_df.writeStream.format("parquet").trigger(**trigger)
        checkpoint = self.location / "checkpoints" / "stream"
        return writer.start(
            (self.location / "alerts").path, checkpointLocation=checkpoint.path
        )

    def read(self) -> DataFrame:
        """Return all alerts written so far."""
        return self.location.spark.read.schema(_ALERTS_SCHEMA).parquet(
            (self.location / "alerts").path
        )

    @cached_property
    def _usual_prices(self) -> DataFrame:
        return materialize(compute_median_prices(self.lines))
