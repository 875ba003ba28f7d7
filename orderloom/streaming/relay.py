"""Pre-aggregate a stream with batch operators before it reaches Spark's state store.

A streaming query cannot run the window functions that validate rows, or pre-aggregate a hot key
before a stateful operator. Instead, an upstream query transforms each micro-batch as a static
DataFrame and writes the result to files, which a downstream query reads.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.locations import Location
from orderloom.operators.frames import create_empty_df
from orderloom.session import DEFAULTS
from orderloom.streaming.sink import Trigger, append_once

_QUERY_NAME = "relay"
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"


@dataclass(frozen=True)
class ChainedQueries:
    """An upstream and a downstream query that are awaited and stopped together."""

    first: StreamingQuery
    second: StreamingQuery

    def awaitTermination(self) -> None:
        """Wait for the downstream query to terminate, raising if either query fails."""
        while not self.second.awaitTermination(1):
            if error := self.first.exception():
                self.second.stop()
                raise error

    def processAllAvailable(self) -> None:
        self.first.processAllAvailable()
        self.second.processAllAvailable()

    def stop(self) -> None:
        self.first.stop()
        self.second.stop()


def chain_queries(
    stream_df: DataFrame,
    location: Location,
    transform_fn: Callable[[DataFrame], DataFrame],
    start_downstream: Callable[[DataFrame], StreamingQuery],
    trigger: Trigger,
) -> ChainedQueries:
    """Apply ``transform_fn`` to each micro-batch and pass the output downstream exactly once.

    ``start_downstream`` starts the query that consumes the output. With an ``availableNow`` or
    ``once`` trigger, this function blocks until the upstream query has caught up.
    """
    spark = stream_df.sparkSession
    relay_dir = location / _QUERY_NAME
    reader = spark.readStream.schema(
        transform_fn(create_empty_df(spark, stream_df.schema)).schema
    )
    upstream = append_once(stream_df, location, _QUERY_NAME, trigger, transform_fn)
    if trigger.get("availableNow") or trigger.get("once"):
        upstream.awaitTermination()
    with _default_to_rocksdb(spark):
        return ChainedQueries(
            upstream,
            start_downstream(reader.parquet(relay_dir.path, recursiveFileLookup=True)),
        )


def accumulate_state(stream_df: DataFrame, array_col: str) -> DataFrame:
    """Accumulate the arrays in ``array_col`` in the state store, keyed by all other columns.

    In update mode, each key in a micro-batch is emitted once, with its sorted elements ``before``
    and ``after`` that micro-batch. This is a native aggregation, so no data passes through Python.
    """
    # In a streaming query this is the micro-batch timestamp, both before and after the aggregation.
    batch_time = F.current_timestamp()
    keys = stream_df.drop(array_col).columns
    timestamped_df = stream_df.select(
        *keys, F.struct(batch_time.alias("at"), array_col).alias("arrival")
    )
    state_df = timestamped_df.groupBy(*keys).agg(
        F.collect_list("arrival").alias("arrivals")
    )
    previous_arrivals = F.filter(
        "arrivals", lambda arrival: arrival["at"] != batch_time
    )
    return state_df.select(
        *keys,
        F.sort_array(F.flatten(previous_arrivals[array_col])).alias("before"),
        F.sort_array(F.flatten(F.col("arrivals")[array_col])).alias("after"),
    )


@contextmanager
def _default_to_rocksdb(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB for queries started in this block, unless a state store provider is set."""
    if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None):
        yield
        return
    spark.conf.set(_STATE_STORE_PROVIDER_KEY, DEFAULTS[_STATE_STORE_PROVIDER_KEY])
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_PROVIDER_KEY)
