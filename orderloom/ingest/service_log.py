"""Replay a service log of posts and lookups against a store.

Rather than replaying entries one at a time, a single import applies all posts and yields each
order's state after every write. An as-of join then matches each lookup to the latest state at or
before its timestamp.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.ingest.batches import build_post_batches
from orderloom.ingest.options import DEFAULT_OPTIONS, ImportOptions
from orderloom.ingest.run import ImportRun
from orderloom.operators.backlog import ORDER_KEY
from orderloom.operators.frames import union_by_name
from orderloom.operators.order_joins import filter_by_external_ids
from orderloom.operators.pushdown import collect_pushdown_keys, build_pushdown_filter
from orderloom.operators.sequences import with_window_measures, previous_non_null
from orderloom.operators.slots import materialize_with_slots
from orderloom.reports.totals import order_summaries
from orderloom.scratch import materialize
from orderloom.store.order_store import order_tables
from orderloom.store.table_set import Snapshot

_STATE_COLUMNS = [
    "order_date",
    "version_number",
    "line_count",
    "total",
    "last_request_id",
]


def replay_service_log(
    posts: DataFrame,
    lookups: DataFrame,
    store: str,
    options: ImportOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Apply ``posts`` as ``import_posts`` does, and resolve each lookup as of its ``requested_at``.

    A lookup sees the store's initial state plus exactly the posts received at or before that time.
    It matches orders by ``external_ids`` (exact match) and by the ``order_id`` of a pre-existing
    order (case-insensitive). The result has one row per lookup and matched order that had a line
    and a version at that time, with its date, latest version, ``line_count``, ``total`` and the
    ``last_request_id`` that wrote it.

    Either log may be empty, and lookups are read-only. Only the partitions of the requested orders
    are read, except that resolving internal ids searches all partitions of ``orders``.
    """
    if options.archive:
        raise ValueError(
            "Lookups are answered from the live store alone, without its archive."
        )
    run = ImportRun(posts.sparkSession, store, options)
    run.apply(build_post_batches(run.pending_posts(posts), options))
    base, merge = run.last.base, run.last.merge

    requested, slots = materialize_with_slots(
        _get_requested_orders(lookups, base), ORDER_KEY
    )
    external_ids = materialize(requested.select(ORDER_KEY).distinct())
    initial_states = order_summaries(
        *filter_by_external_ids(order_tables(base, slots), external_ids)
    )
    request_columns = {
        "time": F.col("batch_seq.time"),
        "last_request_id": F.col("batch_seq.number"),
    }
    [writes] = filter_by_external_ids(
        [merge.history().withColumns(request_columns)], external_ids
    )
    # Initial states have a null time, and all states have a null lookup_id. Nulls sort first.
    states = union_by_name(initial_states, writes).select(
        ORDER_KEY, "time", "last_request_id", F.struct(*_STATE_COLUMNS).alias("state")
    )
    timeline = with_window_measures(
        materialize(union_by_name(states, requested)),
        keys=[ORDER_KEY],
        order=["time", "lookup_id", "last_request_id"],
        seen=previous_non_null(F.col("state")),
    )
    results = timeline.where(F.col("lookup_id").isNotNull()).select(
        "lookup_id", ORDER_KEY, "seen.*"
    )
    return results.where(
        (F.col("line_count") > 0) & F.col("version_number").isNotNull()
    )


def _get_requested_orders(lookups: DataFrame, base: Snapshot) -> DataFrame:
    """Return the distinct ``lookup_id``, ``time`` and external id of every requested order."""
    lookup_columns = ["lookup_id", F.col("requested_at").alias("time")]
    requested = lookups.select(
        *lookup_columns, F.explode("external_ids").alias(ORDER_KEY)
    ).dropna()
    id_lookups = lookups.select(
        *lookup_columns, F.lower("order_id").alias("order_id")
    ).dropna()
    if (order_ids := collect_pushdown_keys(id_lookups, "order_id")) != []:
        orders = (
            base["orders"].where(build_pushdown_filter("order_id", order_ids))
            if order_ids
            else base["orders"]
        )
        requested = union_by_name(
            requested, id_lookups.join(orders, "order_id").select(*requested.columns)
        )
    return requested.distinct()
