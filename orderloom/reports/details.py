"""Order details: lines joined to their order and its versions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.times import timestamp_literal, utc_now
from orderloom.operators.backlog import ORDER_KEY
from orderloom.operators.changes import LINE_VALUE_COLUMNS
from orderloom.operators.frames import attach
from orderloom.operators.order_joins import join_by_order, get_order_grouping_keys
from orderloom.operators.pushdown import build_pushdown_filter, keys_to_push
from orderloom.operators.skew import (
    NO_HOT_GROUPS,
    HotGroups,
    detect_hot_groups,
    salted_join,
)
from orderloom.schemas import VERSIONS

DETAIL_COLUMNS = [
    "order_id",
    "order_external_id",
    "order_date",
    "order_created_date",
    "order_modified_date",
    "order_line_id",
    "customer_code",
    "line_no",
    "sku",
    "quantity",
    "unit_price_cents",
    "currency",
    "order_line_create_date",
    "order_line_update_date",
    "order_version_id",
    "version_number",
    "version_date",
]

_QUALIFIED_NAMES = {
    "created_date": "order_created_date",
    "modified_date": "order_modified_date",
    "create_date": "order_line_create_date",
    "update_date": "order_line_update_date",
}


def dated_within(
    orders: DataFrame, start: datetime | date, end: datetime | date | None = None
) -> DataFrame:
    """Return orders dated from ``start`` to ``end``, inclusive. ``end`` defaults to now.

    Order dates are compared as midnight timestamps, so a ``start`` of 09:00 excludes that day.
    """
    return orders.where(
        F.col("order_date").between(
            timestamp_literal(start), timestamp_literal(end or utc_now())
        )
    )


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return each order's highest-numbered version, breaking ties by latest time, then highest id."""
    version = F.struct("version_number", "version_date", "order_version_id")
    grouping_keys = get_order_grouping_keys(versions)
    return (
        versions.groupBy(*grouping_keys)
        .agg(F.max(version).alias("v"))
        .select(*grouping_keys, "v.*")
    )


def order_details(
    orders: DataFrame, lines: DataFrame, versions: DataFrame, all_versions: bool = False
) -> DataFrame:
    """Return one row per line, joined to its order and that order's latest version.

    With ``all_versions``, each line appears once per version. Versions do not store line values,
    so all of those rows show the current values. Orders without lines or versions are excluded.
    """
    return _join_order_tables(
        orders, lines, versions, all_versions, NO_HOT_GROUPS
    ).select(*DETAIL_COLUMNS)


def details_of_order(
    orders: DataFrame,
    lines: DataFrame,
    versions: DataFrame,
    order_id: str,
    all_versions: bool = False,
) -> DataFrame:
    """Return the details of one order. The id is case-insensitive and pushed down to all three scans.

    In a store, the external id is first looked up using the Bloom filters on ``orders``, which
    prunes the scans to a single bucket.
    """
    return order_details(
        *_push_down_order_ids(orders, lines, versions, [order_id.lower()]), all_versions
    )


def details_of_external_ids(
    orders: DataFrame,
    lines: DataFrame,
    versions: DataFrame,
    external_ids: Iterable[str],
    all_versions: bool = False,
) -> DataFrame:
    """Return order details for a short list of external ids, matched exactly."""
    return order_details(
        *_push_down_external_ids(orders, lines, versions, external_ids), all_versions
    )


def look_up_orders(
    orders: DataFrame,
    lines: DataFrame,
    versions: DataFrame,
    external_ids: Iterable[str | None],
) -> DataFrame:
    """Return one row per requested order, with its ``order_lines`` and ``versions`` as nested arrays.

    Intended for a short list of external ids, matched exactly. Null ids, unknown ids and orders
    without lines or versions produce no rows.
    """
    orders, lines, versions = _push_down_external_ids(
        orders, lines, versions, external_ids
    )

    def collect_by_order(
        rows: DataFrame, output_column: str, *fields: str
    ) -> DataFrame:
        sorted_structs = F.sort_array(F.collect_list(F.struct(*fields)))
        return rows.groupBy(*get_order_grouping_keys(rows)).agg(
            sorted_structs.alias(output_column)
        )

    line_fields = [
        "line_no",
        "order_line_id",
        *LINE_VALUE_COLUMNS,
        "create_date",
        "update_date",
    ]
    version_history = collect_by_order(
        versions, "versions", "version_number", "version_date", "order_version_id"
    )
    with_lines = join_by_order(
        orders, collect_by_order(lines, "order_lines", *line_fields)
    )
    return join_by_order(with_lines, version_history)


def resolve_lookups_by_id(lookups: DataFrame) -> DataFrame:
    """Return distinct (``lookup_id``, ``order_id``) pairs for logged lookups by internal id."""
    id_lookups = lookups.where(F.col("order_id").isNotNull())
    return id_lookups.select(
        "lookup_id", F.lower("order_id").alias("order_id")
    ).distinct()


def resolve_lookups_by_external_ids(lookups: DataFrame, orders: DataFrame) -> DataFrame:
    """Return distinct (``lookup_id``, ``order_id``) pairs for logged lookups by external id list."""
    return (
        _explode_external_ids(lookups)
        .distinct()
        .join(orders, ORDER_KEY)
        .select("lookup_id", "order_id")
    )


def answer_log_by_id(
    lookups: DataFrame, tables: Sequence[DataFrame], all_versions: bool = False
) -> DataFrame:
    """Return order details for each logged lookup by internal id.

    ``tables`` holds orders, lines and versions. If the log references only a few distinct orders,
    only their row groups are decoded.
    """
    resolved_lookups = resolve_lookups_by_id(lookups)
    if (order_ids := keys_to_push(resolved_lookups, "order_id", tables)) is not None:
        tables = _push_down_order_ids(*tables, order_ids)
    return get_lookup_details(resolved_lookups, *tables, all_versions)


def answer_log_by_external_ids(
    lookups: DataFrame, tables: Sequence[DataFrame], all_versions: bool = False
) -> DataFrame:
    """Return order details for each logged lookup by external id list. See ``answer_log_by_id``."""
    if (
        external_ids := keys_to_push(_explode_external_ids(lookups), ORDER_KEY, tables)
    ) is not None:
        tables = _push_down_external_ids(*tables, external_ids)
    return get_lookup_details(
        resolve_lookups_by_external_ids(lookups, tables[0]), *tables, all_versions
    )


def get_lookup_details(
    resolved_lookups: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    versions: DataFrame,
    all_versions: bool = False,
) -> DataFrame:
    """Return order details for each (``lookup_id``, ``order_id``) pair."""
    hot_order_keys = detect_hot_groups(resolved_lookups, "order_id")
    details = _join_order_tables(
        resolved_lookups.join(orders, "order_id"),
        lines,
        versions,
        all_versions,
        hot_order_keys,
    )
    return details.select("lookup_id", *DETAIL_COLUMNS)


def _explode_external_ids(lookups: DataFrame) -> DataFrame:
    return lookups.select("lookup_id", F.explode("external_ids").alias(ORDER_KEY))


def _push_down_order_ids(
    orders: DataFrame, lines: DataFrame, versions: DataFrame, order_ids: Sequence[str]
) -> list[DataFrame]:
    """Push internal ids down to all scans. In a store, also push down external ids, its sort key."""
    predicate = build_pushdown_filter("order_id", order_ids)
    if ORDER_KEY in lines.columns and ORDER_KEY in versions.columns:
        id_pairs = (
            orders.where(predicate).groupBy("order_id").agg(F.min(ORDER_KEY)).collect()
        )
        predicate &= build_pushdown_filter(
            ORDER_KEY, [external_id for _, external_id in id_pairs]
        )
    return [rows.where(predicate) for rows in (orders, lines, versions)]


def _push_down_external_ids(
    orders: DataFrame,
    lines: DataFrame,
    versions: DataFrame,
    external_ids: Iterable[str | None],
) -> list[DataFrame]:
    """Push external ids down to all scans, resolving to internal ids if a child table lacks them."""
    requested_ids = sorted(set(external_ids) - {None})
    predicate = build_pushdown_filter(ORDER_KEY, requested_ids)
    if ORDER_KEY in lines.columns and ORDER_KEY in versions.columns:
        return [rows.where(predicate) for rows in (orders, lines, versions)]
    matched_orders = orders.where(predicate)
    order_ids = [
        order_id
        for (order_id,) in matched_orders.select("order_id").take(
            len(requested_ids) + 1
        )
    ]
    if len(order_ids) > len(requested_ids):
        # This store has duplicate external ids, so the number of matching orders is unbounded.
        return [
            matched_orders,
            *[
                rows.join(matched_orders, "order_id", "left_semi")
                for rows in (lines, versions)
            ],
        ]
    return [
        rows.where(build_pushdown_filter("order_id", order_ids))
        for rows in (matched_orders, lines, versions)
    ]


def _join_order_tables(
    orders: DataFrame,
    lines: DataFrame,
    versions: DataFrame,
    all_versions: bool,
    hot_order_keys: HotGroups,
) -> DataFrame:
    """Join orders, lines and versions. ``hot_order_keys`` are the skewed keys in ``orders`` itself."""
    if all_versions:
        hot_version_keys = detect_hot_groups(versions, "order_id")
        version_history = versions.select(
            *dict.fromkeys([*VERSIONS.names, *get_order_grouping_keys(versions)])
        )
        headers = _join_with_skew_handling(
            orders, version_history, hot_order_keys, hot_version_keys
        )
    else:
        hot_version_keys = NO_HOT_GROUPS
        # A plain join reuses the aggregation's shuffle, but cannot split a hot key across tasks.
        latest = get_latest_versions(
            versions.drop(ORDER_KEY) if hot_order_keys else versions
        )
        headers = (
            attach(orders, latest, "order_id")
            if hot_order_keys
            else join_by_order(orders, latest)
        )
    details = _join_with_skew_handling(
        lines,
        headers,
        detect_hot_groups(lines, "order_id"),
        hot_order_keys | hot_version_keys,
    )
    return details.withColumnsRenamed(_QUALIFIED_NAMES)


def _join_with_skew_handling(
    left: DataFrame,
    right: DataFrame,
    left_hot_keys: HotGroups,
    right_hot_keys: HotGroups,
) -> DataFrame:
    """Join using the existing partitioning, or use a salted join if either side has hot keys."""
    if not left_hot_keys | right_hot_keys:
        return join_by_order(left, right)
    right = right.drop(ORDER_KEY) if ORDER_KEY in left.columns else right
    return salted_join(left, right, "order_id", left_hot_keys, right_hot_keys)
