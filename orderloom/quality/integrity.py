"""Key and referential integrity checks. Parquet enforces no constraints, so violations are reported."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom import schemas
from orderloom.functions.text import (
    normalize_for_collation,
    has_text,
    exceeds_max_length,
)
from orderloom.operators.backlog import ORDER_KEY
from orderloom.operators.frames import (
    attach,
    union_by_name,
    estimate_tasks_to_fit_memory,
)
from orderloom.operators.skew import detect_hot_groups

# Columns that must be non-null for a submitted row to be stored as is.
_REQUIRED_PAYLOAD_COLUMNS = [
    ORDER_KEY,
    "order_date",
    "line_no",
    "sku",
    "qty",
    "unit_price_cents",
]


def store_violations(
    orders: DataFrame, lines: DataFrame, versions: DataFrame
) -> DataFrame:
    """Return one row (``table_name``, ``row_id``, ``rule``) per constraint violation in the store.

    Covers required columns, length limits, unique ids and numbers, orphaned lines and versions,
    and orders without lines or versions.
    """

    def check_child_table(
        rows: DataFrame, schema: StructType, number_column: str
    ) -> DataFrame:
        duplicates = _find_duplicates_by_key(rows, ["order_id", number_column])
        return union_by_name(
            _check_table(rows, schema),
            _label_violations(duplicates, schema.names[0], "repeated_number"),
        )

    violations_by_table = {
        "stored_orders": union_by_name(
            _check_table(orders, schemas.ORDERS),
            _label_violations(
                _find_duplicates_by_key(orders, [ORDER_KEY]),
                "order_id",
                "repeated_external_id",
            ),
        ),
        "stored_lines": check_child_table(lines, schemas.LINES, "line_no"),
        "stored_versions": check_child_table(
            versions, schemas.VERSIONS, "version_number"
        ),
    }
    return union_by_name(
        _union_with_table_name(violations_by_table),
        _check_references(orders, lines, versions),
    )


def find_payload_violations(rows: DataFrame) -> DataFrame:
    """Return not-null and maximum length violations in raw submitted rows."""
    row_id = F.concat_ws(":", "batch_seq", "row_pos")
    violations = _check_values(rows, row_id, _REQUIRED_PAYLOAD_COLUMNS)
    return violations.select(F.lit("payload_rows").alias("table_name"), "*")


def find_spelling_collisions(
    rows: DataFrame, orders: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return ids and codes that differ only in case or trailing spaces.

    This library treats them as distinct, but they would collide under a case-insensitive collation.
    """

    def unpivot_keys(
        table: DataFrame, key_columns: list[str], in_feed: bool
    ) -> DataFrame:
        key_values = table.unpivot([], key_columns, "key_kind", "spelling")
        return key_values.withColumn("in_feed", F.lit(in_feed))

    code_columns = ["customer_code", "sku"]
    spellings = (
        union_by_name(
            unpivot_keys(rows, [ORDER_KEY, *code_columns], in_feed=True),
            unpivot_keys(orders, [ORDER_KEY], in_feed=False),
            unpivot_keys(lines, code_columns, in_feed=False),
        )
        .where(has_text("spelling"))
        .groupBy("key_kind", "spelling")
        .agg(
            F.count_if("in_feed").alias("feed_rows"),
            F.count_if(~F.col("in_feed")).alias("stored_rows"),
        )
    )
    # Each spelling is already aggregated to one row, so frequent keys do not skew the window.
    return (
        spellings.withColumn("folded", normalize_for_collation("spelling"))
        .withColumn(
            "spellings", F.count("*").over(Window.partitionBy("folded", "key_kind"))
        )
        .where(F.col("spellings") > 1)
        .select(
            "key_kind", "spelling", "folded", "spellings", "feed_rows", "stored_rows"
        )
    )


def _check_table(rows: DataFrame, schema: StructType) -> DataFrame:
    id_column = schema.names[0]
    required_columns = [field.name for field in schema if not field.nullable]
    duplicate_ids = (
        _find_duplicates_by_key(rows, [id_column]).select(id_column).distinct()
    )
    return union_by_name(
        _check_values(rows, F.col(id_column), required_columns),
        _label_violations(duplicate_ids, id_column, "repeated_id"),
    )


def _check_values(
    rows: DataFrame, row_id: Column, required_columns: list[str]
) -> DataFrame:
    """Evaluate all row-level rules in a single scan."""
    length_rules = {
        ORDER_KEY: "id_too_long",
        "sku": "sku_too_long",
        "currency": "currency_too_long",
    }
    rules = {
        rule: exceeds_max_length(column)
        for column, rule in length_rules.items()
        if column in rows.columns
    }
    rules["required_null"] = F.greatest(
        *[F.col(column).isNull() for column in required_columns]
    )
    violations = F.array(
        *[F.when(is_violated, rule) for rule, is_violated in rules.items()]
    )
    return (
        rows.where(F.greatest(F.lit(False), *rules.values()))
        .select(row_id.alias("row_id"), F.explode(violations).alias("rule"))
        .where(F.col("rule").isNotNull())
    )


def _check_references(
    orders: DataFrame, lines: DataFrame, versions: DataFrame
) -> DataFrame:
    """Find orphaned rows and orders without lines or versions in a single shuffle."""
    keys_by_table = {
        name: rows.select(F.col(id_column).alias("row_id"), "order_id")
        for name, rows, id_column in (
            ("stored_orders", orders, "order_id"),
            ("stored_lines", lines, "order_line_id"),
            ("stored_versions", versions, "order_version_id"),
        )
    }
    table = F.col("table_name")
    presence_flags = {name: F.max(table == name) for name in keys_by_table}
    is_order = table == "stored_orders"
    has_no_id = F.col("order_id").isNull()
    violations = F.array(
        F.when(~F.col("stored_orders"), "orphan"),
        F.when(is_order & (has_no_id | ~F.col("stored_lines")), "no_lines"),
        F.when(is_order & (has_no_id | ~F.col("stored_versions")), "no_version"),
    )
    flagged_rows = _with_group_aggregates(
        _union_with_table_name(keys_by_table), ["order_id"], **presence_flags
    )
    return flagged_rows.select(
        table, "row_id", F.explode(F.array_compact(violations)).alias("rule")
    )


def _find_duplicates_by_key(rows: DataFrame, key: list[str]) -> DataFrame:
    return _with_group_aggregates(rows, key, sharers=F.count("*")).where(
        F.col("sharers") > 1
    )


def _with_group_aggregates(
    rows: DataFrame, key: list[str], **aggregates: Column
) -> DataFrame:
    """Add per-key aggregates to each row. Null keys are grouped like any other value.

    Ids compress so well that Spark's size-based partitioning would put millions in one task, so the
    partition count is set from the table size. Hot keys use an aggregate and join instead of a window.
    """
    hot_groups = detect_hot_groups(rows, *key)
    window = Window.partitionBy(*key)
    repartitioned = rows.where(~hot_groups.contain(*key)).repartition(
        estimate_tasks_to_fit_memory(rows), *key
    )
    non_skewed_rows = repartitioned.withColumns(
        {name: value.over(window) for name, value in aggregates.items()}
    )
    if not hot_groups:
        return non_skewed_rows
    skewed_rows = rows.where(hot_groups.contain(*key))
    skewed_aggregates = skewed_rows.groupBy(*key).agg(
        *[value.alias(name) for name, value in aggregates.items()]
    )
    return union_by_name(non_skewed_rows, attach(skewed_rows, skewed_aggregates, key))


def _union_with_table_name(tables: dict[str, DataFrame]) -> DataFrame:
    return union_by_name(
        *[
            rows.select(F.lit(name).alias("table_name"), "*")
            for name, rows in tables.items()
        ]
    )


def _label_violations(rows: DataFrame, id_column: str, rule: str) -> DataFrame:
    return rows.select(F.col(id_column).alias("row_id"), F.lit(rule).alias("rule"))
