"""Explicit schemas for the feeds and the store. The library never infers a schema.

Monetary amounts are integer cents. Timestamps are UTC, stored without a time zone.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DATE = DateType()
TIME = TimestampNTZType()

# Maximum column lengths accepted by the store, in characters.
MAX_LENGTHS = {"order_external_id": 250, "sku": 64, "currency": 3}


def required(name: str, data_type: DataType) -> StructField:
    """Create a non-nullable field."""
    return StructField(name, data_type, nullable=False)


def optional(name: str, data_type: DataType) -> StructField:
    """Create a nullable field."""
    return StructField(name, data_type, nullable=True)


# One submitted order line, from any ingestion channel.
PAYLOAD = StructType(
    [
        optional("order_external_id", TEXT),
        optional("customer_code", TEXT),
        optional("order_date", DATE),
        optional("line_no", INT),
        optional("sku", TEXT),
        optional("qty", INT),
        optional("unit_price_cents", INT),
        optional("currency", TEXT),
    ]
)

PAYLOAD_ROWS = StructType(
    [
        required("batch_seq", LONG),
        required("row_pos", INT),
        required("sent_at", TIME),
        *PAYLOAD,
    ]
)

DROP_FILES = StructType(
    [
        required("file_path", TEXT),
        required("arrived_at", TIME),
        required("file_text", TEXT),
    ]
)

BRANCH_FILES = StructType(
    [required("file_path", TEXT), required("file_bytes", BinaryType())]
)

API_POSTS = StructType(
    [
        required("request_id", LONG),
        required("received_at", TIME),
        optional("body", TEXT),
    ]
)

ORDERS = StructType(
    [
        required("order_id", TEXT),
        required("order_external_id", TEXT),
        required("order_date", DATE),
        required("created_date", TIME),
        optional("modified_date", TIME),
    ]
)

LINES = StructType(
    [
        required("order_line_id", TEXT),
        required("order_id", TEXT),
        optional("customer_code", TEXT),
        required("line_no", INT),
        required("sku", TEXT),
        required("quantity", INT),
        required("unit_price_cents", INT),
        optional("currency", TEXT),
        required("create_date", TIME),
        required("update_date", TIME),
    ]
)

# Lines removed by a repair because they duplicated a line number within their order.
SURPLUS_LINES = StructType(
    [
        *LINES,
        required("kept_line_id", TEXT),
        required("same_values", BooleanType()),
        required("run_id", TEXT),
    ]
)

VERSIONS = StructType(
    [
        required("order_version_id", TEXT),
        required("order_id", TEXT),
        required("version_number", INT),
        required("version_date", TIME),
    ]
)

AUDIT_COUNTS = ["considered", "applied", "invalid"]
_IMPORT_FIELDS = [
    required("import_id", TEXT),
    required("file_name", TEXT),
    required("processed_utc", TIME),
]

AUDITS = StructType([*_IMPORT_FIELDS, *[required(name, INT) for name in AUDIT_COUNTS]])

# Imports also record lineage for each version and audit row. The lineage columns are null in
# rows migrated from another system, whose 32-bit counts are widened on read.
TRACED_VERSIONS = StructType(
    [
        *VERSIONS,
        optional("run_id", TEXT),
        optional("channel", TEXT),
        optional("source", TEXT),
        optional("arrived_at", TIME),
        optional("lines_written", LONG),
    ]
)

TRACED_AUDITS = StructType(
    [
        *_IMPORT_FIELDS,
        *[required(name, LONG) for name in AUDIT_COUNTS],
        optional("run_id", TEXT),
        optional("file_seq", LONG),
        optional("versions_added", LONG),
        optional("commit_no", LONG),
    ]
)

# Imports whose file was backed out. Their audit rows are retained.
BACK_OUTS = StructType([*_IMPORT_FIELDS[:2], required("backed_out_at", TIME)])

# Applied requests, used to deduplicate redeliveries no matter how late they arrive.
REQUESTS = StructType(
    [API_POSTS["request_id"], API_POSTS["received_at"], required("hour", LONG)]
)

ORDER_LOOKUPS = StructType(
    [
        required("lookup_id", LONG),
        required("requested_at", TIME),
        optional("order_id", TEXT),
        optional("external_ids", ArrayType(TEXT)),
    ]
)

REPORT_RANGES = StructType(
    [
        required("report_id", LONG),
        required("requested_at", TIME),
        required("start_at", TIME),
        optional("end_at", TIME),
    ]
)
