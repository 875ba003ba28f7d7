"""Parse the text of order files into typed payload rows.

Spark's CSV reader is unsuitable here: it drops blank lines, which the audit must count; it gives no
record number, which is needed to deduplicate order lines; and it assumes one layout for all files.
Files are therefore first split into *records* (``file_name``, ``row_pos``, ``record``, ``layout``).
The header is record 0, and ``layout`` holds the index of each payload column in that file's header.

The larger expressions are cached because a stream needs them in every micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.convert import csv_date, to_int
from orderloom.schemas import PAYLOAD

# Only a quote at the start of a field opens quoted text, so a stray one, as in 5" pipe, cannot
# consume subsequent records. Possessive quantifiers keep matching linear and avoid stack overflow.
OPEN_QUOTED_FIELD_PATTERN = r' *+"(?:[^"]++|"")*+'
CELL_PATTERN = rf'(?:{OPEN_QUOTED_FIELD_PATTERN}"?)?+(?:[^,\r\n]++|\r(?!\n))*+'
_FIELD_PATTERN = rf"\G({CELL_PATTERN}),"
_RECORD_PATTERN = rf'(?:\A\uFEFF?+|\G(?!\z))([^"\r\n]*+|{CELL_PATTERN}(?:,{CELL_PATTERN})*+)(?:\r?\n|\z)'


def split_into_records(files: DataFrame) -> DataFrame:
    """Split each ``file_text`` into records, keeping the file's other columns. Does not shuffle."""
    records = F.regexp_extract_all("file_text", F.lit(_RECORD_PATTERN))
    return _with_layout(files).select(
        *files.drop("file_text").columns,
        F.posexplode(records).alias("row_pos", "record"),
        "layout",
    )


def repartition_records(records: DataFrame, num_partitions: int) -> DataFrame:
    """Distribute each file's records across partitions, as parsing costs more than the shuffle."""
    return records.repartition(
        num_partitions, "file_name", F.floor(F.col("row_pos") / 256)
    )


def parse_field_values(record: Column) -> Column:
    """Split a record into trimmed, unquoted field values."""
    return F.transform(_split_raw_fields(record), _unquote_field)


def bind_fields(records: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return one row per data record, with the eight payload fields as strings.

    Empty fields, fields missing from a short record and columns missing from the file are null.
    ``submitted`` holds the raw record, and ``passthrough_columns`` are included unchanged.
    """
    raw_fields, payload_exprs, empty_to_null_exprs = _build_binding_exprs()
    return (
        records.where(F.col("row_pos") > 0)
        .withColumn("fields", raw_fields)
        .withColumns(payload_exprs)
        .withColumns(empty_to_null_exprs)
        .select(
            "file_name",
            "row_pos",
            *passthrough_columns,
            *PAYLOAD.names,
            F.col("record").alias("submitted"),
        )
    )


def convert_fields(
    fields: DataFrame, read_date: Callable[[Column], Column] = csv_date
) -> DataFrame:
    """Convert fields to their payload types, naming the first that fails in ``error_column``.

    A field that fails conversion becomes null. A missing price is an error; other fields may be
    missing.
    """
    parse_exprs, output_exprs = _build_conversion_exprs(read_date)
    return (
        fields.withColumns(parse_exprs)
        .withColumns(output_exprs)
        .select(*fields.columns, "error_column")
    )


@cache
def _build_binding_exprs() -> tuple[Column, dict[str, Column], dict[str, Column]]:
    """Build expressions to split a record, extract its payload fields and null out empty ones."""
    payload_exprs = {
        name: _unquote_field(F.get("fields", F.col("layout")[index]))
        for index, name in enumerate(PAYLOAD.names)
    }
    empty_to_null_exprs = {
        name: F.when(F.col(name) != "", F.col(name)) for name in payload_exprs
    }
    return _split_raw_fields(F.col("record")), payload_exprs, empty_to_null_exprs


@lru_cache
def _build_conversion_exprs(
    read_date: Callable[[Column], Column],
) -> tuple[dict[str, Column], dict[str, Column]]:
    """Build the two projections for type conversion.

    The first adds ``typed_*`` columns. The second replaces the string columns with them and sets
    ``error_column`` to the first field that failed.
    """
    parsers = {
        "order_date": read_date,
        "line_no": to_int,
        "qty": to_int,
        "unit_price_cents": to_int,
    }
    typed_columns = {name: F.col(f"typed_{name}") for name in parsers}
    expects_value = {name: F.col(name).isNotNull() for name in parsers} | {
        "unit_price_cents": F.lit(True)
    }
    failures = [
        F.when(expects_value[name] & typed_columns[name].isNull(), name)
        for name in parsers
    ]
    parse_exprs = {
        f"typed_{name}": parse(F.col(name)) for name, parse in parsers.items()
    }
    return parse_exprs, {"error_column": F.coalesce(*failures), **typed_columns}


def _with_layout(files: DataFrame) -> DataFrame:
    header_names, layout = _parse_header()
    return files.withColumn("names", header_names).withColumn("layout", layout)


@cache
def _parse_header() -> tuple[Column, Column]:
    """Build expressions for the header names and each payload column's index (-1 if absent)."""
    column_indices = [
        (F.array_position("names", name) - 1).cast("int") for name in PAYLOAD.names
    ]
    return parse_field_values(
        F.regexp_extract("file_text", _RECORD_PATTERN, 1)
    ), F.array(*column_indices)


def _split_raw_fields(record: Column) -> Column:
    quote_aware_split = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_FIELD_PATTERN)
    )
    return F.when(record.contains('"'), quote_aware_split).otherwise(
        F.split(record, ",")
    )


def _unquote_field(field: Column) -> Column:
    """Trim a field and, if it is quoted, strip the enclosing quotes and unescape doubled ones."""
    trimmed = F.trim(field)
    unquoted = F.regexp_replace(F.substr(trimmed, F.lit(2)), '"("?)', "$1")
    return F.when(trimmed.startswith('"'), unquoted).otherwise(trimmed)
