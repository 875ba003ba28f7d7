"""Parse posted JSON bodies into typed payload rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.functions.convert import parse_iso_date, to_int
from orderloom.operators.frames import get_parallelism, estimate_task_count
from orderloom.schemas import DATE, INT, PAYLOAD, TEXT, optional

OK = "ok"
PARSE_ERROR = "parse_error"
BAD_BODY = "bad_body"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# ``from_json`` reads any value as a string, so 7 and "7" are indistinguishable. To tell them apart,
# a marker is inserted after the opening quote of every string in the body, including property names.
_STRING_MARKER = "~"
_STRING_TAIL_PATTERN = r'((?:[^"\\]++|\\.)*+"?)'
_ELEMENT_SCHEMA = StructType(
    [optional(_STRING_MARKER + name, TEXT) for name in PAYLOAD.names]
)


def scan_posts(posts_df: DataFrame) -> DataFrame:
    """Deduplicate requests and explode each into one row per element, with a 1-based ``row_pos``.

    ``status`` is ``ok``, or ``parse_error`` if the element is not an object or has a property of
    the wrong type. A body that is not a single JSON array yields one ``bad_body`` row at position 0.
    The payload columns are null unless the status is ``ok``. ``submitted`` holds the JSON text.
    """
    requests_df = posts_df.select("request_id", "received_at", "body")
    # For a large log, the deduplication shuffle already provides enough parallelism.
    if (num_tasks := estimate_task_count(posts_df)) <= get_parallelism(
        posts_df.sparkSession
    ):
        requests_df = requests_df.repartition(num_tasks, "request_id")
    is_array = F.col("is_array")
    elements_df = (
        requests_df.distinct()
        .withColumn("arrays", _parse_with_sentinel(F.col("body")))
        .withColumn("is_array", _is_single_array(F.col("arrays"), F.col("body")))
        .select(
            "request_id",
            "received_at",
            "is_array",
            F.posexplode(
                F.when(is_array, F.col("arrays")[0]).otherwise(F.array("body"))
            ),
        )
    )
    raw_fields = {
        name: F.col("element")[_STRING_MARKER + name] for name in PAYLOAD.names
    }
    is_object = is_array & F.coalesce(F.col("col").startswith("{"), F.lit(False))
    matches_schema = F.least(
        is_object,
        *[raw_fields[n].isNull() | F.col(n).isNotNull() for n in PAYLOAD.names],
    )
    status = F.when(~is_array, BAD_BODY).when(matches_schema, OK).otherwise(PARSE_ERROR)
    return (
        elements_df.withColumn(
            "element", F.when(is_object, F.from_json("col", _ELEMENT_SCHEMA))
        )
        .withColumns(
            {f.name: _PARSERS_BY_TYPE[f.dataType](raw_fields[f.name]) for f in PAYLOAD}
        )
        .withColumn("status", status)
        .select(
            "request_id",
            "received_at",
            (F.col("pos") + is_array.cast("int")).alias("row_pos"),
            "status",
            *[
                F.when(F.col("status") == OK, F.col(name)).alias(name)
                for name in PAYLOAD.names
            ],
            F.when(is_array, _strip_string_markers(F.col("col")))
            .otherwise(F.col("col"))
            .alias("submitted"),
        )
    )


def _parse_with_sentinel(body: Column) -> Column:
    """Parse ``[<body>, [<sentinel>]]``, keeping each element of the body as JSON text.

    The parser stops after the first value and ignores trailing content. The sentinel is parsed as
    the second element only if the body is exactly one array.
    """
    marked = F.regexp_replace(body, f'"{_STRING_TAIL_PATTERN}', f'"{_STRING_MARKER}$1')
    wrapped = F.concat(
        F.lit("["), marked, F.lit(",["), _build_sentinel(body), F.lit("]]")
    )
    return F.from_json(wrapped, "array<array<string>>", _STRICT_JSON_OPTIONS)


def _is_single_array(arrays: Column, body: Column) -> Column:
    return F.get(arrays, 0).isNotNull() & F.get(arrays, 1).eqNullSafe(
        F.array(_build_sentinel(body))
    )


def _build_sentinel(body: Column) -> Column:
    return F.xxhash64(body).cast("string")


def _strip_string_markers(element: Column) -> Column:
    return F.regexp_replace(element, f'"{_STRING_MARKER}{_STRING_TAIL_PATTERN}', '"$1')


def _parse_string(value: Column) -> Column:
    return F.when(value.startswith(_STRING_MARKER), F.substr(value, F.lit(2)))


_PARSERS_BY_TYPE = {
    TEXT: _parse_string,
    INT: lambda value: to_int(F.coalesce(_parse_string(value), value)),
    DATE: lambda value: parse_iso_date(_parse_string(value)),
}
