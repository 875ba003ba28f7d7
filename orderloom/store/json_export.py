"""Export results as JSON Lines, with the camelCase field names that web clients expect."""

from __future__ import annotations

from pyspark.sql import DataFrame

_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def camel_case(name: str) -> str:
    """Convert snake_case to camelCase, e.g. ``order_line_id`` to ``orderLineId``."""
    first, *rest = name.split("_")
    return first + "".join(word.capitalize() for word in rest)


def export_json(df: DataFrame, folder: str) -> DataFrame:
    """Write one JSON object per row to a new folder, then read the export back and return it.

    Null fields are included and timestamps keep microsecond precision. Sort order is preserved
    when the files are read in name order.
    """
    renamed_df = df.toDF(*map(camel_case, df.columns))
    renamed_df.write.options(
        ignoreNullFields=False, timestampNTZFormat=_TIME_FORMAT
    ).json(folder)
    return df.sparkSession.read.schema(renamed_df.schema).json(folder, mode="FAILFAST")
