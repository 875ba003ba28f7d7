"""File-level checks to run before importing order files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.frames import attach
from orderloom.operators.sequences import with_window_measures, position
from orderloom.schemas import PAYLOAD
from orderloom.scratch import materialize
from orderloom.sources.csv_records import parse_field_values


def detect_header_drift(records: DataFrame) -> DataFrame:
    """Report missing, extra and reordered columns in headers that differ from the payload schema."""
    expected = F.lit(PAYLOAD.names)
    actual = F.col("names")

    def is_extra(name: Column, index: Column) -> Column:
        return ~name.isin(PAYLOAD.names) | (F.array_position(actual, name) <= index)

    files = records.groupBy("file_name").agg(
        parse_field_values(F.max(F.when(F.col("row_pos") == 0, F.col("record")))).alias(
            "names"
        ),
        (F.count("*") - 1).alias("record_count"),
    )
    # array_intersect preserves the order of its first argument.
    is_reordered = F.array_intersect(actual, expected) != F.array_intersect(
        expected, actual
    )
    return files.where(actual != expected).select(
        "file_name",
        F.array_join(F.array_except(expected, actual), ",").alias("missing_columns"),
        F.array_join(F.filter(actual, is_extra), ",").alias("extra_columns"),
        is_reordered.alias("reordered"),
        "record_count",
    )


def find_duplicate_files(file_contents: DataFrame) -> DataFrame:
    """Return files with the same content as an earlier file, in file name order.

    Importing a duplicate would revert updates made by the files in between. Files are compared by
    SHA-256 digest, so their contents are never shuffled.
    """
    digests = materialize(
        file_contents.select("file_name", F.sha2("file_text", 256).alias("digest"))
    )
    files = materialize(
        with_window_measures(digests, [], ["file_name"], file_seq=position())
    )
    originals = files.groupBy("digest").agg(
        F.min("file_name").alias("first_file_name"),
        F.min("file_seq").alias("first_seq"),
        F.count("*").alias("copies"),
    )
    files_between = (F.col("file_seq") - F.col("first_seq") - 1).alias("files_between")
    return (
        attach(files, originals.where(F.col("copies") > 1), "digest")
        .select("file_name", "first_file_name", "copies", files_between)
        .where(F.col("files_between") >= 0)
    )
