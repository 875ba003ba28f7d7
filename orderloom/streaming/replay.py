"""Replay an existing log through a streaming job, for example for a backfill."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.times import time_bucket
from orderloom.scratch import new_scratch_path, workspace


def split_by_key(df: DataFrame, key: str, num_chunks: int) -> list[DataFrame]:
    """Hash-partition a log into unordered chunks, keeping rows with the same key together."""
    return [
        df.where(F.pmod(F.xxhash64(key), F.lit(num_chunks)) == i)
        for i in range(num_chunks)
    ]


def split_by_time(df: DataFrame, time_col: str, num_chunks: int) -> list[DataFrame]:
    """Split a log into consecutive time ranges with roughly equal row counts."""
    second = time_bucket(time_col, 1)
    probabilities = [i / num_chunks for i in range(1, num_chunks)]
    boundaries = probabilities and df.select(second.alias("second")).approxQuantile(
        "second", probabilities, 0.01
    )
    chunk_id = sum(
        [(second > boundary).cast("int") for boundary in boundaries], F.lit(0)
    )
    return [df.where(chunk_id == i) for i in range(len(boundaries) + 1)]


def replay(
    chunks: Iterable[DataFrame], start_query: Callable[[DataFrame], StreamingQuery]
) -> None:
    """Append each chunk to an input directory and process it with the job from ``start_query``.

    The job stops after each chunk and resumes from its checkpoint for the next.
    """
    first_df, *remaining_dfs = chunks
    spark = first_df.sparkSession
    with workspace(spark):
        input_dir = new_scratch_path(spark, "inbox")
        for chunk_df in (first_df, *remaining_dfs):
            chunk_df.write.parquet(input_dir, mode="append")
            start_query(
                spark.readStream.schema(first_df.schema).parquet(input_dir)
            ).awaitTermination()
