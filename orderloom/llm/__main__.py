"""Run a training-data job over a folder of tables, and write its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from orderloom.llm import jobs
from orderloom.scratch import workspace
from orderloom.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        jobs.archived_captures,
        jobs.page_texts,
        jobs.toxicity_scores,
        jobs.quality_scores,
        jobs.simhash_groups,
        jobs.benchmark_contamination,
        jobs.license_notices,
        jobs.nearest_embeddings,
        jobs.formatted_conversations,
        jobs.packed_pieces,
        jobs.training_sequences,
        jobs.spelling_variants,
        jobs.collapsed_texts,
        jobs.source_mix,
        jobs.mixed_texts,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m orderloom.llm", description=__doc__
    )
    parser.add_argument(
        "--master", help="Spark master URL; not needed under spark-submit"
    )
    parser.add_argument("job", choices=JOBS, metavar="job", help="one of: %(choices)s")
    parser.add_argument("tables", help="the folder of input tables")
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    with workspace(spark):
        JOBS[args.job](spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
