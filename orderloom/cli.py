"""Import order feeds into a store, and report on it."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.times import utc_now
from orderloom.ingest.back_out import back_out_file
from orderloom.ingest.feeds import import_archive, import_posts, post_responses
from orderloom.ingest.files import OversizeFileError, import_file, import_folder
from orderloom.ingest.options import ImportOptions
from orderloom.ingest.service_log import replay_service_log
from orderloom.locations import Location
from orderloom.operators.validation import HOME_CURRENCY
from orderloom.plans.catalog import discover_jobs
from orderloom.plans.rehearsal import CLOCK_SETTING
from orderloom.reports import details
from orderloom.reports.totals import customer_totals
from orderloom.schemas import API_POSTS, AUDIT_COUNTS, ORDER_LOOKUPS, PAYLOAD_ROWS
from orderloom.scratch import workspace
from orderloom.session import build_session
from orderloom.sources.tables import TableFolder
from orderloom.store.archive import archive_settled_orders
from orderloom.store.commits import CommitConflict
from orderloom.store.json_export import export_json
from orderloom.store.order_store import (
    copy_store,
    order_store,
    order_tables,
    tables_near,
)
from orderloom.store.table_set import TableSet
from orderloom.store.upkeep import repair_repeated_lines
from orderloom.streaming.imports import watch_folder
from orderloom.streaming.sink import AVAILABLE_NOW

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame | None]

_USER_ERRORS = (
    OversizeFileError,
    CommitConflict,
    FileExistsError,
    FileNotFoundError,
    ValueError,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    args = _build_parser().parse_args(argv)
    spark_conf = {"spark.checkpoint.dir": args.scratch} if args.scratch else {}
    spark = SparkSession.getActiveSession() or build_session(args.master, spark_conf)
    with workspace(spark):
        try:
            if args.output and Location(spark, args.output).exists():
                raise FileExistsError(args.output)
            result = args.command(spark, args)
        except _USER_ERRORS as error:
            print(f"{type(error).__name__}: {error}", file=sys.stderr)
            return 1
        if result is not None and args.output:
            export_json(result, args.output)
        elif result is not None:
            result.show(truncate=40)
    return 0


def _adopt(spark: SparkSession, args: Arguments) -> None:
    """Initialize a store from a verified copy of existing tables."""
    if not Location(spark, args.tables).is_folder():
        raise FileNotFoundError(args.tables)
    copy_store(
        spark, TableFolder(spark, args.tables).extracts, args.store, args.partitions
    )


def _resize(spark: SparkSession, args: Arguments) -> None:
    """Repartition a store to increase its partition count."""
    _open_existing_store(spark, args).resize(args.partitions)


def _back_out(spark: SparkSession, args: Arguments) -> DataFrame:
    """Revert one imported file, preserving changes from other files."""
    baseline = _open_existing_store(spark, args).snapshot(args.since)
    return back_out_file(
        spark,
        args.store,
        baseline,
        args.folder,
        args.file_name,
        _build_import_options(args),
    )


def _repair_lines(spark: SparkSession, args: Arguments) -> DataFrame:
    """Quarantine lines with a duplicate line number within their order."""
    _open_existing_store(spark, args)
    return repair_repeated_lines(spark, args.store)


def _archive(spark: SparkSession, args: Arguments) -> None:
    """Move inactive orders to an archive store."""
    _open_existing_store(spark, args)
    archive_settled_orders(spark, args.store, args.archive, args.before)


def _import_folder(spark: SparkSession, args: Arguments) -> DataFrame:
    """Import a folder's CSV files in file name order."""
    audits = import_folder(
        spark, args.folder, args.store, _build_import_options(args), args.run_id
    ).audits
    return audits.orderBy("file_seq").select("file_name", *AUDIT_COUNTS)


def _import_file(spark: SparkSession, args: Arguments) -> DataFrame:
    """Import one CSV file and report the outcome of each record."""
    return import_file(
        spark, args.file, args.store, _build_import_options(args)
    ).orderBy("row_pos")


def _import_posts(spark: SparkSession, args: Arguments) -> DataFrame:
    """Import a Parquet log of JSON POST bodies."""
    posts = spark.read.schema(API_POSTS).parquet(args.posts)
    return post_responses(import_posts(posts, args.store, _build_import_options(args)))


def _import_batches(spark: SparkSession, args: Arguments) -> DataFrame:
    """Import a Parquet table of typed, numbered batches."""
    payload_rows = spark.read.schema(PAYLOAD_ROWS).parquet(args.batches)
    return import_archive(
        payload_rows, args.store, _build_import_options(args), args.run_id
    ).written_orders


def _replay_log(spark: SparkSession, args: Arguments) -> DataFrame:
    """Replay logged POST requests and resolve each logged lookup as of its timestamp."""
    posts = spark.read.schema(API_POSTS).parquet(args.posts)
    lookups = spark.read.schema(ORDER_LOOKUPS).parquet(args.lookups)
    return replay_service_log(posts, lookups, args.store, _build_import_options(args))


def _audit(spark: SparkSession, args: Arguments) -> DataFrame:
    """List imported files with their commit numbers, latest first."""
    audits = _open_existing_store(spark, args).snapshot()["audits"]
    sorted_audits = audits.orderBy(
        *map(F.desc, ("commit_no", "file_seq", "processed_utc"))
    )
    return sorted_audits.select(
        "commit_no", "file_name", "processed_utc", *AUDIT_COUNTS
    )


def _watch_folder(spark: SparkSession, args: Arguments) -> None:
    """Watch a folder and import each new CSV file once."""
    trigger = {"processingTime": args.every} if args.every else AVAILABLE_NOW
    watch_folder(
        spark, args.folder, args.store, _build_import_options(args), trigger
    ).awaitTermination()


def _totals(spark: SparkSession, args: Arguments) -> DataFrame:
    """Report each customer's total over a range of order dates."""
    orders, lines, _ = order_tables(_open_existing_store(spark, args).snapshot())
    return customer_totals(orders, lines, args.start, args.end)


def _orders(spark: SparkSession, args: Arguments) -> DataFrame:
    """List order details, optionally filtered by id, external ids or order date range."""
    snapshot = _open_existing_store(spark, args).snapshot()
    external_ids = args.external_ids
    orders, *child_tables = (
        tables_near(snapshot, external_ids) if external_ids else order_tables(snapshot)
    )
    if args.start or args.end:
        orders = details.dated_within(orders, args.start or datetime.min, args.end)
    if args.id:
        return details.details_of_order(
            orders, *child_tables, args.id, args.all_versions
        )
    if external_ids:
        return details.details_of_external_ids(
            orders, *child_tables, external_ids, args.all_versions
        )
    return details.order_details(orders, *child_tables, args.all_versions)


def _look_up(spark: SparkSession, args: Arguments) -> DataFrame:
    """Look up a small set of orders by external id, including their lines and versions."""
    tables = tables_near(
        _open_existing_store(spark, args).snapshot(), args.external_ids
    )
    return details.look_up_orders(*tables, args.external_ids)


def _run(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a predefined job on a folder of tables."""
    session = spark.newSession()
    session.conf.set(CLOCK_SETTING, (args.clock or utc_now()).isoformat())
    return discover_jobs()[args.job](session, args.tables)


def _open_existing_store(spark: SparkSession, args: Arguments) -> TableSet:
    store = order_store(spark, args.store)
    if store.snapshot().manifest.number == 0:
        raise FileNotFoundError(f"There is no store at {args.store}")
    return store


def _build_import_options(args: Arguments) -> ImportOptions:
    """Build ``ImportOptions`` from the matching CLI arguments, using defaults for the rest."""
    option_names = {option.name for option in fields(ImportOptions)}
    return ImportOptions(
        **{name: value for name, value in vars(args).items() if name in option_names}
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="orderloom", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master URL; not needed under spark-submit"
    )
    parser.add_argument(
        "--scratch", help="folder for intermediate tables (spark.checkpoint.dir)"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Command, *positional_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        for arg_name in positional_args:
            subparser.add_argument(arg_name)
        subparser.add_argument(
            "--output", help="write all rows as JSON to this new folder"
        )
        subparser.set_defaults(command=command)
        return subparser

    for subparser in (
        add_command("adopt", _adopt, "tables", "store"),
        add_command("resize", _resize, "store"),
    ):
        subparser.add_argument(
            "--partitions", type=int, default=0, help="a power of two; else by size"
        )
    add_command("audit", _audit, "store")
    add_command("repair-lines", _repair_lines, "store")
    archive_cmd = add_command("archive", _archive, "store", "archive")
    archive_cmd.add_argument("--before", type=datetime.fromisoformat, required=True)
    add_command("look-up", _look_up, "store").add_argument("external_ids", nargs="+")
    folder_cmd = add_command("import-folder", _import_folder, "folder", "store")
    file_cmd = add_command("import-file", _import_file, "file", "store")
    posts_cmd = add_command("import-posts", _import_posts, "posts", "store")
    batches_cmd = add_command("import-batches", _import_batches, "batches", "store")
    replay_cmd = add_command("replay-log", _replay_log, "posts", "lookups", "store")
    watch_cmd = add_command("watch-folder", _watch_folder, "folder", "store")
    watch_cmd.add_argument(
        "--every", help='keep running and look this often, as in "1 minute"'
    )
    back_out_cmd = add_command("back-out", _back_out, "folder", "file_name", "store")
    back_out_cmd.add_argument(
        "--since", type=int, required=True, help="a commit before the file's"
    )
    for subparser in (folder_cmd, batches_cmd):
        subparser.add_argument(
            "--run-id", help="name the run; giving the same name again resumes it"
        )
    for subparser in (
        folder_cmd,
        file_cmd,
        posts_cmd,
        batches_cmd,
        replay_cmd,
        watch_cmd,
        back_out_cmd,
    ):
        subparser.add_argument(
            "--currency", default=HOME_CURRENCY, help="the one accepted currency"
        )
        subparser.add_argument(
            "--replace-orders", action="store_true", help="delete omitted lines"
        )
    for subparser in (folder_cmd, file_cmd, posts_cmd, batches_cmd, watch_cmd):
        subparser.add_argument(
            "--archive", help="reopen amended orders from this archive"
        )
    for subparser in (folder_cmd, file_cmd, watch_cmd, back_out_cmd):
        subparser.add_argument(
            "--free-form-dates", action="store_true", help="read any date spelling"
        )
    for subparser in (folder_cmd, file_cmd, watch_cmd):
        subparser.add_argument(
            "--enforce-limits", action="store_true", help="stop at over-long values"
        )
        subparser.add_argument("--files-per-commit", type=int)

    totals_cmd = add_command("totals", _totals, "store")
    orders_cmd = add_command("orders", _orders, "store")
    for subparser in (totals_cmd, orders_cmd):
        subparser.add_argument(
            "--start", type=datetime.fromisoformat, required=subparser is totals_cmd
        )
        subparser.add_argument(
            "--end", type=datetime.fromisoformat, help="by default, now"
        )
    id_filters = orders_cmd.add_mutually_exclusive_group()
    id_filters.add_argument("--id")
    id_filters.add_argument("--external-ids", nargs="+")
    orders_cmd.add_argument("--all-versions", action="store_true")

    run_cmd = add_command("run", _run)
    run_cmd.add_argument(
        "job", choices=discover_jobs(), metavar="job", help="one of: %(choices)s"
    )
    run_cmd.add_argument("tables")
    run_cmd.add_argument(
        "--clock", type=datetime.fromisoformat, help="UTC time; by default, now"
    )
    return parser
