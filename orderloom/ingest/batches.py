"""Normalize files, requests and archived batches into a common batch format for import."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.convert import csv_date
from orderloom.functions.free_form_dates import free_form_date
from orderloom.functions.text import exceeds_max_length
from orderloom.ingest.options import ImportOptions
from orderloom.operators.backlog import ORDER_KEY, Backlog
from orderloom.operators.frames import attach, union_by_name
from orderloom.operators.slots import (
    Slots,
    decode_slot_bitmap,
    slot_bitmap,
    materialize_with_slots,
)
from orderloom.schemas import PAYLOAD
from orderloom.scratch import COMPACT_CODEC, materialize, materialize_with_metrics
from orderloom.session import run_concurrently
from orderloom.sources.csv_records import bind_fields, convert_fields
from orderloom.sources.drop_folder import DropFolder
from orderloom.sources.json_posts import OK, PARSE_ERROR, scan_posts
from orderloom.sources.listing import FileListing
from orderloom.store.order_store import with_hour

CSV, JSON, ARCHIVE = "csv", "json", "archive"

ROW_COLUMNS = ["batch_seq", "row_pos", *PAYLOAD.names, "read_error"]


@dataclass(frozen=True)
class Batches:
    """Pending batches to apply to a store.

    Attributes:
        rows: the batch rows, in the schema that ``Backlog`` expects.
        sources: one row per batch, including empty batches: ``batch_seq``, ``channel``, ``source``
            and ``arrived_at``, plus ``file_seq`` for a file or the log columns for a request.
        order_slots: slots of the external ids in ``rows``. No other stored order can change.
        source_slots: slots of the file names and request hours, keyed by channel.
        last_number: sequence number of the last file or typed batch, recorded with the commit.
        lone_file_rows: the row count, set only when the input is a single file.
    """

    rows: DataFrame
    sources: DataFrame
    order_slots: Slots
    source_slots: Mapping[str, Slots]
    last_number: int | None = None
    lone_file_rows: int | None = None

    def __add__(self, other: Batches) -> Batches:
        """Union the batches of two channels. Their ``batch_seq`` types must match."""
        rows = union_by_name(self.rows, other.rows)
        sources = union_by_name(self.sources, other.sources)
        slots = self.order_slots | other.order_slots, {
            **self.source_slots,
            **other.source_slots,
        }
        return Batches(rows, sources, *slots)

    def where(self, batch_condition: Column) -> Batches:
        """Filter the batches by a condition on ``batch_seq``."""
        return replace(
            self,
            rows=self.rows.where(batch_condition),
            sources=self.sources.where(batch_condition),
        )

    def only(self, sources: DataFrame) -> Batches:
        """Keep only the batches in the given subset of ``sources``."""
        rows = attach(self.rows, sources.select("batch_seq"), "batch_seq", "left_semi")
        return replace(self, rows=rows, sources=sources)


def parse_csv_rows(
    records: DataFrame, free_form_dates: bool = False, *passthrough_columns: str
) -> DataFrame:
    """Parse CSV records into typed rows, setting ``read_error`` when a field fails to convert."""
    parse_date = free_form_date if free_form_dates else csv_date
    typed_rows = convert_fields(bind_fields(records, *passthrough_columns), parse_date)
    return typed_rows.withColumn(
        "read_error", F.when(F.col("error_column").isNotNull(), PARSE_ERROR)
    )


def parse_post_rows(posts: DataFrame) -> DataFrame:
    """Parse request bodies into typed rows, setting ``read_error`` for bad elements or bodies."""
    status = F.col("status")
    return (
        scan_posts(posts)
        .withColumn("read_error", F.when(status != OK, status))
        .drop("status")
    )


def read_file_rows(
    folder: DropFolder,
    listing: FileListing,
    options: ImportOptions,
    among_posts: bool = False,
) -> DataFrame:
    """Read typed rows from numbered files, using each file's ``file_seq`` as ``batch_seq``.

    With ``among_posts``, files sort by arrival time instead, before posts with the same timestamp.
    """
    files = listing.files.select("file_name", "size_bytes", _file_sort_key(among_posts))
    records = folder.records(replace(listing, files=files))
    return parse_csv_rows(records, options.free_form_dates, "batch_seq").select(
        *ROW_COLUMNS
    )


def build_file_batches(
    folder: DropFolder,
    listing: FileListing,
    options: ImportOptions,
    among_posts: bool = False,
) -> Batches:
    """Build one batch per numbered file, ordered as in ``read_file_rows``."""
    sources = listing.files.select(
        _file_sort_key(among_posts),
        F.lit(CSV).alias("channel"),
        F.col("file_name").alias("source"),
        "arrived_at",
        "file_seq",
    )
    parsed_rows = read_file_rows(folder, listing, options, among_posts)
    rows, metrics = materialize_with_metrics(
        parsed_rows, COMPACT_CODEC, slots=slot_bitmap(ORDER_KEY), count=F.count("*")
    )
    batches = Batches(
        rows, sources, decode_slot_bitmap(metrics["slots"]), {CSV: listing.name_slots}
    )
    return (
        replace(batches, lone_file_rows=metrics["count"])
        if listing.count == 1
        else batches
    )


def build_post_batches(posts: DataFrame, options: ImportOptions) -> Batches:
    """Build one batch per distinct request, in the order received.

    If an otherwise valid line exceeds the store's length limits, its entire request fails and
    contributes no rows.
    """
    batch_seq = _arrival_sort_key(F.col("received_at"), JSON, F.col("request_id"))

    def build_sources() -> tuple[DataFrame, Slots]:
        requests = posts.select("request_id", "received_at").distinct()
        source_columns = {
            "batch_seq": batch_seq,
            "channel": F.lit(JSON),
            "source": F.col("request_id").cast("string"),
            "arrived_at": F.col("received_at"),
        }
        return materialize_with_slots(
            with_hour(requests).withColumns(source_columns), "hour"
        )

    def parse_rows() -> tuple[DataFrame, Slots]:
        rows, metrics = materialize_with_metrics(
            parse_post_rows(posts)
            .withColumn("batch_seq", batch_seq)
            .select(*ROW_COLUMNS),
            COMPACT_CODEC,
            slots=slot_bitmap(ORDER_KEY),
            long=F.count_if(exceeds_max_length(ORDER_KEY) | exceeds_max_length("sku")),
        )
        if metrics["long"]:
            failed_batches = (
                Backlog(rows, options.currency).oversize_batches().select("batch_seq")
            )
            rows = attach(rows, materialize(failed_batches), "batch_seq", "left_anti")
        return rows, decode_slot_bitmap(metrics["slots"])

    (sources, hour_slots), (rows, order_slots) = run_concurrently(
        posts.sparkSession, [build_sources, parse_rows]
    )
    return Batches(rows, sources, order_slots, {JSON: hour_slots})


def build_archived_batches(
    payload_rows: DataFrame, after_seq: int | None = None
) -> Batches:
    """Build batches from typed, numbered rows, optionally only those after ``after_seq``."""
    rows = (
        payload_rows
        if after_seq is None
        else payload_rows.where(F.col("batch_seq") > after_seq)
    )
    sources = (
        rows.groupBy("batch_seq")
        .agg(F.min("sent_at").alias("arrived_at"))
        .withColumns(
            {"channel": F.lit(ARCHIVE), "source": F.col("batch_seq").cast("string")}
        )
    )
    bitmap, last_seq = rows.agg(slot_bitmap(ORDER_KEY), F.max("batch_seq")).first()
    return Batches(rows, sources, decode_slot_bitmap(bitmap), {}, last_seq)


def _file_sort_key(among_posts: bool) -> Column:
    file_seq = F.col("file_seq")
    sort_key = (
        _arrival_sort_key(F.col("arrived_at"), CSV, file_seq)
        if among_posts
        else file_seq
    )
    return sort_key.alias("batch_seq")


def _arrival_sort_key(arrived_at: Column, channel: str, tiebreaker: Column) -> Column:
    """Build a composite sort key for batches, avoiding a global ranking to number them."""
    is_post = F.lit(channel == JSON).alias("is_post")
    return F.struct(
        arrived_at.alias("time"), is_post, tiebreaker.alias("number")
    ).alias("batch_seq")
