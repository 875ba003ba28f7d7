"""Quarantine rejected records so that senders can correct and resubmit them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.functions.ids import digest
from orderloom.ingest.batches import CSV, JSON, parse_csv_rows, parse_post_rows
from orderloom.ingest.options import DEFAULT_OPTIONS, ImportOptions
from orderloom.operators.backlog import Backlog
from orderloom.operators.frames import union_by_name
from orderloom.operators.slots import materialize_with_slots
from orderloom.operators.validation import is_valid
from orderloom.schemas import INT, PAYLOAD, TEXT, optional, required
from orderloom.scratch import materialize, workspace
from orderloom.store.layout import TableSpec
from orderloom.store.table_set import Snapshot, TableSet

_KEY_COLUMNS = ["channel", "source", "row_pos"]

# The payload columns hold the successfully parsed values. ``submitted`` is the raw record:
# a CSV line, a JSON element, or the entire request body if it was not an array.
QUARANTINE = TableSpec(
    StructType(
        [
            required("channel", TEXT),
            required("source", TEXT),
            required("row_pos", INT),
            required("reason", TEXT),
            *PAYLOAD,
            optional("submitted", TEXT),
            required("digest", TEXT),
        ]
    ),
    spread_by="source",
)


def find_rejected_records(
    records: DataFrame, posts: DataFrame, options: ImportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return every CSV record and posted element that an import would reject, with the reason."""
    file_rows = parse_csv_rows(records, options.free_form_dates).withColumns(
        {"channel": F.lit(CSV), "source": F.col("file_name")}
    )
    post_rows = parse_post_rows(posts).withColumns(
        {"channel": F.lit(JSON), "source": F.col("request_id").cast("string")}
    )
    rows = union_by_name(file_rows, post_rows).select(
        *_KEY_COLUMNS, *PAYLOAD.names, "read_error", "submitted"
    )
    rows = materialize(rows).withColumn("batch_seq", F.struct("channel", "source"))
    # Carry only keys and statuses through validation, then join the wide rows back for rejects.
    invalid_rows = Backlog(rows, options.currency).validated.where(~is_valid())
    rejected = rows.join(
        invalid_rows.select(*_KEY_COLUMNS, F.col("status").alias("reason")),
        _KEY_COLUMNS,
    )
    rejected_with_digest = rejected.withColumn("digest", digest("reason", "submitted"))
    return rejected_with_digest.select(*QUARANTINE.schema.names)


def quarantine(
    records: DataFrame,
    posts: DataFrame,
    location: str,
    options: ImportOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Append new rejected records to the quarantine table and return the table.

    File names can be reused, so a record counts as already quarantined only if its channel,
    source, row position, raw text and rejection reason all match.
    """
    tables = TableSet(posts.sparkSession, location, {"quarantine": QUARANTINE})
    with workspace(posts.sparkSession):
        rejected, slots = materialize_with_slots(
            find_rejected_records(records, posts, options), "source"
        )

        def stage_new_records(base: Snapshot) -> Snapshot:
            new_records = rejected.join(
                base.read("quarantine", slots), [*_KEY_COLUMNS, "digest"], "left_anti"
            )
            return tables.stage(base, {"quarantine": new_records})

        return tables.transact(stage_new_records)["quarantine"]
