"""Import order files."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.ingest.batches import Batches, build_file_batches
from orderloom.ingest.options import DEFAULT_OPTIONS, ImportOptions
from orderloom.ingest.run import ImportRun, ImportResult
from orderloom.operators.backlog import LINE_KEY, ORDER_KEY, Backlog
from orderloom.operators.changes import is_applied
from orderloom.operators.frames import attach, union_by_name
from orderloom.operators.validation import is_valid
from orderloom.schemas import INT, TEXT, optional, required
from orderloom.scratch import materialize, workspace
from orderloom.sources.drop_folder import DropFolder
from orderloom.sources.listing import FileListing

RECORD_OUTCOMES = StructType(
    [
        required("file_name", TEXT),
        required("row_pos", INT),
        optional(ORDER_KEY, TEXT),
        optional("line_no", INT),
        required("status", TEXT),
        optional("version_number", INT),
    ]
)


class OversizeFileError(RuntimeError):
    """An otherwise valid line exceeds the store's length limits. Earlier files stay committed.

    Attributes:
        file_name: the file that stopped the import.
        receipt: the import result for the files committed before it.
        oversize: ``file_name`` and ``oversize_rows`` for that file and any later offending files.
    """

    def __init__(self, file_name: str, result: ImportResult, oversize: DataFrame):
        super().__init__(
            f"Import stopped at {file_name}: an order id or SKU is too long."
        )
        self.file_name = file_name
        self.receipt = result
        self.oversize = oversize


def import_folder(
    spark: SparkSession,
    folder: str,
    store: str,
    options: ImportOptions = DEFAULT_OPTIONS,
    run_id: str | None = None,
) -> ImportResult:
    """Apply the order files in ``folder`` to ``store``, as if sequentially in file name order.

    Invalid records are skipped and counted. Each file is committed atomically with its audit row.
    Pass the ``run_id`` of a failed run to resume it without applying any file twice.
    """
    run = ImportRun(spark, store, options, run_id)
    with workspace(spark):
        drop_folder = DropFolder(spark, folder)
        listing = drop_folder.listing().numbered()
        return apply_files(
            run, drop_folder, run.pending_files(listing) if run_id else listing
        )


def import_file(
    spark: SparkSession,
    file_path: str,
    store: str,
    options: ImportOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Apply one file to ``store`` and return the outcome of each record.

    ``status`` is either the rejection reason or one of ``new``, ``changed`` and ``unchanged``.
    Written records include the ``version_number`` that this import assigned to their order.
    """
    run = ImportRun(spark, store, options)
    drop_folder = DropFolder.of_file(spark, file_path)
    listing = drop_folder.listing().numbered()
    batches = build_file_batches(drop_folder, listing, options)
    _apply_within_limits(run, batches, listing.numbers)
    merge = (run.last or run.compare(run.known, batches)).merge

    versions = run.receipt.versions.select(ORDER_KEY, "version_number")
    accepted = attach(
        merge.changes.dropna(subset="row_pos"), versions, ORDER_KEY, "left"
    ).select(
        "row_pos",
        *LINE_KEY,
        F.col("change_type").alias("status"),
        F.when(is_applied(), F.col("version_number")).alias("version_number"),
    )
    rejected = merge.backlog.validated.where(~is_valid()).select(
        "row_pos", *LINE_KEY, "status"
    )
    outcomes = union_by_name(accepted, rejected).withColumn(
        "file_name", F.lit(drop_folder.only)
    )
    return outcomes.select(*RECORD_OUTCOMES.names)


def apply_files(
    run: ImportRun, folder: DropFolder, listing: FileListing
) -> ImportResult:
    """Read numbered files and commit them in ``file_seq`` order."""
    if listing.count:
        _apply_within_limits(
            run, build_file_batches(folder, listing, run.options), listing.numbers
        )
    return run.receipt


def file_outcomes(
    files: DataFrame, result: ImportResult | OversizeFileError
) -> DataFrame:
    """Return the outcome of each numbered file: ``committed``, ``failed`` or ``not_started``."""
    if isinstance(result, OversizeFileError):
        import_result = result.receipt
        has_failed = F.col("file_name") == result.file_name
        files = files.join(result.oversize, "file_name", "left")
    else:
        import_result, has_failed = result, F.lit(False)
        files = files.withColumn("oversize_rows", F.lit(None).cast("long"))
    outcome = (
        F.when(F.col("applied").isNotNull(), "committed")
        .when(has_failed, "failed")
        .otherwise("not_started")
    )
    return files.join(
        import_result.audits.select("file_name", "applied"), "file_name", "left"
    ).select(
        "file_seq",
        "file_name",
        outcome.alias("outcome"),
        F.zeroifnull("oversize_rows").alias("oversize_rows"),
        "applied",
    )


def _apply_within_limits(run: ImportRun, batches: Batches, file_seqs: range) -> None:
    if run.options.enforce_limits:
        oversize_counts = Backlog(batches.rows, run.options.currency).oversize_batches()
        file_names = batches.sources.select(
            "batch_seq", F.col("source").alias("file_name")
        )
        oversize = materialize(oversize_counts.join(file_names, "batch_seq"))
        if first_oversize := oversize.orderBy("batch_seq").first():
            _apply_in_chunks(
                run, batches, range(file_seqs.start, first_oversize.batch_seq)
            )
            raise OversizeFileError(
                first_oversize.file_name, run.receipt, oversize.drop("batch_seq")
            )
    _apply_in_chunks(run, batches, file_seqs)


def _apply_in_chunks(run: ImportRun, batches: Batches, file_seqs: range) -> None:
    chunk_size = run.options.files_per_commit or max(1, len(file_seqs))
    for start in file_seqs[::chunk_size]:
        end = min(file_seqs[-1], start + chunk_size - 1)
        run.apply(
            replace(batches, last_number=end).where(
                F.col("batch_seq").between(start, end)
            )
        )
