"""A listing of a folder's order files, materialized as a table."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.sequences import Sequences, position
from orderloom.operators.skew import fits_one_task
from orderloom.operators.slots import Slots, decode_slot_bitmap, slot_bitmap
from orderloom.scratch import materialize, materialize_with_metrics


@dataclass(frozen=True)
class FileListing:
    """A table of files and the metrics collected while materializing it.

    Attributes:
        files: ``file_name``, ``size_bytes`` and ``arrived_at``, plus ``file_seq`` once numbered.
        numbers: the range of ``file_seq`` values.
        name_slots: the hash slots of the file names.
    """

    files: DataFrame
    count: int
    largest_bytes: int
    total_bytes: int
    numbers: range
    name_slots: Slots

    @classmethod
    def of(cls, files_df: DataFrame) -> FileListing:
        """Materialize ``files_df`` so that the listing stays consistent if the folder changes."""
        file_seq = F.col("file_seq") if "file_seq" in files_df.columns else F.lit(0)
        materialized_df, metrics = materialize_with_metrics(
            files_df,
            count=F.count("*"),
            largest=F.max("size_bytes"),
            total=F.sum("size_bytes"),
            first=F.min(file_seq),
            last=F.max(file_seq),
            names=slot_bitmap("file_name"),
        )
        seq_range = range(metrics["first"] or 1, (metrics["last"] or 0) + 1)
        sizes = metrics["largest"] or 0, metrics["total"] or 0
        return cls(
            materialized_df,
            metrics["count"],
            *sizes,
            seq_range,
            decode_slot_bitmap(metrics["names"]),
        )

    def numbered(self, *sort_columns: str, after: int = 0) -> FileListing:
        """Add ``file_seq``, ordered by ``sort_columns`` and then by file name (by code point)."""
        files_df = self.files
        sequence = Sequences([], [*sort_columns, "file_name"])
        if fits_one_task(files_df.sparkSession, self.count):
            # Re-sorting a small listing on each read is faster than materializing another table.
            ranked_df = sequence.annotate(files_df.coalesce(1), file_seq=position())
        else:
            ranked_df = materialize(
                sequence.balanced_for(files_df).annotate(files_df, file_seq=position())
            )
        numbered_df = ranked_df.withColumn("file_seq", F.col("file_seq") + after)
        return replace(
            self, files=numbered_df, numbers=range(after + 1, after + self.count + 1)
        )
