"""The rows that a backlog writes to each table of the store, and those that they supersede.

Only new and changed rows are produced. They suit the store in this library, and equally a ``MERGE``
into any table format that has one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.ids import deterministic_uuid
from orderloom.functions.money import line_value, struct_line_value, widen_to_decimal
from orderloom.functions.times import timestamp_literal
from orderloom.operators.backlog import LINE_KEY, ORDER_KEY, SUBMISSION_KEY, Backlog
from orderloom.operators.changes import (
    CHANGED,
    LINE_VALUE_COLUMNS,
    NEW,
    compare_lines,
    is_applied,
)
from orderloom.operators.frames import (
    DeferredProjection,
    attach,
    apply_deferred_projection,
    scanned_bytes,
    union_by_name,
)
from orderloom.operators.order_joins import filter_by_external_ids
from orderloom.operators.resends import compare_whole_orders
from orderloom.operators.sequences import next_row, position, running_sum
from orderloom.operators.skew import detect_hot_groups
from orderloom.operators.slots import Slots, decode_slot_bitmap, slot_bitmap
from orderloom.scratch import COMPACT_CODEC, materialize, materialize_with_metrics

# Stored rows that outweigh the backlog by more than this are worth narrowing to its orders first.
_PRUNING_THRESHOLD = 8
# So are those of this size, unless the backlog outweighs them as much.
_LARGE_STORE_BYTES = 4 * 1024 * 1024


@dataclass(frozen=True)
class CommitStamp:
    """The write time of one commit, and the source of its new ids.

    An id is a hash of the row's natural key, so tasks agree on it without talking to each other,
    also after a retry. ``salt`` must differ between commits; a secret one makes ids unguessable.

    The methods take rows with an external id and the ``header`` of ``stored_headers``, which is
    null for a new order.
    """

    clock: datetime
    salt: str = ""

    @property
    def now(self) -> Column:
        return timestamp_literal(self.clock)

    def new_id(self, kind: str, *key: Column | str) -> Column:
        return deterministic_uuid(
            F.lit(f"{kind} {self.clock.isoformat()} {self.salt}"), *key
        )

    def on_orders(self, orders: DataFrame) -> DataFrame:
        """Written orders with their ``order_date``. Stored ones keep their id and creation time."""
        return orders.select(
            self._order_id,
            ORDER_KEY,
            "order_date",
            F.coalesce("header.created_date", self.now).alias("created_date"),
            self.now.alias("modified_date"),
        )

    def on_lines(self, lines: DataFrame) -> DataFrame:
        """Written lines. Those that are ``stored`` keep their id and creation time."""
        return lines.select(
            F.coalesce("stored.order_line_id", self.new_id("line", *LINE_KEY)).alias(
                "order_line_id"
            ),
            self._order_id,
            *LINE_KEY,
            *LINE_VALUE_COLUMNS,
            F.coalesce("stored.create_date", self.now).alias("create_date"),
            self.now.alias("update_date"),
        )

    def on_versions(self, writes: DataFrame, *kept: str) -> DataFrame:
        """New versions, for writes that have their ``version_number``."""
        return writes.select(
            self.new_id("version", ORDER_KEY, "version_number").alias(
                "order_version_id"
            ),
            self._order_id,
            ORDER_KEY,
            "version_number",
            self.now.alias("version_date"),
            *kept,
        )

    @property
    def _order_id(self) -> Column:
        return F.coalesce("header.order_id", self.new_id("order", ORDER_KEY)).alias(
            "order_id"
        )


@dataclass(frozen=True)
class Merge:
    """A backlog that has been compared with the store.

    Attributes:
        lines: the stored lines that it was compared with.
        changes: each valid row's ``change_type``, and what it adds to its order's lines and value.
            The last row of each written line also holds that line's ``final`` values. Where orders
            are replaced, there are further rows without a ``row_pos``, such as deletions.
        writes: one row for each order and batch that writes it, with its ``version_number``.
        slots: those of the orders that are written.
        counts: the ``valid`` and ``applied`` rows, the ``versions_added`` and the stored numbers
            that are ``dropped``. Like the slots, they were observed as those tables were written.
    """

    backlog: Backlog
    lines: DataFrame
    changes: DataFrame
    writes: DataFrame
    slots: Slots
    counts: Mapping[str, int]
    stamp: CommitStamp

    @classmethod
    def prepare(
        cls,
        backlog: Backlog,
        stored: Sequence[DataFrame],
        stamp: CommitStamp,
        replace: bool = False,
    ) -> Merge:
        """Compare once, for all tables. With ``replace``, a re-sent order loses the lines it omits.

        ``stored`` are orders, lines and versions that all carry the external id. They need hold
        only the orders that the backlog names.
        """
        held = scanned_bytes(stored[1])
        sent = scanned_bytes(backlog.rows)
        if held > max(_LARGE_STORE_BYTES, sent // _PRUNING_THRESHOLD):
            # As a table, the ids are brought to the store's buckets and not the other way round.
            stored = filter_by_external_ids(
                stored, materialize(backlog.order_ids, COMPACT_CODEC)
            )
        elif held > _PRUNING_THRESHOLD * sent:
            stored = filter_by_external_ids(stored, backlog.order_ids)
        orders, lines, versions = stored

        def compare(
            part: Backlog, own_lines: DataFrame, headers: DataFrame
        ) -> DataFrame:
            changes = (compare_whole_orders if replace else _compare_line_by_line)(
                part, own_lines
            )
            header = F.when(is_applied() | F.col("final").isNotNull(), F.col("header"))
            return changes.join(headers, ORDER_KEY, "left").withColumn("header", header)

        headers = get_stored_headers(orders, versions)
        huge = detect_hot_groups(lines, ORDER_KEY)
        trimmed = backlog.trimmed
        changes, of_rows = materialize_with_metrics(
            trimmed.per_order(compare, lines, headers, also_hot=huge),
            COMPACT_CODEC,
            valid=F.count("row_pos"),
            dropped=F.count_if("drops_stored"),
        )
        writes, of_writes = materialize_with_metrics(
            trimmed.per_order(_assign_write_versions, changes.where(is_applied())),
            COMPACT_CODEC,
            slots=slot_bitmap(ORDER_KEY),
            applied=F.sum("lines_written"),
            versions_added=F.count("*"),
        )
        slots = decode_slot_bitmap(of_writes.pop("slots"))
        counts = {name: count or 0 for name, count in (of_rows | of_writes).items()}
        return cls(backlog, lines, changes, writes, slots, counts, stamp)

    def header_rows(self) -> DataFrame:
        """The written orders. Each takes the date of the last batch that wrote it."""
        return apply_deferred_projection(self.header_draft())

    def header_draft(self) -> DeferredProjection:
        """``header_rows`` before they get their ids and times."""
        return DeferredProjection(self.writes.where("is_last"), self.stamp.on_orders)

    def line_rows(self) -> DataFrame:
        """The written lines, with their last values."""
        return apply_deferred_projection(self.line_draft())

    def line_draft(self) -> DeferredProjection:
        """``line_rows`` before they get their ids and times."""
        written = self.changes.where(F.col("final").isNotNull())
        return DeferredProjection(
            written.select(*LINE_KEY, _build_id_only_header(), "final.*"),
            self.stamp.on_lines,
        )

    def version_rows(self) -> DataFrame:
        """One new version for each order and batch that writes it."""
        return apply_deferred_projection(self.version_draft())

    def version_draft(self, sources: DataFrame | None = None) -> DeferredProjection:
        """``version_rows`` before they get their ids and times, with their batches' ``sources``."""
        rows = self.writes.select(
            *SUBMISSION_KEY, _build_id_only_header(), "version_number", "lines_written"
        )
        traced = rows if sources is None else attach(rows, sources, "batch_seq")
        kept = traced.drop(ORDER_KEY, "header", "version_number").columns
        return DeferredProjection(
            traced, lambda dealt: self.stamp.on_versions(dealt, *kept)
        )

    def written_orders(self) -> DataFrame:
        """The external ids of the orders that are written. No row of any other changes."""
        return self.writes.where("is_last").select(ORDER_KEY)

    def superseded_orders(self) -> DataFrame:
        """Both ids of the stored orders that are written."""
        return (
            self.writes.where("is_last").select(ORDER_KEY, "header.order_id").dropna()
        )

    def superseded_lines(self) -> list[DataFrame]:
        """By order: the ids of the stored lines that are overwritten, and the numbers deleted."""
        overwritten = self.changes.select(
            ORDER_KEY, "final.stored.order_line_id"
        ).dropna()
        deleted = self.changes.where("drops_stored").select(*LINE_KEY)
        return [overwritten, deleted] if self.counts["dropped"] else [overwritten]

    def history(self) -> DataFrame:
        """Each write of an order: what it does to the lines, and the order's sums after it."""
        start = self.lines.groupBy(ORDER_KEY).agg(
            F.count("*").alias("stored_count"),
            F.sum(line_value()).alias("stored_total"),
        )
        return attach(self.writes, start, ORDER_KEY, "left").select(
            *SUBMISSION_KEY,
            "order_date",
            "version_number",
            "lines_inserted",
            "lines_overwritten",
            "lines_deleted",
            (F.zeroifnull("stored_count") + F.col("lines_gained")).alias("line_count"),
            (F.zeroifnull("stored_total") + F.col("value_gained"))
            .cast("long")
            .alias("total"),
        )


def get_stored_headers(orders: DataFrame, versions: DataFrame) -> DataFrame:
    """Each external id with its ``header``: the id, creation time and highest version number."""
    identities = orders.select(
        ORDER_KEY, F.struct("order_id", "created_date").alias("identity")
    )
    facts = union_by_name(
        identities, versions.select(ORDER_KEY, "version_number")
    ).groupBy(ORDER_KEY)
    highest = facts.agg(
        *[F.max(name).alias(name) for name in ("identity", "version_number")]
    )
    return highest.select(
        ORDER_KEY, F.struct("identity.*", "version_number").alias("header")
    )


def with_batch_counts(
    batches: DataFrame, rows: DataFrame, changes: DataFrame, writes: DataFrame
) -> DataFrame:
    """Add ``considered``, ``applied``, ``invalid`` and ``versions_added`` to a list of batches.

    Unchanged rows count only as considered. A batch without rows gets zeros.
    """
    one = F.lit(1)
    applied = F.col("lines_written").alias("applied")
    marks = union_by_name(
        rows.select("batch_seq", one.alias("considered"), one.alias("invalid")),
        changes.dropna(subset="row_pos").select("batch_seq", (-one).alias("invalid")),
        writes.select("batch_seq", applied, one.alias("versions_added")),
    )
    labels = [F.max(name).alias(name) for name in batches.drop("batch_seq").columns]
    sums = [F.zeroifnull(F.sum(name)).alias(name) for name in marks.columns[1:]]
    return union_by_name(batches, marks).groupBy("batch_seq").agg(*labels, *sums)


def _build_id_only_header() -> Column:
    return F.struct("header.order_id").alias("header")


def _assign_write_versions(backlog: Backlog, applied: DataFrame) -> DataFrame:
    kind = F.col("change_type")
    # The date and the header are the same for all rows of a submission.
    writes = applied.groupBy(*SUBMISSION_KEY, "order_date", "header").agg(
        F.count("row_pos").alias("lines_written"),
        F.count_if(kind == NEW).alias("lines_inserted"),
        F.count_if(kind == CHANGED).alias("lines_overwritten"),
        F.sum(F.greatest(-F.col("line_delta"), F.lit(0))).alias("lines_deleted"),
        F.sum(widen_to_decimal("value_delta")).alias("value_delta"),
    )
    counted = backlog.by_order.annotate(
        writes,
        write_no=position(),
        later=next_row("order_date"),
        lines_gained=running_sum(F.col("lines_inserted") - F.col("lines_deleted")),
        value_gained=running_sum(F.col("value_delta")),
    )
    number = (F.zeroifnull("header.version_number") + F.col("write_no")).cast("int")
    return counted.withColumns(
        {"version_number": number, "is_last": F.col("later").isNull()}
    )


def _compare_line_by_line(backlog: Backlog, lines: DataFrame) -> DataFrame:
    return compare_lines(backlog, lines).select(
        *LINE_KEY,
        "batch_seq",
        "row_pos",
        "order_date",
        "change_type",
        (F.col("change_type") == NEW).cast("long").alias("line_delta"),
        (line_value() - F.zeroifnull(struct_line_value("previous"))).alias(
            "value_delta"
        ),
        F.when(F.col("is_final"), F.struct(*LINE_VALUE_COLUMNS, "stored")).alias(
            "final"
        ),
        F.lit(False).alias("drops_stored"),
    )
