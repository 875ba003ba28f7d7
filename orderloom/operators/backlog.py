"""Many submitted batches, handled as one DataFrame."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property, wraps

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.text import exceeds_max_length
from orderloom.operators import validation
from orderloom.operators.frames import (
    attach,
    union_by_name,
    estimate_tasks_to_fit_memory,
)
from orderloom.operators.sequences import Sequences
from orderloom.operators.skew import NO_HOT_GROUPS, HotGroups, detect_hot_groups
from orderloom.scratch import materialize

ORDER_KEY = "order_external_id"
LINE_KEY = [ORDER_KEY, "line_no"]
SUBMISSION_KEY = [ORDER_KEY, "batch_seq"]

_VALUE_COLUMNS = ["customer_code", "sku", "qty", "unit_price_cents", "currency"]


@dataclass(frozen=True)
class Backlog:
    """Submitted rows, and the ways of going through them in order.

    ``rows`` has the payload columns, ``row_pos`` and a ``batch_seq`` of any sortable type that
    gives the order in which batches apply. Rows that could not be read name the reason in an
    optional ``read_error``. Other columns are passed along.

    ``rows`` is sampled for hot groups, so it should be cheap to scan: a table, not a parse.
    ``known_hot`` spares the sampling of orders when the hot ones are already known.
    ``is_dealt`` says that ``per_order`` has given each order to one task.
    """

    rows: DataFrame
    currency: str = validation.HOME_CURRENCY
    known_hot: HotGroups | None = None
    is_dealt: bool = False

    @cached_property
    def validated(self) -> DataFrame:
        """Every row, with its resolved ``order_date`` and ``line_no`` and its ``status``."""
        resolved = validation.resolve_rows(
            self._marked, self.by_submission, self.by_claim
        )
        return resolved.withColumn("status", validation.get_row_status(self.currency))

    @property
    def valid(self) -> DataFrame:
        """The valid rows, with ``qty`` named ``quantity``. A batch has at most one per line."""
        return self.validated.where(validation.is_valid()).withColumnRenamed(
            "qty", "quantity"
        )

    @property
    def order_ids(self) -> DataFrame:
        """The distinct external ids that the readable rows name, valid or not."""
        return self._in_orders.select(ORDER_KEY).distinct()

    @property
    def trimmed(self) -> Backlog:
        """A backlog with the same valid rows and less to shuffle, but no true reasons for rejects.

        Rows of no order go. One with faulty values keeps its date and number, which affect others.
        """
        rows = self._in_orders.withColumn(
            "_fault", validation.get_line_error(self.currency)
        )
        values = {
            name: F.when(F.col("_fault").isNull(), F.col(name))
            for name in _VALUE_COLUMNS
        }
        return replace(self, rows=rows.withColumns(values).select(self.rows.columns))

    @cached_property
    def by_submission(self) -> Sequences:
        """The rows of one order in one batch, by position."""
        return self._balanced(validation.SUBMISSIONS)

    @cached_property
    def by_claim(self) -> Sequences:
        """The rows of one submission that carry the same line number, by position."""
        return (
            self._balanced(validation.LINE_NUMBER_CLAIMS)
            if self.by_submission.cuts
            else validation.LINE_NUMBER_CLAIMS
        )

    @cached_property
    def by_line(self) -> Sequences:
        """The life of each line, for DataFrames with one row per line and batch."""
        return self._balanced(Sequences(LINE_KEY, ["batch_seq"]))

    @cached_property
    def by_order(self) -> Sequences:
        """The life of each order, for DataFrames with one row per order and batch."""
        return self._balanced(Sequences([ORDER_KEY], ["batch_seq"]))

    def per_order(
        self,
        job: Callable[..., DataFrame],
        *tables: DataFrame,
        also_hot: HotGroups = NO_HOT_GROUPS,
    ) -> DataFrame:
        """Run ``job(backlog, *tables)``, which treats each order on its own, with few shuffles.

        Ordinary orders are partitioned by their id once, here and in ``tables`` alike, and then all
        windows and groupings within an order need no further shuffle. Hot orders go through the job
        separately, where each step spreads them by its own, finer key.
        """
        hot = self._hot_orders | also_hot
        tasks = estimate_tasks_to_fit_memory(self.rows, *tables)
        is_hot = hot.contain(ORDER_KEY)
        inputs = [self.rows, *tables]
        rows, *others = [
            table.where(~is_hot).repartition(tasks, ORDER_KEY) for table in inputs
        ]
        ordinary = job(
            replace(self, rows=rows, known_hot=NO_HOT_GROUPS, is_dealt=True), *others
        )
        if not hot:
            return ordinary
        rows, *others = [table.where(is_hot) for table in inputs]
        return union_by_name(
            ordinary, job(replace(self, rows=rows, known_hot=self._hot_orders), *others)
        )

    def with_submission(self, rows: DataFrame, facts: DataFrame) -> DataFrame:
        """Join ``facts``, one row per order and batch, to ``rows``. Null batches match each other.

        A join would shuffle both sides by order and batch. For orders that are dealt out already, a
        window does the same where they lie.
        """
        if not self.is_dealt:
            return attach(rows, facts, SUBMISSION_KEY)
        packed = facts.select(
            *SUBMISSION_KEY,
            F.struct(*facts.drop(*SUBMISSION_KEY).columns).alias("_own"),
        )
        shared = F.first("_own", True).over(Window.partitionBy(*SUBMISSION_KEY))
        both = union_by_name(rows, packed).withColumn("_facts", shared)
        matched = both.where(F.col("_own").isNull() & F.col("_facts").isNotNull())
        return matched.select(*rows.columns, "_facts.*")

    def oversize_batches(self) -> DataFrame:
        """``batch_seq`` and ``oversize_rows`` of the batches with a valid row that is too long.

        Only the rare submissions that hold a long value are validated to find out.
        """
        is_oversize = exceeds_max_length(ORDER_KEY) | exceeds_max_length("sku")
        # Only as a table are they known to be few before all rows are shuffled to meet them.
        suspects = materialize(
            self.rows.where(is_oversize).select(*SUBMISSION_KEY).distinct()
        )
        narrowed = replace(
            self, rows=attach(self.rows, suspects, SUBMISSION_KEY, "left_semi")
        )
        oversize = narrowed.valid.where(is_oversize)
        return oversize.groupBy("batch_seq").agg(F.count("*").alias("oversize_rows"))

    @cached_property
    def _marked(self) -> DataFrame:
        return validation.isolate_orphan_rows(self.rows)

    @property
    def _in_orders(self) -> DataFrame:
        return self._marked.where(F.col("stray_pos").isNull())

    @cached_property
    def _hot_orders(self) -> HotGroups:
        return (
            detect_hot_groups(self.rows, ORDER_KEY)
            if self.known_hot is None
            else self.known_hot
        )

    def _balanced(self, sequences: Sequences) -> Sequences:
        """Every group lies within one order, so one check of the orders usually settles all."""
        if not self._hot_orders:
            return sequences
        return sequences.balanced_for(self._in_orders, self._hot_orders.limit)


def per_order(job: Callable[[Backlog], DataFrame]) -> Callable[[Backlog], DataFrame]:
    """Make a function of a backlog run through ``Backlog.per_order``."""

    @wraps(job)
    def run(backlog: Backlog) -> DataFrame:
        return backlog.per_order(job)

    return run
