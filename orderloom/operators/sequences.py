"""Skew-tolerant window functions that split hot groups across tasks.

A window sends all rows of a group to one task, and Spark cannot split it. ``Sequences`` estimates
group sizes first and uses an ordinary window when they are small, as is typical. Hot groups are
range-partitioned into slices: the window runs within each slice, and its result is combined with a
carry-over from the other slices. Slice boundaries affect only load balancing, never the result.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from orderloom.operators.frames import attach, get_shuffle_partitions
from orderloom.operators.skew import HotGroups, group_hash, detect_hot_groups
from orderloom.scratch import materialize

_SLICES_PER_PARTITION = 16

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class _Ordering:
    keys: Sequence[str]
    order: Sequence[str]

    @cached_property
    def forward(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*self.order)

    @cached_property
    def backward(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*map(F.desc, self.order))


@dataclass(frozen=True)
class WindowMeasure:
    """A window calculation that can be computed per slice and merged across a group.

    Attributes:
        within: the window expression over one slice, or over an unsplit group.
        summary: the partial aggregate of one slice, given each row's sort key.
        carry: the carry-over from the other slices, as a window over the partial aggregates.
        combine: merges the slice's local result with the carry-over to give the final value.
    """

    within: Callable[[_Ordering], Column]
    summary: Callable[[Column], Column]
    carry: Callable[[Column, _Ordering], Column]
    combine: Callable[[Column, Column], Column] = F.coalesce


def running_sum(value: Column) -> WindowMeasure:
    """Return the cumulative sum of a non-null value, including the current row."""
    return WindowMeasure(
        within=lambda rows: F.sum(value).over(
            rows.forward.rowsBetween(*_CUMULATIVE_FRAME)
        ),
        summary=lambda _: F.sum(value),
        carry=lambda summary, slices: F.sum(summary).over(
            slices.forward.rowsBetween(*_PRECEDING_FRAME)
        ),
        combine=lambda local, carryover: local + F.coalesce(carryover, F.lit(0)),
    )


def position() -> WindowMeasure:
    """Return the 1-based row number within the group, as a 64-bit integer."""
    return replace(
        running_sum(F.lit(1)),
        within=lambda rows: F.row_number().over(rows.forward).cast("long"),
    )


def group_sum(value: Column) -> WindowMeasure:
    """Return the sum of a non-null value over the whole group."""
    return WindowMeasure(
        within=lambda rows: F.sum(value).over(
            rows.forward.rowsBetween(*_UNBOUNDED_FRAME)
        ),
        summary=lambda _: F.sum(value),
        carry=lambda summary, slices: group_sum(summary).within(slices),
        combine=lambda local, carryover: F.coalesce(carryover, local),
    )


def group_first(value: Column) -> WindowMeasure:
    """Return the first non-null value in the whole group."""
    return WindowMeasure(
        within=lambda rows: F.first(value, True).over(
            rows.forward.rowsBetween(*_UNBOUNDED_FRAME)
        ),
        summary=lambda sort_key: F.min_by(value, F.when(value.isNotNull(), sort_key)),
        carry=lambda summary, slices: group_first(summary).within(slices),
        combine=lambda local, carryover: F.coalesce(carryover, local),
    )


def previous_non_null(value: Column) -> WindowMeasure:
    """Return the last non-null value before the current row."""
    return WindowMeasure(
        within=lambda rows: F.last(value, True).over(
            rows.forward.rowsBetween(*_PRECEDING_FRAME)
        ),
        summary=lambda sort_key: F.max_by(value, F.when(value.isNotNull(), sort_key)),
        carry=lambda summary, slices: previous_non_null(summary).within(slices),
    )


def next_non_null(value: Column) -> WindowMeasure:
    """Return the first non-null value after the current row."""
    # Spark recomputes an unbounded-following frame for every row; reversing the sort keeps it linear.
    return WindowMeasure(
        within=lambda rows: F.last(value, True).over(
            rows.backward.rowsBetween(*_PRECEDING_FRAME)
        ),
        summary=lambda sort_key: F.min_by(value, F.when(value.isNotNull(), sort_key)),
        carry=lambda summary, slices: next_non_null(summary).within(slices),
    )


def previous_row(*columns: Column | str) -> WindowMeasure:
    """Return a struct of the given columns from the previous row, or null for the first row."""
    row = F.struct(*columns)
    return replace(
        previous_non_null(row), within=lambda rows: F.lag(row).over(rows.forward)
    )


def next_row(*columns: Column | str) -> WindowMeasure:
    """Return a struct of the given columns from the next row, or null for the last row."""
    row = F.struct(*columns)
    return replace(
        next_non_null(row), within=lambda rows: F.lead(row).over(rows.forward)
    )


@dataclass(frozen=True)
class _SliceBoundaries:
    """Split points for the ``hot`` groups: one row with a sorted array of up to ``most`` points."""

    hot: HotGroups
    points: DataFrame
    most: int


@dataclass(frozen=True)
class Sequences:
    """The partition keys and sort order of a window. Without keys, the whole table is one group.

    The order columns sort ascending, nulls first, and must uniquely identify each row in a group.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: _SliceBoundaries | None = None

    def balanced_for(self, rows: DataFrame, limit: int = 0) -> Sequences:
        """Sample slice boundaries for the hot groups in ``rows``, if there are any.

        ``rows`` only needs the same keys and order values as the rows annotated later, so a cheaper
        upstream DataFrame can be used. Duplicate sort keys within a group count once.
        Groups of up to ``limit`` rows are never split.
        """
        hot_groups = detect_hot_groups(rows, *self.keys, member=self._rank, limit=limit)
        if not hot_groups:
            return self
        stride = max(1, hot_groups.limit // _SLICES_PER_PARTITION)
        # Cap at twice the expected count. Dropping split points only makes slices larger.
        max_points = (
            2 * _SLICES_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
        )
        split_points = (
            rows.where(
                hot_groups.contain(*self.keys) & (F.xxhash64(self._place) % stride == 0)
            )
            .select(self._place.alias("place"))
            .distinct()
            .limit(max_points)
            .agg(F.sort_array(F.collect_list("place")).alias("points"))
        )
        return replace(
            self,
            cuts=_SliceBoundaries(hot_groups, materialize(split_points), max_points),
        )

    def annotate(self, rows: DataFrame, **measures: WindowMeasure) -> DataFrame:
        """Add one column for each measure."""
        return self.annotate_in_steps(rows, measures)

    def annotate_in_steps(
        self, rows: DataFrame, *steps: Mapping[str, WindowMeasure]
    ) -> DataFrame:
        """Add measures that may depend on those from earlier steps, all within one shuffle."""
        if self.cuts is None:
            ordering = _Ordering(self.keys, self.order)
            for measures in steps:
                rows = rows.withColumns(
                    {name: m.within(ordering) for name, m in measures.items()}
                )
            return rows

        all_rows = self._sliced(rows, self.cuts)
        hot_rows = self._sliced(
            rows.where(self.cuts.hot.contain(*self.keys)), self.cuts
        )
        for measures in steps:
            carryover = self._carried(hot_rows, measures)
            all_rows = self._combined(all_rows, carryover, measures)
            hot_rows = self._combined(hot_rows, carryover, measures)
        return all_rows.drop("_slice")

    @property
    def _rank(self) -> Column:
        """The sort key within a group. Unlike an order column, it is never null."""
        return F.struct(*self.order)

    @property
    def _place(self) -> Column:
        """The global sort key: the group hash followed by the order columns."""
        return F.struct(group_hash(*self.keys).alias("_group"), *self.order)

    def _sliced(self, rows: DataFrame, boundaries: _SliceBoundaries) -> DataFrame:
        """Add ``_slice``, the number of split points at or before the row, using binary search.

        It is null for rows outside the hot groups.
        """
        split_points = boundaries.points.scalar()
        slice_index = F.col("_slice")
        initial_index = F.when(boundaries.hot.contain(*self.keys), 0)
        rows = rows.withColumns({"_place": self._place, "_slice": initial_index})
        for power in reversed(range(boundaries.most.bit_length())):
            candidate_index = slice_index + 2**power
            should_advance = F.get(split_points, candidate_index - 1) <= F.col("_place")
            rows = rows.withColumn(
                "_slice", F.when(should_advance, candidate_index).otherwise(slice_index)
            )
        return rows.drop("_place")

    def _carried(
        self, hot_rows: DataFrame, measures: Mapping[str, WindowMeasure]
    ) -> DataFrame:
        """Return one row per slice, with the carry-over from the other slices in its group."""
        summaries = [
            m.summary(self._rank).alias(f"_{name}") for name, m in measures.items()
        ]
        across_slices = _Ordering(self.keys, ["_slice"])
        carryover_columns = [
            m.carry(F.col(f"_{name}"), across_slices).alias(name)
            for name, m in measures.items()
        ]
        return materialize(
            hot_rows.groupBy(*self.keys, "_slice")
            .agg(*summaries)
            .select(
                *self.keys, "_slice", F.struct(*carryover_columns).alias("_carried")
            )
        )

    def _combined(
        self,
        sliced_rows: DataFrame,
        carryover: DataFrame,
        measures: Mapping[str, WindowMeasure],
    ) -> DataFrame:
        within_slice = _Ordering([*self.keys, "_slice"], self.order)
        results = {
            name: m.combine(m.within(within_slice), F.col(f"_carried.{name}"))
            for name, m in measures.items()
        }
        # The broadcast is bounded: the slice count never exceeds split points plus hot groups.
        joined = attach(sliced_rows, F.broadcast(carryover), within_slice.keys, "left")
        return joined.withColumns(results).drop("_carried")


def with_window_measures(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add window measures with skew handling. ``rows`` should be cheap to rescan, such as a table."""
    return Sequences(keys, order).balanced_for(rows).annotate(rows, **measures)
