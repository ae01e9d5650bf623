"""Window functions that stay parallel under key skew.

A regular window sends all rows of a key to one task. A ``Timeline`` splits each hot key's history
into *slices* of roughly equal size, even within a single second, and partitions windows by key and
slice. Other keys have a single slice. Rows near a slice boundary are replicated across it as
*context* rows, so one shuffle gives exact results.

When a key is so dense that the context would span more than a slice, the context is first
pre-aggregated to the few rows per second that the computation needs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cardsieve.functions.clock import MICROS_PER_SECOND, epoch_seconds
from cardsieve.functions.columns import evaluate_once, holds, isin_ids
from cardsieve.operators.cuts import (
    SliceBoundary,
    binary_search_exprs,
    boundary_at,
    count_boundaries_before,
)
from cardsieve.operators.sample import Sample

SLICE_COL = "_slice"
SECOND = "_second"
IS_OWN_ROW_COL = "_own"

# Reduces the rows near slice boundaries, partitioned by key and slice, to representative rows.
Condense = Callable[[DataFrame], DataFrame]


def window_through_current_row(window: WindowSpec) -> WindowSpec:
    """Return a frame from the start of the partition through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def window_before_current_row(window: WindowSpec) -> WindowSpec:
    """Return a frame from the start of the partition up to, but excluding, the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class Timeline:
    """A plan for slicing each ``key``'s rows, ordered by the ``clock`` column and ``txn_id``."""

    key: str
    clock: str
    cuts: list[SliceBoundary]
    floods: list[int]
    tasks: int | None = None

    @classmethod
    def of(
        cls, txns: DataFrame, key: str, sample: Sample | None = None, clock: str = "ts"
    ) -> Timeline:
        """Build a timeline from ``sample``, sampling ``txns`` if none is given."""
        sample = sample or Sample.of(txns)
        return cls(key, clock, sample.cuts(key, clock), sample.floods(), sample.tasks)

    def is_cut(self) -> Column:
        """Return whether a row's key is split into multiple slices."""
        return isin_ids(self.key, {boundary.key for boundary in self.cuts})

    def is_crowded(self, margin_s: int) -> bool:
        """Return whether any slice spans at most ``margin_s`` whole seconds."""
        return any(
            start.key == end.key
            and end.time_us - start.time_us < (margin_s + 1) * MICROS_PER_SECOND
            for start, end in pairwise(self.cuts)
        )

    def _if_cut(self, slice_sql: str) -> Column:
        return (
            F.when(self.is_cut(), F.expr(slice_sql)).otherwise(0)
            if self.cuts
            else F.lit(0)
        )

    def reach(self, before_s: int, after_s: int) -> tuple[Column, Column]:
        """Return the first and last slice that need a row, given the lookback and lookahead.

        Requires the ``SLICE_COL`` added by ``with_slice``.
        """
        start, end = (
            f"array({self.key}, (unix_seconds({self.clock}) + {offset_s}) * {MICROS_PER_SECOND})"
            for offset_s in (-after_s, before_s + 1)
        )
        earlier_slice = f"{SLICE_COL} - 1"
        later_slice = f"{SLICE_COL} + 1"
        lower_boundary = boundary_at(self.cuts, earlier_slice)
        upper_boundary = boundary_at(self.cuts, SLICE_COL)
        if self.is_crowded(max(before_s, after_s)):
            earlier_slice = count_boundaries_before(self.cuts, start)
            later_slice = count_boundaries_before(self.cuts, end)
        return (
            self._if_cut(
                f"if({lower_boundary} > {start}, {earlier_slice}, {SLICE_COL})"
            ),
            self._if_cut(f"if({upper_boundary} < {end}, {later_slice}, {SLICE_COL})"),
        )

    def with_slice(self, df: DataFrame) -> DataFrame:
        """Add each row's slice index as ``SLICE_COL``.

        Heavily duplicated transactions are deduplicated first, since no boundary can split them.
        """
        if self.floods:
            is_hot_txn = holds(isin_ids("txn_id", self.floods))
            deduplicated = df.filter(is_hot_txn).dropDuplicates([self.clock, "txn_id"])
            df = df.filter(~is_hot_txn).unionByName(deduplicated)
        sort_key = F.array(self.key, F.unix_micros(self.clock), "txn_id")
        df = df.withColumns(
            {"_place": F.when(self.is_cut(), sort_key), "_found": F.lit(0)}
        )
        for step_sql in binary_search_exprs(self.cuts, "_place", "_found"):
            df = df.withColumn("_found", F.expr(f"if(_place IS NULL, 0, {step_sql})"))
        slice_index = evaluate_once(F.col("_found") if self.cuts else F.lit(0))
        return df.withColumn(SLICE_COL, slice_index).drop("_place", "_found")

    def spread(
        self,
        df: DataFrame,
        before_s: int = 0,
        after_s: int = 0,
        condense: Condense | None = None,
    ) -> DataFrame:
        """Repartition by key and ``SLICE_COL``, replicating context rows across slice boundaries.

        ``IS_OWN_ROW_COL`` is true for original rows and false for replicas. Each row's slice then
        contains the preceding row and all rows from ``before_s`` seconds before its ``SECOND``
        through ``after_s`` seconds after. When ``is_crowded`` is true, context from other slices
        is first reduced by ``condense``, which defaults to keeping the last row of each second.
        """
        sliced = self.with_slice(df)
        first_slice, last_slice = self.reach(before_s, after_s)

        def replicate_to_slices(source: DataFrame) -> DataFrame:
            replicas = source.withColumn(
                "_to", F.explode(F.sequence(first_slice, last_slice))
            )
            is_own_row = F.col("_to") == F.col(SLICE_COL)
            return replicas.select(
                *df.columns,
                F.col("_to").alias(SLICE_COL),
                is_own_row.alias(IS_OWN_ROW_COL),
            )

        if not self.is_crowded(max(before_s, after_s)):
            return self._partitioned(replicate_to_slices(sliced))
        condense = condense or self.totals_per_second()
        boundary_rows = self._partitioned(
            sliced.filter(self.is_cut()).filter(first_slice < last_slice)
        )
        context = replicate_to_slices(condense(self.once(boundary_rows)))
        with_context = sliced.withColumn(IS_OWN_ROW_COL, F.lit(True)).unionByName(
            context.filter(~F.col(IS_OWN_ROW_COL))
        )
        return self._partitioned(with_context)

    def _partitioned(self, df: DataFrame) -> DataFrame:
        repartitioned = df.repartition(
            *([self.tasks] if self.tasks else []), self.key, SLICE_COL
        )
        return repartitioned.withColumn(SECOND, epoch_seconds(self.clock))

    def once(self, df: DataFrame, condition: Column | bool = True) -> DataFrame:
        """Drop duplicates, which are adjacent in sort order, and rows that fail ``condition``."""
        is_duplicate = F.lag("txn_id").over(self.in_order).eqNullSafe(F.col("txn_id"))
        return (
            df.withColumn("_kept", ~is_duplicate & condition)
            .filter("_kept")
            .drop("_kept")
        )

    def totals_per_second(self, *sum_cols: str, apart: Sequence[str] = ()) -> Condense:
        """Return a transform that reduces each second to its last row, with ``sum_cols`` summed.

        The columns in ``apart`` are additional grouping keys.
        """
        second_window = Window.partitionBy(self.key, SLICE_COL, SECOND, *apart).orderBy(
            self.clock, "txn_id"
        )
        columns = {
            name: F.sum(name).over(window_through_current_row(second_window))
            for name in sum_cols
        }
        columns["_is_last"] = F.lead("txn_id").over(second_window).isNull()
        return lambda df: df.withColumns(columns).filter("_is_last")

    def best_per_second(
        self, top_n: int, order_by: Column, apart: Sequence[Column] = ()
    ) -> Condense:
        """Return a transform that keeps the first ``top_n`` rows per second and ``apart`` group."""
        second_window = Window.partitionBy(self.key, SLICE_COL, SECOND, *apart)
        rank = F.row_number().over(second_window.orderBy(order_by))
        return lambda df: df.withColumn("_rank", rank).filter(F.col("_rank") <= top_n)

    def with_carry(
        self,
        df: DataFrame,
        name: str,
        agg_func: Callable[[str], Column],
        values: DataFrame,
    ) -> DataFrame:
        """Add the ``F.sum`` or ``F.max`` of ``values[name]`` over the key's preceding slices.

        The result is null in a key's first slice. Both DataFrames must contain ``SLICE_COL``.
        """
        if not self.cuts:
            return df.withColumn(name, F.lit(None).cast(values.schema[name].dataType))
        preceding_slices = window_before_current_row(
            Window.partitionBy(self.key).orderBy(SLICE_COL)
        )
        prefix_aggregates = (
            values.filter(self.is_cut())
            .groupBy(self.key, SLICE_COL)
            .agg(agg_func(name).alias(name))
            .withColumn(name, agg_func(name).over(preceding_slices))
        )
        # Safe to broadcast: one row per slice of a hot key, which is bounded by the sample size.
        return df.join(F.broadcast(prefix_aggregates), [self.key, SLICE_COL], "left")

    def with_running_max(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add ``SLICE_COL`` and the running maximum of ``value`` across all slices of each key."""
        sliced = self.with_slice(df)
        with_slice_max = sliced.withColumn(
            name, F.max(value).over(window_through_current_row(self.in_order))
        )
        with_prefix_max = self.with_carry(
            with_slice_max, "_earlier", F.max, sliced.withColumn("_earlier", value)
        )
        return with_prefix_max.withColumn(name, F.greatest(name, "_earlier")).drop(
            "_earlier"
        )

    @cached_property
    def in_order(self) -> WindowSpec:
        """The window partitioned by key and slice, and ordered by time and ``txn_id``."""
        time_col = SECOND if self.clock == "ts" else self.clock
        return Window.partitionBy(self.key, SLICE_COL).orderBy(time_col, "txn_id")

    def same_second(self, order_by: Column | str) -> WindowSpec:
        """Return an ordered window partitioned by key, slice and second."""
        return Window.partitionBy(self.key, SLICE_COL, SECOND).orderBy(order_by)

    def seconds(self, start_s: int, end_s: int) -> WindowSpec:
        """Return a range frame over the slice, from ``start_s`` through ``end_s`` seconds ahead.

        Rows in the same second share this frame, so Spark evaluates it per second, not per row.
        """
        return self.in_order.orderBy(SECOND).rangeBetween(start_s, end_s)

    def has_neighbour(self, within_s: int) -> Column:
        """Return whether another row with the same key is at most ``within_s`` seconds away."""
        second = F.col(SECOND)
        prev_second = F.lag(second).over(self.in_order)
        next_second = F.lead(second).over(self.in_order)
        return holds(F.least(second - prev_second, next_second - second) <= within_s)

    def trailing_sum(
        self, amount: Column | str, lookback_s: int, window: WindowSpec | None = None
    ) -> Column:
        """Sum integers over the current row and preceding rows under ``lookback_s`` seconds older.

        Computed as the difference of two running sums, so the cost is independent of the lookback.

        Args:
            window: A window with finer partitioning or ordering than the default, ``in_order``.
        """
        window = window or self.in_order
        expired_frame = window.orderBy(SECOND).rangeBetween(
            Window.unboundedPreceding, -lookback_s
        )
        total = F.sum(amount)
        return total.over(window_through_current_row(window)) - F.coalesce(
            total.over(expired_frame), F.lit(0)
        )
