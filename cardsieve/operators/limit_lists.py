"""Materialize the limit rule's over-limit lists, at a cost proportional to their total length.

Within a bucket, a trigger's list is a contiguous range of payments. Payments are numbered, each
trigger is exploded into the row numbers in its range, and a sort pairs each of those rows with its
payment. Triggers never scan payments outside their list, and no list is held in memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cardsieve.functions.columns import exceeds_card_limit
from cardsieve.operators.brackets import (
    BUCKET_COLUMN,
    IS_TRIGGER_COLUMN,
    assign_buckets,
)
from cardsieve.operators.limits import may_fire, filter_breach_candidates
from cardsieve.operators.sample import Sample
from cardsieve.operators.timeline import (
    IS_OWN_ROW_COL,
    SECOND,
    SLICE_COL,
    Timeline,
    window_through_current_row,
)
from cardsieve.rules import LIMIT, DEFAULT_THRESHOLDS, Thresholds
from cardsieve.schema import ALERT_COLUMNS, TRANSACTION_COLUMNS


def _build_lookback_slices(
    timeline: Timeline, txns: DataFrame, lookback_s: int
) -> DataFrame:
    def filter_context(df: DataFrame) -> DataFrame:
        return filter_breach_candidates(timeline, df, txns, lookback_s)

    return timeline.spread(txns, lookback_s - 1, condense=filter_context)


def _members(
    timeline: Timeline,
    slices: DataFrame,
    lookback_s: int,
    min_count: int,
    fields: Sequence[str],
    triggers: Column | bool = True,
) -> DataFrame:
    """Return a row per trigger and ``member`` for lists with at least ``min_count`` members.

    ``member`` is a struct of ``fields``. A trigger may have extra rows in which it is null.
    """
    is_trigger = F.col(IS_TRIGGER_COLUMN)

    def partition_slice_by(*columns: str) -> WindowSpec:
        return Window.partitionBy("card_id", SLICE_COL, *columns)

    # Most payments do not exceed any limit, so skip ranking them.
    full_window = timeline.in_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    slices = slices.withColumn(
        "_may_be_listed", F.col("value") > F.min("card_limit").over(full_window)
    )
    ordered_window = partition_slice_by(BUCKET_COLUMN).orderBy(
        SECOND, "txn_id", is_trigger
    )
    payment_indicator = (~is_trigger).cast("int")
    ranges = assign_buckets(
        slices, F.col("_may_be_listed"), F.col(IS_OWN_ROW_COL) & triggers
    ).select(
        *("card_id", SLICE_COL, BUCKET_COLUMN, IS_TRIGGER_COLUMN, "txn_id", "ts"),
        F.when(~is_trigger, F.struct(*fields)).alias("member"),
        F.sum(payment_indicator)
        .over(window_through_current_row(ordered_window))
        .alias("_last"),
        F.when(
            is_trigger,
            timeline.trailing_sum(payment_indicator, lookback_s, ordered_window),
        ).alias("_length"),
    )
    if min_count > 0:
        fire_condition = (
            F.sum("_length").over(partition_slice_by("txn_id")) >= min_count
        )
        ranges = ranges.withColumn("_kept", ~is_trigger | fire_condition).filter(
            "_kept"
        )
    row_numbers = F.expr("sequence(_last - nullif(coalesce(_length, 1), 0) + 1, _last)")
    payment_first_window = window_through_current_row(
        partition_slice_by(BUCKET_COLUMN, "_number").orderBy(is_trigger)
    )
    return (
        ranges.withColumn("_number", F.explode_outer(row_numbers))
        .withColumn("member", F.first("member").over(payment_first_window))
        .filter(is_trigger)
    )


def trailing_over_limit(
    txns: DataFrame, lookback_s: int = DEFAULT_THRESHOLDS.lookback_s
) -> DataFrame:
    """Return the length and ordered member IDs of each payment's over-limit list."""
    timeline = Timeline.of(txns, "card_id")
    trigger_cols = ("txn_id", "card_id", "ts")
    slices = _build_lookback_slices(timeline, txns, lookback_s)
    has_neighbour = timeline.has_neighbour(lookback_s - 1)
    # Most payments have no neighbour within the lookback, so their list can contain only themselves.
    self_only_ids = F.array_compact(
        F.array(F.when(exceeds_card_limit(), F.col("txn_id")))
    )
    return (
        _members(
            timeline,
            timeline.once(slices, has_neighbour),
            lookback_s,
            0,
            ("ts", "txn_id"),
        )
        .groupBy(*trigger_cols, SLICE_COL)
        .agg(F.sort_array(F.collect_list("member"))["txn_id"].alias("ids"))
        .drop(SLICE_COL)
        .union(
            timeline.once(slices, ~has_neighbour)
            .filter(IS_OWN_ROW_COL)
            .select(*trigger_cols, self_only_ids)
        )
        .selectExpr(
            *trigger_cols,
            "bigint(size(ids)) AS over_limit_count",
            "ids AS over_limit_txn_ids",
        )
    )


def limit_breaches_per_trigger(
    txns: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    sample: Sample | None = None,
    triggers: Column | bool = True,
) -> DataFrame:
    """Return an alert for every member of every fired list, with the list's ``trigger_txn_id``.

    Args:
        triggers: Predicate selecting the triggers to report; all by default. Any row can be a member.
    """
    lookback_s = thresholds.lookback_s
    min_count = thresholds.min_count
    timeline = Timeline.of(txns, "card_id", sample)
    slices = timeline.once(
        _build_lookback_slices(timeline, txns, lookback_s),
        may_fire(timeline, lookback_s, min_count),
    )
    members = (
        _members(timeline, slices, lookback_s, min_count, TRANSACTION_COLUMNS, triggers)
        .filter(F.col("member").isNotNull())
        .select(F.col("txn_id").alias("trigger_txn_id"), "member.*")
    )
    return LIMIT.tag(members).select("trigger_txn_id", *ALERT_COLUMNS)
