"""Compute the lengths of the limit rule's over-limit lists without materializing them."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.functions.clock import SECONDS_PER_DAY, period_index, utc_date
from cardsieve.operators.brackets import (
    BUCKET_COLUMN,
    IS_TRIGGER_COLUMN,
    assign_buckets,
)
from cardsieve.operators.limits import (
    is_breach_member,
    may_fire,
    filter_breach_candidates,
    with_later_triggers,
)
from cardsieve.operators.sample import Sample
from cardsieve.operators.timeline import IS_OWN_ROW_COL, SECOND, SLICE_COL, Timeline
from cardsieve.rules import DEFAULT_THRESHOLDS, Thresholds


def _build_weighted_slices(
    timeline: Timeline,
    txns: DataFrame,
    weights: dict[str, Column],
    lookback_s: int,
    min_count: int,
) -> DataFrame:
    """Build slices with enough context to sum integer ``weights`` over their own rows' lists."""
    aggregate_per_second = timeline.totals_per_second(*weights, apart=["_band"])
    slices = timeline.spread(
        txns.withColumns(weights),
        lookback_s - 1,
        lookback_s - 1,
        lambda df: aggregate_per_second(
            filter_breach_candidates(timeline, df, txns, lookback_s)
        ),
    )
    return timeline.once(slices, may_fire(timeline, lookback_s, min_count))


def _with_lookback_sums(
    timeline: Timeline, slices: DataFrame, sum_specs: Mapping[str, tuple[str, int]]
) -> DataFrame:
    """Add a column per named (weight, lookback) pair, summing the weight over the row's list."""
    is_trigger = F.col(IS_TRIGGER_COLUMN)
    key_cols = ("card_id", SLICE_COL, "txn_id")
    bucket_window = Window.partitionBy("card_id", SLICE_COL, BUCKET_COLUMN)
    ordered_window = bucket_window.orderBy(SECOND, "txn_id", is_trigger)
    partial_sums = {
        name: timeline.trailing_sum(
            F.when(is_trigger, 0).otherwise(F.col(weight_col)),
            lookback_s,
            ordered_window,
        )
        for name, (weight_col, lookback_s) in sum_specs.items()
    }
    passthrough_cols = (
        F.first(name).alias(name) for name in slices.drop(*key_cols).columns
    )
    return (
        assign_buckets(slices)
        .withColumns(partial_sums)
        .filter(is_trigger)
        .groupBy(*key_cols)
        .agg(*passthrough_cols, *(F.sum(name).alias(name) for name in sum_specs))
    )


def evaluate_limit_settings(
    txns: DataFrame, settings: Sequence[Thresholds]
) -> DataFrame:
    """Evaluate the limit rule for several settings, indexed by ``n`` from 0, in one pass.

    Returns ``card_id``, ``alerts_<n>`` (the length of the payment's list if it fires, else null)
    and ``flagged_<n>`` (whether the payment is on a fired list). Isolated payments are excluded.
    """
    timeline = Timeline.of(txns, "card_id")
    lookbacks_s = sorted({setting.lookback_s for setting in settings})
    min_count = min(setting.min_count for setting in settings)
    slices = _build_weighted_slices(
        timeline, txns, {"_payments": F.lit(1)}, lookbacks_s[-1], min_count
    )
    length_specs = {
        f"_length_{lookback_s}": ("_payments", lookback_s) for lookback_s in lookbacks_s
    }
    slices = _with_lookback_sums(timeline, slices, length_specs)

    fire_conditions, output_cols = [], {}
    for n, setting in enumerate(settings):
        length = F.col(f"_length_{setting.lookback_s}")
        fire_conditions.append(length >= setting.min_count)
        output_cols[f"alerts_{n}"] = F.when(fire_conditions[n], length)
        output_cols[f"flagged_{n}"] = is_breach_member(
            timeline, fire_conditions[n], setting.lookback_s
        )
    evaluated_slices = with_later_triggers(
        timeline, slices, lookbacks_s[-1], *fire_conditions
    )
    return (
        evaluated_slices.withColumns(output_cols)
        .filter(IS_OWN_ROW_COL)
        .select("card_id", *output_cols)
    )


def count_daily_limit_alerts(
    txns: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    sample: Sample | None = None,
) -> DataFrame:
    """Count ``flagged_txns`` per ``txn_date``, and the ``alerts_sent`` for them across all triggers."""
    timeline = Timeline.of(txns, "card_id", sample)
    lookback_s = thresholds.lookback_s
    # A list spans at most num_days days, so day_index modulo num_days identifies a member's day.
    num_days = math.ceil((lookback_s - 1) / SECONDS_PER_DAY) + 1
    day_index = period_index("ts", SECONDS_PER_DAY)
    day_offsets = [
        F.pmod(day_index - remainder, F.lit(num_days)).cast("int")
        for remainder in range(num_days)
    ]
    weights = {
        f"_of_day_{n}": (day_offsets[n] == 0).cast("int") for n in range(num_days)
    }
    member_count_specs = {
        f"_members_{n}": (weight_col, lookback_s)
        for n, weight_col in enumerate(weights)
    }
    slices = _build_weighted_slices(
        timeline, txns, weights, lookback_s, thresholds.min_count
    )
    slices = _with_lookback_sums(timeline, slices, member_count_specs)

    fire_condition = sum(map(F.col, member_count_specs)) >= thresholds.min_count
    daily_contributions = (
        F.struct(
            F.date_sub(utc_date("ts"), day_offsets[n]).alias("txn_date"),
            (F.col("_listed") & (day_offsets[n] == 0)).alias("flagged"),
            F.when(fire_condition, F.col(name)).otherwise(0).alias("alerts"),
        )
        for n, name in enumerate(member_count_specs)
    )
    return (
        with_later_triggers(timeline, slices, lookback_s, fire_condition)
        .withColumn("_listed", is_breach_member(timeline, fire_condition, lookback_s))
        .filter(IS_OWN_ROW_COL)
        .select(F.inline(F.array(*daily_contributions)))
        .groupBy("txn_date")
        .agg(
            F.count_if("flagged").alias("flagged_txns"),
            F.sum("alerts").alias("alerts_sent"),
        )
        .filter(F.col("alerts_sent") > 0)
    )
