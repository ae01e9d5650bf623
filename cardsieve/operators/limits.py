"""The limit rule: repeated payments above a card's limit.

Every payment is a *trigger*. Its *over-limit list* holds the card's payments, by any user, that are
in the lookback window (start exclusive, up to and including the trigger) and exceed the
**trigger's** limit. A list with at least ``min_count`` members *fires* and flags all of them.

Lists grow with a card's volume, so they are materialized (in ``limit_lists``) only when they are
the output. Flags, and the counts in ``limit_counts``, are computed without them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.functions.columns import any_of, holds
from cardsieve.operators.sample import Sample
from cardsieve.operators.timeline import (
    IS_OWN_ROW_COL,
    SECOND,
    SLICE_COL,
    Timeline,
    window_before_current_row,
    window_through_current_row,
)
from cardsieve.rules import LIMIT, DEFAULT_THRESHOLDS, Thresholds
from cardsieve.schema import ALERT_COLUMNS

# Maximum number of distinct limits tracked around a slice boundary when condensing context rows.
_MAX_TRACKED_LIMITS = 32


def may_fire(timeline: Timeline, lookback_s: int, min_count: int) -> Column | bool:
    """Return a predicate excluding isolated payments that can neither fire nor be on a fired list."""
    return min_count <= 1 or timeline.has_neighbour(lookback_s - 1)


def _get_lowest_limits(limits: DataFrame) -> DataFrame:
    """Return the ``_MAX_TRACKED_LIMITS`` lowest distinct limits per combination of the other columns."""
    rank_window = Window.partitionBy(*limits.drop("card_limit").columns).orderBy(
        "card_limit"
    )
    ranked = limits.distinct().withColumn("_rank", F.row_number().over(rank_window))
    return ranked.filter(F.col("_rank") <= _MAX_TRACKED_LIMITS)


def filter_breach_candidates(
    timeline: Timeline, sliced_rows: DataFrame, txns: DataFrame, lookback_s: int
) -> DataFrame:
    """Keep ``sliced_rows`` that exceed the limit of any trigger whose lookback overlaps their slice.

    Rows with the same ``_band`` exceed the limits of the same triggers.
    """
    slice_range = F.struct(*timeline.reach(0, lookback_s - 1)).cast(
        "STRUCT<first INT, last INT>"
    )
    split_card_txns = timeline.with_slice(txns.filter(timeline.is_cut()))
    triggers = split_card_txns.select(
        "card_id", "card_limit", slice_range.alias("reach")
    )
    overlapping_slice = F.explode(F.sequence("reach.first", "reach.last")).alias(
        SLICE_COL
    )
    limits = (
        _get_lowest_limits(
            _get_lowest_limits(triggers).select(
                "card_id", "card_limit", overlapping_slice
            )
        )
        .groupBy("card_id", SLICE_COL)
        .agg(F.collect_list("card_limit").alias("_limits"))
    )
    value = F.col("value")
    exceeded_limits = F.filter("_limits", lambda limit: limit < value)
    band = F.when(
        F.size(exceeded_limits) < _MAX_TRACKED_LIMITS, F.array_max(exceeded_limits)
    ).otherwise(value)
    return (
        # Safe to broadcast: one small row per slice of a split card, bounded by the sample size.
        sliced_rows.join(F.broadcast(limits), ["card_id", SLICE_COL])
        .filter(value > F.array_min("_limits"))
        .withColumn("_band", band)
    )


def _with_fired_flag(
    timeline: Timeline, slices: DataFrame, thresholds: Thresholds
) -> DataFrame:
    """Add ``_fires``, using at most ``min_count`` values per second of the lookback.

    A list fires if the top ``min_count`` values in the lookback all exceed the trigger's limit.
    Within a second they are tracked as a running top-k: each rank is a running maximum that passes
    the smaller value of every comparison to the next rank.
    """
    same_second_window = timeline.same_second("txn_id")
    previous_max = F.coalesce(
        F.max("_contender").over(window_before_current_row(same_second_window)),
        F.lit(float("-inf")),
    )
    rank_cols = [f"_place_{rank}" for rank in range(thresholds.min_count)]
    ranked = slices.withColumns(
        {
            "_contender": F.col("value"),
            "_ends_second": F.lead("txn_id").over(same_second_window).isNull(),
        }
    )
    for rank_col in rank_cols:
        ranked = ranked.withColumn(rank_col, previous_max).withColumns(
            {
                rank_col: F.greatest(rank_col, "_contender"),
                "_contender": F.least(rank_col, "_contender"),
            }
        )
    top_values = F.array(*rank_cols)
    if thresholds.lookback_s > 1:
        preceding_window = timeline.seconds(1 - thresholds.lookback_s, -1)
        top_values_per_second = F.collect_list(
            F.when(F.col("_ends_second"), top_values)
        )
        top_values = F.concat(
            F.flatten(top_values_per_second.over(preceding_window)), top_values
        )
    kth_largest = F.element_at(F.sort_array(top_values), -thresholds.min_count)
    # The first condition short-circuits the sort when the trigger's own second is enough to fire.
    fire_condition = any_of(
        value > F.col("card_limit") for value in (F.col(rank_cols[-1]), kth_largest)
    )
    return ranked.select(*slices.columns, fire_condition.alias("_fires"))


def with_later_triggers(
    timeline: Timeline,
    evaluated_slices: DataFrame,
    lookback_s: int,
    *fire_conditions: Column,
) -> DataFrame:
    """Ensure each evaluated slice includes the fired triggers after its end as context.

    Full context already contains them. Condensed context does not, so each slice copies its
    lowest-limit fired trigger per second to the preceding slices.
    """
    if not timeline.is_crowded(lookback_s - 1):
        return evaluated_slices
    keep_lowest_limit = timeline.best_per_second(
        1, F.asc("card_limit"), apart=fire_conditions
    )
    own_rows = evaluated_slices.filter(IS_OWN_ROW_COL).drop(
        SLICE_COL, SECOND, IS_OWN_ROW_COL
    )
    return timeline.spread(own_rows, after_s=lookback_s - 1, condense=keep_lowest_limit)


def is_breach_member(
    timeline: Timeline, fire_condition: Column, lookback_s: int
) -> Column:
    """Return whether a ``with_later_triggers`` row is on the list of a trigger meeting ``fire_condition``.

    True if its value exceeds the lowest limit among such triggers whose lookback includes the row.
    """
    min_fired_limit = F.min(F.when(fire_condition, F.col("card_limit")))
    limit = min_fired_limit.over(
        window_through_current_row(timeline.same_second(F.desc("txn_id")))
    )
    if lookback_s > 1:
        limit = F.least(
            min_fired_limit.over(timeline.seconds(1, lookback_s - 1)), limit
        )
    return holds(F.col("value") > limit)


def find_breach_members(
    txns: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    sample: Sample | None = None,
) -> DataFrame:
    """Return payments that are on at least one fired list. The work per row is bounded."""
    timeline = Timeline.of(txns, "card_id", sample)
    lookback_s = thresholds.lookback_s
    keep_top_values = timeline.best_per_second(thresholds.min_count, F.desc("value"))
    slices = timeline.spread(txns, lookback_s - 1, lookback_s - 1, keep_top_values)
    slices = timeline.once(slices, may_fire(timeline, lookback_s, thresholds.min_count))
    fire_condition = F.col("_fires")
    return (
        with_later_triggers(
            timeline,
            _with_fired_flag(timeline, slices, thresholds),
            lookback_s,
            fire_condition,
        )
        .withColumn("_listed", is_breach_member(timeline, fire_condition, lookback_s))
        .filter(F.col(IS_OWN_ROW_COL) & F.col("_listed"))
        .select(*txns.columns)
    )


def detect_limit_breaches(
    txns: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return one alert for each payment that is on at least one fired list."""
    return LIMIT.tag(find_breach_members(txns, thresholds)).select(*ALERT_COLUMNS)
