"""Apply the travel, frequency and limit rules, either as a cascade or independently."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.columns import any_of, holds
from cardsieve.operators.frequency import (
    slice_with_window_context,
    too_frequent,
    window_txn_count,
)
from cardsieve.operators.limit_lists import limit_breaches_per_trigger
from cardsieve.operators.limits import find_breach_members
from cardsieve.operators.sample import Sample
from cardsieve.operators.timeline import IS_OWN_ROW_COL, Timeline
from cardsieve.operators.travel import (
    exceeds_speed_limit,
    measure_legs,
    origins,
    find_high_speed_legs,
)
from cardsieve.rules import (
    FREQUENCY,
    LIMIT,
    RULES,
    DEFAULT_THRESHOLDS,
    TRAVEL,
    Thresholds,
)
from cardsieve.schema import ALERT_COLUMNS, TRANSACTION_COLUMNS
from cardsieve.session import materialize_as_parquet


def _build_timelines(txns: DataFrame, sample: Sample) -> list[Timeline]:
    return [Timeline.of(txns, key, sample) for key in ("user_id", "card_id")]


def _is_skewed(txns: DataFrame, thresholds: Thresholds, sample: Sample) -> bool:
    """Return whether skew would make the rules rescan rows to pre-aggregate window context."""
    return any(
        timeline.is_crowded(thresholds.burst_reach_s)
        for timeline in _build_timelines(txns, sample)
    )


def apply_frequency_and_limit_rules(
    high_speed_txns: DataFrame,
    thresholds: Thresholds,
    sample: Sample,
    triggers: Column | bool = True,
) -> DataFrame:
    """Apply the last two cascade stages to transactions flagged by the travel rule."""
    if _is_skewed(high_speed_txns, thresholds, sample):
        high_speed_txns = materialize_as_parquet(high_speed_txns)
        sample = Sample.of(high_speed_txns)
    high_frequency_txns = too_frequent(high_speed_txns, thresholds, sample)
    return limit_breaches_per_trigger(high_frequency_txns, thresholds, sample, triggers)


def detect_cascade(
    txns: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    sample: Sample | None = None,
) -> DataFrame:
    """Apply the travel, frequency and limit rules in sequence, each to the previous rule's output.

    This detects cards used over their limit in quick succession at distant locations. Returns one
    alert per trigger and breach list member, with the limit rule's label.
    """
    sample = sample or Sample.of(txns)
    high_speed_txns = find_high_speed_legs(txns, thresholds, sample).select(
        *TRANSACTION_COLUMNS
    )
    return apply_frequency_and_limit_rules(high_speed_txns, thresholds, sample)


def _with_user_flags(
    txns: DataFrame, thresholds: Thresholds, sample: Sample, unflagged: bool
) -> DataFrame:
    """Add ``by_travel`` and ``by_frequency`` in one shuffle. Keep unflagged rows if ``unflagged``."""
    timeline = Timeline.of(txns, "user_id", sample)
    window_s = thresholds.window_s
    neighbour_cols = {
        **origins(timeline),
        "_may_be_frequent": timeline.has_neighbour(window_s - 1),
    }
    keep_row = F.col(TRAVEL.flag) | unflagged
    return (
        timeline.once(
            slice_with_window_context(timeline, txns, window_s).withColumns(
                neighbour_cols
            )
        )
        .transform(measure_legs)
        .withColumn(TRAVEL.flag, exceeds_speed_limit(thresholds))
        .filter(F.col("_may_be_frequent") | keep_row)
        .withColumn(
            FREQUENCY.flag, window_txn_count(timeline, window_s) > thresholds.max_count
        )
        .filter(F.col(IS_OWN_ROW_COL) & (F.col(FREQUENCY.flag) | keep_row))
        .select(*txns.columns, TRAVEL.flag, FREQUENCY.flag)
    )


def with_rule_flags(
    txns: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Add ``by_travel``, ``by_frequency`` and ``by_limit``, each evaluated on all transactions."""
    sample = Sample.of(txns)
    limit_breaches = find_breach_members(txns, thresholds, sample).withColumn(
        LIMIT.flag, F.lit(True)
    )
    return (
        _with_user_flags(txns, thresholds, sample, unflagged=True)
        .join(limit_breaches.select("txn_id", LIMIT.flag), "txn_id", "left")
        .withColumn(LIMIT.flag, holds(F.col(LIMIT.flag)))
    )


def is_flagged() -> Column:
    """Check whether any of the three rule flags is set."""
    return any_of(F.col(rule.flag) for rule in RULES)


def flag_counts() -> list[Column]:
    """Return the aggregate expressions ``travel_txns``, ``frequency_txns`` and ``limit_txns``."""
    return [F.count_if(rule.flag).alias(f"{rule.name}_txns") for rule in RULES]


def explode_flags(labels_by_flag: Mapping[str, str]) -> Column:
    """Explode into one row per true flag column, containing that flag's label."""
    labels = (F.when(F.col(flag), label) for flag, label in labels_by_flag.items())
    return F.explode(F.array_compact(F.array(*labels)))


def _union_rule_flags(txns: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Union the rows flagged by the user rules and the card rule. Unevaluated flags are null."""

    def flag_by_user(df: DataFrame, sample: Sample) -> DataFrame:
        return _with_user_flags(df, thresholds, sample, unflagged=False)

    def flag_by_card(df: DataFrame, sample: Sample) -> DataFrame:
        return find_breach_members(df, thresholds, sample).withColumn(
            LIMIT.flag, F.lit(True)
        )

    sample = Sample.of(txns)
    if _is_skewed(txns, thresholds, sample):
        # Materialize hot-key rows once, so the remaining rows need only one scan and shuffle.
        hot_key_filters = [
            timeline.is_cut() for timeline in _build_timelines(txns, sample)
        ]
        hot_txns = materialize_as_parquet(txns.filter(any_of(hot_key_filters)))
        parts = []
        for apply_rules, is_hot in zip((flag_by_user, flag_by_card), hot_key_filters):
            parts += [
                apply_rules(txns.filter(~is_hot), Sample.empty()),
                apply_rules(hot_txns.filter(is_hot), sample),
            ]
    else:
        parts = [flag_by_user(txns, sample), flag_by_card(txns, sample)]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), parts)


def flagged_transactions(
    txns: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return one row per transaction flagged by any rule, with all three flag columns."""
    fields = (F.first(name).alias(name) for name in txns.columns if name != "txn_id")
    flags = (holds(F.max(rule.flag)).alias(rule.flag) for rule in RULES)
    return _union_rule_flags(txns, thresholds).groupBy("txn_id").agg(*fields, *flags)


def detect_all(
    txns: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Apply the rules independently and return one alert per transaction and rule that flags it."""
    label = explode_flags({rule.flag: rule.label for rule in RULES})
    return (
        _union_rule_flags(txns, thresholds)
        .withColumn("anomaly", label)
        .select(*ALERT_COLUMNS)
    )
