"""Streaming frequency and limit rules, and flows that combine them with the travel rule.

The rules are not reimplemented here. Each flow waits for complete windows and applies the batch
operator to them.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.operators.detection import apply_frequency_and_limit_rules
from cardsieve.operators.frequency import frequent_transactions, too_frequent
from cardsieve.operators.limit_lists import limit_breaches_per_trigger
from cardsieve.operators.limits import find_breach_members
from cardsieve.operators.travel import exceeds_speed_limit
from cardsieve.rules import FREQUENCY, LIMIT, DEFAULT_THRESHOLDS, TRAVEL, Thresholds
from cardsieve.schema import ALERT_COLUMNS, TRANSACTION_COLUMNS
from cardsieve.streaming.travel import (
    compute_batch_legs,
    sample_payments,
    windows_with_origins,
)
from cardsieve.streaming.windows import DUE_COL, Flow, WindowSpan, emit_complete_windows


def _lookback_span(thresholds: Thresholds) -> WindowSpan:
    """Return the span covering the lookback period of every trigger payment in a window."""
    return WindowSpan.covering(thresholds.window_s, before_s=thresholds.lookback_s)


def _lookback_and_lookahead_span(thresholds: Thresholds) -> WindowSpan:
    """Return the lookback span, extended to later triggers that may flag a window's payments."""
    return WindowSpan.covering(
        thresholds.window_s, thresholds.lookback_s, thresholds.lookback_s
    )


def _filter_high_speed_txns(legs: DataFrame, thresholds: Thresholds) -> DataFrame:
    return legs.filter(exceeds_speed_limit(thresholds)).select(
        *TRANSACTION_COLUMNS, DUE_COL
    )


def detect_live_frequent_transactions(
    payments: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> Flow:
    """Alert on every payment in a user's closed window that exceeds the frequency threshold."""
    windows = emit_complete_windows(payments, WindowSpan(thresholds.window_s))
    return windows.then(partial(frequent_transactions, thresholds=thresholds))


def live_limit_breaches_per_trigger(
    payments: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> Flow:
    """Alert on each payment of each limit breach, once the trigger payment's window has closed."""
    rule = partial(
        limit_breaches_per_trigger, thresholds=thresholds, triggers=F.col(DUE_COL)
    )
    return emit_complete_windows(payments, _lookback_span(thresholds)).then(rule)


def live_limit_breaches(
    payments: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> Flow:
    """Emit one alert per payment in any limit breach, once no later trigger can include it."""

    def detect_due_breaches(batch_df: DataFrame) -> DataFrame:
        return LIMIT.tag(
            find_breach_members(batch_df, thresholds).filter(DUE_COL)
        ).select(*ALERT_COLUMNS)

    return emit_complete_windows(
        payments, _lookback_and_lookahead_span(thresholds)
    ).then(detect_due_breaches)


def live_cascade(
    payments: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    saved: DataFrame | None = None,
) -> Flow:
    """Apply the rules in sequence. Streaming equivalent of ``detect_cascade``."""

    def apply_cascade(batch_df: DataFrame) -> DataFrame:
        sample = sample_payments(batch_df)
        high_speed_txns = _filter_high_speed_txns(
            compute_batch_legs(batch_df, sample), thresholds
        )
        return apply_frequency_and_limit_rules(
            high_speed_txns, thresholds, sample, triggers=F.col(DUE_COL)
        )

    return windows_with_origins(payments, _lookback_span(thresholds), saved).then(
        apply_cascade
    )


def compute_live_cascade_depths(
    payments: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    saved: DataFrame | None = None,
) -> Flow:
    """Emit each ``txn_id`` once with ``rules_flagged``, the number of cascade rules it matched."""

    def compute_depths(batch_df: DataFrame) -> DataFrame:
        sample = sample_payments(batch_df)
        legs = compute_batch_legs(batch_df, sample)
        high_frequency_txns = too_frequent(
            _filter_high_speed_txns(legs, thresholds), thresholds, sample
        )
        breaches = find_breach_members(high_frequency_txns, thresholds, sample)
        return (
            legs.select(
                "txn_id",
                DUE_COL,
                exceeds_speed_limit(thresholds).cast("int").alias("depth"),
            )
            .union(high_frequency_txns.select("txn_id", DUE_COL, F.lit(2)))
            .union(breaches.select("txn_id", DUE_COL, F.lit(3)))
            .filter(DUE_COL)
            .groupBy("txn_id")
            .agg(F.max("depth").alias("rules_flagged"))
        )

    return windows_with_origins(
        payments, _lookback_and_lookahead_span(thresholds), saved
    ).then(compute_depths)


def live_all_rules(
    payments: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    saved: DataFrame | None = None,
) -> Flow:
    """Apply each rule independently. Streaming equivalent of ``detect_all``."""

    def apply_all_rules(batch_df: DataFrame) -> DataFrame:
        sample = sample_payments(batch_df)
        txns = batch_df.filter(F.col("txn_id").isNotNull()).select(
            *TRANSACTION_COLUMNS, DUE_COL
        )
        return (
            TRAVEL.tag(
                _filter_high_speed_txns(
                    compute_batch_legs(batch_df, sample), thresholds
                )
            )
            .unionByName(
                FREQUENCY.tag(too_frequent(txns.filter(DUE_COL), thresholds, sample))
            )
            .unionByName(LIMIT.tag(find_breach_members(txns, thresholds, sample)))
            .filter(DUE_COL)
            .select(*ALERT_COLUMNS)
        )

    return windows_with_origins(
        payments, _lookback_and_lookahead_span(thresholds), saved
    ).then(apply_all_rules)
