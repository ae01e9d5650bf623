"""The frequency rule and related windowed payment counts per user."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.functions.clock import epoch_seconds, period_index, period_start
from cardsieve.operators.cleaning import deduplicate_transactions
from cardsieve.operators.sample import Sample
from cardsieve.operators.timeline import IS_OWN_ROW_COL, SLICE_COL, Timeline
from cardsieve.rules import FREQUENCY, DEFAULT_THRESHOLDS, Thresholds
from cardsieve.schema import ALERT_COLUMNS

# Number of payments a row represents. Greater than one only for pre-aggregated context rows.
_PAYMENT_COUNT_COL = "_payments"


def count_txns_per_window(
    txns: DataFrame, window_s: int = DEFAULT_THRESHOLDS.window_s
) -> DataFrame:
    """Count payments per user and tumbling window (start inclusive, end exclusive)."""
    return (
        deduplicate_transactions(txns)
        .groupBy("user_id", period_start("ts", window_s).alias("window_start"))
        .agg(F.count("*").alias("txns"))
        .withColumn(
            "window_end", F.timestamp_seconds(epoch_seconds("window_start") + window_s)
        )
        .select("user_id", "window_start", "window_end", "txns")
    )


def slice_with_window_context(
    timeline: Timeline, txns: DataFrame, window_s: int
) -> DataFrame:
    """Build slices with enough context to count payments in any window containing their own rows."""
    weighted_txns = txns.withColumn(_PAYMENT_COUNT_COL, F.lit(1))
    return timeline.spread(
        weighted_txns,
        window_s - 1,
        window_s - 1,
        timeline.totals_per_second(_PAYMENT_COUNT_COL),
    )


def window_txn_count(timeline: Timeline, window_s: int) -> Column:
    """Count payments for each row's user and tumbling window in ``slice_with_window_context`` output."""
    window = Window.partitionBy(
        timeline.key, SLICE_COL, period_index(timeline.clock, window_s)
    )
    return F.sum(_PAYMENT_COUNT_COL).over(window)


def with_window_txn_count(
    txns: DataFrame,
    output_col: str,
    window_s: int,
    sample: Sample | None = None,
    clock: str = "ts",
) -> DataFrame:
    """Add the user's payment count, across all cards, in the row's tumbling window on ``clock``."""
    timeline = Timeline.of(txns, "user_id", sample, clock)
    slices = timeline.once(slice_with_window_context(timeline, txns, window_s))
    with_counts = slices.withColumn(output_col, window_txn_count(timeline, window_s))
    return with_counts.filter(IS_OWN_ROW_COL).select(*txns.columns, output_col)


def too_frequent(
    txns: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    sample: Sample | None = None,
    clock: str = "ts",
) -> DataFrame:
    """Return payments in tumbling windows where the user's payment count exceeds ``max_count``."""
    timeline = Timeline.of(txns, "user_id", sample, clock)
    window_s = thresholds.window_s
    return (
        timeline.once(
            slice_with_window_context(timeline, txns, window_s),
            timeline.has_neighbour(window_s - 1),
        )
        .withColumn("_in_window", window_txn_count(timeline, window_s))
        .filter(F.col(IS_OWN_ROW_COL) & (F.col("_in_window") > thresholds.max_count))
        .select(*txns.columns)
    )


def frequent_transactions(
    txns: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return an alert for every payment in a window over ``max_count``, including the first ones."""
    return FREQUENCY.tag(too_frequent(txns, thresholds)).select(*ALERT_COLUMNS)


def detect_sliding_window_bursts(
    txns: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return payments in any sliding window (one-second slide) whose count exceeds ``max_count``.

    ``missed_by_rule`` marks payments that the frequency rule's tumbling windows do not flag.
    """
    timeline = Timeline.of(txns, "user_id")
    window_s = thresholds.window_s
    return (
        timeline.once(
            slice_with_window_context(timeline, txns, window_s),
            timeline.has_neighbour(window_s - 1),
        )
        .withColumn("_ending_here", timeline.trailing_sum(_PAYMENT_COUNT_COL, window_s))
        .withColumn(
            "_fullest", F.max("_ending_here").over(timeline.seconds(0, window_s - 1))
        )
        .withColumn(
            "missed_by_rule",
            window_txn_count(timeline, window_s) <= thresholds.max_count,
        )
        .filter(F.col(IS_OWN_ROW_COL) & (F.col("_fullest") > thresholds.max_count))
        .select("txn_id", "user_id", "ts", "missed_by_rule")
    )
