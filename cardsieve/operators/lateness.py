"""Measure how late and out-of-order data affects the rules.

A payment has an event time (``ts``, set by the sender) and an arrival time (``arrived_at``, set by
the feed). These operators measure how the two orderings differ, and which alerts depend on the choice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.clock import epoch_seconds, period_index
from cardsieve.functions.columns import first_matching_reason, sum_or_zero
from cardsieve.operators.arrival_limits import (
    FEED_COLUMN,
    limit_alerts_in_arrival_order,
)
from cardsieve.operators.frequency import too_frequent, with_window_txn_count
from cardsieve.operators.sample import Sample
from cardsieve.operators.tabulation import aggregate_to_fixed_rows
from cardsieve.operators.timeline import Timeline
from cardsieve.operators.travel import find_high_speed_legs
from cardsieve.rules import DEFAULT_THRESHOLDS, Thresholds

WATERMARK_DELAYS_S = (0, 10, 30, 60, 300, 3_600, 86_400)


def with_high_mark(txns: DataFrame) -> DataFrame:
    """Add ``high_mark_s``: the maximum event time, in epoch seconds, seen when the row arrived.

    Rows with ``ts`` after their arrival time indicate clock skew and do not advance it.
    """
    valid_event_time_s = F.when(F.col("ts") <= F.col("arrived_at"), epoch_seconds("ts"))
    keyed_txns = txns.withColumn("_feed", F.lit(0))
    timeline = Timeline.of(keyed_txns, "_feed", clock="arrived_at")
    with_max_event_time = timeline.once(
        timeline.with_running_max(keyed_txns, "high_mark_s", valid_event_time_s)
    )
    return with_max_event_time.select(*txns.columns, "high_mark_s")


def late_rows(
    txns: DataFrame, delay_s: int = 60, window_s: int = DEFAULT_THRESHOLDS.window_s
) -> DataFrame:
    """Return payments that arrive behind the watermark (maximum event time minus ``delay_s``).

    ``window_closed`` is true if a streaming frequency rule would already have closed their window.
    """
    watermark_s = F.col("high_mark_s") - delay_s
    window_end_s = (period_index("ts", window_s) + 1) * window_s
    return (
        with_high_mark(txns)
        .filter(epoch_seconds("ts") < watermark_s)
        .select(
            "txn_id",
            "user_id",
            "ts",
            F.timestamp_seconds(watermark_s).alias("watermark_ts"),
            (watermark_s - epoch_seconds("ts")).alias("behind_s"),
            (window_end_s <= watermark_s).alias("window_closed"),
        )
    )


def sweep_watermark_delays(
    txns: DataFrame, delays_s: Sequence[int] = WATERMARK_DELAYS_S
) -> DataFrame:
    """Count late payments and affected users for each watermark delay."""
    lateness_s = F.col("high_mark_s") - epoch_seconds("ts")
    late_count_cols = {delay_s: f"_late_{delay_s}" for delay_s in delays_s}
    user_counts = (
        with_high_mark(txns)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("txns"),
            *(
                F.count_if(lateness_s > delay_s).alias(name)
                for delay_s, name in late_count_cols.items()
            ),
        )
    )
    return aggregate_to_fixed_rows(
        user_counts,
        (
            {
                "delay_s": F.lit(delay_s),
                "late_txns": sum_or_zero(name),
                "late_users": F.count_if(F.col(name) > 0),
                "late_share": F.try_divide(F.sum(name), F.sum("txns")),
            }
            for delay_s, name in late_count_cols.items()
        ),
    )


def _union_feed_orderings(
    event_ordered: DataFrame, arrival_ordered: DataFrame
) -> DataFrame:
    event_feed = event_ordered.withColumn(FEED_COLUMN, F.lit("event"))
    return event_feed.unionByName(
        arrival_ordered.withColumn(FEED_COLUMN, F.lit("arrival"))
    )


def _count_alerts_by_ordering(
    feeds: DataFrame, alert_count: Column, *key_cols: str
) -> DataFrame:
    """Compute ``arrival_order_alerts`` and ``event_order_alerts``, grouped by ``key_cols``."""
    counts = (
        sum_or_zero(F.when(F.col(FEED_COLUMN) == ordering, alert_count)).alias(
            f"{ordering}_order_alerts"
        )
        for ordering in ("arrival", "event")
    )
    return feeds.groupBy(*key_cols).agg(*counts)


def compare_travel_by_ordering(
    txns: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return payments flagged by the travel rule in event-time order, arrival order, or both."""
    sample = Sample.of(txns)
    alerts = (
        find_high_speed_legs(txns, thresholds, sample, time_col)
        for time_col in ("ts", "arrived_at")
    )
    return _count_alerts_by_ordering(
        _union_feed_orderings(*alerts), F.lit(1), "txn_id", "user_id"
    ).select(
        "txn_id",
        "user_id",
        (F.col("event_order_alerts") > 0).alias("by_event_order"),
        (F.col("arrival_order_alerts") > 0).alias("by_arrival_order"),
    )


def _flagged_by(by_event: Column, by_arrival: Column) -> Column:
    return first_matching_reason(
        ("both", by_event & by_arrival), ("event", by_event), ("arrival", by_arrival)
    )


def compare_frequency_by_time_basis(
    txns: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return payments flagged by the frequency rule using event time, arrival time, or both."""
    count_cols = ("event_minute_txns", "arrival_minute_txns")
    sample = Sample.of(txns)
    for name, time_col in zip(count_cols, ("ts", "arrived_at")):
        txns = with_window_txn_count(txns, name, thresholds.window_s, sample, time_col)
    by_event, by_arrival = (F.col(name) > thresholds.max_count for name in count_cols)
    flagged_by = _flagged_by(by_event, by_arrival).alias("flagged_by")
    return txns.filter(by_event | by_arrival).select(
        "txn_id", "user_id", *count_cols, flagged_by
    )


def _apply_travel_and_frequency_rules(
    txns: DataFrame, thresholds: Thresholds, sample: Sample, time_col: str
) -> DataFrame:
    """Return payments flagged by the cascade's first two rules, ordered and windowed by ``time_col``."""
    high_speed_txns = find_high_speed_legs(txns, thresholds, sample, time_col).select(
        *txns.columns
    )
    return too_frequent(high_speed_txns, thresholds, sample, time_col)


def compare_cascade_by_ordering(
    txns: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return payments the cascade flags in event-time or arrival order, with alert counts for each.

    Shows which alerts are added or removed by migrating from an arrival-order detector to this one.
    Such a detector uses arrival time for row ordering and frequency windows, event time for speeds,
    and both for the limit rule, as described in ``arrival_limits``.
    """
    sample = Sample.of(txns)
    # Reordering by event time is equivalent to every payment arriving with zero delay.
    event_ordered = _apply_travel_and_frequency_rules(
        txns, thresholds, sample, "ts"
    ).withColumn("arrived_at", F.col("ts"))
    feeds = _union_feed_orderings(
        event_ordered,
        _apply_travel_and_frequency_rules(txns, thresholds, sample, "arrived_at"),
    )
    flagged = limit_alerts_in_arrival_order(feeds, thresholds)
    alert_counts = _count_alerts_by_ordering(
        flagged, F.col("alerts"), "txn_id", "card_id", "user_id", "ts"
    )
    by_arrival = F.col("arrival_order_alerts") > 0
    by_event = F.col("event_order_alerts") > 0
    return alert_counts.withColumn("flagged_by", _flagged_by(by_event, by_arrival))
