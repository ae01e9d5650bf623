"""Limit rule alert counts per transaction for a detector that processes rows in arrival order.

Arrival time determines row order and state retention: a card's rows are kept until the end of the
window in which their lookback expires. Event time determines the age of a breach list's members,
so a row with a later timestamp than its trigger is included if it arrived first.

The lists are never materialized. Bucketing by amount and event time leaves only arrival order to
check, which is done with running sums over each slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.functions.clock import epoch_seconds, period_index
from cardsieve.operators.brackets import IS_TRIGGER_COLUMN, with_bracket
from cardsieve.operators.sample import Sample
from cardsieve.operators.timeline import (
    SLICE_COL,
    Timeline,
    window_before_current_row,
    window_through_current_row,
)
from cardsieve.rules import DEFAULT_THRESHOLDS, Thresholds
from cardsieve.session import materialize_as_parquet

FEED_COLUMN = "feed"

_PAYMENT_KEY = [FEED_COLUMN, "txn_id"]
_WINDOW_KEY = (FEED_COLUMN, "card_id", "_window")
_JOIN_KEY = (*_WINDOW_KEY, "_by_amount", "_by_time")


def _with_running_sum(
    rows: DataFrame,
    name: str,
    amount: Column,
    group_cols: tuple[str, ...],
    part: Column,
    *order_cols: Column,
) -> DataFrame:
    """Add a running sum of ``amount`` per group, splitting each group across tasks by ``part``."""
    rows = rows.withColumn("_part", part)
    key = [*group_cols, "_part"]
    preceding_parts = window_before_current_row(
        Window.partitionBy(*group_cols).orderBy("_part")
    )
    offsets = materialize_as_parquet(
        rows.groupBy(*key)
        .agg(F.sum(amount).alias("_earlier"))
        .withColumn("_earlier", F.sum("_earlier").over(preceding_parts))
        .filter("_earlier > 0")
    )
    local_sum = F.sum(amount).over(
        window_through_current_row(Window.partitionBy(*key).orderBy(*order_cols))
    )
    summed = rows.join(offsets, key, "left").withColumn(
        name, local_sum + F.zeroifnull("_earlier")
    )
    return summed.drop("_part", "_earlier")


def _assign_range_buckets(
    rows: DataFrame, name: str, floor: Column, reach: Column
) -> DataFrame:
    """Assign buckets that match each trigger to payments whose ``reach`` exceeds its ``floor``."""
    is_trigger = F.col(IS_TRIGGER_COLUMN)
    key = [*_WINDOW_KEY, "_level", IS_TRIGGER_COLUMN]
    rows = rows.withColumn("_level", F.when(is_trigger, floor).otherwise(reach))
    levels = rows.select(*key).distinct().repartitionByRange(*key)
    levels = materialize_as_parquet(levels.withColumn("_range", F.spark_partition_id()))
    trigger_flag = is_trigger.cast("int")
    ranks = _with_running_sum(
        levels,
        "_rank",
        trigger_flag,
        _WINDOW_KEY,
        F.col("_range"),
        F.col("_level"),
        is_trigger,
    )
    max_ranks = materialize_as_parquet(
        levels.groupBy(*_WINDOW_KEY).agg(F.sum(trigger_flag).alias("_top_rank"))
    )
    ranks = ranks.withColumn("_rank", F.col("_rank") - trigger_flag).join(
        max_ranks, list(_WINDOW_KEY)
    )
    bucketed = with_bracket(
        rows.join(materialize_as_parquet(ranks), key), name, "_rank", "_top_rank"
    )
    return bucketed.drop("_level", "_range", "_rank", "_top_rank")


def limit_alerts_in_arrival_order(
    txns: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the alerted transactions with their alert count in ``alerts``.

    Each ``FEED_COLUMN`` value is processed as an independent detector. Transaction IDs must be
    unique within a feed.
    """
    window_s = thresholds.window_s
    lookback_s = thresholds.lookback_s
    is_trigger = F.col(IS_TRIGGER_COLUMN)
    txns = materialize_as_parquet(txns)
    arrival_window = period_index("arrived_at", window_s)
    last_window = F.floor((epoch_seconds("arrived_at") + lookback_s) / window_s)
    windows = F.sequence(
        arrival_window, F.when(is_trigger, arrival_window).otherwise(last_window)
    )
    # A repeated ID comes from a different feed and must not be deduplicated.
    timeline = Timeline(
        "card_id", "arrived_at", Sample.of(txns).cuts("card_id", "arrived_at"), []
    )
    bucketed = materialize_as_parquet(
        timeline.with_slice(txns)
        .withColumn(IS_TRIGGER_COLUMN, F.explode(F.lit([False, True])))
        .withColumn("_window", F.explode(windows))
        .transform(
            _assign_range_buckets, "_by_amount", F.col("card_limit"), F.col("value")
        )
        .transform(
            _assign_range_buckets,
            "_by_time",
            epoch_seconds("ts") - lookback_s,
            epoch_seconds("ts"),
        )
        .select(*_JOIN_KEY, SLICE_COL, "arrived_at", "txn_id", IS_TRIGGER_COLUMN)
    )
    order_cols = [F.col(name) for name in ("arrived_at", "txn_id", IS_TRIGGER_COLUMN)]

    fired_triggers = (
        _with_running_sum(
            bucketed,
            "_met",
            (~is_trigger).cast("int"),
            _JOIN_KEY,
            F.col(SLICE_COL),
            *order_cols,
        )
        .filter(is_trigger)
        .groupBy(_PAYMENT_KEY)
        .agg(F.sum("_met").alias("_members"))
        .filter(F.col("_members") >= thresholds.min_count)
    )
    bucketed = bucketed.join(
        materialize_as_parquet(fired_triggers), _PAYMENT_KEY, "left"
    )
    fired_flag = (is_trigger & F.col("_members").isNotNull()).cast("int")
    alert_counts = (
        _with_running_sum(
            bucketed,
            "_met",
            fired_flag,
            _JOIN_KEY,
            -F.col(SLICE_COL),
            *map(F.desc, order_cols),
        )
        .filter(~is_trigger & (F.col("_met") > 0))
        .groupBy(_PAYMENT_KEY)
        .agg(F.sum("_met").alias("alerts"))
    )
    return txns.join(alert_counts, _PAYMENT_KEY)
