"""User velocity features: transaction counts and spend over trailing time windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    period_index,
)
from cardsieve.functions.columns import exceeds_card_limit, spend_amount
from cardsieve.operators.timeline import (
    IS_OWN_ROW_COL,
    SECOND,
    SLICE_COL,
    Timeline,
    window_through_current_row,
)


def _with_trailing_24h_sum(
    timeline: Timeline, slices: DataFrame, output_col: str, amount_col: str
) -> DataFrame:
    """Add the trailing 24-hour sum of ``amount_col`` as ``output_col``.

    The sum is the current day's running total plus the previous day's total after the same time
    of day. Nothing is subtracted, so a very large amount leaves no floating-point error once it
    falls out of the window.
    """
    day = F.col("_day")
    day_window = Window.partitionBy(timeline.key, SLICE_COL, day)
    running_sum = F.sum(amount_col).over(
        window_through_current_row(day_window.orderBy(SECOND, "txn_id"))
    )
    reverse_running_sum = F.sum(amount_col).over(day_window.orderBy(F.desc(SECOND)))
    descending_window = timeline.in_order.orderBy(F.desc(SECOND))
    lookback_window = descending_window.rangeBetween(
        Window.unboundedPreceding, SECONDS_PER_DAY - 1
    )
    prev_day_sum = F.when(
        F.last(day).over(lookback_window) < day,
        F.last("_from_here").over(lookback_window),
    )
    return (
        slices.withColumn("_day", period_index("ts", SECONDS_PER_DAY))
        .withColumn("_so_far", running_sum)
        .withColumn("_from_here", reverse_running_sum)
        .withColumn(output_col, F.col("_so_far") + prev_day_sum.otherwise(0.0))
    )


def user_velocity(txns: DataFrame) -> DataFrame:
    """Compute the user's velocity features as of each transaction.

    Features are the trailing 1-minute, 1-hour and 24-hour transaction counts, plus the 24-hour
    over-limit count and spend.
    """
    timeline = Timeline.of(txns, "user_id")
    measures = {
        "_txns": F.lit(1),
        "_over": exceeds_card_limit().cast("int"),
        "_spent": spend_amount(),
    }
    trailing_counts = {
        "txns_1m": timeline.trailing_sum("_txns", SECONDS_PER_MINUTE),
        "txns_1h": timeline.trailing_sum("_txns", SECONDS_PER_HOUR),
        "txns_24h": timeline.trailing_sum("_txns", SECONDS_PER_DAY),
        "over_limit_24h": timeline.trailing_sum("_over", SECONDS_PER_DAY),
    }
    txn_measures = txns.withColumns(measures)
    slices = timeline.once(
        timeline.spread(
            txn_measures,
            SECONDS_PER_DAY - 1,
            condense=timeline.totals_per_second(*measures),
        )
    )
    features = _with_trailing_24h_sum(
        timeline, slices.withColumns(trailing_counts), "spent_24h", "_spent"
    )
    return features.filter(IS_OWN_ROW_COL).select(
        "txn_id", "user_id", *trailing_counts, "spent_24h"
    )
