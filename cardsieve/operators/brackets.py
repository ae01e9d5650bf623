"""Bucketing to match payments to triggers whose limit they exceed, without an inequality join.

Each row acts as a trigger or a payment. Limits and values are ranked together, and a *bucket*
represents the most significant bit in which two ranks differ. A trigger and a payment share
exactly one bucket if the value exceeds the limit, and none otherwise. With a single limit, a row
is in one bucket; in general, buckets per row grow logarithmically with the number of limits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.operators.timeline import SLICE_COL, window_through_current_row

IS_TRIGGER_COLUMN = "_is_trigger"
BUCKET_COLUMN = "_bracket"


def with_bracket(rows: DataFrame, name: str, rank: str, top_rank: str) -> DataFrame:
    """Explode rows into buckets that match each trigger to payments with a higher ``rank``.

    Every trigger produces at least one row, even if it has no matches.
    """
    rank_prefix = f"shiftright({rank}, _bit) + int({IS_TRIGGER_COLUMN})"
    return (
        rows.withColumn(
            "_bit", F.explode(F.sequence(F.lit(0), F.length(F.bin(top_rank)) - 1))
        )
        .filter(f"({rank_prefix}) % 2 = 1 OR ({IS_TRIGGER_COLUMN} AND _bit = 0)")
        .withColumn(name, F.expr(f"({rank_prefix}) * 64L + _bit"))
        .drop("_bit")
    )


def assign_buckets(
    slices: DataFrame,
    payment_filter: Column | bool = True,
    trigger_filter: Column | bool = True,
) -> DataFrame:
    """Assign ``BUCKET_COLUMN`` within each card slice to the selected payment and trigger rows."""
    is_trigger = F.col(IS_TRIGGER_COLUMN)
    slice_window = Window.partitionBy("card_id", SLICE_COL)
    amount_window = slice_window.orderBy("_amount", is_trigger)
    return (
        slices.withColumn(IS_TRIGGER_COLUMN, F.explode(F.lit([False, True])))
        .filter(F.when(is_trigger, trigger_filter).otherwise(payment_filter))
        .withColumn(
            "_amount", F.when(is_trigger, F.col("card_limit")).otherwise(F.col("value"))
        )
        .withColumn(
            "_passes_a_limit", ~is_trigger & F.lag(is_trigger).over(amount_window)
        )
        .withColumns(
            {
                "_rank": F.count_if("_passes_a_limit").over(
                    window_through_current_row(amount_window)
                ),
                "_top_rank": F.count_if("_passes_a_limit").over(slice_window),
            }
        )
        .transform(with_bracket, BUCKET_COLUMN, "_rank", "_top_rank")
    )
