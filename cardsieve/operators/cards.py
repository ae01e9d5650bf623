"""Card limit usage and limit history derived from transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.clock import utc_date
from cardsieve.functions.columns import exceeds_card_limit, spend_amount, sum_or_zero
from cardsieve.operators.cleaning import deduplicate_transactions
from cardsieve.operators.timeline import (
    IS_OWN_ROW_COL,
    SLICE_COL,
    Timeline,
    window_through_current_row,
)
from cardsieve.session import checkpoint_reliably


def card_daily_limit_usage(txns: DataFrame) -> DataFrame:
    """Aggregate spend and the count and size of limit breaches per card and day."""
    value, limit = F.col("value"), F.col("card_limit")
    by_card_day = deduplicate_transactions(txns).groupBy(
        "card_id", utc_date("ts").alias("txn_date")
    )
    return by_card_day.agg(
        F.count("*").alias("txns"),
        F.sum(spend_amount()).alias("spent"),
        F.count_if(exceeds_card_limit()).alias("over_limit_txns"),
        sum_or_zero(F.when(exceeds_card_limit(), value - limit)).alias("excess"),
        F.max(F.when(limit > 0, value / limit)).alias("max_limit_ratio"),
    )


def _runs_within_slices(timeline: Timeline, txns: DataFrame) -> DataFrame:
    """Aggregate runs of equal limits, numbered from 1 per slice. Run 0 began in an earlier slice."""
    is_new_run = ~F.col("card_limit").eqNullSafe(
        F.lag("card_limit").over(timeline.in_order)
    )
    return (
        timeline.once(timeline.spread(txns).withColumn("_opens", is_new_run))
        .filter(IS_OWN_ROW_COL)
        .withColumn(
            "_run",
            F.count_if("_opens").over(window_through_current_row(timeline.in_order)),
        )
        .groupBy("card_id", SLICE_COL, "_run")
        .agg(
            F.max("card_limit").alias("card_limit"),
            F.min("ts").alias("valid_from"),
            F.count("*").alias("txns"),
            F.count_if(exceeds_card_limit()).alias("over_limit_txns"),
        )
    )


def card_limit_history(txns: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each card's limit, with numbered validity periods.

    A period is a run of consecutive transactions with the same limit. It is valid until the next
    one begins; ``valid_to`` is null for the current period.
    """
    timeline = Timeline.of(txns, "card_id")
    runs = checkpoint_reliably(_runs_within_slices(timeline, txns))
    is_new_run = F.col("_run") > 0
    runs = timeline.with_carry(
        runs, "_opened", F.sum, runs.withColumn("_opened", is_new_run.cast("int"))
    )
    runs = runs.withColumn("period_no", F.coalesce("_opened", F.lit(0)) + F.col("_run"))
    period_ends = runs.filter(is_new_run & (F.col("period_no") > 1)).selectExpr(
        "card_id", "period_no - 1 AS period_no", "valid_from AS valid_to"
    )
    return (
        runs.unionByName(period_ends, allowMissingColumns=True)
        .groupBy("card_id", "period_no")
        .agg(
            F.max("card_limit").alias("card_limit"),
            F.min("valid_from").alias("valid_from"),
            F.max("valid_to").alias("valid_to"),
            F.sum("txns").alias("txns"),
            F.sum("over_limit_txns").alias("over_limit_txns"),
        )
    )
