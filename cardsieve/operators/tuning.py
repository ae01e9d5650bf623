"""Threshold tuning reports: parameter sweeps, cascade funnel, rule overlap and precision/recall."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.clock import period_index, utc_date
from cardsieve.functions.columns import holds, spend_amount, sum_or_zero
from cardsieve.operators.cleaning import deduplicate_transactions
from cardsieve.operators.detection import (
    flagged_transactions,
    is_flagged,
    with_rule_flags,
)
from cardsieve.operators.frequency import too_frequent
from cardsieve.operators.limit_counts import (
    count_daily_limit_alerts,
    evaluate_limit_settings,
)
from cardsieve.operators.limits import find_breach_members
from cardsieve.operators.sample import Sample
from cardsieve.operators.tabulation import aggregate_to_fixed_rows, merge_counts_by_key
from cardsieve.operators.travel import (
    exceeds_speed_limit,
    compute_movement_legs,
    with_legs,
)
from cardsieve.rules import RULES, DEFAULT_THRESHOLDS, TRAVEL, Thresholds
from cardsieve.session import checkpoint_reliably


def sweep_speed_thresholds(
    txns: DataFrame,
    speeds_kmh: Sequence[int] = (150, 300, 600, 900, 1200, 2000),
    distances_km: Sequence[int] = (0, 1, 50),
) -> DataFrame:
    """Count flagged transactions and users for each speed limit and minimum leg distance."""
    param_grid = {
        f"_legs_{i}": pair for i, pair in enumerate(product(speeds_kmh, distances_km))
    }
    speed = F.col("speed_kmh")
    distance = F.col("distance_km")
    user_counts = (
        compute_movement_legs(txns)
        .groupBy("user_id")
        .agg(
            *(
                F.count_if((speed > max_kmh) & (distance >= min_km)).alias(count_col)
                for count_col, (max_kmh, min_km) in param_grid.items()
            )
        )
    )
    return aggregate_to_fixed_rows(
        user_counts,
        (
            {
                "max_kmh": F.lit(max_kmh),
                "min_km": F.lit(min_km),
                "flagged_txns": sum_or_zero(count_col),
                "flagged_users": F.count_if(F.col(count_col) > 0),
            }
            for count_col, (max_kmh, min_km) in param_grid.items()
        ),
    )


def sweep_frequency_thresholds(
    txns: DataFrame,
    windows_s: Sequence[int] = (30, 60, 120, 300),
    max_counts: Sequence[int] = (2, 3, 5, 10),
) -> DataFrame:
    """Count flagged windows, transactions and users for each window length and maximum count."""
    param_grid = dict(enumerate(product(windows_s, max_counts)))
    window_counts = (
        deduplicate_transactions(txns)
        .withColumn("window_s", F.explode(F.lit(sorted(set(windows_s)))))
        .groupBy("user_id", "window_s", period_index("ts", F.col("window_s")))
        .agg(F.count("*").alias("txns"))
        .filter(F.col("txns") > min(max_counts))
    )
    agg_exprs = []
    for i, (window_s, max_count) in param_grid.items():
        exceeds_max_count = (F.col("window_s") == window_s) & (
            F.col("txns") > max_count
        )
        agg_exprs.append(F.count_if(exceeds_max_count).alias(f"_windows_{i}"))
        agg_exprs.append(
            F.sum(F.when(exceeds_max_count, F.col("txns"))).alias(f"_txns_{i}")
        )
    return aggregate_to_fixed_rows(
        window_counts.groupBy("user_id").agg(*agg_exprs),
        (
            {
                "window_s": F.lit(window_s),
                "max_count": F.lit(max_count),
                "flagged_windows": sum_or_zero(f"_windows_{i}"),
                "flagged_txns": sum_or_zero(f"_txns_{i}"),
                "flagged_users": F.count(f"_txns_{i}"),
            }
            for i, (window_s, max_count) in param_grid.items()
        ),
    )


def sweep_limit_thresholds(
    txns: DataFrame,
    lookbacks_s: Sequence[int] = (30, 60, 120),
    min_counts: Sequence[int] = (2, 3, 5),
) -> DataFrame:
    """Count breaches, alerts, flagged transactions and cards for each lookback and minimum count.

    The list of transactions in each breach is never materialized.
    """
    param_grid = [
        Thresholds(lookback_s=lookback_s, min_count=min_count)
        for lookback_s, min_count in product(lookbacks_s, min_counts)
    ]
    agg_exprs = []
    for i in range(len(param_grid)):
        agg_exprs.append(F.count(f"alerts_{i}").alias(f"_lists_{i}"))
        agg_exprs.append(F.sum(f"alerts_{i}").alias(f"_alerts_{i}"))
        agg_exprs.append(F.count_if(f"flagged_{i}").alias(f"_txns_{i}"))
    return aggregate_to_fixed_rows(
        evaluate_limit_settings(txns, param_grid).groupBy("card_id").agg(*agg_exprs),
        (
            {
                "lookback_s": F.lit(thresholds.lookback_s),
                "min_count": F.lit(thresholds.min_count),
                "fired_lists": sum_or_zero(f"_lists_{i}"),
                "alerts_sent": sum_or_zero(f"_alerts_{i}"),
                "flagged_txns": sum_or_zero(f"_txns_{i}"),
                "flagged_cards": F.count(f"_alerts_{i}"),
            }
            for i, thresholds in enumerate(param_grid)
        ),
    )


def compute_cascade_funnel(
    txns: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Count the transactions remaining after each cascade stage, and the alerts sent, per day."""
    txn_date = utc_date("ts").alias("txn_date")
    # In a single pass, retain the rows flagged by the travel rule and reduce the rest to counts.
    txn_struct = F.struct("txn_id", "card_id", "user_id", "value", "card_limit", "ts")
    grouped_counts = checkpoint_reliably(
        with_legs(txns)
        .groupBy(
            txn_date, F.when(exceeds_speed_limit(thresholds), txn_struct).alias("row")
        )
        .count()
    )
    high_speed_txns = grouped_counts.filter(F.col("row").isNotNull()).select("row.*")
    sample = Sample.of(high_speed_txns)
    high_frequency_txns = checkpoint_reliably(
        too_frequent(high_speed_txns, thresholds, sample)
    )
    daily_limit_counts = count_daily_limit_alerts(
        high_frequency_txns, thresholds, sample
    )
    return merge_counts_by_key(
        "txn_date",
        grouped_counts.select("txn_date", F.col("count").alias("txns")),
        high_speed_txns.select(txn_date, F.lit(1).alias("after_travel")),
        high_frequency_txns.select(txn_date, F.lit(1).alias("after_frequency")),
        daily_limit_counts.withColumnRenamed("flagged_txns", "after_limit"),
    )


def compute_rule_overlap(
    txns: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Aggregate transactions, users and spend for each observed combination of rule flags."""
    return (
        with_rule_flags(txns, thresholds)
        .groupBy(*(rule.flag for rule in RULES))
        .agg(
            F.count("*").alias("txns"),
            F.count_distinct("user_id").alias("user_count"),
            F.sum(spend_amount()).alias("spent"),
        )
    )


def compute_rule_precision_recall(
    txns: DataFrame, reviews: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Evaluate each rule, their union and the cascade against analyst fraud labels."""
    flagged_txns = checkpoint_reliably(flagged_transactions(txns, thresholds))
    sample = Sample.of(flagged_txns)
    high_frequency_txns = too_frequent(
        flagged_txns.filter(TRAVEL.flag), thresholds, sample
    )
    cascade_txns = find_breach_members(
        high_frequency_txns, thresholds, sample
    ).withColumn("by_cascade", F.lit(True))
    labels = reviews.select("txn_id", "is_fraud").dropna()
    labeled_txns = deduplicate_transactions(
        txns.select("txn_id").join(labels, "txn_id")
    )
    is_fraud = F.col("is_fraud")
    detectors = {rule.name: holds(F.col(rule.flag)) for rule in RULES}
    detectors |= {"any": holds(is_flagged()), "cascade": holds(F.col("by_cascade"))}
    predictions = flagged_txns.join(
        cascade_txns.select("txn_id", "by_cascade"), "txn_id", "left"
    )
    confusion_counts = aggregate_to_fixed_rows(
        predictions.join(labeled_txns, "txn_id", "full"),
        (
            {
                "rule_name": F.lit(name),
                "flagged_txns": F.count_if(flagged),
                "hits": F.count_if(flagged & is_fraud),
                "false_alarms": F.count_if(flagged & ~is_fraud),
                "misses": F.count_if(~flagged & is_fraud),
            }
            for name, flagged in detectors.items()
        ),
    )
    true_positives = F.col("hits")
    return confusion_counts.withColumns(
        {
            "precision_rate": F.try_divide(
                true_positives, true_positives + F.col("false_alarms")
            ),
            "recall_rate": F.try_divide(
                true_positives, true_positives + F.col("misses")
            ),
        }
    )
