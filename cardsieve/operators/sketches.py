"""Approximate aggregations that shuffle small, mergeable sketches instead of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.clock import SECONDS_PER_HOUR, period_start, utc_date
from cardsieve.functions.columns import exceeds_card_limit
from cardsieve.operators.cleaning import arrival_lag_s, deduplicate_transactions
from cardsieve.operators.travel import with_legs

# 2**14 HyperLogLog registers: 8 kB per sketch and a standard error of 0.8%.
REGISTER_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def _distinct_sketch(column: str) -> Column:
    return F.hll_sketch_agg(column, REGISTER_BITS)


def estimate_hourly_active_keys(txns: DataFrame) -> DataFrame:
    """Estimate the number of distinct cards and users per hour."""
    return txns.groupBy(period_start("ts", SECONDS_PER_HOUR).alias("hour_start")).agg(
        F.hll_sketch_estimate(_distinct_sketch("card_id")).alias("active_cards"),
        F.hll_sketch_estimate(_distinct_sketch("user_id")).alias("active_users"),
    )


def build_over_limit_card_sketches(txns: DataFrame) -> DataFrame:
    """Build a daily HyperLogLog sketch of the cards that exceeded their limit."""
    over_limit = txns.filter(exceeds_card_limit())
    txn_date = utc_date("ts").alias("txn_date")
    return over_limit.groupBy(txn_date).agg(_distinct_sketch("card_id").alias("cards"))


def estimate_trailing_week_cards(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing seven-day distinct card counts for each day with a sketch."""
    is_current_day = F.col("_age") == 0
    return (
        sketches.withColumn("_age", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy(F.date_add("txn_date", "_age").alias("txn_date"))
        .agg(
            F.max(F.when(is_current_day, F.hll_sketch_estimate("cards"))).alias(
                "cards_1d"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("cards")).alias("cards_7d"),
        )
        .filter(F.col("cards_1d").isNotNull())
    )


def _estimate_quantiles(
    df: DataFrame,
    period_col: str,
    value_col: str,
    count_col: str,
    per_milles: Sequence[int],
) -> DataFrame:
    probabilities = [per_mille / 1000 for per_mille in per_milles]
    return (
        df.groupBy(period_col)
        .agg(
            F.count("*").alias(count_col),
            F.percentile_approx(value_col, probabilities, QUANTILE_ACCURACY).alias(
                value_col
            ),
        )
        .withColumn("per_mille", F.lit(list(per_milles)))
        .select(period_col, count_col, F.inline(F.arrays_zip("per_mille", value_col)))
        .select(period_col, "per_mille", count_col, value_col)
    )


def estimate_daily_speed_quantiles(
    txns: DataFrame, per_milles: Sequence[int] = (500, 900, 950, 990)
) -> DataFrame:
    """Estimate quantiles of the speed between transactions, grouped by each leg's end date."""
    legs = (
        with_legs(txns)
        .filter(F.col("gap_s").isNotNull())
        .withColumn("txn_date", utc_date("ts"))
    )
    return _estimate_quantiles(legs, "txn_date", "speed_kmh", "legs", per_milles)


def estimate_hourly_arrival_lag_quantiles(
    txns: DataFrame, per_milles: Sequence[int] = (500, 950, 990)
) -> DataFrame:
    """Estimate hourly quantiles of the lag from event time to arrival. Outages appear as spikes."""
    lags = txns.withColumns(
        {"hour_start": period_start("ts", SECONDS_PER_HOUR), "lag_s": arrival_lag_s()}
    )
    return _estimate_quantiles(
        deduplicate_transactions(lags), "hour_start", "lag_s", "txns", per_milles
    )


def find_heavy_hitters(archive: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find users and cards that account for at least ``min_share`` of all rows, valid or not.

    A frequent-items sketch yields at most ``2 / min_share`` candidates per key column, with no
    false negatives. A second scan counts only those, so the long tail of keys is never shuffled.
    """
    key_cols_by_kind = {"user": "user_id", "card": "card_id"}
    candidates = archive.stat.freqItems(
        list(key_cols_by_kind.values()), min_share / 2
    ).first()
    key_structs = (
        F.struct(
            F.lit(kind).alias("key_kind"),
            F.when(
                F.col(name).isin(candidates[f"{name}_freqItems"]), F.col(name)
            ).alias("key_id"),
        )
        for kind, name in key_cols_by_kind.items()
    )
    return (
        archive.select(F.inline(F.array(*key_structs)))
        .filter(F.col("key_id").isNotNull())
        .groupBy("key_kind", "key_id")
        .agg(F.count("*").alias("est_rows"))
        .filter(F.try_divide("est_rows", F.lit(archive.count())) >= min_share)
    )
