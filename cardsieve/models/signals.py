"""Numeric transaction features (signals) used as model inputs.

Signals depend only on the transaction, the user's earlier transactions and the user's home
location. They are identical in batch and streaming, and are always finite.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.clock import SECONDS_PER_DAY, SECONDS_PER_MINUTE
from cardsieve.functions.columns import exceeds_card_limit, spend_amount
from cardsieve.operators.locations import with_home_distance
from cardsieve.operators.sample import Sample
from cardsieve.operators.timeline import IS_OWN_ROW_COL, Timeline
from cardsieve.operators.travel import exceeds_speed_limit, with_legs
from cardsieve.rules import DEFAULT_THRESHOLDS

SIGNAL_LOOKBACK_S = SECONDS_PER_MINUTE

SIGNALS = (
    "log_home_km",
    "home_unknown",
    "log_leg_km",
    "log_speed",
    "haste",
    "log_limit_use",
    "log_value",
    "recent_txns",
    "recent_over_limit",
    "recent_too_fast",
)


def log_limit_use() -> Column:
    """Return ``log1p`` of the spend-to-limit ratio, or 0 if there is no positive limit.

    The result is finite even when the ratio overflows a double.
    """
    limit = F.col("card_limit")
    overflows = spend_amount() / limit == float("inf")
    log_ratio = F.when(overflows, F.log(spend_amount()) - F.log(limit)).otherwise(
        F.log1p(spend_amount() / limit)
    )
    return F.when(limit > 0, log_ratio).otherwise(0.0)


def with_leg_signals(
    legs: DataFrame, users: DataFrame, sample: Sample | None = None
) -> DataFrame:
    """Add the ``SIGNALS`` columns to transactions that already have travel leg columns."""

    def log1p_or_zero(name: str) -> Column:
        return F.coalesce(F.log1p(name), F.lit(0.0))

    timeline = Timeline.of(legs, "user_id", sample)
    counters = {
        "recent_txns": F.lit(1),
        "recent_over_limit": exceeds_card_limit().cast("int"),
        "recent_too_fast": exceeds_speed_limit(DEFAULT_THRESHOLDS).cast("int"),
    }
    pre_aggregate = timeline.totals_per_second(*counters)
    slices = timeline.spread(
        legs.withColumns(counters), SIGNAL_LOOKBACK_S - 1, condense=pre_aggregate
    )
    features = {
        "log_home_km": log1p_or_zero("home_km"),
        "home_unknown": F.col("home_km").isNull(),
        "log_leg_km": log1p_or_zero("distance_km"),
        "log_speed": log1p_or_zero("speed_kmh"),
        "haste": F.log(
            (SECONDS_PER_DAY + 1) / (F.least("gap_s", F.lit(SECONDS_PER_DAY)) + 1)
        ),
        "log_limit_use": log_limit_use(),
        "log_value": F.log1p(spend_amount()),
    }
    return (
        timeline.once(slices)
        .withColumns(
            {name: timeline.trailing_sum(name, SIGNAL_LOOKBACK_S) for name in counters}
        )
        .filter(IS_OWN_ROW_COL)
        .transform(with_home_distance, users)
        .withColumns(features)
        .select(*legs.columns, *(F.col(name).cast("double") for name in SIGNALS))
    )


def with_signals(txns: DataFrame, users: DataFrame) -> DataFrame:
    """Add the travel leg and ``SIGNALS`` columns to each transaction."""
    sample = Sample.of(txns)
    return with_leg_signals(with_legs(txns, sample), users, sample)
