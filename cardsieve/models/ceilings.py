"""Per-card spending ceilings: the amount that each card rarely exceeds.

Cards differ mostly in scale, i.e. their typical limit utilization. A few payments estimate a card's
mean well but its upper quantiles poorly. The model therefore learns a per-card *baseline* (mean
utilization shrunk towards the global mean) and a shared *headroom* multiplier (a quantile of
utilization divided by baseline). Cards with little history get a separate headroom. Means are
computed in log space, so outliers are included unclipped without dominating a card's baseline.
"""

from __future__ import annotations

import math
import sys
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.models.signals import log_limit_use
from cardsieve.operators.cleaning import deduplicate_transactions
from cardsieve.operators.skew import prepare_for_skewed_join
from cardsieve.session import materialize_as_parquet

# Prior weight of the global mean, as a pseudo-count of payments.
_PRIOR_PAYMENTS = 3.0

# Cards with fewer observed payments than this are treated as new.
_MIN_HISTORY_PAYMENTS = 8


def _smoothed_utilization(
    log_sum: Column, n_payments: Column, prior_mean: float
) -> Column:
    return F.expm1(
        (log_sum + _PRIOR_PAYMENTS * prior_mean) / (n_payments + _PRIOR_PAYMENTS)
    )


def _filter_positive_limit(txns: DataFrame) -> DataFrame:
    return deduplicate_transactions(txns.filter(F.col("card_limit") > 0))


@dataclass(frozen=True)
class CeilingModel:
    """Per-card statistics (``card_id``, ``payments``, ``use_sum``) and three global parameters.

    ``use_sum`` and ``mean_use`` aggregate log utilization, as computed by ``log_limit_use``.
    """

    cards: DataFrame
    mean_use: float = math.log1p(1)
    new_headroom: float = 1.0
    seasoned_headroom: float = 1.0

    @classmethod
    def fit(cls, txns: DataFrame, quantile: float = 0.95) -> CeilingModel:
        """Fit on payments with a positive limit. If there are none, ceilings equal the limit."""
        log_utilization = materialize_as_parquet(
            _filter_positive_limit(txns).select("card_id", log_limit_use().alias("use"))
        )
        card_stats = prepare_for_skewed_join(
            log_utilization.groupBy("card_id").agg(
                F.count("*").alias("payments"), F.sum("use").alias("use_sum")
            )
        )
        global_mean = card_stats.agg(
            F.try_divide(F.sum("use_sum"), F.sum("payments"))
        ).first()[0]
        if not global_mean:
            return cls(card_stats)
        # Use a leave-one-out baseline, since new payments will not be part of their own baseline.
        n_others = F.col("payments") - 1
        ratio = F.expm1("use") / _smoothed_utilization(
            F.col("use_sum") - F.col("use"), n_others, global_mean
        )
        cohorts = (
            F.lit(True),
            n_others < _MIN_HISTORY_PAYMENTS,
            n_others >= _MIN_HISTORY_PAYMENTS,
        )
        headrooms = (
            F.percentile_approx(F.when(cohort, ratio), quantile) for cohort in cohorts
        )
        overall, new, seasoned = (
            log_utilization.join(card_stats, "card_id").agg(*headrooms).first()
        )
        return cls(card_stats, global_mean, new or overall, seasoned or overall)

    def transform(self, txns: DataFrame) -> DataFrame:
        """Return payments with a positive limit, adding ``spend_ceiling`` and ``is_above``."""
        n_payments = F.coalesce("payments", F.lit(0))
        baseline = _smoothed_utilization(
            F.coalesce("use_sum", F.lit(0.0)), n_payments, self.mean_use
        )
        headroom = F.when(n_payments < _MIN_HISTORY_PAYMENTS, self.new_headroom)
        ceiling = (
            baseline * headroom.otherwise(self.seasoned_headroom) * F.col("card_limit")
        )
        return (
            _filter_positive_limit(txns)
            .join(self.cards, "card_id", "left")
            .withColumn("spend_ceiling", F.least(ceiling, F.lit(sys.float_info.max)))
            .withColumn("is_above", F.col("value") > F.col("spend_ceiling"))
            .select(*txns.columns, "spend_ceiling", "is_above")
        )
