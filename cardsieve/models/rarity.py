"""Unsupervised anomaly scoring based on the rarity of a transaction's signals.

The model estimates each signal's empirical upper-tail probability, P(X >= x). A transaction's
score is the surprisal (negative log tail probability) summed over its signals (after Li et al.,
"ECOD: Unsupervised Outlier Detection Using Empirical Cumulative Distribution Functions", 2022).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.models.signals import with_signals
from cardsieve.operators.ranking import with_top_flag
from cardsieve.session import materialize_as_parquet

# Signals for which higher values are more suspicious.
ALARM_SIGNALS = (
    "log_home_km",
    "log_leg_km",
    "log_speed",
    "haste",
    "log_limit_use",
    "recent_txns",
)

# Bins are log-scaled, so the bin count is bounded by the range of a double.
_BINS_PER_UNIT = 16
_COUNT_SIGNALS = ("recent_txns",)


def _bin(signal: str) -> Column:
    log_value = F.log1p(signal) if signal in _COUNT_SIGNALS else F.col(signal)
    return F.floor(log_value * _BINS_PER_UNIT).cast("int")


@dataclass(frozen=True)
class RarityModel:
    """Per-signal lookup tables from histogram bin to negative log tail probability."""

    surprise: Mapping[str, np.ndarray]

    @classmethod
    def fit(
        cls, signals: DataFrame, names: Sequence[str] = ALARM_SIGNALS
    ) -> RarityModel:
        """Fit on all rows in one aggregation, collecting only the histograms to the driver."""
        bins = signals.select(
            F.posexplode(F.array(*map(_bin, names))).alias("signal", "bin")
        )
        counts = bins.groupBy("signal", "bin").count().collect()
        # The last bin is an empty overflow bin for values above the observed range.
        histograms = np.zeros(
            (len(names), max((row["bin"] for row in counts), default=0) + 2)
        )
        for signal_index, bin_index, row_count in counts:
            histograms[signal_index, bin_index] = row_count
        tail_counts = np.cumsum(histograms[:, ::-1], axis=1)[:, ::-1] + 1
        return cls(dict(zip(names, np.log(tail_counts[:, :1] / tail_counts))))

    def score(self) -> Column:
        """Return the total surprisal of a row's signals, which is finite and non-negative."""
        return sum(
            F.coalesce(F.get(F.lit(table), _bin(name)), F.lit(table[-1]))
            for name, table in self.surprise.items()
        )


def compute_anomaly_scores(
    txns: DataFrame, users: DataFrame, outlier_fraction: float = 0.01
) -> DataFrame:
    """Score each transaction against the full dataset and flag the top scores as ``is_outlier``."""
    signals = materialize_as_parquet(
        with_signals(txns, users).select("txn_id", "user_id", *ALARM_SIGNALS)
    )
    scores = signals.select(
        "txn_id", "user_id", RarityModel.fit(signals).score().alias("score")
    )
    return with_top_flag(scores, "is_outlier", "score", "txn_id", outlier_fraction)
