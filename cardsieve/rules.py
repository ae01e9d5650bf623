"""Names, alert labels and thresholds for the three detection rules."""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.geo import HALF_CIRCUMFERENCE_KM


class Rule(NamedTuple):
    """A detection rule's report name, flag column and alert label."""

    name: str
    flag: str
    label: str

    def tag(self, df: DataFrame) -> DataFrame:
        """Set the ``anomaly`` column to this rule's label, overwriting any existing value."""
        return df.withColumn("anomaly", F.lit(self.label))


# The labels are part of the alert format; downstream consumers rely on exact string matches.
TRAVEL = Rule("travel", "by_travel", "High speed detected")
FREQUENCY = Rule("frequency", "by_frequency", "High frequency of transactions")
LIMIT = Rule("limit", "by_limit", "Limit breach detected")
RULES = (TRAVEL, FREQUENCY, LIMIT)


@dataclass(frozen=True)
class Thresholds:
    """Thresholds that trigger the detection rules.

    Attributes:
        max_kmh: The travel rule fires above this speed between a user's consecutive transactions.
        window_s: Duration of the tumbling windows used to count a user's transactions.
        max_count: The frequency rule fires above this transaction count in a single window.
        lookback_s: Duration of the limit rule's per-card lookback window (lower bound exclusive).
        min_count: The limit rule fires on at least this many over-limit transactions.
    """

    max_kmh: float = 900.0
    window_s: int = 60
    max_count: int = 3
    lookback_s: int = 60
    min_count: int = 3

    def __post_init__(self) -> None:
        for name, value in vars(self).items():
            if not value > 0:
                raise ValueError(f"{name} must be positive, not {value}")

    @property
    def burst_reach_s(self) -> int:
        """Maximum lookback and lookahead of the frequency and limit rules, in seconds."""
        return max(self.window_s, self.lookback_s)

    @property
    def reach_s(self) -> int:
        """Maximum age, in seconds, at which a transaction can cause or suppress a later alert.

        After this interval, any point on Earth is reachable without exceeding ``max_kmh``.
        """
        return max(
            math.ceil(HALF_CIRCUMFERENCE_KM / self.max_kmh * 3600), self.burst_reach_s
        )


DEFAULT_THRESHOLDS = Thresholds()
