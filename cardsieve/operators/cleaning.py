"""Transaction validation, rejection reasons and deduplication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.clock import seconds_between
from cardsieve.functions.columns import (
    all_of,
    built_once,
    first_matching_reason,
    is_finite,
)
from cardsieve.functions.geo import is_valid_position, point
from cardsieve.schema import PAYMENT_FIELDS

MAX_DELAY_S = 60

_MEASURES = ("latitude", "longitude", "value", "card_limit")


def _is_complete() -> Column:
    return all_of(F.col(name).isNotNull() for name in PAYMENT_FIELDS)


def _has_finite_measures() -> Column:
    return all_of(map(is_finite, _MEASURES))


@built_once
def is_valid() -> Column:
    """Check that a transaction has all required fields, finite numbers and valid coordinates."""
    return _is_complete() & _has_finite_measures() & is_valid_position(point())


@built_once
def invalid_reason() -> Column:
    """Return the reason a transaction fails validation, or null if it is valid."""
    return first_matching_reason(
        ("missing_field", ~_is_complete()),
        ("not_finite", ~_has_finite_measures()),
        ("bad_position", ~is_valid_position(point())),
    )


def arrival_lag_s() -> Column:
    """Return seconds from event time to arrival time; negative if the sender's clock is ahead."""
    return seconds_between("ts", "arrived_at")


def untimely_reason(max_delay_s: int = MAX_DELAY_S) -> Column:
    """Return ``early`` or ``late`` if arrival lag is outside what streaming rules allow, else null."""
    return first_matching_reason(
        ("early", arrival_lag_s() < 0), ("late", arrival_lag_s() >= max_delay_s)
    )


def filter_valid_rows(raw_txns: DataFrame) -> DataFrame:
    """Return the valid rows, including duplicates. All operators expect this as input."""
    return raw_txns.filter(is_valid())


def deduplicate_transactions(txns: DataFrame) -> DataFrame:
    """Deduplicate by ``txn_id``. Operators that sort by time do so inline to avoid this shuffle."""
    return txns.dropDuplicates(["txn_id"])


def audit_transactions(raw_txns: DataFrame) -> DataFrame:
    """Return one row per ``txn_id``, valid or not, with its ``copies`` count and ``row_status``."""
    fields = [
        F.first(name).alias(name) for name in raw_txns.columns if name != "txn_id"
    ]
    return (
        raw_txns.groupBy("txn_id")
        .agg(*fields, F.count("*").alias("copies"))
        .withColumn("row_status", F.coalesce(invalid_reason(), F.lit("valid")))
    )
