"""Daily data quality metrics for the payment feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.clock import utc_date
from cardsieve.operators.cleaning import (
    MAX_DELAY_S,
    arrival_lag_s,
    audit_transactions,
    filter_valid_rows,
)
from cardsieve.operators.tabulation import merge_counts_by_key
from cardsieve.schema import PAYMENT_FIELDS


def compute_daily_feed_quality(
    archive: DataFrame,
    cards: DataFrame,
    users: DataFrame,
    max_delay_s: int = MAX_DELAY_S,
) -> DataFrame:
    """Report duplicates, invalid rows, resends, lateness and unknown cards and users by arrival date.

    A duplicate repeats a ``txn_id``; a resend repeats a payment under a new one. Resends, lateness
    and unknown keys are counted among valid transactions only.
    """
    audited_txns = (
        audit_transactions(archive)
        .join(cards.select("card_id", F.lit(True).alias("_card")), "card_id", "left")
        .join(users.select("user_id", F.lit(True).alias("_user")), "user_id", "left")
    )
    is_valid = F.col("row_status") == "valid"
    quality_checks = {
        "late_txns": arrival_lag_s() >= max_delay_s,
        "early_txns": arrival_lag_s() < 0,
        "unknown_card_txns": F.col("_card").isNull(),
        "unknown_user_txns": F.col("_user").isNull(),
    }
    arrival_date = utc_date("arrived_at").alias("arrival_date")
    counts = audited_txns.groupBy(arrival_date).agg(
        F.sum("copies").alias("raw_rows"),
        F.count("*").alias("txns"),
        F.count_if(~is_valid).alias("invalid_txns"),
        *(
            F.count_if(is_valid & condition).alias(name)
            for name, condition in quality_checks.items()
        ),
    )
    payment_groups = filter_valid_rows(archive).groupBy(*PAYMENT_FIELDS)
    first_arrivals = payment_groups.agg(F.min("arrived_at").alias("arrived_at"))
    resent_count = F.expr("txns - invalid_txns - originals AS resent_txns")
    daily_counts = merge_counts_by_key(
        "arrival_date",
        counts,
        first_arrivals.select(arrival_date, F.lit(1).alias("originals")),
    )
    return daily_counts.select(
        "arrival_date",
        "raw_rows",
        "txns",
        "invalid_txns",
        resent_count,
        *quality_checks,
    )
