"""Streaming monitors for the payment and alert topics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.clock import (
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    period_start,
    seconds_between,
)
from cardsieve.functions.columns import exceeds_card_limit, spend_amount
from cardsieve.schema import PAYMENT_FIELDS
from cardsieve.streaming.windows import (
    EVENT_TIME_COL,
    Flow,
    WindowSpan,
    emit_complete_windows,
    window_start_s,
)


def _aggregate_minute_totals(txns: DataFrame) -> DataFrame:
    return txns.groupBy(
        period_start("ts", SECONDS_PER_MINUTE).alias("window_start")
    ).agg(
        F.count("*").alias("txns"),
        F.count_distinct("user_id").alias("active_users"),
        F.count_if(exceeds_card_limit()).alias("over_limit_txns"),
        F.sum(spend_amount()).alias("spent"),
    )


def aggregate_minute_traffic(payments: DataFrame) -> Flow:
    """Aggregate payments, users, over-limit attempts and spend per closed one-minute window."""
    return emit_complete_windows(payments, WindowSpan(SECONDS_PER_MINUTE)).then(
        _aggregate_minute_totals
    )


def deduplicate_payments(payments: DataFrame) -> Flow:
    """Deduplicate payments, emitting the first occurrence immediately.

    A payment's state is evicted once a resend would be rejected as late.
    """
    # The state store compares keys bytewise, so add zero to normalize -0.0 to 0.0.
    normalized_cols = {
        name: F.col(name) + 0.0 for name, dtype in payments.dtypes if dtype == "double"
    }
    deduplicated_df = (
        payments.select(*PAYMENT_FIELDS, EVENT_TIME_COL)
        .withColumns(normalized_cols)
        .dropDuplicates()
    )
    # Filter per batch: on the stream, this would drop heartbeats before they advance the watermark.
    return Flow(
        deduplicated_df,
        lambda batch_df: batch_df.dropna(subset="card_id").drop(EVENT_TIME_COL),
    )


def aggregate_hourly_alert_volume(alerts: DataFrame) -> DataFrame:
    """Aggregate messages, users and delays by arrival hour and anomaly, once the window closes.

    Streaming does not support distinct counts, so this aggregates per user and then counts users.
    """
    delay_s = seconds_between("ts", "arrived_at")
    user_stats = alerts.groupBy(
        WindowSpan(SECONDS_PER_HOUR).grouping(), "anomaly", "user_id"
    ).agg(
        F.count("msg_id").alias("messages"),
        F.sum(delay_s).alias("delay_s"),
        F.max(delay_s).alias("max_delay_s"),
    )
    return (
        user_stats.filter(F.col("messages") > 0)
        .groupBy("window", "anomaly")
        .agg(
            F.sum("messages").alias("messages"),
            F.count("*").alias("user_count"),
            (F.sum("delay_s") / F.sum("messages")).alias("mean_delay_s"),
            F.max("max_delay_s").alias("max_delay_s"),
        )
        .select(F.timestamp_seconds(window_start_s()).alias("hour_start"), "*")
        .drop("window")
    )
