"""Group, rank and sample alerts for analyst review."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.functions.clock import epoch_seconds, period_index, utc_date
from cardsieve.functions.columns import holds, spend_amount
from cardsieve.functions.draws import DEFAULT_SEED, uniform
from cardsieve.operators.detection import explode_flags, flag_counts
from cardsieve.operators.skew import prepare_for_skewed_join
from cardsieve.operators.timeline import window_through_current_row
from cardsieve.rules import RULES
from cardsieve.schema import ALERT_FIELDS
from cardsieve.session import checkpoint_reliably


def group_alerts_into_incidents(flagged: DataFrame, max_gap_s: int = 600) -> DataFrame:
    """Sessionize each user's flagged transactions into incidents, split at gaps over ``max_gap_s``.

    Transactions in the same time bucket (``max_gap_s + 1`` seconds) always share an incident, so
    gap detection runs on one row per user and bucket, regardless of transaction volume.
    """
    bucketed = checkpoint_reliably(
        flagged.select(
            "txn_id",
            "user_id",
            "card_id",
            "value",
            "ts",
            *(rule.flag for rule in RULES),
            period_index("ts", max_gap_s + 1).alias("_step"),
        )
    )
    window = Window.partitionBy("user_id").orderBy("_step")
    within_gap = holds(
        epoch_seconds("_first.ts") - epoch_seconds(F.lag("_last_ts").over(window))
        <= max_gap_s
    )
    incident_by_bucket = prepare_for_skewed_join(
        bucketed.groupBy("user_id", "_step")
        .agg(
            F.min(F.struct("ts", "txn_id")).alias("_first"),
            F.max("ts").alias("_last_ts"),
        )
        .withColumn("_opener", F.when(~within_gap, F.col("_first.txn_id")))
        .withColumn(
            "first_txn_id",
            F.last("_opener", ignorenulls=True).over(
                window_through_current_row(window)
            ),
        )
        .select("user_id", "_step", "first_txn_id")
    )
    return (
        bucketed.join(incident_by_bucket, ["user_id", "_step"])
        .groupBy("first_txn_id", "user_id")
        .agg(
            F.min("ts").alias("started_at"),
            F.max("ts").alias("ended_at"),
            F.count("*").alias("txns"),
            F.count_distinct("card_id").alias("card_count"),
            *flag_counts(),
            F.sum(spend_amount()).alias("spent"),
        )
    )


def riskiest_users_daily(flagged: DataFrame, top: int = 20) -> DataFrame:
    """Return each day's ``top`` users, ranked by rules fired, then by flagged transaction count."""
    rules_fired = sum(F.max(rule.flag).cast("int") for rule in RULES)
    rank_window = Window.partitionBy("txn_date").orderBy(
        F.desc("rules_fired"), F.desc("flagged_txns"), "user_id"
    )
    # Spark pushes the rank limit down to each task before shuffling by day.
    return (
        flagged.groupBy(utc_date("ts").alias("txn_date"), "user_id")
        .agg(rules_fired.alias("rules_fired"), F.count("*").alias("flagged_txns"))
        .withColumn("risk_rank", F.row_number().over(rank_window))
        .filter(F.col("risk_rank") <= top)
        .select("txn_date", "risk_rank", "user_id", "rules_fired", "flagged_txns")
    )


def sample_alerts_for_review(
    flagged: DataFrame, sample_size: int = 25, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Uniformly sample up to ``sample_size`` alerts per rule and day, and add the stratum size."""
    stratum_cols = ["rule_name", "txn_date"]
    rule_name = explode_flags({rule.flag: rule.name for rule in RULES})
    alerts = checkpoint_reliably(
        flagged.select(
            rule_name.alias("rule_name"), "txn_id", utc_date("ts").alias("txn_date")
        )
    )
    sample_window = Window.partitionBy(*stratum_cols).orderBy(
        uniform(seed, "alert sample", "rule_name", "txn_id"), "txn_id"
    )
    return (
        alerts.withColumn("_drawn", F.row_number().over(sample_window))
        .filter(F.col("_drawn") <= sample_size)
        .join(
            alerts.groupBy(*stratum_cols).agg(F.count("*").alias("stratum_txns")),
            stratum_cols,
        )
        .select("rule_name", "txn_id", "txn_date", "stratum_txns")
    )


def repeat_alerted_cards(past_alerts: DataFrame, flagged: DataFrame) -> DataFrame:
    """Return flagged cards that also have past alerts. Both sides are aggregated before the join."""
    past_stats = past_alerts.groupBy("card_id").agg(
        F.count("*").alias("past_messages"), F.max("ts").alias("last_past_ts")
    )
    current_stats = flagged.groupBy("card_id").agg(
        F.count("*").alias("flagged_txns"), F.min("ts").alias("first_flagged_ts")
    )
    return past_stats.join(current_stats, "card_id")


def deduplicate_alerts(alerts: DataFrame) -> DataFrame:
    """Deduplicate on ``ALERT_FIELDS``, keeping the message count and the earliest message."""
    return (
        alerts.groupBy(*ALERT_FIELDS)
        .agg(
            F.count("*").alias("copies"),
            F.min(F.struct("arrived_at", "msg_id")).alias("first"),
        )
        .select(
            F.col("first.msg_id").alias("first_msg_id"),
            *ALERT_FIELDS,
            "copies",
            F.col("first.arrived_at").alias("first_arrived_at"),
        )
    )
