"""Batch plans that run the detection rules and their underlying metrics on the full archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardsieve.jobs.detector import publish_history_alerts
from cardsieve.operators import (
    detection,
    frequency,
    limit_lists,
    limits,
    travel,
    trusted_origin,
    velocity,
)
from cardsieve.plans import shared_sql as sql
from cardsieve.plans.inputs import archive, read_valid_transactions
from cardsieve.session import new_work_dir
from cardsieve.sources.topics import FolderTopic


def cascade_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions flagged by the travel, frequency and limit rules as chained filters."""
    return detection.detect_cascade(read_valid_transactions(spark, data_dir))


CASCADE_ALERTS_SQL = f"""
WITH {sql.TXNS_CTE}
SELECT trigger_txn_id, txn_id, {sql.PAYMENT_COLUMNS}, anomaly, ts FROM {sql.cascade("txns")}
"""


def all_rule_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each rule independently and publish one alert per flagged transaction and rule."""
    sink = FolderTopic(spark, new_work_dir(spark, "alerts"))
    return publish_history_alerts(archive(spark, data_dir), sink, load="history")


ALL_RULE_ALERTS_SQL = f"""
WITH {sql.TXNS_CTE} SELECT txn_id, {sql.PAYMENT_COLUMNS}, anomaly, ts FROM {sql.alerts("txns")}
"""


def impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions that imply a user travel speed above 900 km/h."""
    return travel.detect_impossible_travel(read_valid_transactions(spark, data_dir))


IMPOSSIBLE_TRAVEL_SQL = f"""
WITH {sql.TXNS_CTE}
SELECT txn_id, {sql.PAYMENT_COLUMNS}, 'High speed detected' AS anomaly, ts, speed_kmh
FROM {sql.high_speed_txns("txns")}
"""


def frequent_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all of a user's transactions in calendar minutes where they made more than three."""
    return frequency.frequent_transactions(read_valid_transactions(spark, data_dir))


FREQUENT_TRANSACTIONS_SQL = f"""
WITH {sql.TXNS_CTE},
full_minutes AS (
    SELECT user_id, date_trunc('minute', ts) AS start FROM txns GROUP BY ALL HAVING count(*) > 3)
SELECT txn_id, {sql.PAYMENT_COLUMNS}, 'High frequency of transactions' AS anomaly, ts
FROM txns t SEMI JOIN full_minutes m
  ON m.user_id = t.user_id AND m.start = date_trunc('minute', t.ts)
"""


def limit_breaches_per_trigger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the card's over-limit transactions in each trigger's trailing minute, if at least 3."""
    return limit_lists.limit_breaches_per_trigger(
        read_valid_transactions(spark, data_dir)
    )


LIMIT_BREACHES_PER_TRIGGER_SQL = f"""
WITH {sql.TXNS_CTE}
SELECT trigger_txn_id, txn_id, {sql.PAYMENT_COLUMNS}, 'Limit breach detected' AS anomaly, ts
FROM {sql.limit_breaches("txns")}
"""


def limit_breaches_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct transactions flagged by the limit rule."""
    return limits.detect_limit_breaches(read_valid_transactions(spark, data_dir))


LIMIT_BREACHES_ONCE_SQL = f"""
WITH {sql.TXNS_CTE}
SELECT DISTINCT txn_id, {sql.PAYMENT_COLUMNS}, 'Limit breach detected' AS anomaly, ts
FROM {sql.limit_breaches("txns")}
"""


def movement_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distance, elapsed time and speed between each user's consecutive transactions."""
    return travel.compute_movement_legs(read_valid_transactions(spark, data_dir))


MOVEMENT_LEGS_SQL = f"""
WITH {sql.TXNS_CTE}
SELECT txn_id, prev_txn_id, user_id, distance_km, gap_s, speed_kmh FROM {sql.legs("txns")}
"""


def user_minute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions per user and calendar minute."""
    return frequency.count_txns_per_window(read_valid_transactions(spark, data_dir))


USER_MINUTE_COUNTS_SQL = f"""
WITH {sql.TXNS_CTE}
SELECT user_id, date_trunc('minute', ts) AS window_start,
       date_trunc('minute', ts) + INTERVAL 1 MINUTE AS window_end, count(*) AS txns
FROM txns GROUP BY ALL
"""


def trailing_over_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each transaction, collect the card's over-limit transaction IDs in the trailing minute."""
    return limit_lists.trailing_over_limit(read_valid_transactions(spark, data_dir))


TRAILING_OVER_LIMIT_SQL = f"""
WITH {sql.TXNS_CTE},
lists AS (
    SELECT trigger_txn_id, list(txn_id ORDER BY ts, txn_id) AS ids
    FROM {sql.limit_list_members("txns")} GROUP BY trigger_txn_id)
SELECT txn_id, card_id, ts, coalesce(len(ids), 0) AS over_limit_count,
       coalesce(ids, []) AS over_limit_txn_ids
FROM txns LEFT JOIN lists ON trigger_txn_id = txn_id
"""


def user_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user velocity features over each transaction's trailing minute, hour and day."""
    return velocity.user_velocity(read_valid_transactions(spark, data_dir))


USER_VELOCITY_SQL = f"""
WITH {sql.TXNS_CTE}
SELECT t.txn_id, t.user_id,
       count(*) FILTER (h.ts > t.ts - INTERVAL 1 MINUTE) AS txns_1m,
       count(*) FILTER (h.ts > t.ts - INTERVAL 1 HOUR) AS txns_1h,
       count(*) AS txns_24h,
       count(*) FILTER (h.value > h.card_limit) AS over_limit_24h,
       sum(greatest(h.value, 0)) AS spent_24h
FROM txns t JOIN txns h ON h.user_id = t.user_id AND h.ts <= t.ts AND h.ts > t.ts - INTERVAL 1 DAY
WHERE h.ts < t.ts OR h.txn_id <= t.txn_id
GROUP BY t.txn_id, t.user_id
"""


def sliding_minute_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions in bursts of four within 60 seconds, marking tumbling-window misses."""
    return frequency.detect_sliding_window_bursts(
        read_valid_transactions(spark, data_dir)
    )


SLIDING_MINUTE_BURSTS_SQL = f"""
WITH {sql.TXNS_CTE},
bursts AS (
    SELECT user_id, ts AS first_ts, lead(ts, 3) OVER (PARTITION BY user_id ORDER BY ts) AS last_ts
    FROM txns QUALIFY last_ts < ts + INTERVAL 60 SECOND)
SELECT txn_id, user_id, ts,
       txn_id NOT IN (SELECT txn_id FROM {sql.high_frequency_txns("txns")}) AS missed_by_rule
FROM txns t SEMI JOIN bursts b ON b.user_id = t.user_id AND t.ts BETWEEN first_ts AND last_ts
"""


def position_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect isolated location outliers between two mutually consistent transactions."""
    return travel.detect_position_spikes(read_valid_transactions(spark, data_dir))


POSITION_SPIKES_SQL = f"""
WITH {sql.TXNS_CTE}, fast AS {sql.high_speed_txns("txns")}
SELECT away.txn_id, away.user_id, away.prev_txn_id, back.txn_id AS next_txn_id, away.distance_km
FROM fast away JOIN fast back ON back.prev_txn_id = away.txn_id
WHERE {sql.speed_kmh("away.prev_", "back.")} <= 900
"""


def trusted_origin_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect impossible travel relative to the user's last unflagged transaction."""
    return trusted_origin.detect_trusted_origin_travel(
        read_valid_transactions(spark, data_dir)
    )
