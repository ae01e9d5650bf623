"""Queries that build review queues for fraud analysts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardsieve.operators import casework
from cardsieve.operators.detection import flagged_transactions
from cardsieve.plans import shared_sql as sql
from cardsieve.plans.inputs import read_valid_transactions
from cardsieve.sources.dataset import read_table
from cardsieve.sources.wire import accepted_alerts, decode_alerts

_FLAGGED_CTE = f"{sql.TXNS_CTE}, hits AS (SELECT * FROM {sql.with_rule_flags('txns')} WHERE flagged)"


def _load_flagged_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return flagged_transactions(read_valid_transactions(spark, data_dir))


def alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's flagged transactions into incidents using a ten-minute gap."""
    return casework.group_alerts_into_incidents(
        _load_flagged_transactions(spark, data_dir)
    )


ALERT_INCIDENTS_SQL = f"""
WITH {_FLAGGED_CTE},
marked AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts, txn_id) + INTERVAL 600 SECOND
              AS opens
    FROM hits),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY ts, txn_id) AS incident
    FROM marked)
SELECT first(txn_id ORDER BY ts, txn_id) AS first_txn_id, user_id, min(ts) AS started_at,
       max(ts) AS ended_at, count(*) AS txns, count(DISTINCT card_id) AS card_count,
       count(*) FILTER (by_travel) AS travel_txns, count(*) FILTER (by_frequency) AS frequency_txns,
       count(*) FILTER (by_limit) AS limit_txns, sum(greatest(value, 0)) AS spent
FROM numbered GROUP BY user_id, incident
"""


def riskiest_users_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 users per day, ranked by rules triggered, then flagged transactions."""
    return casework.riskiest_users_daily(_load_flagged_transactions(spark, data_dir))


RISKIEST_USERS_DAILY_SQL = f"""
WITH {_FLAGGED_CTE},
user_days AS (
    SELECT ts::DATE AS txn_date, user_id, count(*) AS flagged_txns,
           max(by_travel::INT) + max(by_frequency::INT) + max(by_limit::INT) AS rules_fired
    FROM hits GROUP BY ALL)
SELECT txn_date,
       row_number() OVER (
           PARTITION BY txn_date ORDER BY rules_fired DESC, flagged_txns DESC, user_id
       )::INT AS risk_rank,
       user_id, rules_fired, flagged_txns
FROM user_days QUALIFY risk_rank <= 20
"""


def alert_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample 25 alerts per rule and day for manual review."""
    return casework.sample_alerts_for_review(
        _load_flagged_transactions(spark, data_dir)
    )


def repeat_alerted_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cards that appear on the alert topic and are also flagged in the archive."""
    past_alerts = accepted_alerts(
        decode_alerts(read_table(spark, data_dir, "alert_messages"))
    )
    return casework.repeat_alerted_cards(
        past_alerts, _load_flagged_transactions(spark, data_dir)
    )


REPEAT_ALERTED_CARDS_SQL = f"""
WITH {_FLAGGED_CTE}, {sql.RECEIVED_ALERTS_CTE}
SELECT *
FROM (SELECT card_id, count(*) AS past_messages, max(ts) AS last_past_ts FROM received GROUP BY ALL)
JOIN (SELECT card_id, count(*) AS flagged_txns, min(ts) AS first_flagged_ts FROM hits GROUP BY ALL)
USING (card_id)
"""
