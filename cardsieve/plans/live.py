"""Queries that run the streaming jobs to completion on a recorded feed."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.jobs import ingestion, live_rules, monitoring, scoring
from cardsieve.jobs.decisions import log_decisions
from cardsieve.jobs.detector import export_checkpoint_locations, start_detector
from cardsieve.jobs.health import record_health
from cardsieve.operators.locations import last_locations
from cardsieve.plans import shared_sql as sql
from cardsieve.plans.inputs import archive, streaming, read_valid_transactions
from cardsieve.schema import ALERT_FIELDS
from cardsieve.sources.dataset import read_table
from cardsieve.sources.location_store import (
    load_locations,
    open_location_store,
    unpack_locations,
)
from cardsieve.sources.topics import FolderTopic
from cardsieve.sources.wire import accepted_alerts, decode_alerts
from cardsieve.streaming.taps import make_text_tap


def stream_cascade_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job: consume transactions, apply the rule cascade and publish alerts."""
    with streaming(spark, data_dir, "txn_messages") as (run, source, work_dir):
        sink = FolderTopic(spark, f"{work_dir}/alerts")
        start_detector(run, source, sink, f"{work_dir}/set-aside", mode="cascade")
    return accepted_alerts(decode_alerts(sink.read())).select(*ALERT_FIELDS)


STREAM_CASCADE_SQL = f"""
WITH {sql.TIMELY_MESSAGES_CTE} SELECT {sql.PAYMENT_COLUMNS}, anomaly, ts FROM {sql.cascade("txns")}
"""


def stream_all_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each rule to the stream independently, with one alert per message and matching rule."""
    with streaming(spark, data_dir, "txn_messages") as (run, source, work_dir):
        sink = FolderTopic(spark, f"{work_dir}/alerts")
        journal = start_detector(
            run,
            source,
            sink,
            f"{work_dir}/set-aside",
            mode="all",
            journal=f"{work_dir}/journal",
        )
    return journal.read().withColumnRenamed("txn_id", "msg_id")


STREAM_ALL_RULES_SQL = f"""
WITH {sql.TIMELY_MESSAGES_CTE}
SELECT txn_id AS msg_id, {sql.PAYMENT_COLUMNS}, anomaly, ts FROM {sql.alerts("txns")}
"""


def stream_decision_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the streaming cascade's decision for each message on a topic with lagging partitions."""
    with streaming(spark, data_dir, "txn_messages", trails_s=(0, 30, 59)) as (
        run,
        source,
        work_dir,
    ):
        tap = make_text_tap(f"{work_dir}/tap")
        decision_log = log_decisions(
            run, source, f"{work_dir}/decisions", f"{work_dir}/set-aside", tap=tap
        )
    return decision_log.read()


DECISION_LOG_SQL = f"""
WITH {sql.TIMELY_MESSAGES_CTE},
fast AS (
    SELECT * FROM txns SEMI JOIN (FROM {sql.legs("txns")} WHERE speed_kmh > 900) USING (txn_id)),
flags AS (
    SELECT txn_id FROM fast
    UNION ALL SELECT txn_id FROM {sql.high_frequency_txns("fast")}
    UNION ALL SELECT DISTINCT txn_id FROM {sql.cascade("txns")}),
judged AS (
    SELECT t.txn_id AS msg_id, count(f.txn_id)::INT AS rules_flagged
    FROM txns t LEFT JOIN flags f ON f.txn_id = t.txn_id GROUP BY ALL)
SELECT msg_id,
       CASE WHEN reason IS NOT NULL THEN 'bad' WHEN rules_flagged IS NULL THEN 'untimely'
            ELSE 'judged' END AS outcome,
       rules_flagged
FROM {sql.decode_messages("txn_messages")} m LEFT JOIN judged USING (msg_id)
"""


def hand_over_locations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming detector, then export its checkpointed last locations to a store."""
    with streaming(spark, data_dir, "txn_messages") as (run, source, work_dir):
        start_detector(
            run,
            source,
            FolderTopic(spark, f"{work_dir}/alerts"),
            f"{work_dir}/set-aside",
        )
    store = open_location_store(spark, f"{work_dir}/store")
    export_checkpoint_locations(
        f"{work_dir}/checkpoint", store, f"{work_dir}/unreadable"
    )
    locations, _ = unpack_locations(store.read())
    return locations


CHECKPOINTED_LOCATIONS_SQL = f"""
WITH {sql.TIMELY_MESSAGES_CTE}
SELECT user_id, latitude, longitude, ts FROM txns
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, txn_id DESC) = 1
"""

_TRAVEL_FROM_SAVED_CTE = f"""
firsts AS (
    SELECT * FROM txns QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts, txn_id) = 1),
journeys AS (
    SELECT txn_id, card_id, user_id, ts, speed_kmh, false AS from_store FROM {sql.legs("txns")}
    UNION ALL
    SELECT f.txn_id, f.card_id, user_id, f.ts, {sql.speed_kmh("s.", "f.")}, true
    FROM firsts f JOIN saved s USING (user_id) WHERE s.ts <= f.ts)"""


def stream_impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the travel rule on the transaction topic, with initial state from the archive."""
    initial_locations = last_locations(read_valid_transactions(spark, data_dir))
    with streaming(spark, data_dir, "txn_messages") as (run, source, work_dir):
        alerts = live_rules.watch_travel(
            run,
            source,
            f"{work_dir}/alerts",
            f"{work_dir}/set-aside",
            saved=initial_locations,
        )
    alerts_df = alerts.read().withColumnRenamed("txn_id", "msg_id")
    return alerts_df.select(
        "msg_id", "card_id", "user_id", "ts", "speed_kmh", "anomaly"
    )


STREAM_IMPOSSIBLE_TRAVEL_SQL = f"""
WITH {sql.TIMELY_MESSAGES_CTE},
saved AS (
    SELECT * FROM {sql.ARCHIVE_SUBQUERY} WHERE {sql.IS_VALID}
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, txn_id DESC) = 1),
{_TRAVEL_FROM_SAVED_CTE}
SELECT txn_id AS msg_id, card_id, user_id, ts, speed_kmh, 'High speed detected' AS anomaly
FROM journeys WHERE speed_kmh > 900
"""


def resume_travel_from_store_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the travel rule on the streamed archive, with initial state from a location store."""
    store_entries = read_table(spark, data_dir, "saved_locations")
    with streaming(spark, data_dir, "card_txns") as (run, source, work_dir):
        initial_locations = load_locations(store_entries, f"{work_dir}/unreadable")
        alerts = live_rules.watch_travel(
            run,
            source,
            f"{work_dir}/alerts",
            f"{work_dir}/set-aside",
            saved=initial_locations,
        )
    alerts_df = alerts.read()
    return alerts_df.select(
        "txn_id", "card_id", "user_id", "ts", "speed_kmh", "from_store", "anomaly"
    )


RESUMED_TRAVEL_SQL = f"""
WITH {sql.TIMELY_TXNS_CTE}, {sql.SAVED_LOCATIONS_CTE}, {_TRAVEL_FROM_SAVED_CTE}
SELECT *, 'High speed detected' AS anomaly FROM journeys WHERE speed_kmh > 900
"""


def stream_frequent_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming frequency rule, which emits alerts when a one-minute window closes."""
    with streaming(spark, data_dir, "card_txns") as (run, source, work_dir):
        alerts = live_rules.watch_frequency(
            run, source, f"{work_dir}/alerts", f"{work_dir}/set-aside"
        )
    return alerts.read()


STREAM_FREQUENT_TRANSACTIONS_SQL = f"""
WITH {sql.TIMELY_TXNS_CTE}
SELECT txn_id, {sql.PAYMENT_COLUMNS}, 'High frequency of transactions' AS anomaly, ts
FROM {sql.high_frequency_txns("txns")}
"""


def stream_limit_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming limit rule, which retains only the last few minutes of data in state."""
    with streaming(spark, data_dir, "card_txns") as (run, source, work_dir):
        alerts = live_rules.watch_limits(
            run, source, f"{work_dir}/alerts", f"{work_dir}/set-aside"
        )
    return alerts.read()


STREAM_LIMIT_BREACHES_SQL = f"""
WITH {sql.TIMELY_TXNS_CTE}
SELECT trigger_txn_id, txn_id, {sql.PAYMENT_COLUMNS}, 'Limit breach detected' AS anomaly, ts
FROM {sql.limit_breaches("txns")}
"""


def stream_limit_breaches_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming limit rule, deduplicated to one alert per flagged transaction."""
    with streaming(spark, data_dir, "card_txns") as (run, source, work_dir):
        alerts = live_rules.watch_limits(
            run,
            source,
            f"{work_dir}/alerts",
            f"{work_dir}/set-aside",
            per_trigger=False,
        )
    return alerts.read()


STREAM_LIMIT_BREACHES_ONCE_SQL = f"""
WITH {sql.TIMELY_TXNS_CTE}
SELECT DISTINCT txn_id, {sql.PAYMENT_COLUMNS}, 'Limit breach detected' AS anomaly, ts
FROM {sql.limit_breaches("txns")}
"""


def stream_last_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of last known locations while streaming the archive."""
    with streaming(spark, data_dir, "card_txns") as (run, source, work_dir):
        locations = monitoring.track_last_locations(
            run, source, f"{work_dir}/locations"
        )
    return locations.read()


def stream_minute_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stream's traffic over one-minute tumbling windows."""
    with streaming(spark, data_dir, "card_txns") as (run, source, work_dir):
        minute_metrics = monitoring.watch_traffic(
            run, source, f"{work_dir}/minutes", f"{work_dir}/set-aside"
        )
    return minute_metrics.read()


MINUTE_TRAFFIC_SQL = f"""
WITH {sql.TIMELY_TXNS_CTE}
SELECT date_trunc('minute', ts) AS window_start, count(*) AS txns,
       count(DISTINCT user_id) AS active_users,
       count(*) FILTER (value > card_limit) AS over_limit_txns, sum(greatest(value, 0)) AS spent
FROM txns GROUP BY ALL
"""


def stream_registry_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streamed transactions whose card, user or limit does not match the card registry."""
    cards = read_table(spark, data_dir, "cards")
    with streaming(spark, data_dir, "txn_messages", in_order=False) as (
        run,
        source,
        work_dir,
    ):
        mismatches = monitoring.check_registry(
            run, source, f"{work_dir}/findings", cards
        )
    return mismatches.read().withColumnRenamed("txn_id", "msg_id")


REGISTRY_MISMATCHES_SQL = f"""
SELECT msg_id, m.card_id, m.user_id, m.card_limit,
       c.user_id AS listed_user_id, c.card_limit AS listed_limit,
       CASE WHEN c.card_id IS NULL THEN 'unknown_card' WHEN c.user_id <> m.user_id THEN 'other_user'
            WHEN c.card_limit <> m.card_limit THEN 'other_limit' END AS problem
FROM {sql.decode_messages("txn_messages")} m LEFT JOIN cards c ON c.card_id = m.card_id
WHERE reason IS NULL AND problem IS NOT NULL
"""


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the transaction stream, since resends would inflate two of the rules' counts."""
    with streaming(spark, data_dir, "txn_messages") as (run, source, work_dir):
        payments = ingestion.drop_resends(
            run, source, f"{work_dir}/payments", f"{work_dir}/set-aside"
        )
    return payments.read()


DISTINCT_PAYMENTS_SQL = f"WITH {sql.TIMELY_MESSAGES_CTE} SELECT DISTINCT {sql.PAYMENT_COLUMNS}, ts FROM txns"


def stream_alert_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Throttle alert notifications to at most one per user every ten minutes."""
    with streaming(spark, data_dir, "alert_messages") as (run, source, work_dir):
        notifications = monitoring.send_notices(run, source, f"{work_dir}/notices")
    return notifications.read()


ALERT_NOTICES_SQL = f"""
WITH RECURSIVE {sql.RECEIVED_ALERTS_CTE},
due AS (
    SELECT user_id, min(arrived_at) AS arrived_at FROM received GROUP BY user_id
    UNION ALL
    SELECT user_id, min(r.arrived_at) FROM due d JOIN received r USING (user_id)
    WHERE r.arrived_at >= d.arrived_at + INTERVAL 600 SECOND GROUP BY user_id)
SELECT msg_id, user_id, card_id, anomaly, arrived_at
FROM received JOIN due USING (user_id, arrived_at)
QUALIFY row_number() OVER (PARTITION BY user_id, arrived_at ORDER BY msg_id) = 1
"""


def stream_alert_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the alert stream's volume and latency by hour and anomaly type."""
    with streaming(spark, data_dir, "alert_messages") as (run, source, work_dir):
        hourly_metrics = monitoring.watch_alert_volume(run, source, f"{work_dir}/hours")
    return hourly_metrics.read()


ALERT_VOLUME_SQL = f"""
WITH {sql.RECEIVED_ALERTS_CTE}
SELECT date_trunc('hour', arrived_at) AS hour_start, anomaly, count(*) AS messages,
       count(DISTINCT user_id) AS user_count, avg(epoch(arrived_at - ts)) AS mean_delay_s,
       max(epoch(arrived_at - ts)) AS max_delay_s
FROM received GROUP BY ALL
"""


def stream_detector_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the detector's throughput, backlog, latency and dropped rows per micro-batch."""
    with streaming(spark, data_dir, "txn_messages") as (run, source, work_dir):
        sink = FolderTopic(spark, f"{work_dir}/alerts")
        start_detector(run, source, sink, f"{work_dir}/set-aside")
        health_metrics = record_health(run, source, sink, f"{work_dir}/health")
    return health_metrics.read()


def stream_fraud_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """A fraud score for every timely message, from a model of what was known before the first."""
    messages = read_table(spark, data_dir, "txn_messages")
    (first_arrival_us,) = messages.agg(F.min(F.unix_micros("arrived_at"))).first()
    cutoff = datetime.fromtimestamp(0, timezone.utc) + timedelta(
        microseconds=first_arrival_us or 0
    )
    users, reviews = (
        read_table(spark, data_dir, name) for name in ("card_users", "txn_reviews")
    )
    features = scoring.compute_history_signals(archive(spark, data_dir), users)
    with streaming(spark, data_dir, "txn_messages") as (run, source, work_dir):
        scoring.train_and_save(features, reviews, f"{work_dir}/model", cutoff)
        scores = scoring.score_live(
            run,
            source,
            FolderTopic(spark, f"{work_dir}/alerts"),
            f"{work_dir}/scores",
            f"{work_dir}/set-aside",
            model_path=f"{work_dir}/model",
            users=users,
            saved=last_locations(read_valid_transactions(spark, data_dir)),
        )
    scores_df = scores.read().withColumnRenamed("txn_id", "msg_id")
    return scores_df.select("msg_id", "card_id", "user_id", "ts", "score", "is_alert")
