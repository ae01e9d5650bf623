"""Queries that ingest, quarantine, publish and consume messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.functions.clock import format_timestamp
from cardsieve.jobs import ingestion, publishing
from cardsieve.jobs.detector import publish_history_alerts
from cardsieve.jobs.rehearsal import replay_archive
from cardsieve.operators.casework import deduplicate_alerts
from cardsieve.plans import shared_sql as sql
from cardsieve.plans.inputs import archive, streaming
from cardsieve.schema import ALERT_FIELDS, PAYMENT_FIELDS
from cardsieve.session import new_work_dir
from cardsieve.sources.dataset import read_table, table_path
from cardsieve.sources.replay import ReplayConfig
from cardsieve.sources.topics import FolderTopic
from cardsieve.sources.wire import decode_alerts, decode_transactions


def ingest_messages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the transaction topic into a typed history table."""
    with streaming(spark, data_dir, "txn_messages", in_order=False) as (
        run,
        source,
        work_dir,
    ):
        history = ingestion.ingest_messages(
            run, source, f"{work_dir}/history", f"{work_dir}/quarantine"
        )
    return history.read()


INGESTED_MESSAGES_SQL = f"""
SELECT msg_id AS txn_id, {sql.PAYMENT_COLUMNS}, ts, arrived_at FROM {sql.decode_messages("txn_messages")}
WHERE reason IS NULL
"""


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid transaction messages with their rejection reasons."""
    messages = read_table(spark, data_dir, "txn_messages")
    return ingestion.quarantine_bad_messages(
        messages, new_work_dir(spark, "quarantine")
    ).read()


BAD_MESSAGES_SQL = f"""
SELECT msg_id, arrived_at, payload, reason FROM {sql.decode_messages("txn_messages")}
WHERE reason IS NOT NULL
"""


def receive_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the alert topic from the beginning into a typed alert table."""
    with streaming(spark, data_dir, "alert_messages", in_order=False) as (
        run,
        source,
        work_dir,
    ):
        alerts = ingestion.receive_alerts(
            run, source, f"{work_dir}/alerts", f"{work_dir}/quarantine"
        )
    return alerts.read()


RECEIVED_ALERTS_SQL = f"WITH {sql.RECEIVED_ALERTS_CTE} SELECT * FROM received"


def publish_charges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the raw charges, publish them, and read the messages back."""
    work_dir = new_work_dir(spark, "publish-charges")
    inputs = (
        read_table(spark, data_dir, name)
        for name in ("card_charges", "cards", "card_users")
    )
    topic = FolderTopic(spark, f"{work_dir}/transactions")
    publishing.publish_charges(*inputs, topic, f"{work_dir}/quarantine", load="charges")
    published = decode_transactions(topic.read())
    return published.select(F.col("msg_id").alias("charge_id"), *PAYMENT_FIELDS)


def republish_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archive as transaction messages, and read them back."""
    topic = FolderTopic(spark, new_work_dir(spark, "republish"))
    publishing.republish_transactions(archive(spark, data_dir), topic, load="archive")
    return (
        decode_transactions(topic.read())
        .select(F.col("msg_id").alias("txn_id"), "payload", *PAYMENT_FIELDS)
        .withColumn("timestamp_text", format_timestamp("ts"))
        .drop("ts")
    )


def publish_cascade_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archive's cascade alerts as alert messages, and read them back."""
    topic = FolderTopic(spark, new_work_dir(spark, "cascade-alerts"))
    publish_history_alerts(
        archive(spark, data_dir), topic, load="history", mode="cascade"
    )
    return decode_alerts(topic.read()).select(*ALERT_FIELDS)


PUBLISHED_CASCADE_ALERTS_SQL = f"""
WITH {sql.TXNS_CTE} SELECT {sql.PAYMENT_COLUMNS}, anomaly, ts FROM {sql.cascade("txns")}
"""


def publish_detect_receive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive through the publisher, streaming cascade and alert consumer.

    Return each distinct alert with the number of copies received.
    """
    replay_config = ReplayConfig.for_table(spark, table_path(data_dir, "card_txns"))
    received_alerts = replay_archive(
        archive(spark, data_dir), new_work_dir(spark, "rehearsal"), replay_config
    )
    return deduplicate_alerts(received_alerts.read()).select(*ALERT_FIELDS, "copies")


REPLAYED_ALERTS_SQL = f"""
WITH {sql.TXNS_CTE}
SELECT {sql.PAYMENT_COLUMNS}, anomaly, ts, count(*) AS copies FROM {sql.cascade("txns")} GROUP BY ALL
"""
