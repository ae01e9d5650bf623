"""Replay an archive end to end through the streaming publisher, detector and alert receiver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.jobs.detector import start_detector
from cardsieve.jobs.ingestion import receive_alerts
from cardsieve.operators.cleaning import filter_valid_rows, deduplicate_transactions
from cardsieve.rules import DEFAULT_THRESHOLDS, Thresholds
from cardsieve.schema import TRANSACTION_COLUMNS
from cardsieve.sources.replay import ReplayConfig
from cardsieve.sources.tables import AppendTable
from cardsieve.sources.topics import MAX_TIMESTAMP, FolderTopic
from cardsieve.sources.wire import encode_transactions
from cardsieve.streaming.run import StreamRun


def _encode_messages(rows: DataFrame) -> DataFrame:
    """Encode transactions using arrival time as event time. The final heartbeat has no payload."""
    messages = encode_transactions(rows.withColumnRenamed("arrived_at", "ts"), "msg_id")
    is_final_heartbeat = F.col("msg_id").isNull() & (
        F.col("arrived_at") == MAX_TIMESTAMP
    )
    return messages.withColumn("payload", F.when(~is_final_heartbeat, F.col("payload")))


def replay_archive(
    archive: DataFrame,
    base_dir: str,
    config: ReplayConfig,
    *,
    mode: str = "cascade",
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> AppendTable:
    """Publish an archive in event-time order, run the detector on it, and ingest the alerts.

    Both topics, all tables and the checkpoints are stored under ``base_dir``. Rerunning with the
    same directory resumes each stage where it stopped. Returns the table of received alerts.
    """
    spark = archive.sparkSession
    transactions = FolderTopic(
        spark, f"{base_dir}/transactions", files_per_batch=config.tasks
    )
    alerts = FolderTopic(spark, f"{base_dir}/alerts")
    partitions = config.state_partitions()
    with StreamRun(
        spark, f"{base_dir}/checkpoint", interval_s=0.2, partitions=partitions
    ) as run:
        start_detector(
            run,
            transactions,
            alerts,
            f"{base_dir}/set-aside",
            mode=mode,
            thresholds=thresholds,
        )
        received = receive_alerts(
            run, alerts, f"{base_dir}/received", f"{base_dir}/bad-alerts"
        )
        clean_df = deduplicate_transactions(filter_valid_rows(archive)).select(
            *TRANSACTION_COLUMNS
        )
        transactions.publish_history(
            clean_df.withColumnsRenamed({"txn_id": "msg_id", "ts": "arrived_at"}),
            "archive",
            files=config.batches * config.tasks,
            encode=_encode_messages,
        )
        run.catch_up()
        run.stop()
    return received
