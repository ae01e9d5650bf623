"""Commands that publish to a topic or export its messages."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import SparkSession

from cardsieve import schema
from cardsieve.functions.draws import DEFAULT_SEED
from cardsieve.jobs import detector, publishing, rehearsal
from cardsieve.operators.locations import JITTER_RADIUS_M
from cardsieve.rules import Thresholds
from cardsieve.sources.dataset import read_parquet
from cardsieve.sources.json_lines import read_json_lines, write_json_lines
from cardsieve.sources.replay import ReplayConfig, replay
from cardsieve.sources.topics import MAX_TIMESTAMP, heartbeat, open_topic


def detect_history(
    spark: SparkSession,
    archive: str,
    sink: str,
    load: str,
    thresholds: Thresholds,
    mode: str = "all",
) -> None:
    """Apply the rules to an archive and publish alerts."""
    archive_df = read_parquet(spark, archive)
    topic = open_topic(spark, sink)
    detector.publish_history_alerts(
        archive_df, topic, load, mode=mode, thresholds=thresholds
    )


def publish_charges(
    spark: SparkSession,
    charges: str,
    cards: str,
    users: str,
    sink: str,
    quarantine: str,
    load: str,
    radius_m: float = JITTER_RADIUS_M,
    seed: int = DEFAULT_SEED,
) -> None:
    """Enrich raw charges and publish them as transaction messages."""
    publishing.publish_charges(
        read_parquet(spark, charges, schema.CHARGES_SCHEMA),
        read_parquet(spark, cards, schema.CARDS_SCHEMA),
        read_parquet(spark, users, schema.USERS_SCHEMA),
        open_topic(spark, sink),
        quarantine,
        load,
        radius_m=radius_m,
        seed=seed,
    )


def republish(spark: SparkSession, archive: str, sink: str, load: str) -> None:
    """Publish an archive as transaction messages."""
    publishing.republish_transactions(
        read_parquet(spark, archive), open_topic(spark, sink), load
    )


def rehearse(
    spark: SparkSession,
    archive: str,
    target: str,
    thresholds: Thresholds,
    mode: str = "cascade",
) -> None:
    """Replay an archive through the publisher, streaming detector and alert consumer."""
    archive_df = read_parquet(spark, archive)
    replay_config = ReplayConfig.for_table(spark, archive)
    rehearsal.replay_archive(
        archive_df, target, replay_config, mode=mode, thresholds=thresholds
    )


def import_lines(spark: SparkSession, lines: str, target: str) -> None:
    """Import JSON Lines files into a closed file-based topic, in timestamp order."""
    replay(read_json_lines(spark, lines), target, ReplayConfig.for_table(spark, lines))


def export_lines(spark: SparkSession, source: str, lines: str) -> None:
    """Export a topic as JSON Lines."""
    write_json_lines(open_topic(spark, source).read(), lines)


def send_heartbeat(spark: SparkSession, sink: str, close: bool = False) -> None:
    """Send a heartbeat so an idle topic's consumers advance watermarks and emit buffered rows."""
    timestamp = MAX_TIMESTAMP if close else datetime.now(timezone.utc)
    open_topic(spark, sink).publish(
        heartbeat(spark, timestamp), f"heartbeat-{timestamp:%Y%m%d%H%M%S}"
    )


COMMANDS = (
    detect_history,
    publish_charges,
    republish,
    rehearse,
    import_lines,
    export_lines,
    send_heartbeat,
)
