"""Commands that run streaming jobs on a topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardsieve import schema
from cardsieve.jobs import (
    decisions,
    detector,
    ingestion,
    live_rules,
    monitoring,
    scoring,
)
from cardsieve.jobs.health import record_health
from cardsieve.operators.cleaning import MAX_DELAY_S
from cardsieve.rules import Thresholds
from cardsieve.sources.dataset import read_parquet
from cardsieve.sources.location_store import open_location_store, unpack_locations
from cardsieve.sources.topics import open_topic
from cardsieve.sources.wire import accepted_alerts, decode_alerts
from cardsieve.streaming.run import StreamRun
from cardsieve.streaming.taps import console_tap, make_text_tap
from cardsieve.streaming.windows import Flow


def _load_saved_locations(spark: SparkSession, path: str | None) -> DataFrame | None:
    return (
        unpack_locations(open_location_store(spark, path).read())[0] if path else None
    )


def detect(
    run: StreamRun,
    source: str,
    sink: str,
    quarantine: str,
    thresholds: Thresholds,
    mode: str = "cascade",
    location_store: str | None = None,
    max_delay_s: int = MAX_DELAY_S,
    journal: str | None = None,
    health: str | None = None,
    tap: bool = False,
) -> None:
    """Apply the rules to a stream of transaction messages and publish alerts."""
    topics = open_topic(run.spark, source), open_topic(run.spark, sink)
    detector.start_detector(
        run,
        *topics,
        quarantine,
        mode=mode,
        thresholds=thresholds,
        saved=_load_saved_locations(run.spark, location_store),
        max_delay_s=max_delay_s,
        journal=journal,
        tap=console_tap if tap else None,
    )
    if health:
        record_health(run, *topics, health, thresholds.window_s)


def log_decisions(
    run: StreamRun,
    source: str,
    target: str,
    quarantine: str,
    thresholds: Thresholds,
    tap_log: str | None = None,
) -> None:
    """Log the streaming cascade's outcome for each message."""
    topic = open_topic(run.spark, source)
    tap = make_text_tap(tap_log) if tap_log else None
    decisions.log_decisions(run, topic, target, quarantine, thresholds, tap)


def watch_travel(
    run: StreamRun,
    source: str,
    target: str,
    quarantine: str,
    thresholds: Thresholds,
    location_store: str | None = None,
) -> None:
    """Apply only the travel rule to the stream and write its alerts."""
    topic = open_topic(run.spark, source)
    saved_locations = _load_saved_locations(run.spark, location_store)
    live_rules.watch_travel(run, topic, target, quarantine, thresholds, saved_locations)


def watch_frequency(
    run: StreamRun, source: str, target: str, quarantine: str, thresholds: Thresholds
) -> None:
    """Apply only the frequency rule to the stream and write its alerts."""
    live_rules.watch_frequency(
        run, open_topic(run.spark, source), target, quarantine, thresholds
    )


def watch_limits(
    run: StreamRun,
    source: str,
    target: str,
    quarantine: str,
    thresholds: Thresholds,
    once: bool = False,
) -> None:
    """Apply only the limit rule to the stream and write its alerts."""
    topic = open_topic(run.spark, source)
    live_rules.watch_limits(
        run, topic, target, quarantine, thresholds, per_trigger=not once
    )


def score(
    run: StreamRun,
    source: str,
    sink: str,
    target: str,
    quarantine: str,
    model: str,
    users: str,
    location_store: str | None = None,
    min_score: float = scoring.MIN_ALERT_SCORE,
) -> None:
    """Score streaming payments with a saved fraud model and publish alerts for high scores."""
    scoring.score_live(
        run,
        open_topic(run.spark, source),
        open_topic(run.spark, sink),
        target,
        quarantine,
        model_path=model,
        users=read_parquet(run.spark, users, schema.USERS_SCHEMA),
        saved=_load_saved_locations(run.spark, location_store),
        min_score=min_score,
    )


def ingest(run: StreamRun, source: str, target: str, quarantine: str) -> None:
    """Decode transaction messages into a typed history table."""
    ingestion.ingest_messages(run, open_topic(run.spark, source), target, quarantine)


def receive(run: StreamRun, source: str, target: str, quarantine: str) -> None:
    """Decode alert messages into a typed alert table."""
    ingestion.receive_alerts(run, open_topic(run.spark, source), target, quarantine)


def print_alerts(run: StreamRun, source: str) -> None:
    """Print the first alerts of each micro-batch of the alert topic."""
    alerts = accepted_alerts(decode_alerts(open_topic(run.spark, source).read_stream()))
    run.start("printer", Flow(alerts), console_tap)


def drop_resends(run: StreamRun, source: str, target: str, quarantine: str) -> None:
    """Deduplicate the payment stream and write the result."""
    ingestion.drop_resends(run, open_topic(run.spark, source), target, quarantine)


def track_locations(run: StreamRun, source: str, target: str) -> None:
    """Maintain a table of each user's latest location."""
    monitoring.track_last_locations(run, open_topic(run.spark, source), target)


def watch_traffic(run: StreamRun, source: str, target: str, quarantine: str) -> None:
    """Write per-minute payment totals."""
    monitoring.watch_traffic(run, open_topic(run.spark, source), target, quarantine)


def check_registry(run: StreamRun, source: str, cards: str, target: str) -> None:
    """Validate streaming payments against the card registry and write the mismatches."""
    registry = read_parquet(run.spark, cards, schema.CARDS_SCHEMA)
    monitoring.check_registry(run, open_topic(run.spark, source), target, registry)


def send_notices(run: StreamRun, source: str, target: str) -> None:
    """Throttle alerts to one notification per user every ten minutes."""
    monitoring.send_notices(run, open_topic(run.spark, source), target)


def watch_alerts(run: StreamRun, source: str, target: str) -> None:
    """Write alert metrics aggregated by hour and label."""
    monitoring.watch_alert_volume(run, open_topic(run.spark, source), target)


COMMANDS = (
    detect,
    log_decisions,
    watch_travel,
    watch_frequency,
    watch_limits,
    score,
    ingest,
    receive,
    print_alerts,
    drop_resends,
    track_locations,
    watch_traffic,
    check_registry,
    send_notices,
    watch_alerts,
)
