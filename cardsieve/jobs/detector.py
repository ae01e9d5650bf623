"""Streaming and batch jobs that detect anomalous payments and publish alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cardsieve.jobs.history import upsert_locations
from cardsieve.operators.cleaning import MAX_DELAY_S, filter_valid_rows
from cardsieve.operators.detection import detect_all, detect_cascade
from cardsieve.rules import DEFAULT_THRESHOLDS, Thresholds
from cardsieve.session import materialize_as_parquet
from cardsieve.sources.tables import AppendTable, KeyedTable
from cardsieve.sources.topics import Topic
from cardsieve.sources.wire import encode_alerts
from cardsieve.streaming.detection import live_all_rules, live_cascade
from cardsieve.streaming.run import LoadHandler, StreamRun
from cardsieve.streaming.travel import read_checkpointed_locations

DETECTOR = "detector"

_STREAMING_DETECTORS = {"cascade": live_cascade, "all": live_all_rules}
_BATCH_DETECTORS = {"cascade": detect_cascade, "all": detect_all}
MODES = tuple(_STREAMING_DETECTORS)


def _validate_mode(mode: str) -> str:
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, not {mode!r}")
    return mode


def start_detector(
    run: StreamRun,
    source: Topic,
    sink: Topic,
    quarantine: str,
    *,
    mode: str = "cascade",
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    saved: DataFrame | None = None,
    max_delay_s: int = MAX_DELAY_S,
    journal: str | None = None,
    tap: LoadHandler | None = None,
) -> AppendTable | None:
    """Read transaction messages, apply the rules and publish alert messages.

    The checkpoint persists each user's latest location and the rows in open windows across runs.

    Args:
        quarantine: Path of the table for invalid and untimely messages.
        mode: ``cascade`` to chain the rules, or ``all`` to apply them independently.
        saved: Users' last known locations, used as the initial state for the first run.
        max_delay_s: Allowed lateness in seconds. Alerts are delayed by the same amount.
        journal: Optional path of a typed table to also write alerts to; that table is returned.
            Unlike alert messages, its rows include the payment's ``txn_id``.
        tap: Callback for inspecting decoded payments; see ``streaming.taps``.
    """
    detect = _STREAMING_DETECTORS[_validate_mode(mode)]
    run.require_unchanged(
        mode=mode, window_s=thresholds.window_s, lookback_s=thresholds.lookback_s
    )
    payments = run.timely_payments(source, quarantine, max_delay_s, tap)
    alerts = detect(payments, thresholds, saved)

    def publish(batch_df: DataFrame, load: str) -> bool:
        return sink.publish(encode_alerts(batch_df), load)

    if journal is not None:
        return run.append(DETECTOR, alerts, journal, pass_on=publish)
    run.start(DETECTOR, alerts, publish)
    return None


def export_checkpoint_locations(
    checkpoint: str, store: KeyedTable, quarantine: str
) -> DataFrame:
    """Upsert the latest locations from a detector's checkpoint into the location store.

    They can then seed a detector with a new checkpoint, for example after changing thresholds.
    """
    locations = read_checkpointed_locations(
        store.spark, f"{checkpoint.rstrip('/')}/{DETECTOR}"
    )
    return upsert_locations(store, locations, quarantine)


def publish_history_alerts(
    archive: DataFrame,
    sink: Topic,
    load: str,
    *,
    mode: str = "all",
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Apply the rules to an archive, publish the alerts under load ID ``load`` and return them."""
    alerts = materialize_as_parquet(
        _BATCH_DETECTORS[_validate_mode(mode)](filter_valid_rows(archive), thresholds)
    )
    sink.publish(encode_alerts(alerts), load)
    return alerts
