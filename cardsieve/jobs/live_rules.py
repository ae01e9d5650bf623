"""Streaming jobs that each apply one detection rule and write to a typed alert table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cardsieve.rules import DEFAULT_THRESHOLDS, Thresholds
from cardsieve.sources.tables import AppendTable
from cardsieve.sources.topics import Topic
from cardsieve.streaming.detection import (
    detect_live_frequent_transactions,
    live_limit_breaches,
    live_limit_breaches_per_trigger,
)
from cardsieve.streaming.run import StreamRun
from cardsieve.streaming.travel import detect_live_impossible_travel


def watch_travel(
    run: StreamRun,
    source: Topic,
    target: str,
    quarantine: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    saved: DataFrame | None = None,
) -> AppendTable:
    """Append impossible-travel alerts to ``target``, starting from the ``saved`` user locations."""
    run.require_unchanged(window_s=thresholds.window_s)
    alerts = detect_live_impossible_travel(
        run.timely_payments(source, quarantine), thresholds, saved
    )
    return run.append("travel", alerts, target)


def watch_frequency(
    run: StreamRun,
    source: Topic,
    target: str,
    quarantine: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> AppendTable:
    """When a window closes, append its payments to ``target`` if it breaks the frequency rule."""
    run.require_unchanged(window_s=thresholds.window_s)
    payments = run.timely_payments(source, quarantine)
    return run.append(
        "frequency", detect_live_frequent_transactions(payments, thresholds), target
    )


def watch_limits(
    run: StreamRun,
    source: Topic,
    target: str,
    quarantine: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    per_trigger: bool = True,
) -> AppendTable:
    """Append limit alerts to ``target``, either as a full list per trigger or once per payment."""
    run.require_unchanged(
        per_trigger=per_trigger,
        window_s=thresholds.window_s,
        lookback_s=thresholds.lookback_s,
    )
    rule = live_limit_breaches_per_trigger if per_trigger else live_limit_breaches
    return run.append(
        "limits", rule(run.timely_payments(source, quarantine), thresholds), target
    )
