"""Streaming jobs that monitor the payment and alert topics without raising alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cardsieve.operators.cleaning import filter_valid_rows
from cardsieve.operators.enrichment import find_registry_mismatches
from cardsieve.operators.locations import last_locations
from cardsieve.sources.tables import AppendTable, KeyedTable
from cardsieve.sources.topics import Topic
from cardsieve.sources.wire import accepted_transactions, decode_transactions
from cardsieve.streaming.monitors import (
    aggregate_hourly_alert_volume,
    aggregate_minute_traffic,
)
from cardsieve.streaming.notices import COOLDOWN_S, throttle_alerts
from cardsieve.streaming.run import StreamRun
from cardsieve.streaming.windows import Flow


def _read_payments_including_late(source: Topic) -> DataFrame:
    stream = source.read_stream()
    is_raw = "payload" in stream.columns
    return (
        accepted_transactions(decode_transactions(stream))
        if is_raw
        else filter_valid_rows(stream)
    )


def track_last_locations(run: StreamRun, source: Topic, target: str) -> KeyedTable:
    """Maintain each user's latest location, upserting only the users in each micro-batch."""
    latest = last_locations(_read_payments_including_late(source))
    table = KeyedTable(run.spark, target, latest.schema, "user_id")

    def upsert_batch(batch: DataFrame, load: str) -> bool:
        table.upsert(batch)
        return True

    run.start("last-locations", Flow(latest), upsert_batch, mode="update")
    return table


def watch_traffic(
    run: StreamRun, source: Topic, target: str, quarantine: str
) -> AppendTable:
    """Append per-minute totals of on-time payments as each window closes."""
    return run.append(
        "traffic",
        aggregate_minute_traffic(run.timely_payments(source, quarantine)),
        target,
    )


def check_registry(
    run: StreamRun, source: Topic, target: str, cards: DataFrame
) -> AppendTable:
    """Append payments that do not match the card registry."""
    # Joining per micro-batch lets Spark measure the registry's size and split skewed card keys.
    flow = Flow(
        _read_payments_including_late(source),
        lambda txns: find_registry_mismatches(txns, cards),
    )
    return run.append("registry-check", flow, target)


def send_notices(
    run: StreamRun, source: Topic, target: str, quiet_s: int = COOLDOWN_S
) -> AppendTable:
    """Append notices from the alert topic, throttled to one per user every ``quiet_s`` seconds."""
    notices = throttle_alerts(run.arriving_alerts(source), quiet_s)
    return run.append("notices", Flow(notices), target)


def watch_alert_volume(run: StreamRun, source: Topic, target: str) -> AppendTable:
    """Append hourly alert volume per label as each window closes."""
    volume = aggregate_hourly_alert_volume(run.arriving_alerts(source))
    return run.append("alert-volume", Flow(volume), target)
