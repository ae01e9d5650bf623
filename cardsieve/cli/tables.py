"""Commands that build and maintain stored tables and models."""

from __future__ import annotations

from datetime import date
from importlib import import_module

from pyspark.sql import SparkSession

from cardsieve import schema
from cardsieve.jobs import alert_tables, detector, history, ingestion, scoring
from cardsieve.rules import Thresholds
from cardsieve.sources.dataset import read_parquet
from cardsieve.sources.location_store import open_location_store
from cardsieve.sources.topics import open_topic


def query(
    spark: SparkSession, name: str, data_dir: str, target: str | None = None
) -> None:
    """Run a predefined query and either write its result or print its first rows."""
    module_name, _, function_name = name.partition(".")
    result = getattr(import_module(f"cardsieve.plans.{module_name}"), function_name)(
        spark, data_dir
    )
    if target is None:
        result.show(truncate=False)
    else:
        result.write.parquet(target)


def clean_history(
    spark: SparkSession, archive: str, target: str, quarantine: str
) -> None:
    """Deduplicate an archive's valid transactions and merge them into a history table."""
    history.clean_history(read_parquet(spark, archive), target, quarantine)


def quarantine_messages(spark: SparkSession, source: str, quarantine: str) -> None:
    """Quarantine invalid transaction messages with their rejection reason."""
    ingestion.quarantine_bad_messages(open_topic(spark, source).read(), quarantine)


def backfill(
    spark: SparkSession,
    archive: str,
    target: str,
    first_day: date,
    last_day: date,
    thresholds: Thresholds,
) -> None:
    """Recompute the stored alerts for a date range."""
    archive_df = read_parquet(spark, archive)
    table = alert_tables.open_alert_table(spark, target)
    alert_tables.backfill_alerts(archive_df, table, first_day, last_day, thresholds)


def load_timely_alerts(
    spark: SparkSession, archive: str, target: str, thresholds: Thresholds
) -> None:
    """Write alerts for on-time rows only, matching the streaming detector's output."""
    table = alert_tables.open_alert_table(spark, target)
    alert_tables.load_timely_alerts(read_parquet(spark, archive), table, thresholds)


def merge_late_rows(
    spark: SparkSession, archive: str, target: str, thresholds: Thresholds
) -> None:
    """Correct the stored alerts to account for rows that did not arrive on time."""
    table = alert_tables.open_alert_table(spark, target)
    alert_tables.merge_late_rows(read_parquet(spark, archive), table, thresholds)


def collapse_alerts(spark: SparkSession, source: str, target: str, ledger: str) -> None:
    """Merge the alert topic into a deduplicated alert table."""
    alert_tables.merge_deduplicated_alerts(
        open_topic(spark, source).read(), target, ledger
    )


def update_registry(
    spark: SparkSession, archive: str, target: str, start_from: str | None = None
) -> None:
    """Upsert new cards and limits into the stored card registry."""
    registry = history.open_card_registry(spark, target)
    if start_from and not registry.versions():
        registry.upsert(read_parquet(spark, start_from, schema.CARDS_SCHEMA))
    history.update_card_registry(registry, read_parquet(spark, archive))


def update_locations(
    spark: SparkSession,
    archive: str,
    target: str,
    quarantine: str,
    start_from: str | None = None,
) -> None:
    """Upsert each user's latest location into the location store."""
    store = open_location_store(spark, target)
    if start_from and not store.versions():
        store.upsert(read_parquet(spark, start_from, schema.SAVED_LOCATIONS_SCHEMA))
    history.update_location_store(store, read_parquet(spark, archive), quarantine)


def hand_over(
    spark: SparkSession, checkpoint: str, target: str, quarantine: str
) -> None:
    """Export the latest locations from a detector's checkpoint to the location store."""
    detector.export_checkpoint_locations(
        checkpoint, open_location_store(spark, target), quarantine
    )


def update_sketches(spark: SparkSession, archive: str, target: str) -> None:
    """Add an archive's over-limit cards to the stored daily sketches."""
    history.store_over_limit_sketches(read_parquet(spark, archive), target)


def train(
    spark: SparkSession, archive: str, users: str, verdicts: str, model: str
) -> None:
    """Train the fraud model on an archive and save it."""
    users_df = read_parquet(spark, users, schema.USERS_SCHEMA)
    signals = scoring.compute_history_signals(read_parquet(spark, archive), users_df)
    scoring.train_and_save(
        signals, read_parquet(spark, verdicts, schema.VERDICTS_SCHEMA), model
    )


COMMANDS = (
    query,
    clean_history,
    quarantine_messages,
    backfill,
    load_timely_alerts,
    merge_late_rows,
    collapse_alerts,
    update_registry,
    update_locations,
    hand_over,
    update_sketches,
    train,
)
