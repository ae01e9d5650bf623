"""Tables derived from the payment archive: clean history, registry, locations and sketches."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.functions.clock import utc_date
from cardsieve.operators.cleaning import audit_transactions, filter_valid_rows
from cardsieve.operators.locations import last_locations
from cardsieve.operators.merges import (
    KEPT,
    compute_location_changes,
    compute_registry_changes,
)
from cardsieve.operators.sketches import build_over_limit_card_sketches
from cardsieve.schema import CARDS_SCHEMA
from cardsieve.session import checkpoint_reliably, materialize_as_parquet
from cardsieve.sources.location_store import load_locations, pack_locations
from cardsieve.sources.tables import DailyTable, KeyedTable


class CleanHistory(NamedTuple):
    """Output tables holding each archived ``txn_id`` with its ``copies`` and ``row_status``."""

    history: DailyTable
    quarantine: KeyedTable


def clean_history(archive: DataFrame, target: str, quarantine: str) -> CleanHistory:
    """Merge deduplicated valid transactions into a daily table and quarantine the rest."""
    spark = archive.sparkSession
    audited = materialize_as_parquet(
        audit_transactions(archive).withColumn("txn_date", utc_date("ts"))
    )
    tables = CleanHistory(
        DailyTable(spark, target, audited.schema),
        KeyedTable(spark, quarantine, audited.schema, "txn_id"),
    )
    is_valid = F.col("row_status") == "valid"
    tables.history.merge(audited.filter(is_valid), key=["txn_id"])
    tables.quarantine.merge(audited.filter(~is_valid))
    return tables


def open_card_registry(spark: SparkSession, path: str) -> KeyedTable:
    """Open the registry table of ``card_id``, ``user_id`` and ``card_limit``."""
    return KeyedTable(spark, path, CARDS_SCHEMA, "card_id")


def update_card_registry(registry: KeyedTable, archive: DataFrame) -> DataFrame:
    """Upsert new cards and limits from the archive. Return every card with its merge action."""
    changes = checkpoint_reliably(
        compute_registry_changes(registry.read(), filter_valid_rows(archive))
    )
    upserts = changes.filter(F.col("merge_action") != KEPT)
    if not upserts.isEmpty():
        registry.upsert(upserts)
    return changes


def upsert_locations(
    store: KeyedTable, updates: DataFrame, quarantine: str
) -> DataFrame:
    """Upsert one location per user unless the stored entry is newer.

    Unreadable entries are treated as missing and copied to the ``quarantine`` table.
    Returns every user with their merge action.
    """
    changes = checkpoint_reliably(
        compute_location_changes(load_locations(store.read(), quarantine), updates)
    )
    store.merge(pack_locations(changes.filter(F.col("merge_action") != KEPT)))
    return changes


def update_location_store(
    store: KeyedTable, archive: DataFrame, quarantine: str
) -> DataFrame:
    """Merge each user's latest location in the archive into the store."""
    return upsert_locations(
        store, last_locations(filter_valid_rows(archive)), quarantine
    )


def store_over_limit_sketches(archive: DataFrame, target: str) -> DailyTable:
    """Merge the archive's over-limit cards into the stored daily HyperLogLog sketches.

    Sketches are unioned rather than overwritten, so the archive can be an incremental load.
    """
    sketches = build_over_limit_card_sketches(filter_valid_rows(archive))
    table = DailyTable(archive.sparkSession, target, sketches.schema)
    if table.versions():
        sketches = checkpoint_reliably(sketches)
        combined = sketches.unionByName(table.read(table.days_of(sketches)))
        sketches = combined.groupBy("txn_date").agg(
            F.hll_union_agg("cards").alias("cards")
        )
    table.replace_days(sketches)
    return table
