"""Publish table rows as transaction messages."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.draws import DEFAULT_SEED
from cardsieve.operators.cleaning import (
    is_valid,
    filter_valid_rows,
    deduplicate_transactions,
)
from cardsieve.operators.enrichment import charges_to_payments, deduplicate_charges
from cardsieve.operators.locations import JITTER_RADIUS_M
from cardsieve.session import materialize_as_parquet
from cardsieve.sources.tables import AppendTable
from cardsieve.sources.topics import Topic
from cardsieve.sources.wire import encode_transactions

log = logging.getLogger(__name__)


def publish_charges(
    charges: DataFrame,
    cards: DataFrame,
    users: DataFrame,
    sink: Topic,
    quarantine: str,
    load: str,
    *,
    radius_m: float = JITTER_RADIUS_M,
    seed: int = DEFAULT_SEED,
) -> AppendTable:
    """Enrich charges with cardholder, limit and jittered home location, and publish them in order.

    ``charge_id`` is used as the message id. Returns the quarantine table, which holds the charges
    that failed enrichment along with the reason.
    """
    enriched = materialize_as_parquet(
        charges_to_payments(deduplicate_charges(charges), cards, users, radius_m, seed)
    )
    is_complete = F.col("reason").isNull()
    rejected = enriched.filter(~is_complete).select(*charges.columns, "reason")
    quarantine_table = AppendTable(charges.sparkSession, quarantine, rejected.schema)
    quarantine_table.append(rejected, load)
    sink.publish_in_order(
        encode_transactions(enriched.filter(is_complete), "charge_id"), load
    )
    return quarantine_table


def republish_transactions(archive: DataFrame, sink: Topic, load: str) -> int:
    """Publish deduplicated valid transactions in time order and return the invalid row count."""
    sink.publish_in_order(
        encode_transactions(deduplicate_transactions(filter_valid_rows(archive))), load
    )
    invalid_count = archive.filter(~is_valid()).count()
    log.info("left out %d invalid rows", invalid_count)
    return invalid_count
