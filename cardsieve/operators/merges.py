"""Compute merge results for stored tables, labelling each row with its ``merge_action``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.columns import first_matching_reason, holds
from cardsieve.operators.locations import get_latest_per_key

INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"
KEPT = "kept"


def compute_registry_changes(cards: DataFrame, txns: DataFrame) -> DataFrame:
    """Return the card registry after upserting each card's latest transaction.

    The limit from the feed takes precedence. The owner is only filled in where the registry has
    none, because use by another user does not transfer ownership of a card.
    """
    updates = get_latest_per_key(txns, "card_id", "user_id", "card_limit").select(
        "card_id",
        F.col("user_id").alias("_seen_user"),
        F.col("card_limit").alias("_seen_limit"),
    )
    owner = F.coalesce("user_id", "_seen_user")
    limit = F.coalesce("_seen_limit", "card_limit")
    is_unchanged = owner.eqNullSafe(F.col("user_id")) & limit.eqNullSafe(
        F.col("card_limit")
    )
    action = first_matching_reason(
        (INSERTED, F.col("_listed").isNull()), (KEPT, is_unchanged)
    )
    return (
        cards.withColumn("_listed", F.lit(True))
        .join(updates, "card_id", "full")
        .select(
            "card_id",
            owner.alias("user_id"),
            limit.alias("card_limit"),
            action.otherwise(UPDATED).alias("merge_action"),
        )
    )


def compute_location_changes(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Return user locations after upserting ``updates``, ignoring any older than the stored row."""
    location = F.struct("latitude", "longitude", "ts")
    joined = stored.select("user_id", location.alias("old")).join(
        updates.select("user_id", location.alias("new")), "user_id", "full"
    )
    keep_stored = F.col("new").isNull() | holds(F.col("old.ts") > F.col("new.ts"))
    action = first_matching_reason(
        (INSERTED, F.col("old").isNull()), (KEPT, keep_stored)
    ).otherwise(UPDATED)
    return joined.withColumn(
        "place", F.when(keep_stored, F.col("old")).otherwise(F.col("new"))
    ).select("user_id", "place.*", action.alias("merge_action"))


def diff_rows(
    stored: DataFrame, desired: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Label rows as inserted, deleted or kept to turn ``stored`` into ``desired``.

    Assumes that ``key_cols`` determine a row's values, so updates are not detected.
    """
    values = F.struct(*desired.drop(*key_cols).columns)
    joined = stored.select(*key_cols, values.alias("old")).join(
        desired.select(*key_cols, values.alias("new")), list(key_cols), "full"
    )
    action = first_matching_reason(
        (INSERTED, F.col("old").isNull()), (DELETED, F.col("new").isNull())
    )
    return joined.withColumn("row", F.coalesce("new", "old")).select(
        *key_cols, "row.*", action.otherwise(KEPT).alias("merge_action")
    )
