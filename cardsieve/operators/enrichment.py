"""Enrichment joins against the card registry, the user table and the payment history.

The registry grows with the business, so no join here uses a broadcast hint. Spark broadcasts a
side that it measures as small; otherwise it shuffles and splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.clock import epoch_seconds
from cardsieve.functions.columns import first_matching_reason, is_finite
from cardsieve.functions.draws import DEFAULT_SEED
from cardsieve.functions.geo import is_valid_position, point
from cardsieve.operators.as_of import as_of_join
from cardsieve.operators.locations import JITTER_RADIUS_M, with_jitter
from cardsieve.session import checkpoint_reliably


def deduplicate_charges(charges: DataFrame) -> DataFrame:
    """Deduplicate charges by ``charge_id``."""
    return charges.dropDuplicates(["charge_id"])


def enrich_charges(charges: DataFrame, cards: DataFrame, users: DataFrame) -> DataFrame:
    """Add each charge's user, card limit and home location; ``lookup_status`` reports missing data."""
    card_lookup = cards.select(
        "card_id", "user_id", "card_limit", F.lit(True).alias("_card")
    )
    home_lookup = users.select(
        "user_id", "home_latitude", "home_longitude", F.lit(True).alias("_user")
    )
    status = first_matching_reason(
        ("unknown_card", F.col("_card").isNull()),
        ("unknown_user", F.col("_user").isNull()),
        ("no_limit", ~is_finite("card_limit")),
        ("no_home", ~is_valid_position(point("home_"))),
    ).otherwise("ok")
    return (
        charges.join(card_lookup, "card_id", "left")
        .join(home_lookup, "user_id", "left")
        .select(
            *charges.columns,
            "user_id",
            "card_limit",
            "home_latitude",
            "home_longitude",
            status.alias("lookup_status"),
        )
    )


def charges_to_payments(
    charges: DataFrame,
    cards: DataFrame,
    users: DataFrame,
    radius_m: float = JITTER_RADIUS_M,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Convert raw charges to payments, with locations jittered around the cardholder's home.

    ``reason`` explains why a charge cannot be converted, and is null for valid charges.
    """
    reason = F.coalesce(
        first_matching_reason(
            ("bad_value", ~is_finite("value")), ("no_time", F.col("ts").isNull())
        ),
        F.nullif("lookup_status", F.lit("ok")),
    )
    enriched = enrich_charges(charges, cards, users).withColumn("reason", reason)
    return with_jitter(
        enriched, "charge_id", point("home_"), radius_m=radius_m, seed=seed
    )


def enrich_charges_with_location(
    charges: DataFrame, cards: DataFrame, txns: DataFrame
) -> DataFrame:
    """Return the location and age of the cardholder's latest payment as of each charge."""
    charges_with_user = charges.join(
        cards.select("card_id", "user_id"), "card_id", "left"
    )
    charges_with_location = as_of_join(
        checkpoint_reliably(charges_with_user.select("charge_id", "user_id", "ts")),
        txns.select("user_id", "ts", "txn_id", "latitude", "longitude"),
        key="user_id",
        row_id="charge_id",
        name="seen",
    )
    age_s = (epoch_seconds("ts") - epoch_seconds("seen.ts")).alias("age_s")
    return charges_with_location.select(
        "charge_id", "user_id", "seen.txn_id", "seen.latitude", "seen.longitude", age_s
    )


def find_registry_mismatches(payments: DataFrame, cards: DataFrame) -> DataFrame:
    """Return payments whose card is unregistered, or whose user or limit differs from the registry.

    A null in the registry means "unknown" and is not a mismatch.
    """
    registry = cards.select(
        "card_id",
        F.col("user_id").alias("listed_user_id"),
        F.col("card_limit").alias("listed_limit"),
        F.lit(True).alias("_listed"),
    )
    mismatch_reason = first_matching_reason(
        ("unknown_card", F.col("_listed").isNull()),
        ("other_user", F.col("user_id") != F.col("listed_user_id")),
        ("other_limit", F.col("card_limit") != F.col("listed_limit")),
    )
    return (
        payments.join(registry, "card_id", "left")
        .select(
            "txn_id",
            "card_id",
            "user_id",
            "card_limit",
            "listed_user_id",
            "listed_limit",
            mismatch_reason.alias("problem"),
        )
        .filter(F.col("problem").isNotNull())
    )
