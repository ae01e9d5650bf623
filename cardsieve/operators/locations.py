"""Location operators: latest user locations, distances, jitter and synthetic coordinates."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.draws import DEFAULT_SEED, uniform
from cardsieve.functions.geo import (
    Point,
    destination_point,
    distance_km,
    is_valid_position,
    point,
)

JITTER_RADIUS_M = 100.0
LOCATION_DECIMALS = 5


def get_latest_per_key(txns: DataFrame, key: str, *value_cols: str) -> DataFrame:
    """Return ``key``, ``ts``, ``txn_id`` and ``value_cols`` from the latest row for each key.

    Implemented as an aggregation, so it also runs on a stream in update mode.
    """
    latest_row = F.max(F.struct("ts", "txn_id", *value_cols)).alias("last")
    return txns.groupBy(key).agg(latest_row).select(key, "last.*")


def last_locations(txns: DataFrame) -> DataFrame:
    """Return the latest known location and its timestamp for each user."""
    latest = get_latest_per_key(txns, "user_id", "latitude", "longitude")
    return latest.select("user_id", "txn_id", "latitude", "longitude", "ts")


def with_distance_km(
    df: DataFrame, start: Point, end: Point, name: str = "distance_km"
) -> DataFrame:
    """Add the great-circle distance between two positions, or null if either is invalid."""
    return df.withColumn(
        name,
        F.when(
            is_valid_position(start) & is_valid_position(end), distance_km(start, end)
        ),
    )


def with_home_distance(
    df: DataFrame, users: DataFrame, name: str = "home_km"
) -> DataFrame:
    """Add the distance from the user's home, or null if the home location is missing or invalid."""
    homes = users.select("user_id", "home_latitude", "home_longitude")
    with_distance = with_distance_km(
        df.join(homes, "user_id", "left"), point("home_"), point(), name
    )
    return with_distance.select(*df.columns, name)


def with_jitter(
    df: DataFrame,
    key: str,
    centre: Point,
    prefix: str = "",
    radius_m: float = JITTER_RADIUS_M,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Set ``<prefix>latitude`` and ``<prefix>longitude`` to a random point near ``centre``.

    The point is sampled uniformly by area within ``radius_m`` and is deterministic for a given
    ``seed`` and ``key``.
    """
    if not radius_m >= 0:
        raise ValueError(f"radius_m must not be negative, not {radius_m}")
    offset_km = radius_m / 1000 * F.sqrt(uniform(seed, "jitter distance", key))
    jittered = destination_point(
        centre, offset_km, math.tau * uniform(seed, "jitter direction", key)
    )
    return df.withColumns(
        {prefix + axis: degrees for axis, degrees in jittered._asdict().items()}
    )


def with_synthetic_location(
    df: DataFrame, key: str, prefix: str = "", seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a deterministic synthetic location for each ``key``, uniform by area on the globe."""
    # Bands of equal height on a sphere have equal area, so sample sin(latitude) uniformly.
    latitude = F.degrees(F.asin(2 * uniform(seed, "latitude", key) - 1))
    longitude = 360 * uniform(seed, "longitude", key) - 180
    return df.withColumns(
        {
            f"{prefix}latitude": F.bround(latitude, LOCATION_DECIMALS),
            f"{prefix}longitude": F.bround(longitude, LOCATION_DECIMALS),
        }
    )
