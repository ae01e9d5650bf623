"""Geometry on a spherical Earth. Positions are in degrees."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardsieve.functions.columns import holds

EARTH_RADIUS_KM = 6371.0
HALF_CIRCUMFERENCE_KM = math.pi * EARTH_RADIUS_KM


class Point(NamedTuple):
    """A position represented by latitude and longitude columns."""

    latitude: Column
    longitude: Column


def point(prefix: str = "") -> Point:
    """Build a Point from the ``<prefix>latitude`` and ``<prefix>longitude`` columns."""
    return Point(F.col(f"{prefix}latitude"), F.col(f"{prefix}longitude"))


def is_valid_position(position: Point) -> Column:
    """Check that both coordinates are numbers within range. Never returns null."""
    return holds((F.abs(position.latitude) <= 90) & (F.abs(position.longitude) <= 180))


def _haversine(degrees: Column) -> Column:
    return F.pow(F.sin(F.radians(degrees) / 2), 2)


def distance_km(start: Point, end: Point) -> Column:
    """Return the great-circle distance, or null if any coordinate is null."""
    cos_product = F.cos(F.radians(start.latitude)) * F.cos(F.radians(end.latitude))
    dlat = end.latitude - start.latitude
    dlon = end.longitude - start.longitude
    # Floating-point error can push the sum above 1 for antipodal points.
    half_chord = F.sqrt(
        F.least(_haversine(dlat) + cos_product * _haversine(dlon), F.lit(1.0))
    )
    return F.when((dlat + dlon).isNotNull(), 2 * EARTH_RADIUS_KM * F.asin(half_chord))


def speed_kmh(km: Column, gap_s: Column) -> Column:
    """Return the speed in km/h, clamping ``gap_s`` to at least 1 s (the timestamp resolution)."""
    return km * 3600 / F.greatest(gap_s, F.lit(1))


def destination_point(start: Point, km: Column, bearing: Column) -> Point:
    """Return the point ``km`` along a great circle, handling pole and antimeridian crossings."""
    latitude = F.radians(start.latitude)
    arc = km / EARTH_RADIUS_KM
    north = F.sin(arc) * F.cos(bearing)
    east = F.sin(arc) * F.sin(bearing)
    rotated = from_vector(
        F.cos(arc) * F.cos(latitude) - north * F.sin(latitude),
        east,
        F.cos(arc) * F.sin(latitude) + north * F.cos(latitude),
    )
    return Point(
        rotated.latitude,
        F.pmod(start.longitude + rotated.longitude + 180, F.lit(360)) - 180,
    )


def to_vector(position: Point) -> tuple[Column, Column, Column]:
    """Return the unit vector from the Earth's centre to ``position``."""
    latitude = F.radians(position.latitude)
    longitude = F.radians(position.longitude)
    return (
        F.cos(latitude) * F.cos(longitude),
        F.cos(latitude) * F.sin(longitude),
        F.sin(latitude),
    )


def from_vector(x: Column, y: Column, z: Column) -> Point:
    """Convert a Cartesian vector of any magnitude to latitude and longitude."""
    return Point(F.degrees(F.atan2(z, F.sqrt(x * x + y * y))), F.degrees(F.atan2(y, x)))
