"""Geospatial grid aggregations of transactions and alerts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.operators.detection import flag_counts, is_flagged, with_rule_flags
from cardsieve.operators.graph import with_component
from cardsieve.operators.travel import find_high_speed_legs
from cardsieve.rules import DEFAULT_THRESHOLDS, Thresholds
from cardsieve.session import checkpoint_reliably

# (lat, lon) offsets to four of a cell's eight neighbours; symmetry covers the other four.
_FORWARD_NEIGHBOURS = ((0, 1), (1, -1), (1, 0), (1, 1))


def _grid_cell_index(coordinate_col: str, cells_per_degree: int = 1) -> Column:
    return F.floor(F.col(coordinate_col) * cells_per_degree).cast("int")


def build_alert_grid_map(
    txns: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute the transaction count, alerts per rule and flagged share for each one-degree cell."""
    return (
        with_rule_flags(txns, thresholds)
        .groupBy(
            _grid_cell_index("latitude").alias("cell_lat"),
            _grid_cell_index("longitude").alias("cell_lon"),
        )
        .agg(
            F.count("*").alias("txns"),
            *flag_counts(),
            F.avg(is_flagged().cast("int")).alias("flagged_share"),
        )
    )


def aggregate_travel_corridors(
    txns: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Aggregate impossible-travel legs by their one-degree origin and destination cells."""
    return (
        find_high_speed_legs(txns, thresholds)
        .groupBy(
            _grid_cell_index("prev_latitude").alias("from_lat"),
            _grid_cell_index("prev_longitude").alias("from_lon"),
            _grid_cell_index("latitude").alias("to_lat"),
            _grid_cell_index("longitude").alias("to_lon"),
        )
        .agg(
            F.count("*").alias("legs"),
            F.count_distinct("user_id").alias("user_count"),
            F.max("speed_kmh").alias("max_speed_kmh"),
        )
    )


def find_hotspots(
    alerts: DataFrame, cells_per_degree: int = 10, min_alerts: int = 3
) -> DataFrame:
    """Cluster adjacent grid cells that each have at least ``min_alerts`` alerts into hotspots.

    Diagonal cells count as adjacent, and longitude wraps at the antimeridian. A hotspot is
    identified by its lowest cell ID. The number of cells is bounded by the grid, not by the data.
    """
    half_grid_width = 180 * cells_per_degree
    grid_width = F.lit(2 * half_grid_width)

    def encode_cell_id(lat_index: Column, lon_index: Column) -> Column:
        """Encode grid indices as a row-major cell ID, which preserves their sort order."""
        return lat_index.cast("bigint") * grid_width + F.pmod(
            lon_index + half_grid_width, grid_width
        )

    def decode_cell_id(id_col: str, prefix: str) -> dict[str, Column]:
        return {
            f"{prefix}_lat": F.floor(F.col(id_col) / grid_width).cast("int"),
            f"{prefix}_lon": (F.pmod(id_col, grid_width) - half_grid_width).cast("int"),
        }

    cell_id = encode_cell_id(
        _grid_cell_index("latitude", cells_per_degree),
        _grid_cell_index("longitude", cells_per_degree),
    )
    dense_cells = checkpoint_reliably(
        alerts.groupBy(cell_id.alias("cell"))
        .agg(F.count("*").alias("alerts"))
        .filter(F.col("alerts") >= min_alerts)
        .withColumns(decode_cell_id("cell", "cell"))
    )
    neighbour_ids = (
        encode_cell_id(F.col("cell_lat") + lat_offset, F.col("cell_lon") + lon_offset)
        for lat_offset, lon_offset in _FORWARD_NEIGHBOURS
    )
    edges = dense_cells.select(
        "cell", F.explode(F.array(*neighbour_ids)).alias("neighbour")
    ).join(
        dense_cells.select(F.col("cell").alias("neighbour")), "neighbour", "left_semi"
    )
    clustered_cells = with_component(dense_cells, "cell", edges, "spot")
    hotspot_totals = clustered_cells.groupBy("spot").agg(
        F.count("*").alias("spot_cells"), F.sum("alerts").alias("spot_alerts")
    )
    return (
        clustered_cells.join(hotspot_totals, "spot")
        .withColumns(decode_cell_id("spot", "spot"))
        .select(
            "cell_lat",
            "cell_lon",
            "alerts",
            "spot_lat",
            "spot_lon",
            "spot_cells",
            "spot_alerts",
        )
    )


def find_travel_alert_hotspots(
    txns: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Find hotspots of impossible-travel alerts."""
    return find_hotspots(find_high_speed_legs(txns, thresholds))
