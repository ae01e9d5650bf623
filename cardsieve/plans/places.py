"""Location plans: user locations, home locations and the geographic distribution of alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardsieve.functions.geo import point
from cardsieve.operators import homes, locations, maps
from cardsieve.operators.cleaning import deduplicate_transactions
from cardsieve.plans import shared_sql as sql
from cardsieve.plans.inputs import read_valid_transactions
from cardsieve.sources.dataset import read_table


def last_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location and timestamp of each user's latest transaction."""
    return locations.last_locations(read_valid_transactions(spark, data_dir))


LAST_LOCATIONS_SQL = f"""
WITH {sql.TXNS_CTE}
SELECT user_id, txn_id, latitude, longitude, ts FROM txns
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, txn_id DESC) = 1
"""


def distance_from_home(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's distance from the user's home, or null if the home is unknown."""
    users_df = read_table(spark, data_dir, "card_users")
    txns_df = deduplicate_transactions(read_valid_transactions(spark, data_dir))
    distances_df = locations.with_home_distance(txns_df, users_df, "distance_km")
    return distances_df.select("txn_id", "user_id", "distance_km")


DISTANCE_FROM_HOME_SQL = f"""
WITH {sql.TXNS_CTE},
homes AS (SELECT * FROM card_users WHERE abs(home_latitude) <= 90 AND abs(home_longitude) <= 180)
SELECT txn_id, user_id, {sql.distance_km("home_", "")} AS distance_km
FROM txns LEFT JOIN homes USING (user_id)
"""


def jitter_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's original and jittered coordinates, at most 100 m apart."""
    txns_df = deduplicate_transactions(read_valid_transactions(spark, data_dir))
    jittered_df = locations.with_jitter(txns_df, "txn_id", point(), "new_")
    return jittered_df.select("txn_id", *point(), *point("new_"))


def assign_user_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user a deterministic synthetic home location to replace the real one."""
    users_df = read_table(spark, data_dir, "card_users").select("user_id")
    return locations.with_synthetic_location(users_df, "user_id")


def estimate_home_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each user's home as the geometric median of their transaction locations."""
    return homes.estimate_home_locations(read_valid_transactions(spark, data_dir))


def travel_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate impossible travel by origin and destination to show where cloned cards are used."""
    return maps.aggregate_travel_corridors(read_valid_transactions(spark, data_dir))


TRAVEL_CORRIDORS_SQL = f"""
WITH {sql.TXNS_CTE}
SELECT floor(prev_latitude)::INT AS from_lat, floor(prev_longitude)::INT AS from_lon,
       floor(latitude)::INT AS to_lat, floor(longitude)::INT AS to_lon,
       count(*) AS legs, count(DISTINCT user_id) AS user_count, max(speed_kmh) AS max_speed_kmh
FROM {sql.high_speed_txns("txns")} GROUP BY ALL
"""


def alert_grid_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions and per-rule alerts in each one-degree grid cell."""
    return maps.build_alert_grid_map(read_valid_transactions(spark, data_dir))


ALERT_GRID_MAP_SQL = f"""
WITH {sql.TXNS_CTE}
SELECT floor(latitude)::INT AS cell_lat, floor(longitude)::INT AS cell_lon, count(*) AS txns,
       count(*) FILTER (by_travel) AS travel_txns, count(*) FILTER (by_frequency) AS frequency_txns,
       count(*) FILTER (by_limit) AS limit_txns, avg(flagged::INT) AS flagged_share
FROM {sql.with_rule_flags("txns")} GROUP BY ALL
"""


def travel_alert_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent 0.1-degree grid cells that each have at least three travel alerts."""
    return maps.find_travel_alert_hotspots(read_valid_transactions(spark, data_dir))


TRAVEL_ALERT_HOTSPOTS_SQL = f"""
WITH RECURSIVE {sql.TXNS_CTE},
dense AS (
    SELECT floor(latitude * 10)::INT AS cell_lat,
           (floor(longitude * 10)::INT + 1800) % 3600 - 1800 AS cell_lon, count(*) AS alerts
    FROM {sql.high_speed_txns("txns")} GROUP BY ALL HAVING count(*) >= 3),
reach AS (
    SELECT cell_lat AS spot_lat, cell_lon AS spot_lon, cell_lat, cell_lon, alerts FROM dense
    UNION
    SELECT spot_lat, spot_lon, d.cell_lat, d.cell_lon, d.alerts FROM reach r JOIN dense d
      ON abs(d.cell_lat - r.cell_lat) <= 1 AND abs(d.cell_lon - r.cell_lon) IN (0, 1, 3599)),
named AS (
    SELECT * FROM reach
    QUALIFY row_number() OVER (PARTITION BY cell_lat, cell_lon ORDER BY spot_lat, spot_lon) = 1)
SELECT cell_lat, cell_lon, alerts, spot_lat, spot_lon,
       count(*) OVER spot AS spot_cells, (sum(alerts) OVER spot)::BIGINT AS spot_alerts
FROM named WINDOW spot AS (PARTITION BY spot_lat, spot_lon)
"""
