"""Reports for tuning rule thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardsieve.operators import tuning
from cardsieve.plans import shared_sql as sql
from cardsieve.plans.inputs import read_valid_transactions
from cardsieve.sources.dataset import read_table


def cascade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transactions remaining after each cascade stage, per day."""
    return tuning.compute_cascade_funnel(read_valid_transactions(spark, data_dir))


CASCADE_FUNNEL_SQL = f"""
WITH {sql.TXNS_CTE}, fast AS {sql.high_speed_txns("txns")}, frequent AS {sql.high_frequency_txns("fast")},
sent AS (SELECT txn_id, count(*) AS alerts FROM {sql.limit_breaches("frequent")} GROUP BY txn_id)
SELECT txns.ts::DATE AS txn_date, count(*) AS txns, count(fast.txn_id) AS after_travel,
       count(frequent.txn_id) AS after_frequency, count(sent.txn_id) AS after_limit,
       coalesce(sum(alerts), 0)::BIGINT AS alerts_sent
FROM txns
LEFT JOIN fast USING (txn_id) LEFT JOIN frequent USING (txn_id) LEFT JOIN sent USING (txn_id)
GROUP BY ALL
"""


def rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transaction count, user count and spend for each combination of rule flags."""
    return tuning.compute_rule_overlap(read_valid_transactions(spark, data_dir))


RULE_OVERLAP_SQL = f"""
WITH {sql.TXNS_CTE}
SELECT by_travel, by_frequency, by_limit, count(*) AS txns, count(DISTINCT user_id) AS user_count,
       sum(greatest(value, 0)) AS spent
FROM {sql.with_rule_flags("txns")} GROUP BY ALL
"""


def rule_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall of individual and combined rules against analyst reviews."""
    reviews_df = read_table(spark, data_dir, "txn_reviews")
    return tuning.compute_rule_precision_recall(
        read_valid_transactions(spark, data_dir), reviews_df
    )


RULE_PRECISION_RECALL_SQL = f"""
WITH {sql.TXNS_CTE},
outcomes AS (
    SELECT is_fraud, unnest(['travel', 'frequency', 'limit', 'any', 'cascade']) AS rule_name,
           unnest([by_travel, by_frequency, by_limit, flagged, by_cascade]) AS hit
    FROM (SELECT *, txn_id IN (SELECT txn_id FROM {sql.cascade("txns")}) AS by_cascade
          FROM {sql.with_rule_flags("txns")})
    LEFT JOIN txn_reviews USING (txn_id))
SELECT rule_name, count(*) FILTER (hit) AS flagged_txns, count(*) FILTER (hit AND is_fraud) AS hits,
       count(*) FILTER (hit AND NOT is_fraud) AS false_alarms,
       count(*) FILTER (NOT hit AND is_fraud) AS misses,
       hits / nullif(hits + false_alarms, 0) AS precision_rate,
       hits / nullif(hits + misses, 0) AS recall_rate
FROM outcomes GROUP BY rule_name
"""


def speed_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count travel alerts for 18 combinations of speed threshold and minimum leg distance."""
    return tuning.sweep_speed_thresholds(read_valid_transactions(spark, data_dir))


SPEED_THRESHOLD_SWEEP_SQL = f"""
WITH {sql.TXNS_CTE},
settings AS (
    SELECT max_kmh, unnest([0, 1, 50]) AS min_km
    FROM (SELECT unnest([150, 300, 600, 900, 1200, 2000]) AS max_kmh))
SELECT max_kmh, min_km, count(txn_id) AS flagged_txns, count(DISTINCT user_id) AS flagged_users
FROM settings LEFT JOIN {sql.legs("txns")} ON speed_kmh > max_kmh AND distance_km >= min_km
GROUP BY ALL
"""


def frequency_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count frequency alerts for 16 combinations of window duration and count threshold."""
    return tuning.sweep_frequency_thresholds(read_valid_transactions(spark, data_dir))


FREQUENCY_THRESHOLD_SWEEP_SQL = f"""
WITH {sql.TXNS_CTE},
settings AS (
    SELECT window_s, unnest([2, 3, 5, 10]) AS max_count
    FROM (SELECT unnest([30, 60, 120, 300]) AS window_s)),
windows AS (
    SELECT length_s, user_id, floor(epoch(ts) / length_s) AS number, count(*) AS size
    FROM (SELECT user_id, ts, unnest([30, 60, 120, 300]) AS length_s FROM txns) GROUP BY ALL)
SELECT window_s, max_count, count(size) AS flagged_windows,
       coalesce(sum(size), 0)::BIGINT AS flagged_txns, count(DISTINCT user_id) AS flagged_users
FROM settings LEFT JOIN windows ON length_s = window_s AND size > max_count
GROUP BY ALL
"""


def limit_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count limit alerts for 9 combinations of lookback duration and count threshold."""
    return tuning.sweep_limit_thresholds(read_valid_transactions(spark, data_dir))


LIMIT_THRESHOLD_SWEEP_SQL = f"""
WITH {sql.TXNS_CTE},
settings AS (
    SELECT lookback_s, unnest([2, 3, 5]) AS min_count
    FROM (SELECT unnest([30, 60, 120]) AS lookback_s)),
members AS (
    SELECT 30 AS length_s, * FROM {sql.limit_list_members("txns", 30)}
    UNION ALL SELECT 60, * FROM {sql.limit_list_members("txns", 60)}
    UNION ALL SELECT 120, * FROM {sql.limit_list_members("txns", 120)})
SELECT lookback_s, min_count, count(DISTINCT trigger_txn_id) AS fired_lists,
       count(txn_id) AS alerts_sent, count(DISTINCT txn_id) AS flagged_txns,
       count(DISTINCT card_id) AS flagged_cards
FROM settings LEFT JOIN members ON length_s = lookback_s AND list_length >= min_count
GROUP BY ALL
"""
