"""Feed diagnostics: data quality, late and out-of-order events, and their effect on alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardsieve.operators import feed_quality, lateness
from cardsieve.plans import shared_sql as sql
from cardsieve.plans.inputs import archive, read_valid_transactions
from cardsieve.session import materialize_as_parquet
from cardsieve.sources.dataset import read_table
from cardsieve.sources.wire import accepted_transactions, decode_transactions


def feed_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed's data quality issues by arrival date."""
    cards, users = (
        read_table(spark, data_dir, name) for name in ("cards", "card_users")
    )
    return feed_quality.compute_daily_feed_quality(
        archive(spark, data_dir), cards, users
    )


FEED_QUALITY_DAILY_SQL = f"""
WITH once AS (SELECT *, count(*) AS copies FROM {sql.ARCHIVE_SUBQUERY} GROUP BY ALL),
judged AS (
    SELECT *, {sql.IS_VALID} AS ok,
           row_number() OVER (PARTITION BY {sql.PAYMENT_COLUMNS}, ts
                              ORDER BY arrived_at, txn_id) AS sending,
           card_id IN (SELECT card_id FROM cards) AS known_card,
           user_id IN (SELECT user_id FROM card_users) AS known_user
    FROM once)
SELECT arrived_at::DATE AS arrival_date, sum(copies)::BIGINT AS raw_rows, count(*) AS txns,
       count(*) FILTER (NOT ok) AS invalid_txns,
       count(*) FILTER (ok AND sending > 1) AS resent_txns,
       count(*) FILTER (ok AND arrived_at >= ts + INTERVAL 60 SECOND) AS late_txns,
       count(*) FILTER (ok AND arrived_at < ts) AS early_txns,
       count(*) FILTER (ok AND NOT known_card) AS unknown_card_txns,
       count(*) FILTER (ok AND NOT known_user) AS unknown_user_txns
FROM judged GROUP BY ALL
"""

_HIGH_WATERMARKS_CTE = """marked AS (
    SELECT *, max(ts) FILTER (ts <= arrived_at) OVER (
        ORDER BY arrived_at, txn_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_mark
    FROM txns)"""


def late_rows_behind_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions that would be late with a one-minute watermark delay."""
    return lateness.late_rows(read_valid_transactions(spark, data_dir))


LATE_ROWS_BEHIND_WATERMARK_SQL = f"""
WITH {sql.TXNS_CTE}, {_HIGH_WATERMARKS_CTE}
SELECT txn_id, user_id, ts, high_mark - INTERVAL 60 SECOND AS watermark_ts,
       date_diff('second', ts, watermark_ts) AS behind_s,
       date_trunc('minute', ts) + INTERVAL 1 MINUTE <= watermark_ts AS window_closed
FROM marked WHERE ts < watermark_ts
"""


def watermark_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transactions that each of seven watermark delays would drop."""
    return lateness.sweep_watermark_delays(read_valid_transactions(spark, data_dir))


WATERMARK_DELAY_SWEEP_SQL = f"""
WITH {sql.TXNS_CTE}, {_HIGH_WATERMARKS_CTE}
SELECT delay_s, count(txn_id) AS late_txns, count(DISTINCT user_id) AS late_users,
       count(txn_id) / (SELECT nullif(count(*), 0) FROM txns) AS late_share
FROM (SELECT unnest([0, 10, 30, 60, 300, 3600, 86400]) AS delay_s)
LEFT JOIN marked ON date_diff('second', ts, high_mark) > delay_s
GROUP BY delay_s
"""


def travel_in_arrival_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare travel alerts computed in event-time order and in arrival order."""
    return lateness.compare_travel_by_ordering(read_valid_transactions(spark, data_dir))


TRAVEL_IN_ARRIVAL_ORDER_SQL = f"""
WITH {sql.TXNS_CTE}
SELECT txn_id, user_id, e.ts IS NOT NULL AS by_event_order, a.ts IS NOT NULL AS by_arrival_order
FROM {sql.high_speed_txns("txns")} e
FULL JOIN {sql.high_speed_txns("txns", "arrived_at, txn_id")} a USING (txn_id, user_id)
"""


def frequency_by_arrival_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare frequency alerts from event-time windows and arrival-time windows."""
    return lateness.compare_frequency_by_time_basis(
        read_valid_transactions(spark, data_dir)
    )


FREQUENCY_BY_ARRIVAL_CLOCK_SQL = f"""
WITH {sql.TXNS_CTE},
counted AS (
    SELECT txn_id, user_id,
           count(*) OVER (PARTITION BY user_id, date_trunc('minute', ts)) AS event_minute_txns,
           count(*) OVER (PARTITION BY user_id, date_trunc('minute', arrived_at))
               AS arrival_minute_txns
    FROM txns)
SELECT *, CASE WHEN arrival_minute_txns <= 3 THEN 'event' WHEN event_minute_txns <= 3 THEN 'arrival'
               ELSE 'both' END AS flagged_by
FROM counted WHERE greatest(event_minute_txns, arrival_minute_txns) > 3
"""


def cascade_in_arrival_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cascade alerts computed in arrival order and in the detector's event-time order."""
    decoded = decode_transactions(read_table(spark, data_dir, "txn_messages"))
    comparison = lateness.compare_cascade_by_ordering(
        materialize_as_parquet(accepted_transactions(decoded))
    )
    return comparison.withColumnRenamed("txn_id", "msg_id")


CASCADE_IN_ARRIVAL_ORDER_SQL = f"""
WITH txns AS (
    SELECT msg_id AS txn_id, {sql.PAYMENT_COLUMNS}, ts, arrived_at FROM {sql.decode_messages("txn_messages")}
    WHERE reason IS NULL),
passed AS {sql.high_frequency_txns(sql.high_speed_txns("txns", "arrived_at, txn_id"), "arrived_at")},
sent AS (
    SELECT m.txn_id, m.card_id, m.user_id, m.ts, false AS reordered
    FROM passed t JOIN passed m USING (card_id)
    WHERE (m.arrived_at, m.txn_id) <= (t.arrived_at, t.txn_id)
      AND m.arrived_at >= date_trunc('minute', t.arrived_at) - INTERVAL 60 SECOND
      AND m.ts > t.ts - INTERVAL 60 SECOND AND m.value > t.card_limit
    QUALIFY count(*) OVER (PARTITION BY t.txn_id) >= 3
    UNION ALL SELECT txn_id, card_id, user_id, ts, true FROM {sql.cascade("txns")})
SELECT txn_id AS msg_id, card_id, user_id, ts,
       count(*) FILTER (NOT reordered) AS arrival_order_alerts,
       count(*) FILTER (reordered) AS event_order_alerts,
       CASE WHEN bool_and(reordered) THEN 'event' WHEN bool_or(reordered) THEN 'both'
            ELSE 'arrival' END AS flagged_by
FROM sent GROUP BY txn_id, card_id, user_id, ts
"""
