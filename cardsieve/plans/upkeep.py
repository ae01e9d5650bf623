"""Table maintenance jobs: cleaning, upserts, backfills and deduplication."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardsieve.jobs import alert_tables, history
from cardsieve.plans import shared_sql as sql
from cardsieve.plans.inputs import archive
from cardsieve.session import new_work_dir
from cardsieve.sources.dataset import read_table
from cardsieve.sources.location_store import open_location_store


def clean_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the archive into history and quarantine tables and return each transaction's status."""
    work_dir = new_work_dir(spark, "clean-history")
    tables = history.clean_history(
        archive(spark, data_dir), f"{work_dir}/history", f"{work_dir}/invalid"
    )
    combined_df = tables.history.read().unionByName(tables.quarantine.read())
    return combined_df.select("txn_id", "row_status", "copies", "txn_date")


ROW_STATUSES_SQL = f"""
SELECT txn_id,
       CASE WHEN card_id IS NULL OR user_id IS NULL OR ts IS NULL
                 OR latitude + longitude + value + card_limit IS NULL THEN 'missing_field'
            WHEN NOT (isfinite(latitude) AND isfinite(longitude) AND isfinite(value)
                      AND isfinite(card_limit)) THEN 'not_finite'
            WHEN abs(latitude) > 90 OR abs(longitude) > 180 THEN 'bad_position'
            ELSE 'valid' END AS row_status,
       count(*) AS copies, ts::DATE AS txn_date
FROM {sql.ARCHIVE_SUBQUERY} GROUP BY ALL
"""


def card_registry_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert cards and limits from the feed into a stored copy of the card registry."""
    registry = history.open_card_registry(spark, new_work_dir(spark, "card-registry"))
    registry.upsert(read_table(spark, data_dir, "cards"))
    return history.update_card_registry(registry, archive(spark, data_dir))


MERGED_REGISTRY_SQL = f"""
WITH {sql.TXNS_CTE},
seen AS (
    SELECT * FROM txns
    QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY ts DESC, txn_id DESC) = 1)
SELECT coalesce(c.card_id, s.card_id) AS card_id, coalesce(c.user_id, s.user_id) AS user_id,
       coalesce(s.card_limit, c.card_limit) AS card_limit,
       CASE WHEN c.card_id IS NULL THEN 'inserted'
            WHEN s.card_id IS NULL OR (c.user_id IS NOT NULL AND c.card_limit = s.card_limit)
                 THEN 'kept'
            ELSE 'updated' END AS merge_action
FROM cards c FULL JOIN seen s ON s.card_id = c.card_id
"""


def location_store_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each user's latest location into a stored copy of the location store."""
    work_dir = new_work_dir(spark, "location-store")
    store = open_location_store(spark, f"{work_dir}/store")
    store.upsert(read_table(spark, data_dir, "saved_locations"))
    return history.update_location_store(
        store, archive(spark, data_dir), f"{work_dir}/unreadable"
    )


MERGED_LOCATIONS_SQL = f"""
WITH {sql.TXNS_CTE}, {sql.SAVED_LOCATIONS_CTE},
sightings AS (
    SELECT user_id, latitude, longitude, ts, txn_id FROM txns
    UNION ALL SELECT user_id, latitude, longitude, ts, NULL FROM saved)
SELECT user_id, latitude, longitude, ts,
       CASE WHEN txn_id IS NULL THEN 'kept'
            WHEN user_id IN (SELECT user_id FROM saved) THEN 'updated'
            ELSE 'inserted' END AS merge_action
FROM sightings
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, txn_id DESC NULLS LAST) = 1
"""


def backfill_alerts_job(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 3, 1),
    last_day: date = date(2024, 3, 3),
) -> DataFrame:
    """Recompute the stored alerts for an inclusive date range."""
    table = alert_tables.open_alert_table(spark, new_work_dir(spark, "backfill"))
    return alert_tables.backfill_alerts(
        archive(spark, data_dir), table, first_day, last_day
    )


BACKFILLED_ALERTS_SQL = f"""
WITH {sql.TXNS_CTE}
SELECT txn_id, anomaly, card_id, user_id, ts, ts::DATE AS txn_date FROM {sql.alerts("txns")}
WHERE txn_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-03'
"""


def merge_late_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store alerts for on-time transactions, then reconcile them with late-arriving data."""
    archive_df = archive(spark, data_dir)
    table = alert_tables.open_alert_table(spark, new_work_dir(spark, "late-rows"))
    alert_tables.load_timely_alerts(archive_df, table)
    changes_df = alert_tables.merge_late_rows(archive_df, table)
    return changes_df.select("txn_id", "anomaly", "user_id", "merge_action")


CORRECTED_ALERTS_SQL = f"""
WITH {sql.TXNS_CTE}, timely AS (SELECT * FROM txns WHERE {sql.IS_TIMELY})
SELECT txn_id, anomaly, user_id,
       CASE WHEN live.ts IS NULL THEN 'inserted' WHEN whole.ts IS NULL THEN 'deleted'
            ELSE 'kept' END AS merge_action
FROM {sql.alerts("timely")} live
FULL JOIN {sql.alerts("txns")} whole USING (txn_id, anomaly, user_id)
"""


def collapse_repeated_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the alert topic into a deduplicated table with an occurrence count per alert."""
    work_dir = new_work_dir(spark, "collapse")
    messages_df = read_table(spark, data_dir, "alert_messages")
    table = alert_tables.merge_deduplicated_alerts(
        messages_df, f"{work_dir}/alerts", f"{work_dir}/ledger"
    )
    return table.read().drop("txn_date")


DISTINCT_ALERTS_SQL = f"""
WITH {sql.RECEIVED_ALERTS_CTE}
SELECT first(msg_id ORDER BY arrived_at, msg_id) AS first_msg_id, {sql.PAYMENT_COLUMNS}, anomaly, ts,
       count(*) AS copies, min(arrived_at) AS first_arrived_at
FROM received GROUP BY ALL
"""
