"""Card queries: charge enrichment, limit history and usage, and card sharing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardsieve.operators import card_sharing, cards, enrichment
from cardsieve.plans import shared_sql as sql
from cardsieve.plans.inputs import read_valid_transactions
from cardsieve.sources.dataset import read_table


def _read_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.deduplicate_charges(read_table(spark, data_dir, "card_charges"))


def enrich_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each charge with its cardholder, card limit, home location and lookup status."""
    registry, users = (
        read_table(spark, data_dir, name) for name in ("cards", "card_users")
    )
    return enrichment.enrich_charges(_read_charges(spark, data_dir), registry, users)


ENRICH_CHARGES_SQL = f"""
WITH {sql.CHARGES_CTE}
SELECT charge_id, h.card_id, value, ts, c.user_id, card_limit, home_latitude, home_longitude,
       CASE WHEN c.card_id IS NULL THEN 'unknown_card'
            WHEN u.user_id IS NULL THEN 'unknown_user'
            WHEN card_limit IS NULL OR NOT isfinite(card_limit) THEN 'no_limit'
            WHEN abs(home_latitude) <= 90 AND abs(home_longitude) <= 180 THEN 'ok'
            ELSE 'no_home' END AS lookup_status
FROM charges h
LEFT JOIN cards c ON c.card_id = h.card_id
LEFT JOIN card_users u ON u.user_id = c.user_id
"""


def locate_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each charge with the cardholder's latest transaction location as of the charge."""
    registry = read_table(spark, data_dir, "cards")
    txns = read_valid_transactions(spark, data_dir)
    return enrichment.enrich_charges_with_location(
        _read_charges(spark, data_dir), registry, txns
    )


LOCATE_CHARGES_SQL = f"""
WITH {sql.TXNS_CTE}, {sql.CHARGES_CTE}
SELECT charge_id, c.user_id, txn_id, latitude, longitude, date_diff('second', t.ts, h.ts) AS age_s
FROM charges h
LEFT JOIN cards c ON c.card_id = h.card_id
LEFT JOIN txns t ON t.user_id = c.user_id AND t.ts <= h.ts
QUALIFY row_number() OVER (PARTITION BY charge_id ORDER BY t.ts DESC, txn_id DESC) = 1
"""


def card_limit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each card's limit history (SCD Type 2) from its transactions."""
    return cards.card_limit_history(read_valid_transactions(spark, data_dir))


CARD_LIMIT_HISTORY_SQL = f"""
WITH {sql.TXNS_CTE},
marked AS (
    SELECT *, card_limit IS DISTINCT FROM
              lag(card_limit) OVER (PARTITION BY card_id ORDER BY ts, txn_id) AS opens
    FROM txns),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY card_id ORDER BY ts, txn_id) AS period_no
    FROM marked)
SELECT card_id, period_no, min(card_limit) AS card_limit, min(ts) AS valid_from,
       lead(min(ts)) OVER (PARTITION BY card_id ORDER BY period_no) AS valid_to, count(*) AS txns,
       count(*) FILTER (value > card_limit) AS over_limit_txns
FROM numbered GROUP BY card_id, period_no
"""


def card_daily_limit_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily spend and limit usage for each card."""
    return cards.card_daily_limit_usage(read_valid_transactions(spark, data_dir))


CARD_DAILY_LIMIT_USAGE_SQL = f"""
WITH {sql.TXNS_CTE}
SELECT card_id, ts::DATE AS txn_date, count(*) AS txns, sum(greatest(value, 0)) AS spent,
       count(*) FILTER (value > card_limit) AS over_limit_txns,
       sum(greatest(value - card_limit, 0)) AS excess,
       max(value / card_limit) FILTER (card_limit > 0) AS max_limit_ratio
FROM txns GROUP BY ALL
"""

_USER_LINKS_CTE = """
uses AS (SELECT DISTINCT user_id, card_id FROM txns),
links AS (
    SELECT DISTINCT a.user_id AS from_user, b.user_id FROM uses a JOIN uses b USING (card_id))"""


def shared_card_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user to a connected component of the card-sharing graph."""
    return card_sharing.find_shared_card_groups(
        read_valid_transactions(spark, data_dir)
    )


SHARED_CARD_GROUPS_SQL = f"""
WITH RECURSIVE {sql.TXNS_CTE}, {_USER_LINKS_CTE},
reach AS (
    SELECT user_id AS start, user_id FROM uses
    UNION SELECT start, l.user_id FROM reach r JOIN links l ON l.from_user = r.user_id),
members AS (SELECT user_id, min(start) AS group_id FROM reach GROUP BY user_id),
sizes AS (
    SELECT group_id, count(DISTINCT user_id) AS group_users, count(DISTINCT card_id) AS group_cards
    FROM members JOIN uses USING (user_id) GROUP BY group_id)
SELECT user_id, group_id, group_users, group_cards FROM members JOIN sizes USING (group_id)
"""


def fraud_exposure_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute users' hop distance from confirmed fraud in the card-sharing graph."""
    reviews = read_table(spark, data_dir, "txn_reviews")
    return card_sharing.fraud_exposure_hops(
        read_valid_transactions(spark, data_dir), reviews
    )
