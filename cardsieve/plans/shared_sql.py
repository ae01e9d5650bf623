"""Shared DuckDB SQL fragments used to build the ``..._SQL`` statements."""

from __future__ import annotations

PAYMENT_COLUMNS = "card_id, user_id, latitude, longitude, value, card_limit"

IS_VALID = """coalesce(
    card_id IS NOT NULL AND user_id IS NOT NULL AND ts IS NOT NULL
    AND abs(latitude) <= 90 AND abs(longitude) <= 180
    AND isfinite(value) AND isfinite(card_limit), false)"""

IS_TIMELY = "arrived_at >= ts AND arrived_at < ts + INTERVAL 60 SECOND"


def to_utc(ts_expr: str) -> str:
    """Build SQL that converts a stored timestamp to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({ts_expr}))"


def parse_strict_timestamp(text_expr: str) -> str:
    """Build SQL that parses ``text_expr`` strictly as yyyy-MM-dd HH:mm:ss, or returns null."""
    ts_expr = f"try_strptime({text_expr}, '%Y-%m-%d %H:%M:%S')"
    return f"CASE WHEN strftime({ts_expr}, '%Y-%m-%d %H:%M:%S') = {text_expr} THEN {ts_expr} END"


def distance_km(start: str, end: str) -> str:
    """Build SQL for the haversine distance between two points, given their column prefixes."""
    haversine = f"""(pow(sin(radians({end}latitude - {start}latitude) / 2), 2)
        + cos(radians({start}latitude)) * cos(radians({end}latitude))
        * pow(sin(radians({end}longitude - {start}longitude) / 2), 2))"""
    return f"(2 * 6371 * atan2(sqrt({haversine}), sqrt(greatest(1 - {haversine}, 0))))"


def speed_kmh(start: str, end: str) -> str:
    """Build SQL for the speed between two timestamped points, given their column prefixes."""
    return f"({distance_km(start, end)} * 3600 / greatest(date_diff('second', {start}ts, {end}ts), 1))"


def legs(table: str, order_by: str = "ts, txn_id") -> str:
    """Build a subquery pairing each user's consecutive rows, with distance, time gap and speed."""
    return f"""(
    SELECT *, {distance_km("prev_", "")} AS distance_km, date_diff('second', prev_ts, ts) AS gap_s,
           {speed_kmh("prev_", "")} AS speed_kmh
    FROM (SELECT *, lag(txn_id) OVER w AS prev_txn_id, lag(ts) OVER w AS prev_ts,
                 lag(latitude) OVER w AS prev_latitude, lag(longitude) OVER w AS prev_longitude
          FROM {table} WINDOW w AS (PARTITION BY user_id ORDER BY {order_by}))
    WHERE prev_txn_id IS NOT NULL)"""


def high_speed_txns(table: str, order_by: str = "ts, txn_id") -> str:
    """Build a subquery selecting the rows flagged by the travel rule."""
    return (
        f"(SELECT * FROM {legs(table, order_by)} WHERE gap_s >= 0 AND speed_kmh > 900)"
    )


def high_frequency_txns(table: str, time_col: str = "ts") -> str:
    """Build a subquery selecting the rows flagged by the frequency rule."""
    return f"""(
    SELECT * FROM {table}
    QUALIFY count(*) OVER (PARTITION BY user_id, date_trunc('minute', {time_col})) > 3)"""


def limit_list_members(table: str, lookback_s: int = 60) -> str:
    """Build a self-join of each trigger to its card's trailing over-limit rows, with their count."""
    return f"""(
    SELECT t.txn_id AS trigger_txn_id, count(*) OVER (PARTITION BY t.txn_id) AS list_length, m.*
    FROM {table} t JOIN {table} m
      ON m.card_id = t.card_id AND m.ts <= t.ts AND m.ts > t.ts - INTERVAL {lookback_s} SECOND
    WHERE (m.ts < t.ts OR m.txn_id <= t.txn_id) AND m.value > t.card_limit)"""


def limit_breaches(table: str) -> str:
    """Build a subquery selecting the (trigger, transaction) pairs flagged by the limit rule."""
    return f"(SELECT * FROM {limit_list_members(table)} WHERE list_length >= 3)"


def cascade(table: str) -> str:
    """Build a subquery that chains the three rules and returns (trigger, transaction) pairs."""
    return f"""(
    WITH survivors AS {high_frequency_txns(high_speed_txns(table))}
    SELECT *, 'Limit breach detected' AS anomaly FROM {limit_breaches("survivors")})"""


def with_rule_flags(table: str) -> str:
    """Build a subquery that adds the three rules' flag columns to every row."""
    return f"""(
    SELECT *, by_travel OR by_frequency OR by_limit AS flagged FROM (
        SELECT *, txn_id IN (SELECT txn_id FROM {high_speed_txns(table)}) AS by_travel,
               txn_id IN (SELECT txn_id FROM {high_frequency_txns(table)}) AS by_frequency,
               txn_id IN (SELECT txn_id FROM {limit_breaches(table)}) AS by_limit
        FROM {table}))"""


def alerts(table: str) -> str:
    """Build a subquery with one row per flagged transaction and rule, including the rule's label."""
    return f"""(
    WITH judged AS {with_rule_flags(table)}
    SELECT *, 'High speed detected' AS anomaly FROM judged WHERE by_travel
    UNION ALL SELECT *, 'High frequency of transactions' FROM judged WHERE by_frequency
    UNION ALL SELECT *, 'Limit breach detected' FROM judged WHERE by_limit)"""


def _extract_json_field(name: str, sql_type: str, *json_types: str) -> str:
    allowed_types = ", ".join(f"'{json_type}'" for json_type in json_types)
    return f"""CASE WHEN json_type(doc, '$.{name}') IN ({allowed_types})
        THEN try_cast(json_extract_string(doc, '$.{name}') AS {sql_type}) END"""


def decode_messages(topic: str) -> str:
    """Build a subquery that parses a topic's messages, with a rejection reason for invalid ones."""
    integer_types = ("BIGINT", "BIGINT", "UBIGINT")
    numeric_types = ("DOUBLE", "BIGINT", "UBIGINT", "DOUBLE")
    return f"""(
    SELECT *, CASE
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
        WHEN NOT coalesce(card_id IS NOT NULL AND user_id IS NOT NULL AND isfinite(latitude)
            AND isfinite(longitude) AND isfinite(value) AND isfinite(card_limit), false)
            THEN 'bad_number'
        WHEN ts IS NULL THEN 'bad_time'
        WHEN abs(latitude) > 90 OR abs(longitude) > 180 THEN 'bad_position' END AS reason
    FROM (
        SELECT msg_id, {to_utc("arrived_at")} AS arrived_at, payload, doc,
               {_extract_json_field("card_id", *integer_types)} AS card_id,
               {_extract_json_field("user_id", *integer_types)} AS user_id,
               {_extract_json_field("latitude", *numeric_types)} AS latitude,
               {_extract_json_field("longitude", *numeric_types)} AS longitude,
               {_extract_json_field("value", *numeric_types)} AS value,
               {_extract_json_field("limit", *numeric_types)} AS card_limit,
               {_extract_json_field("anomaly", "VARCHAR", "VARCHAR")} AS anomaly,
               {parse_strict_timestamp("json_extract_string(doc, '$.timestamp')")} AS ts
        FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS doc FROM {topic})))"""


ARCHIVE_SUBQUERY = f"""(
    SELECT * REPLACE ({to_utc("ts")} AS ts, {to_utc("arrived_at")} AS arrived_at) FROM card_txns)"""

# Common table expressions. The first three are alternative definitions of ``txns``.
TXNS_CTE = f"txns AS (SELECT DISTINCT * FROM {ARCHIVE_SUBQUERY} WHERE {IS_VALID})"

TIMELY_TXNS_CTE = f"txns AS (SELECT DISTINCT * FROM {ARCHIVE_SUBQUERY} WHERE {IS_VALID} AND {IS_TIMELY})"

TIMELY_MESSAGES_CTE = f"""txns AS (
    SELECT msg_id AS txn_id, {PAYMENT_COLUMNS}, ts, arrived_at FROM {decode_messages("txn_messages")}
    WHERE reason IS NULL AND {IS_TIMELY})"""

RECEIVED_ALERTS_CTE = f"""received AS (
    SELECT msg_id, {PAYMENT_COLUMNS}, anomaly, ts, arrived_at FROM {decode_messages("alert_messages")}
    WHERE reason IS NULL AND anomaly IS NOT NULL)"""

CHARGES_CTE = (
    f"charges AS (SELECT DISTINCT * REPLACE ({to_utc('ts')} AS ts) FROM card_charges)"
)

SAVED_LOCATIONS_CTE = f"""saved AS (
    SELECT * FROM (
        SELECT user_id, try_cast(parts[1] AS DOUBLE) AS latitude,
               try_cast(parts[2] AS DOUBLE) AS longitude, {parse_strict_timestamp("parts[3]")} AS ts
        FROM (SELECT user_id, string_split(packed, ',') AS parts FROM saved_locations)
        WHERE len(parts) = 3)
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND ts IS NOT NULL)"""
