"""Column names and schemas shared by tables, streams and messages."""

PAYMENT_FIELDS = (
    "card_id",
    "user_id",
    "latitude",
    "longitude",
    "value",
    "card_limit",
    "ts",
)
ALERT_FIELDS = (*PAYMENT_FIELDS[:-1], "anomaly", "ts")

TRANSACTION_COLUMNS = ("txn_id", *PAYMENT_FIELDS)
ALERT_COLUMNS = ("txn_id", *ALERT_FIELDS)
MESSAGE_COLUMNS = ("msg_id", "arrived_at", "payload")

TRANSACTIONS_SCHEMA = (
    "txn_id BIGINT, card_id BIGINT, user_id BIGINT, latitude DOUBLE, longitude DOUBLE, "
    "value DOUBLE, card_limit DOUBLE, ts TIMESTAMP, arrived_at TIMESTAMP"
)
MESSAGES_SCHEMA = "msg_id BIGINT, arrived_at TIMESTAMP, payload STRING"
CHARGES_SCHEMA = "charge_id BIGINT, card_id BIGINT, value DOUBLE, ts TIMESTAMP"
CARDS_SCHEMA = "card_id BIGINT, user_id BIGINT, card_limit DOUBLE"
USERS_SCHEMA = "user_id BIGINT, home_latitude DOUBLE, home_longitude DOUBLE"
SAVED_LOCATIONS_SCHEMA = "user_id BIGINT, packed STRING"
VERDICTS_SCHEMA = "txn_id BIGINT, is_fraud BOOLEAN, reviewed_at TIMESTAMP"
