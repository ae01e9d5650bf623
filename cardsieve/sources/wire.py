"""JSON encoding and decoding of payment and alert messages.

Decoding is strict, because a quoted number or a different date format indicates a broken producer.
It never raises: an invalid message is tagged with the first matching ``reason``.

``not_object``
    The payload is not exactly one JSON object.
``bad_number``
    An id is not a 64-bit integer without fraction or exponent, or another number is not finite.
``bad_time``
    The timestamp is not a valid time in ``yyyy-MM-dd HH:mm:ss`` format.
``bad_position``
    The latitude or longitude is out of range.
``bad_label``
    An alert's anomaly is not a string.

Keys are case-sensitive, duplicate keys use the last value, and unknown fields are ignored.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.clock import format_timestamp, parse_timestamp
from cardsieve.functions.columns import (
    all_of,
    built_once,
    evaluate_once,
    first_matching_reason,
    is_finite,
)
from cardsieve.functions.geo import is_valid_position, point
from cardsieve.schema import ALERT_FIELDS, MESSAGE_COLUMNS, PAYMENT_FIELDS

# Column name to JSON key, where the two differ.
_WIRE_NAMES = {"card_limit": "limit", "ts": "timestamp"}

_ID_FIELDS = ("card_id", "user_id")
_DOUBLE_FIELDS = ("latitude", "longitude", "value", "card_limit")

# Regexes for each type's typical encoding: no escape sequences and a bounded number of digits.
_FAST_PATH_PATTERNS = {
    "bigint": r"-?(?:0|[1-9]\d{0,17}+)",
    "double": r"-?(?:0|[1-9]\d{0,30}+)(?:\.\d{1,30}+)?(?:[eE][+-]?\d{1,3}+)?",
    "string": r'"[-: \w]*+"',
}


def _wire_name(field: str) -> str:
    return _WIRE_NAMES.get(field, field)


def _wire_type(field: str) -> str:
    return (
        "bigint"
        if field in _ID_FIELDS
        else "double" if field in _DOUBLE_FIELDS else "string"
    )


def _cast_variant_strict(variant: Column, wire_type: str) -> Column:
    """Cast a variant to ``wire_type``, returning null if its JSON type does not match."""
    json_type = F.schema_of_variant(variant)
    if wire_type == "double":
        return F.when(~json_type.isin("STRING", "BOOLEAN"), variant.try_cast(wire_type))
    return F.when(json_type == wire_type.upper(), variant.try_cast(wire_type))


def _parse_json_object(payload: Column, field_types: Mapping[str, str]) -> Column:
    """Parse ``payload`` into a typed struct, or null if it is not exactly one JSON object.

    ``from_json`` ignores trailing content after the first value. To detect it, the payload is
    parsed as the first of two array elements and accepted only if the second is a sentinel holding
    the payload's hash, which the payload itself cannot contain.
    """
    payload_hash = F.xxhash64(payload)
    fields_ddl = ", ".join(f"`{name}` VARIANT" for name in field_types)
    wrapped = F.concat(
        F.lit("["),
        payload,
        F.lit(',{"_seal":'),
        payload_hash.cast("string"),
        F.lit("}]"),
    )
    parsed = F.from_json(
        wrapped,
        f"ARRAY<STRUCT<{fields_ddl}, _seal BIGINT>>",
        {"allowSingleQuotes": "false"},
    )

    def validate_and_unwrap(elements: Column) -> Column:
        obj = F.get(elements, 0)
        values = (
            _cast_variant_strict(obj[name], dtype).alias(name)
            for name, dtype in field_types.items()
        )
        return F.when(
            obj.isNotNull() & (F.get(elements, 1)["_seal"] == payload_hash),
            F.struct(*values),
        )

    return F.transform(F.array(parsed), validate_and_unwrap)[0]


def _parse_json_object_fast(payload: Column, fields: tuple[str, ...]) -> Column:
    """Like ``_parse_json_object``, but several times faster for payloads in the standard layout.

    Matching that layout rules out wrong types, duplicate keys and trailing content.
    """
    field_types = {_wire_name(field): _wire_type(field) for field in fields}
    pattern = ", ?".join(
        f'"{name}": ?{_FAST_PATH_PATTERNS[dtype]}'
        for name, dtype in field_types.items()
    )
    parsed = F.from_json(
        payload, ", ".join(f"`{name}` {dtype}" for name, dtype in field_types.items())
    )
    return F.when(payload.rlike(rf"\A\{{{pattern}\}}\z"), parsed).otherwise(
        _parse_json_object(payload, field_types)
    )


@built_once
def _decoding_steps(fields: tuple[str, ...]) -> tuple[dict[str, Column], ...]:
    """Return the ordered ``withColumns`` mappings that decode ``payload`` into ``fields``."""
    numeric_checks = [
        *(F.col(name).isNotNull() for name in _ID_FIELDS),
        *map(is_finite, _DOUBLE_FIELDS),
    ]
    rejection_rules = [
        ("not_object", F.col("_object").isNull()),
        ("bad_number", ~all_of(numeric_checks)),
        ("bad_time", F.col("ts").isNull()),
        ("bad_position", ~is_valid_position(point())),
    ]
    if "anomaly" in fields:
        rejection_rules.append(("bad_label", F.col("anomaly").isNull()))
    return (
        {"_object": evaluate_once(_parse_json_object_fast(F.col("payload"), fields))},
        {"ts": evaluate_once(parse_timestamp("_object.timestamp"))},
        {
            field: F.col("_object")[_wire_name(field)]
            for field in fields
            if field != "ts"
        },
        {"reason": first_matching_reason(*rejection_rules)},
    )


def _decode(messages: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    decoded = messages
    for step in _decoding_steps(fields):
        decoded = decoded.withColumns(step)
    return decoded.select(*messages.columns, *fields, "reason")


def decode_transactions(messages: DataFrame) -> DataFrame:
    """Decode each ``payload`` into the seven payment fields, with a ``reason`` if invalid."""
    return _decode(messages, PAYMENT_FIELDS)


def decode_alerts(messages: DataFrame) -> DataFrame:
    """Decode each ``payload`` into the eight alert fields, with a ``reason`` if invalid."""
    return _decode(messages, ALERT_FIELDS)


def accepted_transactions(decoded: DataFrame) -> DataFrame:
    """Return valid messages as transactions, using ``msg_id`` as ``txn_id``."""
    valid_df = decoded.filter(F.col("reason").isNull())
    return valid_df.select(
        F.col("msg_id").alias("txn_id"), *PAYMENT_FIELDS, "arrived_at"
    )


def accepted_alerts(decoded: DataFrame) -> DataFrame:
    """Return valid messages as typed alerts."""
    return decoded.filter(F.col("reason").isNull()).select(
        "msg_id", *ALERT_FIELDS, "arrived_at"
    )


def get_rejected_messages(decoded: DataFrame) -> DataFrame:
    """Return the raw invalid messages with their rejection reason, excluding heartbeats."""
    rejected_df = decoded.filter(
        F.col("reason").isNotNull() & F.col("msg_id").isNotNull()
    )
    return rejected_df.select(*MESSAGE_COLUMNS, "reason")


@built_once
def _encode_payload(fields: tuple[str, ...]) -> Column:
    payload_cols = (
        (format_timestamp(field) if field == "ts" else F.col(field)).alias(
            _wire_name(field)
        )
        for field in fields
    )
    return F.to_json(F.struct(*payload_cols), {"ignoreNullFields": "false"})


def encode_transactions(txns: DataFrame, id_column: str = "txn_id") -> DataFrame:
    """Encode payments as messages, keeping their id and using ``ts`` as the arrival time."""
    return txns.select(id_column, "ts", _encode_payload(PAYMENT_FIELDS)).toDF(
        *MESSAGE_COLUMNS
    )


def encode_alerts(alerts: DataFrame) -> DataFrame:
    """Encode alerts as messages with the current time and a ``msg_id`` stable across resends."""
    key_cols = [
        name
        for name in ("trigger_txn_id", "txn_id", "anomaly")
        if name in alerts.columns
    ]
    messages = alerts.select(
        F.xxhash64(*key_cols), F.current_timestamp(), _encode_payload(ALERT_FIELDS)
    )
    return messages.toDF(*MESSAGE_COLUMNS)
