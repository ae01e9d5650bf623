"""Tests for strict decoding and lossless encoding. The malformed payloads are synthetic."""

import json
from datetime import datetime, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cardsieve import schema
from cardsieve.rules import TRAVEL
from cardsieve.sources import wire
from cardsieve.sources.location_store import pack_locations, unpack_locations
from tests.support import Txn, at, frame, records, to_tuples, make_txn

VALID_MESSAGE = (
    '{"card_id": 17, "user_id": 4, "latitude": 52.5, "longitude": 21.25, "value": 150.0, '
    '"limit": 100.0, "timestamp": "2024-03-01 00:00:10"}'
)
EXPECTED_FIELDS = (17, 4, 52.5, 21.25, 150.0, 100.0, at(10))


def replace_in_valid_message(old, new):
    assert old in VALID_MESSAGE
    return VALID_MESSAGE.replace(old, new)


EQUIVALENT_MESSAGES = [
    VALID_MESSAGE,
    f" \n{VALID_MESSAGE}\t\r\n",
    json.dumps(json.loads(VALID_MESSAGE), sort_keys=True, indent=2),
    json.dumps(json.loads(VALID_MESSAGE), separators=(",", ":")),
    replace_in_valid_message("150.0", "150"),
    replace_in_valid_message("150.0", "1.5E+2"),
    replace_in_valid_message("150.0", "150." + "0" * 60),
    replace_in_valid_message(
        "{", '{"device": {"value": 1, "value": 2, "tags": ["}", "\\""]}, '
    ),
    replace_in_valid_message("{", '{"value": "first", "Limit": 1, "_seal": "x", '),
    replace_in_valid_message("{", '{"note": "' + "é✓" * 30_000 + '", "spare": NaN, '),
    replace_in_valid_message('"limit"', '"l\\u0069mit"'),
]

REJECTED_MESSAGES_BY_REASON = {
    "not_object": [
        *(
            None,
            "",
            "  ",
            "null",
            "17",
            '"text"',
            "plain text",
            VALID_MESSAGE[:-1],
            VALID_MESSAGE[:40],
        ),
        *(
            f"[{VALID_MESSAGE}]",
            f"{VALID_MESSAGE} x",
            f"{VALID_MESSAGE}{VALID_MESSAGE}",
            f"{VALID_MESSAGE},{VALID_MESSAGE}",
            f"{VALID_MESSAGE}]",
            f"{VALID_MESSAGE},",
        ),
        f'{VALID_MESSAGE},{{"_seal":0}}]',
        *(
            replace_in_valid_message('"', "'"),
            replace_in_valid_message('"}', '",}'),
            replace_in_valid_message("17", "017"),
            replace_in_valid_message("150.0", "+150"),
        ),
        *(
            replace_in_valid_message("150.0", "150."),
            replace_in_valid_message("{", "{/* note */"),
        ),
    ],
    "bad_number": [
        "{}",
        *(
            replace_in_valid_message("17", text)
            for text in ('"17"', "17.0", "1e1", "null", "true", str(2**63), "[17]")
        ),
        *(
            replace_in_valid_message("150.0", text)
            for text in ('"150"', '"NaN"', "NaN", "-Infinity", "1e999", "false")
        ),
        *(replace_in_valid_message("150.0", text) for text in ("{}", "[150]")),
        replace_in_valid_message('"user_id"', '"User_Id"'),
        replace_in_valid_message('"}', '", "value": "last"}'),
        replace_in_valid_message('"}', '", "value": null}'),
        replace_in_valid_message("52.5", "NaN").replace("03-01", "02-30"),
    ],
    "bad_time": [
        *(
            replace_in_valid_message("2024-03-01", day)
            for day in ("2024-02-30", "2023-02-29", "2024-3-1")
        ),
        replace_in_valid_message("2024-03-01", "0000-01-01"),
        *(
            replace_in_valid_message("00:00:10", time)
            for time in ("24:00:00", "00:00:60", "00:00:10.5", "00:00:10\\n")
        ),
        *(
            replace_in_valid_message(" 00:", "T00:"),
            replace_in_valid_message(':10"', ':10Z"'),
            replace_in_valid_message('"2024', '" 2024'),
        ),
        replace_in_valid_message('"2024-03-01 00:00:10"', "1709251210"),
        replace_in_valid_message('"2024-03-01 00:00:10"', "null").replace("52.5", "99"),
    ],
    "bad_position": [
        replace_in_valid_message("52.5", "90.000001"),
        replace_in_valid_message("21.25", "-181"),
    ],
}


def topic(spark, payloads):
    return frame(
        spark,
        [(n, at(0), payload) for n, payload in enumerate(payloads)],
        schema.MESSAGES_SCHEMA,
    )


def test_decoding_ignores_formatting_and_extra_fields(spark):
    decoded = wire.decode_transactions(topic(spark, EQUIVALENT_MESSAGES))
    actual = to_tuples(decoded, *schema.PAYMENT_FIELDS, "reason")
    assert actual == [(*EXPECTED_FIELDS, None)] * len(EQUIVALENT_MESSAGES)


def test_invalid_messages_get_first_matching_rejection_reason(spark):
    expected = {
        payload: reason
        for reason, payloads in REJECTED_MESSAGES_BY_REASON.items()
        for payload in payloads
    }
    decoded = wire.decode_transactions(topic(spark, expected))
    assert dict(to_tuples(decoded, "payload", "reason")) == expected


def test_alert_label_must_be_string_and_is_preserved(spark):
    labels = ["Odd label ", "", "é✓\n", "7", 7, None, True, ["x"], {"a": "b"}]
    payloads = [
        replace_in_valid_message(
            '"timestamp"', f'"anomaly": {json.dumps(v)}, "timestamp"'
        )
        for v in labels
    ]
    decoded = wire.decode_alerts(topic(spark, [*payloads, VALID_MESSAGE])).orderBy(
        "msg_id"
    )
    assert to_tuples(decoded, "anomaly", "reason") == [
        (label, None) if isinstance(label, str) else (None, "bad_label")
        for label in [*labels, 0]
    ]


def test_heartbeat_is_neither_accepted_nor_rejected(spark):
    decoded = wire.decode_transactions(
        frame(spark, [(None, at(0), None)], schema.MESSAGES_SCHEMA)
    )
    assert wire.accepted_transactions(decoded).isEmpty()
    assert wire.get_rejected_messages(decoded).isEmpty()


def test_fields_are_written_in_wire_order(spark):
    txns = frame(spark, [make_txn(9, 10, card=17, user=4, lat=52.5, lon=21.25)])
    (payment,), (alert,) = map(
        records, (wire.encode_transactions(txns), wire.encode_alerts(TRAVEL.tag(txns)))
    )
    *numeric_fields, timestamp_field = json.loads(VALID_MESSAGE).items()
    assert list(json.loads(payment["payload"]).items()) == [
        *numeric_fields,
        timestamp_field,
    ]
    assert list(json.loads(alert["payload"]).items()) == [
        *numeric_fields,
        ("anomaly", TRAVEL.label),
        timestamp_field,
    ]


_IDS = st.integers(-(2**63), 2**63 - 1)
_AMOUNTS = st.floats(allow_nan=False, allow_infinity=False)
_TIMESTAMPS = st.datetimes(datetime(1000, 1, 1), timezones=st.just(timezone.utc)).map(
    lambda ts: ts.replace(microsecond=0)
)
_PAYMENTS = st.tuples(
    _IDS, _IDS, st.floats(-90, 90), st.floats(-180, 180), _AMOUNTS, _AMOUNTS
)


@settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(st.tuples(_PAYMENTS, _TIMESTAMPS), min_size=40, max_size=60))
def test_messages_and_store_entries_round_trip_losslessly(spark, payments):
    rows = [Txn(n, *fields, ts, ts) for n, (fields, ts) in enumerate(payments)]
    txns = frame(spark, rows)
    decoded = wire.accepted_transactions(
        wire.decode_transactions(wire.encode_transactions(txns))
    )
    assert sorted(to_tuples(decoded)) == rows
    valid_entries, _ = unpack_locations(pack_locations(txns))
    assert sorted(to_tuples(valid_entries)) == sorted(
        to_tuples(txns, *valid_entries.columns)
    )


def test_malformed_store_entries_are_rejected(spark):
    expected = {
        None: "not_three_fields",
        "": "not_three_fields",
        "1,2": "not_three_fields",
        "1,2,2024-03-01 00:00:00,": "not_three_fields",
        "None,None,2024-03-01 00:00:00": "bad_position",
        "nan,2,2024-03-01 00:00:00": "bad_position",
        "1d,2,2024-03-01 00:00:00": "bad_position",
        "1,181,2024-03-01 00:00:00": "bad_position",
        "1,2,2024-02-30 00:00:00": "bad_time",
    }
    valid_entries, rejected_entries = unpack_locations(
        frame(spark, enumerate(expected), schema.SAVED_LOCATIONS_SCHEMA)
    )
    assert valid_entries.isEmpty()
    assert dict(to_tuples(rejected_entries, "packed", "reason")) == expected
