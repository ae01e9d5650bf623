"""Tests for the output and idempotency of the table jobs."""

import json
import math
from collections import Counter
from datetime import date, datetime, timezone
from statistics import mean

import pytest

from cardsieve import schema
from cardsieve.jobs import alert_tables, history, ingestion, publishing
from cardsieve.jobs.detector import publish_history_alerts
from cardsieve.jobs.rehearsal import replay_archive
from cardsieve.plans import messaging
from cardsieve.plans.inputs import read_valid_transactions
from cardsieve.rules import LIMIT, TRAVEL, Thresholds
from cardsieve.sources.location_store import open_location_store
from cardsieve.sources.replay import ReplayConfig
from cardsieve.sources.topics import FolderTopic
from tests import brute_force
from tests.awkward_feed import generate_bursts, with_bad_records
from tests.support import (
    assert_same_rows,
    at,
    frame,
    ids,
    great_circle_km,
    message,
    records,
    to_tuples,
    make_txn,
)

SECONDS_PER_DAY = 86_400

# Sentinel values that faulty producers send instead of a real timestamp.
MIN_TIMESTAMP = datetime(1, 1, 1, tzinfo=timezone.utc)
MAX_TIMESTAMP = datetime(9999, 12, 31, 23, 59, 59, tzinfo=timezone.utc)


@pytest.fixture
def path(tmp_path):
    return lambda name: str(tmp_path / name)


def test_clean_history_deduplicates_overlapping_batches(spark, path):
    rows = with_bad_records(generate_bursts(seed=9, size=100))
    for batch in (rows[:70], rows, rows):
        tables = history.clean_history(frame(spark, batch), path("clean"), path("bad"))
    stored_ids = ids(tables.history.read()) + ids(tables.quarantine.read())
    assert sorted(stored_ids) == sorted({row.txn_id for row in rows})
    assert len(tables.history.versions()) == len(tables.quarantine.versions()) == 2


def test_stored_card_registry_matches_merge_result(spark, path):
    registry = history.open_card_registry(spark, path("cards"))
    registry.upsert(
        frame(
            spark, [(1, 7, 100.0), (2, None, 100.0), (3, 3, 5.0)], schema.CARDS_SCHEMA
        )
    )
    archive_df = frame(
        spark,
        [
            make_txn(1, 0, limit=9),
            make_txn(2, 1),
            make_txn(3, 0, user=2),
            make_txn(4, 0, user=4),
        ],
    )
    first_run_df = history.update_card_registry(registry, archive_df)
    rerun_df = history.update_card_registry(registry, archive_df)
    actions = dict(to_tuples(first_run_df, "card_id", "merge_action"))
    assert actions == {1: "kept", 2: "updated", 3: "kept", 4: "inserted"}
    assert_same_rows(registry.read(), first_run_df.drop("merge_action"))
    assert set(ids(rerun_df, "merge_action")) == {"kept"}
    assert len(registry.versions()) == 2


def test_location_store_upsert_preserves_packed_format(spark, path):
    newer_location = "5.0,6.0,2024-03-01 00:00:01"
    store = open_location_store(spark, path("store"))
    entries = [
        (1, "5.0,6.0,2024-03-01 00:00:00"),
        (2, newer_location),
        (3, "None"),
        (5, ""),
    ]
    store.upsert(frame(spark, entries, schema.SAVED_LOCATIONS_SCHEMA))
    archive_df = frame(
        spark, [make_txn(user, 0, user=user, lat=1.5, lon=-2) for user in (1, 2, 3, 4)]
    )
    first_run_df = history.update_location_store(store, archive_df, path("bad"))
    history.update_location_store(store, archive_df, path("bad"))
    actions = dict(to_tuples(first_run_df, "user_id", "merge_action"))
    assert actions == {1: "updated", 2: "kept", 3: "inserted", 4: "inserted"}
    updated_location = "1.5,-2.0,2024-03-01 00:00:00"
    assert dict(to_tuples(store.read())) == {
        1: updated_location,
        2: newer_location,
        3: updated_location,
        4: updated_location,
        5: "",
    }
    assert len(store.versions()) == 2
    assert ids(spark.read.parquet(path("bad")), "user_id") == [3, 5]


def test_backfill_reads_beyond_date_range_and_overwrites_only_target_days(spark, path):
    rows = [
        *(
            make_txn(1, SECONDS_PER_DAY - 80_000, user=1, value=1),
            make_txn(2, SECONDS_PER_DAY, user=1, value=1, lon=180),
        ),
        *(
            make_txn(3, 2 * SECONDS_PER_DAY - 1, user=2),
            make_txn(4, 2 * SECONDS_PER_DAY + 30, user=2),
            make_txn(5, 2 * SECONDS_PER_DAY + 58, user=2),
        ),
    ]
    table = alert_tables.open_alert_table(spark, path("alerts"))
    archive_df = frame(spark, rows)
    march_2 = date(2024, 3, 2)
    march_3 = date(2024, 3, 3)
    alert_tables.backfill_alerts(archive_df, table, march_3, march_3)
    for _ in range(2):
        backfilled_df = alert_tables.backfill_alerts(
            archive_df, table, march_2, march_2
        )
        assert sorted(to_tuples(backfilled_df, "txn_id", "anomaly")) == [
            (2, TRAVEL.label),
            (3, LIMIT.label),
        ]
        assert ids(table.read()) == [2, 3, 4, 5]
    relaxed_thresholds = Thresholds(max_kmh=2_000, min_count=4)
    alert_tables.backfill_alerts(
        archive_df, table, march_2, march_2, relaxed_thresholds
    )
    assert ids(table.read()) == [4, 5]
    with pytest.raises(ValueError, match="before the first"):
        alert_tables.backfill_alerts(archive_df, table, march_3, march_2)


def test_merge_late_rows_handles_min_and_max_timestamps(spark, path):
    timestamps = (MIN_TIMESTAMP, MIN_TIMESTAMP, at(0), MAX_TIMESTAMP, MAX_TIMESTAMP)
    rows = [
        make_txn(n, 0, lon=10 * n)._replace(ts=ts) for n, ts in enumerate(timestamps)
    ]
    table = alert_tables.open_alert_table(spark, path("alerts"))
    for action in ("inserted", "kept"):
        merged_df = alert_tables.merge_late_rows(frame(spark, rows), table)
        assert dict(to_tuples(merged_df, "txn_id", "merge_action")) == {
            1: action,
            4: action,
        }


def test_merge_late_rows_inserts_and_deletes_alerts_on_affected_days(spark, path):
    rows = [
        *(
            make_txn(1, SECONDS_PER_DAY - 100),
            make_txn(2, SECONDS_PER_DAY - 50, lon=90, lag=500),
            make_txn(3, SECONDS_PER_DAY + 9_000, lon=90),
        ),
        *(
            make_txn(4, 9 * SECONDS_PER_DAY, user=2),
            make_txn(5, 9 * SECONDS_PER_DAY + 100, user=2, lon=90),
        ),
    ]
    table = alert_tables.open_alert_table(spark, path("alerts"))
    archive_df = frame(spark, rows)
    alert_tables.load_timely_alerts(archive_df, table)
    first_run_df = alert_tables.merge_late_rows(archive_df, table)
    assert dict(to_tuples(first_run_df, "txn_id", "merge_action")) == {
        2: "inserted",
        3: "deleted",
        5: "kept",
    }
    rerun_df = alert_tables.merge_late_rows(archive_df, table)
    assert dict(to_tuples(rerun_df, "txn_id", "merge_action")) == {2: "kept", 5: "kept"}
    assert_same_rows(
        table.read().select("txn_id", "anomaly"), brute_force.all_alerts(rows)
    )
    assert len(table.versions()) == 2


def test_duplicate_alerts_are_counted_once_across_overlapping_batches(spark, path):
    rows = [
        make_txn(1, 0, lag=9),
        make_txn(2, 0, lag=5, lat=-0.0),
        make_txn(3, 0, lag=5),
        make_txn(4, SECONDS_PER_DAY),
    ]
    messages = [message(row, anomaly=LIMIT.label) for row in rows]
    for batch in (messages[:1], messages[:3], messages[2:], messages):
        table = alert_tables.merge_deduplicated_alerts(
            frame(spark, batch, schema.MESSAGES_SCHEMA), path("alerts"), path("ledger")
        )
    actual = to_tuples(table.read(), "first_msg_id", "copies", "first_arrived_at")
    assert sorted(actual) == [(2, 3, at(5)), (4, 1, at(SECONDS_PER_DAY))]
    assert len(table.versions()) == 3


def test_bad_messages_are_quarantined_once(spark, path):
    messages_df = frame(
        spark, [message(make_txn(1, 0)), (2, at(0), "{")], schema.MESSAGES_SCHEMA
    )
    for _ in range(2):
        table = ingestion.quarantine_bad_messages(messages_df, path("bad"))
    assert to_tuples(table.read()) == [(2, at(0), "{", "not_object")]


def test_history_alerts_are_published_once(spark, path):
    rows = generate_bursts(seed=10)
    sink = FolderTopic(spark, path("alerts"))
    for _ in range(2):
        publish_history_alerts(frame(spark, rows), sink, "march")
    published = records(sink.read())
    label_counts = Counter(
        json.loads(alert["payload"])["anomaly"] for alert in published
    )
    assert label_counts == Counter(label for _, label in brute_force.all_alerts(rows))
    assert len({alert["msg_id"] for alert in published}) == len(published)


def test_every_charge_is_published_or_quarantined(spark, path):
    cards = [(1, 1, 100.0), (2, None, 100.0), (3, 1, math.inf), (4, 2, 100.0)]
    charges = [(card_id, card_id, 5.0, at(0)) for card_id in (1, 1, 2, 3, 4, 5)]
    charges += [(6, 1, math.nan, at(0)), (7, 1, 5.0, None)]
    sink = FolderTopic(spark, path("topic"))
    quarantine = publishing.publish_charges(
        frame(spark, charges, schema.CHARGES_SCHEMA),
        frame(spark, cards, schema.CARDS_SCHEMA),
        frame(spark, [(1, 90.0, 180.0), (2, None, 0.0)], schema.USERS_SCHEMA),
        sink,
        path("bad"),
        "first",
    )
    assert ids(sink.read(), "msg_id") == [1]
    assert dict(to_tuples(quarantine.read(), "charge_id", "reason")) == {
        2: "unknown_user",
        3: "no_limit",
        4: "no_home",
        5: "unknown_card",
        6: "bad_value",
        7: "no_time",
    }


def test_published_charges_preserve_fields_and_are_located_near_home(
    spark, sample_dir, run_sql
):
    publishable_sql = """
        SELECT DISTINCT charge_id, card_id, user_id, value, card_limit, ts,
               home_latitude, home_longitude
        FROM card_charges JOIN cards USING (card_id) JOIN card_users USING (user_id)
        WHERE isfinite(value) AND ts IS NOT NULL AND isfinite(card_limit)
          AND abs(home_latitude) <= 90 AND abs(home_longitude) <= 180"""
    expected = sorted(to_tuples(run_sql(publishable_sql, sample_dir)))
    columns = "charge_id card_id user_id value card_limit ts latitude longitude".split()
    published = sorted(
        to_tuples(messaging.publish_charges_job(spark, sample_dir), *columns)
    )
    assert [row[:6] for row in published] == [row[:6] for row in expected]
    distances_m = [
        1000 * great_circle_km(row[6:], expected_row[6:])
        for row, expected_row in zip(published, expected)
    ]
    assert max(distances_m) <= 100.001
    assert 63 < mean(distances_m) < 70


def test_republished_payloads_round_trip_as_standard_json(spark, awkward_dir):
    published = sorted(
        to_tuples(messaging.republish_transactions_job(spark, awkward_dir))
    )
    expected = sorted(
        set(
            to_tuples(
                read_valid_transactions(spark, awkward_dir), *schema.TRANSACTION_COLUMNS
            )
        )
    )
    assert len(published) == len(expected)
    for (txn_id, payload_json, *parsed_fields), (expected_id, *fields, ts) in zip(
        published, expected
    ):
        assert txn_id == expected_id
        assert (
            list(json.loads(payload_json).values())
            == parsed_fields
            == [*fields, f"{ts:%Y-%m-%d %H:%M:%S}"]
        )


def test_republish_returns_skipped_row_count(spark, path):
    archive_df = frame(
        spark,
        [
            make_txn(1, 0),
            make_txn(1, 0),
            make_txn(2, 0, lat=91),
            make_txn(3, 0, value=math.nan),
        ],
    )
    assert (
        publishing.republish_transactions(
            archive_df, FolderTopic(spark, path("topic")), "all"
        )
        == 2
    )


def test_replay_archive_is_idempotent(spark, path):
    archive_df = frame(spark, [make_txn(n, 10 * n, lon=10 * (n % 2)) for n in range(5)])
    for _ in range(2):
        received = replay_archive(
            archive_df, path("rehearsal"), ReplayConfig(batches=1, tasks=2)
        )
        assert ids(received.read(), "ts") == [
            at(s) for s in (10, 10, 20, 20, 30, 30, 40)
        ]


def test_replay_archive_handles_max_timestamp(spark, path):
    rows = [
        make_txn(n, 0, lon=10 * (n % 2))._replace(ts=MAX_TIMESTAMP) for n in range(5)
    ]
    received = replay_archive(
        frame(spark, rows), path("rehearsal"), ReplayConfig(batches=1, tasks=2)
    )
    assert ids(received.read(), "ts") == [MAX_TIMESTAMP] * 7
