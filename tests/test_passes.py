"""Test how many passes streaming jobs make per micro-batch and how they handle edge-case rows."""

import pytest

from cardsieve import schema
from cardsieve.jobs import live_rules
from cardsieve.jobs.detector import start_detector
from cardsieve.session import using_settings
from cardsieve.sources.topics import MAX_TIMESTAMP
from cardsieve.streaming.run import StreamRun
from cardsieve.streaming.travel import read_checkpointed_locations
from tests.support import assert_same_rows, at, frame, ids, to_tuples, make_txn
from tests.test_streaming import Feed


@pytest.fixture
def feed(spark, tmp_path):
    with using_settings(spark, {"spark.sql.shuffle.partitions": 2}):
        yield Feed(spark, tmp_path)


def publish_typed_rows(feed, rows):
    """Publish typed transaction rows, which, unlike messages, allow nulls and NaN in any field."""
    feed.source.schema = frame(feed.spark, []).schema
    feed.loads += 1
    feed.source.publish(
        frame(feed.spark, rows, schema.TRANSACTIONS_SCHEMA).coalesce(1), str(feed.loads)
    )


def clock(timestamp):
    return (*[None] * 8, timestamp)


def test_travel_rule_groups_batch_by_user_once(spark, feed, monkeypatch):
    df_class = type(spark.range(0))
    group_key_counts = []
    original_group_by = df_class.groupBy

    def spy_group_by(df, *keys):
        if "txn_id" in df.columns and "'user_id'" in map(repr, keys):
            group_key_counts.append(len(keys))
        return original_group_by(df, *keys)

    monkeypatch.setattr(df_class, "groupBy", spy_group_by)
    feed.send([make_txn(n, 60 * n, lon=10 * n) for n in range(5)], MAX_TIMESTAMP)
    alerts = feed.run(live_rules.watch_travel, feed.target, feed.quarantine)
    assert group_key_counts == [1]
    assert ids(alerts.read()) == [1, 2, 3, 4]


def test_last_locations_with_duplicates_ties_and_nulls(spark, feed):
    saved_df = frame(
        spark,
        [
            make_txn(0, 0, lon=90),
            make_txn(0, 70, user=2, lon=90),
            make_txn(0, 0, user=3),
        ],
    )
    tied_rows = [make_txn(2, 65, lon=2), make_txn(1, 65, lon=1), make_txn(2, 65, lon=2)]
    rows_around_saved_ts = [make_txn(3, 10, user=2), make_txn(4, 130, user=2)]
    invalid_rows = [
        make_txn(5, 140)._replace(user_id=None),
        make_txn(6, 140, user=3)._replace(latitude=None),
    ]
    publish_typed_rows(
        feed, [*tied_rows, *rows_around_saved_ts, *invalid_rows, clock(MAX_TIMESTAMP)]
    )
    alerts = feed.run(
        live_rules.watch_travel, feed.target, feed.quarantine, saved=saved_df
    )
    assert sorted(to_tuples(alerts.read(), "txn_id", "from_store")) == [
        (1, True),
        (2, False),
    ]
    locations_df = read_checkpointed_locations(spark, f"{feed.checkpoint}/travel")
    assert_same_rows(
        locations_df,
        [(1, 0.0, 2.0, at(65)), (2, 0.0, 0.0, at(130)), (3, 0.0, 0.0, at(0))],
    )


def test_user_location_updates_only_when_no_window_needs_the_txn(spark, feed):
    def get_longitudes_at(second, rows=()):
        feed.send(rows, at(second))
        feed.run(start_detector, feed.sink, feed.quarantine)
        locations_df = read_checkpointed_locations(spark, f"{feed.checkpoint}/detector")
        return dict(to_tuples(locations_df, "user_id", "longitude"))

    assert (
        get_longitudes_at(
            120,
            [
                make_txn(1, 0, lon=1),
                make_txn(2, 60, lon=2),
                make_txn(3, 60, user=2, lon=3),
            ],
        )
        == {}
    )
    assert get_longitudes_at(180) == {1: 1}
    assert get_longitudes_at(240) == {1: 2, 2: 3}


def test_ingestion_computes_batch_metrics_in_one_pass(spark, feed, monkeypatch):
    df_class, collected_dfs = type(spark.range(0)), []
    original_collect = df_class.collect
    feed.send([make_txn(1, 0), make_txn(2, 0, lat=91), make_txn(3, 0, lag=60)])
    monkeypatch.setattr(
        df_class, "collect", lambda df: collected_dfs.append(df) or original_collect(df)
    )
    feed.run(StreamRun.timely_payments, feed.quarantine)
    assert len(collected_dfs) == 1
    assert feed.last_run.set_aside == {"bad_position": 1, "late": 1}


def test_ingestion_metrics_with_nulls_duplicates_and_empty_batches(spark, feed):
    null_card_txn = make_txn(2, 100)._replace(card_id=None)
    null_ts_txn = make_txn(3, 100)._replace(ts=None)
    null_arrival_txn = make_txn(4, 200)._replace(arrived_at=None)
    publish_typed_rows(feed, [clock(None)])
    publish_typed_rows(
        feed,
        [
            make_txn(1, 100),
            make_txn(1, 100),
            null_card_txn,
            null_card_txn,
            null_ts_txn,
            make_txn(5, 900, lag=-790),
        ],
    )
    publish_typed_rows(feed, [])
    publish_typed_rows(feed, [null_arrival_txn, make_txn(6, 39), make_txn(7, 40)])
    feed.run(StreamRun.timely_payments, feed.quarantine)
    start_s = int(at(0).timestamp())
    clock_us = (start_s + 110) * 10**6
    ledger_df = feed.last_run.ledger.read().drop("started_us", "duration_us")
    assert sorted(to_tuples(ledger_df)) == [
        (0, 0, 0, 0, 0, None, None),
        (1, 6, 3, 1, 0, clock_us, start_s + 40),
        (2, 0, 0, 0, 0, clock_us, start_s + 40),
        (3, 3, 0, 0, 1, clock_us, start_s + 140),
    ]
    assert feed.last_run.set_aside == {
        "missing_field": 3,
        "early": 1,
        "behind_watermark": 1,
    }
    assert ids(spark.read.parquet(feed.quarantine)) == [2, 2, 3, 5, 6]
