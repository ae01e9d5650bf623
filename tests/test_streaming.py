"""Streaming jobs match batch results across micro-batch boundaries, restarts and failures."""

from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest

from cardsieve import schema
from cardsieve.jobs import ingestion, live_rules, monitoring, publishing
from cardsieve.jobs.decisions import log_decisions
from cardsieve.jobs.detector import start_detector
from cardsieve.jobs.health import compute_detector_health, record_health
from cardsieve.jobs.rehearsal import replay_archive
from cardsieve.operators.sample import MIN_SLICE_ROWS_CONF
from cardsieve.rules import LIMIT, Thresholds
from cardsieve.session import using_settings
from cardsieve.sources.replay import ReplayConfig, replay
from cardsieve.sources.topics import MAX_TIMESTAMP, FolderTopic, heartbeat
from cardsieve.sources.wire import accepted_alerts, decode_alerts
from cardsieve.streaming.run import StreamRun
from cardsieve.streaming.taps import console_tap, make_text_tap
from cardsieve.streaming.travel import (
    read_checkpointed_locations,
    aggregate_user_visits,
)
from cardsieve.streaming.user_state import read_user_state
from cardsieve.streaming.windows import WindowSpan, with_event_time
from tests import brute_force
from tests.awkward_feed import generate_bursts
from tests.support import (
    assert_same_rows,
    at,
    frame,
    ids,
    message,
    records,
    to_tuples,
    make_txn,
)

ROWS = sorted(
    generate_bursts(seed=8, size=1_800), key=lambda row: (row.arrived_at, row.txn_id)
)
ON_TIME_ROWS = [
    row
    for row in ROWS
    if timedelta(0) <= row.arrived_at - row.ts < timedelta(minutes=1)
]

# Both batch boundaries fall in the middle of a burst.
ROW_BATCHES = (ROWS[:330], ROWS[330:1_230], ROWS[1_230:])


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with using_settings(spark, {"spark.sql.shuffle.partitions": 2}):
        yield


class Feed:
    """Test harness with an incrementally loaded source topic and a job's output locations."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.source = FolderTopic(spark, f"{base_dir}/source", files_per_batch=1)
        self.sink = FolderTopic(spark, f"{base_dir}/sink")
        self.target = f"{base_dir}/target"
        self.quarantine = f"{base_dir}/quarantine"
        self.checkpoint = f"{base_dir}/checkpoint"
        self.loads = 0

    def send(self, rows, clock=None, **extra):
        messages = frame(
            self.spark, [message(row, **extra) for row in rows], schema.MESSAGES_SCHEMA
        )
        if clock is not None:
            messages = messages.union(heartbeat(self.spark, clock))
        self.loads += 1
        self.source.publish(messages.coalesce(1), str(self.loads))

    def run(self, job, *args, **kwargs):
        with StreamRun(self.spark, self.checkpoint) as self.last_run:
            return job(self.last_run, self.source, *args, **kwargs)

    def run_with_restarts(self, job, *args, extra=None, **kwargs):
        for batch in ROW_BATCHES:
            self.send(
                batch,
                MAX_TIMESTAMP if batch is ROW_BATCHES[-1] else None,
                **(extra or {}),
            )
            table = self.run(job, *args, **kwargs)
        return table.read()


@pytest.fixture
def feed(spark, tmp_path):
    return Feed(spark, tmp_path)


def received(topic):
    return accepted_alerts(decode_alerts(topic.read())).select(*schema.ALERT_FIELDS)


def test_cascade_across_restarts(feed):
    outputs = feed.sink, feed.quarantine
    journal = feed.run_with_restarts(start_detector, *outputs, journal=feed.target)
    assert_same_rows(
        journal.select("trigger_txn_id", "txn_id"), brute_force.cascade(ON_TIME_ROWS)
    )
    assert_same_rows(received(feed.sink), journal.select(*schema.ALERT_FIELDS))
    quarantined = feed.spark.read.parquet(feed.quarantine)
    assert ids(quarantined, "msg_id") == sorted(
        row.txn_id for row in ROWS if row not in ON_TIME_ROWS
    )


def test_all_rules_with_custom_thresholds_across_restarts(feed):
    thresholds = Thresholds(
        max_kmh=50, window_s=45, max_count=2, lookback_s=100, min_count=4
    )
    settings = {"mode": "all", "thresholds": thresholds, "journal": feed.target}
    journal = feed.run_with_restarts(
        start_detector, feed.sink, feed.quarantine, **settings
    )
    expected = brute_force.all_alerts(ON_TIME_ROWS, thresholds)
    assert_same_rows(journal.select("txn_id", "anomaly"), expected)


@pytest.mark.parametrize(
    "mode, columns, literal",
    [
        ("cascade", ("trigger_txn_id", "txn_id"), brute_force.cascade),
        ("all", ("txn_id", "anomaly"), brute_force.all_alerts),
    ],
)
def test_hot_keys_with_txn_ids_spanning_many_blocks(
    spark, feed, mode, columns, literal
):
    rows = [row._replace(txn_id=row.txn_id * 9) for row in ON_TIME_ROWS[:400]]
    feed.send(rows[:250])
    feed.send(rows[250:], MAX_TIMESTAMP)
    with using_settings(spark, {MIN_SLICE_ROWS_CONF: 1}):
        journal = feed.run(
            start_detector, feed.sink, feed.quarantine, mode=mode, journal=feed.target
        )
    assert_same_rows(journal.read().select(*columns), literal(rows))


@pytest.mark.parametrize("slack_s, expected", [(0, []), (300, [0, 1, 2, 3])])
def test_watermark_slack_retains_out_of_order_rows(spark, feed, slack_s, expected):
    for rows in (
        [make_txn(8, 300)],
        [make_txn(9, 300)],
        [make_txn(n, n) for n in range(4)],
    ):
        feed.send(rows)
    feed.send([], MAX_TIMESTAMP)
    with StreamRun(spark, feed.checkpoint, slack_s=slack_s) as run:
        alerts = live_rules.watch_frequency(
            run, feed.source, feed.target, feed.quarantine
        )
    assert ids(alerts.read()) == expected
    quarantined = to_tuples(spark.read.parquet(feed.quarantine), "msg_id", "reason")
    assert sorted(quarantined) == [
        (n, "behind_watermark") for n in range(4) if n not in expected
    ]


def test_cascade_loses_no_alerts_as_watermark_advances_through_window(feed):
    rows = [
        make_txn(n, second, lon=10 * (n % 2))
        for n, second in enumerate((-5, 0, 20, 40, 50))
    ]
    feed.send(rows)
    for second in (90, 125):
        feed.send([], clock=at(second))
        journal = feed.run(
            start_detector, feed.sink, feed.quarantine, journal=feed.target
        )
    assert ids(journal.read()) == [1, 1, 2, 2, 3, 3, 4]


def test_console_tap_prints_payment_fields_of_valid_messages(feed, capsys):
    late_txn = make_txn(1, 5, user=4, card=17, lat=52.25, lon=-21, value=1.5, lag=900)
    feed.send([late_txn, make_txn(2, 5, lat=91)], clock=at(0))
    feed.run(StreamRun.timely_payments, feed.quarantine, tap=console_tap)
    assert capsys.readouterr().out == (
        "card_id=17 user_id=4 latitude=52.25 longitude=-21.0 value=1.5 card_limit=100.0"
        " ts=2024-03-01 00:00:05\n"
    )


def test_decisions_across_restarts(spark, tmp_path, feed):
    tap = make_text_tap(f"{tmp_path}/tap")
    decision_log = feed.run_with_restarts(
        log_decisions, feed.target, feed.quarantine, tap=tap
    )
    high_speed_txns = brute_force.find_high_speed_txns(ON_TIME_ROWS)
    flag_counts = Counter(
        row.txn_id
        for row in [
            *high_speed_txns,
            *brute_force.find_high_frequency_txns(high_speed_txns),
        ]
    )
    flag_counts.update({txn_id for _, txn_id in brute_force.cascade(ON_TIME_ROWS)})
    decisions_by_id = {
        row.txn_id: ("judged", flag_counts[row.txn_id]) for row in ON_TIME_ROWS
    }
    assert_same_rows(
        decision_log,
        [
            (txn_id, *decisions_by_id.get(txn_id, ("untimely", None)))
            for txn_id, *_ in ROWS
        ],
    )
    assert spark.read.text(f"{tmp_path}/tap").count() == len(ROWS)


def test_state_input_is_one_row_per_user_and_window_with_sparse_ids(spark, feed):
    rows = [row._replace(txn_id=row.txn_id * 10**9) for row in ON_TIME_ROWS[:400]]
    feed.send(rows, MAX_TIMESTAMP)
    alerts = feed.run(live_rules.watch_travel, feed.target, feed.quarantine)
    assert ids(alerts.read()) == sorted(
        row.txn_id for row in brute_force.find_high_speed_txns(rows)
    )
    visits = aggregate_user_visits(
        with_event_time(frame(spark, rows), 60), WindowSpan(60)
    )
    assert (
        visits.count()
        == len({(row.user_id, row.ts.replace(second=0)) for row in rows})
        < 100
    )


def test_travel_rule_does_not_write_state_row_per_user_and_minute(spark, feed):
    rows = [
        make_txn(n, 60 * (n // 100), user=n % 100, lon=n // 100) for n in range(300)
    ]
    feed.send(rows, MAX_TIMESTAMP)
    alerts = feed.run(live_rules.watch_travel, feed.target, feed.quarantine)
    assert ids(alerts.read()) == list(range(100, 300))
    progress_reports = feed.last_run.queries["travel"].recentProgress
    state_updates = sum(
        state.numRowsUpdated
        for report in progress_reports
        for state in report.stateOperators
    )
    expected_state_updates = 4  # Three one-minute windows plus the heartbeat.
    assert state_updates == expected_state_updates
    locations = read_checkpointed_locations(spark, f"{feed.checkpoint}/travel")
    assert_same_rows(
        locations, [(user_id, 0.0, 2.0, at(120)) for user_id in range(100)]
    )


def test_load_split_across_two_micro_batches_loses_no_alerts(spark, feed):
    feed.source = FolderTopic(spark, feed.source.folder.path)
    feed.send([], clock=at(-900))
    with StreamRun(spark, feed.checkpoint) as run:
        run.require_unchanged(staged_files=2)
        run.timely_payments(feed.source, feed.quarantine)
    messages = frame(spark, map(message, ON_TIME_ROWS), schema.MESSAGES_SCHEMA)
    feed.source.publish(
        messages.union(heartbeat(spark, MAX_TIMESTAMP)).repartition(8), "shuffled"
    )
    alerts = feed.run(live_rules.watch_travel, feed.target, feed.quarantine)
    progress_reports = feed.last_run.queries["travel"].recentProgress
    assert sum(report.numInputRows > 0 for report in progress_reports) == 2
    assert ids(alerts.read()) == sorted(
        row.txn_id for row in brute_force.find_high_speed_txns(ON_TIME_ROWS)
    )


@pytest.mark.parametrize("publisher", ["archive", "charges"])
def test_published_topics_can_be_read_in_small_batches(spark, feed, publisher):
    txns = frame(spark, ROWS)
    eight_partition_conf = {
        "spark.sql.shuffle.partitions": 8,
        "spark.sql.adaptive.enabled": False,
    }
    with using_settings(spark, eight_partition_conf):
        if publisher == "archive":
            publishing.republish_transactions(txns, feed.source, "all")
        else:
            charges = txns.selectExpr(
                "txn_id AS charge_id", "user_id AS card_id", "value", "ts"
            )
            user_ids = txns.select("user_id").distinct()
            cards = user_ids.selectExpr(
                "user_id AS card_id", "user_id", "1D AS card_limit"
            )
            users = user_ids.selectExpr(
                "user_id", "0D AS home_latitude", "0D AS home_longitude"
            )
            quarantine_path = f"{feed.quarantine}-of-charges"
            publishing.publish_charges(
                charges, cards, users, feed.source, quarantine_path, "all"
            )
    feed.send([], MAX_TIMESTAMP)
    feed.source.files_per_batch = 2
    alerts = feed.run(live_rules.watch_frequency, feed.target, feed.quarantine)
    assert feed.last_run.ledger.read().count() >= 4
    assert ids(alerts.read()) == sorted(
        row.txn_id for row in brute_force.find_high_frequency_txns(ROWS)
    )


@pytest.mark.parametrize("thresholds", [Thresholds(), Thresholds(window_s=77)])
def test_archive_replay_detects_bursts_before_unix_epoch(spark, tmp_path, thresholds):
    start_offsets = [
        datetime(year, 6, 1, tzinfo=timezone.utc) - at(0) for year in (1, 1969, 1970)
    ]
    rows = [
        make_txn(100 * burst + n, offset.total_seconds() + 9 * n, lon=10 * (n % 2))
        for burst, offset in enumerate(start_offsets)
        for n in range(12)
    ]
    archive = frame(spark, rows).coalesce(1)
    alerts = replay_archive(
        archive, str(tmp_path), ReplayConfig(3, 1), thresholds=thresholds
    ).read()
    ts_by_id = {row.txn_id: row.ts for row in rows}
    expected = [
        (ts_by_id[txn_id],) for _, txn_id in brute_force.cascade(rows, thresholds)
    ]
    assert {ts.year for (ts,) in expected} == {1, 1969, 1970}
    assert_same_rows(alerts.select("ts"), expected)


def test_republished_alerts_are_deduplicated(feed):
    label = {"anomaly": LIMIT.label}
    feed.send([make_txn(1, 0), make_txn(1, 0), make_txn(2, 0)], **label)
    feed.send([make_txn(1, 0, lag=300), make_txn(3, 0)], **label)
    alerts = feed.run(ingestion.receive_alerts, feed.target, feed.quarantine)
    assert ids(alerts.read(), "msg_id") == [1, 2, 3]


class FailAfterPublishSink:
    """A sink that fails the job immediately after publishing its first non-empty batch."""

    def __init__(self, topic):
        self.topic = topic

    def publish(self, messages, load_id):
        self.topic.publish(messages, load_id)
        if not self.topic.read(load_id).isEmpty():
            raise RuntimeError("power cut")
        return True


def test_failure_between_publish_and_checkpoint_does_not_duplicate_alerts(feed):
    feed.send(ROWS[:1_230])
    with pytest.raises(Exception, match="power cut"):
        feed.run(start_detector, FailAfterPublishSink(feed.sink), feed.quarantine)
    count_before_restart = feed.sink.read().count()
    feed.send(ROWS[1_230:], MAX_TIMESTAMP)
    feed.run(start_detector, feed.sink, feed.quarantine)
    txns_by_id = {row.txn_id: row for row in ROWS}
    flagged_txns = [
        txns_by_id[txn_id] for _, txn_id in brute_force.cascade(ON_TIME_ROWS)
    ]
    assert 0 < count_before_restart < len(flagged_txns)
    assert_same_rows(
        received(feed.sink), [(*row[1:7], LIMIT.label, row.ts) for row in flagged_txns]
    )


def test_saved_location_is_initial_origin_unless_newer_than_txn(spark, feed):
    distant_txns = [make_txn(0, 0, user=user_id, lon=90) for user_id in (1, 3, 900)]
    saved_locations = frame(spark, [*distant_txns, make_txn(0, 11, user=2)])
    first_batch = [
        make_txn(1, 10),
        make_txn(2, 20),
        make_txn(3, 10, user=2, lon=90),
        make_txn(4, 0, user=3),
    ]
    second_batch = [
        make_txn(5, 500, lon=90),
        make_txn(6, 500, user=2, lon=90),
        make_txn(7, 500, user=900),
    ]
    for rows, heartbeat_ts in ((first_batch, at(200)), (second_batch, MAX_TIMESTAMP)):
        feed.send(rows, heartbeat_ts)
        alerts = feed.run(
            live_rules.watch_travel, feed.target, feed.quarantine, saved=saved_locations
        )
    from_store = dict(to_tuples(alerts.read(), "txn_id", "from_store"))
    assert from_store == {1: True, 4: True, 5: False, 7: True}


def test_window_is_emitted_once_and_only_after_closing(feed):
    def run_and_get_alert_ids():
        return ids(
            feed.run(live_rules.watch_frequency, feed.target, feed.quarantine).read()
        )

    feed.send(
        [make_txn(n, n) for n in range(4)] + [make_txn(8, 900, lag=-800)], clock=at(118)
    )
    assert run_and_get_alert_ids() == []
    assert feed.last_run.set_aside == {"early": 1}
    feed.send(
        [make_txn(4, 59, lag=59.9), make_txn(4, 59, lag=59.9), make_txn(9, 59, lag=60)],
        clock=at(120),
    )
    assert run_and_get_alert_ids() == [0, 1, 2, 3, 4]
    assert feed.last_run.set_aside == {"late": 1}
    assert run_and_get_alert_ids() == [0, 1, 2, 3, 4]


@pytest.mark.parametrize("per_trigger", [True, False])
def test_limit_rule_evicts_expired_state_across_restarts(feed, per_trigger):
    alerts = feed.run_with_restarts(
        live_rules.watch_limits, feed.target, feed.quarantine, per_trigger=per_trigger
    )
    flagged_ids = [
        txn_id for _, txn_id in brute_force.find_limit_breaches(ON_TIME_ROWS)
    ]
    assert ids(alerts) == sorted(flagged_ids if per_trigger else set(flagged_ids))
    (state,) = feed.last_run.queries["limits"].lastProgress.stateOperators
    last_heartbeat_window_count = 2 if per_trigger else 3
    assert state.numRowsTotal == last_heartbeat_window_count


def test_ingestion_across_restarts(feed):
    history = feed.run_with_restarts(
        ingestion.ingest_messages, feed.target, feed.quarantine
    )
    assert_same_rows(history, ROWS)


def test_resends_are_deduplicated_across_restarts(feed):
    feed.send([make_txn(1, 0, lat=0.0), make_txn(2, 0, lag=1), make_txn(3, 1, lag=1)])
    feed.run(ingestion.drop_resends, feed.target, feed.quarantine)
    feed.send(
        [make_txn(4, 0, lat=-0.0, lag=59), make_txn(5, 0, value=1, lag=59)],
        clock=at(500),
    )
    payments = feed.run(ingestion.drop_resends, feed.target, feed.quarantine).read()
    assert sorted(to_tuples(payments, "ts", "value")) == [
        (at(0), 1),
        (at(0), 150),
        (at(1), 150),
    ]
    (state,) = feed.last_run.queries["payments"].lastProgress.stateOperators
    assert state.numRowsTotal == 1


def test_last_locations_across_restarts(feed):
    locations = feed.run_with_restarts(monitoring.track_last_locations, feed.target)
    latest_txn_id_by_user = {
        row.user_id: row.txn_id for row in brute_force.in_order(ROWS)
    }
    assert_same_rows(
        locations.select("user_id", "txn_id"), latest_txn_id_by_user.items()
    )


def test_per_minute_traffic_across_restarts(feed):
    traffic = feed.run_with_restarts(
        monitoring.watch_traffic, feed.target, feed.quarantine
    )
    expected = Counter(row.ts.replace(second=0) for row in ON_TIME_ROWS)
    assert_same_rows(traffic.select("window_start", "txns"), expected.items())


@pytest.mark.parametrize("quiet_s", [600, 25])
def test_notices_are_throttled_across_restarts(feed, quiet_s):
    label = {"anomaly": LIMIT.label}
    notices = feed.run_with_restarts(
        monitoring.send_notices, feed.target, quiet_s, extra=label
    )
    cooldown_end_by_user, expected = {}, []
    for row in ROWS:
        if row.arrived_at >= cooldown_end_by_user.get(row.user_id, row.arrived_at):
            cooldown_end_by_user[row.user_id] = row.arrived_at + timedelta(
                seconds=quiet_s
            )
            expected.append(
                (row.txn_id, row.user_id, row.card_id, LIMIT.label, row.arrived_at)
            )
    assert_same_rows(notices, expected)


def test_user_state_is_evicted_after_cooldown(spark, feed):
    def run_and_get_state_user_ids(rows, heartbeat_s):
        feed.send(rows, at(heartbeat_s), anomaly=LIMIT.label)
        feed.run(monitoring.send_notices, feed.target)
        return ids(read_user_state(spark, f"{feed.checkpoint}/notices"), "user_id")

    assert run_and_get_state_user_ids(
        [make_txn(1, 0), make_txn(2, 0, user=9_000), make_txn(3, 500, user=2)], 650
    ) == [1, 2, 9_000]
    assert run_and_get_state_user_ids([], 700) == [2]


def test_alert_volume_across_restarts_and_heartbeats(feed):
    feed.send([], clock=at(-4_000))
    label = {"anomaly": ""}
    hourly_volume = feed.run_with_restarts(
        monitoring.watch_alert_volume, feed.target, extra=label
    )
    expected = Counter(
        row.arrived_at.replace(minute=0, second=0, microsecond=0) for row in ROWS
    )
    assert_same_rows(hourly_volume.select("hour_start", "messages"), expected.items())


EXTREME_HOURS = [
    datetime(year, 12, 31, 23, tzinfo=timezone.utc) for year in (1, 1969, 9999)
]


def send_two_alerts_at_end_of_each_hour(feed, hours):
    for n, hour in enumerate(hours):
        start_s = (hour - at(0)).total_seconds()
        rows = [
            make_txn(10 * n, start_s + 3_550, lag=0),
            make_txn(10 * n + 1, start_s + 3_590, lag=0),
        ]
        feed.send(
            rows, MAX_TIMESTAMP if hour is hours[-1] else None, anomaly=LIMIT.label
        )


def test_notices_handle_extreme_timestamps(feed):
    send_two_alerts_at_end_of_each_hour(feed, EXTREME_HOURS)
    assert ids(feed.run(monitoring.send_notices, feed.target).read(), "msg_id") == [
        0,
        10,
        20,
    ]


def test_alert_volume_handles_extreme_timestamps(feed):
    send_two_alerts_at_end_of_each_hour(feed, EXTREME_HOURS)
    hourly_volume = feed.run(monitoring.watch_alert_volume, feed.target).read()
    assert_same_rows(
        hourly_volume.select("hour_start", "messages"),
        [(hour, 2) for hour in EXTREME_HOURS],
    )


def test_health_accounts_for_every_message_and_alert(spark, tmp_path, feed):
    messages = frame(
        spark, [*map(message, ROWS), (9_999, at(0), "{")], schema.MESSAGES_SCHEMA
    )
    feed.source = replay(
        messages, str(tmp_path / "replay"), ReplayConfig(batches=2, tasks=8)
    )
    feed.run(start_detector, feed.sink, feed.quarantine)
    health = compute_detector_health(feed.last_run, feed.source, feed.sink)
    batches = records(health.orderBy("batch_id"))

    def sum_metric(name):
        return sum(batch[name] for batch in batches)

    assert (sum_metric("messages"), sum_metric("bad_messages")) == (len(ROWS) + 1, 1)
    assert sum_metric("untimely_messages") == len(ROWS) - len(ON_TIME_ROWS)
    assert sum_metric("dropped_by_watermark") == 0
    assert sum_metric("alerts") == len(brute_force.cascade(ON_TIME_ROWS))
    assert batches[0]["backlog_messages"] > batches[-1]["backlog_messages"] == 0
    assert all(
        b["max_latency_s"] >= b["mean_latency_s"] > 0 for b in batches if b["alerts"]
    )


def test_health_counts_dropped_payments_and_records_every_batch(spark, feed):
    for n in range(5):
        feed.send([make_txn(1_000 + n, 900 + n)])
    feed.send([make_txn(n, n % 50) for n in range(500)])
    with using_settings(spark, {"spark.sql.streaming.numRecentProgressUpdates": 3}):
        with StreamRun(spark, feed.checkpoint) as run:
            start_detector(run, feed.source, feed.sink, feed.quarantine)
            health = record_health(run, feed.source, feed.sink, feed.target, every_s=1)
    actual = to_tuples(health.read(), "batch_id", "messages", "dropped_by_watermark")
    assert sorted(actual) == [*((n, 1, 0) for n in range(5)), (5, 500, 500)]
    assert run.set_aside == {"behind_watermark": 500}


def test_run_leaves_session_config_unchanged(spark, feed):
    original_conf = spark.conf.getAll
    feed.run(ingestion.ingest_messages, feed.target, feed.quarantine)
    assert spark.conf.getAll == original_conf


def test_restart_with_different_shuffle_partitions_loses_no_alerts(spark, feed):
    rows = [
        make_txn(100 * u + n, n, user=u, lon=10 * (n % 2))
        for u in range(9)
        for n in range(14)
    ]
    feed.send(rows[::2])
    feed.run(live_rules.watch_travel, feed.target, feed.quarantine)
    feed.send(rows[1::2], MAX_TIMESTAMP)
    with using_settings(spark, {"spark.sql.shuffle.partitions": 1}):
        alerts = feed.run(live_rules.watch_travel, feed.target, feed.quarantine)
    assert ids(alerts.read()) == sorted(
        row.txn_id for row in brute_force.find_high_speed_txns(rows)
    )


def test_restart_with_different_window_duration_is_rejected(feed):
    feed.run(live_rules.watch_frequency, feed.target, feed.quarantine)
    feed.run(
        live_rules.watch_frequency,
        feed.target,
        feed.quarantine,
        Thresholds(max_count=9),
    )
    with pytest.raises(ValueError, match="window_s=60"):
        feed.run(
            live_rules.watch_frequency,
            feed.target,
            feed.quarantine,
            Thresholds(window_s=30),
        )


def test_unknown_mode_raises_before_starting_queries(feed):
    with pytest.raises(ValueError, match="mode"):
        feed.run(start_detector, feed.sink, feed.quarantine, mode="some")
    assert not feed.last_run.queries
