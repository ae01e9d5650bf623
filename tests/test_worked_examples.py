"""Test reports against hand-calculated results for small synthetic transaction sets."""

import math
from datetime import date

import pytest

from cardsieve import schema
from cardsieve.jobs import alert_tables
from cardsieve.operators import (
    cards,
    casework,
    enrichment,
    feed_quality,
    frequency,
    lateness,
    limit_lists,
    locations,
    maps,
    travel,
    tuning,
)
from cardsieve.operators.arrival_limits import (
    FEED_COLUMN,
    limit_alerts_in_arrival_order,
)
from cardsieve.rules import TRAVEL
from tests.support import assert_same_rows, at, frame, ids, make_txn

KM_PER_DEGREE = 6371 * math.pi / 180
LEAP_DAY = date(2024, 2, 29)
FIRST = date(2024, 3, 1)

# User 1 moves 10 degrees every 10 seconds, always over the limit. User 2 has one transaction within the limit.
EXAMPLE_TRANSACTIONS = [
    *(make_txn(n, 10 * n, lon=10 * (n % 2)) for n in range(5)),
    make_txn(9, 0, user=2, value=40),
]
TRAVEL_SPEED_KMH = 10 * KM_PER_DEGREE * 360

FLAGGED_SCHEMA = f"{schema.TRANSACTIONS_SCHEMA}, by_travel BOOLEAN, by_frequency BOOLEAN, by_limit BOOLEAN"


@pytest.fixture
def story(spark):
    return frame(spark, EXAMPLE_TRANSACTIONS)


def flagged(spark, *rows_with_flags):
    rows = [
        (*row, *(flag in flags for flag in "tfl")) for row, flags in rows_with_flags
    ]
    return frame(spark, rows, FLAGGED_SCHEMA)


def test_lists_over_limit_txns_in_trailing_window(spark):
    rows = [
        make_txn(1, 0),
        make_txn(2, 1, value=100),
        make_txn(4, 59),
        make_txn(3, 59, limit=99),
        make_txn(5, 60, value=1),
    ]
    over_limit_df = limit_lists.trailing_over_limit(frame(spark, rows)).drop(
        "card_id", "ts"
    )
    expected = {1: [1], 2: [1], 3: [1, 2, 3], 4: [1, 3, 4], 5: [3, 4]}
    assert_same_rows(
        over_limit_df,
        [
            (txn_id, len(listed_ids), listed_ids)
            for txn_id, listed_ids in expected.items()
        ],
    )


def test_computes_movement_legs(spark):
    rows = [
        make_txn(1, 0, lon=179.5),
        make_txn(3, 1_800, lon=-178.5),
        make_txn(2, 1_800, card=7, lon=-179.5),
    ]
    expected = [
        (2, 1, 1, KM_PER_DEGREE, 1_800, 2 * KM_PER_DEGREE),
        (3, 2, 1, KM_PER_DEGREE, 0, TRAVEL_SPEED_KMH),
    ]
    assert_same_rows(travel.compute_movement_legs(frame(spark, rows)), expected)


def test_counts_distinct_txns_per_minute(spark):
    rows = [
        make_txn(1, -1),
        make_txn(2, 0),
        make_txn(3, 59),
        make_txn(3, 59),
        make_txn(4, 60),
    ]
    expected = [
        (1, at(start), at(start + 60), count)
        for start, count in {-60: 1, 0: 2, 60: 1}.items()
    ]
    assert_same_rows(frequency.count_txns_per_window(frame(spark, rows)), expected)


def test_computes_distance_from_home(spark):
    users_df = frame(
        spark, [(1, 90.0, 0.0), (2, 91.0, 0.0), (3, 0.0, None)], schema.USERS_SCHEMA
    )
    txns_df = frame(spark, [make_txn(user, 0, user=user) for user in (1, 2, 3, 4)])
    distances_df = locations.with_home_distance(txns_df, users_df).select(
        "txn_id", "home_km"
    )
    assert_same_rows(
        distances_df, [(1, 90 * KM_PER_DEGREE), (2, None), (3, None), (4, None)]
    )


def test_detects_sliding_window_bursts(spark):
    seconds_by_user = {1: (30, 50, 70, 89), 2: (30, 50, 70, 90), 3: (0, 1, 2, 59)}
    rows = [
        make_txn(100 * user + s, s, user=user)
        for user in seconds_by_user
        for s in seconds_by_user[user]
    ]
    bursts_df = frequency.detect_sliding_window_bursts(frame(spark, rows)).select(
        "user_id", "missed_by_rule"
    )
    assert_same_rows(bursts_df, [(1, True), (3, False)] * 4)


def test_position_spike_requires_feasible_travel_from_previous_to_next_txn(spark):
    lons_by_user = {1: (0, 90, 0), 2: (0, 90, 180)}
    rows = [
        make_txn(10 * u + n, 60 * n, user=u, lon=lons_by_user[u][n])
        for u in lons_by_user
        for n in range(3)
    ]
    assert_same_rows(
        travel.detect_position_spikes(frame(spark, rows)),
        [(11, 1, 10, 12, 90 * KM_PER_DEGREE)],
    )


def test_aggregates_travel_corridors(story):
    expected = [
        (0, 0, 0, 10, 2, 1, TRAVEL_SPEED_KMH),
        (0, 10, 0, 0, 2, 1, TRAVEL_SPEED_KMH),
    ]
    assert_same_rows(maps.aggregate_travel_corridors(story), expected)


def test_builds_alert_grid_map(spark):
    txns_df = frame(
        spark, [*EXAMPLE_TRANSACTIONS, make_txn(8, 0, user=3, lat=-0.01, lon=-1)]
    )
    expected = [
        (0, 0, 4, 2, 3, 3, 0.75),
        (0, 10, 2, 2, 2, 2, 1.0),
        (-1, -1, 1, 0, 0, 0, 0.0),
    ]
    assert_same_rows(maps.build_alert_grid_map(txns_df), expected)


def test_computes_daily_limit_usage(spark):
    rows = [
        make_txn(1, -1, value=5, limit=0),
        make_txn(2, 0),
        make_txn(3, 1, value=100),
        make_txn(4, 2, value=-30),
    ]
    expected = [(1, LEAP_DAY, 1, 5.0, 1, 5.0, None), (1, FIRST, 3, 250.0, 1, 50.0, 1.5)]
    assert_same_rows(cards.card_daily_limit_usage(frame(spark, rows)), expected)


def test_starts_new_incident_only_when_gap_exceeds_ten_minutes(spark):
    flagged_df = flagged(
        spark,
        (make_txn(1, 0), "t"),
        (make_txn(2, 600, card=7), "tl"),
        (make_txn(3, 1_201), "f"),
    )
    assert_same_rows(
        casework.group_alerts_into_incidents(flagged_df),
        [
            (1, 1, at(0), at(600), 2, 2, 2, 0, 1, 300.0),
            (3, 1, at(1_201), at(1_201), 1, 1, 0, 1, 0, 150.0),
        ],
    )


def test_ranks_users_by_rule_count_then_txn_count_then_id(spark):
    user_flags = [(5, "tl"), (4, "f"), (4, "f"), (3, "t"), (2, "l")]
    flagged_df = flagged(
        spark,
        *(
            (make_txn(n, 0, user=user), flags)
            for n, (user, flags) in enumerate(user_flags)
        ),
    )
    expected = [(FIRST, 1, 5, 2, 1), (FIRST, 2, 4, 1, 2), (FIRST, 3, 2, 1, 1)]
    assert_same_rows(casework.riskiest_users_daily(flagged_df, top=3), expected)


def test_finds_cards_with_repeat_alerts(spark):
    history_df = frame(
        spark, [make_txn(1, -90), make_txn(2, -80), make_txn(3, -70, card=2)]
    )
    current_df = flagged(
        spark,
        (make_txn(4, 5), "t"),
        (make_txn(5, 3), "l"),
        (make_txn(6, 0, card=3), "t"),
    )
    assert_same_rows(
        casework.repeat_alerted_cards(history_df, current_df),
        [(1, 2, at(-80), 2, at(3))],
    )


def test_finds_registry_mismatches(spark):
    registry_rows = [(1, 1, 100.0), (2, 9, 5.0), (3, None, 5.0), (4, None, None)]
    txns_df = frame(spark, [make_txn(card, 0, card=card) for card in range(1, 6)])
    mismatches_df = enrichment.find_registry_mismatches(
        txns_df, frame(spark, registry_rows, schema.CARDS_SCHEMA)
    )
    expected = [(2, "other_user"), (3, "other_limit"), (5, "unknown_card")]
    assert_same_rows(mismatches_df.select("txn_id", "problem"), expected)


def test_sweeps_speed_thresholds(story):
    sweep_df = tuning.sweep_speed_thresholds(story, (400_301, 400_302), (1_111, 1_112))
    assert_same_rows(sweep_df.filter("flagged_txns > 0"), [(400_301, 1_111, 4, 1)])


def test_sweeps_frequency_thresholds(story):
    expected = [(30, 2, 1, 3, 1), (30, 5, 0, 0, 0), (60, 2, 1, 5, 1), (60, 5, 0, 0, 0)]
    assert_same_rows(
        tuning.sweep_frequency_thresholds(story, (30, 60), (2, 5)), expected
    )


def test_sweeps_limit_thresholds(story):
    expected = [
        (30, 3, 3, 9, 5, 1),
        (30, 5, 0, 0, 0, 0),
        (60, 3, 3, 12, 5, 1),
        (60, 5, 1, 5, 5, 1),
    ]
    assert_same_rows(tuning.sweep_limit_thresholds(story, (30, 60), (3, 5)), expected)


def test_computes_cascade_funnel(story):
    assert_same_rows(tuning.compute_cascade_funnel(story), [(FIRST, 6, 4, 4, 4, 3 + 4)])


def test_computes_rule_overlap(story):
    assert_same_rows(
        tuning.compute_rule_overlap(story),
        [
            (True, True, True, 4, 1, 600.0),
            (False, True, True, 1, 1, 150.0),
            (False, False, False, 1, 1, 40.0),
        ],
    )


def test_computes_precision_and_recall(spark, story):
    verdicts = {0: True, 1: True, 2: False, 3: None, 9: True, 404: True}
    verdicts_df = frame(
        spark,
        [(*verdict, at(99)) for verdict in verdicts.items()],
        schema.VERDICTS_SCHEMA,
    )
    expected = [(rule, 4, 1, 1, 2, 1 / 2, 1 / 3) for rule in ("travel", "cascade")]
    expected += [
        (rule, 5, 2, 1, 1, 2 / 3, 2 / 3) for rule in ("frequency", "limit", "any")
    ]
    assert_same_rows(tuning.compute_rule_precision_recall(story, verdicts_df), expected)


def test_computes_daily_feed_quality(spark):
    rows = [
        make_txn(1, 0),
        make_txn(1, 0),
        make_txn(2, 0, lag=60),
        make_txn(3, 0, lat=91),
        make_txn(4, 9, user=2, lag=-1),
    ]
    lookup_dfs = frame(spark, [(1, 1, 9.0)], schema.CARDS_SCHEMA), frame(
        spark, [(1, 0.0, 0.0)], schema.USERS_SCHEMA
    )
    report_df = feed_quality.compute_daily_feed_quality(frame(spark, rows), *lookup_dfs)
    assert_same_rows(report_df, [(FIRST, 5, 4, 1, 1, 1, 1, 1, 1)])


def test_detects_late_rows_behind_watermark(spark):
    # The second row's event time is in the future, so the high-water mark stays at second 130.
    arrivals = {130: 130, 900: 131, 70: 132, 69: 133, 59: 134}
    txns_df = frame(
        spark, [make_txn(s, s, lag=arrival - s) for s, arrival in arrivals.items()]
    )
    expected_late = [
        (69, 1, at(69), at(70), 1, False),
        (59, 1, at(59), at(70), 11, True),
    ]
    assert_same_rows(lateness.late_rows(txns_df), expected_late)
    sweep_df = lateness.sweep_watermark_delays(txns_df, (59, 60, 71))
    assert_same_rows(sweep_df, [(59, 3, 1, 0.6), (60, 2, 1, 0.4), (71, 0, 0, 0.0)])


def test_compares_travel_by_event_and_arrival_order(spark):
    txns_df = frame(
        spark,
        [make_txn(1, 0), make_txn(2, 10, lon=90, lag=50), make_txn(3, 20, lon=90)],
    )
    expected = [(2, 1, True, False), (3, 1, False, True)]
    assert_same_rows(lateness.compare_travel_by_ordering(txns_df), expected)


def test_compares_frequency_by_event_and_arrival_time(spark):
    txns_df = frame(
        spark,
        [make_txn(0, 0), *(make_txn(n, 59, lag=1) for n in (1, 2, 3)), make_txn(4, 60)],
    )
    expected = [(0, 1, 4, 1, "event"), (4, 1, 1, 4, "arrival")]
    expected += [(n, 1, 4, 4, "both") for n in (1, 2, 3)]
    assert_same_rows(lateness.compare_frequency_by_time_basis(txns_df), expected)


def test_evaluates_limit_rule_in_arrival_order(spark):
    rows = [
        make_txn(
            1, 500, lag=-500
        ),  # Alerted on even though its event time is after every triggering row's.
        make_txn(2, 10),
        make_txn(3, 69),  # Triggers alerts for 1, 2 and 3.
        make_txn(
            4, 70
        ),  # Triggers alerts for 1, 3 and 4; 2 is a minute older, so outside the window.
        make_txn(5, 71, limit=150),  # Triggers no alerts.
        make_txn(
            6, 120
        ),  # Triggers alerts for 3 to 6; 1 has been evicted from the buffer.
    ]
    alerts_df = limit_alerts_in_arrival_order(
        frame(spark, rows).selectExpr("*", f"0 AS {FEED_COLUMN}")
    )
    assert_same_rows(
        alerts_df.select("txn_id", "alerts"), enumerate([2, 1, 3, 2, 1, 1], start=1)
    )


def test_late_row_merge_reevaluates_only_affected_users_and_cards(
    spark, tmp_path, monkeypatch
):
    on_time_rows = [
        make_txn(10 * u + n, 60 * n, user=u, lon=90 * (n > 0))
        for u in (1, 2)
        for n in (0, 2)
    ]
    archive_df = frame(spark, [*on_time_rows, make_txn(11, 60, lon=90, lag=900)])
    table = alert_tables.open_alert_table(spark, str(tmp_path))
    alert_tables.load_timely_alerts(archive_df, table)
    evaluated_ids = []
    original_detect = alert_tables.detect_all
    monkeypatch.setattr(
        alert_tables,
        "detect_all",
        lambda *args: evaluated_ids.extend(ids(args[0])) or original_detect(*args),
    )
    changes_df = alert_tables.merge_late_rows(archive_df, table).select(
        "txn_id", "merge_action"
    )
    assert_same_rows(changes_df, [(11, "inserted"), (12, "deleted"), (22, "kept")])
    assert evaluated_ids == [10, 11, 12]
    assert ids(table.read(), "anomaly") == [TRAVEL.label] * 2
