"""Test that each predefined query with a SQL equivalent returns the same result as that SQL."""

import pytest

from cardsieve.operators.sample import MIN_SLICE_ROWS_CONF
from cardsieve.plans import (
    cards,
    casework,
    feed,
    live,
    messaging,
    places,
    rules,
    tuning,
    upkeep,
)
from cardsieve.session import using_settings
from tests.support import assert_same_rows

QUERY_SQL_PAIRS = [
    (rules.cascade_alerts, rules.CASCADE_ALERTS_SQL),
    (rules.all_rule_alerts, rules.ALL_RULE_ALERTS_SQL),
    (rules.impossible_travel, rules.IMPOSSIBLE_TRAVEL_SQL),
    (rules.frequent_transactions, rules.FREQUENT_TRANSACTIONS_SQL),
    (rules.limit_breaches_per_trigger, rules.LIMIT_BREACHES_PER_TRIGGER_SQL),
    (rules.limit_breaches_once, rules.LIMIT_BREACHES_ONCE_SQL),
    (rules.movement_legs, rules.MOVEMENT_LEGS_SQL),
    (rules.user_minute_counts, rules.USER_MINUTE_COUNTS_SQL),
    (rules.trailing_over_limit, rules.TRAILING_OVER_LIMIT_SQL),
    (rules.user_velocity, rules.USER_VELOCITY_SQL),
    (rules.sliding_minute_bursts, rules.SLIDING_MINUTE_BURSTS_SQL),
    (rules.position_spikes, rules.POSITION_SPIKES_SQL),
    (places.last_locations, places.LAST_LOCATIONS_SQL),
    (places.distance_from_home, places.DISTANCE_FROM_HOME_SQL),
    (places.travel_corridors, places.TRAVEL_CORRIDORS_SQL),
    (places.alert_grid_map, places.ALERT_GRID_MAP_SQL),
    (places.travel_alert_hotspots, places.TRAVEL_ALERT_HOTSPOTS_SQL),
    (cards.enrich_charges, cards.ENRICH_CHARGES_SQL),
    (cards.locate_charges, cards.LOCATE_CHARGES_SQL),
    (cards.card_limit_history, cards.CARD_LIMIT_HISTORY_SQL),
    (cards.card_daily_limit_usage, cards.CARD_DAILY_LIMIT_USAGE_SQL),
    (cards.shared_card_groups, cards.SHARED_CARD_GROUPS_SQL),
    (tuning.cascade_funnel, tuning.CASCADE_FUNNEL_SQL),
    (tuning.rule_overlap, tuning.RULE_OVERLAP_SQL),
    (tuning.rule_precision_recall, tuning.RULE_PRECISION_RECALL_SQL),
    (tuning.speed_threshold_sweep, tuning.SPEED_THRESHOLD_SWEEP_SQL),
    (tuning.frequency_threshold_sweep, tuning.FREQUENCY_THRESHOLD_SWEEP_SQL),
    (tuning.limit_threshold_sweep, tuning.LIMIT_THRESHOLD_SWEEP_SQL),
    (feed.feed_quality_daily, feed.FEED_QUALITY_DAILY_SQL),
    (feed.late_rows_behind_watermark, feed.LATE_ROWS_BEHIND_WATERMARK_SQL),
    (feed.watermark_delay_sweep, feed.WATERMARK_DELAY_SWEEP_SQL),
    (feed.travel_in_arrival_order, feed.TRAVEL_IN_ARRIVAL_ORDER_SQL),
    (feed.frequency_by_arrival_clock, feed.FREQUENCY_BY_ARRIVAL_CLOCK_SQL),
    (feed.cascade_in_arrival_order, feed.CASCADE_IN_ARRIVAL_ORDER_SQL),
    (casework.alert_incidents, casework.ALERT_INCIDENTS_SQL),
    (casework.riskiest_users_daily, casework.RISKIEST_USERS_DAILY_SQL),
    (casework.repeat_alerted_cards, casework.REPEAT_ALERTED_CARDS_SQL),
    (messaging.ingest_messages_job, messaging.INGESTED_MESSAGES_SQL),
    (messaging.quarantine_bad_messages, messaging.BAD_MESSAGES_SQL),
    (messaging.receive_alerts_job, messaging.RECEIVED_ALERTS_SQL),
    (messaging.publish_cascade_alerts_job, messaging.PUBLISHED_CASCADE_ALERTS_SQL),
    (messaging.publish_detect_receive_job, messaging.REPLAYED_ALERTS_SQL),
    (upkeep.clean_history_job, upkeep.ROW_STATUSES_SQL),
    (upkeep.card_registry_upsert_job, upkeep.MERGED_REGISTRY_SQL),
    (upkeep.location_store_upsert_job, upkeep.MERGED_LOCATIONS_SQL),
    (upkeep.backfill_alerts_job, upkeep.BACKFILLED_ALERTS_SQL),
    (upkeep.merge_late_rows_job, upkeep.CORRECTED_ALERTS_SQL),
    (upkeep.collapse_repeated_alerts, upkeep.DISTINCT_ALERTS_SQL),
    (live.stream_cascade_job, live.STREAM_CASCADE_SQL),
    (live.stream_all_rules_job, live.STREAM_ALL_RULES_SQL),
    (live.stream_decision_log_job, live.DECISION_LOG_SQL),
    (live.hand_over_locations_job, live.CHECKPOINTED_LOCATIONS_SQL),
    (live.stream_impossible_travel, live.STREAM_IMPOSSIBLE_TRAVEL_SQL),
    (live.resume_travel_from_store_job, live.RESUMED_TRAVEL_SQL),
    (live.stream_frequent_transactions, live.STREAM_FREQUENT_TRANSACTIONS_SQL),
    (live.stream_limit_breaches, live.STREAM_LIMIT_BREACHES_SQL),
    (live.stream_limit_breaches_once, live.STREAM_LIMIT_BREACHES_ONCE_SQL),
    (live.stream_last_locations, places.LAST_LOCATIONS_SQL),
    (live.stream_minute_traffic, live.MINUTE_TRAFFIC_SQL),
    (live.stream_registry_check, live.REGISTRY_MISMATCHES_SQL),
    (live.stream_drop_resends, live.DISTINCT_PAYMENTS_SQL),
    (live.stream_alert_notices, live.ALERT_NOTICES_SQL),
    (live.stream_alert_volume, live.ALERT_VOLUME_SQL),
]


@pytest.mark.parametrize(
    "query, statement",
    QUERY_SQL_PAIRS,
    ids=[query.__name__ for query, _ in QUERY_SQL_PAIRS],
)
def test_query_matches_reference_sql(spark, awkward_dir, run_sql, query, statement):
    result_df = query(spark, awkward_dir)
    expected = run_sql(statement, awkward_dir)
    assert expected.num_rows > 0
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected)


SLICED_QUERY_SQL_PAIRS = [
    (query, statement)
    for query, statement in QUERY_SQL_PAIRS
    if query.__module__ in (rules.__name__, tuning.__name__, feed.__name__)
]


@pytest.mark.parametrize(
    "query, statement",
    SLICED_QUERY_SQL_PAIRS,
    ids=[query.__name__ for query, _ in SLICED_QUERY_SQL_PAIRS],
)
def test_query_matches_reference_sql_at_minimum_slice_size(
    spark, awkward_dir, run_sql, query, statement
):
    with using_settings(
        spark, {MIN_SLICE_ROWS_CONF: 1, "spark.sql.shuffle.partitions": 32}
    ):
        assert_same_rows(query(spark, awkward_dir), run_sql(statement, awkward_dir))
