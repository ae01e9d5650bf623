"""Test the three rules on boundary conditions and against their brute-force implementations."""

import random
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cardsieve.operators.cleaning import filter_valid_rows, deduplicate_transactions
from cardsieve.operators.detection import detect_all, detect_cascade, with_rule_flags
from cardsieve.operators.frequency import frequent_transactions
from cardsieve.operators.limit_counts import count_daily_limit_alerts
from cardsieve.operators.limit_lists import limit_breaches_per_trigger
from cardsieve.operators.limits import detect_limit_breaches
from cardsieve.operators.sample import MIN_SLICE_ROWS_CONF
from cardsieve.operators.travel import detect_impossible_travel
from cardsieve.rules import LIMIT, RULES, Thresholds
from cardsieve.session import using_settings
from tests import brute_force
from tests.awkward_feed import generate_bursts, with_duplicates, with_bad_records
from tests.support import assert_same_rows, frame, ids, to_tuples, make_txn


def payments(seconds, **columns):
    """Build one transaction per time offset, with IDs from 1. List arguments supply per-row values."""
    return [
        make_txn(
            n + 1,
            second,
            **{name: v[n] if isinstance(v, list) else v for name, v in columns.items()},
        )
        for n, second in enumerate(seconds)
    ]


def parametrize_cases(cases):
    return pytest.mark.parametrize("rows, expected", cases.values(), ids=cases)


@parametrize_cases(
    {
        "history spans cards and a flagged row moves it": (
            payments([0, 3600, 3660, 3720], card=[10, 10, 11, 10], lon=[0, 1, 2, 1]),
            [3, 4],
        ),
        "just above and just below the limit": (
            payments([0, 444, 889], lon=[0, 1, 2]),
            [2],
        ),
        "the same second counts as one": (payments([0] * 4, lon=[0, 0, 0.001, 1]), [4]),
        "short way over the antimeridian": (
            payments([0, 3600], lon=[179.9, -179.9]),
            [],
        ),
        "antipodes in a day": (payments([0, 86_400], lon=[0, 180]), []),
        "antipodes in 22 hours": (
            payments([0, 79_200], lat=[30, -30], lon=[10, -170]),
            [2],
        ),
        "other users are no origin": (payments([0, 1], user=[1, 2], lon=[0, 90]), []),
    }
)
def test_impossible_travel_rule(spark, rows, expected):
    assert ids(detect_impossible_travel(frame(spark, rows))) == expected


@parametrize_cases(
    {
        "four over two cards": (
            payments([0, 20, 40, 59], card=[10, 11, 10, 11]),
            [1, 2, 3, 4],
        ),
        "exactly three": (payments([0, 20, 40]), []),
        "split by the minute": (payments([57, 58, 59, 60]), []),
        "equal payments all count": (payments([5] * 4), [1, 2, 3, 4]),
    }
)
def test_frequency_rule(spark, rows, expected):
    assert ids(frequent_transactions(frame(spark, rows))) == expected


@parametrize_cases(
    {
        "a row within its limit triggers but is no member": (
            payments([0, 10, 20, 30, 40], value=[150, 150, 150, 50, 150]),
            [1, 1, 1, 2, 2, 2, 3, 3, 3, 5],
        ),
        "60 seconds old is out": (payments([0, 30, 60]), []),
        "59 seconds old is in, across minutes": (payments([590, 620, 649]), [1, 2, 3]),
        "equal to the limit": (payments([0, 1, 2], value=100), []),
        "the trigger's limit judges": (
            payments([0, 1, 2], value=80, limit=[100, 100, 50]),
            [1, 2, 3],
        ),
        "only the last of one second triggers": (payments([7] * 3), [1, 2, 3]),
        "a card spans users": (payments([0, 1, 2], card=5, user=[1, 2, 3]), [1, 2, 3]),
    }
)
def test_limit_rule(spark, rows, expected):
    assert ids(limit_breaches_per_trigger(frame(spark, rows))) == expected
    assert ids(detect_limit_breaches(frame(spark, rows))) == sorted(set(expected))


@parametrize_cases(
    {
        "passes all three": (
            payments([0, 10, 20, 30, 40], lon=[0, 10, 0, 10, 0]),
            [2, 2, 3, 3, 4, 4, 5],
        ),
        "only three survive travel": (
            payments([0, 10, 20, 30], lon=[0, 10, 0, 10]),
            [],
        ),
        "stationary": (payments([0, 10, 20, 30]), []),
        "no rows": ([], []),
    }
)
def test_cascade(spark, rows, expected):
    alerts = to_tuples(detect_cascade(frame(spark, rows)), "txn_id", "anomaly")
    assert sorted(alerts) == [(txn_id, LIMIT.label) for txn_id in expected]


def count_daily_breaches(rows, thresholds):
    date_by_txn_id = {row.txn_id: row.ts.date() for row in rows}
    member_ids = [
        member_id for _, member_id in brute_force.find_limit_breaches(rows, thresholds)
    ]
    flagged_counts = Counter(map(date_by_txn_id.get, set(member_ids)))
    alert_counts = Counter(map(date_by_txn_id.get, member_ids))
    return [(day, flagged_counts[day], alert_counts[day]) for day in alert_counts]


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    seed=st.integers(0, 1_000),
    slice_rows=st.sampled_from([1, 8, 150, 10**9]),
    thresholds=st.builds(
        Thresholds,
        max_kmh=st.sampled_from([900.0, 0.5, 1e6]),
        window_s=st.sampled_from([60, 1, 45, 300]),
        max_count=st.integers(1, 5),
        lookback_s=st.sampled_from([60, 1, 2, 121]),
        min_count=st.integers(1, 5),
    ),
)
def test_rules_match_brute_force_across_thresholds_and_slice_sizes(
    spark, seed, slice_rows, thresholds
):
    rows = generate_bursts(seed, size=1_200)
    txns = frame(spark, with_duplicates(rows)).repartition(seed % 5 + 1)
    with using_settings(spark, {MIN_SLICE_ROWS_CONF: slice_rows}):
        assert_same_rows(
            detect_all(txns, thresholds).select("txn_id", "anomaly"),
            brute_force.all_alerts(rows, thresholds),
        )
        assert_same_rows(
            detect_cascade(txns, thresholds).select("trigger_txn_id", "txn_id"),
            brute_force.cascade(rows, thresholds),
        )
        assert_same_rows(
            count_daily_limit_alerts(txns, thresholds),
            count_daily_breaches(rows, thresholds),
        )


@pytest.mark.parametrize("slice_rows", [1, 8])
def test_hot_key_with_sparse_breaches_and_changing_limit(spark, slice_rows):
    rng = random.Random(slice_rows)
    rows = [
        make_txn(
            txn_id,
            rng.choice((-61, -60, -59, -1, 0, 0, 0, 0, 0, 1, 58, 59, 60, 119)),
            value=rng.choices((10, 90, 150), (96, 3, 1))[0],
            limit=rng.choices((100, 200, 50), (60, 39, 1))[0],
        )
        for txn_id in range(600)
    ]
    txns = frame(spark, with_duplicates(rows))
    expected_pairs = brute_force.find_limit_breaches(rows)
    with using_settings(spark, {MIN_SLICE_ROWS_CONF: slice_rows}):
        assert_same_rows(
            limit_breaches_per_trigger(txns).select("trigger_txn_id", "txn_id"),
            expected_pairs,
        )
        assert (
            ids(detect_limit_breaches(txns))
            == sorted({member_id for _, member_id in expected_pairs})
            != []
        )
        assert_same_rows(
            count_daily_limit_alerts(txns), count_daily_breaches(rows, Thresholds())
        )


@pytest.mark.parametrize("slice_rows", [8, 10**9])
def test_hot_key_with_random_limit_per_txn(spark, slice_rows):
    rng = random.Random(slice_rows)
    rows = [
        make_txn(
            txn_id,
            rng.randint(-70, 70),
            value=rng.randrange(300),
            limit=rng.randrange(900),
        )
        for txn_id in range(500)
    ]
    with using_settings(spark, {MIN_SLICE_ROWS_CONF: slice_rows}):
        assert_same_rows(
            count_daily_limit_alerts(frame(spark, rows)),
            count_daily_breaches(rows, Thresholds()),
        )


def test_alerts_are_counted_by_member_txn_date_with_multi_day_lookback(spark):
    rows = generate_bursts(seed=7, size=300)
    thresholds = Thresholds(lookback_s=200_000)
    daily_counts_df = count_daily_limit_alerts(frame(spark, rows), thresholds)
    assert_same_rows(daily_counts_df, count_daily_breaches(rows, thresholds))


def test_with_rule_flags_preserves_all_rows(spark):
    rows = generate_bursts(seed=2)
    flags_df = with_rule_flags(frame(spark, rows))
    assert ids(flags_df) == sorted(row.txn_id for row in rows)
    alerts = [
        (txn_id, rule.label)
        for rule in RULES
        for txn_id in ids(flags_df.filter(rule.flag))
    ]
    assert_same_rows(alerts, brute_force.all_alerts(rows))


def test_cleaning_drops_duplicates_and_invalid_rows_but_keeps_resends(spark):
    rows = with_bad_records(generate_bursts(seed=3, size=100))
    expected = {row.txn_id for row in rows if not 100_000 <= row.txn_id < 200_000}
    assert ids(
        deduplicate_transactions(filter_valid_rows(frame(spark, rows)))
    ) == sorted(expected)


@pytest.mark.parametrize(
    "setting", [{"max_kmh": float("nan")}, {"window_s": 0}, {"min_count": -1}]
)
def test_thresholds_must_be_positive(setting):
    with pytest.raises(ValueError, match=next(iter(setting))):
        Thresholds(**setting)
