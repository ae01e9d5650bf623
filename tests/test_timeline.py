"""Sliced computations match a sequential pass over each key's sorted rows."""

import math
from bisect import bisect_left
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from cardsieve.operators.as_of import as_of_join
from cardsieve.operators.cards import card_limit_history
from cardsieve.operators.cuts import (
    SliceBoundary,
    binary_search_exprs,
    count_boundaries_before,
)
from cardsieve.operators.sample import MIN_SLICE_ROWS_CONF, Sample
from cardsieve.operators.timeline import IS_OWN_ROW_COL, Timeline
from cardsieve.operators.travel import with_legs
from cardsieve.operators.velocity import user_velocity
from cardsieve.session import using_settings
from tests.awkward_feed import generate_bursts, with_duplicates
from tests.brute_force import age_s, in_order
from tests.support import assert_same_rows, at, frame, to_tuples, make_txn

SAME_SECOND_ROWS = [
    row._replace(txn_id=1_000 + row.txn_id, ts=at(-1))
    for row in generate_bursts(3, size=150)
]
ROWS = in_order(generate_bursts(seed=4, size=400) + SAME_SECOND_ROWS)


def group_rows_by_key(key, rows=ROWS):
    return [
        [row for row in rows if getattr(row, key) == value]
        for value in {getattr(row, key) for row in rows}
    ]


def get_trailing_window_rows(row, horizon_s):
    candidates = ROWS[: ROWS.index(row) + 1]
    return [
        txn
        for txn in candidates
        if txn.user_id == row.user_id and age_s(txn, row) < horizon_s
    ]


@pytest.fixture(params=[1, 40, 10**9], ids="slices of {} rows".format)
def txns(request, spark):
    with using_settings(spark, {MIN_SLICE_ROWS_CONF: request.param}):
        yield frame(spark, reversed(with_duplicates(ROWS)))


def test_minimum_slice_size_triggers_skew_edge_cases(spark):
    txns = frame(spark, reversed(with_duplicates(ROWS)))
    timeline = Timeline.of(txns, "user_id", Sample.of(txns, min_slice_rows=1))
    assert timeline.floods
    assert timeline.is_crowded(margin_s=0)


@pytest.mark.parametrize("size", [1, 7, 64, 65, 1_000])
def test_binary_search_counts_boundaries_before_position(spark, size):
    positions = sorted(
        SliceBoundary(key, -n // 3, n)
        for key in (-(2**63), 2**63 - 1)
        for n in range(size + 1)
    )
    boundaries = positions[1:-1:2]
    df = frame(
        spark, [(list(position),) for position in positions], "here ARRAY<BIGINT>"
    )
    df = df.selectExpr(
        "here",
        count_boundaries_before(boundaries, "here") + " AS interpreted",
        "0 AS compiled",
    )
    for step in binary_search_exprs(boundaries, "here", "compiled"):
        df = df.withColumn("compiled", F.expr(step))
    for position, interpreted, compiled in to_tuples(df):
        assert interpreted == compiled == bisect_left(boundaries, tuple(position))


def test_low_volume_keys_are_not_split(spark):
    txns = frame(spark, [make_txn(n, n, user=n // 3) for n in range(600)])
    assert Timeline.of(txns, "user_id", Sample.of(txns, min_slice_rows=8)).cuts == []


def test_zero_min_slice_rows_is_rejected(spark):
    with pytest.raises(ValueError, match="at least one row"):
        Sample.of(frame(spark, ROWS), min_slice_rows=0)


def test_previous_txn_per_user(txns):
    expected = []
    for history in group_rows_by_key("user_id"):
        txn_ids = [None, *(row.txn_id for row in history)]
        expected += zip(txn_ids, txn_ids[1:])
    assert_same_rows(with_legs(txns).select("prev_txn_id", "txn_id"), expected)


def test_running_max(txns):
    rows_by_arrival = sorted(ROWS, key=lambda row: (row.arrived_at, row.txn_id))
    expected = [
        (row.txn_id, running_max)
        for history in group_rows_by_key("card_id", rows_by_arrival)
        for row, running_max in zip(
            history, accumulate((row.txn_id for row in history), max)
        )
    ]
    timeline = Timeline.of(txns, "card_id", clock="arrived_at")
    actual = timeline.once(timeline.with_running_max(txns, "so_far", F.col("txn_id")))
    assert_same_rows(actual.select("txn_id", "so_far"), expected)


def test_as_of_join(spark, txns):
    requests = [
        (row.txn_id, row.user_id, row.ts) for row in generate_bursts(seed=5, size=300)
    ]
    requests += [(1_000 + n, 1, at(200_000 + n)) for n in range(5)]
    requests += [
        (2_000, None, at(0)),
        (2_001, 1, None),
        (2_002, 404, at(0)),
        (2_003, None, None),
    ]

    def get_latest_txn_id(user_id, ts):
        txn_ids = [
            row.txn_id for row in ROWS if row.user_id == user_id and ts and row.ts <= ts
        ]
        return txn_ids[-1] if txn_ids else None

    left = frame(spark, requests, "request BIGINT, user_id BIGINT, ts TIMESTAMP")
    assert_same_rows(
        as_of_join(left, txns, "user_id", "request", "seen").select(
            "request", "seen.txn_id"
        ),
        [
            (request, get_latest_txn_id(user_id, ts))
            for request, user_id, ts in requests
        ],
    )


def test_card_limit_history(txns):
    expected = []
    for history in group_rows_by_key("card_id"):
        periods = [
            list(period)
            for _, period in groupby(history, key=lambda row: row.card_limit)
        ]
        end_times = [*(period[0].ts for period in periods[1:]), None]
        for period_number, (period, end_ts) in enumerate(
            zip(periods, end_times), start=1
        ):
            expected.append(
                (
                    period[0].card_id,
                    period_number,
                    period[0].card_limit,
                    period[0].ts,
                    end_ts,
                    len(period),
                )
            )
    assert_same_rows(card_limit_history(txns).drop("over_limit_txns"), expected)


@pytest.mark.parametrize("horizons", [(1, 60), (20, 50, 600, 3_600)])
def test_trailing_sums(txns, horizons):
    timeline = Timeline.of(txns, "user_id")
    df = txns.withColumn("amount", F.floor("value"))
    slices = timeline.spread(
        df, max(horizons) - 1, condense=timeline.totals_per_second("amount")
    )
    sums = {
        f"last_{horizon}": timeline.trailing_sum("amount", horizon)
        for horizon in horizons
    }
    assert_same_rows(
        timeline.once(slices)
        .withColumns(sums)
        .filter(IS_OWN_ROW_COL)
        .select("txn_id", *sums),
        [
            (
                row.txn_id,
                *(
                    sum(
                        math.floor(txn.value)
                        for txn in get_trailing_window_rows(row, h)
                    )
                    for h in horizons
                ),
            )
            for row in ROWS
        ],
    )


def test_velocity(txns):
    def compute_expected_metrics(row):
        txns_24h = get_trailing_window_rows(row, 86_400)
        yield from (
            len(get_trailing_window_rows(row, 60)),
            len(get_trailing_window_rows(row, 3_600)),
            len(txns_24h),
        )
        yield sum(txn.value > txn.card_limit for txn in txns_24h)
        yield sum(max(txn.value, 0.0) for txn in txns_24h)

    expected = [
        (row.txn_id, row.user_id, *compute_expected_metrics(row)) for row in ROWS
    ]
    assert_same_rows(user_velocity(txns), expected)


def test_expired_large_amount_causes_no_precision_loss(spark):
    rows = [
        make_txn(1, 5, value=1e300),
        make_txn(2, 6, value=math.pi),
        make_txn(3, 86_405, value=-1),
    ]
    spent = dict(to_tuples(user_velocity(frame(spark, rows)), "txn_id", "spent_24h"))
    assert spent == {1: 1e300, 2: 1e300, 3: math.pi}
