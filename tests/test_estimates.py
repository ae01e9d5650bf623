"""Tests for sketch error bounds and unbiased sampling."""

import math
from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from cardsieve.jobs.history import store_over_limit_sketches
from cardsieve.operators.casework import sample_alerts_for_review
from cardsieve.operators.sketches import estimate_trailing_week_cards
from cardsieve.plans import casework, estimates
from cardsieve.plans import shared_sql as sql
from cardsieve.rules import RULES
from tests.support import frame, ids, to_tuples, make_txn


def assert_counts_close(estimated, exact):
    actual = sorted(to_tuples(estimated))
    expected = sorted(to_tuples(exact))
    assert [row[0] for row in actual] == [row[0] for row in expected]
    for row, expected_row in zip(actual, expected):
        assert row[1:] == pytest.approx(expected_row[1:], rel=0.05, abs=2)


def assert_ranks_close(estimated, exact, per_milles):
    values_by_period = {period: sorted(values) for period, values in to_tuples(exact)}
    actual = to_tuples(estimated)
    assert sorted(row[:2] for row in actual) == sorted(
        (p, m) for p in values_by_period for m in per_milles
    )
    for period, per_mille, size, quantile in actual:
        assert size == len(values_by_period[period])
        lower_bound = values_by_period[period][
            max(math.floor((per_mille - 2) * size / 1000), 1) - 1
        ]
        upper_bound = values_by_period[period][
            min(math.ceil((per_mille + 2) * size / 1000), size) - 1
        ]
        assert quantile == pytest.approx(min(max(quantile, lower_bound), upper_bound))


def test_approx_active_key_counts(spark, sample_dir, run_sql):
    exact_sql = f"""WITH {sql.TXNS_CTE}
        SELECT date_trunc('hour', ts), count(DISTINCT card_id), count(DISTINCT user_id)
        FROM txns GROUP BY ALL"""
    estimated_df = estimates.approx_active_keys_hourly(spark, sample_dir)
    assert_counts_close(estimated_df, run_sql(exact_sql, sample_dir))


def test_approx_over_limit_card_counts(spark, sample_dir, run_sql):
    exact_sql = f"""WITH {sql.TXNS_CTE},
        excess AS (SELECT DISTINCT ts::DATE AS seen, card_id FROM txns WHERE value > card_limit)
        SELECT today, count(*) FILTER (seen = today), count(DISTINCT card_id)
        FROM (SELECT DISTINCT seen AS today FROM excess)
        JOIN excess ON seen BETWEEN today - 6 AND today GROUP BY today"""
    estimated_df = estimates.approx_over_limit_cards_weekly(spark, sample_dir)
    assert_counts_close(estimated_df, run_sql(exact_sql, sample_dir))


def test_stored_sketches_merge_across_batches(spark, tmp_path):
    seconds_per_day = 86_400
    first_batch = [
        make_txn(1, 0, card=1),
        make_txn(2, 6 * seconds_per_day, card=1),
        make_txn(3, 3 * seconds_per_day, card=9, value=1),
    ]
    second_batch = [make_txn(4, 5, card=2), make_txn(5, 7 * seconds_per_day, card=3)]
    for batch in (first_batch, second_batch, second_batch):
        table = store_over_limit_sketches(frame(spark, batch), str(tmp_path))
    assert sorted(to_tuples(estimate_trailing_week_cards(table.read()))) == [
        (date(2024, 3, 1), 2, 2),
        (date(2024, 3, 7), 1, 2),
        (date(2024, 3, 8), 1, 2),
    ]


def test_approx_speed_quantiles(spark, sample_dir, run_sql):
    exact_sql = f"WITH {sql.TXNS_CTE} SELECT ts::DATE, list(speed_kmh) FROM {sql.legs('txns')} GROUP BY 1"
    estimated_df = estimates.approx_speed_quantiles(spark, sample_dir)
    assert_ranks_close(
        estimated_df, run_sql(exact_sql, sample_dir), (500, 900, 950, 990)
    )


def test_approx_arrival_lag_quantiles(spark, awkward_dir, run_sql):
    exact_sql = f"""WITH {sql.TXNS_CTE}
        SELECT date_trunc('hour', ts), list(epoch(arrived_at - ts)) FROM txns GROUP BY 1"""
    estimated_df = estimates.approx_arrival_lag_quantiles(spark, awkward_dir)
    assert_ranks_close(estimated_df, run_sql(exact_sql, awkward_dir), (500, 950, 990))


@pytest.mark.parametrize("dataset", ["sample_dir", "awkward_dir"])
def test_heavy_hitters_match_exact_counts(spark, run_sql, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    exact_sql = """
        SELECT kind, id, count(*)
        FROM (SELECT unnest(['user', 'card']) AS kind, unnest([user_id, card_id]) AS id
              FROM card_txns)
        WHERE id IS NOT NULL GROUP BY ALL
        HAVING count(*) * 100 >= (SELECT count(*) FROM card_txns)"""
    actual = to_tuples(estimates.approx_heavy_users_and_cards(spark, data_dir))
    assert sorted(actual) == sorted(to_tuples(run_sql(exact_sql, data_dir)))


def test_review_sample_has_up_to_25_alerts_per_rule_and_day(
    spark, awkward_dir, run_sql
):
    rule_names = {rule.label: rule.name for rule in RULES}
    strata = defaultdict(set)
    alerts_sql = f"WITH {sql.TXNS_CTE} SELECT anomaly, txn_id, ts::DATE FROM {sql.alerts('txns')}"
    for label, txn_id, day in to_tuples(run_sql(alerts_sql, awkward_dir)):
        strata[rule_names[label], day].add(txn_id)
    sample = to_tuples(casework.alert_review_sample(spark, awkward_dir))
    assert len(set(sample)) == len(sample)
    for rule, txn_id, day, stratum_size in sample:
        assert txn_id in strata[rule, day] and stratum_size == len(strata[rule, day])
    sample_sizes = Counter((rule, day) for rule, _, day, _ in sample)
    assert sample_sizes == {
        stratum: min(25, len(txn_ids)) for stratum, txn_ids in strata.items()
    }


def test_review_sample_is_uniform_and_deterministic(spark):
    txns_df = frame(spark, [make_txn(n, n // 50 * 86_400) for n in range(50 * 200)])
    flagged_df = txns_df.withColumns(
        {rule.flag: F.lit(rule is RULES[0]) for rule in RULES}
    )
    sampled_ids = ids(sample_alerts_for_review(flagged_df))
    assert list(Counter(n % 50 for n in sampled_ids).values()) == pytest.approx(
        [100] * 50, abs=28
    )
    assert ids(sample_alerts_for_review(flagged_df.repartition(3))) == sampled_ids
    assert ids(sample_alerts_for_review(flagged_df, seed=1)) != sampled_ids
