"""The trusted-origin rule matches the sequential reference regardless of partitioning."""

import pytest

from cardsieve.operators.trusted_origin import detect_trusted_origin_travel
from cardsieve.plans.inputs import read_valid_transactions
from cardsieve.session import using_settings
from tests import brute_force
from tests.awkward_feed import generate_bursts, with_duplicates
from tests.support import Txn, assert_same_rows, frame, ids, to_tuples, make_txn


def test_payment_after_location_outlier_is_not_flagged(spark):
    rows = [make_txn(1, 0), make_txn(2, 60, lon=90), make_txn(3, 120)]
    assert to_tuples(
        detect_trusted_origin_travel(frame(spark, rows)), "txn_id", "origin_txn_id"
    ) == [(2, 1)]


def test_empty_input(spark):
    assert ids(detect_trusted_origin_travel(frame(spark, []))) == []


@pytest.mark.parametrize("slice_rows", [10**6, 20])
def test_bursts_across_slices_and_arrow_batches(spark, slice_rows):
    rows = generate_bursts(seed=6)
    with using_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 13}):
        flagged = detect_trusted_origin_travel(
            frame(spark, with_duplicates(rows)), slice_rows=slice_rows
        )
        assert_same_rows(flagged, brute_force.find_untrusted_txns(rows))


def test_consecutive_flagged_txns_across_many_slices(spark):
    rows = [make_txn(0, 0, lon=180), *(make_txn(n, n * 200) for n in range(1, 500))]
    flagged = detect_trusted_origin_travel(frame(spark, rows), slice_rows=5)
    assert len(brute_force.find_untrusted_txns(rows)) == 400
    assert_same_rows(flagged, brute_force.find_untrusted_txns(rows))


def test_sample_data_with_hot_key_split_across_slices(spark, sample_dir):
    txns = read_valid_transactions(spark, sample_dir)
    expected = brute_force.find_untrusted_txns(
        [Txn(*row) for row in set(to_tuples(txns))]
    )
    assert_same_rows(detect_trusted_origin_travel(txns, slice_rows=250), expected)
